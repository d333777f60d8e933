"""Lifecycle analytics over the issue marts: velocity, calendar, backlog, workload,
event timelines, status, and distribution reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuemart.functions import columns as C
from issuemart.operators.timeline import ordered_events, timed_events, with_successor
from issuemart.plans import issues as I
from issuemart.plans import sqlparts as Q

FACT = Q.FACT_CTES

# ---------------------------------------------------------------- velocity and distributions


def velocity_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean days to identify (MTTI) and to resolve (MTTR) per issue type.

    MTTI averages issues with both occurred and identified dates; MTTR averages closed
    issues with both identified and resolution dates (unresolved spans would count 0).
    """
    fact = I.load_facts(spark, tables_dir)
    identified = F.col("OccurredDate").isNotNull() & F.col("IdentifiedDate").isNotNull()
    resolved = (
        (F.col("CurrentStatus") == C.CLOSED)
        & F.col("IdentifiedDate").isNotNull()
        & F.col("ResolutionDate").isNotNull()
    )
    return fact.groupBy("Type").agg(
        F.count(F.lit(1)).alias("issues"),
        F.avg(F.when(identified, F.col("DaysToIdentify"))).alias("mtti"),
        F.avg(F.when(resolved, F.col("DaysToResolve"))).alias("mttr"),
    )


VELOCITY_KPIS_SQL = FACT + (
    " SELECT Type, count(*) AS issues, "
    "avg(CASE WHEN OccurredDate IS NOT NULL AND IdentifiedDate IS NOT NULL THEN DaysToIdentify END) AS mtti, "
    "avg(CASE WHEN CurrentStatus = 'closed' AND IdentifiedDate IS NOT NULL AND ResolutionDate IS NOT NULL "
    "THEN DaysToResolve END) AS mttr FROM fact GROUP BY Type"
)


def monthly_issue_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New issues per calendar month of creation and type, with how many are still open."""
    fact = I.load_facts(spark, tables_dir).where(F.col("CreatedDate").isNotNull())
    return fact.groupBy(F.trunc("CreatedDate", "month").alias("month"), "Type").agg(
        F.count(F.lit(1)).alias("issues"), F.count_if("IsOpen").alias("open_issues")
    )


MONTHLY_ISSUE_INTAKE_SQL = FACT + (
    " SELECT CAST(date_trunc('month', CreatedDate) AS DATE) AS month, Type, count(*) AS issues, "
    "count(*) FILTER (WHERE IsOpen) AS open_issues FROM fact WHERE CreatedDate IS NOT NULL GROUP BY 1, 2"
)


def impact_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue counts by customer impact and external origin; unknown (null) flags kept apart."""
    fact = I.load_facts(spark, tables_dir)
    return fact.groupBy("ImpactsCustomer", "IsExternalIssue").agg(
        F.count(F.lit(1)).alias("issues"),
        F.count_if("IsOpen").alias("open_issues"),
        F.count_if("IsOrphaned").alias("orphaned"),
    )


IMPACT_MATRIX_SQL = FACT + (
    " SELECT ImpactsCustomer, IsExternalIssue, count(*) AS issues, count(*) FILTER (WHERE IsOpen) AS open_issues, "
    "count(*) FILTER (WHERE IsOrphaned) AS orphaned FROM fact GROUP BY 1, 2"
)


def orphaned_issue_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues without owners per type (the ownership gap), and how many are still open."""
    fact = I.load_facts(spark, tables_dir)
    return fact.groupBy("Type").agg(
        F.count(F.lit(1)).alias("issues"),
        F.count_if("IsOrphaned").alias("orphaned"),
        F.count_if(F.col("IsOrphaned") & F.col("IsOpen")).alias("orphaned_open"),
    )


ORPHANED_ISSUE_SUMMARY_SQL = FACT + (
    " SELECT Type, count(*) AS issues, count(*) FILTER (WHERE IsOrphaned) AS orphaned, "
    "count(*) FILTER (WHERE IsOrphaned AND IsOpen) AS orphaned_open FROM fact GROUP BY Type"
)


def resolution_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of days to resolve per type.

    ``percentile_disc`` returns the smallest value whose cumulative share reaches the
    fraction, which is the nearest-rank definition; its buffer is a value-count map, so
    memory follows the number of distinct day counts, not the number of issues.
    """
    fact = I.load_facts(spark, tables_dir).where(
        (F.col("CurrentStatus") == C.CLOSED)
        & F.col("IdentifiedDate").isNotNull()
        & F.col("ResolutionDate").isNotNull()
    )
    return fact.groupBy("Type").agg(
        F.count(F.lit(1)).alias("n"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY DaysToResolve)").cast("int").alias("p50"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY DaysToResolve)").cast("int").alias("p90"),
    )


RESOLUTION_PERCENTILES_SQL = FACT + (
    ", v AS (SELECT Type, DaysToResolve AS d FROM fact WHERE CurrentStatus = 'closed' "
    "AND IdentifiedDate IS NOT NULL AND ResolutionDate IS NOT NULL), "
    "r AS (SELECT Type, d, row_number() OVER (PARTITION BY Type ORDER BY d) AS rk, count(*) OVER (PARTITION BY Type) AS n FROM v) "
    "SELECT Type, n, CAST(min(d) FILTER (WHERE rk >= ceil(0.5 * n)) AS INTEGER) AS p50, "
    "CAST(min(d) FILTER (WHERE rk >= ceil(0.9 * n)) AS INTEGER) AS p90 FROM r GROUP BY Type, n"
)


DEFAULT_AS_OF = dt.date(2026, 6, 30)


def issue_ageing_asof(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Issue age and age bucket recomputed as of an explicit date instead of the snapshot."""
    fact = I.load_facts(spark, tables_dir, as_of=F.lit(as_of))
    return fact.select("NaturalKey", "IssueAgeDays", "AgeBucket")


ISSUE_AGEING_ASOF_SQL = (
    FACT.replace("snap AS (SELECT max(c_ts) AS s FROM base)", "snap AS (SELECT DATE '2026-06-30' AS s)")
    + " SELECT NaturalKey, IssueAgeDays, AgeBucket FROM fact"
)


def issue_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clamped spans per issue plus the raw (possibly negative) days to identify."""
    fact = I.load_facts(spark, tables_dir)
    return fact.select(
        "NaturalKey",
        "DaysToIdentify",
        "DaysToResolve",
        "IssueAgeDays",
        F.datediff("IdentifiedDate", "OccurredDate").alias("raw_days_to_identify"),
    )


ISSUE_DURATIONS_SQL = FACT + (
    " SELECT NaturalKey, DaysToIdentify, DaysToResolve, IssueAgeDays, "
    + Q.days("OccurredDate", "IdentifiedDate") + " AS raw_days_to_identify FROM fact"
)


# ---------------------------------------------------------------- calendar and backlog


def dim_date_from(fact: DataFrame) -> DataFrame:
    """One row per day between the least and greatest milestone date, plus 1900-01-01.

    The range is a one-row aggregate and the calendar has one row per day, so its size
    follows the span of dates, not the number of issues.
    """
    dates = ["CreatedDate", "OccurredDate", "IdentifiedDate", "ResolutionDate"]
    bounds = fact.agg(
        F.least(*[F.min(d) for d in dates]).alias("lo"), F.greatest(*[F.max(d) for d in dates]).alias("hi")
    )
    days = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("Date"))
    unknown = fact.sparkSession.range(1).select(F.lit(dt.date(1900, 1, 1)).alias("Date"))
    every = days.unionByName(unknown)
    return every.select(
        F.date_format("Date", "yyyyMMdd").cast("int").alias("DateKey"),
        "Date",
        F.year("Date").alias("Year"),
        F.quarter("Date").alias("Quarter"),
        F.month("Date").alias("Month"),
        (F.weekday("Date") + 1).alias("IsoWeekday"),
    )


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar dimension covering every milestone date, plus the unknown member."""
    return dim_date_from(I.load_facts(spark, tables_dir))


DIM_DATE_SQL = FACT + (
    ", b AS (SELECT least(min(CreatedDate), min(OccurredDate), min(IdentifiedDate), min(ResolutionDate)) AS lo, "
    "greatest(max(CreatedDate), max(OccurredDate), max(IdentifiedDate), max(ResolutionDate)) AS hi FROM fact), "
    "d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS Date FROM b WHERE lo IS NOT NULL "
    "UNION ALL SELECT DATE '1900-01-01') "
    "SELECT CAST(strftime(Date, '%Y%m%d') AS INTEGER) AS DateKey, Date, CAST(year(Date) AS INTEGER) AS Year, "
    "CAST(quarter(Date) AS INTEGER) AS Quarter, CAST(month(Date) AS INTEGER) AS Month, "
    "CAST(isodow(Date) AS INTEGER) AS IsoWeekday FROM d"
)


def backlog_trend_from(fact: DataFrame) -> DataFrame:
    """Daily opened, closed and outstanding counts from the first opening day onwards.

    Issues open on their identified date; closed ones close on the later of identified
    and resolution date. Daily deltas are pre-aggregated, joined to a gap-free calendar
    (one row per day) and accumulated by a running sum over that small calendar.
    """
    known = fact.where(F.col("IdentifiedDate").isNotNull())
    closing = F.when(
        F.col("CurrentStatus") == C.CLOSED, F.greatest("IdentifiedDate", "ResolutionDate")
    )
    moves = known.select(
        F.explode(
            F.array(
                F.struct(F.col("IdentifiedDate").alias("Date"), F.lit(1).alias("o"), F.lit(0).alias("c")),
                F.struct(closing.alias("Date"), F.lit(0).alias("o"), F.lit(1).alias("c")),
            )
        ).alias("m")
    ).where(F.col("m.Date").isNotNull())
    daily = moves.groupBy(F.col("m.Date").alias("Date")).agg(
        F.sum("m.o").cast("long").alias("opened"), F.sum("m.c").cast("long").alias("closed")
    )
    bounds = known.agg(
        F.min("IdentifiedDate").alias("lo"),
        F.greatest(F.max("IdentifiedDate"), F.max(closing)).alias("hi"),
    )
    calendar = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("Date"))
    upto = Window.orderBy("Date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        calendar.join(daily, "Date", "left")
        .fillna(0, subset=["opened", "closed"])
        .withColumn("backlog", F.sum(F.col("opened") - F.col("closed")).over(upto).cast("long"))
        .select("Date", "opened", "closed", "backlog")
    )


def backlog_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily opened, closed and outstanding issue counts."""
    return backlog_trend_from(I.load_facts(spark, tables_dir))


BACKLOG_TREND_SQL = FACT + (
    ", k AS (SELECT IdentifiedDate AS od, CASE WHEN CurrentStatus = 'closed' THEN greatest(IdentifiedDate, coalesce(ResolutionDate, IdentifiedDate)) END AS cd "
    "FROM fact WHERE IdentifiedDate IS NOT NULL), "
    "cal AS (SELECT CAST(unnest(generate_series(min(od), greatest(max(od), coalesce(max(cd), max(od))), INTERVAL 1 DAY)) AS DATE) AS Date FROM k), "
    "o AS (SELECT od AS Date, count(*) AS n FROM k GROUP BY od), c AS (SELECT cd AS Date, count(*) AS n FROM k WHERE cd IS NOT NULL GROUP BY cd) "
    "SELECT cal.Date, CAST(coalesce(o.n, 0) AS BIGINT) AS opened, CAST(coalesce(c.n, 0) AS BIGINT) AS closed, "
    "CAST(sum(coalesce(o.n, 0) - coalesce(c.n, 0)) OVER (ORDER BY cal.Date) AS BIGINT) AS backlog "
    "FROM cal LEFT JOIN o ON o.Date = cal.Date LEFT JOIN c ON c.Date = cal.Date"
)


# ---------------------------------------------------------------- people and departments


def workload_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and open issues per person and role, relative to the role's mean open load.

    The per-role mean is a tiny aggregate (one row per role) joined back by broadcast,
    instead of a window partitioned by role, which would put a whole role in one task.
    """
    cur = I.staged_current(spark, tables_dir, I.FACT_COLUMNS + ["contributors"])
    bridge = I.bridge_issue_people_from(cur, I.dim_person_from(cur))
    fact = I.issue_facts(cur).select("NaturalKey", "IsOpen")
    per_person = (
        bridge.join(fact, bridge["IssueKey"] == fact["NaturalKey"], "inner")
        .groupBy("PersonKey", "RoleType")
        .agg(F.count(F.lit(1)).alias("issues"), F.count_if("IsOpen").alias("open_issues"))
    )
    role_mean = per_person.groupBy("RoleType").agg(F.avg("open_issues").alias("_mean"))
    return per_person.join(F.broadcast(role_mean), "RoleType").select(
        "PersonKey",
        "RoleType",
        "issues",
        "open_issues",
        F.when(F.col("_mean") != 0, F.col("open_issues") / F.col("_mean")).alias("ratio"),
    )


WORKLOAD_BALANCE_SQL = FACT + (
    ", links AS (SELECT DISTINCT Id AS IssueKey, o.user.Id AS uid, 'Owner' AS RoleType FROM (SELECT Id, unnest(owners) AS o FROM cur) "
    "UNION SELECT DISTINCT Id, c.user.Id, 'Contributor' FROM (SELECT Id, unnest(contributors) AS c FROM cur)), "
    "bridge AS (SELECT DISTINCT l.IssueKey, p.PersonKey, l.RoleType FROM links l JOIN people p ON p.SourceUserId = l.uid), "
    "pp AS (SELECT PersonKey, RoleType, count(*) AS issues, count(*) FILTER (WHERE f.IsOpen) AS open_issues "
    "FROM bridge b JOIN fact f ON f.NaturalKey = b.IssueKey GROUP BY PersonKey, RoleType) "
    "SELECT PersonKey, RoleType, issues, open_issues, "
    "CASE WHEN avg(open_issues) OVER (PARTITION BY RoleType) <> 0 THEN open_issues / avg(open_issues) OVER (PARTITION BY RoleType) END AS ratio FROM pp"
)


def department_issue_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues per department name, each issue once even if it lists the name twice."""
    bridge = I.bridge_issue_departments(spark, tables_dir)
    return bridge.groupBy("DepartmentName").agg(
        F.count_distinct("IssueKey").alias("issues"),
        F.count(F.lit(1)).alias("links"),
        F.count_distinct("DepartmentTypeId").alias("department_ids"),
    )


DEPARTMENT_ISSUE_COUNTS_SQL = (
    "SELECT DepartmentName, count(DISTINCT IssueKey) AS issues, count(*) AS links, "
    "count(DISTINCT DepartmentTypeId) AS department_ids FROM (" + I.BRIDGE_ISSUE_DEPARTMENTS_SQL + ") GROUP BY DepartmentName"
)


def department_names(departments) -> F.Column:
    """Distinct department names of one issue's departments array (null kept once)."""
    return F.array_distinct(F.transform(departments, lambda d: d["type"]["Name"]))


def critical_backlog_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open critical issues per department name, with their mean age in days.

    Each issue's distinct names come from its own departments array, so the issues are
    grouped by name without joining back to the department bridge.
    """
    cur = I.load_current(spark, tables_dir, I.FACT_COLUMNS + ["departments"])
    critical = I.issue_facts(cur, keep=["departments"]).where(
        F.col("IsOpen") & (F.col("AgeBucket") == C.BUCKET_CRITICAL)
    )
    pairs = critical.select("IssueAgeDays", F.explode(department_names("departments")).alias("DepartmentName"))
    return pairs.groupBy("DepartmentName").agg(
        F.count(F.lit(1)).alias("issues"), F.avg("IssueAgeDays").alias("mean_age_days")
    )


CRITICAL_BACKLOG_BY_DEPARTMENT_SQL = FACT + (
    ", names AS (SELECT DISTINCT Id AS IssueKey, d.type.Name AS DepartmentName FROM (SELECT Id, unnest(departments) AS d FROM cur)) "
    "SELECT n.DepartmentName, count(*) AS issues, avg(f.IssueAgeDays) AS mean_age_days FROM fact f "
    "JOIN names n ON n.IssueKey = f.NaturalKey WHERE f.IsOpen AND f.AgeBucket = 'Critical (>30 Days)' GROUP BY n.DepartmentName"
)


def tag_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag usage with tags compared case- and surrounding-space-insensitively."""
    tags = I.src_tags(spark, tables_dir)
    tag = F.lower(F.regexp_replace("Value", r"^\s+|\s+$", ""))
    return (
        tags.select("IssueId", tag.alias("tag"))
        .where(F.col("tag").isNotNull() & (F.col("tag") != ""))
        .groupBy("tag")
        .agg(F.count_distinct("IssueId").alias("issues"), F.count(F.lit(1)).alias("uses"))
    )


TAG_FREQUENCY_SQL = (
    "SELECT tag, count(DISTINCT IssueId) AS issues, count(*) AS uses FROM (SELECT IssueId, "
    "lower(regexp_replace(Value, '^\\s+|\\s+$', '', 'g')) AS tag FROM (" + I.SRC_TAGS_SQL + ")) "
    "WHERE tag IS NOT NULL AND tag <> '' GROUP BY tag"
)


def attachment_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attachment counts and bytes per source channel."""
    att = I.src_attachments(spark, tables_dir)
    return att.groupBy("Source").agg(
        F.count(F.lit(1)).alias("attachments"),
        F.count_distinct("IssueId").alias("issues"),
        F.sum("FileSize").cast("long").alias("total_bytes"),
        F.max("FileSize").alias("max_bytes"),
    )


ATTACHMENT_VOLUME_SQL = (
    "SELECT Source, count(*) AS attachments, count(DISTINCT IssueId) AS issues, CAST(sum(FileSize) AS BIGINT) AS total_bytes, "
    "max(FileSize) AS max_bytes FROM (" + I.SRC_ATTACHMENTS_SQL + ") GROUP BY Source"
)


# ---------------------------------------------------------------- event timeline and status


def event_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each issue's events in time order with their position and the next event's time."""
    cur = I.load_current(spark, tables_dir, ["events"])
    steps = cur.select(
        F.col("Id").alias("IssueId"), F.explode(with_successor(ordered_events("events"))).alias("s")
    )
    return steps.select(
        "IssueId", "s.seq", "s.EventName", "s.EventTime", "s.NextEventTime", "s.TriggeredByUserId"
    )


_TIMELINE = (
    "WITH " + Q.CURRENT_RECORDS_CTE + ", ev AS (SELECT Id AS IssueId, e.event AS EventName, "
    + Q.ts("e.timestamp") + " AS EventTime, e.by.Id AS TriggeredByUserId, e.carrier AS Carrier "
    "FROM (SELECT Id, unnest(events) AS e FROM cur)), "
    "tl AS (SELECT IssueId, CAST(row_number() OVER w AS INTEGER) AS seq, EventName, EventTime, "
    "lead(EventTime) OVER w AS NextEventTime, lead(EventName) OVER w AS NextEventName, "
    "lead(1) OVER w AS has_next, TriggeredByUserId FROM ev "
    "WINDOW w AS (PARTITION BY IssueId ORDER BY EventTime ASC NULLS LAST, EventName ASC NULLS LAST, "
    "TriggeredByUserId ASC NULLS LAST, Carrier ASC NULLS LAST))"
)
# Rows tied in every order column are interchangeable, so the reference compares the
# multiset of rows without the position-dependent columns.
EVENT_TIMELINE_SQL = _TIMELINE + " SELECT IssueId, seq, EventName, EventTime, NextEventTime, TriggeredByUserId FROM tl"


def status_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive event-name transitions within issues and their mean gap in hours."""
    cur = I.load_current(spark, tables_dir, ["events"])
    steps = cur.select(F.explode(with_successor(ordered_events("events"))).alias("s")).where("s.has_next")
    gap_hours = (F.unix_micros("s.NextEventTime") - F.unix_micros("s.EventTime")) / F.lit(3.6e9)
    return steps.groupBy(F.col("s.EventName").alias("from_event"), F.col("s.NextEventName").alias("to_event")).agg(
        F.count(F.lit(1)).alias("transitions"), F.avg(gap_hours).alias("mean_hours")
    )


STATUS_TRANSITION_COUNTS_SQL = _TIMELINE + (
    " SELECT EventName AS from_event, NextEventName AS to_event, count(*) AS transitions, "
    "avg(epoch_us(NextEventTime) - epoch_us(EventTime)) / 3600000000.0 AS mean_hours FROM tl WHERE has_next IS NOT NULL GROUP BY 1, 2"
)


def reopened_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues reopened after their first close: number of reopens and last close time."""
    cur = I.load_current(spark, tables_dir, ["events"])
    timed = cur.select(F.col("Id").alias("IssueId"), timed_events("events").alias("ev"))
    closes = F.transform(F.filter("ev", lambda p: p["name"] == F.lit(C.CLOSED)), lambda p: p["t"])
    flagged = timed.select("IssueId", "ev", F.array_min(closes).alias("first_close"), F.array_max(closes).alias("last_closed_at"))
    reopens = F.size(
        F.filter("ev", lambda p: (p["name"] == F.lit("reopened")) & (p["t"] > F.col("first_close")))
    )
    return (
        flagged.where(F.col("first_close").isNotNull())
        .select("IssueId", reopens.cast("long").alias("reopens"), "last_closed_at")
        .where(F.col("reopens") > 0)
    )


REOPENED_ISSUES_SQL = _TIMELINE + (
    ", c AS (SELECT IssueId, min(EventTime) AS fc, max(EventTime) AS lc FROM tl WHERE EventName = 'closed' AND EventTime IS NOT NULL GROUP BY IssueId) "
    "SELECT c.IssueId, count(*) AS reopens, c.lc AS last_closed_at FROM c JOIN tl ON tl.IssueId = c.IssueId "
    "WHERE tl.EventName = 'reopened' AND tl.EventTime > c.fc GROUP BY c.IssueId, c.lc"
)


def hybrid_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source status, else the latest event's name (ties: greatest name), else 'raised'."""
    cur = I.load_current(spark, tables_dir, ["issueStatus", "events"])
    latest = F.array_max(timed_events("events"))
    return cur.select(
        F.col("Id").alias("IssueId"),
        F.coalesce(F.col("issueStatus.Status"), latest["name"], F.lit(C.DEFAULT_STATUS)).alias("status"),
    )


HYBRID_STATUS_SQL = (
    "WITH " + Q.CURRENT_RECORDS_CTE + ", ev AS (SELECT Id, e.event AS name, " + Q.ts("e.timestamp") + " AS t "
    "FROM (SELECT Id, unnest(events) AS e FROM cur)), "
    "lt AS (SELECT Id, arg_max({'n': name}, (t, name)).n AS name FROM ev WHERE t IS NOT NULL GROUP BY Id) "
    "SELECT cur.Id AS IssueId, coalesce(cur.issueStatus.Status, lt.name, 'raised') AS status FROM cur LEFT JOIN lt ON lt.Id = cur.Id"
)


# ---------------------------------------------------------------- attributes


PIVOT_KEYS = ["priority", "band", "escalated", "root_cause"]


def attribute_pivot(spark: SparkSession, tables_dir: str, keys: list[str] = PIVOT_KEYS) -> DataFrame:
    """Chosen attribute keys as columns, one row per current issue.

    Each key is a map lookup on the record's own bag, so no pivot shuffle is needed.
    """
    cur = I.load_current(spark, tables_dir, ["CustomAttributeData"])
    return cur.select(
        F.col("Id").alias("IssueKey"),
        *[F.col("CustomAttributeData").getItem(k).alias(k) for k in keys],
    )


ATTRIBUTE_PIVOT_SQL = (
    "WITH " + Q.CURRENT_RECORDS_CTE + " SELECT Id AS IssueKey, "
    + ", ".join(f"CustomAttributeData['{k}'] AS {k}" for k in PIVOT_KEYS) + " FROM cur"
)


# ---------------------------------------------------------------- near-duplicate titles

NEAR_DUPLICATE_THRESHOLD = 0.8
LEADING_ISSUE_NUMBER = r"^\s*ev-[0-9]+"


def title_key(title) -> F.Column:
    """Lower-cased title with dashes made '-', the leading EV number removed and white
    space collapsed."""
    t = C.normalize_dashes(F.lower(F.col(title)))
    t = F.regexp_replace(t, LEADING_ISSUE_NUMBER, "")
    return F.trim(F.regexp_replace(t, r"\s+", " "))


def title_near_duplicates(spark: SparkSession, tables_dir: str,
                          threshold: float = NEAR_DUPLICATE_THRESHOLD) -> DataFrame:
    """Pairs of current issues whose title word sets have Jaccard similarity >= 0.8."""
    from issuemart.operators.similarity import near_duplicate_pairs, word_set

    cur = I.load_current(spark, tables_dir, ["Title"])
    keyed = cur.select("Id", word_set(title_key("Title")).alias("words"))
    pairs = near_duplicate_pairs(keyed, "Id", "words", threshold)
    return pairs.select(F.col("id_a").alias("IssueId_a"), F.col("id_b").alias("IssueId_b"), "similarity")


TITLE_NEAR_DUPLICATES_SQL = (
    "WITH " + Q.CURRENT_RECORDS_CTE + ", k AS (SELECT Id, list_distinct(list_filter(string_split_regex(trim("
    "regexp_replace(regexp_replace(replace(replace(lower(Title), '—', '-'), '–', '-'), "
    "'^\\s*ev-[0-9]+', ''), '\\s+', ' ', 'g')), '\\s+'), lambda w: w <> '')) AS w FROM cur WHERE Title IS NOT NULL), "
    "p AS (SELECT a.Id AS IssueId_a, b.Id AS IssueId_b, len(list_intersect(a.w, b.w)) AS i, len(a.w) + len(b.w) AS t "
    "FROM k a JOIN k b ON a.Id < b.Id WHERE len(a.w) > 0 AND len(b.w) > 0) "
    "SELECT IssueId_a, IssueId_b, i / (t - i) AS similarity FROM p WHERE i / (t - i) >= 0.8"
)


# ---------------------------------------------------------------- department velocity and rework


def department_velocity_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MTTI and MTTR per department name, each issue counted once per name.

    Uses the same rules as ``velocity_kpis``; null names form their own group. Names
    come from each issue's own departments array, so no join is needed.
    """
    cur = I.load_current(spark, tables_dir, I.FACT_COLUMNS + ["departments"])
    fact = I.issue_facts(cur, keep=["departments"])
    joined = fact.select("*", F.explode(department_names("departments")).alias("DepartmentName"))
    identified = F.col("OccurredDate").isNotNull() & F.col("IdentifiedDate").isNotNull()
    resolved = (
        (F.col("CurrentStatus") == C.CLOSED) & F.col("IdentifiedDate").isNotNull() & F.col("ResolutionDate").isNotNull()
    )
    return joined.groupBy("DepartmentName").agg(
        F.count(F.lit(1)).alias("issues"),
        F.avg(F.when(identified, F.col("DaysToIdentify"))).alias("mtti"),
        F.avg(F.when(resolved, F.col("DaysToResolve"))).alias("mttr"),
    )


DEPARTMENT_VELOCITY_KPIS_SQL = FACT + (
    ", names AS (SELECT DISTINCT Id AS IssueKey, d.type.Name AS DepartmentName FROM (SELECT Id, unnest(departments) AS d FROM cur)) "
    "SELECT n.DepartmentName, count(*) AS issues, "
    "avg(CASE WHEN OccurredDate IS NOT NULL AND IdentifiedDate IS NOT NULL THEN DaysToIdentify END) AS mtti, "
    "avg(CASE WHEN CurrentStatus = 'closed' AND IdentifiedDate IS NOT NULL AND ResolutionDate IS NOT NULL "
    "THEN DaysToResolve END) AS mttr FROM fact f JOIN names n ON n.IssueKey = f.NaturalKey GROUP BY n.DepartmentName"
)


def issue_reopen_cycle_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rework per issue: hours from the latest earlier close to each reopen.

    Only reopens with a strictly earlier close count; computed inside each record's own
    events array, so the job needs no shuffle.
    """
    cur = I.load_current(spark, tables_dir, ["events"])
    timed = cur.select(F.col("Id").alias("IssueId"), timed_events("events").alias("ev"))
    reopens = F.filter("ev", lambda p: p["name"] == F.lit("reopened"))

    def gap(p):
        closes = F.filter("ev", lambda q: (q["name"] == F.lit(C.CLOSED)) & (q["t"] < p["t"]))
        last_close = F.array_max(F.transform(closes, lambda q: q["t"]))
        return (F.unix_micros(p["t"]) - F.unix_micros(last_close)) / F.lit(3.6e9)

    gaps = F.filter(F.transform(reopens, gap), lambda g: g.isNotNull())
    with_gaps = timed.select("IssueId", gaps.alias("g")).where(F.size("g") > 0)
    return with_gaps.select(
        "IssueId",
        F.size("g").cast("long").alias("reopens"),
        (F.aggregate("g", F.lit(0.0), lambda a, x: a + x) / F.size("g")).alias("mean_hours_to_reopen"),
        F.array_max("g").alias("max_hours_to_reopen"),
    )


ISSUE_REOPEN_CYCLE_TIMES_SQL = _TIMELINE + (
    ", g AS (SELECT r.IssueId, (epoch_us(r.EventTime) - epoch_us((SELECT max(c.EventTime) FROM tl c WHERE c.IssueId = r.IssueId "
    "AND c.EventName = 'closed' AND c.EventTime < r.EventTime))) / 3600000000.0 AS h FROM tl r "
    "WHERE r.EventName = 'reopened' AND r.EventTime IS NOT NULL) "
    "SELECT IssueId, count(*) AS reopens, avg(h) AS mean_hours_to_reopen, max(h) AS max_hours_to_reopen "
    "FROM g WHERE h IS NOT NULL GROUP BY IssueId"
)


def department_backlog_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily opened, closed and outstanding issues per department name.

    The backlog rules of ``backlog_trend`` applied per name (each issue once per name,
    null names their own group), over each name's own gap-free calendar. Deltas are
    aggregated per (name, day) first, so the running sum per name reads one row per
    day, whatever the number of issues.
    """
    cur = I.load_current(spark, tables_dir, I.FACT_COLUMNS + ["departments"])
    fact = I.issue_facts(cur, keep=["departments"]).where(F.col("IdentifiedDate").isNotNull())
    named = fact.select("IdentifiedDate", "ResolutionDate", "CurrentStatus",
                        F.explode(department_names("departments")).alias("DepartmentName"))
    closing = F.when(F.col("CurrentStatus") == C.CLOSED, F.greatest("IdentifiedDate", "ResolutionDate"))
    moves = named.select(
        "DepartmentName",
        F.explode(F.array(
            F.struct(F.col("IdentifiedDate").alias("Date"), F.lit(1).alias("o"), F.lit(0).alias("c")),
            F.struct(closing.alias("Date"), F.lit(0).alias("o"), F.lit(1).alias("c")),
        )).alias("m"),
    ).where(F.col("m.Date").isNotNull())
    daily = moves.groupBy("DepartmentName", F.col("m.Date").alias("Date")).agg(
        F.sum("m.o").cast("long").alias("opened"), F.sum("m.c").cast("long").alias("closed")
    )
    spans = daily.groupBy("DepartmentName").agg(
        F.min(F.when(F.col("opened") > 0, F.col("Date"))).alias("lo"), F.max("Date").alias("hi")
    )
    calendar = spans.select("DepartmentName", F.explode(F.sequence("lo", "hi")).alias("Date"))
    upto = Window.partitionBy("DepartmentName").orderBy("Date").rowsBetween(Window.unboundedPreceding, 0)
    same_day = calendar["DepartmentName"].eqNullSafe(daily["DepartmentName"]) & (calendar["Date"] == daily["Date"])
    return (
        calendar.join(daily, same_day, "left")
        .select(calendar["DepartmentName"], calendar["Date"], "opened", "closed")
        .fillna(0, subset=["opened", "closed"])
        .withColumn("backlog", F.sum(F.col("opened") - F.col("closed")).over(upto).cast("long"))
        .select("DepartmentName", "Date", "opened", "closed", "backlog")
    )


DEPARTMENT_BACKLOG_TREND_SQL = FACT + (
    ", names AS (SELECT DISTINCT Id AS IssueKey, d.type.Name AS DepartmentName FROM (SELECT Id, unnest(departments) AS d FROM cur)), "
    "k AS (SELECT n.DepartmentName, f.IdentifiedDate AS od, CASE WHEN f.CurrentStatus = 'closed' "
    "THEN greatest(f.IdentifiedDate, coalesce(f.ResolutionDate, f.IdentifiedDate)) END AS cd "
    "FROM fact f JOIN names n ON n.IssueKey = f.NaturalKey WHERE f.IdentifiedDate IS NOT NULL), "
    "s AS (SELECT DepartmentName, min(od) AS lo, greatest(max(od), coalesce(max(cd), max(od))) AS hi FROM k GROUP BY DepartmentName), "
    "cal AS (SELECT DepartmentName, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS Date FROM s), "
    "o AS (SELECT DepartmentName, od AS Date, count(*) AS n FROM k GROUP BY 1, 2), "
    "c AS (SELECT DepartmentName, cd AS Date, count(*) AS n FROM k WHERE cd IS NOT NULL GROUP BY 1, 2) "
    "SELECT cal.DepartmentName, cal.Date, CAST(coalesce(o.n, 0) AS BIGINT) AS opened, CAST(coalesce(c.n, 0) AS BIGINT) AS closed, "
    "CAST(sum(coalesce(o.n, 0) - coalesce(c.n, 0)) OVER (PARTITION BY cal.DepartmentName ORDER BY cal.Date) AS BIGINT) AS backlog "
    "FROM cal LEFT JOIN o ON o.DepartmentName IS NOT DISTINCT FROM cal.DepartmentName AND o.Date = cal.Date "
    "LEFT JOIN c ON c.DepartmentName IS NOT DISTINCT FROM cal.DepartmentName AND c.Date = cal.Date"
)
