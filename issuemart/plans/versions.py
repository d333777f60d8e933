"""Issue state over time: a versioned store, month-end snapshots, the state behind each event
and how long issues stay open."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuemart.functions import columns as C
from issuemart.functions.timestamps import normalize_timestamp
from issuemart.operators.sequences import as_of_join
from issuemart.plans import audit as U
from issuemart.plans import issues as I
from issuemart.plans import sqlparts as Q
from issuemart.plans.incremental import MERGED_COLUMNS, flat_deliveries
from issuemart.session import pin_utc, scratch_path
from issuemart.sources.buckets import BucketTable
from issuemart.sources.tables import read_table


# ---------------------------------------------------------------- versioned store

def load_month(store: BucketTable, deliveries: DataFrame, month: str) -> bool:
    """Merge one month's latest deliveries (flat rows, one for each issue) into the store.

    Rows remember the load that first brought their issue and the last one that delivered it.
    They are shuffled once, by bucket, both to meet and to be written.
    """
    versions = store.versions()
    number = F.lit(versions[-1]["version"] + 1 if versions else 1)
    new = deliveries.select(*MERGED_COLUMNS, number.alias("first_version"), number.alias("last_version"))
    values = [c for c in new.columns if c not in ("IssueId", "first_version")]

    def merge(stored: DataFrame | None) -> DataFrame:
        both = new if stored is None else stored.unionByName(new)
        latest = F.max_by(F.struct(*values), "last_version").alias("latest")
        together = both.withColumn("bucket", store.bucket()).repartition("bucket").groupBy("bucket", "IssueId")
        return together.agg(latest, F.min("first_version").alias("first_version")).select(
            "IssueId", "latest.*", "first_version", "bucket")

    return store.rewrite(deliveries, merge, load=month, dealt=True)


def versioned_issue_store(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load all deliveries month by month into a bucketed table, then describe each version read back.

    ``out_dir`` may hold the store of an earlier run: months that it has are not loaded again.
    """
    pin_utc(spark)
    out = out_dir or scratch_path(spark, "issue-store")
    records = read_table(spark, tables_dir, I.RECORDS).where("Id is not null")
    month = F.date_format(F.trunc("received_at", "month"), "yyyy-MM-dd").alias("month")
    columns = [*I.FLAT_SOURCE_FIELDS, "received_at"]
    latest = records.groupBy(month, "Id").agg(F.max_by(F.struct(*columns), "received_at").alias("r")).select("month", "Id", "r.*")
    staged = scratch_path(spark, "months")
    latest.hint("rebalance", "month").write.partitionBy("month").parquet(staged)
    staged_rows = spark.read.schema(latest.schema).parquet(staged)
    months = sorted(r["month"] for r in staged_rows.select("month").distinct().collect())  # one row for each month
    store = BucketTable(spark, out, "IssueId")
    for m in months:
        load_month(store, flat_deliveries(staged_rows.where(F.col("month") == m).drop("month")), m)
    schema = "version int, month date, inserted long, updated long, issues long, closed_issues long"
    described = [
        store.read(v["version"]).agg(
            F.lit(v["version"]).alias("version"), F.lit(v["load"]).cast("date").alias("month"),
            F.count_if(F.col("first_version") == v["version"]).alias("inserted"),
            F.count_if((F.col("last_version") == v["version"]) & (F.col("first_version") < v["version"])).alias("updated"),
            F.count(F.lit(1)).alias("issues"), F.count_if(F.col("SourceStatus") == "closed").alias("closed_issues"))
        for v in store.versions()]
    return reduce(DataFrame.unionByName, described, spark.createDataFrame([], schema))


VERSIONED_ISSUE_STORE_SQL = (
    "WITH r AS (SELECT Id, CAST(date_trunc('month', received_at) AS DATE) AS month, received_at, "
    "any_value(struct_pack(s := issueStatus.Status)) AS st FROM issue_records WHERE Id IS NOT NULL GROUP BY ALL), "
    "m AS (SELECT month, CAST(row_number() OVER (ORDER BY month) AS INTEGER) AS version FROM (SELECT DISTINCT month FROM r)), "
    "f AS (SELECT Id, min(month) AS first FROM r GROUP BY Id), "
    "state AS (SELECT m.version, m.month, r.Id, arg_max(r.st, r.received_at).s AS status FROM m JOIN r ON r.month <= m.month "
    "GROUP BY m.version, m.month, r.Id) "
    "SELECT s.version, s.month, count(*) FILTER (WHERE f.first = s.month) AS inserted, "
    "count(*) FILTER (WHERE f.first < s.month AND EXISTS (SELECT 1 FROM r WHERE r.Id = s.Id AND r.month = s.month)) AS updated, "
    "count(*) AS issues, count(*) FILTER (WHERE s.status = 'closed') AS closed_issues "
    "FROM state s JOIN f ON f.Id = s.Id GROUP BY s.version, s.month"
)


# ---------------------------------------------------------------- month-end snapshots

def monthly_open_issue_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The issues open at each month's end, as their deliveries up to then describe them.

    Each issue has one row for every month with a delivery, carried forward until its next one.
    """
    pin_utc(spark)
    records = read_table(spark, tables_dir, I.RECORDS).where("Id is not null")
    state = F.struct(
        "Type", C.default_status("issueStatus.Status").alias("CurrentStatus"),
        C.element_count("owners").cast("long").alias("OwnerCount"),
        normalize_timestamp("DateIdentified").cast("date").alias("identified"))
    month = F.trunc("received_at", "month")
    known = records.groupBy("Id", month.alias("month")).agg(F.max_by(state, "received_at").alias("s"))
    last = records.agg(F.add_months(F.max(month), 1).alias("end"))
    following = F.lead("month").over(Window.partitionBy("Id").orderBy("month"))  # one row for each month at most
    spans = known.withColumn("until", following).crossJoin(F.broadcast(last)).where("s.CurrentStatus <> 'closed'")
    months = F.sequence("month", F.add_months(F.coalesce("until", "end"), -1), F.expr("INTERVAL 1 MONTH"))
    open_ = spans.select("Id", "s.*", F.explode(months).alias("m")).withColumn("month_end", F.last_day("m"))
    return open_.select(
        "month_end", F.col("Id").alias("IssueId"), "Type", "CurrentStatus", "OwnerCount",
        C.clamped_days("identified", "month_end").alias("IssueAgeDays"),
        C.age_bucket("CurrentStatus", "identified", "month_end").alias("AgeBucket"))


MONTHLY_OPEN_ISSUE_SNAPSHOT_SQL = (
    "WITH m AS (SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(received_at)), max(received_at), "
    "INTERVAL 1 MONTH)) AS DATE)) AS month_end FROM issue_records WHERE Id IS NOT NULL), "
    "s AS (SELECT m.month_end, r.*, CAST(" + Q.ts("DateIdentified") + " AS DATE) AS i FROM m JOIN issue_records r "
    "ON r.Id IS NOT NULL AND r.received_at < m.month_end + INTERVAL 1 DAY "
    "QUALIFY row_number() OVER (PARTITION BY m.month_end, r.Id ORDER BY r.received_at DESC) = 1), "
    "a AS (SELECT *, coalesce(issueStatus.Status, 'raised') AS st, " + Q.days("i", "month_end") + " AS age FROM s) "
    "SELECT month_end, Id AS IssueId, Type, st AS CurrentStatus, CAST(coalesce(len(owners), 0) AS BIGINT) AS OwnerCount, "
    + Q.clamp("age") + " AS IssueAgeDays, CASE WHEN age <= 7 THEN 'New (<7 Days)' WHEN age <= 30 THEN 'Stale (8-30 Days)' "
    "ELSE 'Critical (>30 Days)' END AS AgeBucket FROM a WHERE st <> 'closed'"
)


# ---------------------------------------------------------------- events and the state at their time

def events_with_issue_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each audit event with the status and number of owners that its issue had at that moment."""
    pin_utc(spark)
    events = U.first_deliveries(read_table(spark, tables_dir, U.AUDIT)).select("event_seq", "IssueId", "event", "event_time")
    records = read_table(spark, tables_dir, I.RECORDS).where("Id is not null")
    versions = records.groupBy(F.col("Id").alias("IssueId"), F.col("received_at").alias("valid_from")).agg(
        F.max("issueStatus.Status").alias("SourceStatus"), F.max(C.element_count("owners")).cast("long").alias("OwnerCount"))
    return as_of_join(events, versions, "IssueId", "event_time", "valid_from", ["SourceStatus", "OwnerCount"])


EVENTS_WITH_ISSUE_STATE_SQL = (
    "WITH e AS (" + U.AUDIT_DEDUP_SQL + "), v AS (SELECT Id, received_at, max(issueStatus.Status) AS st, "
    "max(coalesce(len(owners), 0)) AS n FROM issue_records WHERE Id IS NOT NULL GROUP BY Id, received_at) "
    "SELECT event_seq, IssueId, event, event_time, v.received_at AS valid_from, v.st AS SourceStatus, CAST(v.n AS BIGINT) AS OwnerCount "
    "FROM e ASOF LEFT JOIN v ON e.IssueId = v.Id AND e.event_time >= v.received_at"
)


# ---------------------------------------------------------------- time to close

def time_to_close_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per issue type, the estimated share of issues still open after so many days.

    Issues that are still open count as at risk for as long as they have lasted (the
    product-limit estimate). Windows run over days, not issues.
    """
    facts = I.load_facts(spark, tables_dir).where("IdentifiedDate is not null")
    closed = F.col("CurrentStatus") == C.CLOSED
    lasted = facts.where(~closed | F.col("ResolutionDate").isNotNull()).select(
        "Type", F.when(closed, F.col("DaysToResolve")).otherwise(F.col("IssueAgeDays")).alias("day"), closed.alias("closed"))
    days = lasted.groupBy("Type", "day").agg(F.count(F.lit(1)).alias("issues"), F.count_if("closed").alias("closed"))
    later = Window.partitionBy("Type").orderBy(F.desc("day"))
    risk = days.withColumn("at_risk", F.sum("issues").over(later)).where("closed > 0")
    left = F.product(1 - F.col("closed") / F.col("at_risk")).over(Window.partitionBy("Type").orderBy("day"))
    return risk.select("Type", "day", "at_risk", "closed", left.alias("still_open"))


TIME_TO_CLOSE_CURVES_SQL = (
    Q.FACT_CTES + ", l AS (SELECT Type, CASE WHEN CurrentStatus = 'closed' THEN DaysToResolve ELSE IssueAgeDays END AS day, "
    "CurrentStatus = 'closed' AS c FROM fact WHERE IdentifiedDate IS NOT NULL AND (CurrentStatus <> 'closed' OR ResolutionDate IS NOT NULL)), "
    "d AS (SELECT a.Type, a.day, (SELECT count(*) FROM l b WHERE b.Type IS NOT DISTINCT FROM a.Type AND b.day >= a.day) AS at_risk, "
    "count(*) AS closed FROM l a WHERE c GROUP BY a.Type, a.day) "
    "SELECT Type, day, at_risk, closed, product(1 - closed / at_risk) OVER (PARTITION BY Type ORDER BY day) AS still_open FROM d"
)
