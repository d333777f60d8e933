"""Audit-feed analytics: each event (``event_seq``) is taken from its earliest delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuemart.functions.timestamps import normalize_timestamp
from issuemart.operators.modeling import earliest_per_key
from issuemart.operators.sessions import assign_sessions
from issuemart.plans import sqlparts as Q
from issuemart.session import pin_utc
from issuemart.sources.tables import read_table

AUDIT = "audit_log"
SESSION_GAP_SECONDS = 30 * 60
LATE_AFTER_SECONDS = 60 * 60
WINDOW_LATENESS_SECONDS = 2 * 60 * 60
TOP_ACTORS = 10


def first_deliveries(audit: DataFrame) -> DataFrame:
    """One row per event_seq from its earliest delivery, with normalised time and actor.

    Re-deliveries and exact repeats collapse in a ``min_by`` aggregate that combines
    map-side, so a burst of repeats never lands in one task. Copies delivered at the
    same earliest time resolve to the most complete one (fewest nulls), then by value.
    """
    first = earliest_per_key(
        audit.select("event_seq", "IssueId", "event", "timestamp", "by", "carrier", "received_at"),
        "event_seq",
        "received_at",
        ["IssueId", "event", "timestamp", "by", "carrier", "received_at"],
        prefer_complete=True,
    )
    return first.select(
        "event_seq",
        "IssueId",
        "event",
        normalize_timestamp("timestamp").alias("event_time"),
        F.col("by.Id").alias("actor"),
        F.col("by.FriendlyName").alias("actor_name"),
        "carrier",
        "received_at",
    )


def load_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return first_deliveries(read_table(spark, tables_dir, AUDIT))


# First delivery of each event: earliest arrival, then the copy with fewest nulls, then
# the smallest values (nulls first, as Spark orders structs).
FIRST_DELIVERY_CTE = (
    "ev AS (SELECT event_seq, IssueId, event, \"timestamp\" AS ts_text, \"by\" AS by_s, carrier, received_at "
    "FROM audit_log WHERE event_seq IS NOT NULL QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY received_at, "
    "(IssueId IS NULL)::INT + (event IS NULL)::INT + (\"timestamp\" IS NULL)::INT + (\"by\" IS NULL)::INT "
    "+ (carrier IS NULL)::INT, IssueId NULLS FIRST, event NULLS FIRST, \"timestamp\" NULLS FIRST, "
    "\"by\".Id NULLS FIRST, \"by\".FriendlyName NULLS FIRST, carrier NULLS FIRST) = 1)"
)
EVENTS_CTE = (
    FIRST_DELIVERY_CTE + ", "
    "events AS (SELECT event_seq, IssueId, event, " + Q.ts("ts_text") + " AS event_time, by_s.Id AS actor, "
    "by_s.FriendlyName AS actor_name, carrier, received_at FROM ev)"
)


def _hours(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3.6e9)


def daily_active_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct actors and issues touched per UTC day, and the event count."""
    ev = load_events(spark, tables_dir).where(F.col("event_time").isNotNull())
    return ev.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count_distinct("actor").alias("actors"),
        F.count_distinct("IssueId").alias("issues"),
        F.count(F.lit(1)).alias("events"),
    )


DAILY_ACTIVE_ACTORS_SQL = (
    "WITH " + EVENTS_CTE + " SELECT CAST(event_time AS DATE) AS event_date, count(DISTINCT actor) AS actors, "
    "count(DISTINCT IssueId) AS issues, count(*) AS events FROM events WHERE event_time IS NOT NULL GROUP BY 1"
)


def approx_daily_active_actors(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct actors per UTC day (HyperLogLog++, ``rsd`` relative std. error).

    Sketches merge map-side, so the cost per day is a fixed-size sketch, not a set of ids.
    """
    ev = load_events(spark, tables_dir).where(F.col("event_time").isNotNull())
    return ev.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"), F.approx_count_distinct("actor", rsd).alias("actors_est")
    )


def approx_delivery_delay_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Estimated median, 90th and 99th percentile delivery delay (seconds) per event name.

    ``percentile_approx`` keeps a bounded quantile summary per group; with
    ``accuracy`` 10000 each answer's rank is within 0.01% of the count.
    """
    ev = load_events(spark, tables_dir).where(F.col("event_time").isNotNull())
    delay = (F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(1e6)
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return ev.groupBy("event").agg(F.count(F.lit(1)).alias("events"), q.alias("_q")).select(
        "event", "events", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def top_event_actors(spark: SparkSession, tables_dir: str, n: int = TOP_ACTORS) -> DataFrame:
    """The ``n`` actors with most events (ties by actor id) and their share of all events.

    Counting combines map-side; the top-n is a per-partition take-ordered merge, so only
    ``n`` rows per partition move.
    """
    ev = load_events(spark, tables_dir).where(F.col("actor").isNotNull())
    counts = ev.groupBy("actor").agg(F.count(F.lit(1)).alias("events"))
    total = ev.agg(F.count(F.lit(1)).alias("_total"))
    top = counts.orderBy(F.desc("events"), F.asc("actor")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("events"), F.asc("actor"))))
    return ranked.crossJoin(F.broadcast(total)).select(
        F.col("rank").cast("int").alias("rank"), "actor", "events", (F.col("events") / F.col("_total")).alias("share")
    )


TOP_EVENT_ACTORS_SQL = (
    "WITH " + EVENTS_CTE + ", c AS (SELECT actor, count(*) AS events FROM events WHERE actor IS NOT NULL GROUP BY actor) "
    "SELECT CAST(row_number() OVER (ORDER BY events DESC, actor) AS INTEGER) AS rank, actor, events, "
    "events / (SELECT sum(events) FROM c) AS share FROM c ORDER BY events DESC, actor LIMIT 10"
)


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC event day: events, late arrivals (over one hour) and the longest delay in hours."""
    ev = load_events(spark, tables_dir).where(F.col("event_time").isNotNull())
    delay_h = _hours(F.col("received_at"), F.col("event_time"))
    return ev.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(delay_h * 3600 > LATE_AFTER_SECONDS).alias("late"),
        F.max(delay_h).alias("max_delay_hours"),
    )


LATE_EVENT_REPORT_SQL = (
    "WITH " + EVENTS_CTE + " SELECT CAST(event_time AS DATE) AS event_date, count(*) AS events, "
    "count(*) FILTER (WHERE received_at > event_time + INTERVAL 1 HOUR) AS late, "
    "max((epoch_us(received_at) - epoch_us(event_time)) / 3600000000.0) AS max_delay_hours "
    "FROM events WHERE event_time IS NOT NULL GROUP BY 1"
)


def event_volume_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly event counts per event name; events arriving over two hours after their
    window closed are counted as late instead."""
    ev = load_events(spark, tables_dir).where(F.col("event_time").isNotNull())
    start = F.date_trunc("hour", "event_time")
    late = F.unix_micros("received_at") > F.unix_micros(start) + F.lit((3600 + WINDOW_LATENESS_SECONDS) * 1_000_000)
    return ev.groupBy(start.alias("window_start"), "event").agg(
        F.count_if(~late).alias("n"), F.count_if(late).alias("late")
    )


EVENT_VOLUME_WINDOWS_SQL = (
    "WITH " + EVENTS_CTE + " SELECT date_trunc('hour', event_time) AS window_start, event, "
    "count(*) FILTER (WHERE received_at <= date_trunc('hour', event_time) + INTERVAL 3 HOUR) AS n, "
    "count(*) FILTER (WHERE received_at > date_trunc('hour', event_time) + INTERVAL 3 HOUR) AS late "
    "FROM events WHERE event_time IS NOT NULL GROUP BY 1, 2"
)


def actor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity sessions per actor, split by more than 30 minutes without events."""
    ev = load_events(spark, tables_dir).where(F.col("actor").isNotNull() & F.col("event_time").isNotNull())
    sessions = assign_sessions(ev.select("actor", "event_time", "IssueId"), "actor", "event_time", SESSION_GAP_SECONDS)
    return sessions.groupBy("actor", "session_no").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("IssueId").alias("issues"),
    ).drop("session_no")


ACTOR_SESSIONS_SQL = (
    "WITH " + EVENTS_CTE + ", e AS (SELECT actor, event_time, IssueId, "
    "CASE WHEN lag(event_time) OVER (PARTITION BY actor ORDER BY event_time) IS NULL "
    "OR event_time - lag(event_time) OVER (PARTITION BY actor ORDER BY event_time) > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS nw "
    "FROM events WHERE actor IS NOT NULL AND event_time IS NOT NULL), "
    "s AS (SELECT *, sum(nw) OVER (PARTITION BY actor ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM e) "
    "SELECT actor, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events, "
    "count(DISTINCT IssueId) AS issues FROM s GROUP BY actor, sid"
)


def latest_issue_state_from(events: DataFrame) -> DataFrame:
    """Per issue: latest event (ties by greatest event_seq), its time, count, closed seen."""
    ev = events.where(F.col("IssueId").isNotNull() & F.col("event_time").isNotNull())
    return ev.groupBy("IssueId").agg(
        F.max_by(F.struct("event", "event_time"), F.struct("event_time", "event_seq")).alias("_l"),
        F.count(F.lit(1)).alias("events"),
        F.max(F.coalesce(F.col("event") == F.lit("closed"), F.lit(False))).alias("closed_seen"),
    ).select("IssueId", F.col("_l.event").alias("last_event"), F.col("_l.event_time").alias("last_event_time"),
             "events", "closed_seen")


def latest_issue_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each issue's latest known audit event, event count and whether it was ever closed."""
    return latest_issue_state_from(load_events(spark, tables_dir))


LATEST_ISSUE_STATE_SQL = (
    "WITH " + EVENTS_CTE + " SELECT IssueId, arg_max({'e': event}, (event_time, event_seq)).e AS last_event, "
    "max(event_time) AS last_event_time, count(*) AS events, bool_or(coalesce(event = 'closed', false)) AS closed_seen "
    "FROM events WHERE IssueId IS NOT NULL AND event_time IS NOT NULL GROUP BY IssueId"
)


def audit_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit feed with one row per event from its first delivery."""
    ev = load_events(spark, tables_dir)
    return ev.select("event_seq", "IssueId", "event", "event_time", "actor", "carrier", "received_at")


AUDIT_DEDUP_SQL = (
    "WITH " + EVENTS_CTE + " SELECT event_seq, IssueId, event, event_time, actor, carrier, received_at FROM events"
)
