"""Data-quality reports over deliveries and current records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemart.functions import columns as C
from issuemart.functions.timestamps import normalize_timestamp
from issuemart.operators.quality import check_foreign_key, check_unique, null_profile, required_field_counts
from issuemart.plans import issues as I
from issuemart.plans.audit import FIRST_DELIVERY_CTE, load_events
from issuemart.plans import sqlparts as Q
from issuemart.session import pin_utc
from issuemart.sources.tables import read_table


def check_unique_issue_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue ids delivered in more than one row: rows and distinct delivery times."""
    pin_utc(spark)
    records = read_table(spark, tables_dir, I.RECORDS).select("Id", "received_at").where(F.col("Id").isNotNull())
    return check_unique(records, ["Id"], "received_at")


CHECK_UNIQUE_ISSUE_IDS_SQL = (
    "SELECT Id, count(*) AS rows, count(DISTINCT received_at) AS versions FROM issue_records "
    "WHERE Id IS NOT NULL GROUP BY Id HAVING count(*) > 1"
)


def check_modifier_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored issues whose modifier id is unknown to the person dimension."""
    people = I.dim_person(spark, tables_dir)
    stored = read_table(spark, tables_dir, "issue_current").select("IssueId", "ModifiedBy_UserId")
    return check_foreign_key(stored, people, "ModifiedBy_UserId", "SourceUserId").select(
        "IssueId", "ModifiedBy_UserId"
    )


CHECK_MODIFIER_FOREIGN_KEY_SQL = Q.FACT_CTES + (
    " SELECT IssueId, ModifiedBy_UserId FROM issue_current WHERE ModifiedBy_UserId IS NOT NULL "
    "AND ModifiedBy_UserId NOT IN (SELECT SourceUserId FROM people)"
)


def check_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and unusable values of the mandatory CreatedAt and Title fields."""
    cur = I.load_current(spark, tables_dir, ["RaisedAtTimestamp", "Title"])
    return required_field_counts(
        cur,
        {
            "CreatedAt": (F.col("RaisedAtTimestamp"), normalize_timestamp("RaisedAtTimestamp").isNotNull()),
            "Title": (F.col("Title"), F.regexp_replace("Title", r"\s", "") != ""),
        },
    )


CHECK_REQUIRED_FIELDS_SQL = (
    "WITH " + Q.CURRENT_RECORDS_CTE + " SELECT 'CreatedAt' AS column_name, count(*) FILTER (WHERE RaisedAtTimestamp IS NULL) AS null_count, "
    "count(*) FILTER (WHERE " + Q.ts("RaisedAtTimestamp") + " IS NULL) AS unusable_count FROM cur "
    "UNION ALL SELECT 'Title', count(*) FILTER (WHERE Title IS NULL), "
    "count(*) FILTER (WHERE Title IS NULL OR regexp_replace(Title, '\\s', '', 'g') = '') FROM cur"
)


def issue_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and nulls for every flat source column of current records."""
    return null_profile(I.src_issues(spark, tables_dir))


ISSUE_NULL_PROFILE_SQL = (
    "WITH s AS (" + I.SRC_ISSUES_SQL + ") "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM s"
        for c in ["IssueId", "Title", "Type", "CreatedAt", "DateIdentified", "DateOccurred", "Details",
                  "ImpactsCustomer", "IsExternalIssue", "SourceStatus", "ModifiedBy_UserId", "ModifiedBy_Name",
                  "ModifiedBy_Email"]
    )
)


def unpack_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current issue, the element count of each child array and of attribute values."""
    cur = I.load_current(
        spark, tables_dir, ["owners", "contributors", "departments", "tags", "attachments", "events", "CustomAttributeData"]
    )
    return cur.select(
        F.col("Id").alias("IssueId"),
        *[C.element_count(a).alias(a + "_n") for a in ["owners", "contributors", "departments", "tags", "attachments", "events"]],
        C.map_non_null_count("CustomAttributeData").alias("attributes_n"),
    )


UNPACK_RECONCILIATION_SQL = (
    "WITH " + Q.CURRENT_RECORDS_CTE + " SELECT Id AS IssueId, "
    + ", ".join(f"CAST(coalesce(len({a}), 0) AS INTEGER) AS {a}_n" for a in
                ["owners", "contributors", "departments", "tags", "attachments", "events"])
    + ", CAST(coalesce(len(list_filter(map_values(CustomAttributeData), lambda x: x IS NOT NULL)), 0) AS INTEGER) AS attributes_n FROM cur"
)


def attribute_key_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each attribute key first and last appeared and how widely it is used."""
    pin_utc(spark)
    records = read_table(spark, tables_dir, I.RECORDS).select("Id", "received_at", "CustomAttributeData")
    entries = records.where(F.col("Id").isNotNull()).select(
        "Id", "received_at", F.explode("CustomAttributeData").alias("AttributeKey", "v")
    ).where(F.col("v").isNotNull())
    return entries.groupBy("AttributeKey").agg(
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count_distinct("Id").alias("issues"),
        F.count_distinct("v").alias("distinct_values"),
    )


ATTRIBUTE_KEY_DRIFT_SQL = (
    "SELECT k AS AttributeKey, min(received_at) AS first_received_at, max(received_at) AS last_received_at, "
    "count(DISTINCT Id) AS issues, count(DISTINCT v) AS distinct_values FROM ("
    "SELECT Id, received_at, unnest(map_keys(CustomAttributeData)) AS k, unnest(map_values(CustomAttributeData)) AS v "
    "FROM issue_records WHERE Id IS NOT NULL) WHERE v IS NOT NULL GROUP BY k"
)


def audit_orphan_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit events whose issue id is null or matches no delivered issue."""
    first = load_events(spark, tables_dir).select("event_seq", "IssueId", "received_at")
    known = read_table(spark, tables_dir, I.RECORDS).select(F.col("Id").alias("IssueId")).where(
        F.col("IssueId").isNotNull()
    ).distinct()
    orphans = first.where(F.col("IssueId").isNull()).unionByName(
        first.where(F.col("IssueId").isNotNull()).join(known, "IssueId", "left_anti")
    )
    return orphans.select("event_seq", "IssueId", F.col("received_at").alias("first_received_at"))


AUDIT_ORPHAN_EVENTS_SQL = (
    "WITH " + FIRST_DELIVERY_CTE + ", f AS (SELECT event_seq, IssueId, received_at AS first_received_at FROM ev) "
    "SELECT event_seq, IssueId, first_received_at FROM f "
    "WHERE IssueId IS NULL OR IssueId NOT IN (SELECT Id FROM issue_records WHERE Id IS NOT NULL)"
)


def attribute_value_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per attribute key and arrival month, how often each value text occurs and its share.

    Shows when a key's value vocabulary changes (new bands, renamed priorities). Counts
    are aggregated first; the share divides by the (key, month) total, computed over
    the aggregated rows, whose number follows the distinct values, not the deliveries.
    """
    pin_utc(spark)
    records = read_table(spark, tables_dir, I.RECORDS).select("Id", "received_at", "CustomAttributeData")
    entries = records.where(F.col("Id").isNotNull()).select(
        F.trunc(F.to_date("received_at"), "month").alias("month"),
        F.explode("CustomAttributeData").alias("AttributeKey", "AttributeValue"),
    ).where(F.col("AttributeValue").isNotNull())
    counts = entries.groupBy("AttributeKey", "month", "AttributeValue").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("AttributeKey", "month").agg(F.sum("rows").alias("_total"))
    return counts.join(totals, ["AttributeKey", "month"]).select(
        "AttributeKey", "month", "AttributeValue", "rows", (F.col("rows") / F.col("_total")).alias("share")
    )


ATTRIBUTE_VALUE_DRIFT_SQL = (
    "WITH e AS (SELECT CAST(date_trunc('month', received_at) AS DATE) AS month, unnest(map_keys(CustomAttributeData)) AS k, "
    "unnest(map_values(CustomAttributeData)) AS v FROM issue_records WHERE Id IS NOT NULL), "
    "c AS (SELECT k, month, v, count(*) AS rows FROM e WHERE v IS NOT NULL GROUP BY k, month, v) "
    "SELECT k AS AttributeKey, month, v AS AttributeValue, rows, rows / sum(rows) OVER (PARTITION BY k, month) AS share FROM c"
)


def delivery_lag_by_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery batch, the hours between each issue's latest event and its arrival.

    Large lags show exports that arrive stale. Repeated rows count once; deliveries without
    a usable event time have no lag.
    """
    pin_utc(spark)
    records = read_table(spark, tables_dir, I.RECORDS).where(F.col("Id").isNotNull())
    latest = F.array_max(F.transform("events", lambda e: normalize_timestamp(e["timestamp"])))
    deliveries = records.groupBy("source_file", "Id", "received_at").agg(F.max(latest).alias("latest"))
    lag = (F.unix_micros("received_at") - F.unix_micros("latest")) / F.lit(3.6e9)
    return deliveries.withColumn("lag", lag).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count("lag").alias("timed"), F.min("lag").alias("min_lag_hours"),
        F.avg("lag").alias("mean_lag_hours"), F.max("lag").alias("max_lag_hours"))


DELIVERY_LAG_BY_SOURCE_FILE_SQL = (
    "WITH e AS (SELECT source_file, Id, received_at, unnest(CASE WHEN len(events) > 0 THEN events ELSE [NULL] END) AS ev "
    "FROM issue_records WHERE Id IS NOT NULL), "
    "d AS (SELECT source_file, Id, received_at, max(" + Q.ts("ev.timestamp") + ") AS latest FROM e GROUP BY 1, 2, 3), "
    "l AS (SELECT source_file, date_diff('microsecond', latest, CAST(received_at AS TIMESTAMP)) / 3.6e9 AS lag FROM d) "
    "SELECT source_file, count(*) AS deliveries, count(lag) AS timed, min(lag) AS min_lag_hours, avg(lag) AS mean_lag_hours, "
    "max(lag) AS max_lag_hours FROM l GROUP BY source_file"
)
