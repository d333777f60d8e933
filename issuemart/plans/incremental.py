"""Incremental loading: high-water marks, batch partitions, merges and version history.

A load reads only rows that arrived after the stored mark, writes its results, and only
then stores the next mark, so a failed run leaves the mark where it was and the next run
picks the same rows up again. Marks are written to a new table folder per run instead of
overwriting the table they were read from; merged tables lie in buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemart.functions.timestamps import normalize_timestamp
from issuemart.operators.modeling import latest_per_key
from issuemart.operators.quality import check_unique, required_field_counts
from issuemart.operators.sequences import with_neighbours
from issuemart.plans import audit as U
from issuemart.plans import issues as I
from issuemart.plans import sqlparts as Q
from issuemart.session import pin_utc, scratch_path
from issuemart.sources.buckets import BucketTable
from issuemart.sources.schemas import FLAT_ISSUE_COLUMNS
from issuemart.sources.sinks import overwrite_partitions, write_parquet_table
from issuemart.sources.tables import read_table

MARKS = "load_marks"
CURRENT = "issue_current"


# ---------------------------------------------------------------- marks

def stored_mark(marks: DataFrame, source: str) -> str | None:
    """The stored mark of one source (a single scalar from the one-row-per-source table).

    Taking it to the driver as a literal lets the delta filter reach the Parquet scan,
    where row groups entirely at or before the mark are skipped. It travels as text in the
    session's time zone: a Python datetime would pass through the host's.
    """
    row = marks.where(F.col("source") == source).select(F.col("mark_at").cast("string")).first()
    return None if row is None else row[0]


def _at(df: DataFrame, column: str, mark: str) -> Column:
    """The mark as a literal of the column's own type."""
    return F.lit(mark).cast(df.schema[column].dataType)


def after_mark(df: DataFrame, column: str, mark: str | None) -> DataFrame:
    return df if mark is None else df.where(F.col(column) > _at(df, column, mark))


def advanced_marks(marks: DataFrame, source: str, new_mark, run_id: int) -> DataFrame:
    """The marks table with one source's mark moved forward, or set first (others unchanged).

    ``new_mark`` is a one-row DataFrame with column ``mark_at`` (null keeps the old mark; a
    source without either gets no row).
    """
    old = marks.where(F.col("source") == source).select("mark_at")
    moved = old.unionByName(new_mark.select(F.col("mark_at").cast(marks.schema["mark_at"].dataType)))
    moved = moved.agg(F.max("mark_at").alias("mark_at")).where("mark_at is not null").select(
        F.lit(source).alias("source"),
        "mark_at",
        F.lit(run_id).cast("long").alias("run_id"),
        F.current_timestamp().cast(marks.schema["updated_at"].dataType).alias("updated_at"),
    )
    return marks.where(F.col("source") != source).unionByName(moved)


def store_marks(marks: DataFrame, path: str) -> str:
    return write_parquet_table(marks.coalesce(1), path)


def _read_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MARKS, raw=True)


def _next_run(marks: DataFrame, source: str) -> int:
    row = marks.where(F.col("source") == source).select("run_id").first()
    return 1 if row is None or row[0] is None else int(row[0]) + 1


# ---------------------------------------------------------------- issue deliveries after the mark

def incremental_extract(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Issue deliveries received after the stored mark, with the next mark on every row.

    The delta is written first; the advanced marks table is written only after that
    succeeded. Returns the written delta.
    """
    pin_utc(spark)
    out = out_dir or scratch_path(spark, "extract")
    marks = _read_marks(spark, tables_dir)
    mark = stored_mark(marks, I.RECORDS)
    records = read_table(spark, tables_dir, I.RECORDS, raw=True).select("Id", "source_file", "received_at")
    delta = after_mark(records, "received_at", mark)
    next_mark = delta.agg(F.max("received_at").alias("mark_at"))
    rows = delta.crossJoin(F.broadcast(next_mark.select(F.col("mark_at").alias("next_mark"))))
    written = write_parquet_table(rows, out + "/delta")
    store_marks(advanced_marks(marks, I.RECORDS, next_mark, _next_run(marks, I.RECORDS)), out + "/" + MARKS)
    result = spark.read.parquet(written)
    return result.select(
        "Id", "source_file", F.col("received_at").cast("timestamp"), F.col("next_mark").cast("timestamp")
    )


INCREMENTAL_EXTRACT_SQL = (
    "WITH m AS (SELECT mark_at FROM load_marks WHERE source = 'issue_records'), "
    "d AS (SELECT Id, source_file, received_at FROM issue_records WHERE received_at > (SELECT mark_at FROM m)) "
    "SELECT Id, source_file, received_at, (SELECT max(received_at) FROM d) AS next_mark FROM d"
)


# ---------------------------------------------------------------- merging flat issue state

def flat_deliveries(records: DataFrame) -> DataFrame:
    """Deliveries flattened as the source issue table, with LoadedAt = received_at."""
    return I.src_issues_from(records.withColumnRenamed("received_at", "LoadedAt"), extra=["LoadedAt"])


MERGED_COLUMNS = FLAT_ISSUE_COLUMNS + ["LoadedAt"]


def merge_latest(stored: DataFrame, updates: DataFrame, key: str = "IssueId", version: str = "LoadedAt") -> DataFrame:
    """Keep, per key, the row with the newest version; the stored row wins ties.

    Equal to applying the updates one at a time in version order (each replaces the
    stored row only when that one is missing or older), hence idempotent and independent
    of batch order. One aggregation over the union: partial results combine map-side,
    so a key updated many times costs one row per partition before the shuffle.
    """
    cols = [c for c in MERGED_COLUMNS if c != key]
    both = stored.select(key, *cols, F.lit(1).alias("_stored")).unionByName(
        updates.select(key, *cols, F.lit(0).alias("_stored"))
    )
    return (
        both.groupBy(key)
        .agg(F.max_by(F.struct(*cols), F.struct(F.col(version), F.col("_stored"))).alias("_m"))
        .select(key, "_m.*")
    )


def replace_children(stored_children: DataFrame, new_children: DataFrame, replaced_keys: DataFrame,
                     key: str = "IssueId") -> DataFrame:
    """Child rows after an upsert: an updated parent's children are replaced as a set.

    Stored children of replaced parents are dropped (so removed owners do not linger) and
    the parents' new children are added; other parents keep theirs.
    """
    keys = replaced_keys.select(key).distinct()
    kept = stored_children.join(keys, key, "left_anti")
    fresh = new_children.join(keys, key, "left_semi")
    return kept.unionByName(fresh)


def replaced_keys(stored: DataFrame, merged: DataFrame, key: str = "IssueId", version: str = "LoadedAt") -> DataFrame:
    """Keys whose merged row differs from the stored one (new or newer)."""
    old = stored.select(key, F.col(version).alias("_old"))
    return merged.join(old, key, "left").where(
        F.col("_old").isNull() | (F.col(version) > F.col("_old"))
    ).select(key)


def current_store(spark: SparkSession, tables_dir: str, path: str) -> BucketTable:
    """The bucketed issue state under ``path``; a new one takes over the plain stored table."""
    store = BucketTable(spark, path, "IssueId")
    if not store.versions():
        stored = read_table(spark, tables_dir, CURRENT, raw=True).select(*MERGED_COLUMNS)
        store.replace(stored, stored, "take over")
    return store


def merge_into(store: BucketTable, updates: DataFrame, load: str) -> None:
    """Merge updates by version into the buckets that hold their keys (see merge_latest)."""
    store.rewrite(updates, lambda stored: merge_latest(stored, updates), load)


def upsert_issue_current(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         stored_owners_path: str | None = None) -> DataFrame:
    """Upsert the latest delivery of every issue into the stored flat issue state.

    The state lies in a bucketed table below ``out_dir``, of which only the buckets with
    delivered issues are rewritten. The owner child rows of replaced issues are swapped as
    a set in a new owner table (``stored_owners_path`` names the previous one; none means empty).
    """
    pin_utc(spark)
    out = out_dir or scratch_path(spark, "upsert")
    records = read_table(spark, tables_dir, I.RECORDS, raw=True)
    latest = I.current_records(records.select("Id", *I.FLAT_SOURCE_FIELDS, "owners", "received_at"))
    updates = flat_deliveries(latest)
    store = current_store(spark, tables_dir, out + "/" + CURRENT)
    stored = store.read()
    merge_into(store, updates, f"upsert {len(store.versions())}")
    merged = store.read()
    replaced = replaced_keys(stored, merged)
    new_owners = I.src_owners_from(latest)
    stored_owners = (
        spark.read.parquet(stored_owners_path) if stored_owners_path
        else spark.createDataFrame([], new_owners.schema)
    )
    write_parquet_table(replace_children(stored_owners, new_owners, replaced), out + "/src_Owners")
    return merged.select(*MERGED_COLUMNS[:-1], F.col("LoadedAt").cast("timestamp"))


_MERGE_SQL = (
    "u AS ({updates}), s AS (SELECT *, 1 AS st FROM issue_current), "
    "b AS (SELECT IssueId, Title, Type, CreatedAt, DateIdentified, DateOccurred, Details, ImpactsCustomer, "
    "IsExternalIssue, SourceStatus, ModifiedBy_UserId, ModifiedBy_Name, ModifiedBy_Email, LoadedAt, st FROM s "
    "UNION ALL SELECT *, 0 FROM u) "
    "SELECT IssueId, Title, Type, CreatedAt, DateIdentified, DateOccurred, Details, ImpactsCustomer, IsExternalIssue, "
    "SourceStatus, ModifiedBy_UserId, ModifiedBy_Name, ModifiedBy_Email, LoadedAt FROM b "
    "QUALIFY row_number() OVER (PARTITION BY IssueId ORDER BY LoadedAt DESC, st DESC) = 1"
)
_FLAT_SQL = (
    "SELECT Id AS IssueId, Title, Type, RaisedAtTimestamp AS CreatedAt, DateIdentified, DateOccurred, Details, "
    "ImpactsCustomer, IsExternalIssue, issueStatus.Status AS SourceStatus, modifiedByUser.Id AS ModifiedBy_UserId, "
    "modifiedByUser.FriendlyName AS ModifiedBy_Name, modifiedByUser.Email AS ModifiedBy_Email, received_at AS LoadedAt "
)

UPSERT_ISSUE_CURRENT_SQL = "WITH " + Q.CURRENT_RECORDS_CTE + ", " + _MERGE_SQL.format(updates=_FLAT_SQL + "FROM cur")


def incremental_issue_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the deliveries received after the stored mark into the stored issue state.

    Steps: land the delta untouched (partitioned by this run), quarantine delta rows
    without an Id, validate Id uniqueness and the required CreatedAt and Title, merge
    into the buckets that hold delivered issues (``out_dir`` may have them from earlier
    runs), and only then store the advanced mark. Returns the merged table.
    """
    pin_utc(spark)
    out = out_dir or scratch_path(spark, "merge")
    marks = _read_marks(spark, tables_dir)
    mark = stored_mark(marks, I.RECORDS)
    run_id = _next_run(marks, I.RECORDS)
    records = read_table(spark, tables_dir, I.RECORDS, raw=True)
    landed_path = overwrite_partitions(
        after_mark(records, "received_at", mark).withColumn("run_id", F.lit(run_id).cast("long")),
        out + "/landed",
        ["run_id"],
    )
    landed = spark.read.parquet(landed_path).where(F.col("run_id") == run_id).drop("run_id")
    write_parquet_table(landed.where(F.col("Id").isNull()), out + "/quarantine")
    delta = flat_deliveries(landed.where(F.col("Id").isNotNull()))
    latest = latest_per_key(delta, "IssueId", "LoadedAt")
    write_parquet_table(validation_report(delta, latest), out + "/validation")
    store = current_store(spark, tables_dir, out + "/" + CURRENT)
    next_mark = landed.agg(F.max("received_at").alias("mark_at"))
    merge_into(store, latest, f"after {mark} up to {next_mark.first()[0]}")
    store_marks(advanced_marks(marks, I.RECORDS, next_mark, run_id), out + "/" + MARKS)
    merged = store.read()
    return merged.select(*MERGED_COLUMNS[:-1], F.col("LoadedAt").cast("timestamp"))


def validation_report(delta: DataFrame, latest: DataFrame) -> DataFrame:
    """Checks of one merge batch: ids delivered more than once at different times, and
    the required CreatedAt and Title of the rows that will be merged."""
    dupes = check_unique(delta.select("IssueId", "LoadedAt").distinct(), ["IssueId"]).agg(
        F.count(F.lit(1)).alias("violations")
    ).select(F.lit("IssueId versions").alias("check"), "violations")
    required = required_field_counts(
        latest,
        {
            "CreatedAt": (F.col("CreatedAt"), normalize_timestamp("CreatedAt").isNotNull()),
            "Title": (F.col("Title"), F.regexp_replace("Title", r"\s", "") != ""),
        },
    ).select(F.concat(F.lit("required "), "column_name").alias("check"), F.col("unusable_count").alias("violations"))
    return dupes.unionByName(required)


INCREMENTAL_ISSUE_MERGE_SQL = (
    "WITH d AS (SELECT * FROM issue_records WHERE Id IS NOT NULL AND received_at > "
    "(SELECT mark_at FROM load_marks WHERE source = 'issue_records') "
    "QUALIFY row_number() OVER (PARTITION BY Id ORDER BY received_at DESC) = 1), "
    + _MERGE_SQL.format(updates=_FLAT_SQL + "FROM d")
)


# ---------------------------------------------------------------- audit events after the mark

def loaded_before(raw: DataFrame, delta: DataFrame, mark) -> DataFrame:
    """Event ids of the delta that already had a delivery at or before the mark.

    Only history rows whose event_seq can occur in the delta are read (a range filter
    that skips Parquet row groups below the delta's least id), and they are matched
    against the delta's distinct ids, the small side, so the history is probed rather
    than shuffled.
    """
    low = delta.agg(F.min("event_seq")).first()[0]
    history = raw.where(F.col("received_at") <= _at(raw, "received_at", mark))
    if low is not None:
        history = history.where(F.col("event_seq") >= F.lit(low))
    keys = delta.select("event_seq").distinct()
    return history.select("event_seq").join(keys, "event_seq", "left_semi").distinct()


AUDIT_COLUMNS = ["event_seq", "IssueId", "event", "event_time", "actor_id", "actor_name", "carrier", "received_at"]


def audit_log_incremental_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audit events first received after the stored mark, written by UTC event date.

    An event with any delivery at or before the mark was loaded before and is left out;
    the rest are taken from their earliest delivery. The table is partitioned by load run
    and event date (null dates in their own partition) and written with dynamic partition
    overwrite: a rerun replaces only its own partitions, and late events leave those of
    their date from earlier loads alone. The mark moves afterwards. Returns this run's events.
    """
    pin_utc(spark)
    out = out_dir or scratch_path(spark, "audit_load")
    marks = _read_marks(spark, tables_dir)
    mark = stored_mark(marks, U.AUDIT)
    raw = read_table(spark, tables_dir, U.AUDIT, raw=True)
    delta = after_mark(raw, "received_at", mark)
    fresh = delta if mark is None else delta.join(loaded_before(raw, delta, mark), "event_seq", "left_anti")
    events = U.first_deliveries(fresh.withColumn("received_at", F.col("received_at").cast("timestamp"))).select(
        "event_seq", "IssueId", "event", "event_time", F.col("actor").alias("actor_id"), "actor_name",
        "carrier", "received_at",
    )
    table = out + "/audit_events"
    run = _next_run(marks, U.AUDIT)
    dated = events.withColumns({"load_run": F.lit(run), "event_date": F.to_date("event_time")})
    overwrite_partitions(dated, table, ["load_run", "event_date"])
    next_mark = after_mark(raw, "received_at", mark).agg(F.max("received_at").alias("mark_at"))
    store_marks(advanced_marks(marks, U.AUDIT, next_mark, run), out + "/" + MARKS)
    return spark.read.schema(dated.schema).parquet(table).where(F.col("load_run") == run).select(*AUDIT_COLUMNS)


AUDIT_LOG_INCREMENTAL_LOAD_SQL = (
    "WITH m AS (SELECT mark_at FROM load_marks WHERE source = 'audit_log'), "
    "old AS (SELECT DISTINCT event_seq FROM audit_log WHERE received_at <= (SELECT mark_at FROM m)), "
    "f AS (SELECT * FROM audit_log WHERE received_at > (SELECT mark_at FROM m) AND event_seq NOT IN (SELECT event_seq FROM old)), "
    + U.FIRST_DELIVERY_CTE.replace("FROM audit_log", "FROM f")
    + " SELECT event_seq, IssueId, event, " + Q.ts("ts_text") + " AS event_time, by_s.Id AS actor_id, "
    "by_s.FriendlyName AS actor_name, carrier, received_at FROM ev"
)


# ---------------------------------------------------------------- delivery batches

def rerun_batch_partition(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          rerun: str | None = None) -> DataFrame:
    """Write deliveries partitioned by batch (source_file), then rerun one batch.

    Dynamic partition overwrite replaces only the rerun batch's partition, so the table
    still holds exactly the delivered rows. ``rerun`` defaults to the latest batch.
    Returns per-batch row counts and arrival span, read back from the written table.
    """
    pin_utc(spark)
    out = out_dir or scratch_path(spark, "batches")
    records = read_table(spark, tables_dir, I.RECORDS, raw=True)
    table = overwrite_partitions(records, out + "/deliveries", ["source_file"])
    batch = rerun or records.agg(F.max("source_file")).first()[0]
    if batch is not None:
        overwrite_partitions(records.where(F.col("source_file") == batch), table, ["source_file"])
    written = spark.read.schema(records.schema).parquet(table)  # else batch names that look like numbers become numbers
    return written.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("received_at").cast("timestamp").alias("first_received_at"),
        F.max("received_at").cast("timestamp").alias("last_received_at"),
    )


RERUN_BATCH_PARTITION_SQL = (
    "SELECT source_file, count(*) AS row_count, min(received_at) AS first_received_at, "
    "max(received_at) AS last_received_at FROM issue_records GROUP BY source_file"
)


# ---------------------------------------------------------------- version history

def issue_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered version of an issue as a validity interval with status changes."""
    pin_utc(spark)
    records = read_table(spark, tables_dir, I.RECORDS).where(F.col("Id").isNotNull())
    versions = records.groupBy("Id", "received_at").agg(
        F.max(F.col("issueStatus.Status")).alias("SourceStatus")
    )
    linked = with_neighbours(versions, "Id", "received_at", ["SourceStatus"])
    return linked.select(
        "Id",
        F.col("received_at").alias("valid_from"),
        F.col("next_received_at").alias("valid_to"),
        F.col("next_received_at").isNull().alias("is_current"),
        "SourceStatus",
        (F.col("is_first") | ~F.col("SourceStatus").eqNullSafe(F.col("prev_SourceStatus"))).alias("status_changed"),
    )


ISSUE_VERSION_HISTORY_SQL = (
    "WITH v AS (SELECT Id, received_at, max(issueStatus.Status) AS SourceStatus FROM issue_records "
    "WHERE Id IS NOT NULL GROUP BY Id, received_at) "
    "SELECT Id, received_at AS valid_from, lead(received_at) OVER w AS valid_to, lead(received_at) OVER w IS NULL AS is_current, "
    "SourceStatus, CASE WHEN row_number() OVER w = 1 THEN true ELSE SourceStatus IS DISTINCT FROM lag(SourceStatus) OVER w END "
    "AS status_changed FROM v WINDOW w AS (PARTITION BY Id ORDER BY received_at)"
)


def issue_ownership_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per issue: deliveries, how often its owner set changed from the previous delivery,
    and how many owner ids were added and removed in total.

    Owner sets are the distinct non-null owner ids of each delivery; consecutive
    deliveries are paired with the chunked neighbour operator, so an issue delivered
    very often does not serialise a task.
    """
    pin_utc(spark)
    records = read_table(spark, tables_dir, I.RECORDS).where(F.col("Id").isNotNull())
    ids = F.filter(F.transform("owners", lambda o: o["user"]["Id"]), lambda x: x.isNotNull())
    owner_set = F.array_sort(F.array_distinct(F.coalesce(ids, F.array().cast("array<string>"))))
    versions = records.groupBy("Id", "received_at").agg(F.max(owner_set).alias("owner_ids"))
    paired = with_neighbours(versions, "Id", "received_at", ["owner_ids"])
    added = F.when(~F.col("is_first"), F.size(F.array_except("owner_ids", "prev_owner_ids"))).otherwise(0)
    removed = F.when(~F.col("is_first"), F.size(F.array_except("prev_owner_ids", "owner_ids"))).otherwise(0)
    steps = paired.select("Id", "is_first", added.alias("added"), removed.alias("removed"))
    return steps.groupBy("Id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if((F.col("added") > 0) | (F.col("removed") > 0)).alias("ownership_changes"),
        F.sum("added").cast("long").alias("owners_added"),
        F.sum("removed").cast("long").alias("owners_removed"),
    )


ISSUE_OWNERSHIP_CHANGES_SQL = (
    "WITH v AS (SELECT Id, received_at, max(list_sort(list_distinct(coalesce(list_filter(list_transform(owners, "
    "lambda o: o.user.Id), lambda x: x IS NOT NULL), [])))) AS s FROM issue_records WHERE Id IS NOT NULL GROUP BY Id, received_at), "
    "p AS (SELECT Id, s, lag(s) OVER (PARTITION BY Id ORDER BY received_at) AS prev, "
    "row_number() OVER (PARTITION BY Id ORDER BY received_at) AS rn FROM v), "
    "d AS (SELECT Id, CASE WHEN rn = 1 THEN 0 ELSE len(list_filter(s, lambda x: NOT list_contains(prev, x))) END AS a, "
    "CASE WHEN rn = 1 THEN 0 ELSE len(list_filter(prev, lambda x: NOT list_contains(s, x))) END AS r FROM p) "
    "SELECT Id, count(*) AS deliveries, count(*) FILTER (WHERE a > 0 OR r > 0) AS ownership_changes, "
    "CAST(sum(a) AS BIGINT) AS owners_added, CAST(sum(r) AS BIGINT) AS owners_removed FROM d GROUP BY Id"
)
