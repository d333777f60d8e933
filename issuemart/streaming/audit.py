"""The audit feed as a stream: first deliveries, per-issue running state and a
watermarked hourly volume.

The jobs keep their state in Structured Streaming's checkpointed state store, so a
query stopped at any point resumes from its checkpoint without repeating or losing
events. Updated rows of each micro-batch go to partition ``batch_id=N`` of an output
table (dynamic overwrite, so a replayed batch rewrites only its own partition); the
final value of a key is its row from the greatest batch id. The first two keep exact
state for every key; the hourly volume remembers events only as long as they can count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from issuemart.functions.timestamps import normalize_timestamp
from issuemart.operators.modeling import earliest_per_key, latest_per_key
from issuemart.sources.sinks import overwrite_partitions

AUDIT_EVENT = T.StructType(
    [
        T.StructField("event_seq", T.LongType()),
        T.StructField("IssueId", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("by", T.StructType([T.StructField("Id", T.StringType()),
                                          T.StructField("FriendlyName", T.StringType())])),
        T.StructField("carrier", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
BATCH = "batch_id"
_CONTENT = ["IssueId", "event", "timestamp", "by", "carrier"]
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep large per-key state on local disk (RocksDB) unless a provider was chosen."""
    if not spark.conf.get(STATE_PROVIDER, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(STATE_PROVIDER):
        spark.conf.set(STATE_PROVIDER, ROCKSDB)


def audit_stream(spark: SparkSession, landing_dir: str, max_files: int) -> DataFrame:
    """Landed audit files (Parquet) in arrival order, at most ``max_files`` per batch."""
    return spark.readStream.schema(AUDIT_EVENT).option("maxFilesPerTrigger", max_files).parquet(landing_dir)


def _run(spark: SparkSession, frame: DataFrame, out_dir: str, checkpoint: str) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch.withColumn(BATCH, F.lit(batch_id).cast("long")), out_dir, [BATCH], deal=False)

    use_disk_backed_state(spark)
    query = (
        frame.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def first_delivery_stream(events: DataFrame) -> DataFrame:
    """Running earliest delivery per event_seq; ties go to the most complete copy.

    A minimum is associative, so the result does not depend on batch boundaries.
    """
    return earliest_per_key(events, "event_seq", "received_at", [*_CONTENT, "received_at"], prefer_complete=True)


def stream_audit_dedup(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                       max_files: int = 100) -> DataFrame:
    """One row per event_seq from its earliest delivery, maintained as streaming state."""
    _run(spark, first_delivery_stream(audit_stream(spark, landing_dir, max_files)), out_dir, checkpoint)
    stored = spark.read.parquet(out_dir).withColumn("actor", F.col("by.Id"))
    final = latest_per_key(stored, "event_seq", BATCH, ["IssueId", "event", "timestamp", "actor", "carrier", "received_at"])
    return final.select(
        "event_seq", "IssueId", "event", normalize_timestamp("timestamp").alias("event_time"), "actor", "carrier", "received_at"
    )


def latest_issue_state(events: DataFrame) -> DataFrame:
    """Per issue: latest event (ties by greatest event_seq), event count, closed seen.

    ``events`` holds one row per event_seq.
    """
    timed = events.select(
        "event_seq", "IssueId", "event", normalize_timestamp("timestamp").alias("event_time")
    )
    kept = timed.where(F.col("IssueId").isNotNull() & F.col("event_time").isNotNull())
    return kept.groupBy("IssueId").agg(
        F.max_by(F.struct("event", "event_time"), F.struct("event_time", "event_seq")).alias("_l"),
        F.count(F.lit(1)).alias("events"),
        F.max(F.coalesce(F.col("event") == F.lit("closed"), F.lit(False))).alias("closed_seen"),
    ).select("IssueId", F.col("_l.event").alias("last_event"), F.col("_l.event_time").alias("last_event_time"),
             "events", "closed_seen")


def stream_latest_issue_state(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                              max_files: int = 100) -> DataFrame:
    """Each issue's latest known event from the audit stream.

    The stream keeps every event's earliest delivery; issues are summed up from those.
    """
    _run(spark, first_delivery_stream(audit_stream(spark, landing_dir, max_files)), out_dir, checkpoint)
    final = latest_per_key(spark.read.parquet(out_dir), "event_seq", BATCH, ["IssueId", "event", "timestamp"])
    return latest_issue_state(final)


def hourly_volume_stream(events: DataFrame, lateness_hours: int) -> DataFrame:
    """Hourly event counts per event name, without events that came too late.

    An event counts if it arrived within ``lateness_hours`` after its hour ended. That is
    judged by its own ``received_at``, so the result doesn't depend on how files are grouped
    into micro-batches. Copies of an event that count lie close together, so the watermark
    on arrival can forget old events; what stays is one count for each hour and name.
    """
    timed = events.withColumn("event_time", normalize_timestamp("timestamp")).where(
        F.col("event_seq").isNotNull() & F.col("event_time").isNotNull()
    )
    span = F.expr(f"INTERVAL {lateness_hours + 1} HOURS")
    on_time = timed.where(F.col("received_at") <= F.date_trunc("hour", "event_time") + span)
    once = on_time.withWatermark("received_at", f"{lateness_hours + 1} hours").dropDuplicatesWithinWatermark(["event_seq"])
    return once.groupBy(F.window("event_time", "1 hour"), "event").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("window.start").alias("window_start"), "event", "n"
    )


def stream_hourly_volume(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                         max_files: int = 100, lateness_hours: int = 2) -> DataFrame:
    """Hourly event volume of the audit stream; returns the final counts."""
    _run(spark, hourly_volume_stream(audit_stream(spark, landing_dir, max_files), lateness_hours), out_dir, checkpoint)
    final = latest_per_key(spark.read.parquet(out_dir).withColumn(
        "_k", F.struct("window_start", "event")), "_k", BATCH)
    return final.select("window_start", "event", "n")
