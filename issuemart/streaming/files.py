"""Landed export files unpacked as a stream, each document exactly once.

The landing zone holds JSON-lines files whose rows are landings: ``file_name``,
``landed_at`` and the untouched ``payload``. The stream reads them with an explicit
schema, at most ``max_files`` files per micro-batch, and ``foreachBatch`` writes each
batch's output into partition ``batch_id=N`` of every table with dynamic partition
overwrite: a batch replayed after a failure rewrites exactly its own partition.

A document (file name and payload) seen in an earlier batch is skipped, so a file that
lands again contributes nothing. The earlier-batch test reads only partitions below the
current batch id, which makes a replayed batch produce the same output as the first try.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from issuemart.plans import issues as I
from issuemart.sources import documents as D
from issuemart.sources.sinks import overwrite_partitions, table_exists

LANDED_FILE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)
DOCUMENTS = "_documents"
QUARANTINE = "quarantine"
BATCH = "batch_id"
TABLES = list(I.SOURCE_TABLE_BUILDERS) + [QUARANTINE]


def landed_stream(spark: SparkSession, landing_dir: str, max_files: int) -> DataFrame:
    return (
        spark.readStream.schema(LANDED_FILE)
        .option("maxFilesPerTrigger", max_files)
        .json(landing_dir)
    )


def _new_documents(spark: SparkSession, batch: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    docs = D.distinct_documents(batch)
    seen_path = out_dir + "/" + DOCUMENTS
    if table_exists(spark, seen_path):
        seen = spark.read.parquet(seen_path).where(F.col(BATCH) < batch_id).select("file_name", "doc_hash")
        docs = docs.join(seen, ["file_name", "doc_hash"], "left_anti")
    return D.classify_documents(docs)


def unpack_batch(spark: SparkSession, batch: DataFrame, out_dir: str, batch_id: int) -> None:
    """Unpack one micro-batch of landings into ``batch_id`` partitions of every table.

    The batch's new documents and their parsed issues are persisted for the duration of
    the batch (their lineage is only this batch's landed files), so each document is
    parsed once for all eight source tables.
    """
    tag = F.lit(batch_id).cast("long").alias(BATCH)
    docs = _new_documents(spark, batch, out_dir, batch_id).select("*", tag).persist()
    issues = D.typed_issues(D.issue_elements(docs.where("valid"), ["file_name"])).persist()
    try:
        overwrite_partitions(docs, out_dir + "/" + DOCUMENTS, [BATCH])
        for name, build in I.SOURCE_TABLE_BUILDERS.items():
            overwrite_partitions(build(issues).select("*", tag), out_dir + "/" + name, [BATCH])
        quarantined = docs.where(~F.col("valid")).select("file_name", "payload", "first_landed_at", BATCH)
        overwrite_partitions(quarantined, out_dir + "/" + QUARANTINE, [BATCH])
    finally:
        issues.unpersist()
        docs.unpersist()


def stream_file_ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                       max_files: int = 100) -> None:
    """Process every landed file not yet processed, then stop (restartable at any point)."""
    query = (
        landed_stream(spark, landing_dir, max_files)
        .writeStream.foreachBatch(lambda df, batch_id: unpack_batch(spark, df, out_dir, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def table_row_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per written table with its row count over all batches.

    Only the partition column is read (a batch that wrote no rows leaves no files).
    """
    frames = []
    for name in TABLES:
        path = out_dir + "/" + name
        if table_exists(spark, path):
            counted = spark.read.schema(f"{BATCH} long").parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
        else:
            counted = spark.range(1).select(F.lit(0).cast("long").alias("row_count"))
        frames.append(counted.select(F.lit(name).alias("table_name"), "row_count"))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
