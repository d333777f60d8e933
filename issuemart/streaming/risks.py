"""The list of open risk events, kept up to date while export files land.

Two bucketed tables hold the running state: each issue's current record, and those that are
open risk events. A batch changes only the buckets of its own issues, and an issue leaves
the list when a newer document closes it or gives it another type. Both tables know which
batches they hold, so a batch replayed after a failure is not applied twice. Every landed
document is kept, under its batch: malformed ones as the quarantine, the others to settle
which of two documents exported at the same time counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuemart.functions import columns as C
from issuemart.functions.timestamps import normalize_timestamp
from issuemart.plans import issues as I
from issuemart.sources import documents as D
from issuemart.sources.buckets import BucketTable
from issuemart.sources.sinks import overwrite_partitions
from issuemart.streaming.files import BATCH, landed_stream

RISK = "risk_event"
DOCUMENTS = "documents"
OUTPUT = ["NaturalKey", "Title", "CurrentStatus", "ImpactsCustomer", "IdentifiedDate", "OwnerCount", "IssueAgeDays", "AgeBucket"]
_ORDER = ["exported_at", "doc_hash", "position", BATCH]
_STATE = ["NaturalKey", "Title", "Type", "CurrentStatus", "ImpactsCustomer", "CreatedDate", "IdentifiedDate", "OwnerCount", "IsOpen"]


def state_tables(spark: SparkSession, out_dir: str) -> tuple[BucketTable, BucketTable]:
    """Current records of all issues, and of the open risk events."""
    return BucketTable(spark, f"{out_dir}/issues", "NaturalKey"), BucketTable(spark, f"{out_dir}/open_risks", "NaturalKey")


def current_of(candidates: DataFrame, documents: DataFrame) -> DataFrame:
    """Each issue's record from the latest exported document; among equal times the greatest text
    wins, and within a document the last element. Texts are only looked up where times are equal."""
    latest = Window.partitionBy("NaturalKey").orderBy(F.desc_nulls_last("exported_at"))
    top = candidates.withColumn("_rank", F.rank().over(latest)).where("_rank = 1").drop("_rank").checkpoint()
    tied = top.groupBy("NaturalKey").agg(F.collect_set(F.struct(BATCH, "doc_hash")).alias("docs")).where(
        F.size(F.array_distinct("docs.doc_hash")) > 1).select(F.explode("docs").alias("doc")).distinct().checkpoint()
    batches = [r[0] for r in tied.select(f"doc.{BATCH}").distinct().collect()]  # at most one row for each batch
    texts = documents.where(F.col(BATCH).isin(batches)).join(tied.select("doc.doc_hash").distinct(), "doc_hash", "left_semi")
    texts = texts.groupBy("doc_hash").agg(F.first("payload").alias("_text"))
    ranked = top.join(texts, "doc_hash", "left") if batches else top.withColumn("_text", F.lit(None).cast("string"))
    values = F.struct(*[c for c in top.columns if c != "NaturalKey"])
    return ranked.groupBy("NaturalKey").agg(F.max_by(values, F.struct("_text", "position")).alias("_v")).select("NaturalKey", "_v.*")


def apply_batch(spark: SparkSession, batch: DataFrame, out_dir: str, batch_id: int) -> None:
    """Take one micro-batch of landings into the documents, the records and the list."""
    docs = D.classify_documents(D.distinct_documents(batch)).withColumn(BATCH, F.lit(batch_id).cast("long"))
    overwrite_partitions(docs, f"{out_dir}/{DOCUMENTS}", [BATCH])
    documents = spark.read.schema(docs.schema).parquet(f"{out_dir}/{DOCUMENTS}")
    exported = normalize_timestamp(F.get_json_object("payload", "$.exported_at")).alias("exported_at")
    valid = documents.where((F.col(BATCH) == batch_id) & F.col("valid")).select("doc_hash", "payload", exported, BATCH)
    elements = D.typed_issues(D.issue_elements(valid, ["doc_hash", "exported_at", BATCH])).where("Id is not null")
    new = I.issue_facts(elements, as_of=F.lit(None).cast("date"), keep=_ORDER).select(*_STATE, *_ORDER).checkpoint()
    ids = new.select("NaturalKey").distinct()
    issues, risks = state_tables(spark, out_dir)
    stored = issues.read()
    if stored is not None:
        new = new.unionByName(stored.join(ids, "NaturalKey", "left_semi"))
    current = current_of(new, documents).select(*_STATE, *_ORDER).checkpoint()
    load = f"batch {batch_id}"
    risks.replace(ids, current.where(F.col("IsOpen") & F.col("Type").eqNullSafe(RISK)), load)
    issues.replace(ids, current, load)


def open_risk_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """The list as it stands, with ages as of the latest creation date of any issue."""
    issues, risks = state_tables(spark, out_dir)
    rows = risks.read()
    if rows is None:
        raise ValueError(f"no batch has been applied to {out_dir}")
    dated = rows.crossJoin(F.broadcast(issues.read().agg(F.max("CreatedDate").alias("_today"))))
    return dated.withColumns({
        "IssueAgeDays": C.clamped_days("IdentifiedDate", "_today"),
        "AgeBucket": C.age_bucket("CurrentStatus", "IdentifiedDate", "_today"),
    }).select(*OUTPUT)


def stream_open_risk_events(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                            max_files: int = 100) -> DataFrame:
    """Apply every landed file not yet applied, then stop; returns the list."""
    query = (
        landed_stream(spark, landing_dir, max_files)
        .writeStream.foreachBatch(lambda df, batch_id: apply_batch(spark, df, out_dir, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return open_risk_events(spark, out_dir)
