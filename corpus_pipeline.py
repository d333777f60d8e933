"""From raw documents to padded training batches, in five stages.

Every stage is a function of the session, the documents that the stage before it kept and
the folder of the tables. ``run`` stores each stage's result as Parquet in the shared
scratch folder and reads it again for the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemart.llm import language, mixing, packing, quality, simhash
from issuemart.llm.jobs import QUALITY_THRESHOLD, SIMHASH_BITS, SIMHASH_WORDS, tokenizer_file
from issuemart.session import scratch_path, shuffle_partitions
from issuemart.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those that no language fits clearly."""
    model = language.fit_languages(docs)
    found = docs.select(F.struct("*").alias("row"), language.predict_language(docs, model).alias("found"))
    return found.where(F.col("found.score") >= LEAST_LANGUAGE_SCORE).select("row.*")


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that read like the ones labelled as bad."""
    model = quality.fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(quality.quality_score(docs, model) >= QUALITY_THRESHOLD)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the smallest id's, then by text.

    Ids may repeat, so a row is told by its id and a hash of its text.
    """
    found = simhash.near_duplicates(docs, shingle=SIMHASH_WORDS, radius=SIMHASH_BITS).checkpoint()
    row = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    first = found.groupBy("group").agg(F.min(row).alias("first"))
    others = found.join(first, "group").where(row != F.col("first")).select(F.col("doc_id").alias("id"), "text_hash").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("text_hash"))
    kept = docs.join(others, same, "left_anti")
    if found.groupBy("doc_id", "text_hash").count().where("count > 1").isEmpty():
        return kept
    return kept.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]).drop("_text")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take sources by weight, repeating documents of the small ones."""
    return mixing.mix(docs, shards=shuffle_partitions(spark))


def pack_batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids in pieces, each with its padded length, batch and slot; batches lie together."""
    packed = packing.packed_documents(docs, tokenizer_file(), scratch_path(spark, "pieces"))
    return packed.sortWithinPartitions("batch", "slot")


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stored = scratch_path(spark, name)
        stage(spark, docs, tables_dir).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
