"""Jobs that apply the operators to whole tables: ``documents``, ``pages``, ``embeddings``, ``labels``,
``benchmark``.

Each takes the session and the folder of the tables. Tokenizer files come from the folder
that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemart.llm import (codes, forest, html, kmeans_tree, language, mixing, packing, quality, resampling, sharding,
                           simhash, tokens, topk, vectors)
from issuemart.session import checkpoint_dir, scratch_path
from issuemart.sources.tables import read_table

QUALITY_THRESHOLD = 0.7
SIMHASH_WORDS, SIMHASH_BITS = 3, 2
SHARDS = 16
SALTS = 16


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def is_held_out(key: str = "doc_id") -> Column:
    """A quarter of the documents, by a checksum of their id, never takes part in training."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string")), F.lit(4)) == 2, F.lit(False))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language as learned from the labelled ones outside the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.fit_languages(docs.where(~is_held_out()))
    found = docs.select("doc_id", is_held_out().alias("held_out"), language.predict_language(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html.extract_text(pages).select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as a token table; position, length and checksum of each, read back from it."""
    folder = scratch_path(spark, "tokens")
    tokens.write_tokens(read_table(spark, tables_dir, "documents"), folder, tokenizer_file())
    return tokens.read_tokens(spark, folder)


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every 50th one, by the inner product of 1/256 steps."""
    rows = read_table(spark, tables_dir, "embeddings").where(vectors.is_finite("embedding"))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    rows = rows.select("vec_id", steps.alias("vector"))
    return topk.top_matches(rows, rows.where("vec_id % 50 = 0"), k=5)


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources by weight."""
    plan = mixing.plan_mix(read_table(spark, tables_dir, "documents"), shards=SHARDS)
    taken = (F.size("shards") * F.col("size")).alias("taken")
    return plan.select("doc_id", "size", "source_size", "target", taken, "source", "shards")


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings."""
    return forest.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability of being good text, learned from labels outside the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    model = quality.fit_quality(docs, labels.where(~is_held_out()))
    scored = docs.select("doc_id", is_held_out().alias("held_out"), quality.quality_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def link_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash."""
    docs = read_table(spark, tables_dir, "documents")
    found = simhash.near_duplicates(docs, shingle=SIMHASH_WORDS, radius=SIMHASH_BITS)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token ids of every piece of every document, with its padded length, batch and slot."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.packed_documents(docs, tokenizer_file(), scratch_path(spark, "pieces")).withColumnRenamed("length", "n_tokens")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents on 16 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(docs, shards=SHARDS).select(
        "row.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def search_embedding_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings found of every 20th one, by inner product."""
    rows = read_table(spark, tables_dir, "embeddings")
    return kmeans_tree.nearest_vectors(rows, rows.where("vec_id % 20 = 0"), k=20)


def compress_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, their errors alone and by label, and the codebooks' checksum."""
    rows = read_table(spark, tables_dir, "embeddings").where(vectors.is_finite("embedding"))
    books = codes.fit_codebooks(rows)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    checkpoint_dir(spark)
    coded = rows.select("vec_id", "label", codes.encode(F.col("embedding"), books).alias("found"))
    coded = coded.select("vec_id", "label", F.lower(F.hex("found.code")).alias("code"), "found.error").checkpoint()
    # Any label may be on very many rows, so rows and sums meet on the label and a salt.
    sums = coded.groupBy(F.col("label").alias("known")).agg(F.sum("error").alias("label_error"))
    sums = sums.withColumn("dealt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = coded.withColumn("salt", F.pmod(F.xxhash64("vec_id", "code"), F.lit(SALTS)).cast("int"))
    together = salted.join(sums, F.col("label").eqNullSafe(F.col("known")) & (F.col("salt") == F.col("dealt")))
    return together.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def resample_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of the longer documents that a draw towards the benchmark's texts takes, in order."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = resampling.score(docs, read_table(spark, tables_dir, "benchmark"))
    scored = scored.select(F.struct("row.doc_id").alias("row"), "n_words", "n_features", "weight", "score")
    checkpoint_dir(spark)
    return resampling.rank(scored.checkpoint()).select("row.doc_id", "n_features", "weight", "score", "rank")
