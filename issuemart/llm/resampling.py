"""Importance resampling: draw documents so that they read like a target's texts.

Features are runs of words, hashed to buckets. A bucket is worth the logarithm of how much
more frequent it is in the target than in the documents, and a document weighs the sum of
its features. Adding Gumbel noise to the weights and taking the highest sums draws without
replacement, in proportion to the weights' exponentials.

A feature's bucket is the CRC-32 checksum of its UTF-8 bytes. Distinct features of equal
length form a matrix of bytes, and the checksums of all its rows advance together, column
by column.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemart.operators.modeling import with_dense_key

RUN = 1  # words of a feature at most
BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
STEPS = 1000  # integers for each unit of a logarithm
BYTES_AT_ONCE = 1 << 23

# Upper-case ASCII letters become lower-case; what is neither an ASCII letter, a digit nor beyond ASCII, a space.
_WORDS = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(0x80)) + bytes(range(0x80, 0x100))
# How a checksum advances by one byte, from the checksums of single bytes.
_ADVANCE = np.array([zlib.crc32(bytes([255 - b])) ^ 0xFF000000 for b in range(256)], np.uint32)
_ONES = np.uint32(0xFFFFFFFF)


def checksums(features: list[bytes]) -> np.ndarray:
    """The unsigned CRC-32 of each feature."""
    lengths = np.fromiter(map(len, features), np.int64, len(features))
    found = np.empty(len(features), np.uint32)
    order = np.argsort(lengths, kind="stable")
    sizes, starts = np.unique(lengths[order], return_index=True)
    for size, own in zip(sizes, np.split(order, starts[1:]), strict=bool(len(sizes))):
        rows = np.frombuffer(b"".join([features[i] for i in own]), np.uint8).reshape(len(own), size)
        crc = np.full(len(own), _ONES)
        for column in rows.T:
            crc = _ADVANCE[(crc ^ column) & 0xFF] ^ (crc >> np.uint32(8))
        found[own] = crc ^ _ONES
    return found


def bucketed(texts: pa.Array, run: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For some texts (as bytes) at a time: words of each, features of each, and all features' buckets."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    cuts = [0, *np.flatnonzero(np.diff(ends // BYTES_AT_ONCE)) + 1, len(texts)]
    for start, end in zip(cuts, cuts[1:], strict=False):
        words = [(t or b"").translate(_WORDS).split() for t in texts[start:end].to_pylist()]
        features = words if run == 1 else [
            w + [b" ".join(w[i:i + n]) for n in range(2, run + 1) for i in range(len(w) - n + 1)] for w in words]
        which, distinct = pd.factorize(np.array([f for own in features for f in own], object))
        found = (checksums(list(distinct)) % buckets).astype(np.int64)[which]
        yield *(np.fromiter(map(len, x), np.int64, len(x)) for x in (words, features)), found


def bucket_counts(rows: DataFrame, text: str = "text", run: int = RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for *_, found in bucketed(batch.column(0), run, buckets):
                total += np.bincount(found, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    counted = rows.select(F.col(text).cast("binary")).mapInArrow(count, "bucket long, n long")
    counted = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()  # one row for each bucket at most
    total = np.zeros(buckets, np.int64)
    total[counted["bucket"]] = counted["n"]
    return total


def bucket_gains(docs: np.ndarray, target: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """What a feature of each bucket adds to a weight: the logarithm of its share of the target's
    features over its share of the documents', each bucket counted once more than found."""
    all_docs, all_target = float(docs.sum() + len(docs)), float(target.sum() + len(target))
    return np.array([math.floor(steps * math.log((t + 1) * all_docs / ((s + 1) * all_target)))
                     for s, t in zip(docs.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(text: Column, gains: np.ndarray, run: int = RUN) -> Column:
    """``n_words``, ``n_features`` and ``weight`` of a whole text; all are 0 for a null or empty one."""
    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weight_of(texts: pa.Array) -> pa.Array:
        found = [np.zeros((3, 0), np.int64)]
        for n_words, n_features, buckets in bucketed(texts, run, len(gains)):
            sums = np.concatenate([[0], np.cumsum(gains[buckets])])
            ends = np.cumsum(n_features)
            found.append(np.stack([n_words, n_features, sums[ends] - sums[ends - n_features]]))
        return pa.StructArray.from_arrays(list(map(pa.array, np.concatenate(found, axis=1))),
                                          names=["n_words", "n_features", "weight"])

    return weight_of(text.cast("binary"))


def gumbel_noise(key: str, seed: int = SEED, steps: int = STEPS) -> Column:
    """Noise that only depends on the seed and a row's key (null: as if empty)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    return F.floor(-steps * F.log(-F.log(share)))


def score(docs: DataFrame, target: DataFrame, text: str = "text", key: str = "doc_id", run: int = RUN,
          buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """``row`` (the input row as a struct) with ``n_words``, ``n_features``, ``weight`` and ``score``.

    ``target`` holds the texts to resemble under the same column name. Counts cover all
    texts of both. An empty target or no documents leave every bucket its smoothed share.
    """
    gains = bucket_gains(*(bucket_counts(rows, text, run, buckets) for rows in (docs, target)))
    rows = docs.select(F.struct("*").alias("row"), weigh(F.col(text), gains, run).alias("w"), gumbel_noise(key, seed).alias("noise"))
    return rows.select("row", "w.*", (F.col("w.weight") + F.col("noise")).alias("score"))


def rank(scored: DataFrame, key: str = "doc_id", percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """Add ``rank`` from 1 to the drawn rows of ``scored``, null for all others.

    Drawn are ``percent`` in a hundred (rounded down) of the rows with ``least_words`` words,
    by score, then by key (null first). Rows are sorted over all partitions, with all the columns they
    carry, and pass through the shared checkpoint folder.
    """
    fits = F.col("n_words") >= least_words
    order = F.struct(~fits, -F.col("score"), F.col(f"row.{key}"))
    ranked = with_dense_key(scored.withColumn("_order", order), "_order", "_place").drop("_order")
    drawn = ranked.where(fits).count() * percent // 100
    place = F.col("_place")
    return ranked.withColumn("rank", F.when(place <= drawn, place)).drop("_place")


def resample(docs: DataFrame, target: DataFrame, text: str = "text", key: str = "doc_id",
             percent: int = PERCENT, least_words: int = LEAST_WORDS, **settings) -> DataFrame:
    """The drawn documents themselves. Only scores and keys are sorted, not the texts; rows that
    share a key and a score with the last one drawn come too. ``settings`` are those of :func:`score`."""
    scored = score(docs, target, text, key, **settings)
    id_ = F.col(f"row.{key}")
    narrow = scored.select(F.struct(id_.alias(key)).alias("row"), "n_words", "score")
    last = rank(narrow, key, percent, least_words).where("rank is not null").orderBy(F.desc("rank")).select("score", f"row.{key}").first()
    if last is None:
        return docs.limit(0)
    tied = (F.col("score") == last[0]) & (id_.isNull() if last[1] is None else id_.isNull() | (id_ <= last[1]))
    return scored.where((F.col("n_words") >= least_words) & ((F.col("score") > last[0]) | tied)).select("row.*")
