"""Packing by optimal length buckets.

Sequences are padded to the length of their bucket. Dynamic programming over the histogram
of all lengths places a given number of bucket boundaries so that padding is least. Inside
each bucket, as many sequences form a batch as fit the token budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from issuemart.llm.tokens import END_IDS, encoder, read_definition

MAX_LENGTH = 4096
BUCKETS = 16
BUDGET = 1 << 16  # tokens of a batch, padding included
TEXTS_AT_ONCE = 256
IDS_AT_ONCE = 1 << 19


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The bucket lengths, ascending, that minimise padding.

    ``lengths`` are distinct and ascending. Takes len(lengths)**2 * buckets steps at most.
    Fewer boundaries come back where fewer already avoid all padding.
    """
    n = len(lengths)
    rows, tokens = (np.concatenate([[0], np.cumsum(x)]) for x in (counts, counts * lengths))
    # cost[j]: least padding of the first j lengths; the last bucket starts after from_[k][j].
    cost = np.concatenate([[0], lengths * rows[1:] - tokens[1:]]).astype(np.float64)
    from_ = [np.zeros(n + 1, int)]
    while len(from_) < min(buckets, n) and cost[n] > 0:
        new, best = cost.copy(), np.zeros(n + 1, int)
        for j in range(1, n + 1):
            options = cost[:j] + lengths[j - 1] * (rows[j] - rows[:j]) - (tokens[j] - tokens[:j])
            best[j] = options.argmin()
            new[j] = options[best[j]]
        cost = new
        from_.append(best)
    found, j = [], n
    for starts in reversed(from_):
        if j:
            found.append(int(lengths[j - 1]))
            j = starts[j]
    return found[::-1]


def pack(sequences: DataFrame, length: str = "length", buckets: int = BUCKETS, budget: int = BUDGET) -> DataFrame:
    """``row`` (the input row as a struct), ``bucket_length``, ``batch`` and ``slot`` of each sequence.

    Batches are formed where the rows lie, so each task may leave one batch a bucket short;
    ``sortWithinPartitions("batch", "slot")`` brings a batch together without a shuffle.
    ``sequences`` is read twice and should be a stored table. A sequence longer than the
    budget is a batch of its own; one with a null length is as long as an empty one.
    """
    size = F.coalesce(F.col(length), F.lit(0)).cast("int")
    histogram = sequences.groupBy(size.alias("length")).count().orderBy("length").toPandas()
    bounds = np.array(best_boundaries(histogram["length"].to_numpy(np.int64), histogram["count"].to_numpy(), buckets))
    rows = sequences.select(F.struct("*").alias("row"), size.alias("length"))

    @F.pandas_udf("bucket_length int, batch long, slot int")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        filled = np.zeros(len(bounds), np.int64)
        rows_each = np.maximum(1, budget // np.maximum(1, bounds))
        task = TaskContext.get().partitionId() << 40
        for lengths in batches:
            bucket = np.searchsorted(bounds, lengths.to_numpy())
            order = np.argsort(bucket, kind="stable")
            counts = np.bincount(bucket, minlength=len(bounds))
            at = np.empty(len(bucket), np.int64)
            at[order] = np.arange(len(bucket)) - np.repeat(np.cumsum(counts) - counts, counts)
            at += filled[bucket]
            filled += counts
            yield pd.DataFrame({"bucket_length": bounds[bucket], "slot": at % rows_each[bucket],
                                "batch": task + at // rows_each[bucket] * len(bounds) + bucket})[
                                    ["bucket_length", "batch", "slot"]]

    return rows.withColumn("place", place("length")).select("row", "place.*")


def encoded_pieces(docs: DataFrame, tokenizer_file: str, text: str = "text", key: str = "doc_id",
                   max_length: int = MAX_LENGTH) -> DataFrame:
    """Token ids of every whole text and an end id, in pieces of at most ``max_length``:
    ``doc_id``, ``piece`` from 0, ``length``, ``ids``. A null text has only the end id. Ids are
    little-endian 32-bit integers in bytes, as training code maps them and Spark stores them
    fastest; :func:`token_ids` makes them arrays."""
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))

    def pieces(doc_ids: pa.Array, sizes: list[int], ids: list[np.ndarray]) -> pa.RecordBatch:
        """The pieces of some documents, whose ids follow each other."""
        counts = -(-np.array(sizes) // max_length)
        row = np.repeat(np.arange(len(sizes)), counts)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        length = np.minimum(max_length, np.array(sizes)[row] - piece * max_length)
        ends = 4 * np.cumsum(length)
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        return pa.record_batch({
            "doc_id": doc_ids.take(pa.array(row)),
            "piece": pa.array(piece, pa.int32()),
            "length": pa.array(length, pa.int32()),
            "ids": pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(np.concatenate(ids))]),
        })

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value)
        for batch in batches:
            texts = batch.column("text")
            some = (t for at in range(0, len(batch), TEXTS_AT_ONCE) for t in texts.slice(at, TEXTS_AT_ONCE).to_pylist())
            at, total, sizes, held = 0, 0, [], []
            for ids in encode(some):
                sizes.append(len(ids) + 1)
                held += [ids, END_IDS]
                total += len(ids)
                if total >= IDS_AT_ONCE or at + len(sizes) == len(batch):
                    yield pieces(batch.column("doc_id").slice(at, len(sizes)), sizes, held)
                    at, total, sizes, held = at + len(sizes), 0, [], []
        encode.forget()

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, length int, ids binary")


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def token_ids(column: pa.Array) -> pa.Array:
    """Ids stored as little-endian 32-bit integers, as an array."""
    offsets = np.concatenate([[0], np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False) // 4)])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), np.frombuffer(b"".join(column.to_pylist()), "<i4"))


def packed_documents(docs: DataFrame, tokenizer_file: str, stored: str, **settings) -> DataFrame:
    """The pieces of all documents with ``bucket_length``, ``batch`` and ``slot``.

    Texts are encoded once, into the new folder ``stored``. ``settings`` are those of :func:`pack`.
    """
    encoded_pieces(docs, tokenizer_file).write.option("compression", "lz4").parquet(stored)
    packed = pack(docs.sparkSession.read.parquet(stored), **settings)
    return packed.select("row.*", "bucket_length", "batch", "slot")
