"""Compression of vectors to short codes, in exact integers.

Vectors of integers are cut into equal consecutive parts. Each part has a codebook, and the
index of its nearest entry, one byte, stands for the part. Codebooks start from the rows
with the smallest ids and are moved to the means of their parts a few times.

Distances need inner products, which matrix multiplication gives fast but in doubles. So
integers are split into limbs, small enough that every product of two limb matrices stays
below 2**53 and is exact; 64-bit integers put them together again. The same rows give the
same codes, however they are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemart.llm.vectors import list_matrix, longest

PARTS = 4
ENTRIES = 256
ROUNDS = 4
STEPS = 1024  # integers for each unit of a component
_CELLS = 1 << 21  # distances held at a time


def limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """Matrices of doubles up to 2**bits in size whose sum is ``x``, the i-th times 2**(bits * i)."""
    found = []
    while x.size and max(-int(x.min()), int(x.max())) > 1 << bits:
        found.append((x & ((1 << bits) - 1)).astype(np.float64))
        x = x >> bits
    return [*found, x.astype(np.float64)]


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of 64-bit integers, exact wherever the result fits 64 bits."""
    bits = (53 - int(a.shape[1]).bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    right = limbs(b, bits)
    for i, x in enumerate(limbs(a, bits)):
        for j, y in enumerate(right):
            if bits * (i + j) < 64:
                total += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of each row's nearest entry (ties: the first) and its squared distance."""
    index, error = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)
    squares = (entries * entries).sum(axis=1)
    step = max(1, _CELLS // max(1, len(entries)))
    for at in range(0, len(rows), step):
        some = rows[at:at + step]
        far = squares - 2 * inner_products(some, entries)
        best = far.argmin(axis=1)
        index[at:at + step] = best
        error[at:at + step] = far[np.arange(len(some)), best] + (some * some).sum(axis=1)
    return index, error


def to_integers(column: pa.ListArray, width: int, steps: int) -> np.ndarray:
    """Components as floor(steps * x). Raises ValueError where distances would not fit 64 bits."""
    found = np.floor(list_matrix(column, width) * steps)
    if 4.0 * np.abs(found).max(initial=0) ** 2 * width >= 2.0 ** 63:
        raise ValueError("vector components are too large for exact 64-bit distances; choose fewer steps")
    return found.astype(np.int64)


def fit_codebooks(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", parts: int = PARTS,
                  entries: int = ENTRIES, rounds: int = ROUNDS, steps: int = STEPS) -> np.ndarray:
    """Codebooks as integers: part x entry x position.

    Vectors must be free of nulls; shorter ones count as ending in zeros, and all do so up
    to a multiple of ``parts``. Entries start as the parts of the rows with the smallest
    keys (null last, ties by vector); fewer rows give fewer entries. An entry that no part
    is nearest to stays as it is. Every round reads the vectors once and sends one sum for
    each entry and task through a shuffle; only the codebooks come to the driver.
    """
    size = -(-longest(vectors, vector) // parts)
    first = vectors.select(vector).orderBy(F.asc_nulls_last(key), vector).limit(entries).toArrow()
    books = to_integers(first[vector], size * parts, steps).reshape(len(first), parts, size).swapaxes(0, 1).copy()
    shape = "part int, entry int, count long, sums array<long>"
    for _ in range(rounds if books.size else 0):
        def add_up(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros_like(books)
            for batch in batches:
                rows = to_integers(batch.column(0), size * parts, steps)
                for p, book in enumerate(books):
                    own = rows[:, p * size:(p + 1) * size]
                    index = nearest(own, book)[0]
                    counts[p] += np.bincount(index, minlength=len(book))
                    order = np.argsort(index, kind="stable")
                    found, starts = np.unique(index[order], return_index=True)
                    if len(found):
                        sums[p, found] += np.add.reduceat(own[order], starts)
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays([
                pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]),
                pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], names=["part", "entry", "count", "sums"])

        found = (
            vectors.select(vector).mapInArrow(add_up, shape)
            .select("part", "entry", "count", F.posexplode("sums").alias("position", "sum"))
            .groupBy("part", "entry", "position").agg(F.sum("sum").alias("sum"), F.sum("count").alias("count")).toPandas()
        )
        books = books.copy()
        books[found["part"], found["entry"], found["position"]] = found["sum"].to_numpy() // found["count"].to_numpy()
    return books


def encode(vector: Column, books: np.ndarray, steps: int = STEPS) -> Column:
    """``code`` (one byte for each part) and ``error`` (squared distance from the decoded vector).

    Vectors must be free of nulls.
    """
    parts, entries, size = books.shape
    if entries > 256:
        raise ValueError("codes of one byte a part allow 256 entries")

    @F.arrow_udf("struct<code: binary, error: long>")
    def code_of(column: pa.Array) -> pa.Array:
        rows = to_integers(column, size * parts, steps)
        found = [nearest(rows[:, p * size:(p + 1) * size], book) for p, book in enumerate(books)]
        codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
        return pa.StructArray.from_arrays(
            [pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(sum(error for _, error in found))],
            names=["code", "error"])

    return code_of(vector)


def decode(codes: np.ndarray, books: np.ndarray) -> np.ndarray:
    """The integer vectors that codes (rows x parts) stand for."""
    return np.concatenate([book[codes[:, p]] for p, book in enumerate(books)], axis=1)
