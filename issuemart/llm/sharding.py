"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard has many points on a ring of 64-bit hashes, and a key belongs to the shard of
the next point clockwise. A shard takes no more rows than its even share; keys that find it
full continue clockwise to the next shard with room. So counts differ by one at most, and
another shard moves little beyond what it takes over.

Keys are ordered inside each arc between two points, in parallel. Only the number of keys in
each arc goes to the driver, which settles how many of them continue where.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from issuemart.session import checkpoint_dir

POINTS = 256  # of each shard


def ring(shards: int, points: int = POINTS) -> tuple[np.ndarray, np.ndarray]:
    """Ascending positions of all points (signed 64 bits), and their shards."""
    at = np.array([xxhash.xxh64_intdigest(f"{s}/{p}") for s in range(shards) for p in range(points)], np.uint64)
    order = np.argsort(at.view(np.int64), kind="stable")
    return at.view(np.int64)[order], np.repeat(np.arange(shards), points)[order]


def settle(counts: np.ndarray, owners: np.ndarray, shards: int) -> pd.DataFrame:
    """Spans of each arc's keys with the shard that takes them: ``arc``, ``start``, ``shard``
    and ``slot``, the first of the shard's slots that the span fills."""
    total = int(counts.sum())
    room = np.full(shards, total // shards)
    room[:total % shards] += 1
    taken, spans = np.zeros(shards, int), []

    def take(arc: int, start: int, count: int, shard: int) -> int:
        count = min(count, room[shard] - taken[shard])
        if count:
            spans.append((arc, start, shard, taken[shard]))
            taken[shard] += count
        return count

    done = [take(arc, 0, n, owners[arc]) for arc, n in enumerate(counts)]
    for arc in np.flatnonzero(counts > done):
        at = arc
        while done[arc] < counts[arc]:
            at = (at + 1) % len(counts)
            done[arc] += take(arc, done[arc], counts[arc] - done[arc], owners[at])
    return pd.DataFrame(spans, columns=["arc", "start", "shard", "slot"]).sort_values(["arc", "start"])


def assign_shards(rows: DataFrame, key: str = "doc_id", shards: int = 16) -> DataFrame:
    """``row`` (the input row as a struct), ``shard`` from 0 and ``slot``, gapless from 0 in each shard.

    Rows with equal keys lie next to each other on the ring but count as rows of their own;
    null keys share one place. Carry only the columns needed: rows are sorted once.
    """
    checkpoint_dir(rows.sparkSession)
    points, owners = ring(shards)

    @F.pandas_udf("int")
    def arc_of(at: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(points, at.to_numpy()) % len(points))

    placed = rows.select(F.struct("*").alias("row"), F.xxhash64(key).alias("at")).withColumn("arc", arc_of("at"))
    inside = Window.partitionBy("arc").orderBy("at", f"row.{key}")
    numbered = placed.withColumn("n", F.row_number().over(inside) - 1).select("row", "arc", "n").checkpoint()
    found = numbered.groupBy("arc").count().toPandas()  # one row for each point at most
    counts = np.zeros(len(points), int)
    counts[found["arc"]] = found["count"]
    spans = settle(counts, owners, shards)
    starts = (spans["arc"].to_numpy(np.int64) << 40) + spans["start"].to_numpy()

    @F.pandas_udf("shard int, slot long")
    def place(arc: pd.Series, n: pd.Series) -> pd.DataFrame:
        span = spans.iloc[np.searchsorted(starts, (arc.to_numpy(np.int64) << 40) + n.to_numpy(), side="right") - 1]
        return pd.DataFrame({"shard": span["shard"].to_numpy(), "slot": (span["slot"] - span["start"]).to_numpy() + n})

    return numbered.withColumn("place", place("arc", "n")).select("row", "place.*")
