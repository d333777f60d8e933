"""Near-duplicate documents by SimHash, compared exactly in tiles.

A document's fingerprint is the majority of its word shingles' 64-bit hashes, bit by bit.
Two fingerprints within ``radius`` differing bits have numbers of set bits that differ by
``radius`` at most. So equal fingerprints are merged, the distinct ones are cut into tiles
by their number of set bits, and only tiles with near numbers are compared: all against
all, with exclusive-or and bit counts in numpy. A comparison returns a spanning forest of
its links, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuemart.llm.links import connected, join_groups
from issuemart.session import checkpoint_dir, shuffle_partitions

TILE = 1 << 16  # fingerprints
SEED = 42
_AT_ONCE = 1 << 20


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the text's word shingles, as a signed 64-bit integer; 0 without words.

    A-Z become lower-case; ASCII white space separates words. With fewer words than a
    shingle takes, all of them are the only shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(shingle, len(words)) - 1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(last), _AT_ONCE // 64):
        part = slice(at, at + _AT_ONCE // 64)
        hashes = [xxhash.xxh64_intdigest(line[s:e], SEED)
                  for s, e in zip(starts[:len(last)][part].tolist(), last[part].tolist(), strict=True)]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last), bitorder="little").view("<i8")[0])


def compare_tiles(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` followed by ``b`` that are linked: each with the smallest of its group."""
    root = np.arange(len(a) + len(b))
    rows = max(1, _AT_ONCE // max(1, len(b)))
    for at in range(0, len(a), rows):
        near = np.bitwise_count(a[at:at + rows, None] ^ b[None, :]) <= radius
        i, j = np.divmod(np.flatnonzero(near), len(b))
        join_groups(root, i + at, j + len(a))
    linked = np.flatnonzero(root != np.arange(len(root)))
    return linked, root[linked]


def tile_links(groups: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between the ``node`` values of rows of ``groups`` whose ``print`` values
    are within ``radius`` bits, as spanning forests of each pair of tiles."""
    bits = groups.withColumn("ones", F.bit_count("print"))
    sizes = {r["ones"]: r["count"] for r in bits.groupBy("ones").count().collect()}  # 65 rows at most
    if not sizes:
        return groups.select(F.col("node").alias("a"), F.col("node").alias("b"))
    parts = F.create_map(*[F.lit(x) for ones, n in sizes.items() for x in (ones, -(-n // TILE))])
    tiles = (
        bits.groupBy("ones", F.pmod(F.xxhash64("print"), parts[F.col("ones")]).alias("part"))
        .agg(F.collect_list(F.struct("print", "node")).alias("rows"))
        .select("ones", "part", F.col("rows.print").alias("prints"), F.col("rows.node").alias("nodes"))
        .checkpoint()
    )
    first = tiles.select(F.col("part").alias("p1"), F.col("prints").alias("f1"), F.col("nodes").alias("n1"),
                         F.col("ones").alias("o1"),
                         F.explode(F.sequence("ones", F.col("ones") + radius)).alias("ones"))
    pairs = (
        first.join(tiles, "ones").where("o1 < ones or p1 <= part")
        .repartition(shuffle_partitions(groups.sparkSession), "o1", "p1", "ones", "part")
        .select("f1", "n1", "prints", "nodes")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for f1, n1, f2, n2 in batch.itertuples(index=False):
                linked, root = compare_tiles(np.asarray(f1), np.asarray(f2), radius)
                nodes = np.concatenate([n1, n2])
                yield pd.DataFrame({"a": nodes[linked], "b": nodes[root]})

    return pairs.mapInPandas(compare, "a long, b long").where("a <> b")


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 3,
                    radius: int = 2) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (signed 64 bits), ``component_id``,
    the smallest id reachable through fingerprints within ``radius`` bits, ``group``, the
    smallest such fingerprint, and ``text_hash``, which tells rows of one id apart.

    ``key`` holds integers. Texts without words share the fingerprint 0 and link like
    others. Ids may repeat and link nothing by themselves. A row with a null id joins the
    component of its fingerprint; where all ids of one are null, ``component_id`` is null.
    """
    checkpoint_dir(docs.sparkSession)

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), prints(F.col(text)).alias("print"),
                       F.xxhash64(text).alias("text_hash")).checkpoint()
    prints_ = rows.groupBy(F.col("print").alias("node")).agg(F.min("doc_id").alias("doc_id")).checkpoint()
    roots = connected(tile_links(prints_.select("node", F.col("node").alias("print")), radius))
    named = prints_.join(roots, "node", "left").withColumn("group", F.coalesce("root", "node")).select("node", "group", "doc_id")
    smallest = named.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    named = named.select(F.col("node").alias("print"), "group").join(smallest, "group")
    return rows.join(named, "print").select("doc_id", F.col("print").alias("fingerprint"), "component_id", "group", "text_hash")
