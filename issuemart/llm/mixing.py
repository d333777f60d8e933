"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

A source's documents are dealt to blocks by a hash. Its target fixes an exact quota of
blocks, drawn in a random order, all of them once before any comes again; the last one
gives just the documents that fill up the rest. The quotas of all sources then descend a
binary tree over the output shards: each node splits them between its halves as drawing
without replacement would, down to one shard's quotas. A shard takes the next so many
blocks of each source, so shards share no draw, and orders its documents by a hash.

Only the sizes of sources and blocks go to the driver. The same input and seed give the
same mix.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemart.session import checkpoint_dir

BLOCKS = 1 << 14  # over all sources, besides one for each source
DOCS_PER_BLOCK = 64  # at least, so that the last block can fill up the rest closely
MAX_SOURCES = 100_000
ORDERS = 64
WEIGHTS = (3, 1, 2)


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: np.ndarray, weights: np.ndarray, total: float, most: float) -> np.ndarray:
    """Shares of ``total`` by weight, none above ``most`` times its size: what exceeds that is
    shared again by weight among the others."""
    found, open_ = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while open_.any():
        found[open_] = (total - found[~open_].sum()) * weights[open_] / weights[open_].sum()
        over = open_ & (found > most * sizes)
        if not over.any():
            break
        found[over] = most * sizes[over]
        open_ &= ~over
    return found


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal every source's quota of blocks to shards of equal numbers of blocks (shards x sources)."""
    if shards == 1:
        return quotas[None, :]
    half = shards // 2
    left = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards, method="marginals")
    return np.concatenate([split_quotas(left, half, rng), split_quotas(quotas - left, shards - half, rng)])


def draw_blocks(blocks: pd.DataFrame, words: np.ndarray, shards: int, rng: np.random.Generator) -> pd.DataFrame:
    """The draws of all blocks: ``source``, ``block``, ``shard`` and ``room``.

    ``blocks`` holds source (a number), block and size; ``words`` is what each source is to
    give. ``room`` is -1 but for a source's last draw, which takes so many words only.
    """
    draws = []
    for source, own in blocks.groupby("source"):
        order = own.iloc[rng.permutation(len(own))]
        passes, rest = divmod(int(words[source]), max(1, int(order["size"].sum())))
        whole = int(np.searchsorted(order["size"].cumsum(), rest, side="right"))
        last = order[whole:whole + 1] if rest else order[:0]
        drawn = pd.concat([order] * passes + ([order[:whole], last] if rest else []) or [order[:0]])
        room = np.full(len(drawn), -1)
        if len(last):
            room[-1] = rest - order["size"][:whole].sum()
        draws.append(pd.DataFrame({"source": source, "block": drawn["block"].to_numpy(), "room": room}))
    quotas = np.array([len(d) for d in draws], np.int64)
    for own, counts in zip(draws, split_quotas(quotas, shards, rng).T, strict=True):
        own["shard"] = np.repeat(np.arange(shards), counts)
    return pd.concat(draws)


def fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Rows of one block that fill its room together: each that fits, in a random order.

    Up to ``ORDERS`` orders are tried, for blocks of a few large documents; the fullest wins.
    """
    rows = rows.sort_values(["at", "doc_id"])
    sizes, best, least = rows["size"].to_numpy(), [], np.inf
    for order in range(ORDERS):
        left, kept = rows["room"].iloc[0], []
        for i in np.random.default_rng(order).permutation(len(sizes)):
            if sizes[i] <= left:
                kept.append(i)
                left -= sizes[i]
        if left < least:
            best, least = kept, left
        if least <= rows["room"].iloc[0] / 1000:
            break
    return rows.iloc[best][["number", "doc_id", "shard"]].rename(columns={"shard": "extra"})


def plan_mix(docs: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[float, ...] = WEIGHTS,
             shards: int = 16, seed: int = 0, text: str = "text", source: str = "source",
             key: str = "doc_id") -> DataFrame:
    """What the mix takes of each document: ``doc_id``, ``size`` (words), ``source``,
    ``source_size``, ``target`` (of its source) and ``shards``, one for each copy taken.

    Sources in code-point order, null last, weigh ``weights`` in turn and share ``share``
    times all words; none gives more than ``most`` times its own. ``key`` holds integers;
    rows of a source that share an id are taken alike. Raises ValueError beyond ``MAX_SOURCES`` sources.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(source).alias("source"),
                       word_count(text).alias("size")).checkpoint()
    sources = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("docs"))
    sources = sources.limit(MAX_SOURCES + 1).toPandas()
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    names = [None if pd.isna(s) else s for s in sources["source"]]
    sources = sources.iloc[sorted(range(len(names)), key=lambda i: (names[i] is None, names[i] or ""))]
    sizes = sources["size"].to_numpy(np.int64)
    total = int(sizes.sum())
    goal = targets(sizes, np.resize(np.array(weights, float), len(sizes)), share * total, most)
    parts = np.minimum(np.ceil(BLOCKS * sizes / max(1, total)), sources["docs"] // DOCS_PER_BLOCK).clip(1)

    known = spark.createDataFrame(
        [(names[i], n, int(size), float(t), int(p)) for n, (i, size, t, p) in
         enumerate(zip(sources.index, sizes, goal, parts, strict=True))],
        "name string, number int, source_size long, target double, parts int")
    rows = rows.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "at", F.xxhash64("doc_id", F.lit(seed))).withColumn("block", F.pmod("at", "parts").cast("int"))

    blocks = rows.groupBy(F.col("number").alias("source"), "block").agg(F.sum("size").alias("size")).toPandas()
    blocks = blocks.sort_values(["source", "block"])
    rng = np.random.default_rng(seed)
    draws = draw_blocks(blocks, np.rint(goal).astype(np.int64), shards, rng) if len(blocks) else pd.DataFrame(
        {"source": [], "block": [], "shard": [], "room": []})
    drawn = spark.createDataFrame(draws, "number int, block int, room long, shard int")
    whole = drawn.where("room < 0").groupBy("number", "block").agg(F.sort_array(F.collect_list("shard")).alias("whole"))
    last = rows.join(F.broadcast(drawn.where("room >= 0")), ["number", "block"])
    last = last.groupBy("number", "doc_id", "at", "room", "shard").agg(F.sum("size").alias("size"))
    filled = last.groupBy("number").applyInPandas(fill, "number int, doc_id long, extra int")
    taken = F.concat(F.coalesce("whole", F.array().cast("array<int>")),
                     F.when(F.col("extra").isNotNull(), F.array("extra")).otherwise(F.array().cast("array<int>")))
    return (
        rows.join(F.broadcast(whole), ["number", "block"], "left").join(filled, ["number", "doc_id"], "left")
        .select("doc_id", "size", "source", "source_size", "target", taken.alias("shards"))
    )


def mix(docs: DataFrame, shards: int, seed: int = 0, source: str = "source", key: str = "doc_id", **settings) -> DataFrame:
    """The mixed documents themselves: rows of ``docs``, repeated as drawn, shard after shard and
    in a random order inside each. Rows with a null ``key`` can't be drawn and come once.

    ``settings`` are those of :func:`plan_mix`.
    """
    plan = plan_mix(docs, shards=shards, seed=seed, source=source, key=key, **settings).where("doc_id is not null and size(shards) > 0")
    drawn = plan.groupBy(F.col("source").alias("from"), F.col("doc_id").alias("id")).agg(F.first("shards").alias("shards"))
    rows = docs.select(F.struct("*").alias("row"), F.col(key).cast("long").alias("doc_id"), F.col(source).alias("source"))
    same = (F.col("doc_id") == F.col("id")) & F.col("source").eqNullSafe(F.col("from"))
    copies = rows.join(drawn, same).select("row", F.posexplode("shards").alias("copy", "shard"), "doc_id")
    unknown = rows.where("doc_id is null").select("row", F.lit(0).alias("copy"), F.lit(0).alias("shard"), "doc_id")
    return (
        copies.unionByName(unknown).withColumn("at", F.xxhash64("doc_id", "copy", F.lit(seed)))
        .repartition(shards, "shard").sortWithinPartitions("shard", "at").select("row.*")
    )
