"""Near-duplicate embeddings with a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a random projection. Both
sides keep the vectors near the cut (spill overlap), and all trees together put nearly
every pair above the threshold into one leaf at least. The trees are grown on a bounded
sample and then applied to all vectors. Within a leaf every pair is compared exactly; a
pair that shares several leaves counts in the first of them only, so links are counted
without ever listing pairs. Clusters too tight to split stay whole: their leaf is dealt to
several tasks, block against block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuemart.llm.links import connected, join_groups
from issuemart.llm.vectors import as_matrix, is_finite, longest
from issuemart.session import checkpoint_dir

LEAF = 1000  # vectors that a leaf is split down to
LEAF_SAMPLE = 16  # sampled vectors that a leaf keeps at least
BLOCK = 4096  # vectors of a leaf compared in one task with as many others
TRIES = 4
MOST_KEPT = 0.65  # of a cell by each side of a cut; above it, the vectors lie near the threshold and a cut parts links
_CELLS = 1 << 21


class Split(NamedTuple):
    direction: np.ndarray
    low: float
    high: float
    children: list[int]  # a split's number, or -1 - leaf


def grow(sample: np.ndarray, leaf_rows: float, margin: float, first_leaf: int, rng: np.random.Generator) -> list[Split]:
    """One tree as a list of splits, the root first. Leaves count up from ``first_leaf``."""
    splits = [Split(np.zeros(sample.shape[1]), 0.0, -1.0, [0, 0])]  # everything goes right, to the true root
    leaf, waiting = first_leaf, [(0, 1, np.arange(len(sample)))]
    while waiting:
        parent, side, inside = waiting.pop()
        for _ in range(TRIES if len(inside) > leaf_rows else 0):
            direction = rng.standard_normal(sample.shape[1])
            direction /= np.linalg.norm(direction)
            at = sample[inside] @ direction
            low, high = np.median(at) - margin, np.median(at) + margin
            left, right = inside[at <= high], inside[at >= low]
            if max(len(left), len(right)) < MOST_KEPT * len(inside):
                splits[parent].children[side] = len(splits)
                waiting += [(len(splits), 0, left), (len(splits), 1, right)]
                splits.append(Split(direction, low, high, [0, 0]))
                break
        else:
            splits[parent].children[side] = -1 - leaf
            leaf += 1
    return splits


def leaves(tree: list[Split], vectors: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Which vectors reach which leaf of a tree."""
    waiting = [(tree[0].children[1], np.arange(len(vectors)))]
    while waiting:
        at, inside = waiting.pop()
        if at < 0:
            yield inside, -1 - at
        elif len(inside):
            split = tree[at]
            value = vectors[inside] @ split.direction
            waiting += [(split.children[0], inside[value <= split.high]), (split.children[1], inside[value >= split.low])]


def compare_leaf(rows: pd.DataFrame, leaf: int, threshold: float, width: int) -> pd.DataFrame:
    """Links of one leaf, or of two blocks of it: per linked node the number of other vectors
    linked to it and the smallest node of its group. Pairs of an earlier leaf don't count."""
    rows = rows.sort_values("node")
    nodes, copies, part = rows["node"].to_numpy(), rows["copies"].to_numpy(), rows["part"].to_numpy()
    vectors = _unit(as_matrix(rows["v"], width))
    known = np.full((len(rows), rows["leaves"].map(len).max()), -1)
    for i, own in enumerate(rows["leaves"]):
        known[i, :len(own)] = own
    blocks = np.unique(part)
    links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
    a, b = np.flatnonzero(part == blocks[0]), np.flatnonzero(part == blocks[-1])
    step = max(1, _CELLS // len(b))
    for at in range(0, len(a), step):
        i, j = np.nonzero(vectors[a[at:at + step]] @ vectors[b].T >= threshold)
        i, j = a[at:at + step][i], b[j]
        i, j = (i[i < j], j[i < j]) if len(blocks) == 1 else (i, j)
        new = np.ones(len(i), bool)
        for column in known.T:
            earlier = np.flatnonzero((column[i] >= 0) & (column[i] < leaf))
            new[earlier] &= (known[j[earlier]] != column[i[earlier], None]).all(axis=1)
        i, j = i[new], j[new]
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        join_groups(root, i, j)
    linked = np.flatnonzero(links)
    return pd.DataFrame({"node": nodes[linked], "links": links[linked], "root": nodes[root[linked]]})


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, vector: str = "embedding", key: str = "vec_id",
                           trees: int = 5, sample_rows: int = 1 << 16, seed: int = 1) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links`` (other vectors with a cosine of at
    least ``threshold``), ``component_id`` (smallest id reachable by links) and ``kept``.

    ``key`` holds integers. Cosines are computed in double precision; shorter vectors count
    as ending in zeros. Null, empty and zero vectors and those with null or non-finite
    components link with nothing. Equal vectors are compared once and link with each other.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    usable = is_finite("v") & F.exists("v", lambda x: x != 0)
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("v"))
    rows = rows.withColumn("v", F.when(usable, F.col("v")))
    same = F.struct(F.xxhash64(F.lit(1), "v"), F.xxhash64(F.lit(2), "v"))
    rows = rows.withColumn("same", F.when(F.col("v").isNotNull(), same))
    width = longest(rows, "v")
    distinct = (
        rows.where("v is not null").groupBy("same")
        .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("v").alias("v")).checkpoint()
    )
    count = distinct.count()

    share = min(1.0, sample_rows / max(1, count))
    sample = distinct.where(F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(1 << 30)) < share * (1 << 30)).select("v").toPandas()
    unit = _unit(as_matrix(sample["v"], width))
    rng = np.random.default_rng(seed)
    # Half the projected distance that two vectors at the threshold usually have.
    margin = np.sqrt(2 * (1 - threshold) / max(1, width)) / 2
    forest: list[list[Split]] = []
    n_leaves = 0
    for _ in range(trees):
        forest.append(grow(unit, max(LEAF_SAMPLE, LEAF * share), margin, n_leaves, rng))
        n_leaves = -min(c for s in forest[-1] for c in s.children)
    shared = spark.sparkContext.broadcast(forest)

    @F.pandas_udf("array<int>")
    def leaves_of(column: pd.Series) -> pd.Series:
        unit = _unit(as_matrix(column, width))
        own: list[list[int]] = [[] for _ in unit]
        for tree in shared.value:
            for inside, leaf in leaves(tree, unit):
                for i in inside:
                    own[i].append(leaf)
        return pd.Series(own, dtype=object)

    placed = distinct.select("node", "copies", "v", leaves_of("v").alias("leaves")).checkpoint()
    sizes = placed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().where(F.col("count") > BLOCK)
    large = {r["leaf"]: -(-r["count"] // BLOCK) for r in sizes.collect()}  # at most one row for each leaf of the forest
    blocks = F.lit(1)
    if large:
        blocks = F.coalesce(F.create_map(*[F.lit(x) for pair in large.items() for x in pair])[F.col("leaf")], F.lit(1))
    dealt = (
        placed.select("*", F.explode("leaves").alias("leaf"))
        .withColumn("blocks", blocks)
        .withColumn("part", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))))
        .select("node", "copies", "v", "leaves", "leaf", "part",
                F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"))
    )

    def compare(keys: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        leaf, p, q = keys
        if p != q and rows["part"].nunique() < 2:
            return pd.DataFrame({"node": [], "links": [], "root": []})
        return compare_leaf(rows, leaf, threshold, width)

    links = dealt.groupBy("leaf", "p", "q").applyInPandas(compare, "node long, links long, root long").checkpoint()
    roots = connected(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    found = (
        distinct.select("same", "node", "copies")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(roots, "node", "left")
        .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("root", "node").alias("component_id"))
    )
    alone = rows.where("same is null").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                              F.col("vec_id").alias("component_id"))
    linked = rows.where("same is not null").select("vec_id", "same").join(found, "same", "left")
    return linked.select("vec_id", "n_links", "component_id").unionByName(alone).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
