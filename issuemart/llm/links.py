"""Groups of linked rows: within one task with numpy, and across tasks with Spark joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuemart.session import checkpoint_dir


def join_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge, in place, the groups of positions ``a[i]`` and ``b[i]`` for every i.

    ``root`` maps each position to the smallest position of its group.
    """
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (up := root[root]).tobytes() != root.tobytes():
            root[:] = up


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for each node in ``links`` (a, b).

    Every round points each node at its smallest neighbour, follows the pointers to their
    ends and keeps only the links between those ends. So the nodes still linked at least
    halve with each round, and following takes the logarithm of a chain's length. A node
    linked to very many others costs one pre-aggregated minimum and a join that Spark can
    split. Rounds cut their lineage in the shared checkpoint folder.
    """
    checkpoint_dir(links.sparkSession)
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").distinct().checkpoint()
    roots = None
    while not links.isEmpty():
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("up"))
        up = _ends(up.select("node", F.least("node", "up").alias("up")).checkpoint())
        if roots is None:
            roots = up.withColumnRenamed("up", "root")
        else:
            step = up.withColumnRenamed("node", "root")
            roots = roots.join(step, "root", "left").select("node", F.coalesce("up", "root").alias("root")).checkpoint()
        links = (
            links.join(up.select(F.col("node").alias("a"), F.col("up").alias("ua")), "a")
            .join(up.select(F.col("node").alias("b"), F.col("up").alias("ub")), "b")
            .select(F.col("ua").alias("a"), F.col("ub").alias("b")).where("a <> b").distinct().checkpoint()
        )
    return roots if roots is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _ends(up: DataFrame) -> DataFrame:
    """Replace each node's pointer ``up`` by the end of the chain of pointers."""
    while True:
        next_ = up.select(F.col("node").alias("up"), F.col("up").alias("next"))
        moved = up.join(next_, "up").select("node", F.col("next").alias("up"), (F.col("next") < F.col("up")).alias("moved"))
        moved = moved.checkpoint()
        up = moved.select("node", "up")
        if moved.where("moved").isEmpty():
            return up
