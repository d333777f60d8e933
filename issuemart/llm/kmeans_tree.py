"""Approximate nearest vectors by inner product with a hierarchical k-means tree.

The tree splits a bounded sample into clusters, those into clusters again, and so on; then
every row goes to the leaf of its nearest centres. A query walks the tree best bin first:
a priority queue gives the nearest branch not yet opened, whatever its level. How many
leaves a query visits is calibrated: some queries are answered exactly, and visits widen
until they reach the wished share of those answers.

The largest inner product becomes the least distance by one more dimension, which brings all
rows to the same length; for queries it is zero.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from issuemart.llm.vectors import is_finite, list_matrix, longest
from issuemart.session import checkpoint_dir

SAMPLE = 1 << 16  # rows that the tree is fitted on at most
LEAF = 500  # rows of a leaf
LEAF_SAMPLE = 16  # sampled rows that a leaf keeps at least
BRANCHES = 8
STEPS = 10  # of k-means
RECALL = 0.95  # that calibration asks for
CALIBRATION = 512  # queries answered exactly for it
BLOCK_VALUES = 1 << 21  # components of rows, or of queries, that meet in one task
_CELLS = 1 << 21


class Tree(NamedTuple):
    centres: np.ndarray  # of all nodes; the root is node 0
    squares: np.ndarray  # their squared lengths
    first: list[int]  # a node's first child; siblings follow each other
    children: list[int]  # how many, 0 for a leaf


def clusters(rows: np.ndarray, n: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """k-means centres, none empty, and the cluster of each row."""
    centres = np.unique(rows[rng.choice(len(rows), min(n, len(rows)), replace=False)], axis=0)
    for step in range(STEPS + 1):
        own = nearest_centre(rows, centres)
        used, own = np.unique(own, return_inverse=True)
        if step == STEPS:
            return centres[used], own
        order = np.argsort(own, kind="stable")
        starts = np.searchsorted(own[order], np.arange(len(used)))
        centres = np.add.reduceat(rows[order], starts) / np.bincount(own)[:, None]


def nearest_centre(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres * centres).sum(axis=1) / 2 - rows @ centres.T).argmin(axis=1)


def grow(sample: np.ndarray, leaf_rows: float, rng: np.random.Generator) -> Tree:
    """Cells of more than ``leaf_rows`` rows are split, unless nearly all of them stay together."""
    centres, first, children = [np.zeros(sample.shape[1])], [0], [0]
    waiting = [(0, np.arange(len(sample)))]
    while waiting:
        node, inside = waiting.pop()
        if len(inside) <= leaf_rows:
            continue
        found, own = clusters(sample[inside], BRANCHES, rng)
        if np.bincount(own).max() > 0.95 * len(inside):
            continue
        first[node], children[node] = len(centres), len(found)
        waiting += [(len(centres) + c, inside[own == c]) for c in range(len(found))]
        centres.extend(found)
        first.extend([0] * len(found))
        children.extend([0] * len(found))
    return Tree(np.array(centres), np.square(centres).sum(axis=1), first, children)


def leaf_of(tree: Tree, rows: np.ndarray) -> np.ndarray:
    """The leaf of each row."""
    found, waiting = np.zeros(len(rows), np.int64), [(0, np.arange(len(rows)))]
    while waiting:
        node, inside = waiting.pop()
        found[inside] = node
        if tree.children[node] and len(inside):
            start = tree.first[node]
            own = nearest_centre(rows[inside], tree.centres[start:start + tree.children[node]])
            waiting += [(start + c, inside[own == c]) for c in np.unique(own)]
    return found


def visits(tree: Tree, query: np.ndarray) -> Iterator[int]:
    """All leaves, best bin first, for a query as long as the rows."""
    far = (tree.squares - 2 * tree.centres @ query).tolist()
    queue = [(0.0, 0)]
    while queue:
        node = heapq.heappop(queue)[1]
        if tree.children[node]:
            for child in range(tree.first[node], tree.first[node] + tree.children[node]):
                heapq.heappush(queue, (far[child], child))
        else:
            yield node


def leaf_groups(tree: Tree, rows_in: dict[int, int], most: int) -> dict[int, int]:
    """Put neighbouring leaves into groups of up to ``most`` rows; a larger leaf is alone in its group."""
    found, waiting, group, held = {}, [0], 0, 0
    while waiting:
        node = waiting.pop()
        if tree.children[node]:
            waiting += range(tree.first[node], tree.first[node] + tree.children[node])
            continue
        if held and held + rows_in.get(node, 0) > most:
            group, held = group + 1, 0
        found[node] = group
        held += rows_in.get(node, 0)
    return found


def lengthened(rows: np.ndarray, length: float) -> np.ndarray:
    """Rows with one more component that brings them to ``length``."""
    rest = np.sqrt(np.maximum(length ** 2 - (rows * rows).sum(axis=1), 0))
    return np.concatenate([rows, rest[:, None]], axis=1)


def directions(queries: np.ndarray, length: float) -> np.ndarray:
    """Queries brought to ``length``, with a zero more."""
    queries = queries * (length / np.linalg.norm(queries, axis=1, keepdims=True))
    return np.concatenate([queries, np.zeros((len(queries), 1))], axis=1)


def best_rows(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int,
              parts: np.ndarray | None = None, asked: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position of the query, position of the row and score of each query's ``k`` best rows other
    than its own. ``parts`` numbers the part that each row is in, and ``asked`` (queries x parts)
    says which parts a query looks at; without them, it looks at all rows.

    Equal rows are compared once, so that all of them score the same and ties go by id.
    """
    if parts is None or asked is None:
        parts, asked = np.zeros(len(rows), np.int64), np.ones((len(queries), 1), bool)
    rows = np.ascontiguousarray(rows) + 0.0  # no negative zeros
    as_bytes = rows.view(np.dtype((np.void, rows.shape[1] * 8))).ravel()
    _, at, group = np.unique(as_bytes, return_index=True, return_inverse=True)
    best, which = np.full((len(queries), k + 1), -np.inf), np.zeros((len(queries), k + 1), np.int64)
    for part in np.unique(parts[at]):
        inside, asking = np.flatnonzero(parts[at] == part), np.flatnonzero(asked[:, part])
        own, step = rows[at[inside]], max(1, _CELLS // len(inside))
        for some in (asking[i:i + step] for i in range(0, len(asking), step)):
            scores = np.concatenate([best[some], queries[some] @ own.T], axis=1)
            top = np.argpartition(-scores, k, axis=1)[:, :k + 1]
            best[some] = np.take_along_axis(scores, top, axis=1)
            old = np.take_along_axis(which[some], np.minimum(top, k), axis=1)
            which[some] = np.where(top <= k, old, inside[np.maximum(top - k - 1, 0)])

    q, slot = np.nonzero(best > -np.inf)
    top = which[q, slot]
    members = np.lexsort((ids, group))  # rows by vector, then id
    counts = np.bincount(group)
    starts = np.cumsum(counts) - counts
    n = np.minimum(counts, k + 1)[top]  # one of them may be the query's own row
    row = members[np.repeat(starts[top], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
    q = np.repeat(q, n)
    other = ids[row] != query_ids[q]
    q, row = q[other], row[other]
    score = np.zeros(len(q))
    for a, b in zip(queries.T, rows.T, strict=True):  # always in the same order, unlike a matrix product
        score += a[q] * b[row]
    order = np.lexsort((ids[row], -score, q))
    order = order[np.arange(len(q)) - np.searchsorted(q[order], q[order]) < k]
    return q[order], row[order], score[order]


def nearest_vectors(rows: DataFrame, queries: DataFrame, k: int = 20, vector: str = "embedding", key: str = "vec_id",
                    recall: float = RECALL, sample_rows: int = SAMPLE, seed: int = 1) -> DataFrame:
    """Each query's ``k`` nearest rows found: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Scores are inner products in double precision, ties go to the smaller id, and a row with
    the query's own id is no match. Queries that share an id count once. Queries with few
    rows to choose from get all of them. Vectors that are null, empty or zero or hold null or
    non-finite components take no part; shorter ones count as ending in zeros. ``key`` holds
    integers; rows without one take no part.

    Every row is in the index, which passes through the shared checkpoint folder. Leaves that
    are large or much visited are compared block by block in several tasks.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    rows, queries = (
        frame.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"))
        .where(F.col("id").isNotNull() & is_finite("v") & F.exists("v", lambda x: x != 0)) for frame in (rows, queries))
    queries = queries.dropDuplicates(["id"]).checkpoint()
    width = max(1, longest(rows, "v"), longest(queries, "v"))
    squares = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    count, most = rows.agg(F.count(F.lit(1)), F.max(squares)).first()
    length = float(np.sqrt(most or 1.0))

    share = min(1.0, sample_rows / max(1, count))
    sample = rows.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 30)) < share * (1 << 30)).select("v").toArrow()
    tree = grow(lengthened(list_matrix(sample["v"], width), length), max(LEAF_SAMPLE, LEAF * share), np.random.default_rng(seed))
    shared = spark.sparkContext.broadcast(tree)

    @F.arrow_udf("int")
    def place(column: pa.Array) -> pa.Array:
        return pa.array(leaf_of(shared.value, lengthened(list_matrix(column, width), length)), pa.int32())

    index = rows.select("id", "v", place("v").alias("leaf")).checkpoint()
    asked = queries.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(CALIBRATION).toArrow()
    wide = visits_for_recall(tree, index, asked["id"].to_numpy(), list_matrix(asked["v"], width), length, k, recall)

    rows_in = {r["leaf"]: r["count"] for r in index.groupBy("leaf").count().collect()}  # one row for each leaf
    most = max(1, BLOCK_VALUES // width)
    group_of = leaf_groups(tree, rows_in, most)

    @F.arrow_udf("array<struct<group: int, leaves: array<int>>>")
    def walk(column: pa.Array) -> pa.Array:
        found = []
        for query in directions(list_matrix(column, width), length):
            leaves: dict[int, list[int]] = {}
            for leaf in islice(visits(shared.value, query), wide):
                leaves.setdefault(group_of[leaf], []).append(leaf)
            found.append([{"group": group, "leaves": own} for group, own in leaves.items()])
        return pa.array(found, pa.list_(pa.struct([("group", pa.int32()), ("leaves", pa.list_(pa.int32()))])))

    visited = queries.select("id", "v", walk("v").alias("visits")).checkpoint().select("id", "v", F.inline("visits"))
    groups = spark.createDataFrame(list(group_of.items()), "leaf int, group int")
    return _search(index.join(F.broadcast(groups), "leaf"), visited, most, width, k)


def visits_for_recall(tree: Tree, index: DataFrame, ids: np.ndarray, queries: np.ndarray, length: float, k: int,
                      recall: float) -> int:
    """How many leaves the given queries must visit to meet ``recall`` of their exact ``k`` nearest rows."""
    width = queries.shape[1]
    shared = index.sparkSession.sparkContext.broadcast((ids, queries))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = shared.value
        for batch in batches:
            own = batch["id"].to_numpy()
            q, row, score = best_rows(ids, queries, own, list_matrix(batch["v"], width), k)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, (q, own[row], score, batch["leaf"].to_numpy()[row]))),
                                             names=["query_id", "vec_id", "score", "leaf"])

    if not len(ids):
        return 1
    found = index.mapInArrow(answer, "query_id long, vec_id long, score double, leaf int")
    wanted = _ranked(found, k).toPandas()
    seen: list[int] = []  # how many visits it takes to meet each of the exact answers
    for q, leaves in wanted.groupby("query_id")["leaf"]:
        missing = leaves.value_counts().to_dict()
        for n, leaf in enumerate(visits(tree, directions(queries[q:q + 1], length)[0]), 1):
            seen += [n] * missing.pop(leaf, 0)
            if not missing:
                break
    return int(np.sort(seen)[max(0, int(np.ceil(recall * len(seen))) - 1)]) if seen else 1


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best matches of each query. Spark limits them before the shuffle, too."""
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _search(index: DataFrame, visited: DataFrame, most: int, width: int, k: int) -> DataFrame:
    """Compare the rows of each group of leaves with the queries that visit some of them, at most
    ``most`` rows and as many queries in one task."""
    def blocks(frame: DataFrame, name: str) -> DataFrame:
        return frame.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias(name))

    groups = F.broadcast(blocks(index, "row_blocks").join(blocks(visited, "query_blocks"), "group"))  # fewer than leaves

    def dealt(frame: DataFrame, column: str, own: str, other: str) -> DataFrame:
        """Each row in one block of its own side, for every block of the other side."""
        rows = frame.join(groups, "group").withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks")).cast("int"))
        return rows.select("group", "id", "v", column, own, F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(other))

    def compare(rows: pa.Table, queries: pa.Table) -> pa.Table:
        ids, own = queries["id"].to_numpy(), rows["id"].to_numpy()
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(ids) and len(own):
            leaves, part = np.unique(rows["leaf"].to_numpy(), return_inverse=True)
            visits = queries["leaves"].combine_chunks()
            asked = np.zeros((len(ids), len(leaves) + 1), bool)  # the last column: leaves without rows here
            leaf = visits.flatten().to_numpy()
            at = np.minimum(np.searchsorted(leaves, leaf), len(leaves) - 1)
            asked[np.repeat(np.arange(len(ids)), visits.value_lengths().to_numpy()), np.where(leaves[at] == leaf, at, -1)] = True
            q, row, score = best_rows(ids, list_matrix(queries["v"], width), own, list_matrix(rows["v"], width), k, part, asked)
            found = [ids[q], own[row], score]
        return pa.table(list(map(pa.array, found)), names=["query_id", "vec_id", "score"])

    keys = ["group", "row", "query"]
    rows, queries = dealt(index, "leaf", "row", "query"), dealt(visited, "leaves", "query", "row")
    found = rows.groupBy(keys).cogroup(queries.groupBy(keys)).applyInArrow(compare, "query_id long, vec_id long, score double")
    return _ranked(found, k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
