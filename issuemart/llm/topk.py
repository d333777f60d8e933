"""Exact top-k search by inner product, with a uniform threshold in three phases.

A vector's dimensions are dealt to ``PARTS`` score lists; a match's score is the sum of its
partial scores in them.

1. Every task gathers, per query, the ``k`` best entries of each of its lists and adds up
   their whole scores. The k-th best of these over all tasks is a safe cutoff: the final
   k-th score is no lower.
2. The cutoffs are broadcast. A score that reaches the cutoff has a partial score of at
   least cutoff / PARTS in some list, so tasks collect just those entries.
3. Their remaining partial scores are added, what misses the cutoff is dropped, and each
   task hands on at most ``k`` matches a query, of which the best ``k`` are the result.

Queries are broadcast in chunks of bounded size, and every chunk is held against all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuemart.llm.vectors import as_matrix, longest
from issuemart.session import checkpoint_dir

PARTS = 2
QUERIES_AT_ONCE = 1 << 15
_CELLS = 1 << 21  # scores held at a time
_EXACT = 2.0 ** 53
_NONE = np.iinfo(np.int64).min  # no score


def partial_scores(queries: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Integer inner products of each part's dimensions. Doubles hold them exactly below 2**53."""
    bound = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * queries.shape[1]
    kind = np.float64 if bound < _EXACT else np.int64
    cuts = [slice(p, None, PARTS) for p in range(PARTS)]
    return [(queries[:, c].astype(kind) @ rows[:, c].T.astype(kind)).astype(np.int64) for c in cuts]


def local_lists(parts: list[np.ndarray], own: np.ndarray, k: int) -> np.ndarray:
    """Per query, the k best whole scores among the k best entries of each list."""
    total = sum(parts)
    total[own] = _NONE
    seen = np.zeros(total.shape, bool)
    for scores in parts:
        scores = np.where(own, _NONE, scores)
        top = np.argpartition(scores, -min(k, scores.shape[1]), axis=1)[:, -k:]
        np.put_along_axis(seen, top, True, axis=1)
    found = np.where(seen, total, _NONE)
    return np.sort(found, axis=1)[:, -k:]


def first_of_each(found: pd.DataFrame, k: int) -> pd.DataFrame:
    found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found.groupby("query_id").head(k)


def top_matches(rows: DataFrame, queries: DataFrame, k: int = 5, vector: str = "vector",
                key: str = "vec_id") -> DataFrame:
    """Each query's ``k`` best rows: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both frames hold an integer ``key`` and vectors of integers whose inner products fit a
    long; shorter vectors count as ending in zeros. Ties go to the smaller id. A row with
    the query's own id is no match. Queries with fewer other rows get all of them. Queries
    that share an id count once; rows that share one are matches each.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"))
    queries = queries.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v")).dropDuplicates(["id"])
    width = max(longest(rows, "v"), longest(queries, "v"))
    chunks = max(1, -(-queries.count() // QUERIES_AT_ONCE))
    found = None
    for chunk in range(chunks):
        part = queries.where(F.pmod(F.xxhash64("id"), F.lit(chunks)) == chunk).toPandas()
        matches = _search(rows, part["id"].to_numpy(np.int64), as_matrix(part["v"], width), k).checkpoint()
        found = matches if found is None else found.unionByName(matches)
    return found


def _search(rows: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The three phases for one chunk of queries."""
    spark = rows.sparkSession
    asked = spark.sparkContext.broadcast((ids, queries))

    def blocks(batch: pd.DataFrame) -> Iterator[tuple[slice, np.ndarray, list[np.ndarray], np.ndarray]]:
        """A block of queries against the batch: where, row ids, partial scores, own rows."""
        ids, queries = asked.value
        mine, vectors = batch["id"].to_numpy(np.int64), as_matrix(batch["v"], queries.shape[1])
        step = max(1, _CELLS // max(1, len(batch)))
        for at in range(0, len(ids), step):
            block = slice(at, at + step)
            yield block, mine, partial_scores(queries[block], vectors), ids[block, None] == mine[None, :]

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = asked.value[0]
        best = np.full((len(ids), k), _NONE, np.int64)
        for batch in batches:
            for block, _, parts, own in blocks(batch):
                both = np.concatenate([best[block], local_lists(parts, own, k)], axis=1)
                best[block] = np.sort(both, axis=1)[:, -k:]
        yield pd.DataFrame({"query": np.arange(len(ids)), "scores": list(best)})

    lists = rows.mapInPandas(gather, "query int, scores array<long>")
    kth = F.sort_array(F.flatten(F.collect_list("scores")), asc=False)[k - 1]
    cutoffs = lists.groupBy("query").agg(kth.alias("cutoff")).toPandas()
    cutoff = np.full(len(ids), _NONE, np.int64)
    cutoff[cutoffs["query"]] = cutoffs["cutoff"]
    safe = spark.sparkContext.broadcast(cutoff)

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = asked.value[0]
        held = []
        for batch in batches:
            for block, mine, parts, own in blocks(batch):
                least = safe.value[block, None]
                enough = ~own & np.logical_or.reduce([p >= least // PARTS for p in parts])
                q, r = np.nonzero(enough)
                score = sum(p[q, r] for p in parts)
                kept = score >= least[q, 0]
                held.append(pd.DataFrame({"query_id": ids[block][q[kept]], "vec_id": mine[r[kept]],
                                          "score": score[kept]}))
            held = [first_of_each(pd.concat(held), k)]
        yield from held

    matches = rows.mapInPandas(collect, "query_id long, vec_id long, score long")
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("worst"), "vec_id")))
    return (
        matches.groupBy("query_id").agg(F.slice(ordered, 1, k).alias("top"))
        .select("query_id", F.posexplode("top").alias("at", "match"))
        .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("match.vec_id").alias("vec_id"),
                (-F.col("match.worst")).alias("score"))
    )
