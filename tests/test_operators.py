"""Generic operators against brute-force versions on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from issuemart.operators.graph import min_label_components
from issuemart.operators.modeling import with_dense_key
from issuemart.operators.sequences import with_neighbours
from issuemart.operators.sessions import assign_sessions


def test_dense_key_is_rank_under_any_partitioning(spark):
    ids = [f"id-{random.Random(3).randint(0, 10**6) + i * 7:07d}" for i in range(500)]
    expected = {v: i + 1 for i, v in enumerate(sorted(ids))}
    for parts in (1, 3, 17):
        df = spark.createDataFrame([(v,) for v in ids], "k string").repartition(parts)
        got = {r["k"]: r["key"] for r in with_dense_key(df, "k", "key").collect()}
        assert got == expected


def test_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), f"m{rng.randint(0, 60)}") for _ in range(90)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_via = {}
    for n, v in edges:
        by_via.setdefault(v, []).append(n)
    for members in by_via.values():
        for a, b in zip(members, members[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    expected = {n: min(g) for g in groups.values() for n in g}
    node_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    edge_df = spark.createDataFrame(edges, "node string, via string")
    got = {r["node"]: r["component"] for r in min_label_components(node_df, edge_df, "node", "via").collect()}
    assert got == expected


def test_sessions_match_sequential_scan(spark):
    rng = random.Random(2)
    rows, t = [], dt.datetime(2025, 1, 1)
    for i in range(400):
        t += dt.timedelta(minutes=rng.choice([1, 5, 29, 31, 45, 200]))
        rows.append((rng.choice(["hot", "hot", "hot", "a", "b"]), t))
    expected = {}
    for actor in {r[0] for r in rows}:
        times = sorted(r[1] for r in rows if r[0] == actor)
        session, prev = 0, None
        for ts in times:
            if prev is None or (ts - prev) > dt.timedelta(minutes=30):
                session += 1
            expected[(actor, ts)] = session
            prev = ts
    df = spark.createDataFrame(rows, "actor string, t timestamp")
    got = {(r["actor"], r["t"]): r["session_no"] for r in assign_sessions(df, "actor", "t", 1800).collect()}
    assert got == expected


def test_neighbours_match_sorted_scan(spark):
    rng = random.Random(9)
    rows = []
    for key in ("hot", "x", "y"):
        t = dt.datetime(2025, 1, 1)
        for _ in range(150 if key == "hot" else 10):
            t += dt.timedelta(hours=rng.choice([1, 7, 30]))
            rows.append((key, t, rng.choice(["open", "closed", None])))
    df = spark.createDataFrame(rows, "k string, at timestamp, s string")
    got = {(r["k"], r["at"]): (r["next_at"], r["prev_s"], r["is_first"])
           for r in with_neighbours(df, "k", "at", ["s"]).collect()}
    for key in ("hot", "x", "y"):
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: r[1])
        for i, (_, at, _s) in enumerate(seq):
            nxt = seq[i + 1][1] if i + 1 < len(seq) else None
            prev = seq[i - 1][2] if i > 0 else None
            assert got[(key, at)] == (nxt, prev, i == 0)


def test_components_converge_on_a_long_chain(spark):
    nodes = [f"c{i:04d}" for i in range(300)]
    edges = [(nodes[i], f"m{i}") for i in range(299)] + [(nodes[i + 1], f"m{i}") for i in range(299)]
    node_df = spark.createDataFrame([(n,) for n in reversed(nodes)], "node string")
    edge_df = spark.createDataFrame(edges, "node string, via string")
    got = {r["component"] for r in min_label_components(node_df, edge_df, "node", "via").collect()}
    assert got == {"c0000"}


def test_first_delivery_carries_each_value_once(spark):
    """Ties go to the fewest nulls, then the smallest values; the aggregate holds no second copy of the row."""
    from issuemart.operators.modeling import earliest_per_key

    rows = [(1, 5, "a", None), (1, 5, "c", "x"), (1, 5, "b", "x"), (1, 6, "a", "a"), (None, 1, "a", "a"), (2, 9, None, None)]
    df = spark.createDataFrame(rows, "seq int, received int, name string, carrier string")
    first = earliest_per_key(df, "seq", "received", ["name", "carrier", "received"], prefer_complete=True)
    assert first.columns == ["seq", "name", "carrier", "received"]
    assert sorted(tuple(r) for r in first.collect()) == [(1, "b", "x", 5), (2, None, None, 9)]
    assert "min_by" not in first._jdf.queryExecution().optimizedPlan().toString()
