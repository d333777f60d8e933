"""Vector codes, the k-means tree and importance resampling against plain versions."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from issuemart.llm import codes, jobs, kmeans_tree, resampling

VECTORS = "vec_id long, embedding array<double>, label int, leaf string, id string, row string"


def vector_rows(vectors, label=lambda i: i % 3):
    return [(i, v if v is None else [None if x is None else float(x) for x in v], label(i), "x", None, "y") for i, v in enumerate(vectors)]


def write(rows, folder, name):
    rows.write.parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.mark.parametrize("size", [3, 1 << 20, 1 << 28])
def test_inner_products_are_exact(size):
    rng = np.random.default_rng(size)
    a, b = (rng.integers(-size, size + 1, (n, 16)) for n in (40, 30))
    expected = a.astype(object) @ b.T.astype(object)
    assert (codes.inner_products(a, b) == expected).all()
    index, error = codes.nearest(a, np.concatenate([b, b]))
    far = ((a[:, None].astype(object) - b[None].astype(object)) ** 2).sum(axis=2)
    assert (index == [row.tolist().index(min(row)) for row in far]).all() and (error == far.min(axis=1)).all()


def test_components_beyond_exact_distances_are_refused():
    import pyarrow as pa

    with pytest.raises(ValueError, match="too large"):
        codes.to_integers(pa.array([[1e30]]), 1, 1)


def plain_codes(vectors, entries=256):
    x = np.array([[math.floor(1024 * c) for c in v] for v in vectors], object)
    size = x.shape[1] // 4
    books, found = [], []
    for p in range(4):
        part = x[:, p * size:(p + 1) * size]
        book = [list(r) for r in part[:entries]]
        near = lambda part=part, book=book: [min((sum((a - b) ** 2 for a, b in zip(r, c, strict=True)), i) for i, c in enumerate(book)) for r in part]
        for _ in range(4):
            own = [i for _, i in near()]
            for i in set(own):
                rows = [r for r, o in zip(part, own, strict=True) if o == i]
                book[i] = [sum(column) // len(rows) for column in zip(*rows, strict=True)]
        books.append(book)
        found.append(near())
    return found, hashlib.sha256(",".join(str(v) for b in books for c in b for v in c).encode()).hexdigest()


def test_codes_match_a_plain_version(spark, scratch):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((330, 8)).tolist()
    vectors[300:310] = [vectors[0]] * 10
    odd = [None, [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7]
    write(spark.createDataFrame(vector_rows(vectors + odd, lambda i: None if i % 4 == 0 else i % 3), VECTORS), scratch, "embeddings")
    found = {r["vec_id"]: r for r in jobs.compress_embeddings(spark, scratch).collect()}
    near, digest = plain_codes(vectors)
    assert len(found) == len(vectors)
    errors = [sum(part[i][0] for part in near) for i in range(len(vectors))]
    by_label = Counter()
    for i, error in enumerate(errors):
        by_label[None if i % 4 == 0 else i % 3] += error
    for i in range(len(vectors)):
        assert found[i]["code"] == "".join(f"{part[i][1]:02x}" for part in near)
        assert found[i]["error"] == errors[i] and found[i]["codebooks_sha256"] == digest
        assert found[i]["label_error"] == by_label[None if i % 4 == 0 else i % 3]


def test_codes_of_few_short_and_no_vectors(spark, scratch):
    rows = spark.createDataFrame(vector_rows([[1, 2, 3, 4, 5], [1, 2], [], [1, 2]]), VECTORS)
    books = codes.fit_codebooks(rows)
    assert books.shape == (4, 4, 2)
    coded = rows.select("vec_id", codes.encode(F.col("embedding"), books).alias("c")).orderBy("vec_id").collect()
    assert [r["c"]["error"] for r in coded] == [0] * 4
    back = codes.decode(np.array([list(r["c"]["code"]) for r in coded]), books)
    assert (back[:, :5] == np.array([[1, 2, 3, 4, 5], [1, 2, 0, 0, 0], [0] * 5, [1, 2, 0, 0, 0]]) * 1024).all()
    write(rows.where("false"), scratch, "embeddings")
    assert jobs.compress_embeddings(spark, scratch).collect() == []
    assert jobs.search_embedding_index(spark, scratch).collect() == []


def test_tree_search_finds_the_nearest(spark, scratch, monkeypatch):
    monkeypatch.setattr(kmeans_tree, "LEAF", 40)
    monkeypatch.setattr(kmeans_tree, "BLOCK_VALUES", 16 * 300)  # so that leaves share tasks and some are split
    rng = np.random.default_rng(8)
    centres = 4 * rng.standard_normal((30, 16))
    vectors = centres[rng.integers(0, 30, 3000)] + rng.standard_normal((3000, 16))  # of many lengths
    vectors[500:1100] = vectors[500]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16]
    rows = spark.createDataFrame(vector_rows(vectors.tolist() + odd), VECTORS)
    write(rows.unionByName(rows.where("vec_id = 40")), scratch, "embeddings")
    found = jobs.search_embedding_index(spark, scratch).toPandas()
    assert (found.groupby("query_id").size() == 20).all() and found["query_id"].nunique() == 150
    hits = 0
    for q, own in found.groupby("query_id"):
        own = own.sort_values("rank")
        scores = vectors @ vectors[q]
        assert np.allclose(own["score"], scores[own["vec_id"]], rtol=1e-12) and q not in set(own["vec_id"])
        assert own["rank"].tolist() == list(range(1, 21)) and own["score"].is_monotonic_decreasing
        ties = own.groupby("score", sort=False)["vec_id"]
        assert all(ids.is_monotonic_increasing for _, ids in ties)
        scores[q] = -np.inf
        hits += (own["score"] >= np.sort(scores)[-20] - 1e-9).sum()
    assert hits >= 0.9 * len(found)


def test_tree_search_with_few_rows(spark):
    rows = spark.createDataFrame(vector_rows([[1, 0], [2, 0], [2, 0], [0, 1]]), VECTORS)
    found = kmeans_tree.nearest_vectors(rows, rows.where("vec_id < 2"), k=20).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"], r["score"]) for r in found] == [
        (0, 1, 2.0), (0, 2, 2.0), (0, 3, 0.0), (1, 2, 4.0), (1, 0, 2.0), (1, 3, 0.0)]


def test_visits_go_to_every_leaf_once():
    rng = np.random.default_rng(0)
    rows = rng.standard_normal((2000, 5))
    tree = kmeans_tree.grow(rows, 50, rng)
    leaves = [n for n, c in enumerate(tree.children) if not c]
    own = kmeans_tree.leaf_of(tree, rows)
    assert sorted(kmeans_tree.visits(tree, rows[0])) == leaves and set(own) <= set(leaves)
    groups = kmeans_tree.leaf_groups(tree, dict(zip(*np.unique(own, return_counts=True), strict=True)), 200)
    assert set(groups) == set(leaves) and np.bincount([groups[leaf] for leaf in own]).max() <= 200


def test_checksums_match_the_library():
    features = [b"", b"a", b"b", b"word", "naïve 日本".encode(), b"x" * 3000, b"\xff\x00"]
    assert resampling.checksums(features).tolist() == [zlib.crc32(f) for f in features]
    assert resampling.checksums([]).tolist() == []


def plain_features(text, run):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [" ".join(words[i:i + n]) for n in range(1, run + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("run", [1, 2])
def test_draw_matches_a_plain_version(spark, run, monkeypatch):
    monkeypatch.setattr(resampling, "BYTES_AT_ONCE", 2000)
    rng = np.random.default_rng(run)
    some = ["Stone", "river", "ÄRA", "ära", "x1", "42", "don't", "light/paper", "日本", "w\x00z"]
    texts = [" ".join(rng.choice(some, rng.integers(0, 60))) for _ in range(300)] + [None, "", "!?", "river " * 5000]
    rows = [(i if i != 7 else None, t, "a", "b", "c") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string, weight string, row string").repartition(5)
    target = ["river light paper", None, "42 x1 stone river"]
    scored = resampling.score(docs, spark.createDataFrame([(t,) for t in target], "text string"), run=run)
    found = {r["row"]["doc_id"]: r for r in resampling.rank(scored).collect()}
    s, t = (Counter(zlib.crc32(f.encode()) % 10000 for x in group for f in plain_features(x, run)[1]) for group in (texts, target))
    expected = {}
    for i, text, *_ in rows:
        words, features = plain_features(text, run)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
                 for b in (zlib.crc32(f.encode()) % 10000 for f in features)]
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        expected[i] = (len(words), len(features), sum(gains), sum(gains) + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    assert {i: (r["n_words"], r["n_features"], r["weight"], r["score"]) for i, r in found.items()} == expected
    fit = sorted((i for i, e in expected.items() if e[0] >= 20), key=lambda i: (-expected[i][3], -1 if i is None else i))
    drawn = fit[:len(fit) // 10]
    assert {i: r["rank"] for i, r in found.items() if r["rank"]} == {i: n + 1 for n, i in enumerate(drawn)}
    taken = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), run=run)
    assert taken.columns == docs.columns and {r["doc_id"] for r in taken.collect()} == set(drawn)


def test_draw_from_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.rank(resampling.score(none, none)).collect() == []
    assert resampling.resample(none, none).collect() == []
