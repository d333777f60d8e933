"""Vector search and links, token tables, packing, mixing and sharding against plain versions."""

from __future__ import annotations

import itertools
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from issuemart.llm import forest, jobs, links, mixing, packing, sharding, tokens, topk
from issuemart.session import scratch_path

DOCS = "doc_id long, text string, source string, size string, shard string"


def test_components_of_chains_and_stars(spark):
    pairs = [(i + 1, i) for i in range(100, 160)] + [(x, 5) for x in range(200, 500)] + [(9, 9)]
    found = dict(links.connected(spark.createDataFrame(pairs, "a long, b long")).collect())
    assert found == {i: 100 for i in range(100, 161)} | {x: 5 for x in (5, *range(200, 500))}
    assert links.connected(spark.createDataFrame([], "a long, b long")).collect() == []


@pytest.mark.parametrize(("scale", "most"), [(1, 3), (1 << 28, 3), (1, 1 << 29)])
def test_top_matches_are_exact(spark, scale, most, monkeypatch):
    monkeypatch.setattr(topk, "QUERIES_AT_ONCE", 4)
    rng = np.random.default_rng(2)
    rows = [(i, (rng.integers(-most, most + 1, rng.integers(4, 7)) * scale).tolist()) for i in range(60)] + [(3, [scale] * 6)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = topk.top_matches(frame, frame.where("vec_id % 6 = 0"), k=5)
    expected = []
    for q, v in rows[::6][:10]:
        scores = sorted((-sum(a * b for a, b in zip(v, w, strict=False)), i) for i, w in rows if i != q)
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    few = topk.top_matches(frame.where("vec_id < 2"), frame.where("vec_id = 0"), k=5)
    assert few.count() == 1
    assert topk.top_matches(frame.where("false"), frame.where("false")).collect() == []


def test_vector_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(forest, "LEAF", 40)
    monkeypatch.setattr(forest, "BLOCK", 50)
    rng = np.random.default_rng(4)
    base = rng.standard_normal((300, 16))
    vectors = np.concatenate([base, base[:40] + 0.05 * rng.standard_normal((40, 16)), base[:1] + 0.01 * rng.standard_normal((120, 16)), base[5:6], base[5:6]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [None] * 16), (904, [float("nan")] * 16), (905, [float("inf")] * 16)]
    found = forest.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).toPandas()
    found = found.sort_values("vec_id")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    ours = found["n_links"].to_numpy()[:len(rows)]
    assert (ours <= expected).all() and ours.sum() > 0.98 * expected.sum()
    alone = found[found["vec_id"] >= 900]
    assert (alone["n_links"] == 0).all() and alone["kept"].all() and (found["kept"] == (found["vec_id"] == found["component_id"])).all()


def test_large_group_near_the_threshold_keeps_its_links(spark, monkeypatch):
    monkeypatch.setattr(forest, "LEAF", 30)
    rng = np.random.default_rng(6)
    unit = rng.standard_normal((4000, 64))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    unit[:3000] = np.sqrt(0.955) * unit[-1] + np.sqrt(0.045) * unit[:3000]
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(unit)], "vec_id long, embedding array<double>")
    found = forest.near_duplicate_vectors(rows).agg(F.sum("n_links")).first()[0]
    expected = (unit @ unit.T >= 0.95).sum() - len(unit)
    assert 0.98 * expected < found <= expected


def tokenizer_file(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


ODD_TEXTS = ["", "Hello  world\n\n", " \n a\tb  c", "it's <|endoftext|> 12½ naïve 日本 \x00 x", "!", "word " * 3000, "tail "]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_tables_read_back_exactly(spark, name):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file(name))
    rows = [(i * 7 % 40, t, None, None, None) for i, t in enumerate(ODD_TEXTS * 4)] + [(None, None, None, None, None), (3, None, None, None, None)]
    folder = scratch_path(spark, "token-test")
    tokens.write_tokens(spark.createDataFrame(rows, DOCS), folder, tokenizer_file(name), length=64)
    found = tokens.read_tokens(spark, folder).toPandas().sort_values("start")
    ids = {i: [plain.encode(t or "", add_special_tokens=False).ids + [0] for k, t, *_ in rows if k == i] for i, *_ in rows}
    expected = sorted((-1 if i is None else i, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, all_ in ids.items() for x in all_)
    assert sorted(zip(found["doc_id"].fillna(-1).astype(int), found["n_tokens"], found["ids_crc32"], strict=True)) == expected
    assert (found["start"] == found["n_tokens"].cumsum() - found["n_tokens"]).all()
    assert found["doc_id"].dropna().is_monotonic_increasing


def test_encoder_equals_the_library_and_forgets(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(tokens, "CHARACTERS_AT_ONCE", 500)
    monkeypatch.setattr(tokens, "KNOWN_CHARACTERS", 2000)
    rng = np.random.default_rng(7)
    some = [" ", "  ", "\n", "\t", "a", "B", "é", "'s", "'", "1", "²", ".", "\0", "\u00a0", "\x1c", "日", "\u0301", "x<|endoftext|>"]
    texts = [*ODD_TEXTS, None, *("".join(rng.choice(some, 40)) for _ in range(3000)), *("日本語" * 700 + str(i) for i in range(50))]
    encode = tokens.Encoder(tokens.read_definition(tokenizer_file("byte_bpe_50k.json")))
    plain = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    assert [ids.tolist() for ids in encode(texts)] == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert sum(map(len, encode.known | encode.older)) < 10_000


def test_workers_keep_no_words_after_encoding(spark):
    file = tokenizer_file("byte_bpe_50k.json")
    definition = tokens.read_definition(file)

    def known(batches):
        for batch in batches:
            encode = tokens.encoder(definition)
            yield batch.assign(id=len(encode.known) + len(encode.older))

    docs = spark.range(400).selectExpr("id as doc_id", "concat('some words and number ', id) as text").repartition(8)
    packing.encoded_pieces(docs, file).write.format("noop").mode("overwrite").save()
    tokens.write_tokens(docs, scratch_path(spark, "token-test"), file)
    assert {r["id"] for r in spark.range(0, 64, 1, 8).mapInPandas(known, "id long").collect()} == {0}


def test_known_words_take_little_memory():
    import tracemalloc

    import pyarrow as pa

    encode = tokens.Encoder(tokens.read_definition(tokenizer_file("byte_bpe_50k.json")))
    words, before = 150_000, pa.total_allocated_bytes()
    tracemalloc.start()
    assert [len(ids) > words for ids in encode([" ".join(f"w{i:x}q" for i in range(words))])] == [True]
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert len(encode.known) == words
    assert held < 100 * words


def test_single_sequences_have_masks(tmp_path):
    import pyarrow as pa

    with pa.OSFile(str(tmp_path / "x"), "wb") as sink:
        writer = tokens.SequenceWriter(sink, np.dtype(np.uint16), 4)
        for n in (3, 5000, 2):
            writer.add(np.arange(n))
        writer.close()
    reader = tokens.SequenceReader(pa.memory_map(str(tmp_path / "x")))
    assert reader.sequence(0)[0].tolist() == [0, 1, 2, 0] and reader.sequence(0)[1].all()
    assert reader.sequence(1251)[1].tolist() == [True, False, False, False]
    assert reader.span(3, 5000).tolist() == list(range(5000))


def test_boundaries_are_optimal():
    rng = np.random.default_rng(0)
    for _ in range(100):
        lengths, k = np.sort(rng.choice(30, rng.integers(1, 9), replace=False)), int(rng.integers(1, 5))
        counts = rng.integers(1, 9, len(lengths))
        padding = lambda b: sum(c * (min(x for x in b if x >= n) - n) for n, c in zip(lengths, counts, strict=True))
        best = min(padding(b) for m in range(1, k + 1) for b in itertools.combinations(lengths, m) if b[-1] == lengths[-1])
        found = packing.best_boundaries(lengths, counts, k)
        assert len(found) <= k and padding(found) == best


def test_batches_fit_the_budget(spark):
    rows = spark.range(5000).select("id", (F.col("id") * 37 % 500).cast("int").alias("length"), F.lit("x").alias("slot"))
    rows = rows.unionByName(spark.createDataFrame([(-1, None, None), (-2, 9000, None)], "id long, length int, slot string"))
    found = packing.pack(rows, buckets=5, budget=4096).select("row.id", "row.length", "bucket_length", "batch", "slot").toPandas()
    batches = found.groupby("batch")
    assert len(found) == 5002 and (found["length"].fillna(0) <= found["bucket_length"]).all()
    assert (batches["bucket_length"].nunique() == 1).all() and (batches["slot"].nunique() == batches.size()).all()
    full = batches.size() * batches["bucket_length"].first()
    assert (full[batches.size() > 1] <= 4096).all()
    assert packing.pack(rows.where("false")).collect() == []


def test_pieces_hold_every_id(spark):
    rows = spark.createDataFrame([(1, "a b c " * 50, None, None, None), (2, None, None, None, None)], DOCS)
    pieces = packing.encoded_pieces(rows, tokenizer_file("byte_bpe_50k.json"), max_length=64)
    pieces = pieces.withColumn("ids", packing.token_ids("ids")).orderBy("doc_id", "piece").toPandas()
    encode = tokens.Encoder(tokens.read_definition(tokenizer_file("byte_bpe_50k.json")))
    assert np.concatenate(pieces["ids"]).tolist() == [*next(encode(["a b c " * 50])).tolist(), 0, 0]
    assert (pieces["length"] == pieces["ids"].map(len)).all() and pieces["length"].max() == 64


def test_packed_documents_hold_their_ids(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "tokenizer_file", lambda path=tokenizer_file("byte_bpe_50k.json"): path)
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(ODD_TEXTS)], DOCS)
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    found = {(r["doc_id"], r["piece"]): r["ids"] for r in jobs.pack_documents(spark, scratch).collect()}
    pieces = packing.encoded_pieces(docs, jobs.tokenizer_file()).collect()
    assert found == {(r["doc_id"], r["piece"]): r["ids"] for r in pieces}


def test_mix_meets_targets_and_repeats_itself(spark):
    sizes = [int(x) for x in np.random.default_rng(1).integers(0, 60, 900)]
    sources = ["a", "a", "a", "a", "B", None]
    rows = [(i, "w " * n, sources[i % 6], "x", "y") for i, n in enumerate(sizes)] + [(7, None, "empty", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    plan = mixing.plan_mix(docs, shards=4).toPandas()
    plan["taken"] = plan["shards"].map(len) * plan["size"]
    assert plan["shards"].map(len).max() <= 2 and len(plan) == len(rows)
    for _, own in plan.groupby("source", dropna=False):
        assert own["size"].sum() == own["source_size"].iloc[0]
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 2
    assert plan.groupby("source", dropna=False)["target"].first().sum() == pytest.approx(1.5 * sum(sizes))
    again = mixing.plan_mix(docs.repartition(7), shards=4).toPandas()
    key = lambda p: sorted((i, s, *x) for i, s, x in zip(p["doc_id"], p["size"], p["shards"], strict=True))
    assert key(plan) == key(again)
    mixed = mixing.mix(docs.where("doc_id <> 7"), shards=4)
    assert mixed.columns == docs.columns and abs(mixed.count() - plan["shards"].map(len).sum()) <= 60
    assert mixing.plan_mix(docs.where("false")).collect() == []


def test_documents_that_share_ids_are_not_taken_too_often(spark):
    rows = [(i % 40, "w " * (5 + i % 50), "abc"[i // 100], "x", str(i)) for i in range(300)]
    docs = spark.createDataFrame(rows, DOCS)
    plan = mixing.plan_mix(docs, shards=4).toPandas()
    assert plan["shards"].map(len).max() <= 2 and len(plan) == len(rows)
    words = plan.assign(taken=plan["shards"].map(len) * plan["size"]).groupby("source")[["taken", "target"]].agg({"taken": "sum", "target": "first"})
    assert (abs(words["taken"] - words["target"]) <= 100).all()
    mixed = mixing.mix(docs, shards=4).groupBy("shard").count().toPandas()
    assert mixed["count"].max() <= 2 and mixed["count"].sum() == plan["shards"].map(len).sum()


def test_targets_stop_at_the_limit():
    found = mixing.targets(np.array([10, 100, 0, 50]), np.array([3.0, 1.0, 2.0, 3.0]), 240.0, 2.0)
    assert found.tolist() == [20.0, 120.0, 0.0, 100.0]


def test_shards_are_even_and_move_little(spark):
    docs = spark.createDataFrame([(i, "t", "s", "x", "y") for i in range(2003)] + [(1, "t", None, None, None), (None, None, None, None, None)], DOCS)
    old, new = (sharding.assign_shards(docs, shards=n).select("row.doc_id", "shard", "slot").toPandas() for n in (16, 17))
    for found in (old, new):
        slots = found.groupby("shard")["slot"]
        assert slots.size().max() - slots.size().min() <= 1 and (slots.max() + 1 == slots.size()).all() and (slots.nunique() == slots.size()).all()
    both = old.drop_duplicates("doc_id").merge(new.drop_duplicates("doc_id"), on="doc_id")
    assert (both["shard_x"] != both["shard_y"]).mean() < 0.2
    assert sharding.assign_shards(docs.where("false")).collect() == []
