"""Language, quality, SimHash and HTML operators on small rows made up for the tests."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from issuemart.llm import html, language, quality, simhash

DOCS = "doc_id long, text string, lang string, score string, row string"


def test_language_of_odd_texts(spark):
    english, german = "the cat sat on the mat with them", "der hund und die katze sind nicht hier"
    rows = [(i, (english, german)[i % 2] * (1 + i % 3), ("en", "de")[i % 2], "x", "y") for i in range(40)]
    model = language.fit_languages(spark.createDataFrame(rows, DOCS))
    odd = [(1, "The mat", None, "", ""), (1, "The mat", None, "", ""), (2, None, "en", None, None), (3, "", None, "", ""),
           (None, "12 34 !?", None, "", ""), (5, german * 60_000, None, "", "")]
    docs = spark.createDataFrame(odd, DOCS)
    found = docs.select("doc_id", language.predict_language(docs, model).alias("p")).select("doc_id", "p.*").collect()
    assert [r["lang"] for r in found] == ["en", "en", "und", "und", "und", "de"]
    assert all(0 <= r["score"] <= 1 for r in found)
    none = language.fit_languages(docs.where("false"))
    assert docs.select(language.predict_language(docs, none)["lang"]).distinct().collect() == [("und",)]
    assert docs.where("false").select(language.predict_language(docs, model)).collect() == []


def test_quality_of_held_out_and_odd_texts(spark):
    rng = np.random.default_rng(3)
    words = ["stone", "river", "light", "paper", "window", "garden", "often", "under", "music", "table"]
    make = {1: lambda: " ".join(rng.choice(words, 60)) + ".", 0: lambda: " | ".join(w.upper() + "$$$" for w in rng.choice(words, 60))}
    rows = [(i, make[i % 2](), None, "", "") for i in range(400)]
    docs, labels = spark.createDataFrame(rows, DOCS), spark.range(400).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("quality"))
    model = quality.fit_quality(docs, labels.where("doc_id < 300"))
    scored = docs.where("doc_id >= 300").select("doc_id", quality.quality_score(docs, model).alias("s")).collect()
    assert np.mean([(r["s"] >= 0.7) == bool(r["doc_id"] % 2) for r in scored]) > 0.95
    odd = spark.createDataFrame([(None, None, None, "", ""), (1, "", None, "", ""), (2, " ".join(make[1]() for _ in range(500)), None, "", "")], DOCS)
    first, second, long_text = (r[0] for r in odd.select(quality.quality_score(odd, model)).collect())
    assert first == second and 0 <= first <= 1 and long_text > 0.7
    blank = quality.fit_quality(docs, labels.where("quality = 1"))
    assert docs.select(quality.quality_score(docs, blank)).distinct().collect() == [(0.5,)]


def test_pipeline_keeps_what_counts_as_good(spark, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "read_table", lambda *_: None)
    monkeypatch.setattr(quality, "fit_quality", lambda *_: None)
    monkeypatch.setattr(quality, "quality_score", lambda *_: F.col("score").cast("double"))
    docs = spark.createDataFrame([(i, "", None, s, "") for i, s in enumerate(["0.4", "0.6", "0.7", "0.9"])], DOCS)
    assert [r["doc_id"] for r in corpus_pipeline.keep_good_text(spark, docs, "").collect()] == [2, 3]


def test_pipeline_keeps_one_of_each_group_though_ids_repeat(spark):
    rng = np.random.default_rng(9)
    texts = [" ".join(f"{w}{x}" for x in rng.integers(0, 10_000, 80)) for w in "abcdef"]
    rows = [(1, texts[0]), (1, texts[1]), (2, texts[2]), (2, texts[3]), (3, texts[0]), (1, texts[0]), (None, texts[4]),
            (None, texts[5]), (None, texts[5]), (4, texts[4] + " "), (5, None), (6, "")]
    docs = spark.createDataFrame([(i, t, None, "", "") for i, t in rows], DOCS)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == sorted(
        [(1, texts[0]), (1, texts[1]), (2, texts[2]), (2, texts[3]), (4, texts[4] + " "), (0, texts[5]), (5, "")])
    assert corpus_pipeline.keep_one_of_each_group(spark, docs.where("false"), "").collect() == []


def test_pipeline_drops_texts_without_a_language_and_repeats_small_sources(spark):
    english, german = "the cat sat on the mat with them", "der hund und die katze sind nicht hier"
    rows = [(i, (english, german)[i % 2] * (1 + i % 3), ("en", "de")[i % 2], None, None) for i in range(40)]
    docs = spark.createDataFrame([*rows, (50, "1 2 3", "en", None, None), (51, None, "en", None, None)], DOCS)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(40))
    mixed = corpus_pipeline.mix_sources(spark, docs.withColumn("source", F.lit("s")), "")
    assert mixed.groupBy("doc_id").count().where("count > 2").isEmpty() and mixed.count() > docs.count()


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    bits = [sum(xxhash.xxh64_intdigest(s.encode(), seed=42) >> b & 1 for s in shingles) for b in range(64)]
    return sum(1 << b for b, n in enumerate(bits) if 2 * n > len(shingles))


def test_simhash_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 16)  # so that there are many tiles
    rng = np.random.default_rng(5)
    base = " ".join(f"w{i}" for i in range(400))
    texts = [None, "", " \t\n", "One", "one", "ÄB c", " x y z"]
    texts += [base.replace(f"w{i} ", f"v{i} ") for i in range(60)] + [base] * 30
    texts += [" ".join(rng.choice(list("abcdefgh"), 9)) for _ in range(200)]
    rows = [(len(texts) - i, t, None, "", "") for i, t in enumerate(texts)] + [(None, "One", None, "", ""), (7, texts[0], None, "", "")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).toPandas()
    assert len(found) == len(rows)
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows if i != 7 and i is not None}
    known = found[found["doc_id"].notna() & (found["doc_id"] != 7)]
    assert all(int(p) % 2**64 == prints[int(i)] for i, p in zip(known["doc_id"], known["fingerprint"], strict=True))
    rest = found[found["doc_id"].notna()]
    fp, label = rest["fingerprint"].to_numpy(np.int64), rest["doc_id"].to_numpy(np.int64)
    near = np.bitwise_count(fp[:, None] ^ fp[None]) <= 2
    while True:
        new = np.where(near, label[None], 1 << 60).min(axis=1)
        if (new == label).all():
            break
        label = new
    assert (label == rest["component_id"].to_numpy(np.int64)).all()
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).collect() == []


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar">
<div class=zz>Call us   now</div><header><h2>Site</h2></header><nav><ul><li><a>Menu</a></ul></nav>
<div class="content"><h1>News &amp; {n}</h1><p><b>Some <i>te</i>xt {n}<br>here<p>more&nbsp;{n}<script>if (a<b) x("</p>")</script></p>
<aside>Side</aside><form><input><label>Name</label></form><section id="comments"><p>I disagree {n}</p></section></div>
<div class="cookie-notice">We use cookies</div><footer>&copy; Us {n}</footer>"""


def test_pages_lose_what_stays_the_same(spark):
    rows = [(i, "http://a.example/" + str(i), PAGE.format(n=f"n{i}x"), "t") for i in range(12)]
    rows += [(20, "http://b.example", PAGE.format(n="1"), "t"), (21, None, None, "t"), (22, "x", "", None),
             (23, "http://a.example/", "<article>Just &lt;this&gt;<div class=ad>Buy</div></article><p>not", "t")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r["row"]["page_id"]: r["text"] for r in html.extract_text(pages).collect()}
    for i in range(12):
        assert found[i] == f"News & n{i}x Some text n{i}x here more n{i}x"
    assert found[20] == "Call us now News & 1 Some text 1 here more 1"  # one page shows nothing about its site
    assert (found[21], found[22], found[23]) == ("", "", "Just <this>")
    assert html.extract_text(pages.where("false")).collect() == []


def test_articles_are_judged_by_their_site(spark):
    page = ("<body><h1>About n{0}x</h1><p>Call us now<article><h2>News n{0}x</h2><p>Text n{0}x<p>Prices may change"
            "<ul><li>yes<li>n{0}x</ul><table class=us><tr><td>We ship</table></article>")
    rows = [(i, "http://a.example/" + str(i), page.format(i)) for i in range(12)] + [(20, "http://b.example", page.format(20))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["row"]["page_id"]: r["text"] for r in html.extract_text(pages).collect()}
    for i in range(12):
        assert found[i] == f"About n{i}x News n{i}x Text n{i}x yes n{i}x"
    assert found[20] == "News n20x Text n20x Prices may change yes n20x We ship"


def test_headings_that_recur_on_a_site_stay_with_their_text(spark):
    page = "<body><article><h1>Dish n{0}x</h1>{1}<h2>Method</h2><p>Stir n{0}x<h2>Newsletter</h2><p>Sign up today</article>"
    rows = [(i, f"http://a.example/{i}", page.format(i, "<h2>Ingredients</h2><p>Salt n%dx" % i if i % 3 == 0 else "")) for i in range(60)]
    found = {r["row"]["page_id"]: r["text"] for r in html.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(60):
        salt = f"Ingredients Salt n{i}x " if i % 3 == 0 else ""
        assert found[i] == f"Dish n{i}x {salt}Method Stir n{i}x"


def test_wrappers_of_the_main_text_are_no_furniture():
    def text(page: str) -> str:
        return html.main_text(page, [], [])

    body = "<h1>News</h1><p>Some longer text of the page</p><div class=sidebar><p>Other</p></div>"
    assert text(f"<form><label>Find</label><input><select><option>All</select>{body}</form>") == "News Some longer text of the page"
    assert text(f'<div class="layout sidebar-right">{body}</div>') == "News Some longer text of the page"
    assert text("<form><article><p>Text</article></form>") == "Text"
    assert text("<form><div><main><p>Text</main></div></form><div class=ad>Much longer than the text</div>") == "Text"
    assert text("<h1>News</h1><p>Short<section id=comments><p>I disagree with all of this</section>") == "News Short"
    assert text("<ul class=menu><li><a href=/>A long list of pages</a></ul><p>Short") == "Short"
    formula = "<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math>"
    assert text(f"<article><p>So {formula} holds</p></article>") == "So x=2 holds"


def test_copies_of_a_page_count_once(spark):
    copied = "<body><h1>Prices</h1><p>All in euros<table><tr><td>Tea<td>3</table>"
    rows = [(i, f"http://{site}.example/?from={i}", copied) for i in range(12) for site in "ab"]
    rows += [(100 + i, f"http://b.example/{i}", f"<body><h1>News n{i}x</h1><p>Text n{i}x") for i in range(12)]
    found = html.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["text"] for r in found if r["row"]["page_id"] < 100} == {"Prices All in euros Tea 3"}
    assert {r["text"] for r in found if r["row"]["page_id"] >= 100} == {f"News n{i}x Text n{i}x" for i in range(12)}


def test_importance_of_a_style_tree():
    nodes = pd.DataFrame({"host": "h", "path": ["/html", "/html/div", "/html/div/p", "/html/span"],
                          "texts": [None, None, 0.9, 0.0], "layout": [0.0, 0.0, 0.0, 0.0], "outside": [False, False, True, True]})
    assert html.judge(nodes).values.tolist() == [["h", "/html/span", True], ["h", "/html/div/p", False]]
