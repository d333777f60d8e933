"""Main text of web pages by site style trees.

The pages of one host are merged into a tree of element paths. A text node is important if
its texts differ from page to page, a container if its layout does; a branch weighs its own
layout against the importance of what it holds. Branches that stay the same all over a site
are removed from each of its pages, and so are single texts found on nearly all of them. A
marked article loses only such texts, and headings stay with what is below them. Copies of a
page, say under other query strings, count once.

Menus, footers, forms, comments and the like declare themselves and go whatever their
importance, unless they are wrapped around the main text. Where a site has too few pages to judge, a marked article stays whole and text
outside it goes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemart.session import checkpoint_dir, scratch_path

MIN_PAGES = 8  # of a host with a node, before the node is judged
LEAST_IMPORTANCE = 0.3
LAYOUT_WEIGHT = 0.1  # of a container's layout for each child it has, against the children's importance
MAX_BROADCAST_BRANCHES = 50_000
COMMON = 0.9  # of a site's pages, from which on a text of its own says nothing
NODES = pa.list_(pa.struct([("path", pa.string()), ("kind", pa.string()), ("feature", pa.int64())]))

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var "
             # formulas
             "annotation annotation-xml maction math menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded "
             "mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder "
             "munderover none semantics".split())
NO_TEXT = set("head title script style noscript template svg iframe object audio video canvas button select "
              "option textarea annotation annotation-xml nav menu footer aside dialog".split())
PROSE = set("p h1 h2 h3 h4 h5 h6 blockquote pre li dd dt td th figcaption".split())
CLOSES = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
# Words in a class, id or role that name page furniture.
FURNITURE = set("ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
                "complementary consent contentinfo cookie cookies dialog disqus footer form login masthead menu modal "
                "nav navbar navigation newsletter notice notices overlay pager pagination popup promo promoted related "
                "replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar "
                "widget".split())
# Those among them that have prose of their own, which can be longer than the page's.
OWN_PROSE = set("ad ads advert adverts advertisement advertising alert comment comments complementary consent cookie "
                "cookies disqus newsletter notice notices promo promoted related replies reply respond sponsor sponsored".split())

_names = re.compile(r"[^\W\d_]+")
_heading = re.compile(r"/h([1-6])(\.[^/]*)?$")
_values = re.compile(r"/(td|th|li|dd|dt)(\.[^/]*)?$")  # their texts recur by chance, so they go only with their branch


def text_hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) >> 1


class Block(NamedTuple):
    path: str
    text: str
    article: bool  # inside a marked article

    @property
    def leaf(self) -> str:
        """The text as a node below its element."""
        return f"{self.path}/#{text_hash(self.text)}"


class Element(NamedTuple):
    tag: str
    path: str
    article: bool
    furniture: bool
    children: list[str]
    wrappers: tuple[int, ...] = ()  # numbers of the forms and labelled elements around it
    harmless: int = 0  # how many of them are around its article


class Piece(NamedTuple):
    """Text as read, before it is known which wrappers are furniture."""
    owner: Element
    text: str
    prose: int  # characters outside of links


class PageParser(HTMLParser):
    """Splits a page into blocks of text with their element paths. Inline elements belong to
    their block; unclosed and stray tags are taken as browsers take them, near enough."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack = [Element("", "", False, False, [])]
        self.pieces: list[Piece] = []
        self.closed: list[Element] = []
        self.own_prose: list[bool] = []  # of each wrapper
        self.waiting: list[str] = []
        self.in_link, self.prose = False, 0
        self.blocks: list[Block] = []
        self.layouts: list[tuple[str, str]] = []

    def flush(self) -> None:
        top = self.stack[-1]
        if self.waiting and not top.furniture:
            text = " ".join("".join(self.waiting).split())
            if text:
                self.pieces.append(Piece(top, text, self.prose))
        self.waiting, self.in_link, self.prose = [], False, 0

    def pop(self, depth: int) -> None:
        self.flush()
        while len(self.stack) > depth:
            done = self.stack.pop()
            if not done.furniture:
                self.closed.append(done)

    def settle(self) -> None:
        """Fill ``blocks`` and ``layouts``. A wrapper is no furniture if it holds most of the
        prose (of the articles, if there are any), and the headline if it may have prose of its own."""
        held, headed, total = Counter[int](), set[int](), 0
        for owner, _, prose in [p for p in self.pieces if p.owner.article] or self.pieces:
            total += prose
            for n in owner.wrappers:
                held[n] += prose
            if owner.tag == "h1":
                headed.update(owner.wrappers)
        furniture = {n for n, own in enumerate(self.own_prose) if 2 * held[n] <= total or (own and n not in headed)}

        def stays(e: Element) -> bool:
            return furniture.isdisjoint(e.wrappers[e.harmless:])

        self.blocks = [Block(p.owner.path, p.text, p.owner.article) for p in self.pieces if stays(p.owner)]
        self.layouts = [(e.path, " ".join(e.children)) for e in self.closed if stays(e)]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.waiting.append(" ")
        if tag in VOID:
            return
        about = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden", "aria-hidden")}
        labels = [w for w in " ".join(about.get(k, "") for k in ("class", "id", "role")).lower().split()
                  if not w.startswith(("has-", "with-", "no-"))]
        words = {w for label in labels for w in _names.findall(label)}
        wrapper = bool(words & FURNITURE) or tag == "form"
        furniture = ("hidden" in about or about.get("aria-hidden") == "true" or tag in NO_TEXT
                     or (tag in ("label", "legend") and any(e.tag == "form" for e in self.stack)))
        if tag in INLINE and not furniture and not wrapper:
            self.in_link |= tag == "a"
            return
        if tag not in INLINE:
            self.close_implied(tag)
        self.flush()
        top = self.stack[-1]
        marked = ((tag in ("article", "main") or "main" in about.get("role", ""))
                  and not (words & {"comment", "comments", "reply", "replies"}))
        wrappers, harmless = top.wrappers, top.harmless
        if marked and not top.article:
            furniture, harmless = top.tag in NO_TEXT, len(wrappers)  # labels around an article don't make it furniture
        elif tag in ("html", "body"):
            furniture = False
        else:
            furniture = top.furniture or furniture or (tag == "header" and not top.article)
            if wrapper:
                wrappers = (*wrappers, len(self.own_prose))
                self.own_prose.append(bool(words & OWN_PROSE))
        label = ".".join([tag, *_names.findall(labels[0])] if labels else [tag])
        top.children.append(label)
        self.stack.append(Element(tag, f"{top.path}/{label}", top.article or marked, furniture, [], wrappers, harmless))

    def close_implied(self, tag: str) -> None:
        closed = CLOSES.get(tag, {"p"})
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag in closed:
                self.pop(depth)
                return
            if self.stack[depth].tag not in PROSE:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag == tag:
                self.pop(depth)
                return

    def handle_data(self, data: str) -> None:
        self.waiting.append(data)
        if not self.in_link:
            self.prose += len(data.strip())


def parse(html: str | None) -> PageParser:
    page = PageParser()
    page.feed(html or "")
    page.close()
    page.pop(1)
    page.settle()
    return page


def main_text(html: str | None, removed: list[str], important: list[str]) -> str:
    """Text of a page without furniture and the ``removed`` branches and texts. If the page marks an
    article, text outside it stays only in the ``important`` elements, and a branch inside it loses
    only the texts that are removed themselves, but no heading with text left below it."""
    blocks = parse(html).blocks
    marked, gone, kept = any(b.article for b in blocks), set(removed), set(important)
    found = []
    below = [False] * 7  # whether text follows before the next heading of that level or a higher one
    for b in reversed(blocks):
        common = b.leaf in gone
        branch = not gone.isdisjoint(accumulate(b.path.split("/"), "{}/{}".format))
        stays = not (common and not _values.search(b.path)) and (not branch or (b.article and not common))
        heading = _heading.search(b.path)
        level = int(heading[1]) if heading else 7
        stays = (b.article or not marked or b.path in kept) and (stays or (b.article and level < 7 and below[level]))
        if stays:
            found.append(b.text)
            below[:level] = [True] * level
        if heading:
            below[level:] = [False] * (7 - level)
    return " ".join(reversed(found))


def host(url: str) -> Column:
    return F.lower(F.regexp_extract(F.col(url), r"^\w+://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def judge(nodes: pd.DataFrame) -> pd.DataFrame:
    """The topmost branches of one host's style tree in which no node is important enough, as
    ``removed``, and the others that have texts outside of marked articles.

    ``nodes`` holds path, texts (importance of its texts, or null), layout (of its children) and
    outside (whether it has texts outside of the article that their page marks).
    """
    known = {n.path: n for n in nodes.itertuples(index=False)}
    children: dict[str, list[str]] = {}
    for path in known:
        children.setdefault(path.rpartition("/")[0], []).append(path)
    importance: dict[str, float] = {}
    low: set[str] = set()
    for path in sorted(known, key=lambda p: -p.count("/")):
        below = [importance[c] for c in children.get(path, [])]
        held = below + ([known[path].texts] if pd.notna(known[path].texts) else [])
        keep = (1 - LAYOUT_WEIGHT) ** len(below)
        importance[path] = (1 - keep) * known[path].layout + keep * (np.mean(held) if held else 1.0)
        if importance[path] < LEAST_IMPORTANCE and low.issuperset(children.get(path, [])):
            low.add(path)
    top = [path for path in low if path.rpartition("/")[0] not in low]
    kept = [path for path in known if known[path].outside and importance[path] >= LEAST_IMPORTANCE]
    return pd.DataFrame({"host": nodes["host"].iloc[0], "branch": pd.Series(top + kept, dtype=object),
                         "removed": [True] * len(top) + [False] * len(kept)})


def judged_branches(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """``host`` and ``branch`` (element path, or one text below it) of what the style trees of all
    hosts remove, and with ``removed`` false the elements whose texts count outside of articles too."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for site, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                page = parse(html)
                marked = any(b.article for b in page.blocks)
                own = {(b.path, "outside" if marked and not b.article else "text", b.text) for b in page.blocks}
                own.update((path, "layout", layout) for path, layout in page.layouts)
                own.update((path, "page", "") for path, _ in page.layouts)
                content = xxhash.xxh3_128_digest("\0".join(b.text for b in page.blocks))
                found.append((site, content, sorted((path, kind, text_hash(what)) for path, kind, what in own)))
            if found:
                sites, contents, nodes = zip(*found, strict=True)
                nodes = [[dict(zip(("path", "kind", "feature"), node, strict=True)) for node in own] for own in nodes]
                yield pa.record_batch([pa.array(sites), pa.array(contents), pa.array(nodes, NODES)], names=["host", "content", "own"])

    sites = pages.select(host(url).alias("host"), F.col(html).alias("html")).where("host <> '' and html is not null")
    seen = sites.mapInArrow(features, "host string, content binary, own array<struct<path string, kind string, feature long>>")
    seen = seen.groupBy("host", "content").agg(F.min("own").alias("own")).select("host", F.inline("own"))
    stored = scratch_path(pages.sparkSession, "site-features")
    seen.groupBy("host", "path", "kind", "feature").agg(F.count(F.lit(1)).alias("n")).write.parquet(stored)
    counts = pages.sparkSession.read.parquet(stored)
    # With m pages: a text on n of them has entropy ln(n) / ln(m); layouts with shares p have -sum(p ln(p)) / ln(m).
    page, outside, layout = (F.col("kind") == kind for kind in ("page", "outside", "layout"))
    text = F.col("kind").isin("text", "outside")
    nodes = counts.groupBy("host", "path").agg(
        F.max(F.when(page, F.col("n"))).alias("m"), F.avg(F.when(text, F.log("n"))).alias("text_ln"),
        F.sum(F.when(layout, F.col("n") * F.log("n"))).alias("layout_nln"), F.max(outside).alias("outside"))
    judged = nodes.where(F.col("m") >= MIN_PAGES).select(
        "host", "path", "m", "outside", (1 - F.col("text_ln") / F.log("m")).alias("texts"),
        (1 - F.col("layout_nln") / F.col("m") / F.log("m")).alias("layout"))
    branches = judged.groupBy("host").applyInPandas(judge, "host string, branch string, removed boolean")
    sites = judged.groupBy("host").agg(F.max("m").alias("pages"))
    common = (
        counts.where(text & (F.col("n") >= COMMON * MIN_PAGES)).join(sites, "host").where(F.col("n") >= COMMON * F.col("pages"))
        .select("host", F.concat("path", F.lit("/#"), F.col("feature").cast("string")).alias("branch"), F.lit(True).alias("removed"))
    )
    return branches.unionByName(common.distinct())


def extract_text(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """``row`` (the input row as a struct) and ``text``, the main text of its whole page.

    Null or empty html gives an empty text. Pages without a host in their url are read by
    what their elements declare alone.
    """
    checkpoint_dir(pages.sparkSession)
    judged = judged_branches(pages, html, url).checkpoint()
    removed, branch = F.col("removed"), F.col("branch")
    by_host = judged.groupBy("host").agg(F.collect_list(F.when(removed, branch)).alias("removed"),
                                         F.collect_list(F.when(~removed, branch)).alias("important"))
    if judged.count() <= MAX_BROADCAST_BRANCHES:
        by_host = F.broadcast(by_host)

    @F.pandas_udf("string")
    def text_of(html: pd.Series, removed: pd.Series, important: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, *([] if x is None else list(x) for x in lists))
                          for h, *lists in zip(html, removed, important, strict=True)], dtype=object)

    rows = pages.select(F.struct("*").alias("row"), host(url).alias("host")).join(by_host, "host", "left")
    return rows.select("row", text_of(f"row.{html}", "removed", "important").alias("text"))
