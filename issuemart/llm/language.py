"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased and everything but letters becomes a single space. Their 1-, 2- and
3-grams are hashed into ``BUCKETS`` columns. Fitting counts buckets per language in Spark
tasks; the resulting log-probability matrix (languages x buckets) is broadcast. Scoring
looks up each n-gram's row and sums them per text, a batch of texts at a time.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
UNDETERMINED = "und"
MAX_LANGUAGES = 500  # bounds the broadcast matrix to 130 MB
EVIDENCE = 50  # n-grams that a score counts at most, so that long texts keep graded scores
SLICE = 1 << 20  # characters turned into n-grams at a time



@dataclass(frozen=True)
class LanguageModel:
    labels: list[str]
    log_prob: np.ndarray  # languages x BUCKETS


@cache
def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def letter_codes(text: str) -> np.ndarray:
    """Code points of the lower-cased text, each run of other characters than letters as one space."""
    codes = np.frombuffer((" " + text.lower() + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = letters()[codes]
    kept = is_letter.copy()
    kept[1:] |= is_letter[:-1]
    kept[0] = True
    return np.where(is_letter, codes, np.uint32(32))[kept]


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """The hash buckets of all n-grams of a text, in bounded pieces."""
    overlap = max(ORDERS) - 1
    for at in range(0, len(text), SLICE):
        codes = letter_codes(text[at:at + SLICE + overlap])
        for n in ORDERS:
            count = len(codes) - n + 1
            if count > 0:
                h = np.full(count, n, np.uint32)
                for j in range(n):
                    h = (h ^ codes[j:j + count]) * np.uint32(0x9E3779B1)
                    h ^= h >> np.uint32(15)
                yield h & np.uint32(BUCKETS - 1)


def fit_languages(labelled: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id",
                  texts_per_language: int = 4000) -> LanguageModel:
    """Fit on about ``texts_per_language`` texts of each language, chosen by a hash of ``key``.

    Rows without text or language are ignored. Add-one smoothing; languages count as
    equally likely beforehand. Without any usable row the model knows no language. Raises
    ValueError beyond ``MAX_LANGUAGES`` languages.
    """
    rows = labelled.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(label).alias("l"))
    rows = rows.where("t is not null and l is not null")
    sizes = {r["l"]: r["count"] for r in rows.groupBy("l").count().limit(MAX_LANGUAGES + 1).collect()}
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    if not sizes:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32))

    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts_per_language / n))])
    chosen = rows.where(F.pmod(F.xxhash64(F.lit("fit"), "k"), F.lit(1 << 20)) < shares[F.col("l")] * (1 << 20))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, t in zip(batch["l"], batch["t"], strict=True):
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for buckets in ngram_buckets(t):
                    total += np.bincount(buckets, minlength=BUCKETS)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"l": lang, "bucket": used, "n": total[used]})

    counts = chosen.select("l", "t").mapInPandas(count, "l string, bucket int, n long")
    found = counts.groupBy("l", "bucket").agg(F.sum("n").alias("n")).toPandas()
    labels = sorted(sizes)
    matrix = np.ones((len(labels), BUCKETS))
    matrix[found["l"].map({lang: i for i, lang in enumerate(labels)}), found["bucket"]] += found["n"]
    return LanguageModel(labels, np.log(matrix / matrix.sum(axis=1, keepdims=True)).astype(np.float32))


def score_texts(model: LanguageModel, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Index of the likeliest language and its probability, for each text."""
    sums, counts = np.zeros((len(texts), len(model.labels))), np.zeros(len(texts))
    waiting: list[np.ndarray] = []
    owners: list[int] = []

    def add_up() -> None:
        if waiting:
            starts = np.cumsum([0] + [len(x) for x in waiting[:-1]])
            buckets = np.concatenate(waiting)
            for lang, log_prob in enumerate(model.log_prob):
                np.add.at(sums[:, lang], owners, np.add.reduceat(log_prob.take(buckets), starts))
            np.add.at(counts, owners, [len(x) for x in waiting])
            waiting.clear()
            owners.clear()

    held = 0
    for i, text in enumerate(texts):
        for buckets in ngram_buckets(text):
            waiting.append(buckets)
            owners.append(i)
            held += len(buckets)
            if held > SLICE:
                add_up()
                held = 0
    add_up()
    evidence = sums * np.minimum(1.0, EVIDENCE / np.maximum(counts, 1))[:, None]
    odds = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    best = odds.argmax(axis=1)
    return best, odds[np.arange(len(texts)), best] / odds.sum(axis=1)


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """Struct column (``lang``, ``score``) for the whole ``text`` of each row of ``docs``.

    A null text, or one without a letter, is ``und`` with score 0. Equally likely
    languages resolve to the first in code-point order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        lettered = texts.notna().to_numpy() & bool(model.labels)
        langs, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        if lettered.any():
            best, scores[lettered] = score_texts(model, texts[lettered].tolist())
            langs[lettered] = np.array(model.labels, object)[best]
        return pd.DataFrame({"lang": langs, "score": scores})

    return predict(F.when(F.col(text).rlike(r"\p{L}"), F.col(text)))
