"""Text quality from compression: a zstandard dictionary built from good text shortens good
text more, one built from bad text shortens bad text more.

A text is cut into pieces, so that the dictionaries matter along its whole length, and every
piece is compressed with both. The difference of the two total sizes over their sum is the
text's leaning. A logistic curve fitted on further labelled texts turns it into the
probability of label 1; the curve also takes how far the text shrinks at all, since text
that only repeats itself shrinks alike with either dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = 1024  # characters
DICTIONARY_BYTES = 1 << 16
LEVEL = 1


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)  # of the leaning, the rate and 1


def pieces(text: str) -> Iterator[bytes]:
    for at in range(0, len(text), PIECE):
        yield text[at:at + PIECE].encode("utf-8", "surrogatepass")


def build_dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    if not dictionary:
        return zstandard.ZstdCompressor(level=LEVEL)
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False)


def compressed(docs: DataFrame, model: QualityModel, text: str) -> Column:
    """Struct of ``leaning``, from -1 (like bad text) to 1 (like good text), and ``rate``, the log
    of compressed over whole size. Both are 0 for a null or empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("leaning double, rate double")
    def compress(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        good, bad = compressor(shared.value.good), compressor(shared.value.bad)
        for texts in batches:
            out = np.zeros((len(texts), 2))
            for i, t in enumerate(texts):
                if t:
                    sizes = [(len(good.compress(p)), len(bad.compress(p)), len(p)) for p in pieces(t)]
                    g, b, whole = map(sum, zip(*sizes, strict=True))
                    out[i] = (b - g) / (b + g), np.log((b + g) / (2 * whole))
            yield pd.DataFrame(out, columns=["leaning", "rate"])

    return compress(F.col(text))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-4) -> tuple[float, ...]:
    """Weights of the columns of x, then the intercept, of P(y=1) by Newton's method."""
    design = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (y - p) - ridge * weights
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(len(weights)), gradient)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(map(float, weights))


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id",
                texts_per_label: int = 3000, pieces_per_text: int = 4) -> QualityModel:
    """Fit on about ``texts_per_label`` texts of each label (0 and 1), chosen by a hash of ``key``.

    Half of them give up to ``pieces_per_text`` evenly spread pieces each to the
    dictionaries, the other half the logistic curve. Rows with a null or empty text or
    another label are ignored. Without examples of both labels every score is 0.5. Only the
    chosen labels are broadcast, so no text is shuffled.
    """
    marks = labels.select(F.col(key).alias("k"), F.col(label).cast("int").alias("y")).where(F.col("y").isin(0, 1))
    counts = {r["y"]: r["count"] for r in marks.groupBy("y").count().collect()}
    if len(counts) < 2:
        return QualityModel(b"", b"")

    draw = F.pmod(F.xxhash64(F.lit("fit"), "k"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    share = F.when(F.col("y") == 1, min(1.0, texts_per_label / counts[1])).otherwise(
        min(1.0, texts_per_label / counts[0]))
    marks = marks.withColumn("draw", draw / share).where("draw < 1")
    rows = docs.select(F.col(key).alias("k"), F.col(text).alias("t")).where(F.length("t") > 0)
    chosen = rows.join(F.broadcast(marks), "k")

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(y, t[at * PIECE:(at + 1) * PIECE].encode("utf-8", "surrogatepass"))
                     for t, y in zip(batch["t"], batch["y"], strict=True)
                     for at in sorted(set(np.linspace(0, (len(t) - 1) // PIECE, pieces_per_text).astype(int)))]
            yield pd.DataFrame(found, columns=["y", "piece"])

    found = chosen.where("draw < 0.5").select("t", "y").mapInPandas(sample, "y int, piece binary").toPandas()
    if found["y"].nunique() < 2:
        return QualityModel(b"", b"")
    good, bad = (build_dictionary([bytes(p) for p in found["piece"][found["y"] == y]]) for y in (1, 0))
    model = QualityModel(good, bad)
    curve = chosen.where("draw >= 0.5").select("y", compressed(docs, model, "t").alias("x")).select("y", "x.*").toPandas()
    if curve["y"].nunique() < 2:
        return model
    return QualityModel(good, bad, fit_logistic(curve[["leaning", "rate"]].to_numpy(), curve["y"].to_numpy()))


def quality_score(docs: DataFrame, model: QualityModel, text: str = "text") -> Column:
    """Probability of label 1 for the whole ``text``; a null or empty text leans neither way."""
    found = compressed(docs, model, text)
    leaning, rate, one = model.weights
    return 1 / (1 + F.exp(-(found["leaning"] * leaning + found["rate"] * rate + one)))
