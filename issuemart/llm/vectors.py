"""Helpers for columns of vectors (arrays of numbers)."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether a vector is not null and holds only finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(F.col(vector).isNotNull() & finite, F.lit(False))


def longest(vectors: DataFrame, vector: str) -> int:
    return vectors.agg(F.max(F.size(vector))).first()[0] or 0


def as_matrix(column: pd.Series, width: int) -> np.ndarray:
    """Rows of doubles; vectors shorter than ``width`` end in zeros."""
    out = np.zeros((len(column), width))
    for i, v in enumerate(column):
        out[i, :len(v)] = v
    return out


def list_matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """The same for an Arrow column of lists without null components; longer vectors are cut."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.astype(np.float64).reshape(len(column), width)
    out = np.zeros((len(column), max(width, lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out[:, :width]
