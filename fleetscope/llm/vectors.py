"""Helpers for tables of embedding vectors (vec_id, embedding: array of floats)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(embedding: Column) -> Column:
    """True for a vector with only finite components, not all zero; false for null, too."""
    doubles = embedding.cast("array<double>")
    broken = F.exists(doubles, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken & F.exists(doubles, lambda x: x != 0), F.lit(False))


def matrix(vectors: pd.Series) -> np.ndarray:
    """Rows of equal length as one matrix of doubles."""
    return np.stack(vectors.to_list()).astype(np.float64) if len(vectors) else np.zeros((0, 0))


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of tiny or huge components in range
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
