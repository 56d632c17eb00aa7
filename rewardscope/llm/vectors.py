"""Embedding columns as numpy matrices of whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < F.lit(float("inf"))), F.lit(False))


def whole_numbers(vectors: pa.Array, scale: int, size: int) -> np.ndarray:
    """One row per vector holding floor(scale * x) of its components, as doubles.

    Vectors shorter than ``size`` are followed by zeros."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    if (lengths == size).all():
        return values.reshape(-1, size)
    rows = np.zeros((len(vectors), size))
    rows[np.arange(size) < lengths[:, None]] = values
    return rows
