"""Vectors in Arrow columns as numpy matrices of whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str | Column) -> Column:
    """Whether a vector is there, has components, and all of them are finite numbers; never null."""
    each = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & each, F.lit(False))


def of_one_length(vectors: DataFrame) -> DataFrame:
    """The rows with a finite ``embedding`` of the same length as that of the smallest ``vec_id``."""
    finite = vectors.where(is_finite("embedding"))
    first = finite.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select(F.size("embedding")).first()
    return finite.where(F.size("embedding") == (first[0] if first else 0))


def scaled_down(column: pa.Array, scale: int, largest: int) -> np.ndarray:
    """``floor(scale * x)`` of each component, one row a vector; the vectors have one length and finite numbers.

    Raises ValueError for components beyond ``largest`` after scaling, with which later sums would not be exact.
    """
    numbers = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(numbers) and np.abs(numbers).max() > largest:
        raise ValueError(f"components of vectors may be at most {largest / scale:g} in absolute value")
    return numbers.astype(np.int64).reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.int64)
