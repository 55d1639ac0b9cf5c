"""Columns of vectors as matrices: which ones can be used, and one length for all."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers; false for null."""
    # A NaN counts as larger than any number here, so the comparison excludes it too.
    real = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & real, F.lit(False))


def longest(rows: DataFrame, vector_col: str) -> int:
    """The largest number of components among ``rows``; 0 if there are none."""
    return rows.agg(F.max(F.size(vector_col))).first()[0] or 0


def padded(vector: Column, width: int) -> Column:
    """The vector with zeros appended up to ``width`` components."""
    return F.when(F.size(vector) == width, vector).otherwise(
        F.concat(vector, F.array_repeat(F.lit(0.0).cast("float"), width - F.size(vector))))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column without nulls, all lists ``width`` long, as rows of a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
