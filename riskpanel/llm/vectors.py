"""Spark expressions and NumPy conversions for embedding columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_size, coalesce, forall, lit, zip_with

from riskpanel.llm.batches import flatten_list_array, segment_ids, segment_positions


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-empty and all its components are finite. Never returns null."""
    all_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return coalesce((array_size(vector) > 0) & all_finite, lit(False))


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product in double precision, zero-padding the shorter vector."""
    products = zip_with(
        left, right, lambda x, y: coalesce(x.cast("double") * y, lit(0.0))
    )
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def to_padded_matrix(
    vectors: pa.ListArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert non-null vectors of at most ``width`` components to zero-padded matrix rows."""
    values, offsets = flatten_list_array(vectors)
    if len(values) == len(vectors) * width:
        return values.reshape(len(vectors), width).astype(dtype)
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[segment_ids(offsets), segment_positions(offsets)] = values
    return matrix
