"""Deterministic, size-bounded sampling that is independent of partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64


def bounded_sample(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Sample at most ``size`` rows by the hash of their key columns.

    Rows are first filtered to about twice ``size``, so the final sort does not grow with the table.
    """
    key_hash = xxhash64(*keys)
    prefiltered_df = df.filter(pmod(key_hash, lit(df.count() + 1)) <= 2 * size)
    return prefiltered_df.orderBy(key_hash).limit(size)
