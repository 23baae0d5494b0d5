"""Skew-tolerant joins between rows and their per-group aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join an aggregate on its grouping key, allowing hot keys to be split across tasks.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    Without the rebalance hint, the aggregate would keep its partitioning and a single task would
    process all rows for a key.
    """
    return df.join(agg_df.hint("rebalance"), key, how)
