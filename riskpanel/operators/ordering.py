"""Exact ranks and running sums for groups of any size.

A window function processes each group in a single task, and groups such as "all stocks on a
date" or "all scores of a model" grow with the data, so group sizes are checked first. If all
groups are small, a plain window is used. Otherwise the rows are range-partitioned on the full
sort key, which also splits up large runs of tied values. Each partition is then ranked or summed
independently and offset by the totals of the preceding partitions.

Group columns must not be null. Rows that tie on the full sort key are ranked arbitrarily.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from riskpanel.session import max_task_rows
from riskpanel.sources.workspace import lookup_table, materialize

SortOrder = Sequence[Column | str]

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def add_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_orders: Mapping[str, SortOrder],
    size_col: str = "group_size",
) -> DataFrame:
    """Add a 1-based row number within each group per sort order, and the group size as ``size_col``.

    ``df`` is scanned more than once, so it should come directly from a materialized DataFrame.
    """
    num_partitions = _estimate_num_partitions(df, group_cols)
    if not num_partitions:
        group_window = Window.partitionBy(*group_cols)
        ranks = {
            name: row_number().over(group_window.orderBy(*order_by)).cast("bigint")
            for name, order_by in sort_orders.items()
        }
        return df.withColumns({**ranks, size_col: count("*").over(group_window)})
    for name, order_by in sort_orders.items():
        sorted_df = _range_partition(
            df, group_cols, order_by, num_partitions
        ).sortWithinPartitions(*group_cols, *order_by)
        numbered_df = sorted_df.withColumn(name, monotonically_increasing_id())
        df = _apply_partition_offsets(
            numbered_df, group_cols, {name: lit(1)}, {size_col: lit(1)}
        )
    return df


def add_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    running: Mapping[str, str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Add cumulative sums including the current row (``running``) and group totals (``totals``).

    Both map an output name to the column to sum. Columns in ``running`` must be non-negative.
    """
    df = materialize(df)
    num_partitions = _estimate_num_partitions(df, group_cols)
    if num_partitions:
        df = _range_partition(df, group_cols, order_by, num_partitions)
    window = Window.partitionBy(*group_cols, *(["_slice"] if num_partitions else []))
    cumulative_window = window.orderBy(*order_by).rowsBetween(*_CUMULATIVE_FRAME)
    df = df.withColumns(
        {name: F.sum(col).over(cumulative_window) for name, col in running.items()}
    )
    if num_partitions:
        return _apply_partition_offsets(df, group_cols, running, totals)
    return df.withColumns(
        {name: F.sum(col).over(window) for name, col in totals.items()}
    )


def groups_fit_single_task(df: DataFrame, group_cols: Sequence[str]) -> bool:
    """Return whether every group is small enough for a plain window."""
    return not _estimate_num_partitions(df, group_cols)


def _estimate_num_partitions(df: DataFrame, group_cols: Sequence[str]) -> int:
    """Return the number of range partitions to use, or 0 if every group fits in one task."""
    spark = df.sparkSession
    row_limit = max_task_rows(spark)
    max_group_size, total_rows = (
        df.groupBy(*group_cols).count().selectExpr("max(count)", "sum(count)").first()
    )
    if (max_group_size or 0) <= row_limit:
        return 0
    return max(math.ceil(total_rows / row_limit), spark.sparkContext.defaultParallelism)


def _range_partition(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, num_partitions: int
) -> DataFrame:
    partitioned_df = df.repartitionByRange(num_partitions, *group_cols, *order_by)
    return partitioned_df.withColumn("_slice", spark_partition_id())


def _apply_partition_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    running: Mapping[str, Column | str],
    totals: Mapping[str, Column | str],
) -> DataFrame:
    """Offset partition-local running values to make them group-wide, and add group totals."""
    # Range boundaries are sampled, so checkpoint to give both uses below the same partitioning.
    df = materialize(df)
    partition_stats = df.groupBy(*group_cols, "_slice").agg(
        *(F.sum(col).alias(name) for name, col in {**running, **totals}.items()),
        *(F.max(name).alias(f"_{name}_end") for name in running),
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy("_slice").rowsBetween(*_CUMULATIVE_FRAME)
    offsets = partition_stats.select(
        *group_cols,
        "_slice",
        *(
            (F.sum(n).over(cumulative_window) - F.col(f"_{n}_end")).alias(f"_{n}_shift")
            for n in running
        ),
        *(F.sum(name).over(group_window).alias(f"_{name}_total") for name in totals),
    )
    output_cols = {name: F.col(name) + F.col(f"_{name}_shift") for name in running}
    output_cols |= {name: F.col(f"_{name}_total") for name in totals}
    adjusted_df = df.join(lookup_table(offsets), [*group_cols, "_slice"]).withColumns(
        output_cols
    )
    return adjusted_df.select(*dict.fromkeys([*df.columns, *totals])).drop("_slice")
