"""Helpers for applying named SQL expressions to DataFrames."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from riskpanel.functions.scalar import literal_list
from riskpanel.session import max_task_rows

Formulas = Mapping[str, str]
Batches = Iterator[pa.RecordBatch]

_MAX_UNPACKED_DOUBLES = 3


def _to_aliased_columns(formulas: Formulas) -> list[Column]:
    return [expr(f"{sql} AS `{name}`") for name, sql in formulas.items()]


def with_columns(rows: DataFrame, formulas: Formulas) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns({name: expr(sql) for name, sql in formulas.items()})


def project(rows: DataFrame, columns: Iterable[str], formulas: Formulas) -> DataFrame:
    """Select ``columns`` followed by the columns computed from ``formulas``."""
    return rows.selectExpr(
        *columns, *(f"{sql} AS `{name}`" for name, sql in formulas.items())
    )


def aggregate(
    rows: DataFrame, group_cols: Sequence[str], formulas: Formulas
) -> DataFrame:
    """Aggregate to one row per group, or to a single row if ``group_cols`` is empty."""
    return rows.groupBy(*group_cols).agg(*_to_aliased_columns(formulas))


def add_columns_in_steps(rows: DataFrame, steps: Sequence[Formulas]) -> DataFrame:
    """Add columns in steps, where each step can reference columns from earlier ones.

    Added columns prefixed with ``_`` are temporary and are dropped from the result.
    """
    temp_cols = [name for step in steps for name in step if name.startswith("_")]
    return reduce(with_columns, steps, rows).drop(*temp_cols)


def prune_formulas(formulas: Formulas, required: set[str]) -> Formulas:
    """Return the formulas named in ``required`` and add their dependencies to that set in place."""
    selected = {name: sql for name, sql in formulas.items() if name in required}
    required.update(re.findall(r"\w+", " ".join(selected.values())))
    return selected


def first_per_key(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row per key. Spark prunes hot keys in each task before the shuffle."""
    return top_k_per_key(rows, keys, order_by, 1, "_place").drop("_place")


def top_k_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: str, k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows per key, ranked from 1. Each task shuffles only its local top k."""
    partition_by = f"PARTITION BY {', '.join(keys)}" if keys else ""
    ranked_df = with_columns(
        rows, {rank_col: f"row_number() OVER ({partition_by} ORDER BY {order_by})"}
    )
    return ranked_df.filter(f"{rank_col} <= {k}")


def spread(rows: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition by key, sizing the partition count for ``row_count`` narrow rows.

    With the session's fixed number of shuffle partitions, each task's sort or hash table
    would grow with the input and spill.
    """
    spark = rows.sparkSession
    num_partitions = math.ceil(row_count / max_task_rows(spark))
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return rows.repartition(*keys)
    return rows.repartition(num_partitions, *keys)


def map_in_arrow_wide(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` on rows with many double columns, preserving columns and nulls for ``func``.

    Spark recomputes the size of every column in a batch for each row it appends, which costs more
    than copying the values. The doubles are therefore packed into one array column for transfer
    and unpacked in the Python worker.
    """
    all_cols = rows.columns
    double_cols = [name for name, dtype in rows.dtypes if dtype == "double"]
    if len(double_cols) <= _MAX_UNPACKED_DOUBLES:
        return rows.mapInArrow(func, schema)

    def unpack_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = batch["_doubles"].flatten()
        row_offsets = np.arange(len(batch)) * len(double_cols)
        unpacked = {
            name: values.take(row_offsets + index)
            for index, name in enumerate(double_cols)
        }
        return pa.record_batch(
            [unpacked[n] if n in unpacked else batch[n] for n in all_cols], all_cols
        )

    other_cols = (f"`{name}`" for name in all_cols if name not in double_cols)
    packed_df = project(
        rows,
        other_cols,
        {"_doubles": f"array({', '.join(f'`{n}`' for n in double_cols)})"},
    )
    return packed_df.mapInArrow(
        lambda batches: func(map(unpack_batch, batches)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_tag(tag_col: str, dfs_by_tag: Mapping[object, DataFrame]) -> DataFrame:
    """Union DataFrames, adding each one's mapping key as the leading column ``tag_col``."""
    return union_all(
        df.select(lit(tag).alias(tag_col), "*") for tag, df in dfs_by_tag.items()
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small static table, such as a report template, from SQL literals in the JVM."""
    records = ", ".join(f"struct({literal_list(row)})" for row in rows)
    return spark.sql(
        f"SELECT inline(CAST(array({records}) AS ARRAY<STRUCT<{schema}>>))"
    )
