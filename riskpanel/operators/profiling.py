"""Column-level profiling for arbitrary DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from riskpanel.functions.frames import (
    Formulas,
    aggregate,
    project,
    spread,
    with_columns,
)
from riskpanel.functions.runs import NUMBERS_PER_ROW, in_chunks, joined_runs, pack_run
from riskpanel.functions.scalar import finite_or_null, literal, literal_list, percent
from riskpanel.operators.quantiles import (
    add_cumulative_counts,
    quantile_expr,
    approx_quantiles_expr,
)
from riskpanel.session import max_task_rows

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
SKETCH_QUANTILES = {"p01": 0.01, **QUARTILES, "p99": 0.99}


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], Formulas],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and ``column_name`` with the aggregates from ``build_aggs``.

    All columns are aggregated in a single pass; only the aggregated result is unpivoted.
    """
    agg_exprs, structs = {}, []
    for position, column in enumerate(columns):
        fields = [f"'column_name', {literal(column)}"]
        for name, expr in build_aggs(column).items():
            agg_exprs[f"{name}_{position}"] = expr
            fields.append(f"'{name}', {name}_{position}")
        structs.append(f"named_struct({', '.join(fields)})")
    wide_df = aggregate(df, group_cols, agg_exprs)
    return wide_df.selectExpr(*group_cols, f"inline(array({', '.join(structs)}))")


def count_nulls(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_count`` and the null count, ``missing_count``, per non-empty group and column.

    Rows are first grouped by null mask, so each row updates one counter instead of one per column.
    """
    null_mask = {"gaps": f"array({', '.join(f'{name} IS NULL' for name in columns)})"}
    mask_counts = aggregate(
        project(df, group_cols, null_mask),
        [*group_cols, "gaps"],
        {"copies": "count(*)"},
    )
    exploded_df = mask_counts.selectExpr(
        *group_cols, "copies", "posexplode(gaps) AS (position, is_gap)"
    )
    count_exprs = {
        "row_count": "sum(copies)",
        "missing_count": "sum(IF(is_gap, copies, 0))",
    }
    return aggregate(exploded_df, [*group_cols, "position"], count_exprs).selectExpr(
        *group_cols,
        f"array({literal_list(columns)})[position] AS column_name",
        *count_exprs,
    )


def count_missing_and_infinite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the missing (null or NaN) and infinite values in each of the given numeric columns."""

    def build_count_aggs(name: str) -> Formulas:
        return {
            "missing_count": f"count_if({name} IS NULL OR isnan({name}))",
            "infinite_count": f"count_if(abs({name}) = double('inf'))",
        }

    return aggregate_per_column(df, columns, build_count_aggs)


def _bucket_distinct_values(
    chunk: pa.Table, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a chunk's distinct values per column and hash bucket, with its counts in bucket 0."""
    bucket_ids = np.arange(num_buckets)
    for position, column in enumerate(chunk.columns):
        is_float, infinite_count = pa.types.is_floating(column.type), 0
        if is_float:
            values = column.to_numpy()
            # Adding zero normalises -0.0 to 0.0, so both hash to the same bucket.
            non_missing = values[~np.isnan(values)] + 0.0
            distinct_values = np.unique(non_missing)
            infinite_count = np.isinf(non_missing).sum()
        else:
            non_missing = column.drop_null()
            distinct_values = non_missing.unique().to_numpy(zero_copy_only=False)
        value_buckets = (
            pd.util.hash_array(distinct_values, categorize=False) % num_buckets
        ).astype(np.uint16)
        sort_idx = value_buckets.argsort(kind="stable")
        parts = np.split(
            distinct_values[sort_idx],
            value_buckets[sort_idx].searchsorted(bucket_ids[1:]),
        )
        numbers = [pack_run(part if is_float else np.empty(0)) for part in parts]
        strings = pa.array(
            [[] if is_float else part for part in parts], pa.list_(pa.string())
        )
        counts = {
            "cells": len(column),
            "missing": len(column) - len(non_missing),
            "infinite": infinite_count,
        }
        count_arrays = {
            name: count * (bucket_ids == 0) for name, count in counts.items()
        }
        key_arrays = {"position": np.full(num_buckets, position), "bucket": bucket_ids}
        yield pa.record_batch(
            {**key_arrays, **count_arrays, "numbers": numbers, "texts": strings}
        )


def _merge_bucket_counts(runs: pa.Table) -> pa.Table:
    (numbers,) = joined_runs(runs["numbers"].to_pylist())
    distinct_count = len(np.unique(numbers)) + len(
        pc.list_flatten(runs["texts"]).unique()
    )
    sums = {
        name: [runs[name].to_numpy().sum()] for name in ("cells", "missing", "infinite")
    }
    return pa.table(
        {"position": runs["position"][:1], **sums, "kinds": [distinct_count]}
    )


def profile_columns(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Return the data type and missing, infinite and distinct counts per column of a wide table.

    To avoid exploding values into rows, each task deduplicates its chunks and hashes the distinct
    values into buckets. Spark shuffles these packed arrays, and each column and bucket is counted
    exactly within one task. ``row_count`` only determines the number of buckets and partitions;
    if it is omitted, the rows are counted first.
    """
    names, dtypes = zip(*df.dtypes)
    double_cols = {
        name for name, dtype in df.dtypes if dtype in ("double", "float", "int")
    }
    cast_exprs = {
        name: f"{'double' if name in double_cols else 'string'}(`{name}`)"
        for name in names
    }
    row_count = df.count() if row_count is None else row_count
    rows_per_bucket = NUMBERS_PER_ROW * max_task_rows(df.sparkSession)
    num_buckets = min(row_count // rows_per_bucket + 1, np.iinfo(np.uint16).max)

    def bucket_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in in_chunks(batches, 4 * rows_per_bucket):
            yield from _bucket_distinct_values(chunk, num_buckets)

    key_cols = ["position", "bucket"]
    counts_schema = "cells bigint, missing bigint, infinite bigint"
    runs = project(df, [], cast_exprs).mapInArrow(
        bucket_batches,
        f"position bigint, bucket bigint, {counts_schema}, numbers binary, texts array<string>",
    )
    grouped = spread(
        runs, key_cols, row_count * len(names) // (4 * NUMBERS_PER_ROW)
    ).groupBy(*key_cols)
    bucket_counts = grouped.applyInArrow(
        _merge_bucket_counts, f"position bigint, {counts_schema}, kinds bigint"
    )
    agg_exprs = {
        "missing_count": "sum(missing)",
        "missing_pct": percent("sum(missing)", "sum(cells)"),
        "infinite_count": "sum(infinite)",
        "distinct_count": "sum(kinds)",
    }
    return aggregate(bucket_counts, ["position"], agg_exprs).selectExpr(
        f"array({literal_list(names)})[position] AS column_name",
        f"array({literal_list(dtypes)})[position] AS data_type",
        *agg_exprs,
    )


def _count_values(df: DataFrame, value_exprs: Mapping[str, str]) -> DataFrame:
    """Count value frequencies per column. ``value_exprs`` maps each to a value and a tie-breaker."""
    stack_args = ", ".join(
        f"{position}, {expr}" for position, expr in enumerate(value_exprs.values())
    )
    long_df = df.selectExpr(
        f"stack({len(value_exprs)}, {stack_args}) AS (position, value, exact)"
    )
    counts = aggregate(
        long_df.where("value IS NOT NULL"),
        ["position", "value", "exact"],
        {"copies": "count(*)"},
    )
    name_expr = f"array({literal_list(value_exprs)})[position] AS column_name"
    return counts.selectExpr(name_expr, "value", "copies")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact counts and distinct counts, numeric moments and quartiles, and string modes.

    Requires at least one numeric and one non-numeric column.
    """
    dtypes = dict(df.dtypes)
    numeric_cols = set(get_numeric_columns(df))

    def build_summary_aggs(name: str) -> Formulas:
        as_double = f"double({name if name in numeric_cols else 'NULL'})"
        is_missing = f"{name} IS NULL OR isnan({as_double})"
        value = finite_or_null(as_double)
        return {
            "value_count": f"count({value if name in numeric_cols else name})",
            "missing_count": f"count_if({is_missing})",
            "infinite_count": f"count_if(abs({as_double}) = double('inf'))",
            "mean_value": f"avg({value})",
            "std_value": f"stddev_samp({value})",
            "min_value": f"min({value})",
            "max_value": f"max({value})",
        }

    # The tie-breaker keeps large integers distinct when they round to the same double.
    numeric_exprs = {
        name: f"{finite_or_null(f'double({name})')}, {name if dtypes[name] == 'bigint' else '0L'}"
        for name in columns
        if name in numeric_cols
    }
    string_exprs = {
        name: f"string({name}), 0L" for name in columns if name not in numeric_cols
    }
    quartiles = aggregate(
        add_cumulative_counts(_count_values(df, numeric_exprs), ["column_name"]),
        ["column_name"],
        {
            "distinct_count": "count(*)",
            **{name: quantile_expr(q) for name, q in QUARTILES.items()},
        },
    )
    modes = aggregate(
        _count_values(df, string_exprs),
        ["column_name"],
        {
            "distinct_count": "count(*)",
            "top_value": "min_by(value, struct(-copies, value))",
            "top_count": "max(copies)",
        },
    )
    distribution_stats = quartiles.unionByName(modes, allowMissingColumns=True)
    profile = aggregate_per_column(df, columns, build_summary_aggs).join(
        distribution_stats, "column_name", "left"
    )
    return with_columns(
        profile, {"distinct_count": "coalesce(distinct_count, 0)"}
    ).selectExpr(
        "column_name",
        *("value_count", "missing_count", "infinite_count", "distinct_count"),
        *("mean_value", "std_value", "min_value", *QUARTILES, "max_value"),
        *("top_value", "top_count"),
    )


def profile_columns_approx(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute approximate distinct counts and quantiles of the finite values in a single pass.

    Only sketches are shuffled. Distinct counts have a standard error under 1%, and quantiles
    have a rank error of at most about 0.1%.
    """

    def build_sketch_aggs(name: str) -> Formulas:
        value = finite_or_null(f"double({name})")
        hashed = f"IF({value} IS NULL, NULL, xxhash64({name}))"
        return {
            "value_count": f"count({value})",
            "approx_distinct": f"hll_sketch_estimate(hll_sketch_agg({hashed}, 15))",
            "cuts": approx_quantiles_expr(
                value, list(SKETCH_QUANTILES.values()), size=4000
            ),
        }

    profile = aggregate_per_column(df, columns, build_sketch_aggs, group_cols).where(
        "value_count > 0"
    )
    quantile_exprs = {
        name: f"cuts[{position}]" for position, name in enumerate(SKETCH_QUANTILES)
    }
    return project(
        profile,
        [*group_cols, "column_name", "value_count", "approx_distinct"],
        quantile_exprs,
    )
