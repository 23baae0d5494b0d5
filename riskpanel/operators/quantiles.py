"""Exact quantiles computed without collecting a group's values into a single task.

Spark's exact ``percentile`` holds every distinct value of a group in memory. This module counts
the occurrences of each value first, then locates the quantile positions using cumulative counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskpanel.functions.frames import aggregate, map_in_arrow_wide, project
from riskpanel.functions.scalar import literal, literal_list
from riskpanel.operators.ordering import add_running_sums

_SAMPLE_ROWS = 5000
_MEDIAN_BRACKET = (0.465, 0.535)


def quantile_expr(quantile: float) -> str:
    """Return a SQL aggregate for a linearly interpolated quantile.

    The expression applies to the output of :func:`add_cumulative_counts`.
    """
    position = f"{literal(quantile)} * (value_count - 1)"
    lower = f"min(IF(reached > floor({position}), value, NULL))"
    upper = f"min(IF(reached > ceil({position}), value, NULL))"
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"


def approx_quantiles_expr(value: str, quantiles: Sequence[float], size: int) -> str:
    """Return a SQL aggregate for approximate quantiles from a KLL sketch (null if no values).

    The normalized rank error of each quantile is within about ``3 / size`` at 99% confidence.
    """
    sketch = f"kll_sketch_agg_double({value}, {size})"
    estimates = (
        f"kll_sketch_get_quantile_double({sketch}, array({literal_list(quantiles)}))"
    )
    return f"IF(count({value}) > 0, {estimates}, NULL)"


def add_cumulative_counts(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add each group's cumulative and total counts of ``copies``, ordered by ``value``."""
    return add_running_sums(
        counts_df,
        group_cols,
        ["value"],
        running={"reached": "copies"},
        totals={"value_count": "copies"},
    )


def compute_exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute the named quantiles of a column for each group that has non-null values."""
    values_df = df.selectExpr(*group_cols, f"double({column}) AS value").filter(
        "value IS NOT NULL"
    )
    cumulative_df = add_cumulative_counts(
        aggregate(values_df, [*group_cols, "value"], {"copies": "count(*)"}), group_cols
    )
    return aggregate(
        cumulative_df,
        group_cols,
        {name: quantile_expr(q) for name, q in quantiles.items()},
    )


def compute_column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute the exact median of each column with finite values. Scans the input several times.

    Bounds for each median are estimated from a sample. Values outside the bounds only need to be
    counted, which keeps nearly all distinct values out of the shuffle. If a median falls outside
    its bounds, that column is recomputed without bounds.
    """
    numeric_df = project(df, [], {name: f"double(`{name}`)" for name in columns})
    sample_df = numeric_df.sample(min(1.0, _SAMPLE_ROWS / max(df.count(), 1)), seed=0)
    bound_exprs = {
        "ends": f"percentile_approx(col, array({literal_list(_MEDIAN_BRACKET)}), 200)"
    }
    bounds = dict(
        aggregate(
            sample_df.selectExpr("posexplode(array(*))"), ["pos"], bound_exprs
        ).collect()
    )
    medians = _compute_bracketed_medians(numeric_df, bounds)
    retry_cols = [name for name, median in medians.items() if not math.isfinite(median)]
    return medians | (
        _compute_bracketed_medians(numeric_df.select(*retry_cols), {})
        if retry_cols
        else {}
    )


def _compute_bracketed_medians(
    numeric_df: DataFrame, bounds: Mapping[int, Sequence[float] | None]
) -> dict[str, float]:
    """Compute column medians after replacing out-of-bounds values with -inf or +inf."""

    def count_values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for position, column in enumerate(batch.columns):
                low, high = bounds.get(position) or (-math.inf, math.inf)
                values = column.drop_null().to_numpy()
                collapsed = np.select(
                    [values < low, values > high], [-math.inf, math.inf], values
                )
                unique_values, counts = np.unique(collapsed, return_counts=True)
                positions = np.full(len(unique_values), position)
                yield pa.record_batch(
                    [positions, unique_values, counts], ["position", "value", "copies"]
                )

    counts_df = map_in_arrow_wide(
        numeric_df, count_values, "position bigint, value double, copies bigint"
    )
    counts_df = aggregate(counts_df, ["position", "value"], {"copies": "sum(copies)"})
    cumulative_df = add_cumulative_counts(counts_df, ["position"])
    medians = aggregate(
        cumulative_df, ["position"], {"median": quantile_expr(0.5)}
    ).collect()
    return {numeric_df.columns[position]: median for position, median in medians}
