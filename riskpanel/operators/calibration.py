"""Isotonic calibration: the least-squares non-decreasing mapping from score to event rate.

The pool adjacent violators algorithm (PAVA) gives the same result in any merge order. Each task
therefore pools its own score range, and only the few remaining blocks are pooled per curve.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.functions.frames import aggregate, project, with_columns
from riskpanel.sources.workspace import lookup_table, materialize

# Number of equal-width bins used as the join key between scores and calibration segments.
_NUM_CALIBRATION_BINS = 4096
_NUM_RELIABILITY_BINS = 10


def pool_violators(blocks: pd.DataFrame) -> pd.DataFrame:
    """Pool adjacent blocks of one curve until their event rates are strictly increasing."""
    blocks = blocks.sort_values("low")
    prefix_sums = np.vstack([[0, 0], blocks[["events", "size"]].cumsum()])
    bounds = np.arange(len(blocks) + 1)
    while True:
        events, size = np.diff(prefix_sums[bounds], axis=0).T
        is_increasing = np.diff(events / size) > 0
        if is_increasing.all():
            high = blocks.high.to_numpy()[bounds[1:] - 1]
            return blocks.iloc[bounds[:-1]].assign(high=high, events=events, size=size)
        bounds = bounds[np.concatenate([[True], is_increasing, [True]])]


def fit_calibration(scored_df: DataFrame, curve_cols: Sequence[str]) -> DataFrame:
    """Fit each curve and return its knots: a ``probability`` and its calibrated ``value``."""
    agg_exprs = {"high": "max(low)", "events": "sum(label)", "size": "count(*)"}
    counts_df = aggregate(
        scored_df.withColumnRenamed("probability", "low"),
        [*curve_cols, "low"],
        agg_exprs,
    )

    def pool_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            pool_violators(group)
            for batch in batches
            for _, group in batch.groupby(list(curve_cols))
        )

    partitioned_df = materialize(counts_df).repartitionByRange(*curve_cols, "low")
    blocks_df = partitioned_df.sortWithinPartitions(*curve_cols, "low").mapInPandas(
        pool_partition, counts_df.schema
    )
    pooled_df = blocks_df.groupBy(*curve_cols).applyInPandas(
        pool_violators, counts_df.schema
    )
    endpoints = "explode(array_distinct(array(low, high))) AS probability"
    return pooled_df.selectExpr(*curve_cols, endpoints, "events / size AS value")


def apply_calibration(
    scored_df: DataFrame, knots_df: DataFrame, curve_cols: Sequence[str]
) -> DataFrame:
    """Add ``calibrated_probability`` by linear interpolation between knots.

    Scores outside the knot range take the nearest knot's value. Curves without knots give null.
    """
    sentinel_df = aggregate(
        knots_df, curve_cols, {"probability": "max(-1D)", "value": "min(value)"}
    )
    window = f"OVER (PARTITION BY {', '.join(curve_cols)} ORDER BY probability)"
    segment_exprs = {
        "from_score": "probability",
        "to_score": f"lead(probability, 1, 2D) {window}",
        "from_value": "value",
        "to_value": f"coalesce(lead(value) {window}, value)",
    }
    bins = f"sequence(int(greatest(from_score, 0) * {_NUM_CALIBRATION_BINS}), int(least(to_score, 1) * {_NUM_CALIBRATION_BINS}))"
    segments_df = project(
        knots_df.unionByName(sentinel_df),
        [],
        {**{f"of_{name}": name for name in curve_cols}, **segment_exprs},
    )
    segments_df = lookup_table(segments_df.selectExpr("*", f"explode({bins}) AS cell"))

    key_conditions = [
        *(f"{name} = of_{name}" for name in curve_cols),
        f"int(probability * {_NUM_CALIBRATION_BINS}) = cell",
    ]
    join_condition = " AND ".join(
        [*key_conditions, "probability >= from_score", "probability < to_score"]
    )
    delta = "(to_value - from_value) * ((probability - from_score) / (to_score - from_score))"
    output_exprs = {"calibrated_probability": f"least(from_value + {delta}, to_value)"}
    return project(
        scored_df.join(segments_df, F.expr(join_condition), "left"),
        scored_df.columns,
        output_exprs,
    )


def compute_reliability_curves(
    calibrated_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute mean score, event rate and Brier score per bin, before and after calibration.

    Scores are grouped into ten equal-width bins.
    """
    stack_expr = "stack(2, 'before', probability, 'after', calibrated_probability) AS (stage, score)"
    scores_df = calibrated_df.selectExpr(*group_cols, "label", stack_expr).where(
        "score IS NOT NULL"
    )
    return aggregate(
        with_columns(
            scores_df,
            {
                "bin": f"least(int(score * {_NUM_RELIABILITY_BINS}), {_NUM_RELIABILITY_BINS - 1})"
            },
        ),
        [*group_cols, "stage", "bin"],
        {
            "row_count": "count(*)",
            "mean_score": "avg(score)",
            "event_rate": "avg(label)",
            "brier_score": "avg(pow(score - label, 2))",
        },
    )


def compute_calibration_errors(
    curves_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute expected calibration error and Brier score from :func:`compute_reliability_curves`."""
    metric_exprs = {
        "calibration_error": "abs(mean_score - event_rate)",
        "brier_score": "brier_score",
    }
    weighted_means = {
        name: f"sum(row_count * {expr}) / sum(row_count)"
        for name, expr in metric_exprs.items()
    }
    return aggregate(curves_df, [*group_cols, "stage"], weighted_means)
