"""Reconcile two tables by key, within a numeric tolerance."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskpanel.functions.frames import project
from riskpanel.functions.scalar import case_when, literal


def reconcile(
    sources: Mapping[str, DataFrame], keys: Sequence[str], column: str, tolerance: float
) -> DataFrame:
    """Compare a column across two named tables using a full outer join on ``keys``.

    Returns ``<source>_<column>`` for each table, ``<column>_delta`` (first minus second) and
    ``outcome``: ``only_<source>``, ``match`` (within the tolerance, or both null) or ``differs``.
    """
    (first_name, first_df), (second_name, second_df) = sources.items()
    left_col = f"{first_name}_{column}"
    right_col = f"{second_name}_{column}"
    left_df = project(first_df, keys, {left_col: column, "in_first": "true"})
    right_df = project(second_df, keys, {right_col: column, "in_second": "true"})
    outcome = case_when(
        {
            f"only_{first_name}": "in_second IS NULL",
            f"only_{second_name}": "in_first IS NULL",
            "match": f"{left_col} <=> {right_col} OR abs({left_col} - {right_col}) <= {literal(tolerance)}",
        },
        "differs",
    )
    joined_df = left_df.join(right_df, list(keys), "full")
    return project(
        joined_df,
        [*keys, left_col, right_col],
        {f"{column}_delta": f"{left_col} - {right_col}", "outcome": outcome},
    )
