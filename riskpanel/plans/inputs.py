"""Input loaders shared by multiple jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from riskpanel.checks import require_columns
from riskpanel.functions.scalar import literal
from riskpanel.operators.bars import get_latest_bars
from riskpanel.operators.panel import (
    TARGET_PANEL_COLUMNS,
    PanelInputs,
    add_context,
    get_base_columns,
    target_panel,
)
from riskpanel.operators.splits import DEFAULT_SPLIT_CONFIG
from riskpanel.operators.targets import compute_realised_returns
from riskpanel.session import run_in_parallel, max_broadcast_rows
from riskpanel.sources.panels import filter_from_date
from riskpanel.sources.tables import BAR_KEY, conform_to_schema, read_table, read_tables

PANEL_TABLES = (
    "stock_bars",
    "index_bars",
    "core_indices",
    "constituents",
    "sector_map",
    "move_reviews",
)


def stock_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stock bars, deduplicated to the latest record per ticker and date."""
    return get_latest_bars(read_table(spark, data_dir, "stock_bars"))


def load_panel_inputs(
    spark: SparkSession, data_dir: str, reviews: bool = True
) -> PanelInputs:
    """Load the panel input tables, skipping the analysts' move reviews if ``reviews`` is false."""
    raw_bars_df, *lookup_dfs = read_tables(
        spark, data_dir, *PANEL_TABLES[: None if reviews else -1]
    )
    return PanelInputs.prepare(
        get_latest_bars(raw_bars_df), *lookup_dfs, bar_count=raw_bars_df.count()
    )


@dataclass(frozen=True)
class TargetPanelSource:
    """Reads the target panel from ``panel_path`` if set, or builds it from the input tables.

    ``since`` (inclusive) and ``before`` (exclusive) filter the output rows by date. Features and
    outcomes are still computed from the full bar history.
    """

    spark: SparkSession
    data_dir: str
    panel_path: str | None = None
    since: dt.date | None = None
    before: dt.date | None = None

    @cached_property
    def _inputs(self) -> PanelInputs:
        return load_panel_inputs(self.spark, self.data_dir)

    @cached_property
    def _has_small_indices(self) -> bool:
        is_built_from_inputs = self.panel_path is None
        return (
            is_built_from_inputs
            and self._inputs.indices.count() <= max_broadcast_rows(self.spark)
        )

    def worth_storing(self, columns: Sequence[str]) -> Sequence[str]:
        """Return the columns to persist so :meth:`restore` can add the rest without a shuffle."""
        return get_base_columns(columns) if self._has_small_indices else columns

    def restore(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add back the requested columns that :meth:`worth_storing` omitted."""
        return add_context(self._inputs, df, columns) if self._has_small_indices else df

    def rough_count(self) -> int:
        """Return an upper bound on the row count without building the panel."""
        if self.panel_path is None:
            return self._inputs.bar_count
        return self.spark.read.parquet(self.panel_path).count()

    def select(
        self, columns: Sequence[str] = TARGET_PANEL_COLUMNS, date_filter: str = "true"
    ) -> DataFrame:
        """Select the key and ``columns`` for rows matching the SQL predicate ``date_filter``."""
        if self.before:
            date_filter = f"date < {literal(self.before)} AND ({date_filter})"
        if self.panel_path is None:
            since_filter = f"date >= {literal(self.since)}" if self.since else "true"
            return target_panel(
                self._inputs, columns, f"{since_filter} AND {date_filter}"
            )
        stored_df = self.spark.read.parquet(self.panel_path)
        require_columns(stored_df, (*BAR_KEY, *columns), "the stored target panel")
        filtered_df = (
            filter_from_date(stored_df, self.since) if self.since else stored_df
        )
        return filtered_df.filter(date_filter).select(
            *dict.fromkeys([*BAR_KEY, *columns])
        )


def read_score_archive(
    spark: SparkSession, data_dir: str, scores_path: str | None = None
) -> DataFrame:
    """Read ``model_scores`` from ``data_dir``, or a same-schema archive from ``scores_path``."""
    if scores_path is None:
        return read_table(spark, data_dir, "model_scores")
    return conform_to_schema(spark.read.parquet(scores_path), "model_scores")


def read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the realised returns for all bars after the training period."""
    input_dfs = read_tables(spark, data_dir, "stock_bars", "index_bars", "core_indices")
    return compute_realised_returns(*input_dfs, since=DEFAULT_SPLIT_CONFIG.valid_start)


def read_scores_and_outcomes(
    spark: SparkSession, data_dir: str, scores_path: str | None = None
) -> list[DataFrame]:
    """Call :func:`read_score_archive` and :func:`read_outcomes`, listing files in parallel."""
    return run_in_parallel(
        spark,
        lambda: read_score_archive(spark, data_dir, scores_path),
        lambda: read_outcomes(spark, data_dir),
    )
