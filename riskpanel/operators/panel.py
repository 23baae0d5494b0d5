"""Build the feature and target panels, each with one wide row per stock bar."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from riskpanel.checks import require, require_columns
from riskpanel.functions.frames import (
    add_columns_in_steps,
    prune_formulas,
    spread,
    with_columns,
)
from riskpanel.functions.history import IS_LATEST_BAR
from riskpanel.operators import context, features, readiness, targets
from riskpanel.operators.rolling import add_feature_families, get_output_columns
from riskpanel.operators.universe import IDENTITY_COLUMNS, build_stock_universe
from riskpanel.session import run_in_parallel, prepare_for_wide_rows
from riskpanel.sources.tables import BAR_KEY, BAR_VALUE_TYPES
from riskpanel.sources.workspace import lookup_table

_STOCK_FAMILIES = (
    features.RETURNS,
    features.VOLATILITY,
    features.DRAWDOWNS,
    features.TREND,
    features.RANGES,
    features.VOLUME,
)
_OUTCOME_FAMILIES = (targets.FORWARD_PATHS, targets.EXCESS_RETURNS)
_FAMILIES = (
    *_STOCK_FAMILIES,
    features.RSI,
    context.VIX_CHANGE,
    readiness.ACCEPTANCE,
    *_OUTCOME_FAMILIES,
)
_INDEX_DERIVED_FORMULAS = {**context.REGIME_FLAGS, **context.RELATIVE_FEATURES}
_CONTEXT_FORMULAS = {**_INDEX_DERIVED_FORMULAS, **readiness.READINESS_FORMULAS}
_LABEL_STEPS = (
    {**targets.EVENT_LABELS, **targets.TARGET_READINESS},
    targets.OUTPERFORM_LABELS,
)
# Count each wide panel row as this many narrow rows when sizing partitions, so sorts fit in memory.
_ROW_WEIGHT = 4

FEATURE_PANEL_COLUMNS = (
    *BAR_KEY,
    *IDENTITY_COLUMNS[1:],
    *BAR_VALUE_TYPES,
    *get_output_columns(*_STOCK_FAMILIES),
    "rsi_14",
    *context.MARKET_COLUMNS,
    *context.PROXY_COLUMNS,
    *context.SECTOR_COLUMNS,
    *context.RELATIVE_FEATURES,
    *readiness.READINESS_COLUMNS,
    *readiness.HISTORY_SPAN,
)
TARGET_PANEL_COLUMNS = (
    *FEATURE_PANEL_COLUMNS,
    *get_output_columns(*_OUTCOME_FAMILIES),
    *(name for step in _LABEL_STEPS for name in step),
)


@dataclass(frozen=True)
class PanelInputs:
    """Current stock bars and the lookup tables that are joined to them.

    ``bar_count`` only determines the number of partitions, so an estimate is sufficient.
    """

    bars: DataFrame
    stocks: DataFrame
    indices: DataFrame
    verdicts: DataFrame | None = None
    bar_count: int = 0

    @classmethod
    def prepare(
        cls,
        bars: DataFrame,
        index_deliveries: DataFrame,
        core_indices: DataFrame,
        constituents: DataFrame,
        sector_map: DataFrame,
        reviews: DataFrame | None = None,
        bar_count: int = 0,
    ) -> PanelInputs:
        """Build the lookup tables and check their sizes so that small ones are broadcast."""
        lookups = [
            context.map_stocks_to_sectors(
                build_stock_universe(constituents), sector_map, core_indices
            ),
            features.add_index_features(
                context.get_benchmark_bars(index_deliveries, core_indices, sector_map)
            ),
        ]
        if reviews is not None:
            lookups.append(readiness.get_first_reviews(reviews))
        lookup_jobs = (partial(lookup_table, df) for df in lookups)
        return cls(
            bars, *run_in_parallel(bars.sparkSession, *lookup_jobs), bar_count=bar_count
        )

    def with_verdicts(self, df: DataFrame) -> DataFrame:
        """Add the analyst review columns, which are null for unreviewed bars."""
        if self.verdicts is None:
            return with_columns(
                df, dict.fromkeys(readiness.REVIEW_COLUMNS, "string(NULL)")
            )
        return df.join(self.verdicts, list(BAR_KEY), "left")

    def with_stocks(self, df: DataFrame) -> DataFrame:
        """Join identity and sector proxy columns, reusing the ticker shuffle that windows need."""
        partitioned_df = spread(df, ["yf_ticker"], _ROW_WEIGHT * self.bar_count)
        return partitioned_df.join(self.stocks, "yf_ticker", "left")

    def with_indices(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Join the given columns from the market indices and from each row's sector proxy."""
        df = context.add_market_columns(df, self.indices, columns)
        return context.add_sector_columns(df, self.indices, columns)


def _require_known_columns(
    columns: Sequence[str], known_columns: Sequence[str]
) -> None:
    missing = [name for name in columns if name not in known_columns]
    require(not missing, f"the panel lacks the columns {', '.join(missing)}")


def _build_panel(
    inputs: PanelInputs, columns: Sequence[str], row_filter: str
) -> DataFrame:
    """Build ``columns`` for the bars matching ``row_filter``, computing only their dependencies."""
    prepare_for_wide_rows(inputs.bars.sparkSession)
    required_cols = {"sector_proxy_ticker", *columns}
    reversed_steps = [
        prune_formulas(step, required_cols)
        for step in reversed((_CONTEXT_FORMULAS, *_LABEL_STEPS))
    ]

    def join_lookups(df: DataFrame) -> DataFrame:
        if not required_cols.isdisjoint(readiness.REVIEW_COLUMNS):
            df = inputs.with_verdicts(df)
        return context.add_sector_columns(
            inputs.with_stocks(df), inputs.indices, context.CLOSE_COLUMNS
        )

    def add_window_features(df: DataFrame) -> DataFrame:
        df = context.add_market_columns(df, inputs.indices, context.CLOSE_COLUMNS)
        return add_feature_families(
            df, *_FAMILIES, wanted=row_filter, needed=required_cols
        )

    # Join lookups while rows are still narrow, or after filtering if only the latest bars are kept.
    if row_filter == IS_LATEST_BAR:
        df = join_lookups(add_window_features(inputs.bars))
    else:
        df = add_window_features(join_lookups(inputs.bars))
    df = add_columns_in_steps(
        inputs.with_indices(df, features.INDEX_FEATURES), reversed_steps[::-1]
    )
    return df.selectExpr(*dict.fromkeys([*BAR_KEY, *columns]))


def feature_panel(
    inputs: PanelInputs, columns: Sequence[str] = FEATURE_PANEL_COLUMNS
) -> DataFrame:
    """Return every stock bar with its identity columns, features, context and readiness flags.

    ``columns`` may also include other columns of ``inputs.bars``, which are passed through.
    """
    _require_known_columns(columns, (*FEATURE_PANEL_COLUMNS, *inputs.bars.columns))
    return _build_panel(inputs, columns, "true")


def build_latest_features(inputs: PanelInputs, columns: Sequence[str]) -> DataFrame:
    """Return the latest feature panel row for each ticker without building the full panel."""
    _require_known_columns(columns, FEATURE_PANEL_COLUMNS)
    return _build_panel(inputs, columns, IS_LATEST_BAR)


def target_panel(
    inputs: PanelInputs,
    columns: Sequence[str] = TARGET_PANEL_COLUMNS,
    date_filter: str = "true",
) -> DataFrame:
    """Return the feature panel with outcomes and labels for dates matching ``date_filter``."""
    _require_known_columns(columns, TARGET_PANEL_COLUMNS)
    return _build_panel(inputs, columns, date_filter)


def get_base_columns(columns: Sequence[str]) -> list[str]:
    """Return the minimal panel columns that :func:`add_context` needs to rebuild ``columns``."""
    required_cols = {"sector_proxy_ticker", *columns}
    derivable_cols = {
        *prune_formulas(_INDEX_DERIVED_FORMULAS, required_cols),
        *context.SECTOR_COLUMNS,
    }
    derivable_cols |= set(context.MARKET_COLUMNS) - set(
        get_output_columns(context.VIX_CHANGE)
    )
    return [
        name for name in TARGET_PANEL_COLUMNS if name in required_cols - derivable_cols
    ]


def add_context(
    inputs: PanelInputs, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add index and index-derived columns to a DataFrame with the :func:`get_base_columns` columns."""
    joined_df = inputs.with_indices(
        df, (*context.CLOSE_COLUMNS, *features.INDEX_FEATURES)
    )
    enriched_df = with_columns(
        joined_df, prune_formulas(_INDEX_DERIVED_FORMULAS, set(columns))
    )
    return enriched_df.selectExpr(*dict.fromkeys([*df.columns, *columns]))


def build_target_table(panel: DataFrame) -> DataFrame:
    """Compute outcomes and labels from a stored feature panel, keyed by ticker and date."""
    input_cols = (
        "adj_close",
        "nifty50_close",
        "sector_close",
        "model_ready_v1",
        "model_ready_v1_clean",
    )
    require_columns(panel, (*BAR_KEY, *input_cols), "the feature panel")
    outcomes = add_feature_families(
        panel.select(*BAR_KEY, *input_cols), *_OUTCOME_FAMILIES
    )
    return add_columns_in_steps(outcomes, _LABEL_STEPS).drop(*input_cols)
