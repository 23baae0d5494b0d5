"""Jobs that compute individual feature and target families and build the two full panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskpanel.functions.frames import project, with_columns
from riskpanel.functions.scalar import literal_list
from riskpanel.operators import context, features, targets
from riskpanel.operators.bars import get_latest_bars
from riskpanel.operators.features import (
    INDEX_FEATURES,
    add_index_features,
    build_feature_table,
)
from riskpanel.operators.panel import feature_panel, target_panel
from riskpanel.operators.readiness import READINESS_COLUMNS
from riskpanel.operators.rolling import add_feature_families
from riskpanel.plans.inputs import PANEL_TABLES, load_panel_inputs, stock_bars
from riskpanel.sources.panels import FEATURE_PANEL, TARGET_PANEL, write_panel
from riskpanel.sources.tables import BAR_KEY, read_table, read_tables
from riskpanel.sources.workspace import prepare_job_folder

__all__ = [
    "trailing_returns",
    "volatility_drawdowns",
    "trend_features",
    "relative_strength_index",
    "range_features",
    "volume_turnover",
    "index_features",
    "index_features_wide",
    "market_context",
    "sector_context",
    "benchmark_relative_features",
    "feature_readiness",
    "forward_paths",
    "event_labels",
    "forward_excess_returns",
    "build_feature_panel",
    "build_target_panel",
]

_ALL_INDEX_COLUMNS = (*context.CLOSE_COLUMNS, *INDEX_FEATURES)


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's history length, previous closes and returns over 1 to 120 bars."""
    return build_feature_table(stock_bars(spark, data_dir), features.RETURNS)


def volatility_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's rolling volatility and drawdowns from its 60-bar and one-year highs."""
    bars = stock_bars(spark, data_dir)
    return build_feature_table(bars, features.VOLATILITY, features.DRAWDOWNS)


def trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's moving averages, its distance from them and its trend flags."""
    return build_feature_table(stock_bars(spark, data_dir), features.TREND)


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index over each stock's full history."""
    return build_feature_table(stock_bars(spark, data_dir), features.RSI)


def range_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's true range, 14-bar average true range, opening gap and bar shape."""
    return build_feature_table(stock_bars(spark, data_dir), features.RANGES)


def volume_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stock's daily volume and traded value with their rolling averages."""
    return build_feature_table(stock_bars(spark, data_dir), features.VOLUME)


def index_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns, volatility and distance from trend for every index."""
    bars = get_latest_bars(read_table(spark, data_dir, "index_bars"))
    return add_index_features(bars.select(*BAR_KEY, "close"))


def index_features_wide(
    spark: SparkSession, data_dir: str, *, prefixes: tuple[str, ...] = ()
) -> DataFrame:
    """Pivot the features of all approved indices to wide format, one row per date.

    If ``prefixes`` is given, only the indices with those prefixes are included.
    """
    core_indices = read_table(spark, data_dir, "core_indices")
    if prefixes:
        core_indices = core_indices.filter(f"prefix IN ({literal_list(prefixes)})")
    return context.pivot_indices(index_features(spark, data_dir), core_indices)


def market_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stock bar with the two market indices, the volatility index and regime flags."""
    raw_bars, *market_tables = read_tables(spark, data_dir, *PANEL_TABLES[:3])
    benchmark_bars = context.get_benchmark_bars(*market_tables)
    df = context.add_market_columns(
        get_latest_bars(raw_bars), benchmark_bars, context.CLOSE_COLUMNS
    )
    df = add_feature_families(df, context.VIX_CHANGE)
    df = context.add_market_columns(
        df, add_index_features(benchmark_bars), INDEX_FEATURES
    )
    return with_columns(df, context.REGIME_FLAGS).selectExpr(
        *BAR_KEY, *context.MARKET_COLUMNS
    )


def sector_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stock bar with the features of its industry's sector proxy index."""
    inputs = load_panel_inputs(spark, data_dir, reviews=False)
    enriched_bars = inputs.bars.join(inputs.stocks, "yf_ticker", "left")
    df = context.add_sector_columns(enriched_bars, inputs.indices, _ALL_INDEX_COLUMNS)
    return df.selectExpr(
        *BAR_KEY, "industry", *context.PROXY_COLUMNS, *context.SECTOR_COLUMNS
    )


def benchmark_relative_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's return and volatility relative to the market and its sector."""
    inputs = load_panel_inputs(spark, data_dir, reviews=False)
    stock_columns = (
        "return_20d",
        "return_60d",
        "annualized_volatility_20d",
        "sector_proxy_ticker",
    )
    enriched_bars = inputs.with_stocks(inputs.bars)
    df = add_feature_families(
        enriched_bars, features.RETURNS, features.VOLATILITY, needed=stock_columns
    )
    return project(
        inputs.with_indices(df, INDEX_FEATURES), BAR_KEY, context.RELATIVE_FEATURES
    )


def feature_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag model-ready bars by acceptance status, analyst reviews and feature completeness."""
    return feature_panel(load_panel_inputs(spark, data_dir), READINESS_COLUMNS)


def forward_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's final, minimum and maximum forward returns over 5, 20 and 60 bars."""
    return build_feature_table(stock_bars(spark, data_dir), targets.FORWARD_PATHS)


def event_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-bar forward labels: upside, downside, return bucket and risk-reward scenario."""
    forward_returns = build_feature_table(
        stock_bars(spark, data_dir), targets.forward_paths([20])
    )
    return project(forward_returns, BAR_KEY, targets.EVENT_LABELS)


def forward_excess_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's forward excess returns over the market and its sector."""
    inputs = load_panel_inputs(spark, data_dir, reviews=False)
    df = inputs.with_indices(inputs.with_stocks(inputs.bars), context.CLOSE_COLUMNS)
    return build_feature_table(df, targets.EXCESS_RETURNS)


def build_feature_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute all features and readiness flags for each bar and write them to ``feature_panel``."""
    out = prepare_job_folder(spark, "build_feature_panel", output_dir)
    return write_panel(
        out, FEATURE_PANEL, feature_panel(load_panel_inputs(spark, data_dir))
    )


def build_target_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the feature panel with all outcomes and labels and write it to ``target_panel``.

    Pass its path as ``panel_path`` to the audits, training jobs and random forest backtests
    to avoid rebuilding the panel in each job.
    """
    out = prepare_job_folder(spark, "build_target_panel", output_dir)
    return write_panel(
        out, TARGET_PANEL, target_panel(load_panel_inputs(spark, data_dir))
    )
