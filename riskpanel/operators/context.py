"""Enrich stock bars with market and sector index closes and features.

Stocks and indices are joined on the exact date; missing sessions are not forward-filled.
The closes are joined first, because window functions over each stock's own bars need them. The
many other index features are joined last, so that they never pass through a sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskpanel.functions.frames import Formulas, aggregate, project
from riskpanel.functions.history import lag
from riskpanel.functions.scalar import (
    relative_change,
    flag,
    literal,
    literal_list,
    safe_divide,
)
from riskpanel.operators.bars import get_latest_bars
from riskpanel.operators.features import INDEX_FEATURES
from riskpanel.operators.rolling import FeatureFamily
from riskpanel.operators.universe import IDENTITY_COLUMNS

MARKET_PREFIXES = ("nifty50", "nifty100", "indiavix")
BENCHMARKS = ("nifty50", "nifty100", "sector")
CLOSE_COLUMNS = ("close",)

PROXY_COLUMNS = ("sector_proxy_ticker", "sector_proxy_name")
SECTOR_COLUMNS = tuple(f"sector_{name}" for name in (*CLOSE_COLUMNS, *INDEX_FEATURES))

REGIME_FLAGS: Formulas = {
    "nifty50_uptrend_flag": flag("nifty50_close_to_ma_200 > 0"),
    "nifty100_uptrend_flag": flag("nifty100_close_to_ma_200 > 0"),
    "vix_above_20_flag": flag("indiavix_close > 20"),
    "vix_above_25_flag": flag("indiavix_close > 25"),
}
VIX_CHANGE = FeatureFamily(
    shifts={"_vix_lag_20": lag("indiavix_close", 20)},
    results={"vix_20d_change": relative_change("indiavix_close", "_vix_lag_20")},
)
REGIME_COLUMNS = (*REGIME_FLAGS, *VIX_CHANGE.results)
MARKET_COLUMNS = (
    *(
        f"{prefix}_{name}"
        for prefix in MARKET_PREFIXES
        for name in (*CLOSE_COLUMNS, *INDEX_FEATURES)
    ),
    *REGIME_COLUMNS,
)

RELATIVE_FEATURES: Formulas = {
    **{
        f"relative_return_{horizon}d_vs_{benchmark}": f"return_{horizon}d - {benchmark}_return_{horizon}d"
        for benchmark in BENCHMARKS
        for horizon in (20, 60)
    },
    **{
        f"volatility_ratio_vs_{benchmark}_20d": safe_divide(
            "annualized_volatility_20d", f"{benchmark}_annualized_volatility_20d"
        )
        for benchmark in BENCHMARKS
    },
}


def get_benchmark_bars(
    index_deliveries_df: DataFrame,
    core_indices_df: DataFrame,
    sector_map_df: DataFrame | None = None,
) -> DataFrame:
    """Return the closes of the market indices, with their ``prefix``, and of any sector proxies."""
    tickers_df = core_indices_df.filter(f"prefix IN ({literal_list(MARKET_PREFIXES)})")
    if sector_map_df is not None:
        proxies_df = sector_map_df.selectExpr("sector_proxy_ticker AS yf_ticker")
        combined_df = tickers_df.unionByName(proxies_df, allowMissingColumns=True)
        tickers_df = aggregate(combined_df, ["yf_ticker"], {"prefix": "max(prefix)"})
    bars_df = get_latest_bars(index_deliveries_df).join(tickers_df, "yf_ticker")
    return bars_df.select("yf_ticker", "date", "close", "prefix")


def map_stocks_to_sectors(
    universe_df: DataFrame, sector_map_df: DataFrame, core_indices_df: DataFrame
) -> DataFrame:
    """Return each listed stock's identity columns and its industry's proxy index, if any."""
    proxy_names_df = project(
        core_indices_df, [], dict(zip(PROXY_COLUMNS, ("yf_ticker", "prefix")))
    )
    mapped_df = universe_df.join(sector_map_df, "industry", "left")
    return mapped_df.join(proxy_names_df, "sector_proxy_ticker", "left").selectExpr(
        *IDENTITY_COLUMNS, *PROXY_COLUMNS
    )


def _build_pivot_exprs(prefixes: Sequence[str], columns: Sequence[str]) -> Formulas:
    return {
        f"{prefix}_{name}": f"max(IF(prefix = {literal(prefix)}, {name}, NULL))"
        for prefix in prefixes
        for name in columns
    }


def add_market_columns(
    df: DataFrame, indices_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<prefix>_<column>`` columns for the three market indices."""
    pivot_exprs = _build_pivot_exprs(MARKET_PREFIXES, columns)
    pivoted_df = aggregate(
        indices_df.filter("prefix IS NOT NULL"), ["date"], pivot_exprs
    )
    # One row per date, so this is safe to broadcast regardless of input size.
    return df.join(broadcast(pivoted_df), "date", "left")


def pivot_indices(indices_df: DataFrame, core_indices_df: DataFrame) -> DataFrame:
    """Pivot to one row per date, with ``<prefix>_<column>`` columns for every core index."""
    prefix_rows = core_indices_df.select("prefix").distinct().collect()
    pivot_exprs = _build_pivot_exprs(
        sorted(row.prefix for row in prefix_rows), (*CLOSE_COLUMNS, *INDEX_FEATURES)
    )
    joined_df = indices_df.join(core_indices_df, "yf_ticker")
    return aggregate(
        joined_df, ["date"], {"indices_with_bar": "count(*)", **pivot_exprs}
    )


def add_sector_columns(
    df: DataFrame, indices_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``sector_<column>`` columns by joining on ``sector_proxy_ticker`` and date."""
    aliases = {
        "sector_proxy_ticker": "yf_ticker",
        **{f"sector_{name}": name for name in columns},
    }
    return df.join(
        project(indices_df, ["date"], aliases), ["sector_proxy_ticker", "date"], "left"
    )
