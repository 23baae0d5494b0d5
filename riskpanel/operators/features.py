"""Technical features computed per ticker from its price history, with no look-ahead."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskpanel.functions.history import lag
from riskpanel.functions.scalar import relative_change, flag, safe_divide
from riskpanel.operators.quality import is_large_move
from riskpanel.operators.rolling import (
    FeatureFamily,
    Smoothed,
    TrailingWindow,
    add_feature_families,
    get_output_columns,
)
from riskpanel.sources.tables import BAR_KEY

SESSIONS_PER_YEAR = 252


def build_return_features(price_col: str, horizons: Sequence[int]) -> FeatureFamily:
    """Build simple returns of a price column for each horizon, measured in bars."""
    return FeatureFamily(
        shifts={f"_{price_col}_lag_{n}": lag(price_col, n) for n in horizons},
        results={
            f"return_{n}d": relative_change(price_col, f"_{price_col}_lag_{n}")
            for n in horizons
        },
    )


def build_volatility_features(
    price_col: str, windows: Sequence[int] = (20, 60)
) -> FeatureFamily:
    """Build daily and annualised volatility (rolling sample standard deviation of returns)."""
    return FeatureFamily(
        shifts={"_daily_return": relative_change(price_col, lag(price_col))},
        rolling={
            f"_spread_{n}": TrailingWindow("stddev", "_daily_return", n)
            for n in windows
        },
        results={
            f"{basis}_volatility_{n}d": f"_spread_{n} * sqrt({sessions})"
            for basis, sessions in (("daily", 1), ("annualized", SESSIONS_PER_YEAR))
            for n in windows
        },
    )


def build_drawdown_features(windows: Sequence[int] = (60, 252)) -> FeatureFamily:
    """Build the rolling high of the adjusted close and the drawdown from it for each window."""
    return FeatureFamily(
        rolling={f"_high_{n}": TrailingWindow("max", "adj_close", n) for n in windows},
        results={
            **{f"rolling_high_{n}d": f"_high_{n}" for n in windows},
            **{
                f"drawdown_from_{n}d_high": relative_change("adj_close", f"_high_{n}")
                for n in windows
            },
        },
    )


def build_rsi_features(period: int = 14) -> FeatureFamily:
    """Build smoothed gains, smoothed losses and RSI. RSI is null when the average loss is zero."""
    delta = f"adj_close - {lag('adj_close')}"
    return FeatureFamily(
        shifts={
            "_gain": f"IF({delta} < 0, 0, {delta})",
            "_loss": f"IF({delta} >= 0, 0, -({delta}))",
        },
        rolling={
            "_gains": Smoothed("_gain", period),
            "_losses": Smoothed("_loss", period),
        },
        results={
            "avg_gain": "_gains",
            "avg_loss": "_losses",
            f"rsi_{period}": f"100 - 100 / (1 + {safe_divide('_gains', '_losses')})",
        },
    )


def _build_moving_averages(price_col: str, *windows: int) -> dict[str, TrailingWindow]:
    return {f"_mean_{n}": TrailingWindow("mean", price_col, n) for n in windows}


def _is_above_mean(value: str, mean: str) -> str:
    """Flag ``value > mean``, with a tolerance for floating-point error when prices are constant."""
    return flag(f"{value} - {mean} > 1e-14 * abs({mean})")


_PREVIOUS_CLOSE = {"_close_lag_1": lag("close")}
_RAW_RETURN = relative_change("close", "_close_lag_1")
_ADJUSTED_RETURNS = build_return_features("adj_close", (1, 5, 20, 60, 120))

RETURNS = FeatureFamily(
    shifts={**_PREVIOUS_CLOSE, **_ADJUSTED_RETURNS.shifts},
    results={
        "history_days_available": "_bar_no",
        "prev_close": "_close_lag_1",
        "prev_adj_close": "_adj_close_lag_1",
        **_ADJUSTED_RETURNS.results,
        "log_return_1d": f"ln({safe_divide('adj_close', '_adj_close_lag_1')})",
        "raw_return_1d": _RAW_RETURN,
    },
)
VOLATILITY = build_volatility_features("adj_close")
DRAWDOWNS = build_drawdown_features()
RSI = build_rsi_features()

TREND = FeatureFamily(
    rolling=_build_moving_averages("adj_close", 20, 50, 100, 200),
    results={
        **{
            name: expr
            for n in (20, 50, 100, 200)
            for name, expr in (
                (f"ma_{n}", f"_mean_{n}"),
                (f"adj_close_to_ma_{n}", relative_change("adj_close", f"_mean_{n}")),
            )
        },
        **{
            f"above_ma_{n}": _is_above_mean("adj_close", f"_mean_{n}")
            for n in (20, 50, 200)
        },
        "ma_20_above_ma_50": _is_above_mean("_mean_20", "_mean_50"),
        "ma_50_above_ma_200": _is_above_mean("_mean_50", "_mean_200"),
    },
)

RANGES = FeatureFamily(
    shifts={
        **_PREVIOUS_CLOSE,
        "_range": f"greatest(high - low, abs(high - {lag('close')}), abs(low - {lag('close')}))",
    },
    rolling={"_range_14": TrailingWindow("mean", "_range", 14)},
    results={
        "true_range": "_range",
        "atr_14": "_range_14",
        "atr_14_pct": safe_divide("_range_14", "close"),
        "intraday_range_pct": safe_divide("high - low", "close"),
        "open_gap_pct": relative_change("open", "_close_lag_1"),
        "close_position_in_day_range": safe_divide("close - low", "high - low"),
        "large_raw_move_flag": flag(is_large_move(_RAW_RETURN)),
    },
)

VOLUME = FeatureFamily(
    shifts={"_turnover": "close * volume"},
    rolling={
        **{f"_volume_{n}": TrailingWindow("mean", "volume", n) for n in (20, 60)},
        "_turnover_20": TrailingWindow("mean", "_turnover", 20),
    },
    results={
        **{f"volume_ma_{n}": f"_volume_{n}" for n in (20, 60)},
        **{
            f"volume_ratio_{n}d": safe_divide("volume", f"_volume_{n}")
            for n in (20, 60)
        },
        "turnover": "_turnover",
        "turnover_ma_20": "_turnover_20",
        "turnover_ratio_20d": safe_divide("_turnover", "_turnover_20"),
    },
)

_INDEX_FAMILIES = (
    build_return_features("close", (1, 5, 20, 60)),
    build_volatility_features("close"),
    FeatureFamily(
        rolling=_build_moving_averages("close", 20, 50, 200),
        results={
            f"close_to_ma_{n}": relative_change("close", f"_mean_{n}")
            for n in (20, 50, 200)
        },
    ),
)
INDEX_FEATURES = tuple(get_output_columns(*_INDEX_FAMILIES))


def build_feature_table(bars: DataFrame, *families: FeatureFamily) -> DataFrame:
    """Return the ticker, date and each feature family's output columns for every bar."""
    columns = get_output_columns(*families)
    return add_feature_families(bars, *families, needed=columns).selectExpr(
        *BAR_KEY, *columns
    )


def add_index_features(index_closes: DataFrame) -> DataFrame:
    """Add returns, volatility and distance from moving averages to index closing prices."""
    return add_feature_families(index_closes, *_INDEX_FAMILIES)
