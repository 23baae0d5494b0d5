"""Model-readiness flags based on stock acceptance, analyst reviews and feature completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskpanel.functions.frames import first_per_key
from riskpanel.functions.history import over_full_history
from riskpanel.functions.scalar import all_not_null, case_when, flag
from riskpanel.operators.features import SESSIONS_PER_YEAR
from riskpanel.operators.quality import build_acceptance_rules
from riskpanel.operators.rolling import FeatureFamily
from riskpanel.sources.tables import BAR_KEY, PRICE_COLUMNS

# Features that must be non-null for a bar to be model-ready, grouped by source.
REQUIRED_STOCK_FEATURES = (
    "return_20d",
    "return_60d",
    "annualized_volatility_20d",
    "annualized_volatility_60d",
    "atr_14_pct",
    "rsi_14",
    "adj_close_to_ma_50",
    "adj_close_to_ma_200",
    "drawdown_from_252d_high",
    "volume_ratio_20d",
)
REQUIRED_MARKET_FEATURES = (
    "nifty50_return_20d",
    "nifty50_return_60d",
    "nifty50_close_to_ma_200",
    "nifty100_return_20d",
    "nifty100_return_60d",
    "indiavix_close",
    "vix_20d_change",
)
REQUIRED_SECTOR_FEATURES = (
    "sector_return_20d",
    "sector_return_60d",
    "sector_annualized_volatility_20d",
    "sector_close_to_ma_200",
)

HISTORY_SPAN = {
    "stock_history_rows": "_bars",
    "stock_history_start_date": "_first_date",
    "stock_history_end_date": "_last_date",
}

# Acceptance is evaluated over a stock's full history, so unlike a feature it looks ahead.
ACCEPTANCE = FeatureFamily(
    shifts={
        "_bad_prices": over_full_history(
            f"count_if(least({', '.join(PRICE_COLUMNS)}) <= 0)"
        ),
        "_missing_closes": over_full_history("count_if(close IS NULL)"),
        "_bars": over_full_history("count(*)"),
        "_first_date": over_full_history("min(date)"),
        "_last_date": over_full_history("max(date)"),
    },
    results={
        "stock_acceptance_status": case_when(
            build_acceptance_rules("_bad_prices", "_missing_closes", "_bars"), "OK"
        ),
        **HISTORY_SPAN,
    },
)

_STATUS_FLAGS = {
    "is_research_universe": flag("stock_acceptance_status = 'OK'"),
    "is_limited_history": flag("stock_acceptance_status = 'FLAG_SHORT_HISTORY'"),
}
REVIEW_COLUMNS = ("large_move_reason", "review_status")
_REVIEW_FLAGS = {
    "large_move_review_flag": flag("review_status IS NOT NULL"),
    "manual_review_large_move_flag": flag("review_status = 'MANUAL_REVIEW'"),
    "keep_large_move_flag": flag("review_status = 'KEEP'"),
}
_IS_BASE_READY = all_not_null(REQUIRED_STOCK_FEATURES)
_IS_MARKET_READY = f"{_IS_BASE_READY} AND {all_not_null(REQUIRED_MARKET_FEATURES)}"
_IS_SECTOR_READY = f"{_IS_MARKET_READY} AND {all_not_null(REQUIRED_SECTOR_FEATURES)}"
_IS_MODEL_READY = (
    f"stock_acceptance_status = 'OK' AND history_days_available >= {SESSIONS_PER_YEAR}"
    f" AND {_IS_SECTOR_READY}"
)
_READY_FLAGS = {
    "base_features_ready": flag(_IS_BASE_READY),
    "market_features_ready": flag(_IS_MARKET_READY),
    "sector_features_ready": flag(_IS_SECTOR_READY),
    "model_ready_v1": flag(_IS_MODEL_READY),
    "model_ready_v1_clean": flag(
        f"{_IS_MODEL_READY} AND review_status IS DISTINCT FROM 'MANUAL_REVIEW'"
    ),
}

READINESS_FORMULAS = {**_STATUS_FLAGS, **_REVIEW_FLAGS, **_READY_FLAGS}
READINESS_COLUMNS = (
    "stock_acceptance_status",
    *_STATUS_FLAGS,
    *REVIEW_COLUMNS,
    *_REVIEW_FLAGS,
    *_READY_FLAGS,
)


def get_first_reviews(reviews_df: DataFrame) -> DataFrame:
    """Return the earliest analyst review for each bar."""
    first_reviews_df = first_per_key(
        reviews_df.filter(all_not_null(BAR_KEY)), BAR_KEY, "review_id"
    )
    return first_reviews_df.selectExpr(*BAR_KEY, *REVIEW_COLUMNS)
