"""The model's feature list and the checks that prevent target leakage."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskpanel.checks import require, require_columns
from riskpanel.functions.frames import aggregate, create_literal_table, with_columns
from riskpanel.functions.scalar import percent
from riskpanel.operators.profiling import count_nulls, get_numeric_columns
from riskpanel.operators.splits import DEFAULT_SPLIT_CONFIG, SPLITS, SplitConfig
from riskpanel.sources.tables import PRICE_COLUMNS

LABELLED_FLAG = "target_ready_v1_20d"
IS_LABELLED = f"{LABELLED_FLAG} = 1"

_RAW_LEVEL_COLUMNS = (*PRICE_COLUMNS, "volume", "prev_close", "prev_adj_close")
_FORBIDDEN_CATEGORIES = ("leaking", "non_numeric", "control_flag")

# The 79 model features, in the order that saved models expect.
MODEL_FEATURES = (
    "return_1d",
    "return_5d",
    "return_20d",
    "return_60d",
    "return_120d",
    "log_return_1d",
    "raw_return_1d",
    "annualized_volatility_20d",
    "annualized_volatility_60d",
    "atr_14_pct",
    "intraday_range_pct",
    "open_gap_pct",
    "close_position_in_day_range",
    "adj_close_to_ma_20",
    "adj_close_to_ma_50",
    "adj_close_to_ma_100",
    "adj_close_to_ma_200",
    "drawdown_from_60d_high",
    "drawdown_from_252d_high",
    "rsi_14",
    "above_ma_20",
    "above_ma_50",
    "above_ma_200",
    "ma_20_above_ma_50",
    "ma_50_above_ma_200",
    "volume_ratio_20d",
    "volume_ratio_60d",
    "turnover_ratio_20d",
    "nifty50_return_1d",
    "nifty50_return_5d",
    "nifty50_return_20d",
    "nifty50_return_60d",
    "nifty50_annualized_volatility_20d",
    "nifty50_annualized_volatility_60d",
    "nifty50_close_to_ma_20",
    "nifty50_close_to_ma_50",
    "nifty50_close_to_ma_200",
    "nifty100_return_1d",
    "nifty100_return_5d",
    "nifty100_return_20d",
    "nifty100_return_60d",
    "nifty100_annualized_volatility_20d",
    "nifty100_annualized_volatility_60d",
    "nifty100_close_to_ma_20",
    "nifty100_close_to_ma_50",
    "nifty100_close_to_ma_200",
    "indiavix_close",
    "indiavix_return_1d",
    "indiavix_return_5d",
    "indiavix_return_20d",
    "indiavix_return_60d",
    "indiavix_annualized_volatility_20d",
    "indiavix_annualized_volatility_60d",
    "indiavix_close_to_ma_20",
    "indiavix_close_to_ma_50",
    "indiavix_close_to_ma_200",
    "sector_return_1d",
    "sector_return_5d",
    "sector_return_20d",
    "sector_return_60d",
    "sector_annualized_volatility_20d",
    "sector_annualized_volatility_60d",
    "sector_close_to_ma_20",
    "sector_close_to_ma_50",
    "sector_close_to_ma_200",
    "relative_return_20d_vs_nifty50",
    "relative_return_60d_vs_nifty50",
    "relative_return_20d_vs_nifty100",
    "relative_return_60d_vs_nifty100",
    "relative_return_20d_vs_sector",
    "relative_return_60d_vs_sector",
    "volatility_ratio_vs_nifty50_20d",
    "volatility_ratio_vs_nifty100_20d",
    "volatility_ratio_vs_sector_20d",
    "nifty50_uptrend_flag",
    "nifty100_uptrend_flag",
    "vix_above_20_flag",
    "vix_above_25_flag",
    "vix_20d_change",
)


def classify_column(name: str, is_numeric: bool) -> str:
    """Classify a column's suitability as a model feature based on its name and type."""
    if name.startswith(("future_", "target_")):
        return "leaking"
    if not is_numeric:
        return "non_numeric"
    if name in _RAW_LEVEL_COLUMNS:
        return "raw_level"
    has_control_prefix = name.startswith(("model_ready_", "path_target_available_"))
    return (
        "control_flag"
        if has_control_prefix or name.endswith("_features_ready")
        else "candidate"
    )


def require_safe_features(panel_df: DataFrame, features: Sequence[str]) -> None:
    """Raise if a feature is missing, duplicated, non-numeric, a control flag or leaks the target."""
    require_columns(panel_df, features, "the panel")
    numeric_cols = set(get_numeric_columns(panel_df))
    categories = {
        name: classify_column(name, name in numeric_cols) for name in features
    }
    violations = {
        name: category
        for name, category in categories.items()
        if category in _FORBIDDEN_CATEGORIES
    }
    violations |= {
        name: "repeated" for name, count in Counter(features).items() if count > 1
    }
    require(not violations, f"unusable model features: {violations}")


def screen_columns(
    panel_df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Classify each column of the target panel and count its non-null values in labelled rows."""
    numeric_cols = set(get_numeric_columns(panel_df))
    categories_df = create_literal_table(
        panel_df.sparkSession,
        [
            (name, classify_column(name, name in numeric_cols), name in features)
            for name in panel_df.columns
        ],
        "column_name string, verdict string, is_model_feature boolean",
    )
    null_counts_df = count_nulls(panel_df.filter(IS_LABELLED), panel_df.columns)
    non_null_count = "coalesce(row_count - missing_count, 0)"
    return categories_df.join(null_counts_df, "column_name", "left").selectExpr(
        "column_name",
        f"IF(verdict = 'candidate' AND {non_null_count} = 0, 'empty', verdict) AS verdict",
        f"{non_null_count} AS non_null_count",
        "is_model_feature",
    )


def build_feature_list(
    df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Return the features and their 1-based order as a DataFrame in the SparkSession of ``df``."""
    rows = [(name, order) for order, name in enumerate(features, start=1)]
    return create_literal_table(
        df.sparkSession, rows, "feature string, feature_order int"
    )


def count_missing_by_split(
    panel_df: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    config: SplitConfig = DEFAULT_SPLIT_CONFIG,
) -> DataFrame:
    """Report missing values per feature, for the whole target panel and for each split."""
    with_split_df = with_columns(
        panel_df, {"split": f"IF({IS_LABELLED}, {config.split}, NULL)"}
    )
    null_counts_df = count_nulls(with_split_df, features, ["split"]).withColumnRenamed(
        "column_name", "feature"
    )

    def missing_pct_expr(condition: str) -> str:
        return percent(
            *(
                f"sum(IF({condition}, {name}, 0))"
                for name in ("missing_count", "row_count")
            )
        )

    split_pct_exprs = {
        f"{split}_missing_pct": missing_pct_expr(f"split = '{split}'")
        for split in SPLITS
    }
    return aggregate(
        build_feature_list(panel_df, features).join(null_counts_df, "feature", "left"),
        ["feature", "feature_order"],
        {
            "panel_missing_count": "coalesce(sum(missing_count), 0)",
            "panel_missing_pct": missing_pct_expr("true"),
            **split_pct_exprs,
            "max_missing_pct": f"greatest({', '.join(split_pct_exprs.values())})",
        },
    )
