"""Forward-looking outcomes and labels, computed from the bars that follow each bar.

Every column here uses future data. Each is named ``future_*`` or ``target_*`` or is an
availability flag, so it can be excluded from model inputs by name to prevent leakage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskpanel.functions.frames import Formulas
from riskpanel.functions.history import lead
from riskpanel.functions.scalar import (
    all_not_null,
    relative_change,
    case_when,
    flag,
    literal,
    safe_divide,
)
from riskpanel.operators.bars import get_latest_bars
from riskpanel.operators.context import (
    CLOSE_COLUMNS,
    add_market_columns,
    get_benchmark_bars,
)
from riskpanel.operators.rolling import (
    FeatureFamily,
    ForwardWindow,
    add_feature_families,
)
from riskpanel.sources.tables import BAR_KEY

HORIZONS = (5, 20, 60)

FELL_5PCT = "future_min_return_20d <= -0.05D"
FELL_10PCT = "future_min_return_20d <= -0.10D"
ROSE_5PCT = "future_max_return_20d >= 0.05D"
BEAT_MARKET = "future_excess_return_20d_vs_nifty50 > 0"
BEAT_SECTOR = "future_excess_return_20d_vs_sector > 0"

# The label column that each prediction target is trained on.
LABELS = {
    "outperform": "target_outperform_nifty50_20d",
    "downside": "target_big_downside_10pct_20d",
}
REALISED_RETURNS = (
    "future_return_20d",
    "future_min_return_20d",
    "future_excess_return_20d_vs_nifty50",
)

# The 20-bar scenarios, ordered by scenario id.
_SCENARIO_CONDITIONS = {
    "quiet_or_rangebound": f"NOT {FELL_5PCT} AND NOT {ROSE_5PCT}",
    "upside_low_drawdown": f"NOT {FELL_5PCT} AND {ROSE_5PCT}",
    "volatile_two_sided": f"{FELL_5PCT} AND {ROSE_5PCT}",
    "downside_risk_limited_upside": f"{FELL_5PCT} AND NOT {ROSE_5PCT}",
}


def forward_paths(horizons: Sequence[int] = HORIZONS) -> FeatureFamily:
    """Define the final, minimum and maximum adjusted close and return for each forward horizon."""
    shifts, rolling, outputs = {}, {}, {}
    for horizon in horizons:
        end_col = f"_adj_close_lead_{horizon}"
        min_col = f"_low_ahead_{horizon}"
        max_col = f"_top_ahead_{horizon}"
        shifts[end_col] = lead("adj_close", horizon)
        rolling[min_col] = ForwardWindow("min", "adj_close", horizon)
        rolling[max_col] = ForwardWindow("max", "adj_close", horizon)
        outputs |= {
            f"future_adj_close_{horizon}d": end_col,
            f"future_return_{horizon}d": relative_change(end_col, "adj_close"),
            f"future_min_adj_close_{horizon}d": min_col,
            f"future_max_adj_close_{horizon}d": max_col,
            f"future_min_return_{horizon}d": relative_change(min_col, "adj_close"),
            f"future_max_return_{horizon}d": relative_change(max_col, "adj_close"),
            f"target_available_{horizon}d": flag(
                f"{safe_divide(end_col, 'adj_close')} IS NOT NULL"
            ),
            f"path_target_available_{horizon}d": flag(f"{min_col} IS NOT NULL"),
        }
    return FeatureFamily(outputs, shifts, rolling)


def build_excess_returns(
    benchmarks: Sequence[str], horizons: Sequence[int] = HORIZONS
) -> FeatureFamily:
    """Define each benchmark's forward return and the stock's excess return over it.

    The joined ``<benchmark>_close`` column is shifted over the stock's own bars, so both returns
    span the same dates even where the stock has gaps.
    """
    shifts, outputs = {}, {}
    for benchmark in benchmarks:
        for horizon in horizons:
            stock_lead = f"_adj_close_lead_{horizon}"
            benchmark_lead = f"_{benchmark}_lead_{horizon}"
            shifts |= {
                stock_lead: lead("adj_close", horizon),
                benchmark_lead: lead(f"{benchmark}_close", horizon),
            }
            stock_return = relative_change(stock_lead, "adj_close")
            benchmark_return = relative_change(benchmark_lead, f"{benchmark}_close")
            outputs |= {
                f"future_{benchmark}_close_{horizon}d": benchmark_lead,
                f"future_{benchmark}_return_{horizon}d": benchmark_return,
                f"future_excess_return_{horizon}d_vs_{benchmark}": f"{stock_return} - {benchmark_return}",
            }
    return FeatureFamily(outputs, shifts)


FORWARD_PATHS = forward_paths()
EXCESS_RETURNS = build_excess_returns(("nifty50", "sector"))


def _is_target_available(horizon: int) -> str:
    return f"target_available_{horizon}d = 1 AND path_target_available_{horizon}d = 1"


def _null_unless(condition: str, formulas: Formulas) -> Formulas:
    return {name: f"IF({condition}, {sql}, NULL)" for name, sql in formulas.items()}


EVENT_LABELS = _null_unless(
    _is_target_available(20),
    {
        "target_positive_return_20d": flag("future_return_20d > 0"),
        "target_downside_5pct_20d": flag(FELL_5PCT),
        "target_big_downside_10pct_20d": flag(FELL_10PCT),
        "target_upside_5pct_20d": flag(ROSE_5PCT),
        "target_return_bucket_20d": case_when(
            {-1: "future_return_20d <= -0.03D", 1: "future_return_20d >= 0.03D"}, 0
        ),
        "target_scenario_id_20d": case_when(
            dict(enumerate(_SCENARIO_CONDITIONS.values()))
        ),
        "target_scenario_20d": case_when(_SCENARIO_CONDITIONS),
        "future_upside_downside_ratio_20d": safe_divide(
            "greatest(future_max_return_20d, 0)", "greatest(-future_min_return_20d, 0)"
        ),
    },
)

TARGET_READINESS: Formulas = {
    f"target_ready_{variant}_{horizon}d": flag(
        f"model_ready_{variant} = 1 AND {_is_target_available(horizon)}"
    )
    for horizon in HORIZONS
    for variant in ("v1", "v1_clean")
}

# These labels are null unless the bar is target-ready. A missing benchmark gives a label of 0.
OUTPERFORM_LABELS = _null_unless(
    "target_ready_v1_20d = 1",
    {
        "target_outperform_nifty50_20d": flag(BEAT_MARKET),
        "target_outperform_sector_20d": flag(BEAT_SECTOR),
    },
)

# Label columns that hold integer-encoded classes.
CLASS_LABELS = [
    name
    for name in (*EVENT_LABELS, *OUTPERFORM_LABELS)
    if name not in ("target_scenario_20d", "future_upside_downside_ratio_20d")
]


def compute_realised_returns(
    stock_deliveries: DataFrame,
    index_deliveries: DataFrame,
    core_indices: DataFrame,
    since: dt.date,
) -> DataFrame:
    """Compute the 20-bar return, minimum return and market excess return, dropping rows with nulls.

    Outcomes need no lookback, so the date filter is pushed down to the scan.
    """
    date_filter = f"date >= {literal(since)}"
    benchmark_bars = get_benchmark_bars(
        index_deliveries.filter(date_filter), core_indices
    )
    bars = add_market_columns(
        get_latest_bars(stock_deliveries.filter(date_filter)),
        benchmark_bars,
        CLOSE_COLUMNS,
    )
    outcomes = add_feature_families(
        bars, FORWARD_PATHS, EXCESS_RETURNS, needed=REALISED_RETURNS
    )
    return outcomes.selectExpr(*BAR_KEY, *REALISED_RETURNS).filter(
        all_not_null(REALISED_RETURNS)
    )
