"""Monthly backtests of each stock class's performance after each rebalance date.

Realised outcomes are averaged; only :func:`compute_turnover` models trades and costs. Everything
downstream of :func:`compute_monthly_means` processes a few rows per month, regardless of the
number of stocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskpanel.functions import classes
from riskpanel.functions.frames import (
    aggregate,
    create_literal_table,
    project,
    with_columns,
)
from riskpanel.functions.scalar import (
    all_not_null,
    flag,
    literal,
    literal_list,
    percent,
    safe_divide,
    zero_within_tolerance,
)
from riskpanel.operators.bootstrap import mean_intervals
from riskpanel.operators.quantiles import compute_exact_quantiles
from riskpanel.operators.splits import DEFAULT_SPLIT_CONFIG
from riskpanel.operators.targets import (
    BEAT_MARKET,
    FELL_5PCT,
    FELL_10PCT,
    REALISED_RETURNS,
)

# Minimum stock count for a rebalance date, as a fraction of the month's highest daily count.
MIN_COVERAGE = Fraction(8, 9)

# Outcome columns that must be non-null for a stock to be included in a backtest.
OUTCOME_COLUMNS = (
    "future_return_20d",
    "future_nifty50_return_20d",
    "future_excess_return_20d_vs_nifty50",
    "future_min_return_20d",
    "future_max_return_20d",
    "target_outperform_nifty50_20d",
    "target_downside_5pct_20d",
    "target_big_downside_10pct_20d",
)
PANEL_COLUMNS = ("model_ready_v1", "target_ready_v1_clean_20d", *OUTCOME_COLUMNS)
ELIGIBILITY_CONDITIONS = {
    "model_ready": "model_ready_v1 = 1",
    "target_ready": "target_ready_v1_clean_20d = 1",
    "outcomes_available": all_not_null(OUTCOME_COLUMNS),
}
IS_ELIGIBLE = " AND ".join(ELIGIBILITY_CONDITIONS.values())

# Each backtest metric is the mean of its expression over a group's stocks.
METRICS = {
    "future_return": "future_return_20d",
    "excess_return": "future_excess_return_20d_vs_nifty50",
    "worst_path_return": "future_min_return_20d",
    "outperform_rate": flag(BEAT_MARKET),
    "downside_5pct_rate": flag(FELL_5PCT),
    "downside_10pct_rate": flag(FELL_10PCT),
}
COMPARED_METRICS = (
    "future_return",
    "worst_path_return",
    "downside_5pct_rate",
    "downside_10pct_rate",
)

_QUINTILES = ("Q1", "Q2", "Q3", "Q4", "Q5")
# Ordered group names per scheme. A spread is a scheme's first group minus its last.
GROUPING_SCHEMES = {
    "v1_class": classes.CLASS_NAMES,
    "v2_class": classes.CLASS_NAMES,
    "risk_quintile": _QUINTILES,
    "opportunity_quintile": _QUINTILES,
}
_RISK_GROUPS = {
    "V1 fixed probability bands": (
        "fixed_band_broad_risk",
        (classes.LOWER_BAND, classes.HIGHER_BAND),
    ),
    "V2 relative ranks": (
        "relative_downside_risk",
        (classes.LOWER_RELATIVE, classes.HIGHER_RELATIVE),
    ),
}

ALL_PERIODS = "All"
VALIDATION_PERIOD = f"{DEFAULT_SPLIT_CONFIG.valid_start.year} Validation"
TEST_PERIOD = f"{DEFAULT_SPLIT_CONFIG.test_start.year}+ Test"
SPREAD_KEY = ("evaluation_period", "scheme", "metric")

_EVALUATION_PERIOD_SQL = f"IF(date < {literal(DEFAULT_SPLIT_CONFIG.test_start)}, '{VALIDATION_PERIOD}', '{TEST_PERIOD}')"
_FLOAT_TOLERANCE = 1e-9


def _mark_rebalance_dates(daily_df: DataFrame, count_col: str) -> DataFrame:
    """Add ``is_rebalance_date``, true on each month's first date that meets ``MIN_COVERAGE``."""
    month_window = "OVER (PARTITION BY trunc(date, 'month'))"
    threshold = f"{MIN_COVERAGE.numerator} * max({count_col}) {month_window}"
    is_covered = (
        f"{count_col} > 0 AND {MIN_COVERAGE.denominator} * {count_col} >= {threshold}"
    )
    is_first = f"date <=> min(IF(covered, date, NULL)) {month_window}"
    flagged_df = with_columns(
        with_columns(daily_df, {"covered": is_covered}), {"is_rebalance_date": is_first}
    )
    return flagged_df.drop("covered")


def build_eligibility_funnel(panel_df: DataFrame) -> DataFrame:
    """Count a target panel's stocks per date and eligibility condition; flag rebalance dates."""
    count_exprs = {
        "total_stocks": "count(*)",
        **{
            name: f"count_if({condition})"
            for name, condition in ELIGIBILITY_CONDITIONS.items()
        },
        "missing_benchmark": "count_if(future_nifty50_return_20d IS NULL)",
        "eligible": f"count_if({IS_ELIGIBLE})",
    }
    return _mark_rebalance_dates(aggregate(panel_df, ["date"], count_exprs), "eligible")


def get_excluded_rows(panel_df: DataFrame) -> DataFrame:
    """Return ineligible rows with each condition's result and their missing outcome columns."""
    missing_names = ", ".join(
        f"IF({name} IS NULL, '{name}', NULL)" for name in OUTCOME_COLUMNS
    )
    reason_exprs = {
        **ELIGIBILITY_CONDITIONS,
        "missing_outcomes": f"concat_ws(', ', {missing_names})",
    }
    return project(
        panel_df.filter(f"NOT ({IS_ELIGIBLE})"), ["date", "yf_ticker"], reason_exprs
    )


def count_stocks_per_date(df: DataFrame) -> DataFrame:
    """Return the ``stock_count`` for each date."""
    return aggregate(df, ["date"], {"stock_count": "count(*)"})


def rebalance_dates(candidates_df: DataFrame) -> DataFrame:
    """The rebalance dates. There is at most one per month, so the calendar bounds them."""
    dates_df = _mark_rebalance_dates(
        count_stocks_per_date(candidates_df), "stock_count"
    )
    return dates_df.filter("is_rebalance_date").select("date")


def filter_to_rebalance_dates(candidates_df: DataFrame) -> DataFrame:
    """Filter the candidates to each month's rebalance date. Scans the input twice."""
    return candidates_df.join(broadcast(rebalance_dates(candidates_df)), "date", "semi")


def add_quintiles(ranked_df: DataFrame) -> DataFrame:
    """Add ``risk_quintile`` and ``opportunity_quintile``; ``Q1`` has the highest probabilities."""
    rank_cols = {
        "risk_quintile": "downside_risk_rank",
        "opportunity_quintile": "outperform_rank",
    }
    return with_columns(
        ranked_df,
        {
            name: classes.quintile_label(col, "ready_count")
            for name, col in rank_cols.items()
        },
    )


_MONTHLY_KEY = ["date", "scheme", "group_name"]


def _unpivot_schemes(sample_df: DataFrame) -> DataFrame:
    return sample_df.unpivot(
        ["date", *REALISED_RETURNS], list(GROUPING_SCHEMES), "scheme", "group_name"
    )


def compute_monthly_means(sample_df: DataFrame) -> DataFrame:
    """Compute the stock count and metrics (as fractions) per rebalance date, scheme and group."""
    mean_exprs = {name: f"avg({expr})" for name, expr in METRICS.items()}
    return aggregate(
        _unpivot_schemes(sample_df),
        _MONTHLY_KEY,
        {"stock_count": "count(*)", **mean_exprs},
    )


def compute_monthly_means_and_median(sample_df: DataFrame) -> DataFrame:
    """Extend :func:`compute_monthly_means` with exact median returns. Scans the input twice."""
    quantiles = {"median_future_return": 0.5}
    medians_df = compute_exact_quantiles(
        _unpivot_schemes(sample_df), _MONTHLY_KEY, "future_return_20d", quantiles
    )
    return compute_monthly_means(sample_df).join(medians_df, _MONTHLY_KEY)


def compute_turnover(sample_df: DataFrame, cost_rate: float) -> DataFrame:
    """Compute turnover and gross and net returns for each group as an equal-weighted portfolio."""
    # One row per month, so the unpartitioned window and the broadcast both stay small.
    calendar_df = sample_df.select("date").distinct()
    calendar_df = with_columns(
        calendar_df, {"next_date": "lead(date) OVER (ORDER BY date)"}
    )
    id_cols = ["date", "next_date", "yf_ticker", "future_return_20d"]
    joined_df = sample_df.join(broadcast(calendar_df), "date")
    holdings_df = joined_df.unpivot(
        id_cols, list(GROUPING_SCHEMES), "scheme", "group_name"
    )
    stacked_df = holdings_df.selectExpr(
        *("scheme", "group_name", "yf_ticker"),
        "stack(2, date, true, future_return_20d, next_date, false, NULL) AS (date, is_now, gain)",
    ).filter("date IS NOT NULL")
    position_exprs = {
        "now": "bool_or(is_now)",
        "before": "bool_or(NOT is_now)",
        "gain": "max(gain)",
    }
    count_exprs = {
        "stock_count": "count_if(now)",
        "entered_stocks": "count_if(NOT before)",
        "exited_stocks": "count_if(NOT now)",
    }
    weight_exprs = {
        f"weight_{col}": f"coalesce(try_divide(1, count_if({col})), 0)"
        for col in ("now", "before")
    }
    portfolios_df = aggregate(
        aggregate(stacked_df, [*_MONTHLY_KEY, "yf_ticker"], position_exprs),
        _MONTHLY_KEY,
        {**count_exprs, **weight_exprs, "gross_return": "coalesce(avg(gain), 0)"},
    )
    traded_weight = (
        "least(2D, entered_stocks * weight_now + exited_stocks * weight_before"
        " + (stock_count - entered_stocks) * abs(weight_now - weight_before))"
    )
    net_return = f"gross_return - {traded_weight} * {literal(float(cost_rate))}"
    output_exprs = {
        "traded_weight": traded_weight,
        "gross_return": "gross_return",
        "net_return": net_return,
    }
    return project(portfolios_df, [*_MONTHLY_KEY, *count_exprs], output_exprs)


def _build_report_grid(
    df: DataFrame, columns: Sequence[str], rows: list[tuple]
) -> DataFrame:
    """Build the full set of report keys, so that keys without observations still get a row."""
    return create_literal_table(
        df.sparkSession, rows, ", ".join(f"{name} string" for name in columns)
    )


def summarize_by_period(monthly_df: DataFrame) -> DataFrame:
    """Summarize each group overall and per period, in percent, weighting all months equally."""
    key_cols = ["evaluation_period", "scheme", "group_name"]
    exploded_df = monthly_df.selectExpr(
        "*",
        f"explode(array('{ALL_PERIODS}', {_EVALUATION_PERIOD_SQL})) AS {key_cols[0]}",
    )
    date_count = "size(collect_set(date) OVER (PARTITION BY evaluation_period))"
    summary_df = aggregate(
        with_columns(exploded_df, {"period_dates": date_count}),
        key_cols,
        {
            "months_present": "count(*)",
            "total_observations": "sum(stock_count)",
            "average_stocks_per_month": "avg(stock_count)",
            **{name: f"100 * avg({name})" for name in METRICS},
            "median_monthly_return": "100 * median(future_return)",
            "monthly_return_std": "100 * stddev_samp(future_return)",
            "positive_excess_month_rate": percent(
                "count_if(excess_return > 0)", "count(*)"
            ),
            "occupancy": safe_divide("sum(stock_count)", "max(period_dates)"),
        },
    )
    grid_rows = [
        (period, scheme, group)
        for period in (ALL_PERIODS, VALIDATION_PERIOD, TEST_PERIOD)
        for scheme, names in GROUPING_SCHEMES.items()
        for group in names
    ]
    count_exprs = {
        name: f"coalesce({name}, 0)"
        for name in ("months_present", "total_observations")
    }
    return with_columns(
        _build_report_grid(monthly_df, key_cols, grid_rows).join(
            summary_df, key_cols, "left"
        ),
        count_exprs,
    )


def compute_monthly_spreads(monthly_df: DataFrame) -> DataFrame:
    """Compute the first and last groups' values and their spread per date, scheme and metric.

    Spreads are in percentage points.
    """
    unpivoted_df = with_columns(
        monthly_df, {"evaluation_period": _EVALUATION_PERIOD_SQL}
    ).unpivot(["evaluation_period", *_MONTHLY_KEY], list(METRICS), "metric", "mean")

    def build_group_expr(position: int) -> str:
        names = dict.fromkeys(groups[position] for groups in GROUPING_SCHEMES.values())
        return f"100 * max(IF(group_name IN ({literal_list(names)}), mean, NULL))"

    group_exprs = {
        "first_group": build_group_expr(0),
        "last_group": build_group_expr(-1),
    }
    spread_exprs = {
        "value": zero_within_tolerance("first_group - last_group", _FLOAT_TOLERANCE)
    }
    return with_columns(
        aggregate(unpivoted_df, [*SPREAD_KEY, "date"], group_exprs), spread_exprs
    )


def summarize_spreads(monthly_df: DataFrame) -> DataFrame:
    """Summarize spreads per period, scheme and metric over the months where both groups exist."""
    summary_df = aggregate(
        compute_monthly_spreads(monthly_df),
        SPREAD_KEY,
        {
            "paired_months": "count(value)",
            "mean_spread": zero_within_tolerance("avg(value)", _FLOAT_TOLERANCE),
            "median_spread": zero_within_tolerance("median(value)", _FLOAT_TOLERANCE),
            "positive_month_rate": percent("count_if(value > 0)", "count(value)"),
            "unpaired_spread": zero_within_tolerance(
                "avg(first_group) - avg(last_group)", _FLOAT_TOLERANCE
            ),
        },
    )
    grid_rows = [
        (period, scheme, metric)
        for period in (VALIDATION_PERIOD, TEST_PERIOD)
        for scheme in GROUPING_SCHEMES
        for metric in METRICS
    ]
    report_df = _build_report_grid(monthly_df, SPREAD_KEY, grid_rows).join(
        summary_df, list(SPREAD_KEY), "left"
    )
    return with_columns(report_df, {"paired_months": "coalesce(paired_months, 0)"})


def spread_intervals(monthly_df: DataFrame) -> DataFrame:
    """Compute a bootstrap confidence interval for each mean spread with at least two months."""
    window = f"OVER (PARTITION BY {', '.join(SPREAD_KEY)})"
    stat_exprs = {
        "paired_months": f"count(value) {window}",
        "mean_spread": zero_within_tolerance(f"avg(value) {window}", _FLOAT_TOLERANCE),
    }
    return mean_intervals(
        with_columns(compute_monthly_spreads(monthly_df), stat_exprs),
        [*SPREAD_KEY, *stat_exprs],
    )


def compare_methods(spreads_df: DataFrame) -> DataFrame:
    """Compare test-period class spreads between fixed bands (v1) and relative ranks (v2)."""
    predicate = f"evaluation_period = '{TEST_PERIOD}' AND metric IN ({literal_list(COMPARED_METRICS)})"
    pivot_exprs = {
        f"{method}_{name}": f"max(IF(scheme = '{method}_class', {column}, NULL))"
        for name, column in (("months", "paired_months"), ("difference", "mean_spread"))
        for method in ("v1", "v2")
    }
    diff_exprs = {
        "v2_minus_v1": zero_within_tolerance(
            "v2_difference - v1_difference", _FLOAT_TOLERANCE
        )
    }
    return with_columns(
        aggregate(spreads_df.filter(predicate), ["metric"], pivot_exprs), diff_exprs
    )


def summarize_risk_group_sizes(sample_df: DataFrame) -> DataFrame:
    """Summarize the sizes of each method's two risk groups across dates; empty groups count as 0."""
    groups = [
        (method, column, name)
        for method, (column, names) in _RISK_GROUPS.items()
        for name in names
    ]
    size_structs = ", ".join(
        f"named_struct('method', '{method}', 'risk_group', '{name}',"
        f" 'stocks', count_if({column} = '{name}'))"
        for method, column, name in groups
    )
    sizes_df = aggregate(
        sample_df, ["date"], {"sizes": f"array({size_structs})"}
    ).selectExpr("inline(sizes)")
    return aggregate(
        sizes_df,
        ["method", "risk_group"],
        {
            "mean_stocks": "avg(stocks)",
            "std_stocks": "IF(min(stocks) = max(stocks), 0D, stddev_pop(stocks))",
            "minimum_stocks": "min(stocks)",
            "maximum_stocks": "max(stocks)",
        },
    )


def count_class_changes(sample_df: DataFrame) -> DataFrame:
    """Count the stocks that the two methods classify differently, per date and overall."""
    count_exprs = {
        "stock_count": "count(*)",
        "changed_stocks": "count_if(v1_class <> v2_class)",
    }
    stacked_df = aggregate(sample_df, ["date"], count_exprs).selectExpr(
        *count_exprs,
        "stack(2, date_format(date, 'yyyy-MM'), date, 'All', NULL) AS (rebalance_month, date)",
    )
    totals_df = aggregate(
        stacked_df,
        ["rebalance_month", "date"],
        {name: f"sum({name})" for name in count_exprs},
    )
    return with_columns(
        totals_df, {"changed_rate": percent("changed_stocks", "stock_count")}
    )
