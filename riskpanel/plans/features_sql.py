"""DuckDB reference queries for the feature and target jobs, defined over the input tables.

The queries use plain sliding window frames and a recursive CTE for smoothing, so they are
independent of the optimisations in the Spark implementation.
"""

from riskpanel.operators import readiness
from riskpanel.plans.ingest_sql import (
    INDEX_BARS_SQL,
    STOCK_BARS_SQL,
    UNIVERSE_SQL,
    expand_template,
)
from riskpanel.plans.quality_sql import QUALITY_REPORT_SQL

_TICKER_WINDOW = "WINDOW w AS (PARTITION BY yf_ticker ORDER BY date)"
_USING_BAR_KEY = "USING (yf_ticker, date)"


def _trailing_agg_expr(agg_func: str, expr: str, window_size: int | str) -> str:
    frame = f"OVER (w ROWS {window_size} - 1 PRECEDING)"
    return f"CASE WHEN count({expr}) {frame} = {window_size} THEN {agg_func}({expr}) {frame} END"


def _forward_agg_expr(agg_func: str) -> str:
    frame = "OVER (w ROWS BETWEEN 1 FOLLOWING AND @ FOLLOWING)"
    return (
        f"CASE WHEN count(adj_close) {frame} = @ THEN {agg_func}(adj_close) {frame} END"
    )


def _return_expr(price_col: str, periods: int | str) -> str:
    return f"{price_col} / nullif(lag({price_col}, {periods}) OVER w, 0) - 1"


_VOLATILITY_EXPRS = f"""{expand_template(_trailing_agg_expr("stddev_samp", "r", "@") + " AS daily_volatility_@d", (20, 60))},
    {expand_template("daily_volatility_@d * sqrt(252) AS annualized_volatility_@d", (20, 60))}"""

TRAILING_RETURNS_SQL = f"""
SELECT yf_ticker, date, row_number() OVER w::INT AS history_days_available,
       lag(close) OVER w AS prev_close, lag(adj_close) OVER w AS prev_adj_close,
       {expand_template(_return_expr("adj_close", "@") + " AS return_@d", (1, 5, 20, 60, 120))},
       ln(CASE WHEN adj_close * prev_adj_close > 0 THEN adj_close / prev_adj_close END)
           AS log_return_1d,
       {_return_expr("close", 1)} AS raw_return_1d
FROM ({STOCK_BARS_SQL}) {_TICKER_WINDOW}
"""

VOLATILITY_DRAWDOWNS_SQL = f"""
SELECT yf_ticker, date, {_VOLATILITY_EXPRS},
       {expand_template(_trailing_agg_expr("max", "adj_close", "@") + " AS rolling_high_@d", (60, 252))},
       {expand_template("adj_close / nullif(rolling_high_@d, 0) - 1 AS drawdown_from_@d_high", (60, 252))}
FROM (SELECT *, {_return_expr("adj_close", 1)} AS r FROM ({STOCK_BARS_SQL}) {_TICKER_WINDOW}) {_TICKER_WINDOW}
"""

_MOVING_AVERAGE_TEMPLATE = f"""{_trailing_agg_expr("avg", "adj_close", "@")} AS ma_@,
    adj_close / nullif(ma_@, 0) - 1 AS adj_close_to_ma_@"""

TREND_SQL = f"""
SELECT yf_ticker, date, {expand_template(_MOVING_AVERAGE_TEMPLATE, (20, 50, 100, 200))},
       {expand_template("if(adj_close > ma_@, 1, 0) AS above_ma_@", (20, 50, 200))},
       if(ma_20 > ma_50, 1, 0) AS ma_20_above_ma_50, if(ma_50 > ma_200, 1, 0) AS ma_50_above_ma_200
FROM ({STOCK_BARS_SQL}) {_TICKER_WINDOW}
"""

_SMOOTHING_TEMPLATE = """CASE WHEN c.delta IS NULL THEN s.@ WHEN s.@ IS NULL THEN c.@
    ELSE (pow(13 / 14, idle + 1) * s.@ + c.@ / 14) / (pow(13 / 14, idle + 1) + 1 / 14) END"""

RSI_SQL = f"""
WITH RECURSIVE changes AS MATERIALIZED (
    SELECT yf_ticker, date, row_number() OVER w AS n, adj_close - lag(adj_close) OVER w AS delta,
           greatest(delta, 0) AS gain, greatest(-delta, 0) AS loss
    FROM ({STOCK_BARS_SQL}) {_TICKER_WINDOW}
), smoothed AS (
    SELECT yf_ticker, date, n, NULL::DOUBLE AS gain, NULL::DOUBLE AS loss, 0 AS seen, 0 AS idle
    FROM changes WHERE n = 1
    UNION ALL
    SELECT c.yf_ticker, c.date, c.n, {expand_template(_SMOOTHING_TEMPLATE, ("gain", "loss"))},
           seen + if(c.delta IS NULL, 0, 1), if(c.delta IS NULL, idle + 1, 0)
    FROM smoothed s JOIN changes c ON c.yf_ticker = s.yf_ticker AND c.n = s.n + 1
)
SELECT yf_ticker, date, {expand_template("CASE WHEN seen >= 14 THEN @ END AS avg_@", ("gain", "loss"))},
       100 - 100 / (1 + avg_gain / nullif(avg_loss, 0)) AS rsi_14
FROM smoothed
"""

RANGES_SQL = f"""
SELECT yf_ticker, date, true_range, {_trailing_agg_expr("avg", "true_range", 14)} AS atr_14,
       atr_14 / nullif(close, 0) AS atr_14_pct,
       (high - low) / nullif(close, 0) AS intraday_range_pct,
       open / nullif(prev, 0) - 1 AS open_gap_pct,
       (close - low) / nullif(high - low, 0) AS close_position_in_day_range,
       if(abs(close / nullif(prev, 0) - 1) > 0.2::DOUBLE, 1, 0) AS large_raw_move_flag
FROM (
    SELECT *, lag(close) OVER w AS prev,
           greatest(high - low, abs(high - prev), abs(low - prev)) AS true_range
    FROM ({STOCK_BARS_SQL}) {_TICKER_WINDOW}
) {_TICKER_WINDOW}
"""

VOLUME_TURNOVER_SQL = f"""
SELECT yf_ticker, date, {expand_template(_trailing_agg_expr("avg", "volume", "@") + " AS volume_ma_@", (20, 60))},
       {expand_template("volume / nullif(volume_ma_@, 0) AS volume_ratio_@d", (20, 60))},
       close * volume AS turnover, {_trailing_agg_expr("avg", "close * volume", 20)} AS turnover_ma_20,
       turnover / nullif(turnover_ma_20, 0) AS turnover_ratio_20d
FROM ({STOCK_BARS_SQL}) {_TICKER_WINDOW}
"""

_CLOSE_TO_MA_TEMPLATE = (
    f"close / nullif({_trailing_agg_expr('avg', 'close', '@')}, 0) - 1 AS close_to_ma_@"
)

INDEX_FEATURES_SQL = f"""
SELECT yf_ticker, date, close, {expand_template(_return_expr("close", "@") + " AS return_@d", (1, 5, 20, 60))},
       {_VOLATILITY_EXPRS}, {expand_template(_CLOSE_TO_MA_TEMPLATE, (20, 50, 200))}
FROM (SELECT *, {_return_expr("close", 1)} AS r FROM ({INDEX_BARS_SQL}) {_TICKER_WINDOW}) {_TICKER_WINDOW}
"""

_INDEX_JOIN_TEMPLATE = """LEFT JOIN (
    SELECT date, COLUMNS(* EXCLUDE (yf_ticker, date)) AS '@_\\0' FROM indices
    WHERE yf_ticker IN (SELECT yf_ticker FROM core_indices WHERE prefix = '@')
) USING (date)"""

MARKET_CONTEXT_SQL = f"""
WITH indices AS ({INDEX_FEATURES_SQL})
SELECT *, {expand_template("if(@_close_to_ma_200 > 0, 1, 0) AS @_uptrend_flag", ("nifty50", "nifty100"))},
       {expand_template("if(indiavix_close > @, 1, 0) AS vix_above_@_flag", (20, 25))},
       {_return_expr("indiavix_close", 20)} AS vix_20d_change
FROM (SELECT yf_ticker, date FROM ({STOCK_BARS_SQL}))
{expand_template(_INDEX_JOIN_TEMPLATE, ("nifty50", "nifty100", "indiavix"), " ")} {_TICKER_WINDOW}
"""

SECTOR_CONTEXT_SQL = f"""
SELECT * FROM (
    SELECT b.yf_ticker, date, industry, sector_proxy_ticker, prefix AS sector_proxy_name
    FROM ({STOCK_BARS_SQL}) b LEFT JOIN ({UNIVERSE_SQL}) u ON u.yf_ticker = b.yf_ticker
    LEFT JOIN sector_map USING (industry)
    LEFT JOIN core_indices c ON c.yf_ticker = sector_proxy_ticker
) LEFT JOIN (
    SELECT yf_ticker AS sector_proxy_ticker, date,
           COLUMNS(* EXCLUDE (yf_ticker, date)) AS 'sector_\\0'
    FROM ({INDEX_FEATURES_SQL})
) USING (sector_proxy_ticker, date)
"""

_BENCHMARKS = ("nifty50", "nifty100", "sector")
_RELATIVE_RETURN_TEMPLATE = """return_20d - @_return_20d AS relative_return_20d_vs_@,
    return_60d - @_return_60d AS relative_return_60d_vs_@"""
_VOLATILITY_RATIO_TEMPLATE = """annualized_volatility_20d / nullif(@_annualized_volatility_20d, 0)
    AS volatility_ratio_vs_@_20d"""
_RELATIVE_FEATURE_EXPRS = f"{expand_template(_RELATIVE_RETURN_TEMPLATE, _BENCHMARKS)}, {expand_template(_VOLATILITY_RATIO_TEMPLATE, _BENCHMARKS)}"
_CONTEXT_JOINS = f"JOIN ({MARKET_CONTEXT_SQL}) {_USING_BAR_KEY} JOIN ({SECTOR_CONTEXT_SQL}) {_USING_BAR_KEY}"

RELATIVE_FEATURES_SQL = f"""
SELECT yf_ticker, date, {_RELATIVE_FEATURE_EXPRS}
FROM ({TRAILING_RETURNS_SQL}) JOIN ({VOLATILITY_DRAWDOWNS_SQL}) {_USING_BAR_KEY} {_CONTEXT_JOINS}
"""


def _all_not_null_flag(columns) -> str:
    return f"if({expand_template('@ IS NOT NULL', columns, ' AND ')}, 1, 0)"


_FAMILY_QUERIES = (
    TRAILING_RETURNS_SQL,
    VOLATILITY_DRAWDOWNS_SQL,
    TREND_SQL,
    RANGES_SQL,
    VOLUME_TURNOVER_SQL,
    f"SELECT yf_ticker, date, rsi_14 FROM ({RSI_SQL})",
)

FEATURE_PANEL_SQL = f"""
SELECT *, {_RELATIVE_FEATURE_EXPRS},
       if(stock_acceptance_status = 'OK', 1, 0) AS is_research_universe,
       if(stock_acceptance_status = 'FLAG_SHORT_HISTORY', 1, 0) AS is_limited_history,
       if(review_status IS NOT NULL, 1, 0) AS large_move_review_flag,
       if(review_status = 'MANUAL_REVIEW', 1, 0) AS manual_review_large_move_flag,
       if(review_status = 'KEEP', 1, 0) AS keep_large_move_flag,
       {_all_not_null_flag(readiness.REQUIRED_STOCK_FEATURES)} AS base_features_ready,
       base_features_ready * {_all_not_null_flag(readiness.REQUIRED_MARKET_FEATURES)}
           AS market_features_ready,
       market_features_ready * {_all_not_null_flag(readiness.REQUIRED_SECTOR_FEATURES)}
           AS sector_features_ready,
       is_research_universe * sector_features_ready * if(history_days_available >= 252, 1, 0)
           AS model_ready_v1,
       model_ready_v1 * (1 - manual_review_large_move_flag) AS model_ready_v1_clean
FROM ({STOCK_BARS_SQL}) {expand_template(f"JOIN (@) {_USING_BAR_KEY}", _FAMILY_QUERIES, " ")} {_CONTEXT_JOINS}
JOIN (SELECT yf_ticker, status AS stock_acceptance_status, row_count AS stock_history_rows,
             start_date AS stock_history_start_date, end_date AS stock_history_end_date
      FROM ({QUALITY_REPORT_SQL}) WHERE asset_type = 'stock') USING (yf_ticker)
LEFT JOIN (SELECT yf_ticker, symbol, company_name FROM ({UNIVERSE_SQL})) USING (yf_ticker)
LEFT JOIN (SELECT * EXCLUDE review_id FROM move_reviews
           QUALIFY row_number() OVER (PARTITION BY yf_ticker, date ORDER BY review_id) = 1)
    {_USING_BAR_KEY}
"""

READINESS_SQL = f"""
SELECT yf_ticker, date, stock_acceptance_status, is_research_universe, is_limited_history,
       large_move_reason, review_status, large_move_review_flag, manual_review_large_move_flag,
       keep_large_move_flag, base_features_ready, market_features_ready, sector_features_ready,
       model_ready_v1, model_ready_v1_clean
FROM ({FEATURE_PANEL_SQL})
"""

_FORWARD_PATH_TEMPLATE = f"""lead(adj_close, @) OVER w AS future_adj_close_@d,
    future_adj_close_@d / nullif(adj_close, 0) - 1 AS future_return_@d,
    {_forward_agg_expr("min")} AS future_min_adj_close_@d, {_forward_agg_expr("max")} AS future_max_adj_close_@d,
    future_min_adj_close_@d / nullif(adj_close, 0) - 1 AS future_min_return_@d,
    future_max_adj_close_@d / nullif(adj_close, 0) - 1 AS future_max_return_@d,
    if(future_return_@d IS NULL, 0, 1) AS target_available_@d,
    if(future_min_adj_close_@d IS NULL, 0, 1) AS path_target_available_@d"""

FORWARD_PATHS_SQL = f"""
SELECT yf_ticker, date, {expand_template(_FORWARD_PATH_TEMPLATE, (5, 20, 60))} FROM ({STOCK_BARS_SQL}) {_TICKER_WINDOW}
"""

EVENT_LABELS_SQL = f"""
WITH paths AS ({FORWARD_PATHS_SQL}), known AS (
    SELECT yf_ticker, date, future_return_20d AS r, future_min_return_20d AS lo,
           future_max_return_20d AS hi, lo <= -0.05::DOUBLE AS fell, hi >= 0.05::DOUBLE AS rose
    FROM paths WHERE r + lo + hi IS NOT NULL
)
SELECT * FROM (SELECT yf_ticker, date FROM paths) LEFT JOIN (
    SELECT yf_ticker, date, (r > 0)::INT AS target_positive_return_20d,
           fell::INT AS target_downside_5pct_20d,
           (lo <= -0.1::DOUBLE)::INT AS target_big_downside_10pct_20d,
           rose::INT AS target_upside_5pct_20d,
           (r >= 0.03::DOUBLE)::INT - (r <= -0.03::DOUBLE)::INT AS target_return_bucket_20d,
           if(fell, if(rose, 2, 3), if(rose, 1, 0)) AS target_scenario_id_20d,
           ['quiet_or_rangebound', 'upside_low_drawdown', 'volatile_two_sided',
            'downside_risk_limited_upside'][target_scenario_id_20d + 1] AS target_scenario_20d,
           CASE WHEN lo < 0 THEN greatest(hi, 0) / abs(lo) END AS future_upside_downside_ratio_20d
    FROM known
) {_USING_BAR_KEY}
"""

_EXCESS_RETURN_TEMPLATE = """lead(#_close, @) OVER w AS future_#_close_@d,
    future_#_close_@d / nullif(#_close, 0) - 1 AS future_#_return_@d,
    future_return_@d - future_#_return_@d AS future_excess_return_@d_vs_#"""

EXCESS_RETURNS_SQL = f"""
SELECT yf_ticker, date, {expand_template(_EXCESS_RETURN_TEMPLATE.replace("#", "nifty50"), (5, 20, 60))},
       {expand_template(_EXCESS_RETURN_TEMPLATE.replace("#", "sector"), (5, 20, 60))}
FROM ({FORWARD_PATHS_SQL}) {_CONTEXT_JOINS} {_TICKER_WINDOW}
"""

_TARGET_READY_TEMPLATE = """model_ready_v1 * target_available_@d * path_target_available_@d AS target_ready_v1_@d,
    model_ready_v1_clean * target_ready_v1_@d AS target_ready_v1_clean_@d"""
_OUTPERFORM_TEMPLATE = """CASE WHEN target_ready_v1_20d = 1 THEN if(future_excess_return_20d_vs_@ > 0, 1, 0) END
    AS target_outperform_@_20d"""

TARGET_PANEL_SQL = f"""
SELECT *, {expand_template(_TARGET_READY_TEMPLATE, (5, 20, 60))}, {expand_template(_OUTPERFORM_TEMPLATE, ("nifty50", "sector"))}
FROM ({FEATURE_PANEL_SQL})
{expand_template(f"JOIN (@) {_USING_BAR_KEY}", (FORWARD_PATHS_SQL, EVENT_LABELS_SQL, EXCESS_RETURNS_SQL), " ")}
"""
