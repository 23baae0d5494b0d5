"""DuckDB batch queries that define the expected final output of each streaming job."""

from riskpanel.plans import features_sql
from riskpanel.plans.ingest_sql import (
    BAR_VALUES,
    STOCK_BARS_SQL,
    deduplicate_deliveries_sql,
    expand_template,
)
from riskpanel.plans.quality_sql import LARGE_MOVES_SQL
from riskpanel.plans.ranking_sql import CLASSIFIED_SCORES_SQL

CURRENT_BARS_SQL = f"""
SELECT yf_ticker, date, bar_id, {BAR_VALUES} FROM ({deduplicate_deliveries_sql("stock_bars")})
"""

_PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")

DAILY_DELIVERIES_SQL = f"""
SELECT fetch_date, count(*) AS deliveries, count(DISTINCT yf_ticker) AS tickers,
       count(*) - count(date) AS undated, count(*) FILTER (date < fetch_date) AS late,
       max(fetch_date - date)::INT AS max_delay_days,
       count(*) FILTER (isfinite(close) IS NOT TRUE) AS missing_close,
       count(*) FILTER ({expand_template("(isfinite(@) AND @ <= 0)", _PRICE_COLUMNS, " OR ")}) AS bad_price
FROM (SELECT DISTINCT *, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date FROM stock_bars)
GROUP BY fetch_date
"""

ACTIVE_ALERTS_SQL = f"""
SELECT yf_ticker, date, close, prev_close, raw_return_1d FROM ({LARGE_MOVES_SQL})
"""

_FEATURE_FAMILY_QUERIES = (
    features_sql.TRAILING_RETURNS_SQL,
    features_sql.VOLATILITY_DRAWDOWNS_SQL,
    features_sql.TREND_SQL,
    features_sql.RSI_SQL,
    features_sql.FORWARD_PATHS_SQL,
)
_JOINED_FEATURES = f"({STOCK_BARS_SQL}) {expand_template('JOIN (@) USING (yf_ticker, date)', _FEATURE_FAMILY_QUERIES, ' ')}"

LATEST_INDICATORS_SQL = f"""
SELECT yf_ticker, date, adj_close, history_days_available, return_20d, annualized_volatility_20d,
       drawdown_from_252d_high, adj_close_to_ma_200, rsi_14
FROM {_JOINED_FEATURES} QUALIFY date = max(date) OVER (PARTITION BY yf_ticker)
"""

RISK_BOARD_SQL = f"""
SELECT yf_ticker, date, outperform_probability, downside_probability, prediction_ready,
       outperform_rank, downside_risk_rank, opportunity_tier, downside_risk_quintile,
       relative_downside_risk, downside_risk_band, v2_class
FROM ({CLASSIFIED_SCORES_SQL}) QUALIFY date = max(date) OVER ()
"""

REFRESHED_PANEL_SQL = f"""
SELECT yf_ticker, date, history_days_available, return_20d, annualized_volatility_60d,
       drawdown_from_252d_high, rsi_14, future_return_20d, future_min_return_20d, is_new
FROM {_JOINED_FEATURES} JOIN (
    SELECT yf_ticker, date,
           min(fetched_at) > max(max(fetched_at)) OVER () - INTERVAL 720 HOUR AS is_new
    FROM stock_bars GROUP BY yf_ticker, date
) USING (yf_ticker, date)
"""
