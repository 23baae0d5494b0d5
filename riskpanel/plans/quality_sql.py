"""DuckDB reference queries for the data quality jobs, defined over the input tables."""

from riskpanel.plans.ingest_sql import (
    ALL_BARS_SQL,
    BAR_VALUES,
    STOCK_BARS_SQL,
    UNIVERSE_SQL,
    expand_template,
)

_PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")
_NON_POSITIVE_PRICE_COUNT = expand_template(
    "count(*) FILTER (isfinite(@) AND @ <= 0)", _PRICE_COLUMNS, " + "
)
_STATUS_CASES = """WHEN zero_or_negative_prices > 0 THEN 'FLAG_BAD_PRICE'
    WHEN missing_close > 0 THEN 'FLAG_MISSING_CLOSE'
    WHEN row_count < 1500 THEN 'FLAG_SHORT_HISTORY' ELSE 'OK'"""
_DAILY_RETURNS_SQL = f"""
SELECT *, close / nullif(lag(close) OVER (PARTITION BY asset_type, yf_ticker ORDER BY date), 0) - 1
    AS r
FROM ({ALL_BARS_SQL})
"""

QUALITY_REPORT_SQL = f"""
SELECT *, CASE WHEN asset_type = 'index' THEN NULL {_STATUS_CASES} END AS status
FROM (
    SELECT asset_type, yf_ticker, count(*) AS row_count, min(date) AS start_date,
           max(date) AS end_date, {expand_template("count(*) - count(@) AS missing_@", (*_PRICE_COLUMNS, "volume"))},
           {_NON_POSITIVE_PRICE_COUNT} AS zero_or_negative_prices,
           count(*) FILTER (volume < 0) AS negative_volume,
           count(*) FILTER (volume = 0) AS zero_volume_days,
           count(*) FILTER (abs(r) > 0.2::DOUBLE) AS large_move_gt_20pct,
           100 * max(r) AS max_1d_gain_pct, 100 * min(r) AS max_1d_loss_pct,
           count(*) FILTER (dividends <> 0) AS dividend_rows,
           count(*) FILTER (stock_splits <> 0) AS split_rows
    FROM ({_DAILY_RETURNS_SQL}) GROUP BY ALL
)
"""

DELIVERY_AUDIT_SQL = f"""
SELECT *, CASE WHEN duplicate_dates > 0 THEN 'FLAG_DUPLICATES' {_STATUS_CASES} END AS status
FROM (
    SELECT yf_ticker, count(*) AS row_count, count(*) - count(date) AS undated_rows,
           count(DISTINCT date) AS sessions, count(date) - count(DISTINCT date) AS duplicate_dates,
           count(*) - count(DISTINCT bar_id) AS replayed_rows,
           count(*) FILTER (isfinite(close) IS NOT TRUE) AS missing_close,
           {_NON_POSITIVE_PRICE_COUNT} AS zero_or_negative_prices
    FROM stock_bars GROUP BY ALL
)
"""

LARGE_MOVES_SQL = f"""
WITH moves AS (
    SELECT *, lag(close) OVER w AS prev_close,
           close / nullif(lag(close) OVER w, 0) - 1 AS raw_return_1d,
           adj_close / nullif(lag(adj_close) OVER w, 0) - 1 AS adj_return_1d
    FROM ({STOCK_BARS_SQL}) WINDOW w AS (PARTITION BY yf_ticker ORDER BY date)
)
SELECT yf_ticker, date, industry, close, prev_close, dividends, stock_splits, raw_return_1d,
       adj_return_1d, raw_return_1d - adj_return_1d AS raw_adj_gap,
       count(*) OVER (PARTITION BY date) AS same_date_large_move_count,
       count(industry) OVER (PARTITION BY date, industry) AS same_date_industry_large_move_count,
       CASE WHEN row_number() OVER s <= 50 THEN row_number() OVER s END::INT AS size_rank
FROM moves LEFT JOIN ({UNIVERSE_SQL}) USING (yf_ticker)
WHERE abs(raw_return_1d) > 0.2::DOUBLE
WINDOW s AS (ORDER BY abs(raw_return_1d) DESC, yf_ticker, date)
"""


def _review_list_sql(
    list_name: str, condition: str, order_by: str, limit: str = "1e18"
) -> str:
    return f"""
SELECT '{list_name}' AS list_name, yf_ticker,
       row_number() OVER (ORDER BY {order_by}, yf_ticker)::INT AS list_position,
       row_count, end_date, missing_close, zero_or_negative_prices, large_move_gt_20pct
FROM stocks WHERE {condition} QUALIFY list_position <= {limit}
"""


_IS_SUSPECT = (
    "missing_close > 0 OR zero_or_negative_prices > 0 OR large_move_gt_20pct > 0"
)

REVIEW_LISTS_SQL = f"""
WITH stocks AS (SELECT * FROM ({QUALITY_REPORT_SQL}) WHERE asset_type = 'stock')
{_review_list_sql("suspect", _IS_SUSPECT, "large_move_gt_20pct DESC, zero_or_negative_prices DESC")}
UNION ALL {_review_list_sql("stale", "end_date < (SELECT max(end_date) FROM stocks)", "end_date")}
UNION ALL {_review_list_sql("shortest", "true", "row_count", "20")}
UNION ALL {_review_list_sql("longest", "true", "row_count DESC", "20")}
"""

RETURN_HISTOGRAM_SQL = f"""
WITH clipped AS (
    SELECT greatest(-0.1::DOUBLE, least(0.1::DOUBLE, r)) AS c FROM ({_DAILY_RETURNS_SQL})
    WHERE asset_type = 'stock' AND r IS NOT NULL
), spanned AS (
    SELECT c, min(c) OVER () AS lo, max(c) OVER () AS hi FROM clipped
), bins AS (
    SELECT unnest(range(1, 101))::INT AS bin_no, lo, hi FROM (SELECT DISTINCT lo, hi FROM spanned)
), counts AS (
    SELECT if(hi = lo, 1, least(100, floor((c - lo) / (hi - lo) * 100) + 1))::INT AS bin_no,
           count(*) AS n
    FROM spanned GROUP BY 1
)
SELECT bin_no, lo + (bin_no - 0.5) * (hi - lo) / 100 AS bin_center, coalesce(n, 0) AS return_count
FROM bins LEFT JOIN counts USING (bin_no)
"""

RETURN_STATISTICS_SQL = f"""
SELECT *, CASE WHEN daily_volatility_pct IS NOT NULL AND row_number() OVER w <= 30
               THEN row_number() OVER w END::INT AS volatility_rank
FROM (
    SELECT asset_type, yf_ticker, count(r) AS return_count, avg(r) AS mean_return,
           min(r) AS min_return, max(r) AS max_return, 100 * stddev_samp(r) AS daily_volatility_pct
    FROM ({_DAILY_RETURNS_SQL}) GROUP BY ALL
)
WINDOW w AS (PARTITION BY asset_type ORDER BY daily_volatility_pct DESC NULLS LAST, yf_ticker)
"""

MEDIAN_VOLUME_SQL = f"""
SELECT *, row_number() OVER (ORDER BY median_daily_volume DESC NULLS LAST, yf_ticker)::INT
    AS liquidity_rank
FROM (SELECT yf_ticker, count(volume) AS volume_days, median(volume::DOUBLE) AS median_daily_volume
      FROM ({STOCK_BARS_SQL}) GROUP BY ALL)
"""

_NUMERIC_PROFILE_TEMPLATE = """
SELECT '@' AS column_name, count(v) AS value_count,
       count(*) FILTER (x IS NULL OR isnan(x)) AS missing_count,
       count(*) FILTER (isinf(x)) AS infinite_count, count(DISTINCT v + 0) AS distinct_count,
       avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max_value, NULL::VARCHAR AS top_value, NULL::BIGINT AS top_count
FROM (SELECT @::DOUBLE AS x, CASE WHEN isfinite(x) THEN x END AS v FROM stock_bars)
"""

BAR_PROFILE_SQL = f"""
{expand_template(_NUMERIC_PROFILE_TEMPLATE, BAR_VALUES.split(", "), "UNION ALL")}
UNION ALL BY NAME
SELECT 'yf_ticker' AS column_name, coalesce(sum(n), 0)::BIGINT AS value_count, 0 AS missing_count,
       0 AS infinite_count, count(*) AS distinct_count,
       first(yf_ticker ORDER BY n DESC, yf_ticker) AS top_value, max(n) AS top_count
FROM (SELECT yf_ticker, count(*) AS n FROM stock_bars GROUP BY 1)
"""

MEMBERSHIPS_SQL = f"""
WITH stocks AS (SELECT * FROM ({UNIVERSE_SQL}) WHERE industry IS NOT NULL)
SELECT 'industry' AS group_kind, industry AS group_name, symbol, industry FROM stocks
UNION ALL
SELECT 'sector_proxy', sector_proxy_ticker, symbol, industry
FROM stocks JOIN sector_map USING (industry)
"""

GROUP_MEMBERS_SQL = f"""
SELECT group_kind, group_name, count(*) AS stock_count,
       string_agg(symbol, ', ' ORDER BY symbol) AS symbols,
       string_agg(DISTINCT industry, ', ' ORDER BY industry) AS industries
FROM ({MEMBERSHIPS_SQL})
GROUP BY ALL
"""

MAPPING_GAPS_SQL = f"""
WITH universe AS ({UNIVERSE_SQL}), indices AS (SELECT * FROM index_bars WHERE date IS NOT NULL)
SELECT 'unmapped_index' AS gap_kind, yf_ticker AS gap_key
FROM indices ANTI JOIN core_indices USING (yf_ticker)
UNION SELECT 'index_without_bars', yf_ticker FROM core_indices ANTI JOIN indices USING (yf_ticker)
UNION SELECT 'unlisted_stock', yf_ticker FROM stock_bars ANTI JOIN universe USING (yf_ticker)
      WHERE date IS NOT NULL
UNION SELECT 'stock_without_industry', yf_ticker FROM universe WHERE industry IS NULL
UNION SELECT 'industry_without_proxy', industry FROM universe ANTI JOIN sector_map USING (industry)
      WHERE industry IS NOT NULL
"""
