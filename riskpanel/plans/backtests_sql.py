"""DuckDB reference queries that compute the backtest jobs' results from the input tables."""

from riskpanel.functions.classes import CLASS_NAMES
from riskpanel.operators.backtest import METRICS, OUTCOME_COLUMNS
from riskpanel.plans.evaluation_sql import OUTCOMES_SQL
from riskpanel.plans.features_sql import TARGET_PANEL_SQL
from riskpanel.plans.ingest_sql import expand_template
from riskpanel.plans.ranking_sql import PRODUCTION_SCORES_SQL, build_classification_sql
from riskpanel.plans.snapshots_sql import build_scoring_sql

_PERIOD_EXPR = "if(year(date) = 2024, '2024 Validation', '2025+ Test')"
_SCHEMES = ["v1_class", "v2_class", "risk_quintile", "opportunity_quintile"]


def _rebalance_dates_sql(candidates: str) -> str:
    return f"""
SELECT min(date) FROM (
    SELECT date FROM {candidates} GROUP BY date
    QUALIFY 9 * count(*) >= 8 * max(count(*)) OVER (PARTITION BY year(date), month(date))
) GROUP BY year(date), month(date)
"""


def _filter_rebalance_dates_sql(candidates_query: str) -> str:
    return f"""
WITH candidates AS ({candidates_query})
SELECT * FROM candidates WHERE date IN ({_rebalance_dates_sql("candidates")})
"""


_FUNNEL_ROWS_SQL = f"""
SELECT *, {expand_template("@ IS NOT NULL", OUTCOME_COLUMNS, " AND ")} AS has_outcomes,
       model_ready_v1 = 1 AND target_ready_v1_clean_20d = 1 AND has_outcomes AS prediction_ready
FROM ({TARGET_PANEL_SQL}) WHERE date >= '2024-01-01'
"""

ELIGIBILITY_FUNNEL_SQL = f"""
WITH panel AS ({_FUNNEL_ROWS_SQL})
SELECT date, count(*) AS total_stocks, count(*) FILTER (model_ready_v1 = 1) AS model_ready,
       count(*) FILTER (target_ready_v1_clean_20d = 1) AS target_ready,
       count(*) FILTER (has_outcomes) AS outcomes_available,
       count(*) - count(future_nifty50_return_20d) AS missing_benchmark,
       count(*) FILTER (prediction_ready) AS eligible,
       date IN ({_rebalance_dates_sql("panel WHERE prediction_ready")}) AS is_rebalance_date
FROM panel GROUP BY date
"""

_ARCHIVED_SCORES_SQL = f"""
SELECT * FROM ({PRODUCTION_SCORES_SQL}) JOIN ({OUTCOMES_SQL}) USING (yf_ticker, date)
WHERE prediction_ready AND date >= '2024-01-01'
"""


def _sample_sql(classified_query: str) -> str:
    return f"""
SELECT date, yf_ticker, outperform_rank, downside_risk_rank, relative_downside_risk,
       fixed_band_broad_risk, v1_class, v2_class,
       'Q' || ceil(5 * downside_risk_rank / n)::INT AS risk_quintile,
       'Q' || ceil(5 * outperform_rank / n)::INT AS opportunity_quintile,
       future_return_20d, future_min_return_20d, future_excess_return_20d_vs_nifty50
FROM ({classified_query})
"""


def _monthly_performance_sql(sample_query: str) -> str:
    return f"""
SELECT date, scheme, group_name, count(*) AS stock_count, avg(future_return_20d) AS future_return,
       avg(future_excess_return_20d_vs_nifty50) AS excess_return,
       avg(future_min_return_20d) AS worst_path_return,
       avg((future_excess_return_20d_vs_nifty50 > 0)::INT) AS outperform_rate,
       avg((future_min_return_20d <= -0.05::DOUBLE)::INT) AS downside_5pct_rate,
       avg((future_min_return_20d <= -0.1::DOUBLE)::INT) AS downside_10pct_rate,
       median(future_return_20d) AS median_future_return
FROM ({sample_query}) UNPIVOT (group_name FOR scheme IN ({expand_template("@", _SCHEMES)})) GROUP BY ALL
"""


def _summary(monthly_query: str) -> str:
    return f"""
WITH months AS (
    SELECT *, count(DISTINCT date) OVER (PARTITION BY evaluation_period) AS dates
    FROM (SELECT *, unnest(['All', {_PERIOD_EXPR}]) AS evaluation_period FROM ({monthly_query}))
), outline AS (
    SELECT *, unnest(if(scheme LIKE '%class', {list(CLASS_NAMES)}, ['Q1', 'Q2', 'Q3', 'Q4', 'Q5']))
        AS group_name
    FROM (SELECT *, unnest({_SCHEMES}) AS scheme
          FROM (SELECT unnest(['All', '2024 Validation', '2025+ Test']) AS evaluation_period))
)
SELECT evaluation_period, scheme, group_name, count(date) AS months_present,
       coalesce(sum(stock_count), 0)::BIGINT AS total_observations,
       sum(stock_count) / count(date) AS average_stocks_per_month,
       {expand_template("100 * avg(months.@) AS @", METRICS)},
       100 * median(months.future_return) AS median_monthly_return,
       100 * stddev_samp(months.future_return) AS monthly_return_std,
       100 * avg((months.excess_return > 0)::INT) AS positive_excess_month_rate,
       sum(stock_count) / max(dates) AS occupancy
FROM outline LEFT JOIN months USING (evaluation_period, scheme, group_name) GROUP BY ALL
"""


REBALANCE_SAMPLE_SQL = _sample_sql(
    build_classification_sql(_filter_rebalance_dates_sql(_ARCHIVED_SCORES_SQL))
)
MONTHLY_PERFORMANCE_SQL = _monthly_performance_sql(REBALANCE_SAMPLE_SQL)
GROUP_SUMMARY_SQL = _summary(MONTHLY_PERFORMANCE_SQL)

TURNOVER_SQL = f"""
WITH held AS (
    SELECT dense_rank() OVER (ORDER BY date) AS turn, date, scheme, group_name, yf_ticker,
           future_return_20d, 1 / count(*) OVER (PARTITION BY date, scheme, group_name) AS weight
    FROM ({REBALANCE_SAMPLE_SQL}) UNPIVOT (group_name FOR scheme IN ({expand_template("@", _SCHEMES)}))
), trades AS (
    SELECT turn, scheme, group_name, count(weight) AS stock_count,
           count(*) FILTER (earlier IS NULL) AS entered_stocks,
           count(*) FILTER (weight IS NULL) AS exited_stocks,
           sum(abs(coalesce(weight, 0) - coalesce(earlier, 0))) AS traded_weight,
           coalesce(avg(future_return_20d), 0) AS gross_return
    FROM held FULL JOIN (
        SELECT turn + 1 AS turn, scheme, group_name, yf_ticker, weight AS earlier FROM held
    ) USING (turn, scheme, group_name, yf_ticker)
    GROUP BY ALL
)
SELECT date, trades.* EXCLUDE turn, gross_return - 0.001 * traded_weight AS net_return
FROM trades JOIN (SELECT DISTINCT turn, date FROM held) USING (turn)
"""

PAIRED_SPREADS_SQL = f"""
WITH cells AS (
    SELECT {_PERIOD_EXPR} AS evaluation_period, scheme, metric, date, group_name, cell
    FROM ({MONTHLY_PERFORMANCE_SQL}) UNPIVOT (cell FOR metric IN ({expand_template("@", METRICS)}))
), pairs AS (
    SELECT evaluation_period, scheme, metric, a.cell AS best, b.cell AS worst,
           if(abs(a.cell - b.cell) <= 1e-11, 0, a.cell - b.cell) AS spread
    FROM (SELECT * FROM cells WHERE group_name IN ('Attractive Risk-Reward', 'Q1')) a
    FULL JOIN (SELECT * FROM cells WHERE group_name IN ('Unfavourable Risk-Reward', 'Q5')) b
        USING (evaluation_period, scheme, metric, date)
), outline AS (
    SELECT *, unnest({list(METRICS)}) AS metric
    FROM (SELECT *, unnest({_SCHEMES}) AS scheme
          FROM (SELECT unnest(['2024 Validation', '2025+ Test']) AS evaluation_period))
)
SELECT evaluation_period, scheme, metric, count(spread) AS paired_months,
       100 * avg(spread) AS mean_spread, 100 * median(spread) AS median_spread,
       100 * avg((spread > 0)::INT) AS positive_month_rate,
       100 * (avg(best) - avg(worst)) AS unpaired_spread
FROM outline LEFT JOIN pairs USING (evaluation_period, scheme, metric) GROUP BY ALL
"""

METHOD_COMPARISON_SQL = f"""
WITH spreads AS (SELECT * FROM ({PAIRED_SPREADS_SQL}) WHERE evaluation_period = '2025+ Test')
SELECT metric, a.paired_months AS v1_months, b.paired_months AS v2_months,
       a.mean_spread AS v1_difference, b.mean_spread AS v2_difference,
       b.mean_spread - a.mean_spread AS v2_minus_v1
FROM spreads a JOIN spreads b USING (metric)
WHERE a.scheme = 'v1_class' AND b.scheme = 'v2_class'
  AND metric NOT IN ('excess_return', 'outperform_rate')
"""

GROUP_SIZES_SQL = f"""
WITH memberships AS (
    SELECT date, unnest(['V1 fixed probability bands', 'V2 relative ranks']) AS method,
           unnest(['Fixed-Band Risk', 'Relative Risk']) AS kind,
           unnest([fixed_band_broad_risk, relative_downside_risk]) AS own
    FROM ({REBALANCE_SAMPLE_SQL})
), sizes AS (
    SELECT date, method, risk_group, count(*) FILTER (own = risk_group) AS n
    FROM (SELECT *, unnest(['Lower ' || kind, 'Higher ' || kind]) AS risk_group FROM memberships)
    GROUP BY ALL
)
SELECT method, risk_group, avg(n) AS mean_stocks, stddev_pop(n) AS std_stocks,
       min(n) AS minimum_stocks, max(n) AS maximum_stocks
FROM sizes GROUP BY ALL
"""

CLASS_CHANGES_SQL = f"""
SELECT coalesce(strftime(date, '%Y-%m'), 'All') AS rebalance_month, date, count(*) AS stock_count,
       count(*) FILTER (v1_class <> v2_class) AS changed_stocks,
       100 * changed_stocks / stock_count AS changed_rate
FROM ({REBALANCE_SAMPLE_SQL}) GROUP BY ROLLUP (date) HAVING count(*) > 0
"""

_REPLAYED_SCORES_SQL = build_scoring_sql(
    _filter_rebalance_dates_sql(
        f"SELECT * FROM ({_FUNNEL_ROWS_SQL}) WHERE prediction_ready"
    )
)

REPLAYED_RANKING_SQL = f"""
SELECT date, yf_ticker, outperform_probability, downside_probability, outperform_rank,
       downside_risk_rank, opportunity_tier, downside_risk_band, downside_risk_quintile,
       relative_downside_risk, v2_class AS opportunity_risk_class,
       v1_class AS v1_opportunity_risk_class, classification_changed AS v1_v2_class_changed,
       {expand_template("@", OUTCOME_COLUMNS)}
FROM ({build_classification_sql(_REPLAYED_SCORES_SQL)})
"""

FIXED_BAND_SUMMARY_SQL = f"""
SELECT * EXCLUDE (scheme, occupancy) RENAME (group_name AS opportunity_risk_class)
FROM ({_summary(_monthly_performance_sql(_sample_sql(build_classification_sql(_REPLAYED_SCORES_SQL, tier_cut="floor"))))})
WHERE scheme = 'v1_class'
"""
