"""DuckDB reference queries for the daily ranking jobs, defined over the input tables."""

from riskpanel.plans.ingest_sql import expand_template

# DuckDB relies on Parquet statistics, which exclude NaN, so a range check alone would accept NaN.
IS_PROBABILITY = "(isfinite(@) AND @ BETWEEN 0 AND 1)"

CURRENT_SCORES_SQL = """
SELECT * FROM model_scores WHERE target IN ('outperform', 'downside')
QUALIFY row_number() OVER (PARTITION BY date, yf_ticker, target ORDER BY score_id DESC) = 1
"""

_HAS_VALID_PROBABILITY = expand_template(IS_PROBABILITY, ["random_forest"])
_PROBABILITY_TEMPLATE = f"max(random_forest) FILTER (target = '@' AND {_HAS_VALID_PROBABILITY}) AS @_probability"

PRODUCTION_SCORES_SQL = f"""
SELECT date, yf_ticker, {expand_template(_PROBABILITY_TEMPLATE, ("outperform", "downside"))},
       outperform_probability + downside_probability IS NOT NULL AS prediction_ready
FROM ({CURRENT_SCORES_SQL}) GROUP BY date, yf_ticker
"""

_CLASS_CASE_TEMPLATE = """CASE opportunity_tier
    WHEN 'High Opportunity' THEN if(@, 'Attractive Risk-Reward', 'High Opportunity / High Risk')
    WHEN 'Moderate Opportunity' THEN if(@, 'Balanced Opportunity', 'Caution')
    WHEN 'Low Opportunity' THEN if(@, 'Low Opportunity / Lower Risk', 'Unfavourable Risk-Reward')
    ELSE 'Limited Confidence - Review' END"""


def build_classification_sql(
    scores_sql: str, within: str = "date", tier_cut: str = "ceil"
) -> str:
    """Return a query that adds ranks, groups and classes to probabilities and readiness flags."""
    rank_template = f"""CASE WHEN prediction_ready THEN row_number() OVER (
        PARTITION BY {within}, prediction_ready ORDER BY @_probability DESC, yf_ticker) END::INT"""
    return f"""
SELECT *,
       CASE WHEN NOT prediction_ready THEN 'Limited Confidence'
            WHEN outperform_rank <= {tier_cut}(0.2 * n) THEN 'High Opportunity'
            WHEN outperform_rank <= {tier_cut}(0.5 * n) THEN 'Moderate Opportunity'
            ELSE 'Low Opportunity' END AS opportunity_tier,
       CASE WHEN NOT prediction_ready THEN 'Limited Confidence'
            WHEN downside_risk_rank <= ceil(0.2 * n) THEN 'Q1 — Highest Risk'
            WHEN downside_risk_rank <= ceil(0.4 * n) THEN 'Q2 — High Risk'
            WHEN downside_risk_rank <= ceil(0.6 * n) THEN 'Q3 — Medium Risk'
            WHEN downside_risk_rank <= ceil(0.8 * n) THEN 'Q4 — Lower Risk'
            ELSE 'Q5 — Lowest Risk' END AS downside_risk_quintile,
       CASE WHEN NOT prediction_ready THEN 'Limited Confidence'
            WHEN downside_risk_rank <= ceil(0.5 * n) THEN 'Higher Relative Risk'
            ELSE 'Lower Relative Risk' END AS relative_downside_risk,
       CASE WHEN downside_probability IS NULL THEN 'Unavailable'
            WHEN downside_probability < 0.40::DOUBLE THEN 'Low Risk'
            WHEN downside_probability < 0.47::DOUBLE THEN 'Watch Risk'
            WHEN downside_probability < 0.51::DOUBLE THEN 'High Risk'
            ELSE 'Very High Risk' END AS downside_risk_band,
       CASE WHEN NOT prediction_ready THEN 'Limited Confidence'
            WHEN downside_probability < 0.47::DOUBLE THEN 'Lower Fixed-Band Risk'
            ELSE 'Higher Fixed-Band Risk' END AS fixed_band_broad_risk,
       {expand_template(_CLASS_CASE_TEMPLATE, ["fixed_band_broad_risk LIKE 'Lower%'"])} AS v1_class,
       {expand_template(_CLASS_CASE_TEMPLATE, ["relative_downside_risk LIKE 'Lower%'"])} AS v2_class,
       v1_class <> v2_class AS classification_changed,
       if(classification_changed, 'Disagree', 'Agree') AS risk_method_agreement
FROM (
    SELECT *, count(*) OVER (PARTITION BY {within}, prediction_ready) AS n,
           {expand_template(rank_template, ["outperform"])} AS outperform_rank,
           {expand_template(rank_template, ["downside"])} AS downside_risk_rank
    FROM ({scores_sql})
)
"""


CLASSIFIED_SCORES_SQL = build_classification_sql(PRODUCTION_SCORES_SQL)

DAILY_RANKS_SQL = f"""
SELECT date, yf_ticker, outperform_probability, downside_probability, prediction_ready,
       outperform_rank, downside_risk_rank, opportunity_tier, downside_risk_quintile,
       relative_downside_risk
FROM ({CLASSIFIED_SCORES_SQL})
"""

CLASSIFICATION_AUDIT_SQL = f"""
SELECT date, yf_ticker, opportunity_tier, downside_risk_band, fixed_band_broad_risk,
       relative_downside_risk, v1_class, v2_class, risk_method_agreement, classification_changed
FROM ({CLASSIFIED_SCORES_SQL})
"""

CLASS_TRANSITIONS_SQL = f"""
SELECT coalesce(a, 'All') AS v1_class, coalesce(b, 'All') AS v2_class, count(*) AS observations
FROM (SELECT v1_class AS a, v2_class AS b FROM ({CLASSIFIED_SCORES_SQL}) WHERE prediction_ready)
GROUP BY CUBE (a, b) HAVING count(*) > 0
"""

LABEL_COUNTS_SQL = f"""
SELECT date, dimension, label, count(*) AS stock_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY date, dimension) AS pct
FROM ({CLASSIFIED_SCORES_SQL})
UNPIVOT (label FOR dimension IN (opportunity_tier, downside_risk_quintile, relative_downside_risk,
                                 downside_risk_band, v2_class, risk_method_agreement))
GROUP BY date, dimension, label
"""


def _watchlist_sql(
    list_name: str, condition: str, rank_col: str = "outperform_rank"
) -> str:
    return f"""
SELECT date, '{list_name}' AS list_name,
       row_number() OVER (PARTITION BY date ORDER BY {rank_col})::INT AS list_position,
       yf_ticker, outperform_probability, downside_probability, v2_class
FROM ready WHERE {condition}
"""


WATCHLISTS_SQL = f"""
WITH ready AS (SELECT * FROM ({CLASSIFIED_SCORES_SQL}) WHERE prediction_ready)
{_watchlist_sql("top_opportunity", "outperform_rank <= 10")}
UNION ALL {_watchlist_sql("top_risk", "downside_risk_rank <= 10", "downside_risk_rank")}
UNION ALL {_watchlist_sql("attractive", "v2_class = 'Attractive Risk-Reward'")}
UNION ALL {_watchlist_sql("high_opportunity_high_risk", "v2_class = 'High Opportunity / High Risk'")}
UNION ALL {_watchlist_sql("class_changed", "classification_changed")}
"""

ARCHIVE_CHECKS_SQL = f"""
WITH scored AS (
    SELECT date, yf_ticker, count(*) AS targets,
           count(*) FILTER ({_HAS_VALID_PROBABILITY} IS NOT TRUE) AS bad
    FROM ({CURRENT_SCORES_SQL}) GROUP BY ALL
), traded AS (
    SELECT DISTINCT date, yf_ticker, true AS has_bar FROM stock_bars
), delivered AS (
    SELECT date, count(*) AS n FROM model_scores
    WHERE target IN ('outperform', 'downside') GROUP BY ALL
)
SELECT date, count(targets) AS scored_stocks, (n - sum(targets))::BIGINT AS repeated_keys,
       sum(bad)::BIGINT AS bad_probabilities, count(*) FILTER (targets = 1) AS one_target_stocks,
       count(*) - count(has_bar) AS stocks_without_bar,
       count(*) - count(targets) AS unscored_stocks,
       repeated_keys + bad_probabilities + one_target_stocks + stocks_without_bar = 0 AS passed
FROM (SELECT * FROM scored FULL JOIN traded USING (date, yf_ticker)) JOIN delivered USING (date)
GROUP BY date, n
"""
