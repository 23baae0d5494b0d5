"""DuckDB reference queries that define the expected output of the scoring and snapshot jobs."""

from riskpanel.operators.screening import MODEL_FEATURES
from riskpanel.plans.features_sql import FEATURE_PANEL_SQL
from riskpanel.plans.ingest_sql import expand_template
from riskpanel.plans.ranking_sql import build_classification_sql


def build_scoring_sql(panel_sql: str) -> str:
    """Build a query that scores panel rows with both forests by recursively traversing each tree."""
    return f"""
WITH RECURSIVE panel_rows AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no, [{expand_template("@::DOUBLE", MODEL_FEATURES)}] AS inputs
    FROM ({panel_sql})
), cells AS MATERIALIZED (
    SELECT row_no, unnest(inputs) AS cell, generate_subscripts(inputs, 1) AS slot FROM panel_rows
), nodes AS MATERIALIZED (
    SELECT model_name = 'downside_forest' AS downside, tree_no, node_no, node.*,
           list_position({list(MODEL_FEATURES)}, features[node.feature + 1]) AS slot,
           fill_values[node.feature + 1] AS stand_in
    FROM (SELECT * EXCLUDE tree, unnest(tree) AS node, generate_subscripts(tree, 1) - 1 AS node_no
          FROM (SELECT model_name, features, fill_values, unnest(trees) AS tree,
                       generate_subscripts(trees, 1) AS tree_no
                FROM stored_models WHERE model_name IN ('outperform_forest', 'downside_forest')))
), walk AS (
    SELECT row_no, root.downside, root.tree_no, 0 AS node_no, NULL::DOUBLE AS leaf
    FROM (SELECT row_no, unnest((SELECT list(nodes) FROM nodes WHERE node_no = 0)) AS root
          FROM panel_rows)
    UNION ALL
    SELECT row_no, downside, tree_no,
           if(coalesce(cell, stand_in) <= threshold, left_node, right_node),
           CASE WHEN feature IS NULL THEN probability END
    FROM walk JOIN nodes USING (downside, tree_no, node_no) LEFT JOIN cells USING (row_no, slot)
)
SELECT *, (79 - list_count(inputs))::INT AS missing_model_feature_count
FROM panel_rows JOIN (
    SELECT row_no, fsum(leaf) FILTER (NOT downside) / count(leaf) FILTER (NOT downside)
               AS outperform_probability,
           fsum(leaf) FILTER (downside) / count(leaf) FILTER (downside) AS downside_probability
    FROM walk GROUP BY row_no
) USING (row_no)
"""


FOREST_SCORES_SQL = f"""
SELECT yf_ticker, date, outperform_probability, downside_probability, missing_model_feature_count
FROM ({build_scoring_sql(FEATURE_PANEL_SQL)})
"""

_LATEST_DATE_ROWS_SQL = f"""
SELECT *, model_ready_v1 = 1 AS prediction_ready FROM ({FEATURE_PANEL_SQL})
QUALIFY date = max(date) OVER ()
"""

RISK_SNAPSHOT_SQL = f"""
SELECT date, symbol, yf_ticker, company_name, close, outperform_probability,
       outperform_rank AS outperform_rank_ready_universe, opportunity_tier, downside_probability,
       downside_risk_rank AS downside_risk_rank_ready_universe, downside_risk_band,
       downside_risk_quintile, relative_downside_risk, v2_class AS opportunity_risk_class,
       prediction_ready,
       if(missing_model_feature_count > 0,
          if(is_limited_history = 1, 'Limited History + Missing Features', 'Missing Features'),
          if(is_limited_history = 1, 'Limited History', 'Normal Confidence')) AS data_confidence,
       missing_model_feature_count, 'v2' AS classification_version,
       'rank_based_relative_downside_risk' AS classification_method
FROM ({build_classification_sql(build_scoring_sql(_LATEST_DATE_ROWS_SQL))})
"""

_LATEST_PER_TICKER_SQL = f"""
SELECT * FROM ({FEATURE_PANEL_SQL}) QUALIFY date = max(date) OVER (PARTITION BY yf_ticker)
"""
_SCORES_WITH_READINESS_SQL = f"""
SELECT *, model_ready_v1 = 1 AND missing_model_feature_count = 0 AS prediction_ready
FROM ({build_scoring_sql(_LATEST_PER_TICKER_SQL)})
"""

FIXED_BAND_SNAPSHOT_SQL = f"""
SELECT yf_ticker, date, symbol, company_name, industry, outperform_probability,
       outperform_rank AS outperform_rank_ready_universe, downside_probability,
       downside_risk_rank AS downside_risk_rank_ready_universe, downside_risk_band,
       opportunity_tier, v1_class AS opportunity_risk_class, prediction_ready,
       CASE WHEN prediction_ready THEN 'Normal Confidence'
            WHEN missing_model_feature_count > 0 THEN 'Limited History + Missing Features'
            ELSE 'Limited History' END AS prediction_confidence,
       missing_model_feature_count
FROM ({build_classification_sql(_SCORES_WITH_READINESS_SQL, within="true")})
"""
