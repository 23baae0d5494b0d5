"""DuckDB SQL reference queries for the modelling dataset jobs."""

from riskpanel.operators.screening import MODEL_FEATURES
from riskpanel.plans.features_sql import TARGET_PANEL_SQL
from riskpanel.plans.ingest_sql import expand_template

SPLIT_EXPR = "if(year(date) < 2024, 'train', if(year(date) = 2024, 'valid', 'test'))"

_LABEL_COLUMNS = "target_outperform_nifty50_20d, target_big_downside_10pct_20d"
_SPLIT_ROWS_SQL = f"""
SELECT *, split <> 'test' AND dense_rank() OVER (PARTITION BY split ORDER BY date DESC) <= 20
    AS purged
FROM (SELECT *, {SPLIT_EXPR} AS split FROM ({TARGET_PANEL_SQL}) WHERE target_ready_v1_20d = 1)
"""

PURGED_SPLIT_SQL = (
    f"SELECT yf_ticker, date, split, purged, {_LABEL_COLUMNS} FROM ({_SPLIT_ROWS_SQL})"
)

SPLIT_AUDIT_SQL = f"""
WITH outline AS (
    SELECT *, unnest(['train', 'valid', 'test']) AS split
    FROM (SELECT unnest(['legacy', 'purged']) AS split_method)
), placed AS (
    SELECT *, date IS NOT NULL AND (split_method = 'legacy' OR NOT purged) AS kept
    FROM outline LEFT JOIN ({PURGED_SPLIT_SQL}) USING (split)
)
SELECT split_method, split, count(*) FILTER (kept) AS row_count,
       count(DISTINCT yf_ticker) FILTER (kept) AS stocks,
       count(DISTINCT date) FILTER (kept) AS trading_dates,
       min(date) FILTER (kept) AS start_date, max(date) FILTER (kept) AS end_date,
       count(*) FILTER (kept AND target_outperform_nifty50_20d = 1) AS outperform_positives,
       count(*) FILTER (kept AND target_big_downside_10pct_20d = 1) AS downside_positives,
       {expand_template("@_positives / nullif(row_count, 0) AS @_positive_rate", ("outperform", "downside"))},
       count(date) - row_count AS removed_rows
FROM placed GROUP BY split_method, split
"""

_TRAIN_WINDOW = "FILTER (split = 'train') OVER ()"
_IMPUTE_TEMPLATE = f"coalesce(@, median(@::DOUBLE) {_TRAIN_WINDOW}, 0) AS @"
_STANDARDIZE_TEMPLATE = f"""(@ - coalesce(avg(@) {_TRAIN_WINDOW}, 0))
    / coalesce(nullif(stddev_pop(@) {_TRAIN_WINDOW}, 0), 1) AS @"""

MODEL_MATRIX_SQL = f"""
SELECT yf_ticker, date, split, {_LABEL_COLUMNS}, {expand_template(_STANDARDIZE_TEMPLATE, MODEL_FEATURES)}
FROM (SELECT yf_ticker, date, split, {_LABEL_COLUMNS}, {expand_template(_IMPUTE_TEMPLATE, MODEL_FEATURES)}
      FROM ({_SPLIT_ROWS_SQL}) WHERE NOT purged)
"""

LABEL_DISTRIBUTION_SQL = f"""
SELECT scope, label_name, label_value, count(*) AS row_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY scope, label_name) AS pct
FROM (SELECT *, unnest(['all', split, strftime(date, '%Y')]) AS scope FROM ({_SPLIT_ROWS_SQL}))
UNPIVOT (label_value FOR label_name IN (
    target_positive_return_20d, target_downside_5pct_20d, target_upside_5pct_20d, {_LABEL_COLUMNS},
    target_return_bucket_20d, target_scenario_id_20d, target_outperform_sector_20d))
GROUP BY scope, label_name, label_value
"""

MISSING_FEATURES_SQL = f"""
WITH cells AS (
    SELECT CASE WHEN target_ready_v1_20d = 1 THEN {SPLIT_EXPR} END AS split,
           unnest({list(MODEL_FEATURES)}) AS feature,
           unnest([{expand_template("if(@ IS NULL, 100, 0)", MODEL_FEATURES)}]) AS gap
    FROM ({TARGET_PANEL_SQL})
), features AS (
    SELECT unnest({list(MODEL_FEATURES)}) AS feature, unnest(range(1, 80))::INT AS feature_order
)
SELECT feature, feature_order, count(*) FILTER (gap > 0) AS panel_missing_count,
       avg(gap) AS panel_missing_pct,
       {expand_template("avg(gap) FILTER (split = '@') AS @_missing_pct", ("train", "valid", "test"))},
       greatest(train_missing_pct, valid_missing_pct, test_missing_pct) AS max_missing_pct
FROM features LEFT JOIN cells USING (feature) GROUP BY feature, feature_order
"""

COLUMN_SCREENING_SQL = f"""
SELECT column_name,
       CASE WHEN regexp_matches(column_name, '^(future|target)_') THEN 'leaking'
            WHEN column_name IN ('yf_ticker', 'date', 'symbol', 'company_name', 'industry',
                'sector_proxy_ticker', 'sector_proxy_name', 'stock_acceptance_status',
                'large_move_reason', 'review_status', 'stock_history_start_date',
                'stock_history_end_date') THEN 'non_numeric'
            WHEN column_name IN ('open', 'high', 'low', 'close', 'adj_close', 'volume',
                'prev_close', 'prev_adj_close') THEN 'raw_level'
            WHEN regexp_matches(column_name, '^model_ready_|^path_target_avail|_features_ready$')
                THEN 'control_flag'
            WHEN non_null_count = 0 THEN 'empty' ELSE 'candidate' END AS verdict,
       non_null_count, column_name IN {MODEL_FEATURES} AS is_model_feature
FROM (SELECT count(COLUMNS(*)) FROM ({TARGET_PANEL_SQL}) WHERE target_ready_v1_20d = 1)
UNPIVOT (non_null_count FOR column_name IN (COLUMNS(*)))
"""

_TARGET_LABELS_SQL = f"""
SELECT split, unnest(['outperform', 'downside']) AS target, unnest([{_LABEL_COLUMNS}]) AS label
FROM ({_SPLIT_ROWS_SQL})
"""

MAJORITY_BASELINE_SQL = f"""
SELECT target, split, predicted_class, count(*) AS row_count, avg(label) AS positive_rate,
       avg((label = predicted_class)::INT) AS accuracy,
       if(predicted_class = 1, 2 * sum(label) / (count(*) + sum(label)), 0) AS f1
FROM (SELECT *, if(avg(label) FILTER (split = 'train') OVER (PARTITION BY target) > 0.5, 1, 0)
          AS predicted_class
      FROM ({_TARGET_LABELS_SQL}))
GROUP BY target, split, predicted_class
"""

CLASS_WEIGHTS_SQL = f"""
SELECT target, count(*) AS row_count, count(*) FILTER (label = 1) AS positives,
       count(*) FILTER (label = 0) AS negatives,
       row_count / nullif(2 * positives, 0) AS positive_weight,
       row_count / nullif(2 * negatives, 0) AS negative_weight,
       negatives / nullif(positives, 0) AS negatives_per_positive
FROM ({_TARGET_LABELS_SQL}) WHERE split = 'train' GROUP BY target
"""
