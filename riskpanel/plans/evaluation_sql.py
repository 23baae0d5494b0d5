"""DuckDB SQL reference queries for the exact (non-approximate) evaluation jobs."""

from itertools import combinations

from riskpanel.plans.datasets_sql import SPLIT_EXPR
from riskpanel.plans.features_sql import EXCESS_RETURNS_SQL, FORWARD_PATHS_SQL
from riskpanel.plans.ingest_sql import expand_template
from riskpanel.plans.ranking_sql import CURRENT_SCORES_SQL, IS_PROBABILITY

_MODELS = ("ft_transformer", "mlp", "random_forest", "resnet", "tabnet")
_SCORES_SQL = f"SELECT *, {SPLIT_EXPR} AS split FROM ({CURRENT_SCORES_SQL}) WHERE date >= '2024-01-01'"
_METRIC_ORDER = """roc_auc DESC NULLS LAST, average_precision::DECIMAL(18, 12) DESC NULLS LAST,
    log_loss::DECIMAL(18, 12)"""

OUTCOMES_SQL = f"""
SELECT yf_ticker, date, future_return_20d, future_min_return_20d,
       future_excess_return_20d_vs_nifty50
FROM ({FORWARD_PATHS_SQL}) JOIN ({EXCESS_RETURNS_SQL}) USING (yf_ticker, date)
WHERE future_return_20d + future_min_return_20d + future_excess_return_20d_vs_nifty50 IS NOT NULL
"""

LABELLED_SCORES_SQL = f"""
SELECT target, model, yf_ticker, date, split,
       split = 'valid' AND dense_rank() OVER (PARTITION BY split ORDER BY date DESC) <= 20
           AS purged,
       probability,
       if(target = 'outperform', future_excess_return_20d_vs_nifty50 > 0,
          future_min_return_20d <= -0.1::DOUBLE)::INT AS label,
       future_return_20d, future_min_return_20d, future_excess_return_20d_vs_nifty50
FROM (SELECT * FROM ({_SCORES_SQL}) UNPIVOT (probability FOR model IN ({expand_template("@", _MODELS)})))
JOIN ({OUTCOMES_SQL}) USING (yf_ticker, date)
WHERE {expand_template(IS_PROBABILITY, ["probability"])}
"""


def _metrics_sql(source_sql: str, group_keys: str) -> str:
    """Build a query for classification metrics per group.

    ROC-AUC uses the rank-sum formula; average precision is the mean precision at each positive row.
    """
    return f"""
SELECT {group_keys}, count(*) AS row_count, avg(label) AS positive_rate,
       (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2)
           / nullif(sum(label) * sum(1 - label), 0) AS roc_auc,
       CASE WHEN min(label) = 0 THEN avg(hit_rate) FILTER (label = 1) END AS average_precision,
       avg(-ln(if(label = 1, clipped, 1 - clipped))) AS log_loss,
       avg((label - probability) ** 2) AS brier_score
FROM (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           avg(label) OVER (PARTITION BY {group_keys} ORDER BY probability DESC) AS hit_rate,
           greatest(1e-7, least(1 - 1e-7, probability)) AS clipped
    FROM ({source_sql}) WINDOW rising AS (PARTITION BY {group_keys} ORDER BY probability)
)
GROUP BY {group_keys}
"""


_UNPURGED_SCORES_SQL = f"SELECT * FROM ({LABELLED_SCORES_SQL}) WHERE NOT purged"

LEADERBOARD_SQL = f"""
SELECT *, bool_or(split = 'valid' AND model_rank = 1) OVER (PARTITION BY target, model) AS selected
FROM (SELECT *, row_number() OVER (PARTITION BY target, split ORDER BY {_METRIC_ORDER}, model)::INT
          AS model_rank
      FROM ({_metrics_sql(_UNPURGED_SCORES_SQL, "target, split, model")}))
"""

THRESHOLD_SWEEP_SQL = f"""
WITH alerts AS (
    SELECT *, probability >= threshold_pct / 100 AS alert
    FROM (SELECT *, unnest(range(10, 91))::INT AS threshold_pct FROM ({LABELLED_SCORES_SQL}))
), confusion AS (
    SELECT target, split, model, threshold_pct, count(*) FILTER (alert AND label = 1) AS tp,
           count(*) FILTER (alert AND label = 0) AS fp,
           count(*) FILTER (NOT alert AND label = 1) AS fn,
           count(*) FILTER (NOT alert AND label = 0) AS tn
    FROM alerts GROUP BY ALL
)
SELECT *, (tp + fp) / (tp + fp + fn + tn) AS alert_rate,
       (tp + tn) / (tp + fp + fn + tn) AS accuracy,
       coalesce((tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2, accuracy)
           AS balanced_accuracy,
       tp / greatest(tp + fp, 1) AS precision_score, tp / greatest(tp + fn, 1) AS recall,
       tn / greatest(tn + fp, 1) AS specificity, fp / greatest(tn + fp, 1) AS false_positive_rate,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM confusion
"""

_BEST_THRESHOLD_TEMPLATE = """
SELECT target, model, 'best_@' AS threshold_name, min(threshold_pct) AS threshold_pct
FROM (SELECT * FROM allowed QUALIFY @ >= max(@) OVER (PARTITION BY target, model) - 1e-12)
GROUP BY ALL
"""

CHOSEN_THRESHOLDS_SQL = f"""
WITH sweep AS ({THRESHOLD_SWEEP_SQL}), allowed AS (
    SELECT * FROM sweep
    WHERE split = 'valid' AND (target = 'downside' OR threshold_pct BETWEEN 30 AND 79)
), choices AS (
    {expand_template(_BEST_THRESHOLD_TEMPLATE, ("f1", "balanced_accuracy"), "UNION ALL")}
    UNION SELECT target, model, 'default_0_50', 50 FROM allowed
)
SELECT target, model, threshold_name, split, threshold_pct, alert_rate, accuracy,
       balanced_accuracy, precision_score, recall, specificity, false_positive_rate, f1
FROM choices JOIN sweep USING (target, model, threshold_pct)
"""

DECILES_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (w ORDER BY probability, yf_ticker, date) AS r, count(*) OVER w AS n
    FROM ({LABELLED_SCORES_SQL}) WINDOW w AS (PARTITION BY target, split, model)
), deciles AS (
    SELECT target, split, model,
           if(n = 1, 1, greatest(1, ceil(10 * (r - 1) / (n - 1))))::INT AS decile,
           count(*) AS row_count, avg(probability) AS avg_probability, avg(label) AS event_rate,
           avg(future_return_20d) AS avg_future_return,
           avg(future_min_return_20d) AS avg_worst_path_return,
           avg(future_excess_return_20d_vs_nifty50) AS avg_excess_return,
           avg((future_min_return_20d <= -0.05::DOUBLE)::INT) AS downside_5pct_rate
    FROM ranked GROUP BY ALL
)
SELECT *, event_rate / nullif(
    first(event_rate) OVER (PARTITION BY target, split, model ORDER BY decile), 0) AS lift
FROM deciles
"""

_TOP_BOTTOM_TEMPLATE = "hi.@ AS top_@, lo.@ AS bottom_@"

EXTREME_DECILES_SQL = f"""
WITH deciles AS ({DECILES_SQL})
SELECT target, split, model,
       {expand_template(_TOP_BOTTOM_TEMPLATE, ("event_rate", "avg_future_return", "avg_worst_path_return"))}, hi.lift
FROM (SELECT * FROM deciles WHERE decile = 1) lo
LEFT JOIN (SELECT * FROM deciles WHERE decile = 10) hi USING (target, split, model)
"""

_PIVOTED_SCORES_SQL = f"""
SELECT target, split, label, yf_ticker, date,
       {expand_template("max(probability) FILTER (model = '@') AS @", _MODELS)}
FROM ({_UNPURGED_SCORES_SQL}) GROUP BY ALL
"""
_TWO_MODEL_BLENDS_SQL = f"""
SELECT *, (partner_units * theirs + (20 - partner_units) * random_forest) / 20 AS probability
FROM (SELECT *, unnest(range(21))::INT AS partner_units
      FROM (SELECT *, unnest(['mlp', 'resnet']) AS partner, unnest([mlp, resnet]) AS theirs
            FROM ({_PIVOTED_SCORES_SQL})))
WHERE probability IS NOT NULL
"""

BLEND_SWEEP_SQL = f"""
WITH blends AS ({_metrics_sql(_TWO_MODEL_BLENDS_SQL, "split, target, partner, partner_units")}), ranked AS (
    SELECT * EXCLUDE (split, positive_rate),
           row_number() OVER (PARTITION BY target, partner ORDER BY {_METRIC_ORDER}, partner_units)::INT
               AS blend_rank
    FROM blends WHERE split = 'valid'
)
SELECT ranked.*, CASE WHEN blend_rank = 1 THEN tested.roc_auc END AS test_roc_auc
FROM ranked LEFT JOIN (SELECT * FROM blends WHERE split = 'test') tested
    USING (target, partner, partner_units)
"""

_WEIGHT_COLUMNS = "random_forest_units, mlp_units, ft_transformer_units, tabnet_units"
_FOUR_MODEL_BLENDS_SQL = f"""
SELECT label, a::INT AS random_forest_units, b::INT AS mlp_units, c::INT AS ft_transformer_units,
       (10 - a - b - c)::INT AS tabnet_units,
       (a * random_forest + b * mlp + c * ft_transformer + tabnet_units * tabnet) / 10
           AS probability
FROM (SELECT *, unnest(range(11 - a - b)) AS c
      FROM (SELECT *, unnest(range(11 - a)) AS b
            FROM (SELECT *, unnest(range(11)) AS a FROM ({_PIVOTED_SCORES_SQL})
                  WHERE target = 'downside' AND split = 'valid')))
WHERE probability IS NOT NULL
"""

SIMPLEX_SEARCH_SQL = f"""
SELECT * EXCLUDE positive_rate, row_number() OVER (ORDER BY {_METRIC_ORDER}, {_WEIGHT_COLUMNS})::INT AS blend_rank
FROM ({_metrics_sql(_FOUR_MODEL_BLENDS_SQL, _WEIGHT_COLUMNS)})
"""

_PAIRWISE_CORRELATIONS_SQL = " UNION ALL ".join(f"""
SELECT target, split, '{model_a}' AS model_a, '{model_b}' AS model_b, count(x) AS row_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM (SELECT *, {expand_template(IS_PROBABILITY, (model_a, model_b), " AND ")} AS usable,
             if(usable, {model_a}, NULL) AS x, if(usable, {model_b}, NULL) AS y FROM scores)
GROUP BY ALL""" for model_a, model_b in combinations(_MODELS, 2))

SCORE_CORRELATION_SQL = f"WITH scores AS ({_SCORES_SQL}) {_PAIRWISE_CORRELATIONS_SQL}"
