"""DuckDB reference queries for the monitoring jobs, defined over the input tables."""

from riskpanel.operators.screening import MODEL_FEATURES
from riskpanel.plans.evaluation_sql import LABELLED_SCORES_SQL
from riskpanel.plans.features_sql import TARGET_PANEL_SQL
from riskpanel.plans.ingest_sql import expand_template

_MEAN_RANK = """(rank() OVER (PARTITION BY target, model, date ORDER BY @)
    + count(*) OVER (PARTITION BY target, model, date ORDER BY @)) / 2 AS @_rank"""

DAILY_RANK_CORRELATION_SQL = f"""
WITH scored AS (
    SELECT *, if(target = 'outperform', future_excess_return_20d_vs_nifty50, -future_min_return_20d)
        AS outcome
    FROM ({LABELLED_SCORES_SQL})
)
SELECT target, model, date, split, count(*) AS stock_count,
       CASE WHEN min(probability) < max(probability) AND min(outcome) < max(outcome)
            THEN corr(probability_rank, outcome_rank) END AS rank_ic
FROM (SELECT *, {expand_template(_MEAN_RANK, ("probability", "outcome"))} FROM scored)
GROUP BY ALL
"""

FEATURE_DRIFT_SQL = f"""
WITH cells AS (
    SELECT * FROM (
        SELECT strftime(date, '%Y-%m') AS watch_month, {expand_template("@::DOUBLE AS @", MODEL_FEATURES)}
        FROM ({TARGET_PANEL_SQL})
        WHERE if(year(date) < 2024, target_ready_v1_20d, model_ready_v1) = 1
    ) UNPIVOT INCLUDE NULLS (x FOR feature IN ({expand_template("@", MODEL_FEATURES)}))
), levels AS (
    SELECT if(watch_month < '2024', NULL, watch_month) AS watch_month, feature, x, count(*) AS n
    FROM cells GROUP BY ALL
), sides AS (
    SELECT watch_month, feature, x, n AS watched, 0 AS train FROM levels WHERE watch_month NOTNULL
    UNION ALL
    SELECT months.watch_month, feature, x, 0, n
    FROM levels JOIN (SELECT DISTINCT watch_month, feature FROM levels) months USING (feature)
    WHERE levels.watch_month ISNULL AND months.watch_month NOTNULL
), gaps AS (
    SELECT watch_month, feature,
           abs(sum(watched) OVER upto / nullif(sum(watched) OVER whole, 0)
               - sum(train) OVER upto / nullif(sum(train) OVER whole, 0)) AS gap
    FROM sides WHERE x NOTNULL
    WINDOW whole AS (PARTITION BY watch_month, feature),
           upto AS (PARTITION BY watch_month, feature ORDER BY x)
)
SELECT * FROM (
    SELECT watch_month, feature, sum(watched)::BIGINT AS row_count,
           sum(if(x ISNULL, watched, 0)) / sum(watched) AS missing_rate,
           sum(if(x ISNULL, train, 0)) / nullif(sum(train), 0) AS train_missing_rate,
           sum(x * watched) / nullif(sum(if(x ISNULL, 0, watched)), 0) AS month_mean,
           sum(x * train) / nullif(sum(if(x ISNULL, 0, train)), 0) AS train_mean
    FROM sides GROUP BY ALL
) LEFT JOIN (SELECT watch_month, feature, max(gap) AS distribution_gap FROM gaps GROUP BY ALL)
    USING (watch_month, feature)
"""
