"""Deduplicate, validate and label the archive of daily model probabilities."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame

from riskpanel.functions.frames import aggregate, project, with_columns
from riskpanel.functions.scalar import (
    all_not_null,
    flag,
    count_true,
    literal,
    literal_list,
    safe_divide,
    probability_or_null,
)
from riskpanel.operators.splits import (
    DEFAULT_SPLIT_CONFIG,
    SplitConfig,
    add_split,
    build_purge_plan,
)
from riskpanel.operators.targets import BEAT_MARKET, FELL_10PCT, LABELS
from riskpanel.sources.tables import ARCHIVED_MODELS, BAR_KEY
from riskpanel.sources.workspace import materialize

PRODUCTION_MODEL = "random_forest"
SCORE_KEY = ("date", "yf_ticker", "target")
ARCHIVE_RULES = (
    "repeated_keys",
    "bad_probabilities",
    "one_target_stocks",
    "stocks_without_bar",
)


def filter_known_targets(scores_df: DataFrame) -> DataFrame:
    """Keep only the rows for the two prediction targets."""
    return scores_df.filter(f"target IN ({literal_list(LABELS)})")


def get_latest_scores(scores_df: DataFrame) -> DataFrame:
    """Return the latest row per date, ticker and target, with invalid probabilities set to null."""
    latest_exprs = {
        model: probability_or_null(f"max_by({model}, score_id)")
        for model in ARCHIVED_MODELS
    }
    return aggregate(filter_known_targets(scores_df), SCORE_KEY, latest_exprs)


def _latest_probability_expr(target: str, model: str = PRODUCTION_MODEL) -> str:
    """Return a SQL aggregate for a model's latest probability for a target, per stock and date."""
    return probability_or_null(
        f"max_by({model}, IF(target = '{target}', score_id, NULL))"
    )


def get_production_scores(scores_df: DataFrame) -> DataFrame:
    """Return both probabilities per date and ticker, with ``prediction_ready`` if both are valid."""
    probability_exprs = {
        f"{target}_probability": _latest_probability_expr(target) for target in LABELS
    }
    wide_df = aggregate(
        filter_known_targets(scores_df), ["date", "yf_ticker"], probability_exprs
    )
    return with_columns(wide_df, {"prediction_ready": all_not_null(probability_exprs)})


def build_archive_report(scores_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Count violations of the snapshot's input rules, and unscored stocks, for each scored date."""
    combined_df = filter_known_targets(scores_df).unionByName(
        deliveries_df.select("date", "yf_ticker").filter("date IS NOT NULL"),
        allowMissingColumns=True,
    )
    has_target = {target: f"bool_or(target = '{target}')" for target in LABELS}
    per_stock_df = aggregate(
        combined_df,
        ["date", "yf_ticker"],
        {
            "score_rows": "count(target)",
            "targets": count_true(has_target.values()),
            "invalid": count_true(
                f"{is_scored} AND {_latest_probability_expr(target)} IS NULL"
                for target, is_scored in has_target.items()
            ),
            "has_bar": "bool_or(target IS NULL)",
        },
    )
    per_date_df = aggregate(
        per_stock_df,
        ["date"],
        {
            "scored_stocks": "count_if(targets > 0)",
            "repeated_keys": "sum(score_rows - targets)",
            "bad_probabilities": "sum(invalid)",
            "one_target_stocks": "count_if(targets = 1)",
            "stocks_without_bar": "count_if(NOT has_bar)",
            "unscored_stocks": "count_if(targets = 0)",
        },
    ).filter("scored_stocks > 0")
    return with_columns(
        per_date_df, {"passed": " AND ".join(f"{rule} = 0" for rule in ARCHIVE_RULES)}
    )


def _filter_evaluation_period(scores_df: DataFrame, config: SplitConfig) -> DataFrame:
    return scores_df.filter(f"date >= {literal(config.valid_start)}")


def label_scores(
    scores_df: DataFrame,
    outcomes_df: DataFrame,
    config: SplitConfig = DEFAULT_SPLIT_CONFIG,
) -> DataFrame:
    """Join the latest scores to realized outcomes and add ``label``, ``split`` and ``purged``.

    The result has one column per model; see :func:`unpivot_models` for long format.
    """
    # Pivot both targets into one row per bar so the join can reuse the aggregation's partitioning.
    pivot_exprs = {
        f"{t}_{m}": _latest_probability_expr(t, m)
        for t in LABELS
        for m in ARCHIVED_MODELS
    }
    per_bar_df = aggregate(
        _filter_evaluation_period(scores_df, config), BAR_KEY, pivot_exprs
    ).join(outcomes_df, list(BAR_KEY))
    model_cols = ", ".join(ARCHIVED_MODELS)
    stack_rows = (
        ", ".join([literal(t), *(f"{t}_{m}" for m in ARCHIVED_MODELS)]) for t in LABELS
    )
    scored_df = per_bar_df.selectExpr(
        *outcomes_df.columns,
        f"stack({len(LABELS)}, {', '.join(stack_rows)}) AS (target, {model_cols})",
    ).filter(f"coalesce({model_cols}) IS NOT NULL")
    label = flag(f"IF(target = 'outperform', {BEAT_MARKET}, {FELL_10PCT})")
    labelled_df = materialize(with_columns(scored_df, {"label": label}))
    return add_split(labelled_df, build_purge_plan(labelled_df, config), config)


def unpivot_models(
    df: DataFrame, models: tuple[str, ...] = ARCHIVED_MODELS
) -> DataFrame:
    """Unpivot the model columns into ``model`` and ``probability``, dropping null probabilities."""
    id_cols = [name for name in df.columns if name not in models]
    long_df = df.unpivot(id_cols, list(models), "model", "probability")
    return long_df.filter("probability IS NOT NULL")


def compute_model_correlations(
    scores_df: DataFrame, config: SplitConfig = DEFAULT_SPLIT_CONFIG
) -> DataFrame:
    """Compute pairwise Pearson correlations per target and split, on rows both models scored."""
    agg_exprs, stack_rows = {}, []
    for a, b in combinations(sorted(ARCHIVED_MODELS), 2):
        x = f"IF({b} IS NULL, NULL, {a})"
        y = f"IF({a} IS NULL, NULL, {b})"
        pearson = safe_divide(
            f"covar_pop({a}, {b})", f"sqrt(var_pop({x}) * var_pop({y}))"
        )
        # Merged partial variances of a constant may not be exactly zero, so compare min and max.
        both_vary = f"min({x}) < max({x}) AND min({y}) < max({y})"
        agg_exprs[f"{a}_{b}_rows"] = f"count({x})"
        agg_exprs[f"{a}_{b}"] = f"IF({both_vary}, {pearson}, NULL)"
        stack_rows.append(f"'{a}', '{b}', {a}_{b}_rows, {a}_{b}")
    latest_df = get_latest_scores(_filter_evaluation_period(scores_df, config))
    with_split_df = project(
        latest_df, ["target", *ARCHIVED_MODELS], {"split": config.split}
    )
    return aggregate(with_split_df, ["target", "split"], agg_exprs).selectExpr(
        "target",
        "split",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)})"
        " AS (model_a, model_b, row_count, correlation)",
    )
