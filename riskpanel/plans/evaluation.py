"""Jobs that evaluate archived model scores against realised outcomes.

Each job reads ``model_scores`` from the data directory, or the archive at ``scores_path`` if given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskpanel.functions.frames import project, with_columns
from riskpanel.functions.scalar import literal
from riskpanel.operators import blends, metrics, thresholds
from riskpanel.operators.scores import (
    PRODUCTION_MODEL,
    unpivot_models,
    label_scores,
    compute_model_correlations,
)
from riskpanel.operators.targets import REALISED_RETURNS
from riskpanel.plans.inputs import read_score_archive, read_scores_and_outcomes
from riskpanel.sources.folder import Folder
from riskpanel.sources.tables import BAR_KEY
from riskpanel.sources.workspace import prepare_job_folder, materialize

__all__ = [
    "labelled_scores",
    "model_leaderboard",
    "approx_ranking_metrics",
    "threshold_sweep",
    "select_threshold",
    "decile_analysis",
    "top_bottom_deciles",
    "score_correlation",
    "blend_sweep",
    "blend_simplex_search",
]

# Neural network challengers to the random forest, and the models in the downside ensemble search.
CHALLENGERS = ("mlp", "resnet")
ENSEMBLE_MEMBERS = ("random_forest", "mlp", "ft_transformer", "tabnet")
SIDES = ("challenger", "baseline")
IS_VALIDATION = "split = 'valid' AND NOT purged"

_CURVE_KEYS = ["target", "split", "model"]


def load_labelled_archive(
    spark: SparkSession, data_dir: str, scores_path: str | None
) -> DataFrame:
    """Load the archive's current scores with their labels and splits, one column per model."""
    return label_scores(*read_scores_and_outcomes(spark, data_dir, scores_path))


def labelled_scores(
    spark: SparkSession, data_dir: str, *, scores_path: str | None = None
) -> DataFrame:
    """Join each model's current, valid probabilities to their labels and realised returns."""
    value_columns = ("split", "purged", "probability", "label", *REALISED_RETURNS)
    scores = unpivot_models(load_labelled_archive(spark, data_dir, scores_path))
    return scores.select("target", "model", *BAR_KEY, *value_columns)


def write_leaderboard(out: Folder, labelled: DataFrame) -> DataFrame:
    """Rank models on unpurged rows and write the per-split comparisons and selected models."""
    leaderboard = materialize(
        metrics.leaderboard(unpivot_models(labelled.filter("NOT purged")))
    )
    out.write_reports(
        {
            f"{s}_comparison": leaderboard.filter(f"split = '{s}'")
            for s in ("valid", "test")
        }
    )
    selected_models = leaderboard.filter("selected AND split = 'valid'").collect()
    out.write_json(
        "selection.json", {row.target: row.asDict() for row in selected_models}
    )
    return leaderboard


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    scores_path: str | None = None,
) -> DataFrame:
    """Compare models by exact metrics and select the best per target on validation data."""
    labelled = load_labelled_archive(spark, data_dir, scores_path)
    return write_leaderboard(
        prepare_job_folder(spark, "model_leaderboard", output_dir), labelled
    )


def approx_ranking_metrics(
    spark: SparkSession, data_dir: str, *, scores_path: str | None = None
) -> DataFrame:
    """Estimate each model's ROC-AUC and top-decile cutoff without sorting its scores."""
    scores = unpivot_models(
        load_labelled_archive(spark, data_dir, scores_path).filter("NOT purged")
    )
    return metrics.sketch_metrics(scores, _CURVE_KEYS)


def threshold_sweep(
    spark: SparkSession, data_dir: str, *, scores_path: str | None = None
) -> DataFrame:
    """Compute each model's confusion matrix and metrics at every threshold from 0.10 to 0.90."""
    scores = unpivot_models(load_labelled_archive(spark, data_dir, scores_path))
    return thresholds.sweep_thresholds(scores, _CURVE_KEYS)


def select_threshold(
    spark: SparkSession, data_dir: str, *, scores_path: str | None = None
) -> DataFrame:
    """Select each model's alert threshold on validation data and evaluate it on test data."""
    sweep = threshold_sweep(spark, data_dir, scores_path=scores_path)
    return thresholds.chosen_thresholds(sweep, ["target", "model"])


def decile_analysis(
    spark: SparkSession, data_dir: str, *, scores_path: str | None = None
) -> DataFrame:
    """Compute event rates by score decile to check whether they increase with the score."""
    scores = unpivot_models(load_labelled_archive(spark, data_dir, scores_path))
    return thresholds.decile_table(scores, _CURVE_KEYS)


def top_bottom_deciles(
    spark: SparkSession, data_dir: str, *, scores_path: str | None = None
) -> DataFrame:
    """Compare each model's top and bottom score deciles and report the lift."""
    deciles = decile_analysis(spark, data_dir, scores_path=scores_path)
    return thresholds.extreme_deciles(deciles, _CURVE_KEYS)


def score_correlation(
    spark: SparkSession, data_dir: str, *, scores_path: str | None = None
) -> DataFrame:
    """Compute pairwise correlations of model probabilities to assess whether blending can help."""
    return compute_model_correlations(read_score_archive(spark, data_dir, scores_path))


def pair_with_baseline(
    scores: DataFrame, baseline: str, challengers: Sequence[str]
) -> DataFrame:
    """Return one row per challenger ``model`` and ticker-date also scored by the baseline."""
    with_baseline = with_columns(scores, {"baseline": baseline}).filter(
        "baseline IS NOT NULL"
    )
    return unpivot_models(with_baseline, tuple(challengers)).withColumnRenamed(
        "probability", "challenger"
    )


def pair_with_random_forest(labelled: DataFrame) -> DataFrame:
    """Pair each challenger's unpurged scores with the random forest's.

    Adds a ``pool`` grouping key of the form ``<target>/<model>``.
    """
    pairs = pair_with_baseline(
        labelled.filter("NOT purged"), PRODUCTION_MODEL, CHALLENGERS
    )
    return with_columns(pairs, {"pool": "concat(target, '/', model)"})


def rank_blends(pairs: DataFrame, units: int) -> DataFrame:
    """Return each pool's challenger-baseline blends with validation metrics and ``blend_rank``."""
    valid_metrics = blends.blend_metrics(
        pairs.filter("split = 'valid'"), SIDES, blends.simplex(2, units)
    )
    return materialize(
        metrics.add_merit_rank(valid_metrics, "blend_rank", ["pool"], ["units"])
    )


def blend_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    units: int = 20,
    scores_path: str | None = None,
) -> DataFrame:
    """Rank each challenger's blends with the random forest on validation data.

    Only the best blend for each target and challenger is evaluated on test data.
    """
    pairs = pair_with_random_forest(load_labelled_archive(spark, data_dir, scores_path))
    ranked = rank_blends(pairs, units)

    best_blend_expr = "double(NULL)"
    for pool, weights in (
        ranked.filter("blend_rank = 1").select("pool", "units").collect()
    ):
        best_blend_expr = f"IF(pool = {literal(pool)}, {blends.blend(dict(zip(SIDES, weights)))}, {best_blend_expr})"
    test_scores = project(
        pairs.filter("split = 'test'"),
        ["pool", "label"],
        {"probability": best_blend_expr},
    )
    test_metrics = metrics.score_metrics(
        test_scores.filter("probability IS NOT NULL"), ["pool"]
    )
    test_metrics = test_metrics.selectExpr(
        "pool", "1 AS blend_rank", "roc_auc AS test_roc_auc"
    )
    return ranked.join(test_metrics, ["pool", "blend_rank"], "left").selectExpr(
        "split_part(pool, '/', 1) AS target",
        "split_part(pool, '/', 2) AS partner",
        "units[0] AS partner_units",
        *("row_count", *metrics.METRICS, "blend_rank", "test_roc_auc"),
    )


def blend_simplex_search(
    spark: SparkSession,
    data_dir: str,
    *,
    units: int = 10,
    scores_path: str | None = None,
) -> DataFrame:
    """Grid-search blend weights for the four downside models, ranked on validation data."""
    labelled = load_labelled_archive(spark, data_dir, scores_path)
    valid_scores = labelled.filter(f"target = 'downside' AND {IS_VALIDATION}")
    weight_grid = blends.simplex(len(ENSEMBLE_MEMBERS), units)
    pooled_scores = valid_scores.withColumnRenamed("target", "pool")
    valid_metrics = blends.blend_metrics(pooled_scores, ENSEMBLE_MEMBERS, weight_grid)
    weight_exprs = (
        f"units[{i}] AS {model}_units" for i, model in enumerate(ENSEMBLE_MEMBERS)
    )
    ranked = metrics.add_merit_rank(valid_metrics, "blend_rank", ["pool"], ["units"])
    return ranked.selectExpr(*weight_exprs, "row_count", *metrics.METRICS, "blend_rank")
