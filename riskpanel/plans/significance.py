"""Bootstrap significance tests that compare a model or blend against a baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskpanel.checks import require
from riskpanel.functions.frames import create_literal_table, project
from riskpanel.operators import blends, bootstrap
from riskpanel.operators.scores import PRODUCTION_MODEL
from riskpanel.operators.targets import LABELS
from riskpanel.plans import evaluation
from riskpanel.plans.evaluation import (
    CHALLENGERS,
    IS_VALIDATION,
    SIDES,
    load_labelled_archive,
)
from riskpanel.sources.tables import ARCHIVED_MODELS, BAR_KEY
from riskpanel.sources.workspace import prepare_job_folder, materialize

__all__ = ["paired_row_bootstrap", "moving_block_bootstrap", "best_blend_bootstrap"]


def _require_archived_models(*models: str) -> None:
    unknown_models = [model for model in models if model not in ARCHIVED_MODELS]
    require(not unknown_models, f"the archive has no models {unknown_models}")


def _build_ensemble_expr(members: Sequence[str]) -> str:
    """Build the SQL expression for a blend specified as ``model=units`` items."""
    units = {
        model: int(weight)
        for model, _, weight in (item.partition("=") for item in members)
    }
    _require_archived_models(*units)
    return blends.blend(units)


def paired_row_bootstrap(
    spark: SparkSession,
    data_dir: str,
    *,
    challengers: tuple[str, ...] = CHALLENGERS,
    baseline: str = PRODUCTION_MODEL,
    resamples: int = 2000,
    seed: int = bootstrap.SEED,
    scores_path: str | None = None,
) -> DataFrame:
    """Compare each neural network with the outperformance forest using a paired row bootstrap.

    Set ``challengers`` and ``baseline`` to compare other archived models.
    """
    _require_archived_models(baseline, *challengers)
    labelled_df = load_labelled_archive(spark, data_dir, scores_path)
    validation_df = labelled_df.filter(f"target = 'outperform' AND {IS_VALIDATION}")
    paired_df = evaluation.pair_with_baseline(validation_df, baseline, challengers)
    scores_df = project(paired_df, (*BAR_KEY, "label", *SIDES), {"pool": "model"})
    return bootstrap.compare_by_rows(scores_df, resamples, seed).withColumnRenamed(
        "pool", "challenger"
    )


def moving_block_bootstrap(
    spark: SparkSession,
    data_dir: str,
    *,
    outperform_blend: tuple[str, ...] = ("resnet=3", "random_forest=1"),
    downside_blend: tuple[str, ...] = (
        "random_forest=7",
        "ft_transformer=1",
        "tabnet=2",
    ),
    baseline: str = PRODUCTION_MODEL,
    block: int = 20,
    resamples: int = 2000,
    seed: int = bootstrap.SEED,
    scores_path: str | None = None,
) -> DataFrame:
    """Compare the selected ensembles with the random forest by resampling blocks of dates.

    Each target's blend is given as ``model=units`` items. Set ``baseline`` to use another model.
    """
    _require_archived_models(baseline)
    blend_expr = f"IF(target = 'outperform', {_build_ensemble_expr(outperform_blend)}, {_build_ensemble_expr(downside_blend)})"
    pair_exprs = {"pool": "target", "challenger": blend_expr, "baseline": baseline}
    validation_df = load_labelled_archive(spark, data_dir, scores_path).filter(
        IS_VALIDATION
    )
    paired_df = project(validation_df, [*BAR_KEY, "label"], pair_exprs).dropna()
    comparison_df = bootstrap.compare_by_date_blocks(paired_df, block, resamples, seed)
    return comparison_df.withColumnRenamed("pool", "target")


def best_blend_bootstrap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    units: int = 20,
    partner_units: int | None = None,
    baselines: tuple[str, ...] = (),
    block: int = 20,
    resamples: int = 2000,
    seed: int = bootstrap.SEED,
    scores_path: str | None = None,
) -> DataFrame:
    """Test whether each network's best blend with the forest outperforms both component models.

    Uses the top validation blend from ``blend_sweep``, unless ``partner_units`` fixes the
    network's weight out of ``units``. Set ``baselines`` to compare against other models. The
    summary and the per-resample differences are written as CSV.
    """
    _require_archived_models(*baselines)
    labelled_df = load_labelled_archive(spark, data_dir, scores_path)
    weights = {
        (target, partner): partner_units for target in LABELS for partner in CHALLENGERS
    }
    if partner_units is None:
        ranked_df = evaluation.rank_blends(
            evaluation.pair_with_random_forest(labelled_df), units
        )
        best_weights = {
            row.pool: row.units[0]
            for row in ranked_df.filter("blend_rank = 1").collect()
        }
        weights = {key: best_weights.get("/".join(key), 0) for key in weights}
    comparisons = [
        (f"{target}/{partner}/{baseline}", target, partner, baseline, weight)
        for (target, partner), weight in weights.items()
        for baseline in baselines or (PRODUCTION_MODEL, partner)
    ]
    stack_args = ", ".join(
        f"IF(target = '{target}', '{pool}', NULL),"
        f" {blends.blend({partner: weight, PRODUCTION_MODEL: units - weight})}, {baseline}"
        for pool, target, partner, baseline, weight in comparisons
    )
    stack_expr = (
        f"stack({len(comparisons)}, {stack_args}) AS (pool, challenger, baseline)"
    )
    paired_df = (
        labelled_df.filter(IS_VALIDATION)
        .selectExpr(*BAR_KEY, "label", stack_expr)
        .dropna()
    )
    differences_df = materialize(
        bootstrap.block_differences(paired_df, block, resamples, seed)
    )

    metadata_schema = (
        "pool string, target string, partner string, baseline string, partner_units int"
    )
    metadata_df = create_literal_table(spark, comparisons, metadata_schema)

    def join_metadata(df: DataFrame) -> DataFrame:
        leading_columns = ("target", "partner", "baseline", "metric", "partner_units")
        return df.join(metadata_df, "pool").select(
            *leading_columns, *df.drop("pool", "metric").columns
        )

    summary_df = join_metadata(bootstrap.summarize(differences_df))
    reports = {
        "summary": summary_df,
        "resamples": join_metadata(differences_df.filter("resample > 0")),
    }
    prepare_job_folder(spark, "best_blend_bootstrap", output_dir).write_reports(reports)
    return summary_df
