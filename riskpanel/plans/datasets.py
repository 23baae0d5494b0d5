"""Jobs that prepare and audit the model training data.

Each job builds the target panel from ``data_dir``, or reads a saved one from ``panel_path``.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from riskpanel.checks import require_same_rows
from riskpanel.functions.frames import project, with_columns
from riskpanel.functions.scalar import flag, safe_divide
from riskpanel.models.preprocessing import Preprocessing
from riskpanel.operators import screening, splits
from riskpanel.operators.panel_audit import documented_profile, integrity_counts
from riskpanel.operators.profiling import count_missing_and_infinite
from riskpanel.operators.screening import IS_LABELLED, LABELLED_FLAG, MODEL_FEATURES
from riskpanel.operators.targets import CLASS_LABELS, LABELS
from riskpanel.plans.inputs import TargetPanelSource
from riskpanel.session import run_in_parallel
from riskpanel.sources.folder import Folder
from riskpanel.sources.tables import BAR_KEY
from riskpanel.sources.workspace import (
    prepare_job_folder,
    materialize,
    materialize_to_parquet,
)

__all__ = [
    "purged_split",
    "model_matrix",
    "label_distribution",
    "feature_quality_audit",
    "feature_screen",
    "panel_audit",
    "panel_dictionary",
    "majority_baseline",
    "class_weights",
    "model_data_audit",
]

SPLIT_AUDIT = "split_audit"

log = logging.getLogger(__name__)


def get_labelled_panel(
    panel_source: TargetPanelSource, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the target panel's labelled rows, with both training labels and ``columns``."""
    required_columns = (*LABELS.values(), *columns, LABELLED_FLAG)
    return panel_source.select(required_columns).filter(IS_LABELLED).drop(LABELLED_FLAG)


def split_rows(labelled: DataFrame) -> tuple[DataFrame, splits.PurgePlan]:
    """Materialize labelled rows partitioned by split, with ``split`` and ``purged`` after the key."""
    with_split = with_columns(labelled, {"split": splits.DEFAULT_SPLIT_CONFIG.split})
    split_df = materialize_to_parquet(with_split, "split")
    purge_plan = splits.build_purge_plan(split_df)
    for split in purge_plan.unusable:
        log.warning("the %s period has too few dates to keep any after purging", split)
    column_order = dict.fromkeys([*BAR_KEY, "split", "purged", *split_df.columns])
    return (
        with_columns(split_df, {"purged": purge_plan.condition}).selectExpr(
            *column_order
        ),
        purge_plan,
    )


def purged_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    panel_path: str | None = None,
) -> DataFrame:
    """Split the labelled rows by time, and flag dates whose label window overlaps the next split.

    Writes the purged dates at each split boundary, and the splits left empty by purging.
    """
    split_df, purge_plan = split_rows(
        get_labelled_panel(TargetPanelSource(spark, data_dir, panel_path))
    )
    out = prepare_job_folder(spark, "purged_split", output_dir)
    out.write("purged_dates", purge_plan.table(split_df), "csv")
    out.write_json("purge.json", asdict(purge_plan))
    return split_df


def model_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    panel_path: str | None = None,
) -> DataFrame:
    """Impute and standardise the 79 model features of unpurged rows using training statistics.

    The statistics are written to ``preprocessing.json``.
    """
    panel_source = TargetPanelSource(spark, data_dir, panel_path)
    split_df, _ = split_rows(
        get_labelled_panel(panel_source, panel_source.worth_storing(MODEL_FEATURES))
    )
    unpurged_df = panel_source.restore(split_df.filter("NOT purged"), MODEL_FEATURES)
    preprocessing = Preprocessing.fit(
        unpurged_df.filter("split = 'train'"), MODEL_FEATURES, scaled=True
    )
    prepare_job_folder(spark, "model_matrix", output_dir).write_json(
        "preprocessing.json", asdict(preprocessing)
    )
    return project(
        unpurged_df, [*BAR_KEY, "split", *LABELS.values()], preprocessing.formulas()
    )


def label_distribution(
    spark: SparkSession, data_dir: str, *, panel_path: str | None = None
) -> DataFrame:
    """Compute the class balance of every 20-bar label: overall, per split and per year."""
    labelled = get_labelled_panel(
        TargetPanelSource(spark, data_dir, panel_path), CLASS_LABELS
    )
    return splits.compute_label_distribution(labelled, CLASS_LABELS)


def feature_quality_audit(
    spark: SparkSession, data_dir: str, *, panel_path: str | None = None
) -> DataFrame:
    """Measure how often each model feature is missing, in the whole panel and in each split."""
    panel = TargetPanelSource(spark, data_dir, panel_path).select(
        (*MODEL_FEATURES, LABELLED_FLAG)
    )
    return screening.count_missing_by_split(panel)


def feature_screen(
    spark: SparkSession, data_dir: str, *, panel_path: str | None = None
) -> DataFrame:
    """Screen every panel column as a candidate feature. Raise if a model feature is unsafe to use."""
    panel = TargetPanelSource(spark, data_dir, panel_path).select()
    screening.require_safe_features(panel, MODEL_FEATURES)
    return screening.screen_columns(panel)


def panel_audit(
    spark: SparkSession, data_dir: str, *, panel_path: str | None = None
) -> DataFrame:
    """Count the target panel's usable rows per horizon, and the rows that fail integrity checks."""
    return integrity_counts(TargetPanelSource(spark, data_dir, panel_path).select())


def panel_dictionary(
    spark: SparkSession, data_dir: str, *, panel_path: str | None = None
) -> DataFrame:
    """Build the target panel's data dictionary: purpose, type, missing and distinct values."""
    panel_source = TargetPanelSource(spark, data_dir, panel_path)
    return documented_profile(panel_source.select(), panel_source.rough_count())


def _load_class_counts(
    spark: SparkSession, data_dir: str, panel_path: str | None
) -> DataFrame:
    labelled = get_labelled_panel(TargetPanelSource(spark, data_dir, panel_path))
    return splits.count_classes(
        with_columns(labelled, {"split": splits.DEFAULT_SPLIT_CONFIG.split})
    )


def majority_baseline(
    spark: SparkSession, data_dir: str, *, panel_path: str | None = None
) -> DataFrame:
    """Compute the baseline accuracy and F1 of always predicting the majority training class."""
    majority_class = flag(
        "bool_or(split = 'train' AND positives > negatives) OVER (PARTITION BY target)"
    )
    return project(
        with_columns(
            _load_class_counts(spark, data_dir, panel_path),
            {"predicted_class": majority_class},
        ),
        ["target", "split", "predicted_class", "row_count"],
        {
            "positive_rate": "positives / row_count",
            "accuracy": "IF(predicted_class = 1, positives, negatives) / row_count",
            "f1": "predicted_class * 2 * positives / (row_count + positives)",
        },
    )


def class_weights(
    spark: SparkSession, data_dir: str, *, panel_path: str | None = None
) -> DataFrame:
    """Compute each target's training class counts and balanced class weights."""
    return project(
        _load_class_counts(spark, data_dir, panel_path).filter("split = 'train'"),
        ["target", "row_count", "positives", "negatives"],
        {
            "positive_weight": safe_divide("row_count", "2 * positives"),
            "negative_weight": safe_divide("row_count", "2 * negatives"),
            "negatives_per_positive": safe_divide("negatives", "positives"),
        },
    )


def _build_validated_audit(split_df: DataFrame) -> DataFrame:
    spark = split_df.sparkSession
    audit, row_count = run_in_parallel(
        spark, lambda: materialize(splits.build_split_audit(split_df)), split_df.count
    )
    splits.check_split_audit(audit, row_count)
    return audit


def audit_splits(out: Folder, split_df: DataFrame) -> DataFrame:
    """Validate the splits from :func:`split_rows`, write their audit and verify the written copy."""
    audit = _build_validated_audit(split_df)
    require_same_rows(
        audit, out.store(SPLIT_AUDIT, audit, "csv"), what="the saved split audit"
    )
    return audit


def require_audited_splits(audit_folder: Folder, split_df: DataFrame) -> None:
    """Raise unless the splits match the audit that an earlier run saved in ``audit_folder``."""
    audit = _build_validated_audit(split_df)
    saved_audit = audit_folder.read(SPLIT_AUDIT, audit.schema, "csv")
    require_same_rows(saved_audit, audit, what="the audit of these splits")


def model_data_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    panel_path: str | None = None,
) -> DataFrame:
    """Audit the modelling data before training: split sizes, class balance, purges, leakage.

    Writes the audit, the feature list with missing and infinite counts, class counts, purged
    dates, and ``data_contract.json``, which summarises them for later training runs.
    """
    panel = get_labelled_panel(
        TargetPanelSource(spark, data_dir, panel_path), MODEL_FEATURES
    )
    screening.require_safe_features(panel, MODEL_FEATURES)
    # Only missing and infinite values are counted, so store finite values as zeros to save space.
    zeroed_features = {
        name: f"IF(abs({name}) < double('inf'), 0, {name})" for name in MODEL_FEATURES
    }
    split_df, purge_plan = split_rows(with_columns(panel, zeroed_features))
    out = prepare_job_folder(spark, "model_data_audit", output_dir)

    def audit_features() -> list:
        invalid_counts = count_missing_and_infinite(
            split_df, MODEL_FEATURES
        ).withColumnRenamed("column_name", "feature")
        feature_report = screening.build_feature_list(split_df).join(
            invalid_counts, "feature"
        )
        return out.store(
            "features", feature_report.orderBy("feature_order"), "csv"
        ).collect()

    reports = {"class_counts": splits.count_classes(split_df.filter("NOT purged"))}
    reports["purged_dates"] = purge_plan.table(split_df)
    audit, feature_stats, _ = run_in_parallel(
        spark,
        lambda: audit_splits(out, split_df),
        audit_features,
        lambda: out.write_reports(reports),
    )
    findings = {
        "unusable_splits": purge_plan.unusable,
        "missing_values": {
            row.feature: row.missing_count for row in feature_stats if row.missing_count
        },
        "infinite_values": {
            row.feature: row.infinite_count
            for row in feature_stats
            if row.infinite_count
        },
    }
    contract = {
        "bounds": asdict(splits.DEFAULT_SPLIT_CONFIG),
        "labels": LABELS,
        "features": MODEL_FEATURES,
        "splits": [row.asDict() for row in audit.collect()],
        "purged_dates": purge_plan.dates,
        "findings": findings,
    }
    out.write_json("data_contract.json", contract)
    return audit
