"""Jobs that rank and classify stocks for each date in the score archive."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from riskpanel.checks import require, require_same_rows
from riskpanel.functions.classes import get_classification_rules
from riskpanel.functions.frames import aggregate, spread, with_columns
from riskpanel.functions.scalar import literal
from riskpanel.operators import ranking
from riskpanel.operators.scores import (
    ARCHIVE_RULES,
    build_archive_report,
    get_production_scores,
)
from riskpanel.sources.stored_table import StoredTable, upsert_by_key
from riskpanel.sources.tables import BAR_KEY, read_table, read_tables
from riskpanel.sources.workspace import prepare_job_folder, materialize

__all__ = [
    "daily_risk_ranks",
    "cross_section_checks",
    "classification_audit",
    "class_transitions",
    "snapshot_counts",
    "watchlists",
    "score_archive_checks",
]

RANK_COLUMNS = (
    *ranking.PROBABILITY_COLUMNS,
    "prediction_ready",
    *ranking.RANK_TO_PROBABILITY,
    *ranking.RANK_GROUP_COLUMNS,
)
COUNTED_DIMENSIONS = (
    *ranking.RANK_GROUP_COLUMNS,
    "downside_risk_band",
    "v2_class",
    "risk_method_agreement",
)


def _load_ranked_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores_df = read_table(spark, data_dir, "model_scores")
    # The (ticker, date) grouping key is nearly unique, so size partitions by the input row count.
    return ranking.rank_stocks(
        get_production_scores(spread(scores_df, BAR_KEY, scores_df.count()))
    )


def daily_risk_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's stocks by opportunity and risk, and bucket them into tiers and quintiles.

    Fails unless each day's ranks cover exactly its prediction-ready stocks.
    """
    classified_df = ranking.classify(materialize(_load_ranked_scores(spark, data_dir)))
    ranking.require_valid_ranks(classified_df)
    return classified_df.select("date", "yf_ticker", *RANK_COLUMNS)


def cross_section_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per day whether ranks span 1..n and tiers, quintiles and halves match the cutoffs."""
    return ranking.build_cross_section_report(
        ranking.classify(_load_ranked_scores(spark, data_dir))
    )


def classification_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each scored stock its fixed-band and rank-based class, and flag disagreements.

    The result is also upserted by date into the ``audit`` table, leaving other dates unchanged.
    """
    audit_df = ranking.classify(
        materialize(_load_ranked_scores(spark, data_dir))
    ).select(
        *("date", "yf_ticker", "opportunity_tier", "downside_risk_band"),
        *("fixed_band_broad_risk", "relative_downside_risk", "v1_class", "v2_class"),
        *("risk_method_agreement", "classification_changed"),
    )
    job_folder = prepare_job_folder(spark, "classification_audit", output_dir)
    audit_table = StoredTable(job_folder / "audit", audit_df.schema)
    audit_table.upsert(audit_df, upsert_by_key("date"))
    return audit_df


def class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate fixed-band against rank-based classes over the whole archive, with totals."""
    return ranking.count_class_transitions(
        ranking.classify(_load_ranked_scores(spark, data_dir))
    )


def snapshot_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each day's stocks by tier, risk group, class and risk method agreement.

    Also writes the counts and classification rules as one JSON record per date, then reads the
    records back to verify the counts.
    """
    classified_df = ranking.classify(_load_ranked_scores(spark, data_dir))
    counts_df = materialize(ranking.count_labels(classified_df, COUNTED_DIMENSIONS))

    def collect_map_expr(key_col: str, value_col: str) -> str:
        return f"map_from_entries(collect_list(struct({key_col}, {value_col})))"

    labels_df = aggregate(
        counts_df,
        ["date", "dimension"],
        {"labels": collect_map_expr("label", "stock_count")},
    )
    records_df = aggregate(
        labels_df, ["date"], {"counts": collect_map_expr("dimension", "labels")}
    )
    rules_literal = literal(json.dumps(get_classification_rules()))
    metadata_exprs = {
        "rules": f"from_json({rules_literal}, 'map<string, map<string, double>>')"
    }
    job_folder = prepare_job_folder(spark, "snapshot_counts", output_dir)
    reloaded_df = (
        job_folder.store("metadata", with_columns(records_df, metadata_exprs), "json")
        .selectExpr("date", "explode(counts) AS (dimension, labels)")
        .selectExpr("date", "dimension", "explode(labels) AS (label, stock_count)")
    )
    require_same_rows(counts_df.drop("pct"), reloaded_df, what="the saved metadata")
    return counts_df


def watchlists(spark: SparkSession, data_dir: str, *, top: int = 10) -> DataFrame:
    """List each day's top opportunities, top risks, high-opportunity classes and class changes."""
    return ranking.build_daily_shortlists(
        ranking.classify(_load_ranked_scores(spark, data_dir)), top
    )


def score_archive_checks(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    expected_stocks: int | None = None,
) -> DataFrame:
    """Check each day's scores for duplicate keys, invalid probabilities and missing stocks.

    If ``strict`` is true, the latest date must pass validation. If ``expected_stocks`` is set,
    the latest date must have exactly that many scored stocks.
    """
    report_df = build_archive_report(
        *read_tables(spark, data_dir, "model_scores", "stock_bars")
    )
    if not strict and expected_stocks is None:
        return report_df
    report_df = materialize(report_df)
    latest_row = report_df.orderBy("date", ascending=False).first()
    require(latest_row, "the archive has no scores")
    violations = [
        f"{rule} = {latest_row[rule]}"
        for rule in ARCHIVE_RULES
        if strict and latest_row[rule]
    ]
    if expected_stocks not in (None, latest_row.scored_stocks):
        violations.append(
            f"scored_stocks = {latest_row.scored_stocks}, not {expected_stocks}"
        )
    require(
        not violations,
        f"the scores of {latest_row.date} break these rules: {'; '.join(violations)}",
    )
    return report_df
