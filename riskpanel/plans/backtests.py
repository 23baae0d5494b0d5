"""Monthly backtests of the archived scores and the saved random forest models."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskpanel.checks import require, require_empty, require_same_rows
from riskpanel.functions.classes import get_classification_rules
from riskpanel.functions.frames import with_columns
from riskpanel.functions.scalar import literal, literal_list
from riskpanel.models.stored import add_probabilities, get_common_features
from riskpanel.operators import backtest, ranking
from riskpanel.operators.profiling import count_nulls
from riskpanel.operators.reconcile import reconcile
from riskpanel.operators.scores import get_production_scores
from riskpanel.operators.splits import DEFAULT_SPLIT_CONFIG
from riskpanel.operators.targets import REALISED_RETURNS
from riskpanel.plans.inputs import TargetPanelSource, read_scores_and_outcomes
from riskpanel.plans.publishing import markdown_table
from riskpanel.plans.snapshots import load_forests
from riskpanel.session import run_in_parallel
from riskpanel.sources.exports import export_table
from riskpanel.sources.folder import Folder
from riskpanel.sources.tables import BAR_KEY
from riskpanel.sources.workspace import prepare_job_folder, materialize

__all__ = [
    "eligibility_funnel",
    "rebalance_sample",
    "monthly_performance",
    "portfolio_turnover",
    "group_summary",
    "paired_spread",
    "bootstrap_spread_interval",
    "method_comparison",
    "group_size_stability",
    "class_changes",
    "verification_backtest",
    "historical_backtest",
]

BACKTEST_START = DEFAULT_SPLIT_CONFIG.valid_start
SPREAD_TOLERANCE = 0.10

_IS_TEST_PERIOD = f"evaluation_period = '{backtest.TEST_PERIOD}'"


def eligibility_funnel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    explain_date: dt.date | None = None,
    panel_path: str | None = None,
) -> DataFrame:
    """Count per date the stocks that pass each backtest condition, and pick rebalance dates.

    For ``explain_date``, the excluded stocks and each outcome's missing count are written.
    """
    panel = TargetPanelSource(spark, data_dir, panel_path, BACKTEST_START).select(
        backtest.PANEL_COLUMNS
    )
    if explain_date is not None:
        panel = materialize(panel)
        explain_df = panel.filter(f"date = {literal(explain_date)}")
        reports = {
            "excluded_stocks": backtest.get_excluded_rows(explain_df),
            "missing_outcomes": count_nulls(explain_df, backtest.OUTCOME_COLUMNS),
        }
        prepare_job_folder(spark, "eligibility_funnel", output_dir).write_reports(
            reports
        )
    return backtest.build_eligibility_funnel(panel)


def _classify_with_quintiles(
    ranked: DataFrame, generous_tiers: bool = True
) -> DataFrame:
    return backtest.add_quintiles(ranking.classify(ranked, generous_tiers))


def _rank_archived_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join prediction-ready archived scores to outcomes and rank them within each rebalance date."""
    scores, outcomes = read_scores_and_outcomes(spark, data_dir)
    ready_scores = get_production_scores(
        scores.filter(f"date >= {literal(BACKTEST_START)}")
    ).filter("prediction_ready")
    candidates = materialize(ready_scores.join(outcomes, list(BAR_KEY)))
    return ranking.rank_stocks(backtest.filter_to_rebalance_dates(candidates))


def _compute_archive_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest.compute_monthly_means(
        _classify_with_quintiles(_rank_archived_scores(spark, data_dir))
    )


def rebalance_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the monthly backtest sample from archived scores: ranks, classes and outcomes.

    Validates each date's ranks and group sizes, and writes the stock count per rebalance date.
    """
    sample = _classify_with_quintiles(
        materialize(_rank_archived_scores(spark, data_dir))
    )
    out = prepare_job_folder(spark, "rebalance_sample", output_dir)
    run_in_parallel(
        spark,
        lambda: ranking.require_valid_ranks(sample),
        lambda: out.write(
            "rebalance_dates", backtest.count_stocks_per_date(sample), "csv"
        ),
    )
    risk_columns = ("relative_downside_risk", "fixed_band_broad_risk")
    return sample.select(
        "date",
        "yf_ticker",
        *ranking.RANK_TO_PROBABILITY,
        *risk_columns,
        *backtest.GROUPING_SCHEMES,
        *REALISED_RETURNS,
    )


def monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the realised outcomes of each class and quintile on each rebalance date."""
    sample = _classify_with_quintiles(
        materialize(_rank_archived_scores(spark, data_dir))
    )
    return backtest.compute_monthly_means_and_median(sample)


def portfolio_turnover(
    spark: SparkSession, data_dir: str, *, cost_rate: float = 0.001
) -> DataFrame:
    """Compute turnover and return net of costs, treating each class and quintile as a portfolio."""
    return backtest.compute_turnover(
        _classify_with_quintiles(materialize(_rank_archived_scores(spark, data_dir))),
        cost_rate,
    )


def group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the monthly results of each class and quintile, overall and per period."""
    return backtest.summarize_by_period(_compute_archive_monthly_means(spark, data_dir))


def paired_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spreads between the top and bottom classes and quintiles, paired by month."""
    return backtest.summarize_spreads(_compute_archive_monthly_means(spark, data_dir))


def bootstrap_spread_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for the mean monthly spreads, using 10,000 resamples."""
    return backtest.spread_intervals(_compute_archive_monthly_means(spark, data_dir))


def method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how well fixed-band and rank-based classes separate outcomes in the test period."""
    return backtest.compare_methods(paired_spread(spark, data_dir))


def group_size_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the monthly variation in risk group sizes under each classification method."""
    return backtest.summarize_risk_group_sizes(
        _classify_with_quintiles(_rank_archived_scores(spark, data_dir))
    )


def class_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the backtest stocks that the two methods classify differently, monthly and overall."""
    return backtest.count_class_changes(
        _classify_with_quintiles(_rank_archived_scores(spark, data_dir))
    )


def _rescore_and_rank(
    panel_source: TargetPanelSource, models_path: str | None
) -> DataFrame:
    """Score the eligible stocks on each rebalance date with the saved forests, and rank them.

    Rebalance dates are derived from only the columns that determine eligibility. Model features
    are computed for those dates only, and are scored without being materialized.
    """

    def collect_rebalance_dates() -> list[dt.date]:
        candidates = panel_source.select(backtest.PANEL_COLUMNS).filter(
            backtest.IS_ELIGIBLE
        )
        return [row.date for row in backtest.rebalance_dates(candidates).collect()]

    load_models = partial(
        load_forests, panel_source.spark, panel_source.data_dir, models_path
    )
    dates, forests = run_in_parallel(
        panel_source.spark, collect_rebalance_dates, load_models
    )
    columns = (*backtest.PANEL_COLUMNS, *get_common_features(forests.values()))
    features_df = panel_source.select(
        columns, f"date IN ({literal_list(dates)})" if dates else "false"
    )
    scored = add_probabilities(features_df.filter(backtest.IS_ELIGIBLE), forests)
    sample = scored.selectExpr(
        *BAR_KEY, *ranking.PROBABILITY_COLUMNS, *backtest.OUTCOME_COLUMNS
    )
    return materialize(
        ranking.rank_stocks(with_columns(sample, {"prediction_ready": "true"}))
    )


def _write_and_verify(out: Folder, name: str, report: DataFrame) -> None:
    # Floating-point sums can differ between evaluations, so materialize the report first.
    report = materialize(report)
    require_same_rows(
        report, out.store(name, report, "csv"), what=f"the written {name}"
    )


def _write_backtest_reports(
    out: Folder,
    title: str,
    sample: DataFrame,
    monthly_means: DataFrame,
    reports: dict[str, DataFrame],
) -> None:
    """Write a backtest's reports, rebalance dates, spread intervals, metadata and summary."""
    date_counts, intervals, *_ = run_in_parallel(
        out.spark,
        lambda: out.store(
            "rebalance_dates", backtest.count_stocks_per_date(sample), "csv"
        ).collect(),
        lambda: out.store(
            "spread_intervals", backtest.spread_intervals(monthly_means), "csv"
        ).collect(),
        *(
            partial(_write_and_verify, out, name, report)
            for name, report in reports.items()
        ),
    )
    test_intervals = sorted(
        row for row in intervals if row.evaluation_period == backtest.TEST_PERIOD
    )
    metadata = {
        "rebalance_dates": sorted(str(row.date) for row in date_counts),
        "observations": sum(row.stock_count for row in date_counts),
        "rules": get_classification_rules(),
        "test_period_spreads": [row.asDict() for row in test_intervals],
        "outputs": [*reports, "rebalance_dates", "spread_intervals", "summary.md"],
    }
    header = ["Scheme", "Metric", "Months", "Spread", "From", "To", "Excludes zero"]
    summary = [
        f"# {title}",
        f"{metadata['observations']} stock-months on {len(date_counts)} rebalance dates.",
        f"## First minus last group, {backtest.TEST_PERIOD}, in points, with 95% intervals",
        markdown_table(header, [row[1:] for row in test_intervals]),
    ]
    out.write_text("summary.md", "\n\n".join(summary) + "\n")
    out.write_json("metadata.json", metadata)
    require(out.read_json("metadata.json") == metadata, "the written metadata differs")


def check_spreads(spreads: DataFrame, expected: DataFrame) -> None:
    """Raise unless each expected ``mean_spread`` is matched within ``SPREAD_TOLERANCE`` points."""
    sources = {"found": spreads, "expected": expected}
    comparison = reconcile(
        sources, backtest.SPREAD_KEY, "mean_spread", SPREAD_TOLERANCE
    )
    mismatches = comparison.filter("outcome IN ('differs', 'only_expected')")
    require_empty(mismatches, "spreads differ from the expected values")


def verification_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models_path: str | None = None,
    expected_spreads_path: str | None = None,
    panel_path: str | None = None,
) -> DataFrame:
    """Replay the production ranking on each rebalance date and return it with realised outcomes.

    Writes the scored rows, test-period summaries, spreads with bootstrap intervals and a
    comparison of the two classification methods. If set, ``expected_spreads_path`` points to a
    CSV in the format of the ``spreads`` report, whose mean spreads this run must reproduce.
    """
    production_overrides = {"risk_quintile": "left(downside_risk_quintile, 2)"}
    ranked = _rescore_and_rank(
        TargetPanelSource(spark, data_dir, panel_path, BACKTEST_START), models_path
    )
    sample = materialize(
        with_columns(_classify_with_quintiles(ranked), production_overrides)
    )
    monthly_means, _ = run_in_parallel(
        spark,
        lambda: materialize(backtest.compute_monthly_means(sample)),
        lambda: ranking.require_valid_ranks(sample),
    )
    summary = backtest.summarize_by_period(monthly_means).filter(_IS_TEST_PERIOD)
    spreads = backtest.summarize_spreads(monthly_means)
    if expected_spreads_path is not None:
        expected = spark.read.csv(expected_spreads_path, header=True)
        check_spreads(
            spreads, with_columns(expected, {"mean_spread": "double(mean_spread)"})
        )
    scored_df = sample.selectExpr(
        *(
            "date",
            "yf_ticker",
            *ranking.PROBABILITY_COLUMNS,
            *ranking.RANK_TO_PROBABILITY,
            "opportunity_tier",
        ),
        *("downside_risk_band", "downside_risk_quintile", "relative_downside_risk"),
        "v2_class AS opportunity_risk_class",
        "v1_class AS v1_opportunity_risk_class",
        "classification_changed AS v1_v2_class_changed",
        *backtest.OUTCOME_COLUMNS,
    )
    reports = {
        "class_summary": summary.filter("scheme = 'v2_class'"),
        "risk_quintile_summary": summary.filter("scheme = 'risk_quintile'"),
        "spreads": spreads,
        "method_comparison": backtest.compare_methods(spreads),
        "group_size_stability": backtest.summarize_risk_group_sizes(sample),
        "class_changes": backtest.count_class_changes(sample),
    }
    out = prepare_job_folder(spark, "verification_backtest", output_dir)
    run_in_parallel(
        spark,
        lambda: export_table(out, "scored_rows", scored_df),
        lambda: _write_backtest_reports(
            out, "Backtest of rank-based classes", sample, monthly_means, reports
        ),
    )
    return scored_df


def historical_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models_path: str | None = None,
    panel_path: str | None = None,
) -> DataFrame:
    """Backtest the saved forests' fixed-band classes, and summarise them per period.

    Tier cutoffs are rounded down in this job. Also writes test-period summaries of the quintiles
    and rank-based classes, and the top-minus-bottom spreads with their confidence intervals.
    """
    ranked = _rescore_and_rank(
        TargetPanelSource(spark, data_dir, panel_path, BACKTEST_START), models_path
    )
    sample = _classify_with_quintiles(ranked, generous_tiers=False)
    monthly_means = materialize(backtest.compute_monthly_means(sample))
    summary = materialize(backtest.summarize_by_period(monthly_means))
    class_summary = summary.filter("scheme = 'v1_class'").drop("scheme", "occupancy")
    class_summary = class_summary.withColumnRenamed(
        "group_name", "opportunity_risk_class"
    )
    is_overall = f"evaluation_period = '{backtest.ALL_PERIODS}'"
    reports = {
        "class_summary": class_summary.filter(is_overall),
        "class_summary_by_period": class_summary.filter(f"NOT {is_overall}"),
        "spreads": backtest.summarize_spreads(monthly_means),
        **{
            f"{scheme}_summary": summary.filter(
                f"{_IS_TEST_PERIOD} AND scheme = '{scheme}'"
            )
            for scheme in ("risk_quintile", "opportunity_quintile", "v2_class")
        },
    }
    out = prepare_job_folder(spark, "historical_backtest", output_dir)
    _write_backtest_reports(
        out, "Backtest of fixed-band classes", sample, monthly_means, reports
    )
    return class_summary
