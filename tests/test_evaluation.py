import numpy as np
import pandas as pd
import pytest
from riskpanel.plans import (
    backtests,
    backtests_sql,
    evaluation,
    evaluation_sql,
    significance,
)
from tests.brute_force import compute_all_metrics, roc_auc
from tests.builders import day, make_df
from tests.duck import run_sql

PAIRS_SCHEMA = "pool string, yf_ticker string, date date, label int, challenger double, baseline double"


def make_paired_scores(num_dates, num_stocks, seed=0):
    """Generate paired scores ordered by ticker and date. About a third of baseline scores tie."""
    rng = np.random.default_rng(seed)
    num_rows = num_dates * num_stocks
    labels = (rng.random(num_rows) < 0.4).astype(int)
    rounded_scores = np.round(rng.random(num_rows) * 0.8 + 0.2 * labels, 1)
    return pd.DataFrame(
        {
            "pool": "p",
            "yf_ticker": np.repeat(
                [f"S{stock:03}" for stock in range(num_stocks)], num_dates
            ),
            "date": [day(offset) for offset in range(num_dates)] * num_stocks,
            "label": labels,
            "challenger": rng.random(num_rows) * 0.8 + 0.2 * labels,
            "baseline": np.where(rng.random(num_rows) < 1 / 3, 0.5, rounded_scores),
        }
    )


def to_shuffled_df(spark, table):
    return make_df(
        spark, PAIRS_SCHEMA, table.sample(frac=1, random_state=1).to_dict("records")
    )


def compute_metric_differences(table, samples):
    """Return challenger minus baseline metrics for each row-index sample with both classes."""
    labels = table.label.to_numpy()
    model_scores = table[["challenger", "baseline"]].to_numpy().T
    samples = [idx for idx in samples if 0 < labels[idx].mean() < 1]
    challenger_metrics, baseline_metrics = (
        pd.DataFrame(compute_all_metrics(labels[idx], scores[idx]) for idx in samples)
        for scores in model_scores
    )
    return challenger_metrics - baseline_metrics


@pytest.fixture(scope="module")
def wide(tiny_data):
    """Return the unpurged validation scores, pivoted to one column per model."""
    scores_pdf = run_sql(tiny_data, evaluation_sql.LABELLED_SCORES_SQL).to_pandas()
    key_cols = ["target", "yf_ticker", "date", "label"]
    validation_pdf = scores_pdf.query("split == 'valid' and not purged")
    return validation_pdf.pivot(
        index=key_cols, columns="model", values="probability"
    ).reset_index()


@pytest.mark.parametrize(
    "options", [{}, {"partner_units": 20, "baselines": ("mlp", "tabnet")}]
)
def test_blend_bootstrap_compares_against_each_baseline(
    spark, tiny_data, wide, tmp_path, options
):
    best_blends = (
        run_sql(tiny_data, evaluation_sql.BLEND_SWEEP_SQL)
        .to_pandas()
        .query("blend_rank == 1")
    )
    best_units = best_blends.set_index(["target", "partner"]).partner_units
    job = significance.best_blend_bootstrap
    rows = job(spark, tiny_data, str(tmp_path), resamples=100, **options).collect()
    assert len(rows) >= 24
    for row in rows:
        units = row.partner_units
        pdf = wide[wide.target == row.target]
        assert units == options.get("partner_units", best_units[row[:2]])
        blend = (units * pdf[row.partner] + (20 - units) * pdf.random_forest) / 20
        pdf = pdf.assign(challenger=blend, baseline=pdf[row.baseline])
        pdf = pdf.dropna(subset=["challenger", "baseline"])
        expected_diff = compute_metric_differences(pdf, [np.arange(len(pdf))])[
            row.metric
        ][0]
        assert row[5:7] == (len(pdf), pytest.approx(expected_diff, abs=1e-12))
        if units == 20 and row.baseline == row.partner:
            assert row[6:] == (0, 0, 0, 0, 0, False)
    assert spark.read.csv(
        str(tmp_path / "resamples"), header=True
    ).count() == 100 * len(rows)


def test_bootstrap_observed_differences_match_brute_force(spark, tiny_data, wide):
    outperform, downside = (
        wide[wide.target == target] for target in ("outperform", "downside")
    )
    challengers = {
        "mlp": (outperform, outperform.mlp),
        "resnet": (outperform, outperform.resnet),
        "outperform": (
            outperform,
            (3 * outperform.resnet + outperform.random_forest) / 4,
        ),
        "downside": (
            downside,
            (7 * downside.random_forest + downside.ft_transformer + 2 * downside.tabnet)
            / 10,
        ),
    }
    jobs = (significance.paired_row_bootstrap, significance.moving_block_bootstrap)
    rows = [row for job in jobs for row in job(spark, tiny_data).collect()]
    assert len(rows) == 16
    for row in rows:
        pdf, scores = challengers[row[0]]
        pdf = pdf.assign(challenger=scores, baseline=pdf.random_forest)
        pdf = pdf.dropna(subset=["challenger", "baseline"])
        expected_diff = compute_metric_differences(pdf, [np.arange(len(pdf))])[
            row.metric
        ][0]
        assert (row.row_count, row.observed_difference) == (
            len(pdf),
            pytest.approx(expected_diff),
        )
        assert row.ci_lower < row.mean_difference < row.ci_upper


def test_confidence_interval_contains_mean_for_spreads_with_at_least_two_months(
    spark, small_data
):
    spreads = run_sql(small_data, backtests_sql.PAIRED_SPREADS_SQL).to_pandas()
    expected = {
        tuple(row[:4]): row[4] for row in spreads.query("paired_months > 1").to_numpy()
    }
    rows = backtests.bootstrap_spread_interval(spark, small_data).collect()
    assert {row[:4]: row.mean_spread for row in rows} == pytest.approx(expected)
    assert all(row.ci_lower <= row.mean_spread <= row.ci_upper for row in rows)


def test_approx_roc_auc_is_close_to_exact_leaderboard_value(spark, small_data):
    leaderboard = run_sql(small_data, evaluation_sql.LEADERBOARD_SQL).to_pandas()
    exact_auc = leaderboard.set_index(
        ["target", "split", "model", "row_count"]
    ).roc_auc.to_dict()
    rows = evaluation.approx_ranking_metrics(spark, small_data).collect()
    assert {row[:4]: row.approx_roc_auc for row in rows} == pytest.approx(
        exact_auc, abs=0.0014
    )
