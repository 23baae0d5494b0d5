from collections import Counter

import pytest

from riskpanel.checks import DataCheckError
from riskpanel.functions import classes
from riskpanel.functions.frames import with_columns
from riskpanel.operators import backtest, ranking
from riskpanel.plans.ranking import (
    classification_audit,
    cross_section_checks,
    score_archive_checks,
)
from riskpanel.sources.stored_table import StoredTable
from tests.builders import (
    NAN,
    collect_by_key,
    write_data_folder,
    day,
    make_delivery,
    make_df,
)

SCORES_SCHEMA = (
    "date date, yf_ticker string, prediction_ready boolean,"
    " outperform_probability double, downside_probability double"
)


def make_ranked_universe(
    spark, num_ready=90, num_unready=10, risk_follows_opportunity=True
):
    rows = []
    for i in range(num_ready + num_unready):
        outperform_prob = 0.7 - 0.004 * i
        downside_prob = (
            outperform_prob if risk_follows_opportunity else 1 - outperform_prob
        )
        is_ready = i < num_ready
        rows.append(
            (
                day(0),
                f"S{i:03}",
                is_ready,
                outperform_prob,
                downside_prob if is_ready else NAN,
            )
        )
    return ranking.rank_stocks(make_df(spark, SCORES_SCHEMA, rows))


def count_by_column(rows, column):
    return Counter(row[column] for row in rows)


def test_risk_band_lower_bounds_are_inclusive(spark):
    expected = [
        (0.399999, "Low Risk"),
        (0.40, "Watch Risk"),
        (0.469999, "Watch Risk"),
        (0.47, "High Risk"),
        (0.509999, "High Risk"),
        (0.51, "Very High Risk"),
        (NAN, "Unavailable"),
        (None, "Unavailable"),
    ]
    df = make_df(spark, "p double, band string", expected)
    assert df.filter(f"band <=> {classes.risk_band('p')}").count() == len(expected)


def test_classify_buckets_ready_stocks_and_marks_others_unranked(spark):
    rows = ranking.classify(make_ranked_universe(spark)).collect()
    unranked_counts = {classes.UNRANKED: 10}
    assert count_by_column(rows, "opportunity_tier") == {
        **dict(zip(classes.OPPORTUNITY_TIERS, (18, 27, 45))),
        **unranked_counts,
    }
    quintile_counts = dict.fromkeys(classes.RISK_QUINTILES, 18)
    assert (
        count_by_column(rows, "downside_risk_quintile")
        == quintile_counts | unranked_counts
    )
    assert (
        count_by_column(rows, "relative_downside_risk")
        == dict.fromkeys(classes.RISK_HALVES, 45) | unranked_counts
    )
    assert count_by_column(rows, "v2_class") == {
        "High Opportunity / High Risk": 18,
        "Caution": 27,
        "Low Opportunity / Lower Risk": 45,
        "Limited Confidence - Review": 10,
    }
    unready_values = {
        (r.outperform_rank, r.downside_risk_band)
        for r in rows
        if not r.prediction_ready
    }
    assert unready_values == {(None, "Unavailable")}


def test_classify_with_inversely_correlated_risk_and_opportunity(spark):
    rows = ranking.classify(
        make_ranked_universe(spark, 90, 0, risk_follows_opportunity=False)
    ).collect()
    assert count_by_column(rows, "v2_class") == {
        "Attractive Risk-Reward": 18,
        "Balanced Opportunity": 27,
        "Unfavourable Risk-Reward": 45,
    }


@pytest.mark.parametrize(("generous", "sizes"), [(True, (2, 3, 4)), (False, (1, 3, 5))])
def test_fractional_tier_cutoffs_round_up_or_down(spark, generous, sizes):
    rows = ranking.classify(make_ranked_universe(spark, 9, 0), generous).collect()
    assert count_by_column(rows, "opportunity_tier") == dict(
        zip(classes.OPPORTUNITY_TIERS, sizes)
    )


def test_rank_ties_are_broken_by_ticker(spark):
    scores_df = make_df(
        spark,
        SCORES_SCHEMA,
        [(day(0), ticker, True, 0.5, 0.5) for ticker in ("b", "a", "Z")],
    )
    ranks = collect_by_key(
        ranking.rank_stocks(scores_df), "yf_ticker", "downside_risk_rank"
    )
    assert ranks == {"Z": 1, "a": 2, "b": 3}


@pytest.mark.parametrize(
    "damage",
    [
        {"outperform_rank": "IF(outperform_rank = 2, 1, outperform_rank)"},
        {"outperform_rank": "IF(outperform_rank IN (3, 5), 4, outperform_rank)"},
        {"downside_risk_rank": "coalesce(downside_risk_rank, 91)"},
        {"downside_probability": "downside_probability * 2"},
    ],
)
def test_invalid_ranks_are_rejected(spark, damage):
    classified_df = ranking.classify(make_ranked_universe(spark))
    ranking.require_valid_ranks(classified_df)
    with pytest.raises(DataCheckError, match="unique ranks"):
        ranking.require_valid_ranks(with_columns(classified_df, damage))


def test_every_archived_date_passes_cross_section_checks(spark, tiny_data):
    assert set(
        collect_by_key(
            cross_section_checks(spark, tiny_data), "date", "passed"
        ).values()
    ) == {True}


def make_score_rows(day_offset, ticker, probability=0.5, first_id=0):
    return [
        (first_id + i, day(day_offset), ticker, target, probability)
        for i, target in enumerate(("outperform", "downside"))
    ]


def test_audit_rerun_overwrites_only_dates_in_its_input(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    initial_scores = [*make_score_rows(0, "A"), *make_score_rows(1, "A", first_id=2)]
    classification_audit(
        spark,
        write_data_folder(tmp_path / "1", model_scores=initial_scores),
        output_dir,
    )
    rerun_data_dir = write_data_folder(
        tmp_path / "2", model_scores=make_score_rows(1, "B")
    )
    classification_audit(spark, rerun_data_dir, output_dir)
    audit_df = StoredTable.open(spark, f"{output_dir}/audit").read()
    assert sorted(audit_df.select("date", "yf_ticker").collect()) == [
        (day(0), "A"),
        (day(1), "B"),
    ]


def test_strict_archive_checks_report_failed_rules(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        model_scores=make_score_rows(0, "A", 1.5),
        stock_bars=[make_delivery("A", 0)],
    )
    assert not score_archive_checks(spark, data_dir, expected_stocks=1).first().passed
    with pytest.raises(
        DataCheckError, match="bad_probabilities = 2; scored_stocks = 1, not 3"
    ):
        score_archive_checks(spark, data_dir, strict=True, expected_stocks=3)


def test_rebalance_moves_to_next_date_when_first_has_too_few_stocks(spark):
    stock_count_by_day = {0: 7, 1: 8, 2: 9, 31: 1}
    rows = [
        (day(offset),)
        for offset, stock_count in stock_count_by_day.items()
        for _ in range(stock_count)
    ]
    rebalance_df = backtest.filter_to_rebalance_dates(make_df(spark, "date date", rows))
    assert count_by_column(rebalance_df.collect(), "date") == {day(1): 8, day(31): 1}
