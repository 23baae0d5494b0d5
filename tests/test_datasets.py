import json

import pyarrow.compute as pc
import pytest

from riskpanel.checks import DataCheckError
from riskpanel.models.preprocessing import Preprocessing
from riskpanel.operators import screening, splits
from riskpanel.operators.dictionary import describe_column
from riskpanel.plans import backtests, datasets, features_sql
from tests.builders import collect_by_key, day, make_df
from tests.duck import run_sql


def test_purge_flags_trailing_dates_across_tickers_and_reports_short_splits(spark):
    day_offsets = [*range(-25, 0), -1, *range(20), 400]
    df = make_df(spark, "date date", [(day(offset),) for offset in day_offsets])
    purge_plan = splits.build_purge_plan(df)
    assert purge_plan.unusable == ["valid"]
    split_by_date = collect_by_key(
        splits.add_split(df, purge_plan).where("NOT purged"), "date", "split"
    )
    assert split_by_date == {
        **{day(offset): "train" for offset in range(-25, -20)},
        day(400): "test",
    }


@pytest.mark.parametrize(
    ("features", "problem"),
    [
        (["x", "absent"], "lacks the columns absent"),
        (["x", "x"], "repeated"),
        (["future_x"], "leaking"),
        (["name"], "non_numeric"),
        (["model_ready_v1"], "control_flag"),
    ],
)
def test_unsafe_model_features_are_rejected(spark, features, problem):
    panel_df = make_df(
        spark, "x double, future_x double, name string, model_ready_v1 int", []
    )
    with pytest.raises(DataCheckError, match=problem):
        screening.require_safe_features(panel_df, features)


@pytest.mark.parametrize(
    ("valid_start", "rows", "problem"), [(5, 2, "overlap"), (6, 3, "2/3 rows")]
)
def test_overlapping_or_incomplete_splits_are_rejected(
    spark, valid_start, rows, problem
):
    audit_df = make_df(
        spark,
        "split_method string, split string, start_date date, end_date date,"
        " row_count long, removed_rows long",
        [
            ("purged", "train", day(0), day(5), 1, 0),
            ("purged", "valid", day(valid_start), day(9), 1, 0),
        ],
    )
    with pytest.raises(DataCheckError, match=problem):
        splits.check_split_audit(audit_df, rows)


def test_preprocessing_uses_exact_medians_and_population_stddev(spark):
    df = make_df(
        spark, "x double, same double, absent double", [(x, 0.1) for x in (1, 2, 3, 10)]
    )
    preprocessing = Preprocessing.fit(df, df.columns, scaled=True)
    assert preprocessing.fill_values == [2.5, 0.1, 0]
    assert preprocessing.scales == [pytest.approx(12.5**0.5), 1, 1]


def test_data_contract_summarizes_audit(spark, tiny_data, tmp_path):
    audit_df = datasets.model_data_audit(spark, tiny_data, str(tmp_path))
    contract = json.loads((tmp_path / "data_contract.json").read_text())
    assert contract["features"] == list(screening.MODEL_FEATURES)
    assert [len(dates) for dates in contract["purged_dates"].values()] == [20, 20]
    assert len(contract["splits"]) == audit_df.count() == 6
    assert spark.read.csv(str(tmp_path / "features"), header=True).count() == 79


def test_data_dictionary_covers_all_panel_columns_with_exact_counts(spark, tiny_data):
    panel_pdf = run_sql(tiny_data, features_sql.TARGET_PANEL_SQL).to_pandas()
    entries = collect_by_key(datasets.panel_dictionary(spark, tiny_data), "column_name")
    assert all(row.purpose and row.in_panel for row in entries.values())
    assert (
        len({row.description for row in entries.values()} - {None})
        == len(entries)
        == 197
    )
    assert (
        entries["nifty50_return_5d"].description
        == "The 5-bar relative change of the market index"
    )
    assert describe_column("return_of_the_day") is None
    assert {
        name: row.missing_count for name, row in entries.items()
    } == panel_pdf.isna().sum().to_dict()
    for name in (
        "date",
        "industry",
        "close",
        "volume",
        "return_5d",
        "target_return_bucket_20d",
    ):
        assert entries[name].distinct_count == panel_pdf[name].nunique()


def test_eligibility_funnel_details_match_counts_for_explain_date(
    spark, tiny_data, tmp_path
):
    funnel_df = backtests.eligibility_funnel(
        spark, tiny_data, str(tmp_path), explain_date=day(800)
    )
    counts = collect_by_key(funnel_df, "date")[day(800)]
    excluded_df, missing_df = (
        spark.read.csv(str(tmp_path / name), header=True)
        for name in ("excluded_stocks", "missing_outcomes")
    )
    assert excluded_df.count() == counts.total_stocks - counts.eligible > 0
    missing_counts = collect_by_key(missing_df, "column_name", "missing_count")
    assert int(missing_counts["future_nifty50_return_20d"]) == counts.missing_benchmark


def test_spreads_must_match_expected_values_within_tolerance(spark):
    def make_spreads_df(*values):
        schema = (
            "evaluation_period string, scheme string, metric string, mean_spread double"
        )
        return make_df(
            spark, schema, [("test", "v2", str(i), v) for i, v in enumerate(values)]
        )

    backtests.check_spreads(make_spreads_df(1.0, 2.0), make_spreads_df(1.09))
    for expected_df in (make_spreads_df(1.11), make_spreads_df(1.0, 2.0, 3.0)):
        with pytest.raises(DataCheckError, match="expected values"):
            backtests.check_spreads(make_spreads_df(1.0, 2.0), expected_df)
