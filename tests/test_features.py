import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskpanel.functions.frames import with_columns
from riskpanel.operators import features, panel, targets
from riskpanel.operators.bars import get_latest_bars
from riskpanel.operators.rolling import Smoothed, TrailingWindow, ForwardWindow
from riskpanel.plans.features import index_features_wide
from riskpanel.plans.inputs import load_panel_inputs
from tests.builders import (
    NAN,
    write_data_folder,
    day,
    make_delivery,
    make_df,
    make_price_history,
    collect_in_date_order,
    random_walk,
)
from tests.duck import assert_same_table

TRAILING_FAMILIES = (
    features.RETURNS,
    features.VOLATILITY,
    features.DRAWDOWNS,
    features.TREND,
    features.RSI,
    features.RANGES,
    features.VOLUME,
)
AGGREGATES = {
    "mean": np.mean,
    "min": np.min,
    "max": np.max,
    "stddev": lambda x: np.std(x, ddof=1),
}

values = st.one_of(st.floats(-1e3, 1e3), st.integers(0, 2).map(float), st.just(NAN))
HISTORIES_STRATEGY = st.lists(
    st.lists(values, min_size=1, max_size=25), min_size=1, max_size=4
)


def concatenate_series(histories):
    return np.concatenate(histories), np.concatenate(
        [np.arange(1, len(series) + 1) for series in histories]
    )


@settings(deadline=None, database=None)
@given(HISTORIES_STRATEGY, st.sampled_from(list(AGGREGATES)), st.integers(2, 9))
def test_rolling_windows_match_brute_force(histories, aggregate, window_size):
    def aggregate_window(series, start):
        window = series[max(start, 0) : start + window_size]
        return AGGREGATES[aggregate](window) if len(window) == window_size else NAN

    for window_cls, offset in ((TrailingWindow, 1 - window_size), (ForwardWindow, 1)):
        expected = [
            aggregate_window(series, i + offset)
            for series in histories
            for i in range(len(series))
        ]
        actual = window_cls(aggregate, "x", window_size).compute(
            *concatenate_series(histories)
        )
        np.testing.assert_allclose(actual, expected, atol=1e-9)


@settings(deadline=None, database=None)
@given(HISTORIES_STRATEGY)
def test_exponential_smoothing_matches_recursive_definition(histories):
    expected = []
    for series in histories:
        average, num_observed, gap = 0.0, 0, 0
        for value in series:
            if np.isnan(value):
                gap += 1
            else:
                decay = (2 / 3) ** (gap + 1) if num_observed else 0
                average = (decay * average + value / 3) / (decay + 1 / 3)
                num_observed = num_observed + 1
                gap = 0
            expected.append(average if num_observed >= 3 else NAN)
    np.testing.assert_allclose(
        Smoothed("x", 3).compute(*concatenate_series(histories)), expected, atol=1e-9
    )


def table_of(spark, raw_bars, *families):
    return features.build_feature_table(
        get_latest_bars(make_df(spark, "stock_bars", raw_bars)), *families
    )


def test_constant_price_has_zero_volatility_and_trend_after_extreme_outlier(spark):
    bars = make_price_history("A", [1e30] + [0.1] * 210)
    rows = (
        table_of(spark, bars, features.VOLATILITY, features.TREND)
        .orderBy("date")
        .collect()
    )
    assert (rows[18].ma_20, rows[18].above_ma_20) == (None, 0)
    assert (rows[-1].daily_volatility_20d, rows[-1].daily_volatility_60d) == (0, 0)
    assert rows[-1].ma_200 == pytest.approx(0.1)
    assert rows[-1][-5:] == (0, 0, 0, 0, 0)


def test_rsi_is_null_without_losses_and_zero_without_gains(spark):
    bars = [
        *make_price_history("UP", range(1, 18)),
        *make_price_history("DOWN", range(18, 1, -1)),
    ]
    rsi_df = table_of(spark, bars, features.RSI)
    assert (
        collect_in_date_order(rsi_df.filter("yf_ticker = 'UP'"), "rsi_14")
        == [None] * 17
    )
    assert (
        collect_in_date_order(rsi_df.filter("yf_ticker = 'DOWN'"), "rsi_14")
        == [None] * 14 + [0] * 3
    )


def test_division_by_zero_and_null_prices_return_null(spark):
    bars = [
        *make_price_history("A", [2.0, 0.0, 3.0, None, -3.0]),
        make_delivery("A", 5, 6.0, high=8.0, low=4.0),
    ]
    result = (
        table_of(spark, bars, features.RETURNS, features.RANGES)
        .orderBy("date")
        .toArrow()
    )
    assert result["return_1d"].to_pylist() == [None, -1, None, None, None, -3]
    assert result["log_return_1d"].null_count == 6
    assert result["true_range"].to_pylist() == [0, 2, 3, None, 0, 11]
    assert result["close_position_in_day_range"].to_pylist() == [None] * 5 + [0.5]
    assert result["large_raw_move_flag"].to_pylist() == [0, 1, 0, 0, 0, 1]


def test_features_are_independent_of_future_bars_row_order_and_batch_size(
    spark, settings
):
    bars = (
        make_price_history("A", random_walk(1, 300))
        + make_price_history("B", random_walk(2, 270))
        + make_price_history("C", [1])
    )
    past_bars = [bar for bar in bars if bar["date"] <= day(260)]
    expected = table_of(spark, past_bars, *TRAILING_FAMILIES).toArrow()
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    full_history_df = table_of(spark, bars[::-1], *TRAILING_FAMILIES)
    assert_same_table(
        full_history_df.filter(full_history_df.date <= day(260)), expected
    )


def test_event_labels_require_full_forward_window_and_reflect_price_path(spark):
    bars = [
        *make_price_history("GAP", [100.0] * 10 + [None] + [100.0] * 10),
        *make_price_history("SWING", [100.0, 89.0, 106.0] + [101.0] * 18),
        *make_price_history("UP", [100.0] + [106.0] * 20),
    ]
    labelled_df = with_columns(
        table_of(spark, bars, targets.FORWARD_PATHS), targets.EVENT_LABELS
    )
    first_day_df = labelled_df.filter(labelled_df.date == day(0)).select(
        "yf_ticker", *targets.EVENT_LABELS
    )
    assert sorted(first_day_df.collect()) == [
        ("GAP", *[None] * 8),
        ("SWING", 1, 1, 1, 1, 0, 2, "volatile_two_sided", pytest.approx(6 / 11)),
        ("UP", 1, 0, 0, 1, 1, 1, "upside_low_drawdown", None),
    ]


def test_approved_indices_are_pivoted_over_union_of_their_dates(spark, tmp_path):
    bars = [
        *make_price_history("^A", [2.0, 3.0]),
        make_delivery("^B", 2, 7.0),
        make_delivery("^UNAPPROVED", 9),
    ]
    approved_indices = [(f"^{name}", name, "Market", name.lower()) for name in "ABC"]
    wide_df = index_features_wide(
        spark,
        write_data_folder(tmp_path, index_bars=bars, core_indices=approved_indices),
    )
    assert sorted(
        wide_df.select("date", "a_return_1d", "b_close", "c_close").collect()
    ) == [
        (day(0), None, None, None),
        (day(1), 0.5, None, None),
        (day(2), None, 7, None),
    ]


def test_targets_built_from_feature_panel_match_single_pass_build(spark, tiny_data):
    inputs = load_panel_inputs(spark, tiny_data)
    two_step_df = panel.build_target_table(panel.feature_panel(inputs))
    assert_same_table(two_step_df, panel.target_panel(inputs, two_step_df.columns))
