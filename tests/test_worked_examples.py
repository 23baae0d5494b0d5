"""Tests on small market datasets with hand-computed results, independent of the SQL statements."""

import pytest

from riskpanel.plans import backtests, evaluation, features, ranking
from tests.builders import (
    collect_by_key,
    write_data_folder,
    day,
    make_price_history,
    model,
    make_stump,
)

CORE_INDICES = [("^M", "Market", "m", "nifty50"), ("^W", "Wide", "m", "nifty100")]
CORE_INDICES += [("^V", "Fear", "v", "indiavix"), ("^S", "Ores", "s", "ores")]
FEBRUARY_START_DAY = 31


def make_listings(*symbols, industry="Ores"):
    return [
        (row_id, f"{symbol} Ltd", industry, symbol)
        for row_id, symbol in enumerate(symbols)
    ]


def get_row(df, ticker, day_offset):
    (row,) = df.where(
        f"yf_ticker = '{ticker}' AND date = '{day(day_offset)}'"
    ).collect()
    return row


@pytest.fixture(scope="module")
def short_market(tmp_path_factory):
    """Write 21 sessions. In the last, all stocks gain 50%, the market 10% and the sector 25%."""
    return write_data_folder(
        tmp_path_factory.mktemp("short"),
        stock_bars=[
            bar
            for ticker in ("A.NS", "B.NS", "X")
            for bar in make_price_history(ticker, [10] * 20 + [15])
        ],
        index_bars=[
            *make_price_history("^M", [100] * 20 + [110]),
            *make_price_history("^V", [20] * 20 + [25]),
            *make_price_history("^S", [40] * 20 + [50])[::2],
        ],
        core_indices=CORE_INDICES,
        constituents=make_listings("A", "B"),
        sector_map=[("Ores", "^S")],
    )


def test_market_context(spark, short_market):
    row = get_row(features.market_context(spark, short_market), "A.NS", 20)
    assert (row.nifty50_close, row.nifty50_return_20d) == (110, pytest.approx(0.1))
    assert row.nifty50_close_to_ma_20 == pytest.approx(110 / 100.5 - 1)
    assert row.nifty50_daily_volatility_20d == pytest.approx(0.1 / 20**0.5)
    assert (row.vix_above_20_flag, row.vix_above_25_flag, row.vix_20d_change) == (
        1,
        0,
        0.25,
    )
    assert (row.nifty100_close, row.nifty50_return_60d, row.nifty50_uptrend_flag) == (
        None,
        None,
        0,
    )


def test_sector_context_does_not_forward_fill_missing_sessions(spark, short_market):
    df = features.sector_context(spark, short_market)
    last_row = get_row(df, "A.NS", 20)
    assert last_row.sector_proxy_name == "ores"
    assert (last_row.sector_return_1d, last_row.sector_return_20d) == (0.25, None)
    assert (
        get_row(df, "A.NS", 19).sector_close
        is get_row(df, "X", 20).sector_close
        is None
    )


def test_forward_excess_returns(spark, short_market):
    row = get_row(features.forward_excess_returns(spark, short_market), "A.NS", 0)
    assert row.future_excess_return_20d_vs_nifty50 == pytest.approx(0.4)
    assert (row.future_excess_return_20d_vs_sector, row.future_sector_close_20d) == (
        0.25,
        50,
    )
    assert (row.future_excess_return_5d_vs_nifty50, row.future_sector_return_5d) == (
        0,
        None,
    )


def test_index_features_wide_pivots_any_number_of_indices(spark, tmp_path):
    core_indices = [(f"^{i}", "Name", "sector", f"i{i}") for i in range(201)]
    data_dir = write_data_folder(
        tmp_path,
        core_indices=core_indices,
        index_bars=make_price_history("^200", [4, 5]),
    )
    row = collect_by_key(features.index_features_wide(spark, data_dir), "date")[day(1)]
    assert (len(row), row.i200_return_1d, row.i0_close) == (2 + 201 * 12, 0.25, None)
    assert (
        len(features.index_features_wide(spark, data_dir, prefixes=("i7",)).columns)
        == 2 + 12
    )


@pytest.fixture(scope="module")
def scored_market(tmp_path_factory):
    """Write five stocks in a flat market, scored on 1 January and 1 February.

    Scores run from A (highest outperform, lowest downside probability) to E (the reverse), except
    that A and B swap in February. Each stock's entire return occurs on the day after scoring.
    """
    monthly_returns = {
        "A": (0.25, 0),
        "B": (0.125, 0.5),
        "C": (0, 0),
        "D": (0, 0),
        "E": (-0.25, -0.5),
    }
    bars, scores = [], []
    for ticker, (jan_return, feb_return) in monthly_returns.items():
        jan_close = 64 * (1 + jan_return)
        bars += make_price_history(
            ticker, [64] + [jan_close] * 31 + [jan_close * (1 + feb_return)] * 20
        )
    for day_offset, ranked_tickers in ((0, "ABCDE"), (FEBRUARY_START_DAY, "BACDE")):
        for ticker, outperform_prob in zip(
            ranked_tickers, (0.875, 0.75, 0.5, 0.25, 0.125)
        ):
            scores.append(
                (len(scores), day(day_offset), ticker, "outperform", outperform_prob)
            )
            scores.append(
                (len(scores), day(day_offset), ticker, "downside", 1 - outperform_prob)
            )
    tables = {
        "stock_bars": bars,
        "index_bars": make_price_history("^M", [100] * 52),
        "model_scores": scores,
    }
    return write_data_folder(
        tmp_path_factory.mktemp("scored"), core_indices=CORE_INDICES, **tables
    )


def test_labelled_scores(spark, scored_market):
    rows = evaluation.labelled_scores(spark, scored_market).collect()
    assert len(rows) == 20
    assert {(r.model, r.split, r.purged) for r in rows} == {
        ("random_forest", "valid", True)
    }
    assert sorted((r.target, r.yf_ticker, r.date.month) for r in rows if r.label) == [
        ("downside", "E", 1),
        ("downside", "E", 2),
        ("outperform", "A", 1),
        ("outperform", "B", 1),
        ("outperform", "B", 2),
    ]


def test_select_threshold(spark, scored_market):
    df = evaluation.select_threshold(spark, scored_market).where(
        "threshold_name = 'best_f1'"
    )
    # Downside: positives score 0.875 and no negative scores above 0.75.
    # Outperform: one of the four scores above 0.5 is a false positive.
    assert {
        (row.target, row.threshold_pct, round(row.f1, 9)) for row in df.collect()
    } == {
        ("downside", 76, 1),
        ("outperform", 51, round(6 / 7, 9)),
    }


def test_group_summary_and_paired_spread(spark, scored_market):
    predicate = (
        "scheme = 'opportunity_quintile' AND evaluation_period = '2024 Validation'"
    )
    groups = collect_by_key(
        backtests.group_summary(spark, scored_market).where(predicate), "group_name"
    )
    top_quintile = groups["Q1"]
    bottom_quintile = groups["Q5"]
    assert (
        top_quintile.months_present,
        top_quintile.future_return,
        top_quintile.outperform_rate,
    ) == (2, 37.5, 100)
    assert (bottom_quintile.worst_path_return, bottom_quintile.downside_10pct_rate) == (
        -37.5,
        100,
    )
    assert groups["Q2"].positive_excess_month_rate == 50
    spread = collect_by_key(
        backtests.paired_spread(spark, scored_market).where(predicate), "metric"
    )
    assert spread["future_return"][3:7] == (2, 75, 75, 100)


def test_portfolio_turnover(spark, scored_market):
    df = backtests.portfolio_turnover(spark, scored_market, cost_rate=0.125)
    actual = {
        r[:3:2]: r[3:] for r in df.where("scheme = 'opportunity_quintile'").collect()
    }
    assert actual[day(0), "Q1"] == (1, 1, 0, 1, 0.25, 0.125)
    assert actual[day(FEBRUARY_START_DAY), "Q1"] == (1, 1, 1, 2, 0.5, 0.25)
    assert actual[day(FEBRUARY_START_DAY), "Q5"] == (1, 0, 0, 0, -0.5, -0.5)


def test_watchlists(spark, scored_market):
    pdf = (
        ranking.watchlists(spark, scored_market)
        .where(f"date = '{day(FEBRUARY_START_DAY)}'")
        .toPandas()
    )
    tickers_by_list = (
        pdf.sort_values("list_position").groupby("list_name").yf_ticker.sum().to_dict()
    )
    assert tickers_by_list == {
        "top_opportunity": "BACDE",
        "top_risk": "EDCAB",
        "attractive": "B",
    }


@pytest.fixture(scope="module")
def long_market(tmp_path_factory):
    """Write 1,500 sessions, ending 20 sessions after 1 January.

    Prices alternate between two values through 1 January, when UP is at its higher value and DOWN
    at its lower. The forests split on the one-day return. UP then gains 25% and DOWN loses 50%.
    NEW has only 300 bars.
    """

    def make_alternating_history(
        ticker, first_price, second_price, final_price, num_bars=1500
    ):
        return make_price_history(
            ticker,
            [first_price, second_price] * (num_bars // 2 - 10) + [final_price] * 20,
            start=21 - num_bars,
        )

    forests = [
        ("outperform_forest", make_stump(0, 0.25, 0.75)),
        ("downside_forest", make_stump(0, 0.75, 0.125)),
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("long"),
        stock_bars=[
            *make_alternating_history("UP.NS", 15, 16, 20),
            *make_alternating_history("DOWN.NS", 17, 16, 8),
            *make_alternating_history("NEW.NS", 15, 16, 16, num_bars=300),
        ],
        index_bars=[
            bar
            for ticker, *_ in CORE_INDICES
            for bar in make_alternating_history(ticker, 99, 100, 100)
        ],
        core_indices=CORE_INDICES,
        constituents=make_listings("UP", "DOWN", "NEW"),
        sector_map=[("Ores", "^S")],
        move_reviews=[
            (2, day(5), "UP.NS", "later", "KEEP"),
            (1, day(5), "UP.NS", "odd", "MANUAL_REVIEW"),
        ],
        stored_models=[
            model(name, tree, features=["return_1d"]) for name, tree in forests
        ],
    )


def test_readiness_and_history_span(spark, long_market):
    panel_df = features.build_feature_panel(spark, long_market)
    assert [
        get_row(panel_df, "UP.NS", bar_number - 1480).model_ready_v1
        for bar_number in (251, 252)
    ] == [0, 1]
    reviewed_row = get_row(panel_df, "UP.NS", 5)
    new_stock_row = get_row(panel_df, "NEW.NS", 5)
    assert reviewed_row.large_move_reason == "odd"
    assert (reviewed_row.model_ready_v1, reviewed_row.model_ready_v1_clean) == (1, 0)
    assert (
        new_stock_row.is_limited_history,
        new_stock_row.sector_features_ready,
        new_stock_row.model_ready_v1,
    ) == (1, 1, 0)
    history_span = (
        new_stock_row.stock_history_rows,
        new_stock_row.stock_history_start_date,
        new_stock_row.stock_history_end_date,
    )
    assert history_span == (300, day(-279), day(20))


def test_historical_backtest_rounds_tier_sizes_down(spark, long_market):
    df = backtests.historical_backtest(spark, long_market).where(
        "evaluation_period = 'All'"
    )
    excess_returns = collect_by_key(
        df.where("months_present = 1"), "opportunity_risk_class", "excess_return"
    )
    assert excess_returns == {
        "Balanced Opportunity": 25,
        "Unfavourable Risk-Reward": -50,
    }
