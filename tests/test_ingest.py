import datetime as dt

import pyarrow.parquet as pq
import pytest

from riskpanel.checks import DataCheckError, require_same_rows
from riskpanel.operators.bars import get_latest_bars
from tests.builders import INF, NAN, make_delivery, make_df

HEADER = "Date,Open,High,Low,Close,Volume"


def test_dedup_takes_all_columns_from_latest_fetched_record(spark):
    replayed_bar = make_delivery("REPLAYED", 0, 7.0)
    raw_bars = [
        make_delivery("LATE", 0, 2.0, hours_late=5, bar_id=1, volume=None),
        make_delivery("LATE", 0, 1.0, bar_id=2),
        make_delivery("TIED", 0, 4.0, bar_id=4),
        make_delivery("TIED", 0, 3.0, bar_id=3),
        make_delivery("ODD", 0, -1.0, open=NAN, high=INF, low=-INF),
        make_delivery("UNDATED", None),
        replayed_bar,
        replayed_bar,
    ]
    latest_df = get_latest_bars(make_df(spark, "stock_bars", raw_bars))
    assert sorted(
        latest_df.select(
            "yf_ticker", "open", "high", "low", "close", "volume"
        ).collect()
    ) == [
        ("LATE", 2, 2, 2, 2, None),
        ("ODD", None, None, None, -1, 100),
        ("REPLAYED", 7, 7, 7, 7, 100),
        ("TIED", 4, 4, 4, 4, 100),
    ]


def make_price_files_df(spark, *csv_contents):
    rows = [
        (file_id, f"{file_id}.csv", "A", content)
        for file_id, content in enumerate(csv_contents)
    ]
    return make_df(spark, "price_files", rows)


@pytest.mark.parametrize(
    "changed", [[(None, 1), (2, 2)], [(1, None), (2, 2), (2, 2)], []]
)
def test_require_same_rows_raises_on_mismatch(spark, changed):
    original_df = make_df(spark, "a int, b int", [(1, None), (2, 2)])
    changed_df = make_df(spark, "a int, b int", changed)
    with pytest.raises(DataCheckError, match="the copy"):
        require_same_rows(original_df, original_df, changed_df, what="the copy")
