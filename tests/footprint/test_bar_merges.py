from riskpanel.streaming import bars
from tests.builders import make_delivery, make_df


def test_merge_bars_skips_deduplication_when_table_is_empty(spark, plan_of):
    newer_df, older_df = (
        make_df(spark, "stock_bars", [make_delivery("A.NS", 0, n, n)]) for n in (2, 1)
    )
    initial_load = bars._merge_bars(newer_df.limit(0), older_df)
    assert (
        "Exchange" not in plan_of(initial_load)
        and initial_load.collect() == older_df.collect()
    )
    assert bars._merge_bars(newer_df, older_df).collect() == newer_df.collect()
