from riskpanel.streaming import bars
from tests.builders import make_df, make_price_history


def test_deliveries_are_repartitioned_by_row_count_before_deduplication(
    spark, as_if_huge, plan_of
):
    attributes_df = bars._extract_delivery_attributes(
        make_df(spark, "stock_bars", make_price_history("A.NS", [1.0] * 150) * 2)
    )
    assert bars._deduplicate_deliveries(attributes_df).count() == 150
    as_if_huge(task_rows=1)
    shuffle_plan = plan_of(bars._deduplicate_deliveries(attributes_df)).partition(
        "Exchange"
    )[2]
    assert ", 300)" in shuffle_plan and "Aggregate" not in shuffle_plan
