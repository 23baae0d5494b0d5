from riskpanel.operators.quality import count_delivery_defects
from tests.builders import make_delivery, make_df, make_price_history


def test_deliveries_are_repartitioned_by_row_count_before_aggregation(
    spark, as_if_huge, plan_of
):
    dated = make_price_history("A.NS", [1.0] * 294)
    undated = [make_delivery("A.NS", None) for _ in range(2)]
    df = make_df(
        spark,
        "stock_bars",
        [*dated, dated[0], make_delivery("A.NS", 1, 0.0), *undated * 2],
    )
    (defect_counts,) = count_delivery_defects(df).collect()
    assert defect_counts == ("A.NS", 300, 4, 294, 2, 3, 0, 5, "FLAG_DUPLICATES")
    as_if_huge(task_rows=1)
    first_shuffle = plan_of(count_delivery_defects(df)).rpartition("Exchange")[2]
    assert ", 300)" in first_shuffle and "Aggregate" not in first_shuffle
