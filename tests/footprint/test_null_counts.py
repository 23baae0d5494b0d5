from riskpanel.operators.profiling import count_nulls
from tests.builders import NAN, make_df


def test_count_nulls_groups_by_null_pattern(spark, plan_of):
    df = make_df(
        spark, "a double, b string", [(1, None), (NAN, None), (None, "x"), (2, "")]
    )
    counts = count_nulls(df, ["a", "b"])
    assert "hashpartitioning(gaps" in plan_of(counts)
    assert sorted(counts.collect()) == [("a", 4, 1), ("b", 4, 2)]
