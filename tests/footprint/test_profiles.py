from riskpanel.operators.profiling import profile_columns
from tests.builders import INF, NAN, make_df


def test_bucketed_distinct_counts_are_exact(spark, as_if_huge, plan_of):
    as_if_huge(task_rows=2)
    values = [0.0, -0.0, NAN, None, INF, -INF, *(n / 7 for n in range(1, 35))] * 2
    rows = [
        (x, [None, "", "a", "b"][n % 4], 2**60 + n, None) for n, x in enumerate(values)
    ]
    df = make_df(
        spark, "x double, text string, big bigint, empty int", rows
    ).repartition(3)
    profile = profile_columns(df)
    assert "hashpartitioning(position" in plan_of(profile) and "bucket" in plan_of(
        profile
    )
    assert sorted(profile.collect()) == [
        ("big", "bigint", 0, 0, 0, 80),
        ("empty", "int", 80, 100, 0, 0),
        ("text", "string", 20, 25, 0, 3),
        ("x", "double", 4, 5, 4, 37),
    ]
