import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id

from riskpanel.operators.ordering import add_ranks, add_running_sums
from riskpanel.operators.profiling import describe
from riskpanel.operators.quantiles import (
    compute_column_medians,
    compute_exact_quantiles,
)
from tests.builders import INF, NAN, collect_by_key, make_df


@pytest.fixture(params=["one window", "slices"])
def either_way(request, as_if_huge):
    if request.param == "slices":
        as_if_huge(task_rows=50)


@pytest.fixture
def skewed():
    """Return skewed data: one group has most of the rows, and about half the scores are tied."""
    rng = np.random.default_rng(0)
    return pd.DataFrame(
        {
            "id": np.arange(900),
            "team": rng.choice(list("abc"), 900, p=[0.9, 0.098, 0.002]),
            "score": np.where(rng.random(900) < 0.5, 0.5, rng.random(900)),
            "amount": rng.integers(0, 4, 900),
        }
    )


def to_spark_df(spark, table):
    return make_df(
        spark,
        "id long, team string, score double, amount long",
        table.to_dict("records"),
    )


def test_ranks_are_exact(spark, either_way, skewed):
    orderings = {"down": [desc("score"), "id"], "up": ["amount", "id"]}
    result = (
        add_ranks(to_spark_df(spark, skewed), ["team"], orderings)
        .toPandas()
        .sort_values("id")
    )
    by_team = skewed.groupby("team")
    assert list(result.down) == list(
        by_team.score.rank(method="first", ascending=False)
    )
    assert list(result.up) == list(by_team.amount.rank(method="first"))
    assert list(result.group_size) == list(by_team.id.transform("size"))


def test_running_sums_are_exact(spark, either_way, skewed):
    sum_specs = {"so_far": "amount"}, {"total": "amount"}
    result = add_running_sums(
        to_spark_df(spark, skewed), ["team"], ["score", "id"], *sum_specs
    ).toPandas()
    amounts_by_team = skewed.sort_values(["score", "id"]).groupby("team").amount
    assert list(result.sort_values("id").so_far) == list(
        amounts_by_team.cumsum().sort_index()
    )
    assert list(result.sort_values("id").total) == list(
        amounts_by_team.transform("sum").sort_index()
    )


def test_tied_scores_are_spread_across_partitions(spark, settings):
    settings("spark.riskpanel.maxRowsPerTask", 500)
    ranked_df = add_ranks(
        spark.range(6000).withColumn("score", lit(1)), [], {"n": ["score", "id"]}
    )
    assert ranked_df.where("n <> id + 1").count() == 0
    partition_sizes = (
        ranked_df.groupBy(spark_partition_id()).count().toPandas()["count"]
    )
    assert partition_sizes.max() < 1000


def test_quantiles_are_exact(spark, either_way, skewed):
    probabilities = {"least": 0.0, "third": 1 / 3, "p90": 0.9, "most": 1.0}
    quantiles_df = compute_exact_quantiles(
        to_spark_df(spark, skewed), ["team"], "score", probabilities
    )
    for team, *actual in quantiles_df.collect():
        expected = np.quantile(
            skewed.score[skewed.team == team], list(probabilities.values())
        )
        np.testing.assert_allclose(actual, expected)


@pytest.mark.parametrize(
    "sample_rows", [1000, 3], ids=["good brackets", "missed brackets"]
)
def test_medians_are_exact_for_dense_sparse_and_all_null_columns(
    spark, monkeypatch, sample_rows
):
    monkeypatch.setattr("riskpanel.operators.quantiles._SAMPLE_ROWS", sample_rows)
    df = spark.range(5000).selectExpr(
        "exp(sin(id) * 9) AS wide",
        "int(id % 2) AS flag",
        "try_element_at(array(1D, 2D, 3D, 10D), int(id) + 1) AS few",
        "double(NULL) AS absent",
    )
    expected = {"wide": df.toPandas().wide.median(), "flag": 0.5, "few": 2.5}
    assert compute_column_medians(df, df.columns) == pytest.approx(expected, rel=1e-14)


def test_profile_distinguishes_missing_infinite_and_nearly_equal_values(spark):
    prices = [0.0, -0.0, 3.0, NAN, None, -INF]
    large_ints = [2**60, 2**60 + 1, None, None, None, None]
    schema = "name string, price double, big long, no double"
    df = make_df(spark, schema, zip("bbaacd", prices, large_ints))
    profile = collect_by_key(describe(df, df.columns), "column_name")
    assert profile["price"][1:6] == (3, 2, 1, 2, 1)
    assert profile["price"].p75 == 1.5
    assert profile["big"].distinct_count == 2
    assert profile["no"][1:6] == (0, 6, 0, 0, None)
    assert (profile["name"].top_value, profile["name"].top_count) == ("a", 2)
