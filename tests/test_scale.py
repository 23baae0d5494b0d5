"""Tests for large-input code paths and physical query plans."""

import re
from types import SimpleNamespace

import pytest
from riskpanel.operators.panel import feature_panel
from riskpanel.plans import backtests, datasets, features, ranking
from riskpanel.plans.inputs import (
    TargetPanelSource,
    load_panel_inputs,
    read_scores_and_outcomes,
)
from riskpanel.sources.workspace import lookup_table, get_checkpoint_root
from tests.duck import assert_same_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_training_data_scan_uses_partition_and_column_pruning(
    spark, tiny_data, plan_of
):
    labelled_panel = datasets.get_labelled_panel(
        TargetPanelSource(spark, tiny_data), ["rsi_14", "return_5d"]
    )
    plan = plan_of(
        datasets.split_rows(labelled_panel)[0]
        .filter("split = 'valid'")
        .select("rsi_14")
    )
    assert re.search(r"PartitionFilters: [^\]]*split#\d+ = valid", plan)
    assert "ReadSchema: struct<rsi_14:double>" in plan


def test_backtests_build_model_features_for_rebalance_dates_only(
    spark, tiny_data, monkeypatch
):
    original_select = TargetPanelSource.select
    feature_dfs = []

    def spy_select(source, *args):
        df = original_select(source, *args)
        feature_dfs.extend([df] * ("rsi_14" in df.columns))
        return df

    monkeypatch.setattr(TargetPanelSource, "select", spy_select)
    ranked_df = backtests._rescore_and_rank(
        TargetPanelSource(spark, tiny_data, since=backtests.BACKTEST_START), None
    )
    (feature_df,) = feature_dfs
    assert_same_table(*(df.select("date").distinct() for df in (feature_df, ranked_df)))


def test_column_pruning_and_partial_dedup_run_before_first_shuffle(
    spark, tiny_data, plan_of
):
    plan = plan_of(features.trend_features(spark, tiny_data))
    pre_shuffle_plan = plan.rpartition("Exchange")[2]
    assert "row_number(), 1, Partial" in pre_shuffle_plan
    assert "volume" not in plan
    assert (plan.count("Exchange"), plan.count("MapInArrow"), plan.count("Sort [")) == (
        2,
        1,
        3,
    )


def test_panel_is_not_shuffled_after_feature_computation(spark, tiny_data, plan_of):
    plan = plan_of(feature_panel(load_panel_inputs(spark, tiny_data)))
    assert "Exchange" not in plan.partition("MapInArrow")[0]
    assert not any(
        join in plan for join in ("SortMergeJoin", "NestedLoop", "Cartesian")
    )


def test_outcome_date_filter_is_pushed_down(spark, tiny_data, plan_of):
    plan = plan_of(read_scores_and_outcomes(spark, tiny_data)[1])
    assert plan.count("GreaterThanOrEqual(date,2024-01-01)") == 2


def test_lags_and_ranks_do_not_use_arrow_udfs(spark, tiny_data, plan_of):
    for job in (features.trailing_returns, ranking.class_transitions):
        assert "Arrow" not in plan_of(job(spark, tiny_data))


@pytest.mark.parametrize(("rows", "broadcast"), [(10, True), (11, False)])
def test_lookup_table_is_broadcast_only_within_row_limit(
    spark, settings, plan_of, rows, broadcast
):
    settings("spark.riskpanel.maxBroadcastRows", 10)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_df = spark.range(100).join(lookup_table(spark.range(rows)), "id")
    assert ("BroadcastHashJoin" in plan_of(joined_df)) == broadcast


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))
