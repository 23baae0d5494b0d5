"""Fixtures for inspecting a job's checkpoints and physical plans."""

import pytest

from riskpanel.sources.workspace import get_checkpoint_root


@pytest.fixture
def checkpoints(spark, monkeypatch):
    """Record the columns of each DataFrame checkpointed during the test."""
    get_checkpoint_root(spark)
    df_class = type(spark.range(0))
    checkpointed_columns = []
    original_checkpoint = df_class.checkpoint

    def spy_checkpoint(df, *args):
        checkpointed_columns.append(df.columns)
        return original_checkpoint(df, *args)

    monkeypatch.setattr(df_class, "checkpoint", spy_checkpoint)
    return checkpointed_columns


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain
