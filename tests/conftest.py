import os
from pathlib import Path

import pytest

from riskpanel.session import BROADCAST_ROWS_SETTING, TASK_ROWS_SETTING, session_builder


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("riskpanel-tests")
        .master("local[*]")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.executorEnv.OMP_NUM_THREADS", "1")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(data_root):
    """Path to a small edge-case dataset with nulls, duplicate rows and duplicate keys."""
    if not (data_root / "odd").exists():
        pytest.skip("TEST_DATA_DIR has no folder odd")
    return str(data_root / "odd")


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_values.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def as_if_huge(settings):
    """Lower the task size and broadcast thresholds so small inputs take large-input code paths."""

    def lower_thresholds(task_rows):
        settings(TASK_ROWS_SETTING, task_rows)
        settings(BROADCAST_ROWS_SETTING, 0)
        settings("spark.sql.autoBroadcastJoinThreshold", -1)

    return lower_thresholds
