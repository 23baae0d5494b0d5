"""Spark session setup and accessors for the library's session configuration."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

TASK_ROWS_SETTING = "spark.riskpanel.maxRowsPerTask"
BROADCAST_ROWS_SETTING = "spark.riskpanel.maxBroadcastRows"
PERIOD_DAYS_SETTING = "spark.riskpanel.periodDays"
TICKER_BUCKETS_SETTING = "spark.riskpanel.tickerBuckets"

_METHOD_BYTES_SETTING = "spark.sql.codegen.hugeMethodLimit"


def session_builder(app_name: str = "riskpanel") -> SparkSession.Builder:
    """Return a session builder tuned for these jobs. The settings do not affect results."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Jobs have most stages in common, so let them reuse compiled code from the codegen cache.
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.sql.codegen.useIdInClassName", "false")
    )


def prepare_for_wide_rows(spark: SparkSession) -> None:
    """Cap generated method size at the JVM's JIT limit, unless a limit is already configured.

    Whole-stage codegen over about 80 columns exceeds 8,000 bytes of bytecode, which the JVM never
    JIT-compiles. With this limit, Spark falls back to per-operator codegen for such stages.
    """
    if spark.conf.get(_METHOD_BYTES_SETTING, None) is None:
        spark.conf.set(_METHOD_BYTES_SETTING, "8000")


def max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may sort."""
    return int(spark.conf.get(TASK_ROWS_SETTING, "500000"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a lookup table."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, "500000"))


def get_table_partitioning(spark: SparkSession) -> tuple[int, int]:
    """Return the days per period and ticker bucket count used to partition new stored tables."""
    period_days = spark.conf.get(PERIOD_DAYS_SETTING, "122")
    return int(period_days), int(spark.conf.get(TICKER_BUCKETS_SETTING, "1"))


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int = 8
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Small reports use only a few cores each, so running them concurrently improves utilization.
    The first failure is raised after running actions finish; pending actions are cancelled.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        wrapped_actions = [
            inheritable_thread_target(spark)(action) for action in actions
        ]
        return list(pool.map(lambda action: action(), wrapped_actions))
