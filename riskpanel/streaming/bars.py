"""Streaming jobs over vendor bar deliveries: current bars, feed health, alerts and indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskpanel.functions.frames import aggregate, first_per_key, project, spread
from riskpanel.functions.scalar import finite_or_null
from riskpanel.operators import features
from riskpanel.operators.bars import deduplicate_deliveries, get_undated_deliveries
from riskpanel.operators.quality import BAD_PRICE_COUNT, find_large_moves
from riskpanel.operators.rolling import add_feature_families
from riskpanel.session import run_in_parallel
from riskpanel.sources.folder import Folder
from riskpanel.sources.stored_table import StoredTable, upsert_by_key
from riskpanel.sources.tables import BAR_KEY, BAR_VALUE_TYPES, stream_table
from riskpanel.sources.workspace import prepare_job_folder
from riskpanel.streaming.runner import run_stream
from riskpanel.streaming.tails import (
    RUNNING_STATE_TYPES,
    TailWindows,
    add_incremental_features,
)

__all__ = [
    "stream_bar_upsert",
    "stream_large_move_alerts",
    "stream_latest_indicators",
    "stream_delivery_monitor",
]

INDICATOR_COLUMNS = (
    "adj_close",
    "history_days_available",
    "return_20d",
    "annualized_volatility_20d",
    "drawdown_from_252d_high",
    "adj_close_to_ma_200",
    "rsi_14",
)

_FEATURE_FAMILIES = (
    features.RETURNS,
    features.VOLATILITY,
    features.DRAWDOWNS,
    features.TREND,
)
_VERSION_COLUMNS = ("fetched_at", "bar_id")


def _create_empty_batch(stream: DataFrame) -> DataFrame:
    """Return an empty batch with the stream's schema, used to infer derived table schemas."""
    return stream.sparkSession.createDataFrame([], stream.schema)


def _merge_bars(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Merge two deduplicated sets of bars, skipping deduplication if ``stored`` is empty."""
    return (
        arrived
        if stored.isEmpty()
        else deduplicate_deliveries(stored.unionByName(arrived))
    )


def _upsert_bars(table: StoredTable, batch: DataFrame, scratch: Folder) -> DataFrame:
    """Deduplicate a batch of deliveries, upsert it into ``table`` and return the batch's bars."""
    incoming_bars = scratch.store("arrived", deduplicate_deliveries(batch))
    table.upsert(incoming_bars, _merge_bars)
    return incoming_bars


def stream_bar_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert deliveries into a table of current bars, handling late, duplicate and corrected rows.

    Deliveries without a date are quarantined in ``undated_deliveries``.
    """
    stream = stream_table(spark, data_dir, "stock_bars", files_per_batch)
    job_folder = prepare_job_folder(spark, "stream_bar_upsert", output_dir)
    bars_table = StoredTable(job_folder / "bars", stream.schema)

    def process_batch(batch: DataFrame, batch_id: int, scratch: Folder) -> None:
        undated_path = f"undated_deliveries/batch={batch_id}"
        run_in_parallel(
            spark,
            lambda: _upsert_bars(bars_table, batch, scratch),
            lambda: job_folder.write(
                undated_path, get_undated_deliveries(batch), "parquet"
            ),
        )

    run_stream(stream, job_folder, process_batch, every)
    return bars_table.read().select(*BAR_KEY, "bar_id", *BAR_VALUE_TYPES)


def _detect_alerts(bars: DataFrame) -> DataFrame:
    return find_large_moves(bars.select(*BAR_KEY, "close"))


def stream_large_move_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Alert on price moves over 20% as bars arrive, and retract alerts that no longer apply.

    A ticker's alerts can only change from its earliest date in the batch onward. They are computed
    from its tail window; older bars are read only when a correction falls outside that window.
    """
    stream = stream_table(spark, data_dir, "stock_bars", files_per_batch)
    stream = stream.select(*BAR_KEY, *_VERSION_COLUMNS, "close")
    job_folder = prepare_job_folder(spark, "stream_large_move_alerts", output_dir)
    bars_table = StoredTable(job_folder / "bars", stream.schema)
    tails_table = StoredTable(job_folder / "tails", stream.schema, date_column=None)
    tails = TailWindows(
        bars_table, tails_table, (*_VERSION_COLUMNS, "close"), look_back=1
    )
    alerts_table = StoredTable(
        job_folder / "alerts", _detect_alerts(_create_empty_batch(stream)).schema
    )

    def process_batch(batch: DataFrame, _batch_id: int, scratch: Folder) -> None:
        incoming_bars = _upsert_bars(bars_table, batch, scratch)
        working_bars = scratch.store(
            "working", tails.working_bars(incoming_bars, scratch)
        )

        def replace_revised_alerts(
            stored: DataFrame, revised_keys: DataFrame
        ) -> DataFrame:
            active_alerts = _detect_alerts(working_bars).join(
                revised_keys, list(BAR_KEY), "semi"
            )
            return stored.join(revised_keys, list(BAR_KEY), "anti").unionByName(
                active_alerts
            )

        alerts_table.upsert(
            working_bars.filter("revised").select(*BAR_KEY), replace_revised_alerts
        )
        tails.advance(working_bars)

    run_stream(stream, job_folder, process_batch, every)
    return alerts_table.read()


def stream_latest_indicators(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each stock's latest momentum and risk indicators as bars arrive.

    Tickers in a micro-batch are updated incrementally from their last year of closes and their
    stored running state, using the same formulas as the batch jobs. Late or corrected bars give
    the same result as if they had arrived on time.
    """
    stream = stream_table(spark, data_dir, "stock_bars", files_per_batch)
    stream = stream.select(*BAR_KEY, *_VERSION_COLUMNS, "adj_close")
    job_folder = prepare_job_folder(spark, "stream_latest_indicators", output_dir)
    bars_table = StoredTable(job_folder / "bars", stream.schema)
    required_columns = (*_VERSION_COLUMNS, *RUNNING_STATE_TYPES, *INDICATOR_COLUMNS)
    template_df = add_feature_families(
        _create_empty_batch(stream),
        *_FEATURE_FAMILIES,
        features.RSI,
        needed=required_columns,
    )
    tail_schema = template_df.select(*stream.columns, *RUNNING_STATE_TYPES).schema
    tails_table = StoredTable(job_folder / "tails", tail_schema, date_column=None)
    tails = TailWindows(
        bars_table,
        tails_table,
        (*_VERSION_COLUMNS, "adj_close"),
        features.SESSIONS_PER_YEAR,
    )
    indicators_table = StoredTable(
        job_folder / "indicators",
        template_df.select(*BAR_KEY, *INDICATOR_COLUMNS).schema,
        None,
    )

    def process_batch(batch: DataFrame, _batch_id: int, scratch: Folder) -> None:
        working_bars = tails.working_bars(
            _upsert_bars(bars_table, batch, scratch), scratch
        )
        working_bars = add_incremental_features(
            working_bars,
            *_FEATURE_FAMILIES,
            needed=required_columns,
            wanted=tails.is_in_tail,
        )
        working_bars = scratch.store("working", working_bars)
        latest_indicators = first_per_key(
            working_bars.select(*indicators_table.columns), ["yf_ticker"], "date DESC"
        )
        indicators_table.upsert(latest_indicators, upsert_by_key("yf_ticker"))
        tails.advance(working_bars)

    run_stream(stream, job_folder, process_batch, every)
    return indicators_table.read()


def _extract_delivery_attributes(deliveries: DataFrame) -> DataFrame:
    """Select each delivery's keys, fetch date and quality flags for the daily counts.

    The fetch date is in UTC, regardless of the session time zone.
    """
    attribute_exprs = {
        "fetch_date": "date_from_unix_date(int(floor(unix_seconds(fetched_at) / 86400)))",
        "no_close": f"{finite_or_null('close')} IS NULL",
        "has_bad_price": f"{BAD_PRICE_COUNT} > 0",
    }
    return project(deliveries, ["bar_id", *BAR_KEY], attribute_exprs)


def _deduplicate_deliveries(attributes_df: DataFrame) -> DataFrame:
    """Drop duplicate rows. Duplicates are rare, so repartition first to bound the task size."""
    return spread(attributes_df, ["bar_id"], attributes_df.count()).distinct()


def _aggregate_daily_counts(attributes_df: DataFrame) -> DataFrame:
    return aggregate(
        attributes_df,
        ["fetch_date"],
        {
            "deliveries": "count(*)",
            "tickers": "count(DISTINCT yf_ticker)",
            "undated": "count_if(date IS NULL)",
            "late": "count_if(date < fetch_date)",
            "max_delay_days": "max(datediff(fetch_date, date))",
            "missing_close": "count_if(no_close)",
            "bad_price": "count_if(has_bad_price)",
        },
    )


def stream_delivery_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor feed health: delivery counts, lateness and bad prices per UTC fetch date.

    A ledger table stores deduplicated deliveries. Only the fetch dates present in a micro-batch
    are re-aggregated.
    """
    stream = stream_table(spark, data_dir, "stock_bars", files_per_batch)
    job_folder = prepare_job_folder(spark, "stream_delivery_monitor", output_dir)
    template_df = _extract_delivery_attributes(_create_empty_batch(stream))
    ledger_table = StoredTable(job_folder / "ledger", template_df.schema, "fetch_date")
    counts_table = StoredTable(
        job_folder / "daily_counts",
        _aggregate_daily_counts(template_df).schema,
        "fetch_date",
    )

    def process_batch(batch: DataFrame, _batch_id: int, scratch: Folder) -> None:
        attributes_df = scratch.store("facts", _extract_delivery_attributes(batch))
        ledger_table.upsert(
            attributes_df,
            lambda stored, incoming: _deduplicate_deliveries(
                stored.unionByName(incoming)
            ),
        )
        affected_df = ledger_table.read_dates(
            attributes_df.select("fetch_date").distinct()
        )
        affected_df = spread(
            affected_df, ["fetch_date", "yf_ticker"], affected_df.count()
        )
        counts_table.upsert(
            scratch.store("counts", _aggregate_daily_counts(affected_df)),
            upsert_by_key("fetch_date"),
        )

    run_stream(stream, job_folder, process_batch, every)
    return counts_table.read()
