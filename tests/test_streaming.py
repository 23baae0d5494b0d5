"""Check that streaming jobs match batch results despite out-of-order data and mid-batch restarts."""

import random
import time
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest

from riskpanel.checks import DataCheckError
from riskpanel.session import (
    PERIOD_DAYS_SETTING,
    TICKER_BUCKETS_SETTING,
    run_in_parallel,
)
from riskpanel.sources.folder import Folder
from riskpanel.sources.stored_table import StoredTable, upsert_by_key
from riskpanel.sources.workspace import get_checkpoint_root
from riskpanel.streaming import bars, final_tables_sql, refresh, scores
from tests.builders import (
    NAN,
    make_arrow_table,
    write_data_folder,
    day,
    make_delivery,
    make_df,
    make_price_history,
    random_walk,
)
from tests.duck import assert_same_table, run_sql


def make_delivery_batches():
    """Return three batches: initial load, late bars and corrections, duplicates and stale versions."""
    feed = [
        *make_price_history("A", random_walk(1, 300)),
        *make_price_history("B", [10.0] * 40 + [20.0] * 40),
    ]
    feed += [
        make_delivery("GAPS", 0, 5.0),
        make_delivery("GAPS", 290, 9.0),
        make_delivery("A", None),
    ]
    random.Random(0).shuffle(feed)
    initial, late = feed[:330], feed[330:]
    late += [
        make_delivery("B", 40, 11.0, hours_late=7000),
        make_delivery("A", 10, NAN, hours_late=7000),
        make_delivery("GAPS", 150, 8.0, hours_late=3500),
        make_delivery("NEW", 299, 0.0, hours_late=13),
    ]
    stale = [
        make_delivery("B", 20, 99.0, hours_late=-3),
        make_delivery("A", 298, 1.0, hours_late=1),
    ]
    return [initial, late, [*initial[:30], *late[:3], *stale]]


def make_score_batches():
    ids = count()

    def make_score(day_offset, ticker, target, probability):
        return (next(ids), day(day_offset), ticker, target, probability)

    superseded = make_score(2, "A", "outperform", 0.9)
    older_scores = [
        make_score(1, ticker, target, 0.5)
        for ticker in "AZ"
        for target in ("outperform", "downside")
    ]
    outperform_scores = [make_score(2, ticker, "outperform", 0.4) for ticker in "ABC"]
    downside_scores = [
        make_score(2, "A", "downside", 0.3),
        make_score(2, "B", "downside", 0.6),
    ]
    return [
        older_scores[:2],
        outperform_scores,
        [*downside_scores, *older_scores, superseded, make_score(3, "A", "other", 0.1)],
    ]


def fail_at_commit(patch, commit_number):
    """Make the nth commit across all stored tables fail just before it takes effect."""
    commit_counter = count(1)
    write_json = Folder.write_json

    def write_or_fail(folder, name, document, overwrite):
        if next(commit_counter) == commit_number:
            raise RuntimeError("stopped on purpose")
        write_json(folder, name, document, overwrite)

    patch.setattr(Folder, "write_json", write_or_fail)


@pytest.fixture(autouse=True)
def two_buckets(settings):
    settings(TICKER_BUCKETS_SETTING, 2)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (bars.stream_bar_upsert, final_tables_sql.CURRENT_BARS_SQL),
        (bars.stream_delivery_monitor, final_tables_sql.DAILY_DELIVERIES_SQL),
        (bars.stream_large_move_alerts, final_tables_sql.ACTIVE_ALERTS_SQL),
        (bars.stream_latest_indicators, final_tables_sql.LATEST_INDICATORS_SQL),
        (scores.stream_risk_board, final_tables_sql.RISK_BOARD_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_restarted_stream_matches_batch_result(
    spark, settings, tmp_path, monkeypatch, job, statement
):
    settings("spark.sql.session.timeZone", "Pacific/Auckland")
    is_score_job = job is scores.stream_risk_board
    table = "model_scores" if is_score_job else "stock_bars"
    batches = make_score_batches() if is_score_job else make_delivery_batches()
    landing_dir = tmp_path / "in" / f"{table}.parquet"
    landing_dir.mkdir(parents=True)

    def ingest_batches(*batch_ids):
        for batch_id in batch_ids:
            pq.write_table(
                make_arrow_table(table, batches[batch_id]),
                landing_dir / f"{batch_id}.parquet",
            )
        return job(
            spark, str(landing_dir.parent), str(tmp_path / "out"), files_per_batch=1
        )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        fail_at_commit(patch, 2)
        ingest_batches(0, 1)
    full_data_dir = write_data_folder(
        tmp_path / "all", **{table: [row for batch in batches for row in batch]}
    )
    expected = run_sql(full_data_dir, statement)
    assert expected.num_rows > 1
    assert_same_table(ingest_batches(2), expected)
    assert not Folder(spark, get_checkpoint_root(spark)).entries("riskpanel", "batch-*")


def test_alert_is_retracted_when_correction_removes_large_move(spark, tmp_path):
    landing_dir = tmp_path / "stock_bars.parquet"
    landing_dir.mkdir()
    for batch_id, rows in enumerate(
        [make_price_history("A", [10, 20]), [make_delivery("A", 1, 10.5, hours_late=1)]]
    ):
        pq.write_table(
            make_arrow_table("stock_bars", rows), landing_dir / f"{batch_id}.parquet"
        )
        alerts_df = bars.stream_large_move_alerts(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert alerts_df.count() == 1 - batch_id


def test_polling_stream_ingests_new_files(spark, tmp_path):
    landing_dir = tmp_path / "in/stock_bars.parquet"
    output_dir = tmp_path / "out"
    landing_dir.mkdir(parents=True)

    def write_files_and_stop_streams():
        try:
            for batch_id in range(2):
                pq.write_table(
                    make_arrow_table("stock_bars", [make_delivery("A", batch_id)]),
                    tmp_path / "new",
                )
                (tmp_path / "new").rename(landing_dir / f"{batch_id}.parquet")
                deadline = time.monotonic() + 120
                while not (
                    output_dir / f"stream_checkpoint/commits/{batch_id}"
                ).exists():
                    assert time.monotonic() < deadline
                    time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.stop()

    job = partial(
        bars.stream_bar_upsert,
        spark,
        str(landing_dir.parent),
        str(output_dir),
        every="1 second",
    )
    result_df, _ = run_in_parallel(spark, job, write_files_and_stop_streams)
    assert result_df.count() == 2


def test_interrupted_or_repeated_refresh_matches_full_rebuild(
    spark, tmp_path, monkeypatch
):
    deliveries = [row for batch in make_delivery_batches() for row in batch]
    data_dir = write_data_folder(tmp_path / "in", stock_bars=deliveries)
    output_dir = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped on purpose"
    ):
        fail_at_commit(patch, 2)
        refresh.incremental_panel_refresh(spark, data_dir, output_dir)
    expected = run_sql(data_dir, final_tables_sql.REFRESHED_PANEL_SQL)
    for _ in range(2):
        assert_same_table(
            refresh.incremental_panel_refresh(spark, data_dir, output_dir), expected
        )


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (bars.stream_large_move_alerts, "bars", final_tables_sql.ACTIVE_ALERTS_SQL),
        (bars.stream_latest_indicators, "bars", final_tables_sql.LATEST_INDICATORS_SQL),
        (bars.stream_delivery_monitor, "ledger", final_tables_sql.DAILY_DELIVERIES_SQL),
        (
            refresh.incremental_panel_refresh,
            "panel",
            final_tables_sql.REFRESHED_PANEL_SQL,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_daily_update_prunes_old_partitions_and_late_corrections_match_batch_result(
    spark, settings, tmp_path, monkeypatch, job, table, statement
):
    settings(PERIOD_DAYS_SETTING, 365)
    landing_dir = tmp_path / "in/stock_bars.parquet"
    output_dir = tmp_path / "out"
    ingested_rows = []
    landing_dir.mkdir(parents=True)

    def ingest_and_compare(rows):
        pq.write_table(
            make_arrow_table("stock_bars", rows),
            landing_dir / f"{len(ingested_rows)}.parquet",
        )
        ingested_rows.extend(rows)
        actual_df = job(spark, str(landing_dir.parent), str(output_dir)).drop("is_new")
        full_data_dir = write_data_folder(
            tmp_path / f"all{len(ingested_rows)}", stock_bars=ingested_rows
        )
        assert_same_table(
            actual_df, run_sql(full_data_dir, statement).select(actual_df.columns)
        )

    # Ten years of weekly bars. Prices are NaN for GAPS's latest bars and VOID's last six years.
    base_prices = random_walk(2, 522)
    prices = {
        "A": base_prices,
        "GAPS": base_prices[:-3] + [NAN] * 3,
        "VOID": base_prices[:200] + [NAN] * 322,
    }
    ingest_and_compare(
        [
            make_delivery(ticker, 7 * week, price)
            for ticker in prices
            for week, price in enumerate(prices[ticker])
        ]
    )

    original_read = StoredTable._read
    partition_reads = []

    def spy_read(stored_table, partitions):
        partitions = list(partitions)
        partition_reads.extend([partitions] * stored_table.folder.path.endswith(table))
        return original_read(stored_table, partitions)

    files_before = set((output_dir / table).rglob("*.parquet"))
    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "_read", spy_read)
        new_bars = [
            make_delivery(ticker, 3650, 999.0) for ticker in ("A", "GAPS", "NEW")
        ]
        ingest_and_compare([*new_bars, make_delivery("A", 3640, 1.0, hours_late=240)])
    # Ignore the refresh's final read, which returns the whole table.
    update_reads = partition_reads[:-1] if table == "panel" else partition_reads
    written_partitions = [
        file.parent.name[5:]
        for file in set((output_dir / table).rglob("*.parquet")) - files_before
    ]
    # The data spans periods 54 to 64. Period 63 contains bars whose 20-bar targets change.
    accessed_periods = {
        partition.split("_")[0]
        for partitions in (*update_reads, written_partitions)
        for partition in partitions
    }
    assert accessed_periods == ({"63", "64"} if table == "panel" else {"64"})

    # The last bar in this batch arrives late, with a fetch time far behind those already ingested.
    correction = make_delivery("A", 3150, 500.0, hours_late=13_000)
    ingest_and_compare(
        [
            correction,
            *make_price_history("VOID", [5, 6], start=3651),
            make_delivery("GAPS", 10, 1.0),
        ]
    )


def test_second_concurrent_writer_fails(spark, tmp_path):
    schema = "date date"
    folder = Folder(spark, str(tmp_path))
    first_writer = StoredTable(folder, schema)
    second_writer = StoredTable(folder, schema)
    first_writer.upsert(make_df(spark, schema, [(day(0),)]), upsert_by_key("date"))
    with pytest.raises(DataCheckError, match="another writer"):
        second_writer.upsert(make_df(spark, schema, [(day(1),)]), upsert_by_key("date"))
    assert StoredTable.open(spark, folder.path).read().collect() == [(day(0),)]


def test_upsert_rewrites_only_affected_partitions_and_deletes_only_its_own_files(
    spark, tmp_path
):
    schema = "date date, version int"
    folder = Folder(spark, str(tmp_path))
    StoredTable(folder, schema).replace(
        make_df(spark, schema, [(day(0), 0), (day(500), 0)])
    )
    previous_run_files = set(tmp_path.rglob("*.parquet"))
    table = StoredTable(folder, schema)
    for version in (1, 2, 3):
        table.upsert(
            make_df(spark, schema, [(day(500), version)]), upsert_by_key("date")
        )
    assert sorted(table.read().collect()) == [(day(0), 0), (day(500), 3)]
    files = set(tmp_path.rglob("*.parquet"))
    assert previous_run_files <= files and len(files - previous_run_files) == 2
