"""Incremental refresh of a stored panel of features and targets."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskpanel.functions.frames import spread, union_all, with_columns
from riskpanel.operators import features, targets
from riskpanel.operators.bars import deduplicate_deliveries
from riskpanel.operators.rolling import add_feature_families
from riskpanel.sources.folder import Folder
from riskpanel.sources.stored_table import StoredTable, upsert_by_key
from riskpanel.sources.tables import BAR_KEY, read_table, list_table_files
from riskpanel.sources.workspace import prepare_job_folder, scratch_folder
from riskpanel.streaming.tails import (
    RUNNING_STATE_TYPES,
    TailWindows,
    add_incremental_features,
)

__all__ = ["incremental_panel_refresh"]

PANEL_VALUE_COLUMNS = (
    "history_days_available",
    "return_20d",
    "annualized_volatility_60d",
    "drawdown_from_252d_high",
    "rsi_14",
    "future_return_20d",
    "future_min_return_20d",
)
LOOKAHEAD_BARS = 20

# The panel stores each bar's version and price, so a refresh need not reread old deliveries.
_DELIVERY_COLUMNS = ("fetched_at", "bar_id", "adj_close")
_FEATURE_FAMILIES = (
    features.RETURNS,
    features.VOLATILITY,
    features.DRAWDOWNS,
    targets.FORWARD_PATHS,
)
_COMPUTED_COLUMNS = tuple(
    dict.fromkeys(
        [*BAR_KEY, *_DELIVERY_COLUMNS, *RUNNING_STATE_TYPES, *PANEL_VALUE_COLUMNS]
    )
)
# Null out the panel values of unaffected bars, since only their running state is reused.
_AFFECTED_ONLY_EXPRS = {
    n: f"IF(affected, {n}, NULL)"
    for n in PANEL_VALUE_COLUMNS
    if n not in RUNNING_STATE_TYPES
}


def build_initial_panel(deliveries: DataFrame, bar_count: int = 0) -> DataFrame:
    """Build the panel for the initial load, with ``is_new`` false for every bar.

    ``bar_count`` only determines the number of partitions, so an estimate is sufficient.
    """
    bars = spread(deduplicate_deliveries(deliveries), ["yf_ticker"], bar_count)
    features_df = add_feature_families(
        bars, *_FEATURE_FAMILIES, features.RSI, needed=_COMPUTED_COLUMNS
    )
    return features_df.selectExpr(*_COMPUTED_COLUMNS, "false AS is_new")


def _find_changed_bars(
    panel: StoredTable, deliveries: DataFrame, scratch: Folder
) -> DataFrame:
    """Return delivered bars that are missing from the panel or newer than the stored version."""
    incoming_bars = scratch.store(
        "arrived",
        deduplicate_deliveries(deliveries.select(*BAR_KEY, *_DELIVERY_COLUMNS)),
    )
    stored_bars = panel.read_dates(incoming_bars.select("date").distinct())
    stored_versions = stored_bars.selectExpr(
        *BAR_KEY, "struct(fetched_at, bar_id) AS known"
    )
    joined_df = incoming_bars.join(stored_versions, list(BAR_KEY), "left")
    changed_bars = joined_df.filter(
        "coalesce(struct(fetched_at, bar_id) > known, true)"
    )
    return scratch.store("changed", changed_bars.drop("known"))


def _upsert_revised_bars(stored: DataFrame, revised: DataFrame) -> DataFrame:
    flagged_bars = revised.join(
        stored.select(*BAR_KEY, "is_new"), list(BAR_KEY), "left"
    )
    return upsert_by_key(*BAR_KEY)(
        stored, with_columns(flagged_bars, {"is_new": "coalesce(is_new, true)"})
    )


def _get_latest_fetch_micros(deliveries: DataFrame) -> int:
    return deliveries.selectExpr("coalesce(unix_micros(max(fetched_at)), 0)").first()[0]


def incremental_panel_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    held_hours: int = 720,
) -> DataFrame:
    """Incrementally update a stored panel of features and targets with new and corrected bars.

    The panel records its latest fetch time and a manifest of processed input files. A refresh
    reads new or rewritten files, regardless of their fetch times. If the panel does not exist, it
    is first built from all but the last ``held_hours`` of deliveries, and ``is_new`` flags the
    bars that arrived after that cutoff. The refresh is idempotent and safe to rerun after an
    interruption.
    """
    job_folder = prepare_job_folder(spark, "incremental_panel_refresh", output_dir)
    # List files before reading them, so a file that arrives in between is reprocessed next run.
    manifest_path = f"input_files/{uuid.uuid4().hex[:12]}"
    input_files = job_folder.store(
        manifest_path, list_table_files(spark, data_dir, "stock_bars")
    )
    deliveries = read_table(spark, data_dir, "stock_bars")

    template_df = build_initial_panel(deliveries)
    panel = StoredTable(job_folder / "panel", template_df.schema, compact=False)
    tail_schema = template_df.select(
        *BAR_KEY, *_DELIVERY_COLUMNS, *RUNNING_STATE_TYPES
    ).schema
    tails_table = StoredTable(
        job_folder / "tails", tail_schema, date_column=None, compact=False
    )
    tails = TailWindows(
        panel,
        tails_table,
        _DELIVERY_COLUMNS,
        features.SESSIONS_PER_YEAR,
        LOOKAHEAD_BARS,
    )
    if not panel.exists:
        cutoff_micros = (
            _get_latest_fetch_micros(deliveries) - held_hours * 3_600_000_000
        )
        initial_deliveries = deliveries.filter(
            f"fetched_at <= timestamp_micros({cutoff_micros})"
        )
        initial_panel = build_initial_panel(initial_deliveries, deliveries.count())
        panel.replace(
            initial_panel,
            cutoff_micros=cutoff_micros,
            ledger=manifest_path,
            holds_back=True,
        )
    if not tails_table.exists:
        tails.advance(panel.read())

    cutoff_micros = panel.notes["cutoff_micros"]
    pending_dfs = []
    if panel.notes["holds_back"]:
        pending_dfs.append(
            deliveries.filter(f"fetched_at > timestamp_micros({cutoff_micros})")
        )
    if unprocessed_files := input_files.subtract(
        job_folder.read(panel.notes["ledger"], input_files.schema, "parquet")
    ).collect():
        pending_dfs.append(
            read_table(
                spark, data_dir, "stock_bars", [file.path for file in unprocessed_files]
            )
        )
    if pending_dfs:
        with scratch_folder(spark, "refresh") as scratch:
            changed_bars = _find_changed_bars(panel, union_all(pending_dfs), scratch)
            bars = add_incremental_features(
                tails.working_bars(changed_bars, scratch),
                *_FEATURE_FAMILIES,
                needed=_COMPUTED_COLUMNS,
            )
            bars = scratch.store("bars", with_columns(bars, _AFFECTED_ONLY_EXPRS))
            commit_metadata = {
                "cutoff_micros": max(
                    cutoff_micros, _get_latest_fetch_micros(changed_bars)
                ),
                "ledger": manifest_path,
            }
            # Commit the panel last, because its commit marks the input files as processed.
            tails.advance(bars)
            revised_bars = bars.filter("affected").select(*_COMPUTED_COLUMNS)
            panel.upsert(
                revised_bars, _upsert_revised_bars, holds_back=False, **commit_metadata
            )
    else:
        job_folder.discard(manifest_path)
    return panel.read().select(*BAR_KEY, *PANEL_VALUE_COLUMNS, "is_new")
