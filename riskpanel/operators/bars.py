"""Deduplicate, validate and merge vendor deliveries into one bar per ticker and session."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from riskpanel.functions.frames import aggregate, first_per_key, project, with_columns
from riskpanel.functions.scalar import finite_or_null, case_when, count_true, literal
from riskpanel.sources.price_files import with_layout
from riskpanel.sources.tables import BAR_KEY, BAR_VALUE_TYPES, OHLC_COLUMNS

COVERAGE_COLUMNS = (
    "rows_returned",
    "start_date",
    "end_date",
    "latest_close",
    "bad_prices",
)


def deduplicate_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Keep the last fetched delivery per ticker and date, breaking ties by highest ``bar_id``.

    That delivery supplies the whole bar, nulls included. NaN and infinities become null. Safe to
    apply incrementally: deduplicating a previous result plus new deliveries matches a full
    recompute.
    """
    dated_df = deliveries_df.filter("date IS NOT NULL")
    latest_df = first_per_key(dated_df, BAR_KEY, "fetched_at DESC, bar_id DESC")
    double_cols = [
        name for name in latest_df.columns if BAR_VALUE_TYPES.get(name) == "double"
    ]
    return with_columns(latest_df, {name: finite_or_null(name) for name in double_cols})


def get_latest_bars(deliveries_df: DataFrame) -> DataFrame:
    """Apply :func:`deduplicate_deliveries` and drop the delivery id and fetch time."""
    return deduplicate_deliveries(deliveries_df).selectExpr(*BAR_KEY, *BAR_VALUE_TYPES)


def get_undated_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return the deliveries with a null date, which never produce a bar."""
    return deliveries_df.filter("date IS NULL")


def _add_coverage_stats(
    df: DataFrame, bars_df: DataFrame, join_key: str, order_by: str
) -> DataFrame:
    """Add each key's bar count, date range, latest close and count of non-positive prices."""
    coverage_df = aggregate(
        bars_df,
        [join_key],
        {
            "rows_returned": "count(*)",
            "start_date": "min(date)",
            "end_date": "max(date)",
            "latest_close": f"max_by(close, {order_by}) FILTER (WHERE close IS NOT NULL)",
            "bad_prices": f"sum({count_true(f'{name} <= 0' for name in OHLC_COLUMNS)})",
        },
    )
    count_exprs = {
        name: f"coalesce({name}, 0)" for name in ("rows_returned", "bad_prices")
    }
    return with_columns(df.join(coverage_df, join_key, "left"), count_exprs)


def validate_assets(
    assets_df: DataFrame, bars_df: DataFrame, since: dt.date
) -> DataFrame:
    """Validate each asset using its bars on or after ``since``.

    The status is ``FAILED`` if there are no bars, ``FLAGGED`` if any OHLC price is non-positive,
    and ``OK`` otherwise.
    """
    recent_df = bars_df.filter(f"date >= {literal(since)}")
    status = case_when(
        {"FAILED": "rows_returned = 0", "FLAGGED": "bad_prices > 0"}, "OK"
    )
    validated_df = with_columns(
        _add_coverage_stats(assets_df, recent_df, "yf_ticker", "date"),
        {"status": status},
    )
    return validated_df.selectExpr(*assets_df.columns, "status", *COVERAGE_COLUMNS)


def validate_files(files_df: DataFrame, file_rows_df: DataFrame) -> DataFrame:
    """Validate each downloaded file's header and parsed rows, and report its first issue."""
    headers_df = with_layout(files_df).select(
        "file_id", "yf_ticker", "has_required_fields"
    )
    coverage_df = _add_coverage_stats(
        headers_df, file_rows_df, "file_id", "struct(date, line_no)"
    )
    is_incomplete = "NOT has_required_fields"
    is_empty = "rows_returned = 0"
    has_bad_prices = "bad_prices > 0"
    issues = {
        "missing_columns": is_incomplete,
        "no_data": is_empty,
        "non_positive_price": has_bad_prices,
    }
    status_exprs = {
        "status": case_when(
            {"FAILED": f"{is_incomplete} OR {is_empty}", "FLAGGED": has_bad_prices},
            "OK",
        ),
        "issue": case_when(issues),
    }
    validated_df = with_columns(coverage_df, status_exprs)
    return validated_df.selectExpr(
        "file_id", "yf_ticker", *status_exprs, *COVERAGE_COLUMNS
    )


def summarize_statuses(report_df: DataFrame, row_count_col: str) -> DataFrame:
    """Return the ticker count and the min and max row counts per validation status."""
    return aggregate(
        report_df,
        ["status"],
        {
            "tickers": "count(*)",
            "min_rows": f"min({row_count_col})",
            "max_rows": f"max({row_count_col})",
        },
    )


def deduplicate_file_bars(file_rows_df: DataFrame) -> DataFrame:
    """Keep one row per ticker and date, preferring the latest file, then the last line."""
    latest_df = first_per_key(file_rows_df, BAR_KEY, "file_id DESC, line_no DESC")
    return latest_df.selectExpr(*BAR_KEY, *BAR_VALUE_TYPES, "file_id")


def init_merge_target(bars_df: DataFrame) -> DataFrame:
    """Convert bars to the target table schema of :func:`merge_file_bars`."""
    return with_columns(bars_df, {"merge_action": "'kept'", "file_id": "bigint(NULL)"})


def merge_file_bars(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert whole bars from files into the target table.

    The merge is idempotent: ``merge_action`` is relative to the table before any merge, and an
    older file never overwrites a newer one.
    """
    bar_struct = f"struct({', '.join(BAR_VALUE_TYPES)}, file_id)"
    old_df = project(target_df, [*BAR_KEY, "merge_action"], {"old": bar_struct})
    new_df = project(updates_df, BAR_KEY, {"new": bar_struct})
    merge_action = """CASE
        WHEN old IS NULL THEN 'inserted'
        WHEN new IS NOT NULL AND merge_action = 'kept' THEN 'replaced'
        ELSE merge_action
    END"""
    latest_bar = "IF(new IS NULL OR old.file_id > new.file_id, old, new)"
    joined_df = old_df.join(new_df, list(BAR_KEY), "full")
    merged_df = project(
        joined_df, BAR_KEY, {"bar": latest_bar, "merge_action": merge_action}
    )
    bar_fields = [f"bar.{name}" for name in BAR_VALUE_TYPES]
    return merged_df.selectExpr(*BAR_KEY, *bar_fields, "merge_action", "bar.file_id")
