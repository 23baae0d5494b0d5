"""Chronological train, validation and test splits, with purged boundaries.

Labels look 20 sessions ahead, so those on the last 20 dates of a split depend on prices from the
next split. These dates are marked ``purged`` so that analyses can exclude them to avoid leakage.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskpanel.checks import require
from riskpanel.functions.frames import (
    aggregate,
    create_literal_table,
    project,
    top_k_per_key,
    with_columns,
)
from riskpanel.functions.scalar import (
    case_when,
    literal,
    literal_list,
    percent,
    safe_divide,
)
from riskpanel.operators.targets import LABELS

SPLITS = ("train", "valid", "test")


@dataclass(frozen=True)
class SplitConfig:
    """Start dates of the validation and test splits, and the number of dates purged before each."""

    valid_start: dt.date = dt.date(2024, 1, 1)
    test_start: dt.date = dt.date(2025, 1, 1)
    purged_dates: int = 20

    @property
    def split(self) -> str:
        """The SQL expression that assigns a row to a split."""
        cutoffs = {"train": self.valid_start, "valid": self.test_start}
        return case_when(
            {s: f"date < {literal(d)}" for s, d in cutoffs.items()}, "test"
        )


DEFAULT_SPLIT_CONFIG = SplitConfig()


@dataclass(frozen=True)
class PurgePlan:
    """The purged dates of each split, and the splits left empty after purging."""

    dates: dict[str, list[dt.date]]
    unusable: list[str]

    @property
    def condition(self) -> str:
        """The SQL predicate that matches purged rows."""
        dates = [date for split_dates in self.dates.values() for date in split_dates]
        return f"date IN ({literal_list(dates)})" if dates else "false"

    def table(self, df: DataFrame) -> DataFrame:
        """Return the purged dates as a DataFrame in the SparkSession of ``df``."""
        rows = [
            (f"{split}_to_{next_split}", split, date)
            for split, next_split in zip(SPLITS, SPLITS[1:])
            for date in self.dates[split]
        ]
        return create_literal_table(
            df.sparkSession, rows, "boundary string, split string, date date"
        )


def build_purge_plan(
    df: DataFrame, config: SplitConfig = DEFAULT_SPLIT_CONFIG
) -> PurgePlan:
    """Find the last dates of the train and validation splits to purge, across all tickers."""
    dates_df = with_columns(df.select("date").distinct(), {"split": config.split})
    latest_rows = top_k_per_key(
        dates_df, ["split"], "date DESC", config.purged_dates + 1, "place"
    ).collect()
    purged_by_split = {
        split: sorted(
            r.date
            for r in latest_rows
            if r.split == split and r.place <= config.purged_dates
        )
        for split in SPLITS[:2]
    }
    usable_splits = {
        row.split for row in latest_rows if row.place > config.purged_dates
    }
    return PurgePlan(
        purged_by_split,
        [split for split in purged_by_split if split not in usable_splits],
    )


def add_split(
    df: DataFrame, purge_plan: PurgePlan, config: SplitConfig = DEFAULT_SPLIT_CONFIG
) -> DataFrame:
    """Add the ``split`` and ``purged`` columns."""
    return with_columns(df, {"split": config.split, "purged": purge_plan.condition})


def build_split_audit(df: DataFrame) -> DataFrame:
    """Summarize the size, date range and class balance of each split.

    Each split is reported before purging (``legacy``) and after purging (``purged``).
    """
    key_cols = ["split_method", "split"]
    methods_expr = (
        "stack(2, 'legacy', true, 'purged', NOT purged) AS (split_method, kept)"
    )
    positive_cols = {f"{target}_positives": label for target, label in LABELS.items()}
    per_date_df = aggregate(
        df,
        ["split", "purged", "date"],
        {
            "bars": "count(*)",
            **{name: f"sum({label})" for name, label in positive_cols.items()},
        },
    )
    split_stats_df = aggregate(
        per_date_df.selectExpr("*", methods_expr),
        key_cols,
        {
            "row_count": "sum(bars) FILTER (WHERE kept)",
            "trading_dates": "count_if(kept)",
            "start_date": "min(date) FILTER (WHERE kept)",
            "end_date": "max(date) FILTER (WHERE kept)",
            **{name: f"sum({name}) FILTER (WHERE kept)" for name in positive_cols},
            "removed_rows": "sum(bars) FILTER (WHERE NOT kept)",
        },
    )
    tickers_df = (
        df.select("split", "purged", "yf_ticker")
        .distinct()
        .selectExpr("*", methods_expr)
    )
    stock_counts_df = aggregate(
        tickers_df.filter("kept"), key_cols, {"stocks": "count(DISTINCT yf_ticker)"}
    )
    all_splits_df = create_literal_table(
        df.sparkSession,
        [(method, split) for method in ("legacy", "purged") for split in SPLITS],
        "split_method string, split string",
    )

    def coalesce_to_zero(*names: str) -> dict[str, str]:
        return {name: f"coalesce({name}, 0)" for name in names}

    return project(
        all_splits_df.join(split_stats_df, key_cols, "left").join(
            stock_counts_df, key_cols, "left"
        ),
        key_cols,
        {
            **coalesce_to_zero("row_count", "stocks", "trading_dates"),
            "start_date": "start_date",
            "end_date": "end_date",
            **coalesce_to_zero(*positive_cols),
            **{
                f"{t}_positive_rate": safe_divide(f"{t}_positives", "row_count")
                for t in LABELS
            },
            **coalesce_to_zero("removed_rows"),
        },
    )


def check_split_audit(audit_df: DataFrame, expected_count: int) -> None:
    """Raise if splits overlap in time, or if kept and purged rows do not total ``expected_count``."""
    rows = sorted(audit_df.collect(), key=lambda row: SPLITS.index(row.split))
    for method in {row.split_method for row in rows}:
        splits = [row for row in rows if row.split_method == method]
        non_empty = [row for row in splits if row.row_count]
        are_disjoint = all(
            a.end_date < b.start_date for a, b in zip(non_empty, non_empty[1:])
        )
        require(are_disjoint, f"the {method} splits overlap in time")
        actual_count = sum(row.row_count + row.removed_rows for row in splits)
        require(
            actual_count == expected_count,
            f"the {method} splits hold {actual_count}/{expected_count} rows",
        )


def compute_label_distribution(
    df: DataFrame, labels: list[str], config: SplitConfig = DEFAULT_SPLIT_CONFIG
) -> DataFrame:
    """Compute the count and percentage of each label value overall, per split and per year."""
    labels_df = project(df, labels, {"split": config.split, "year": "year(date)"})
    grouped_df = aggregate(labels_df, ["split", "year", *labels], {"bars": "count(*)"})
    long_df = grouped_df.unpivot(
        ["split", "year", "bars"], labels, "label_name", "label_value"
    )
    scoped_df = long_df.selectExpr(
        "*", "explode(array('all', split, printf('%04d', year))) AS scope"
    )
    counts_df = aggregate(
        scoped_df, ["scope", "label_name", "label_value"], {"row_count": "sum(bars)"}
    )
    scope_total = "sum(row_count) OVER (PARTITION BY scope, label_name)"
    return with_columns(counts_df, {"pct": percent("row_count", scope_total)})


def count_classes(df: DataFrame) -> DataFrame:
    """Count total, positive and negative rows per prediction target and split."""
    positive_exprs = {target: f"sum({label})" for target, label in LABELS.items()}
    wide_df = aggregate(df, ["split"], {"row_count": "count(*)", **positive_exprs})
    long_df = wide_df.unpivot(
        ["split", "row_count"], list(LABELS), "target", "positives"
    )
    negative_exprs = {"negatives": "row_count - positives"}
    return project(
        long_df, ["target", "split", "row_count", "positives"], negative_exprs
    )
