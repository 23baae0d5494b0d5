"""Data quality checks that fail a job when its input or output is invalid."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

MAX_EXAMPLE_ROWS = 3


class DataCheckError(ValueError):
    """Raised when data, a model or an output file fails validation."""


def require(condition: object, message: str) -> None:
    """Raise ``DataCheckError`` with ``message`` if the condition is falsy."""
    if not condition:
        raise DataCheckError(message)


def require_columns(df: DataFrame, columns: Iterable[str], what: str) -> None:
    """Raise if any required column is missing. Only the schema is read."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    require(not missing, f"{what} lacks the columns {', '.join(missing)}")


def require_empty(invalid_df: DataFrame, message: str) -> None:
    """Raise if ``invalid_df`` is not empty, including a few example rows in the error."""
    examples = [row.asDict() for row in invalid_df.take(MAX_EXAMPLE_ROWS)]
    require(not examples, f"{message}, for example {examples}")


def require_same_rows(
    expected_df: DataFrame, *actual_dfs: DataFrame, what: str
) -> None:
    """Raise unless each DataFrame matches ``expected_df``, counting duplicates but ignoring order.

    Each table is reduced to a row count and a sum of 64-bit row hashes, so the comparison
    scans the tables once and shuffles none of their rows.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(
        f"`{name}`, `{name}` IS NULL" for name in expected_df.columns
    )
    row_hash = f"CAST(xxhash64({hash_inputs}) AS DECIMAL(28, 0)) AS row_hash"
    hashes_df = expected_df.selectExpr("0 AS copy", row_hash)
    for index, actual_df in enumerate(actual_dfs, start=1):
        hashes_df = hashes_df.union(actual_df.selectExpr(f"{index} AS copy", row_hash))
    totals = hashes_df.groupBy("copy").agg({"*": "count", "row_hash": "sum"}).collect()
    checksums = {row[0]: row[1:] for row in totals}
    all_match = all(
        checksums.get(index + 1) == checksums.get(0) for index in range(len(actual_dfs))
    )
    require(all_match, f"{what} does not match what was expected")
