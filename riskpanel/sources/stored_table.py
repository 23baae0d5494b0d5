"""A copy-on-write Parquet table with atomic commits, for clusters without a table format.

Each partition (a *cell* in paths and metadata) covers one date period and one ticker hash bucket.
An update rewrites only the affected partitions to a new folder, then commits a manifest of
partition paths. Readers see the previous snapshot until the commit, so a job can safely be stopped
and rerun at any point. If two writers conflict, the later commit fails and has no effect.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskpanel.checks import require
from riskpanel.functions.frames import create_literal_table, project
from riskpanel.session import get_table_partitioning
from riskpanel.sources.commits import commit, last_commit
from riskpanel.sources.folder import Folder

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def upsert_by_key(*key_columns: str) -> MergeFunction:
    """Return a merge function that inserts updates, replacing all existing rows with the same key."""
    return lambda existing_df, updates_df: existing_df.join(
        updates_df, list(key_columns), "anti"
    ).unionByName(updates_df)


class StoredTable:
    """A table in ``folder``, partitioned into periods by the non-null ``date_column``, if given.

    Partitioning is read from the session config when the table is created and is fixed afterwards.
    With ``compact``, rows are rebalanced by partition to produce fewer files; otherwise each task
    writes its rows without a shuffle.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        date_column: str | None = "date",
        compact: bool = True,
    ) -> None:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.folder, self._compact = folder, compact
        self.columns = schema.fieldNames()
        self._schema = ", ".join(
            f"{f.name} {f.dataType.simpleString()}" for f in schema
        )
        self._own_files: set[str] = set()
        layout = {"schema": self._schema, "date_column": date_column}
        self._version, state = last_commit(folder)
        initial_state = {
            "layout": layout,
            "cell_size": get_table_partitioning(folder.spark),
            "cells": {},
            "notes": {},
        }
        self._state = state or initial_state
        require(
            self._state["layout"] == layout, f"{folder.path} holds a different table"
        )

        period_days, num_buckets = self._state["cell_size"]
        self._period = (
            f"floor(unix_date({date_column}) / {period_days})" if date_column else "0"
        )
        self._bucket = (
            f"pmod(hash(yf_ticker), {num_buckets})"
            if "yf_ticker" in self.columns
            else "0"
        )
        self._cell = f"concat({self._period}, '_', {self._bucket})"

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> StoredTable:
        """Open an existing table using its committed schema."""
        folder = Folder(spark, path)
        _, state = last_commit(folder)
        require(state, f"{path} holds no stored table")
        return cls(folder, **state["layout"])

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit, even if it has no rows."""
        return self._version > 0

    @property
    def notes(self) -> dict[str, Any]:
        """Custom metadata that writers recorded with their commits."""
        return self._state["notes"]

    def read(self) -> DataFrame:
        """Read the last committed snapshot."""
        return self._read(self._state["cells"])

    def read_dates(self, dates_df: DataFrame) -> DataFrame:
        """Read all rows for the given dates, pruning partitions from other periods."""
        periods = _collect_distinct(dates_df, f"string({self._period})")
        df = self._read(
            partition
            for partition in self._state["cells"]
            if partition.split("_")[0] in periods
        )
        return df.join(dates_df, self._state["layout"]["date_column"], "semi")

    def read_tickers(self, tickers_df: DataFrame) -> DataFrame:
        """Read all rows for the given tickers, pruning partitions from other buckets."""
        buckets = _collect_distinct(tickers_df, f"string({self._bucket})")
        df = self._read(
            partition
            for partition in self._state["cells"]
            if partition.split("_")[1] in buckets
        )
        return df.join(tickers_df, "yf_ticker", "semi")

    def replace(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the entire table with ``df``."""
        self._commit(df, self._state["cells"], notes)

    def upsert(
        self, updates_df: DataFrame, merge_fn: MergeFunction, **notes: Any
    ) -> None:
        """Rewrite the affected partitions with ``merge_fn(existing_df, updates_df)``.

        ``updates_df`` is evaluated twice, so it should be materialized first.
        """
        affected_partitions = _collect_distinct(updates_df, self._cell)
        self._commit(
            merge_fn(self._read(affected_partitions), updates_df),
            affected_partitions,
            notes,
        )

    def _read(self, partitions: Iterable[str]) -> DataFrame:
        manifest = self._state["cells"]
        paths = [
            self.folder.path_of(manifest[partition])
            for partition in partitions
            if partition in manifest
        ]
        if not paths:
            return create_literal_table(self.folder.spark, [], self._schema).limit(0)
        return self.folder.spark.read.schema(self._schema).parquet(*paths)

    def _commit(
        self, df: DataFrame, replaced_partitions: Iterable[str], notes: dict[str, Any]
    ) -> None:
        previous_paths = self._state["cells"]
        version_dir = f"data/{self._version + 1}-{uuid.uuid4().hex[:12]}"
        df = project(df, self.columns, {"cell": self._cell})
        df = df.hint("rebalance", "cell") if self._compact else df
        self.folder.write(
            version_dir, df, "parquet", ["cell"], keep_other_partitions=False
        )
        partition_dirs = self.folder.entries(version_dir, "cell=*")
        new_paths = {
            name.removeprefix("cell="): f"{version_dir}/{name}"
            for name in partition_dirs
        }
        unchanged_paths = {
            partition: previous_paths[partition]
            for partition in previous_paths.keys() - set(replaced_partitions)
        }
        state = {
            **self._state,
            "cells": unchanged_paths | new_paths,
            "notes": self.notes | notes,
        }
        self._version, self._state = commit(self.folder, self._version, state), state
        self._own_files |= set(new_paths.values())
        self._discard_own_files(keep={*previous_paths.values(), *new_paths.values()})

    def _discard_own_files(self, keep: set[str]) -> None:
        """Delete partitions written by this instance that neither of the last two versions uses."""
        for name in self._own_files - keep:
            self.folder.discard(name)
        self._own_files &= keep


def _collect_distinct(df: DataFrame, expr: str) -> set[str]:
    """Collect the distinct values of a SQL expression with at most one value per table partition."""
    return {value for (value,) in df.selectExpr(expr).distinct().collect()}
