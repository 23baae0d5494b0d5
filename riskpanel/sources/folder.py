"""Access to a job's output folder on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskpanel.session import run_in_parallel

_CSV_DIALECT = {"header": "true", "escape": '"', "lineSep": "\n"}
_WRITE_OPTIONS = {
    # Multiline CSV is not splittable on read, so cap the number of records per file.
    "csv": {
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "maxRecordsPerFile": "2000000",
    },
    "parquet": {"compression": "zstd"},
    "json": {},
}
_READ_OPTIONS = {
    # Use a sentinel nullValue so that an empty field reads as null and "" as an empty string.
    "csv": {
        **_CSV_DIALECT,
        "multiLine": "true",
        "nullValue": "\uffff",
        "mode": "FAILFAST",
    },
    "parquet": {},
    "json": {"mode": "FAILFAST"},
}


@dataclass(frozen=True)
class Folder:
    """Reads and writes tables and small text or JSON files under a base path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, self.path_of(name))

    def path_of(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path.rstrip('/')}/{name}"

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str,
        partition_by: Sequence[str] = (),
        keep_other_partitions: bool = True,
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Write a table, overwriting any previous output with the same name.

        Partitioned tables use dynamic partition overwrite by default: only partitions present in
        ``df`` are replaced, and only after all tasks succeed.
        """
        options = {**_WRITE_OPTIONS[file_format], **(options or {})}
        writer = df.write.format(file_format).options(**options)
        if partition_by:
            overwrite_mode = "dynamic" if keep_other_partitions else "static"
            writer = writer.partitionBy(*partition_by).option(
                "partitionOverwriteMode", overwrite_mode
            )
        writer.mode("overwrite").save(self.path_of(name))

    def read(self, name: str, schema: StructType | str, file_format: str) -> DataFrame:
        """Read a table written by :meth:`write`, using an explicit schema."""
        reader = self.spark.read.format(file_format).options(
            **_READ_OPTIONS[file_format]
        )
        return reader.schema(schema).load(self.path_of(name))

    def store(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Write a table and read it back."""
        self.write(name, df, file_format)
        return self.read(name, df.schema, file_format)

    def write_reports(self, reports: Mapping[str, DataFrame]) -> None:
        """Write several tables as CSV in parallel."""
        write_actions = (
            partial(self.write, name, df, "csv") for name, df in reports.items()
        )
        run_in_parallel(self.spark, *write_actions)

    def write_text(self, name: str, text: str, overwrite: bool = True) -> None:
        """Write a small UTF-8 file. Raises if it exists and ``overwrite`` is false."""
        file_system, path = self._locate(name)
        stream = file_system.create(path, overwrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        file_system, path = self._locate(name)
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_json(
        self, name: str, document: Mapping[str, Any], overwrite: bool = True
    ) -> None:
        """Write a JSON document, serializing dates as ISO strings."""
        self.write_text(
            name, json.dumps(document, indent=2, default=str) + "\n", overwrite
        )

    def read_json(self, name: str) -> dict[str, Any] | None:
        """Read a JSON document, or return ``None`` if it is missing or only partially written."""
        if not self.exists(name):
            return None
        try:
            return json.loads(self.read_text(name))
        except json.JSONDecodeError:
            return None

    def exists(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        file_system, path = self._locate(name)
        return file_system.exists(path)

    def is_folder(self, name: str) -> bool:
        """Return whether the entry exists and is a folder."""
        file_system, path = self._locate(name)
        return file_system.isDirectory(path)

    def entries(self, name: str, pattern: str) -> list[str]:
        """List the entry names in a subfolder that match a glob pattern."""
        file_system, path = self._locate(f"{name}/{pattern}")
        return [
            status.getPath().getName() for status in file_system.globStatus(path) or []
        ]

    def size_and_age(self, name: str) -> list[int]:
        """Return an entry's file count, byte size and modification time for change detection."""
        file_system, path = self._locate(name)
        summary = file_system.getContentSummary(path)
        modified_at = file_system.getFileStatus(path).getModificationTime()
        return [summary.getFileCount(), summary.getLength(), modified_at]

    def discard(self, name: str) -> None:
        """Delete an entry recursively. Use only on uniquely named entries created by this run."""
        file_system, path = self._locate(name)
        file_system.delete(path, True)

    def discard_on_exit(self, name: str) -> None:
        """Like :meth:`discard`, but defer deletion until the application exits."""
        file_system, path = self._locate(name)
        file_system.deleteOnExit(path)

    def _locate(self, name: str) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for an entry."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path_of(name))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
