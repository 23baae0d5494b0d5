"""Input table schemas, with batch and streaming readers."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskpanel.checks import DataCheckError, require_columns
from riskpanel.functions.frames import create_literal_table, project
from riskpanel.session import run_in_parallel
from riskpanel.sources.folder import Folder

BAR_KEY = ("yf_ticker", "date")
OHLC_COLUMNS = ("open", "high", "low", "close")
PRICE_COLUMNS = (*OHLC_COLUMNS, "adj_close")
BAR_VALUE_TYPES = {
    **dict.fromkeys(PRICE_COLUMNS, "double"),
    "volume": "bigint",
    "dividends": "double",
    "stock_splits": "double",
}
ARCHIVED_MODELS = ("random_forest", "mlp", "resnet", "ft_transformer", "tabnet")

_DELIVERY_SCHEMA = {
    "bar_id": "bigint",
    "yf_ticker": "string",
    "date": "date",
    **BAR_VALUE_TYPES,
    "fetched_at": "timestamp",
}
_TREE_NODE_SCHEMA = (
    "feature int, threshold double, left_node int, right_node int, probability double"
)

TABLE_SCHEMAS = {
    "stock_bars": _DELIVERY_SCHEMA,
    "index_bars": _DELIVERY_SCHEMA,
    "price_files": {
        "file_id": "bigint",
        **dict.fromkeys(("file_name", "yf_ticker", "csv_text"), "string"),
    },
    "constituents": {
        "row_id": "bigint",
        **dict.fromkeys(
            ("company_name", "industry", "symbol", "series", "isin_code"), "string"
        ),
    },
    "core_indices": dict.fromkeys(
        ("yf_ticker", "index_name", "purpose", "prefix"), "string"
    ),
    "sector_map": {"industry": "string", "sector_proxy_ticker": "string"},
    "move_reviews": {
        "review_id": "bigint",
        "date": "date",
        **dict.fromkeys(("yf_ticker", "large_move_reason", "review_status"), "string"),
    },
    "model_scores": {
        "score_id": "bigint",
        "date": "date",
        "yf_ticker": "string",
        "target": "string",
        **dict.fromkeys(ARCHIVED_MODELS, "double"),
    },
    "stored_models": {
        "model_name": "string",
        "features": "array<string>",
        **dict.fromkeys(("fill_values", "centers", "scales"), "array<double>"),
        "trees": f"array<array<struct<{_TREE_NODE_SCHEMA}>>>",
        "layers": "array<array<struct<bias double, weights array<double>>>>",
    },
    "index_master": {"row_id": "bigint", "index_name": "string"},
    "search_hits": {
        "hit_id": "bigint",
        **dict.fromkeys(("index_name", "source_method", "raw_result"), "string"),
    },
}
# If a source omits these, missing columns are read as null and missing tables as empty.
OPTIONAL_COLUMNS = {"dividends", "stock_splits", "series", "isin_code"}
OPTIONAL_TABLES = {"move_reviews"}

_HEADER_TRANSLATION = str.maketrans({" ": "_", "-": "_", "/": "_", ".": "", "%": "pct"})


def get_schema_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in TABLE_SCHEMAS[table].items()
    )


def column_name(header: str) -> str:
    """Normalize a spreadsheet header, e.g. ``' Div Yield %'`` to ``div_yield_pct``."""
    return header.strip().lower().translate(_HEADER_TRANSLATION)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename spreadsheet headers to snake_case column names."""
    return df.toDF(*map(column_name, df.columns))


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the table's declared columns. Raises if a required column is missing."""
    schema = TABLE_SCHEMAS[table]
    source_columns = set(df.columns)
    require_columns(
        df, (name for name in schema if name not in OPTIONAL_COLUMNS), table
    )
    cast_exprs = {
        name: f"CAST({name if name in source_columns else 'NULL'} AS {data_type})"
        for name, data_type in schema.items()
    }
    return project(df, [], cast_exprs)


def read_table(
    spark: SparkSession, data_dir: str, table: str, only_files: Sequence[str] = ()
) -> DataFrame:
    """Read ``<table>.parquet`` from a data folder, falling back to ``<table>.csv``.

    ``only_files`` restricts the read to a subset of the paths from :func:`list_table_files`.
    """
    folder = Folder(spark, str(data_dir))
    if folder.exists(f"{table}.parquet"):
        base_path = folder.path_of(f"{table}.parquet")
        reader = spark.read
        if only_files and folder.is_folder(f"{table}.parquet"):
            reader = reader.option("basePath", base_path)
        return conform_to_schema(reader.parquet(*(only_files or [base_path])), table)
    if folder.exists(f"{table}.csv"):
        paths = list(only_files) or [folder.path_of(f"{table}.csv")]
        raw_df = spark.read.csv(paths, header=True, multiLine=True, escape='"')
        return conform_to_schema(normalize_columns(raw_df), table)
    if table in OPTIONAL_TABLES:
        return create_literal_table(spark, [], get_schema_ddl(table))
    raise DataCheckError(f"{data_dir} has no table {table}")


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables, listing their files in parallel."""
    return run_in_parallel(
        spark, *(partial(read_table, spark, data_dir, name) for name in tables)
    )


def list_table_files(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """List the ``path``, size and modification time of a table's files without opening them."""
    folder = Folder(spark, str(data_dir))
    for name in (f"{table}.parquet", f"{table}.csv"):
        if folder.exists(name):
            files_df = spark.read.format("binaryFile").load(folder.path_of(name))
            return files_df.select("path", "length", "modificationTime")
    raise DataCheckError(f"{data_dir} has no table {table}")


def get_table_versions(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> dict[str, list]:
    """Return a file metadata fingerprint of each table for change detection."""
    folder = Folder(spark, str(data_dir))
    names = (
        f"{table}.{extension}" for table in tables for extension in ("parquet", "csv")
    )
    return {name: folder.size_and_age(name) for name in names if folder.exists(name)}


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``<table>.parquet`` (a landing folder or a single file) with its declared schema."""
    folder = Folder(spark, str(data_dir))
    name = f"{table}.parquet"
    if not folder.exists(name):
        raise DataCheckError(f"{data_dir} has no table {table}")
    reader = spark.readStream.schema(get_schema_ddl(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source requires a folder or a glob, so express a single file as a glob.
    pattern = name if folder.is_folder(name) else re.sub(r"(.)$", r"[\1]", name)
    return reader.parquet(folder.path_of(pattern))
