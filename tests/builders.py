"""Builders for small test tables. All tickers, names and prices are synthetic."""

import datetime as dt
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskpanel.sources.tables import TABLE_SCHEMAS, PRICE_COLUMNS, get_schema_ddl

NAN, INF = float("nan"), float("inf")
FIRST_DAY = dt.date(2024, 1, 1)

_id_counter = count(1)


def day(offset):
    return FIRST_DAY + dt.timedelta(days=int(offset))


def make_delivery(ticker, day_offset, price=10.0, hours_late=0, **overrides):
    """Build a delivery for ``day_offset`` (undated if ``None``) with all prices set to ``price``."""
    noon = dt.datetime.combine(day(day_offset or 0), dt.time(12), dt.timezone.utc)
    return {
        "bar_id": next(_id_counter),
        "yf_ticker": ticker,
        "date": None if day_offset is None else day(day_offset),
        **dict.fromkeys(PRICE_COLUMNS, price),
        "volume": 100,
        "fetched_at": noon + dt.timedelta(hours=hours_late),
        **overrides,
    }


def make_price_history(ticker, prices, start=0):
    return [
        make_delivery(ticker, day_offset, price)
        for day_offset, price in enumerate(prices, start)
    ]


def random_walk(seed, length):
    """Generate random-walk prices in single precision, matching the vendor's data."""
    steps = np.random.default_rng(seed).normal(0, 0.03, length)
    return (100 * np.exp(steps.cumsum())).astype(np.float32).tolist()


def make_stump(threshold, left_probability, right_probability, **split_overrides):
    root = {
        "feature": 0,
        "threshold": threshold,
        "left_node": 1,
        "right_node": 2,
        **split_overrides,
    }
    return [root, {"probability": left_probability}, {"probability": right_probability}]


def model(name, *trees, **overrides):
    defaults = {
        "features": ["x"],
        "fill_values": [2.0],
        "centers": [],
        "scales": [],
        "layers": [],
    }
    return {"model_name": name, **defaults, "trees": list(trees), **overrides}


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples. ``schema`` is an input table name or DDL string."""
    spark_schema = StructType.fromDDL(
        get_schema_ddl(schema) if schema in TABLE_SCHEMAS else schema
    )
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_data_folder(path, **tables):
    """Write every input table to ``path`` as Parquet. Unspecified tables are written empty."""
    Path(path).mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{path}/{name}.parquet"
        )
    return str(path)


def collect_by_key(df, key_col, value_col=None):
    """Collect a DataFrame into a dict mapping ``key_col`` to the row, or to ``value_col`` if set."""
    return {
        row[key_col]: row if value_col is None else row[value_col]
        for row in df.collect()
    }


def collect_in_date_order(df, column):
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.date)]
