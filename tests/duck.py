"""Helpers for running the jobs' DuckDB reference queries and comparing result tables."""

from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from riskpanel.plans import evaluation_sql, features_sql

# Common subqueries, innermost first. Each is materialized once per data directory.
SHARED_QUERIES = (
    features_sql.RSI_SQL,
    features_sql.FEATURE_PANEL_SQL,
    features_sql.TARGET_PANEL_SQL,
    evaluation_sql.OUTCOMES_SQL,
)


@cache
def _connect(data_dir):
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection


@cache
def _materialize_shared_query(data_dir, number):
    query = _substitute_shared_queries(data_dir, SHARED_QUERIES[number], below=number)
    _connect(data_dir).execute(f"CREATE TABLE shared_{number} AS {query}")
    return f"SELECT * FROM shared_{number}"


def _substitute_shared_queries(data_dir, query, below):
    for index in reversed(range(below)):
        if SHARED_QUERIES[index] in query:
            query = query.replace(
                SHARED_QUERIES[index], _materialize_shared_query(data_dir, index)
            )
    return query


def run_sql(data_dir, query):
    """Run a query against the tables in ``data_dir`` and return the result as an Arrow table."""
    rewritten_query = _substitute_shared_queries(
        data_dir, query, below=len(SHARED_QUERIES)
    )
    return _connect(data_dir).sql(rewritten_query).to_arrow_table()


def assert_same_table(actual, expected, check_column_order=True):
    """Assert equal columns, types and rows, ignoring row order. Doubles are compared approximately."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    order_fields = list if check_column_order else sorted
    schemas = [
        order_fields((f.name, str(f.type)) for f in table.schema)
        for table in (actual, expected)
    ]
    assert (
        schemas[0] == schemas[1]
    ), f"columns differ: {set(schemas[0]) ^ set(schemas[1]) or 'order'}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    column_names = sorted(
        actual.column_names, key=lambda name: actual[name].type == pa.float64()
    )
    sort_keys = [(name, "ascending") for name in column_names]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in column_names:
        actual_values, expected_values = (
            t[name].to_numpy(zero_copy_only=False) for t in (actual, expected)
        )
        np.testing.assert_array_equal(
            actual[name].is_null(), expected[name].is_null(), name
        )
        if actual[name].type == pa.float64():
            np.testing.assert_allclose(
                actual_values, expected_values, rtol=1e-9, atol=1e-11, err_msg=name
            )
        else:
            np.testing.assert_array_equal(actual_values, expected_values, name)
