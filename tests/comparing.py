"""Helpers for comparing Spark results with expected rows and the reference SQL definitions."""

import math
from datetime import datetime

import duckdb

from giftwright.definitions import prepend_dependencies
from giftwright.sources.schemas import RAW_COLUMNS


def records(df):
    """Collect a DataFrame's rows as dicts, with timestamps as naive UTC."""
    return [
        {
            k: v.replace(tzinfo=None) if isinstance(v, datetime) else v
            for k, v in row.items()
        }
        for row in df.toArrow().to_pylist()
    ]


def collect_by_key(df, key):
    """Collect rows into a dict indexed by the ``key`` column, asserting that it is unique."""
    rows = records(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def query_duckdb_rows(folder, query):
    """Run a DuckDB query over a folder's exports and the SQL definitions, and return its rows."""
    return query_duckdb_with_types(folder, query)[1]


def query_duckdb_with_types(folder, query):
    """Run a DuckDB query and return its column types, as Spark type names, and its rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in RAW_COLUMNS:
            connection.sql(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        result = connection.sql(prepend_dependencies(query))
        types = [
            str(dtype).lower().replace("varchar", "string") for dtype in result.types
        ]
        return types, [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_same_rows(actual, expected):
    """Assert that two results have the same rows and column order, ignoring row order."""
    actual, expected = (
        r if isinstance(r, list) else records(r) for r in (actual, expected)
    )
    assert len(actual) == len(expected)
    float_cols = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row):
        sort_cols = sorted(row, key=lambda name: name in float_cols)
        return [(row[name] is None, row[name]) for name in sort_cols]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), (actual_row, expected_row)


def assert_rows(df, *expected):
    """Assert that the DataFrame contains exactly the expected tuples, in any order."""
    assert_same_rows(df, [dict(zip(df.columns, row, strict=True)) for row in expected])


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as text."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _values_match(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
