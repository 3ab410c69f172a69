"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
import os
from datetime import datetime, timezone

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from earshot import schemas
from earshot.sources.tables import table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in schemas.TABLE_SCHEMAS:
        path = table_path(data_dir, table)
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.read_parquet(files).create_view(table)
    return connection


def _plain(value):
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(_plain(item) for item in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_plain(item) for item in value)
    return value


def collect_sorted_rows(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with timestamps normalised to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    rows = result.to_pylist() if isinstance(result, pa.Table) else result

    def sort_key(row: tuple) -> list:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [(value is None, type(value).__name__, value) for value in floats_last]

    return sorted((_plain(row) for row in rows), key=sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return type(left) is type(right) and left == right


def assert_rows_equal(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a rounding tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns and rows as running ``sql`` in DuckDB."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names, actual.column_names
    assert_rows_equal(actual, expected)
