"""Validate query results against reference SQL, falling back to a brute-force check."""

import pyarrow as pa
from pyspark.sql import DataFrame

from earshot.catalog import all_queries, get_reference_sql
from tests import brute_force
from tests.compare import assert_matches_sql, connect_duckdb, collect_sorted_rows


def assert_query_result(name: str, result: DataFrame | pa.Table, data_dir: str) -> None:
    """Assert that ``result`` is the expected output of query ``name`` for the tables in ``data_dir``."""
    sql = get_reference_sql(all_queries()[name])
    if sql is not None:
        assert_matches_sql(result, sql, data_dir)
        return
    with connect_duckdb(data_dir) as connection:
        check = getattr(brute_force, f"check_{name}")
        check(
            collect_sorted_rows(result),
            lambda statement: connection.sql(statement).fetchall(),
        )
