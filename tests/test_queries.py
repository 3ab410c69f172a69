"""Tests each catalog query against its reference SQL or brute-force check on three datasets."""

import pytest

from earshot.catalog import all_queries
from tests.verdict import assert_query_result

QUERIES = all_queries()


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, empty_dir) -> dict[str, str]:
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(spark, folders, side_by_side) -> dict:
    return side_by_side(
        lambda name, tables: QUERIES[name](spark, folders[tables]).toArrow()
    )


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference(results, folders, name, tables):
    assert_query_result(name, results[name, tables].result(), folders[tables])
