"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from earshot import schemas
from earshot.session import get_session
from tests.awkward import make_edge_case_tables
from tests.builders import write_tables

# The test tables are tiny, so JIT compilation time matters more than peak performance.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "4",
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a directory of realistic tables, large enough to evaluate the trained models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Return a directory of small edge-case tables: ties, boundary values, nulls and duplicates."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(schemas.TABLE_SCHEMAS, [])
    )


@pytest.fixture(scope="module")
def side_by_side(request):
    """Provide a runner that calls a function concurrently for each selected test in the module.

    Small Spark jobs spend most of their time waiting, so a thread pool is much faster. The runner
    passes each test's parameters to the function and returns completed futures keyed by their values.
    """
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]

    def run_concurrently(func) -> dict:
        with ThreadPoolExecutor(max_workers=5, thread_name_prefix="test") as pool:
            cases = (item.callspec.params for item in selected_tests)
            return {tuple(case.values()): pool.submit(func, **case) for case in cases}

    return run_concurrently
