"""Larger inputs must increase the task count rather than the task size, and give the same results."""

import re
from pathlib import Path
from unittest import mock

import pytest

from earshot.analytics import tracks
from earshot.catalog import all_queries
from earshot.models import placement
from earshot.operators import partitioning
from tests.verdict import assert_query_result


@pytest.fixture
def n_tasks(spark) -> int:
    """Return a task count above the session's default parallelism."""
    return spark.sparkContext.defaultParallelism + 5


@pytest.fixture
def run_as_large(spark, awkward_dir, n_tasks, monkeypatch):
    """Return a function that runs and validates a query as if ``table`` needed ``n_tasks`` tasks."""

    def run_query(name: str, table: str):
        size_bytes = Path(awkward_dir, f"{table}.parquet").stat().st_size
        monkeypatch.setattr(partitioning, "SHARE_BYTES", size_bytes // n_tasks)
        result_df = all_queries()[name](spark, awkward_dir)
        assert_query_result(name, result_df, awkward_dir)
        return result_df

    return run_query


@pytest.fixture
def fewest_tasks(capsys):
    """Return a function that finds the minimum partition count of any shuffle on ``key``.

    Shuffles without an explicit partition count are counted as one, since AQE can coalesce them.
    """

    def get_min_partitions(key: str, *dfs) -> int:
        for df in dfs:
            df.select("*").explain("formatted")
        shuffles = re.findall(
            r"hashpartitioning\((.*), (\d+)\), (\w+)", capsys.readouterr().out
        )
        return min(
            int(n_partitions) if origin == "REPARTITION_BY_NUM" else 1
            for keys, n_partitions, origin in shuffles
            if f"{key}#" in keys
        )

    return get_min_partitions


def test_task_count_scales_with_grid_point_count(
    run_as_large, fewest_tasks, monkeypatch
):
    monkeypatch.setattr(placement, "POINTS_PER_TASK", 1_000)
    with mock.patch.object(
        placement, "materialize", wraps=placement.materialize
    ) as materialize_spy:
        placements_df = run_as_large("sniffer_self_survey", "readings")
    n_with_neighbours = placements_df.filter("n_neighbours > 0").count()
    assert (
        fewest_tasks("spot", materialize_spy.call_args.args[0])
        > 2 * n_with_neighbours
        > 0
    )


def test_window_length_sweep_scales_task_count(run_as_large, fewest_tasks, n_tasks):
    assert (
        fewest_tasks("adv_addr", run_as_large("window_length_sweep", "readings"))
        >= n_tasks
    )


def test_unusual_movement_scales_task_count(run_as_large, fewest_tasks, n_tasks):
    daily_df = run_as_large("unusual_movement", "fix_history")
    assert fewest_tasks("adv_addr", daily_df) >= n_tasks
    assert fewest_tasks("holder_id", daily_df) >= n_tasks


def test_track_debouncing_scales_task_count(run_as_large, fewest_tasks, n_tasks):
    with mock.patch.object(
        tracks, "materialize", wraps=tracks.materialize
    ) as materialize_spy:
        debounced_df = run_as_large("debounced_track", "fix_history")
    assert (
        fewest_tasks("adv_addr", materialize_spy.call_args.args[0], debounced_df)
        >= n_tasks
    )


@pytest.mark.parametrize(
    "name", ["grace_period_sweep", "method_comparison", "fix_confidence"]
)
def test_window_scoring_and_selection_scale_task_count(
    run_as_large, fewest_tasks, n_tasks, name
):
    assert fewest_tasks("adv_addr", run_as_large(name, "readings")) >= n_tasks
