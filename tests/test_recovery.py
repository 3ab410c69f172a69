"""Tests that each streaming job produces the same table with a crash injected after every write.

The jobs also run with different micro-batch boundaries than in a failure-free run.
"""

import threading
from functools import partialmethod

import pytest
from pyspark.errors import StreamingQueryException

from earshot.catalog import all_queries
from earshot.sources.locations import Location
from earshot.streaming.job import StreamJob
from earshot.streaming.replay import Replay
from tests.verdict import assert_query_result

JOBS = {
    name: query
    for name, query in all_queries().items()
    if name.endswith("_job") or query.__module__.endswith(".live")
    # Exclude batch jobs, which have no micro-batch to replay.
    if not name.startswith("history_")
}


def uncommit_last_ingest_batch(job: StreamJob) -> bool:
    """Delete the last ingest checkpoint commit to simulate a crash just after a file sink write."""
    commits_dir = job.checkpoint / "ingest" / "commits"
    for name in commits_dir.names()[-1:]:
        (commits_dir / name).discard()
        (job.checkpoint / "drained").discard()
    return commits_dir.exists()


@pytest.fixture(scope="module")
def outcomes(spark, awkward_dir, side_by_side) -> dict:
    original_publish_as = Location.publish_as
    original_catch_up = StreamJob.catch_up
    thread_state = threading.local()

    def publish_and_crash(staging, target):
        original_publish_as(staging, target)
        # Only fail micro-batch writes, which run on Spark's threads.
        if not threading.current_thread().name.startswith("test"):
            raise ConnectionError("staged crash")

    def catch_up_with_recovery(job):
        retry_until_done(job)
        if uncommit_last_ingest_batch(job):
            thread_state.crashes += 1
            retry_until_done(job)

    def retry_until_done(job):
        for _ in range(10):
            try:
                return original_catch_up(job)
            except StreamingQueryException as error:
                assert "staged crash" in str(error)
                thread_state.crashes += 1
        raise AssertionError("the job keeps writing the same commit")

    def run_job(name: str) -> tuple:
        thread_state.crashes = 0
        return JOBS[name](spark, awkward_dir).toArrow(), thread_state.crashes

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "publish_as", publish_and_crash)
        patch.setattr(StreamJob, "catch_up", catch_up_with_recovery)
        patch.setattr(Replay, "feed", partialmethod(Replay.feed, min_batches=3))
        return side_by_side(run_job)


@pytest.mark.parametrize("name", JOBS)
def test_output_is_unchanged_after_crash_recovery(outcomes, awkward_dir, name):
    result, n_crashes = outcomes[(name,)].result()
    assert n_crashes >= 2
    assert_query_result(name, result, awkward_dir)
