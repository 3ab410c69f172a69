"""Tests that streaming locate jobs evaluate each micro-batch once and write it without caching."""

import pytest
from pyspark.errors import StreamingQueryException

from earshot import schemas
from earshot.sources.locations import Location
from earshot.streaming import signals
from tests.builders import add_parquet_file, at, beacon, make_reading, sniffer
from tests.compare import assert_rows_equal
from tests.test_streaming import RestartingJobRunner

# Timestamps of the fixes that a reading in the first ten seconds contributes to, by job type.
FIX_TIMES = {
    signals.DeduplicatedLocateJob: [9.999],
    signals.SlidingLocateJob: [9.999, 19.999, 29.999],
}

pytestmark = pytest.mark.parametrize("job_type", FIX_TIMES)


@pytest.fixture
def feed(spark, tmp_path, job_type) -> RestartingJobRunner:
    return RestartingJobRunner(spark, tmp_path, schemas.READING_SCHEMA, job_type)


def make_expected_first_fixes(
    job_type, sniffer_no: int, n_readings: int
) -> list[tuple]:
    return [
        (beacon(1), at(time), sniffer(sniffer_no), n_readings)
        for time in FIX_TIMES[job_type]
    ]


def test_batches_are_not_cached_and_empty_batches_leave_no_files(
    feed, job_type, tmp_path, monkeypatch
):
    plans = []
    original_append_once = signals.append_once

    def capture_plan(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_append_once(df, *args, **kwargs)

    monkeypatch.setattr(signals, "append_once", capture_plan)
    job = feed.deliver(make_reading(1, 1, -70, 1), make_reading(2, 1, -70, 100))
    assert_rows_equal(job.result(), make_expected_first_fixes(job_type, 1, 1))
    assert len(list((tmp_path / "table").iterdir())) == 1
    assert plans and not any("InMemoryRelation" in plan for plan in plans)


def test_replayed_batch_is_idempotent_and_preserves_open_windows(
    feed, job_type, monkeypatch
):
    original_publish_as = Location.publish_as

    def publish_and_crash(staging, target):
        original_publish_as(staging, target)
        if "/table/" in target.path:
            raise ConnectionError("staged crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="staged"
    ):
        patch.setattr(Location, "publish_as", publish_and_crash)
        feed.deliver(make_reading(2, 1, -70, -99), make_reading(1, 1, -70, 1))
    job = feed.deliver(make_reading(1, 2, -60, 2), make_reading(3, 1, -70, 100))
    earlier_fixes = [
        (beacon(2), at(time - 100), sniffer(1), 1) for time in FIX_TIMES[job_type]
    ]
    assert_rows_equal(
        job.result(), earlier_fixes + make_expected_first_fixes(job_type, 2, 2)
    )


def test_handles_nulls_and_duplicate_ids(feed, job_type, tmp_path):
    strong_reading = make_reading(1, 3, -10, 1)
    rows_with_nulls = [
        (9, *strong_reading[:index], None, *strong_reading[index + 1 :])
        for index in (0, 1, 3, 4, 5)
    ]
    duplicate_rows = [
        (1, *make_reading(1, 1, -70, 1)),
        (None, *make_reading(1, 2, -60, 2)),
    ] * 2
    add_parquet_file(
        tmp_path / "inbox", rows_with_nulls + duplicate_rows, schemas.READING_SCHEMA
    )
    job = feed.job()
    job.catch_up()
    assert_rows_equal(job.result(), [])
    job.close_windows()
    job.catch_up()
    n_readings = 2 if job_type is signals.DeduplicatedLocateJob else 4
    assert_rows_equal(job.result(), make_expected_first_fixes(job_type, 2, n_readings))
