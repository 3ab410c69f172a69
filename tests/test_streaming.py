"""Tests for streaming job behaviour across micro-batches and restarts."""

import itertools
import os
import time
from contextlib import contextmanager

import pytest

from earshot import schemas
from earshot.rules import Rules
from earshot.sources import tables
from earshot.streaming.backfill import BackfillJob
from earshot.streaming.events import PresenceEventJob
from earshot.streaming.monitoring import SnifferSilenceJob
from earshot.streaming.service import PresenceService
from earshot.streaming.signals import (
    DeduplicatedLocateJob,
    SlidingLocateJob,
    SmoothedRssiJob,
)
from earshot.streaming.visits import VisitJob
from tests.builders import (
    add_parquet_file,
    at,
    beacon,
    fix,
    make_message,
    payload,
    make_reading,
    sniffer,
    stored,
)
from tests.compare import assert_rows_equal, collect_sorted_rows

SERVICE_PATHS = ("history", "store", "decoded", "checkpoint")


class RestartingJobRunner:
    """Feeds rows to a streaming job, recreating the job for every batch to simulate a restart."""

    def __init__(
        self, spark, base_dir, schema, job_type, paths=("table", "checkpoint")
    ):
        self._inbox = base_dir / "inbox"
        self._schema = schema
        self._ids = itertools.count()
        self._inbox.mkdir()
        job_paths = {name: str(base_dir / name) for name in paths}
        stream_df = tables.stream_files(spark, str(self._inbox), schema)
        self.job = lambda **options: job_type(stream_df, **job_paths, **options)

    def put(self, *rows):
        add_parquet_file(
            self._inbox, [(next(self._ids), *row) for row in rows], self._schema
        )

    def deliver(self, *rows, **options):
        self.put(*rows)
        job = self.job(**options)
        job.catch_up()
        return job


@contextmanager
def running(job, **options):
    queries = job.start(interval_s=0, **options)
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


def wait_until(condition) -> None:
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.5)


@pytest.fixture
def service_feed(spark, tmp_path) -> RestartingJobRunner:
    return RestartingJobRunner(
        spark, tmp_path, schemas.MESSAGE_SCHEMA, PresenceService, SERVICE_PATHS
    )


def test_service_emits_each_fix_once_when_its_window_closes(service_feed):
    future_message = make_message(2, 1, -60, 86_400, -86_390)
    clock_skew_message = make_message(3, 1, -60, 29.999, -10)
    service = service_feed.deliver(
        make_message(1, 1, -70, 1), future_message, clock_skew_message, (at(2), "junk")
    )
    assert_rows_equal(service.history(), [])

    on_time_message = make_message(1, 2, -50, 5, 14.999)
    late_message = make_message(1, 3, -10, 5, 15)
    service = service_feed.deliver(
        on_time_message, late_message, make_message(1, 1, -60, 30)
    )
    assert_rows_equal(service.history(), [fix(1, 2, 9.999)])
    assert_rows_equal(service.store.entries(), [stored(1, 2, 9.999)])

    service.close_windows(at(30))
    service.catch_up()
    assert_rows_equal(service.history(), [fix(1, 2, 9.999), fix(3, 1, 29.999)])

    service = service_feed.deliver(
        make_message(4, 1, -60, 200), make_message(4, 1, -60, 230)
    )
    assert len(collect_sorted_rows(service.history())) == 4
    assert_rows_equal(
        service.store.entries(), [stored(1, 1, 39.999), stored(4, 1, 209.999)]
    )
    assert_rows_equal(service.quarantined(), [(3, "junk", "malformed_json")])


@pytest.mark.parametrize(("reorder_s", "winner"), [(0, 1), (60, 2)])
def test_out_of_order_messages_are_accepted_or_dropped_with_warning(
    service_feed, caplog, reorder_s, winner
):
    service_feed.deliver(
        make_message(1, 1, -70, 1), make_message(2, 1, -70, 50), reorder_s=reorder_s
    )
    out_of_order_message = make_message(1, 2, -50, 2)
    service = service_feed.deliver(
        out_of_order_message, make_message(2, 1, -70, 90), reorder_s=reorder_s
    )
    assert_rows_equal(
        service.history().filter(f"adv_addr = '{beacon(1)}'"), [fix(1, winner, 9.999)]
    )
    assert ("out of publish order" in caplog.text) == (reorder_s == 0)


def test_service_runs_in_background(service_feed):
    service = service_feed.job()
    with running(service) as queries:
        service_feed.put(make_message(1, 1, -70, 1), make_message(1, 2, -60, 45))
        for query in queries:
            query.processAllAvailable()
    assert_rows_equal(service.history(), [fix(1, 1, 9.999)])


def test_running_service_handles_idle_source_and_reports_dropped_rows(
    service_feed, caplog
):
    service = service_feed.job(rules=Rules(window_s=1, grace_s=1, expiry_s=4))
    with running(service, idle_s=2):
        late_message = make_message(2, 1, -70, -50, 50)
        future_message = make_message(3, 1, -70, 99, -99)
        service_feed.put(
            make_message(1, 1, -70, 0), late_message, late_message, future_message
        )
        wait_until(lambda: not service.history().isEmpty())
        service_feed.put(make_message(1, 2, -70, 1), make_message(4, 1, -70, -30))
        wait_until(
            lambda: service.history().count() == 2 and service.store.entries().isEmpty()
        )
    assert_rows_equal(service.history(), [fix(1, 1, 0.999), fix(1, 2, 1.999)])
    assert service.dropped == {"late": 2, "future": 1, "out_of_order": 1}
    assert "dropped 2 rows that were published after" in caplog.text


def test_positions_expire_without_new_traffic(service_feed):
    service = service_feed.deliver(make_message(1, 1, -70, 1))
    for now, expected in [(19.999, []), (20, [stored(1, 1, 9.999)]), (189.999, [])]:
        service.advance_clock(at(now))
        service.catch_up()
        assert_rows_equal(service.store.entries(), expected)
    service = service_feed.deliver(
        make_message(1, 2, -70, 191), make_message(2, 2, -70, 221)
    )
    assert_rows_equal(service.history(), [fix(1, 1, 9.999), fix(1, 2, 199.999)])
    assert_rows_equal(service.store.entries(), [stored(1, 2, 199.999)])


def test_resuming_from_drained_checkpoint_raises(service_feed):
    service = service_feed.deliver(make_message(1, 1, -70, 1))
    service.close_windows()
    service.catch_up()
    for resume in (service.catch_up, service_feed.job().start):
        with pytest.raises(RuntimeError, match="drained"):
            resume()
    assert_rows_equal(service_feed.job().history(), [fix(1, 1, 9.999)])


def test_text_file_spanning_five_minutes_produces_all_fixes(spark, tmp_path):
    lines = [payload(1, 1, -70, seconds) for seconds in [0, *range(0, 300, 10), 86_400]]
    (tmp_path / "inbox").mkdir()
    (input_file := tmp_path / "inbox" / "lines.txt").write_text("\n".join(lines))
    os.utime(input_file, (0, at(300).timestamp()))
    messages_df = tables.stream_messages(spark, str(input_file.parent), "text")
    service = PresenceService(
        messages_df, **{name: str(tmp_path / name) for name in SERVICE_PATHS}
    )
    service.close_windows()
    service.catch_up()
    assert_rows_equal(
        service.history(), [fix(1, 1, seconds + 9.999) for seconds in range(0, 300, 10)]
    )
    assert service.dropped == {"future": 1}
    assert service.readings().select("message_id").distinct().count() == len(lines)


@pytest.mark.parametrize(
    "job_type", [DeduplicatedLocateJob, SlidingLocateJob, SmoothedRssiJob]
)
def test_signal_jobs_accept_out_of_order_readings_within_tolerance(
    spark, tmp_path, job_type
):
    runner = RestartingJobRunner(spark, tmp_path, schemas.READING_SCHEMA, job_type)
    runner.deliver(make_reading(2, 1, -70, 100), reorder_s=100)
    job = runner.deliver(
        make_reading(1, 1, -70, 1), make_reading(2, 1, -70, 300), reorder_s=100
    )
    assert (
        not job.dropped
        and not job.result().filter(f"adv_addr = '{beacon(1)}'").isEmpty()
    )


@pytest.mark.parametrize("method", ["max", "Mean"])
def test_service_rejects_unknown_method_before_writing_files(
    service_feed, tmp_path, method
):
    with pytest.raises(ValueError, match="unknown method"):
        service_feed.job(method=method)
    assert [path.name for path in tmp_path.iterdir()] == ["inbox"]


def test_backfill_ingests_each_text_file_exactly_once(spark, tmp_path):
    archive_dir = tmp_path / "archive"
    archive_dir.mkdir()
    add_parquet_file(tmp_path / "history", [fix(1, 1, 9.999)], schemas.FIX_SCHEMA)
    paths = {
        name: str(tmp_path / name) for name in ("history", "quarantine", "checkpoint")
    }

    def run_backfill():
        job = BackfillJob(spark, str(archive_dir), **paths, archive_format="text")
        job.catch_up()
        return job.history()

    (archive_dir / "monday.txt").write_text(payload(1, 1, -70, 1) + "\nnot json\n")
    assert_rows_equal(run_backfill(), [fix(1, 1, 9.999)] * 2)
    assert_rows_equal(run_backfill(), [fix(1, 1, 9.999)] * 2)
    (archive_dir / "tuesday.txt").write_text(payload(2, 1, -70, 86_400))
    assert_rows_equal(run_backfill(), [fix(1, 1, 9.999)] * 2 + [fix(2, 1, 86_409.999)])
    for days_old in (8, 9_000):
        (old_file := archive_dir / f"{days_old}.txt").write_text(
            payload(days_old, 1, -70, 0)
        )
        os.utime(old_file, (0, time.time() - days_old * 86_400))
    assert run_backfill().count() == 5


def test_late_fix_merges_two_visits_across_time_partitions(spark, tmp_path):
    runner = RestartingJobRunner(
        spark, tmp_path, schemas.SEQUENCED_FIX_SCHEMA, VisitJob
    )
    long_visit_fixes = [fix(1, 2, seconds) for seconds in range(80, 9_000, 170)]
    assert (
        len(
            collect_sorted_rows(
                runner.deliver(fix(1, 1, -100), *long_visit_fixes).result()
            )
        )
        == 2
    )
    visits_df = runner.deliver(fix(1, 3, -10), fix(1, 9, 80)).result()
    merged_visit = (
        beacon(1),
        at(-100),
        at(8_920),
        sniffer(1),
        sniffer(2),
        len(long_visit_fixes) + 2,
        3,
    )
    assert_rows_equal(visits_df, [merged_visit])


def test_late_update_retracts_expiry_event(spark, tmp_path):
    def get_events(job) -> list:
        return (
            job.result()
            .filter(f"adv_addr = '{beacon(1)}'")
            .select("event_time", "event")
        )

    runner = RestartingJobRunner(
        spark, tmp_path, schemas.SEQUENCED_FIX_SCHEMA, PresenceEventJob
    )
    job = runner.deliver(fix(1, 1, 0), fix(2, 1, 180))
    assert_rows_equal(get_events(job), [(at(0), "insert"), (at(180), "expire")])
    job = runner.deliver(fix(1, 2, 100), fix(1, 3, 50))
    assert_rows_equal(get_events(job), [(at(0), "insert"), (at(100), "update")])
    job = runner.deliver(fix(2, 1, 280))
    assert_rows_equal(
        get_events(job), [(at(0), "insert"), (at(100), "update"), (at(280), "expire")]
    )


def test_sniffer_silence_is_reported_while_ongoing(spark, tmp_path):
    runner = RestartingJobRunner(
        spark, tmp_path, schemas.READING_SCHEMA, SnifferSilenceJob
    )
    assert_rows_equal(
        runner.deliver(
            make_reading(1, 1, -60, 0), make_reading(1, 2, -60, 7_200)
        ).result(),
        [],
    )
    assert_rows_equal(
        runner.deliver(make_reading(1, 2, -60, 7_200.001)).result(),
        [(sniffer(1), at(0), None)],
    )
    assert_rows_equal(
        runner.deliver(make_reading(1, 1, -60, 9_000)).result(),
        [(sniffer(1), at(0), at(9_000))],
    )


def test_smoothing_state_is_restored_after_restart(spark, tmp_path):
    runner = RestartingJobRunner(
        spark, tmp_path, schemas.READING_SCHEMA, SmoothedRssiJob
    )
    runner.deliver(make_reading(1, 1, -60, 0), make_reading(1, 1, -70, 170))
    job = runner.deliver(make_reading(1, 1, -80, 350), make_reading(1, 1, -1, 400))
    smoothed_df = job.result().select("window_start", "smoothed_rssi")
    assert_rows_equal(smoothed_df, [(at(0), -60.0), (at(170), -63.0), (at(350), -80.0)])


def test_reading_with_null_publish_time_does_not_close_windows(spark, tmp_path):
    runner = RestartingJobRunner(
        spark, tmp_path, schemas.READING_SCHEMA, DeduplicatedLocateJob
    )
    null_publish_time_reading = (*make_reading(2, 1, -60, 86_400)[:-1], None)
    runner.deliver(make_reading(1, 1, -70, 1), null_publish_time_reading)
    job = runner.deliver(make_reading(1, 2, -60, 2), make_reading(1, 1, -60, 30))
    assert_rows_equal(job.result(), [(beacon(1), at(9.999), sniffer(2), 2)])
