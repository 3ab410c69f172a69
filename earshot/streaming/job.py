"""Base class for streaming jobs: checkpoints, commit IDs, dropped-row metrics and run modes."""

import logging
import random
import threading
import time
import uuid
from collections import Counter
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from earshot.sources.locations import Location, short_lived_stages
from earshot.sources.tables import create_empty_df
from earshot.streaming.clock import END_OF_TIME, FeedClock

IDLE_S = 60

BatchWriter = Callable[[DataFrame, str], None]

_POLL_S = 1
_DROP_REASON_MESSAGES = {
    "late": "were published after their window had closed",
    "future": "are dated too far after their publication",
    "out_of_order": "came too far out of publish order",
}

_log = logging.getLogger(__name__)


class StreamJob:
    """A pipeline of streaming queries that share one checkpoint directory.

    Each micro-batch is passed to its writer with a commit ID that is unique to the job and stays
    the same when Spark retries the batch after a failure. The tables in ``earshot.sources`` ignore
    duplicate commits, which gives exactly-once semantics.

    Attributes:
        dropped: Counts of rows dropped in this run as ``late``, ``future`` or ``out_of_order``.
            Each batch's drops are also logged as warnings. Spark counts ``out_of_order`` rows
            after partial aggregation, so several readings may count as one.
    """

    def __init__(self, spark: SparkSession, checkpoint: str) -> None:
        self.spark = spark
        self.checkpoint = Location(spark, checkpoint)
        self.clock = FeedClock(spark, self.checkpoint)
        self.dropped: Counter[str] = Counter()
        self._queries: list[DataStreamWriter] = []
        self._reported: dict[str, int] = {}
        self._wait = self._span = timedelta()
        self._last_heard = time.monotonic()
        if not (self.checkpoint / "job-id").exists():
            self.checkpoint.publish_text("job-id", uuid.uuid4().hex[:12])
        self._id = (self.checkpoint / "job-id").read_text()

    def catch_up(self) -> None:
        """Process all available input, then stop. Intended for scheduled runs."""
        self.clock.refuse_if_drained()
        for writer in self._queries:
            query = writer.trigger(availableNow=True).start()
            try:
                while not query.awaitTermination(_POLL_S):
                    self._report(query)
            finally:
                self._report(query)
        self.clock.note_if_drained()

    def start(
        self, interval_s: int = 10, idle_s: float | None = IDLE_S
    ) -> list[StreamingQuery]:
        """Start the queries in the background, triggering every ``interval_s`` seconds.

        After ``idle_s`` without a reading, the feed is treated as idle rather than delayed, and
        its clock advances in real time from the last publish time. ``idle_s`` must therefore
        exceed the interval between deliveries.
        """
        self.clock.refuse_if_drained()
        interval = f"{interval_s} seconds"
        queries = [
            writer.trigger(processingTime=interval).start() for writer in self._queries
        ]
        self._last_heard = time.monotonic()
        supervisor_args = (queries, max(interval_s, _POLL_S), idle_s)
        threading.Thread(
            target=self._supervise, args=supervisor_args, daemon=True
        ).start()
        return queries

    def advance_clock(self, now: datetime) -> None:
        """Signal that all messages published before ``now`` have arrived.

        The next batch emits the windows that have closed by then, even if no new message arrives.
        """
        self.close_windows(now - self._wait)
        self.time_passed(now)

    def close_windows(self, until: datetime = END_OF_TIME) -> None:
        """Signal that all readings with an event time before ``until`` have arrived.

        The next batch emits the windows that end by then. The default drains the job: it ends the
        feed permanently, and after one more run the checkpoint cannot be resumed. Call this only
        when the job's backlog is at most one batch.
        """
        self.clock.beat(until)

    def time_passed(self, now: datetime) -> None:
        """Hook called when the feed's clock advances without data. Override it to expire state."""

    def admit(
        self, readings: DataFrame, drop_reason: Column, wait_s: int, window_s: int
    ) -> DataFrame:
        """Return readings with a null ``drop_reason``, and count the ``late`` and ``future`` ones.

        The job's windows are ``window_s`` long and close ``wait_s`` after they end.
        """
        self._wait, self._span = timedelta(seconds=wait_s), timedelta(seconds=window_s)
        drop_counts = (
            F.count_if(drop_reason == name).alias(name) for name in ("late", "future")
        )
        max_times = (
            F.max(F.when(drop_reason.isNull(), F.unix_micros(name))).alias(name)
            for name in ("publish_time", "event_time")
        )
        return readings.observe("admission", *drop_counts, *max_times).filter(
            drop_reason.isNull()
        )

    def add_query(self, name: str, writer: DataStreamWriter) -> None:
        """Append a query to the pipeline."""
        self._queries.append(
            writer.option("checkpointLocation", (self.checkpoint / name).path)
        )

    def add_stage(
        self,
        name: str,
        stream_df: DataFrame,
        write_fn: BatchWriter,
        cache: bool = True,
        one_pass: bool = False,
    ) -> None:
        """Add a query that calls ``write_fn(batch_df, commit)`` for each non-empty micro-batch.

        ``cache`` can be disabled for a plain scan, which is cheaper to recompute than to cache.
        With ``one_pass``, the batch is neither cached nor counted first. ``write_fn`` then also
        receives empty batches and must fully evaluate every batch, even one it already committed.
        """

        def has_rows(batch_df: DataFrame) -> bool:
            # count() evaluates every partition, which stateful queries require even on a retry.
            return batch_df.persist().count() > 0 if cache else not batch_df.isEmpty()

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                if one_pass or has_rows(batch_df):
                    # Adaptive query execution is disabled in a stateful query's session. Rebind
                    # the batch to the job's session so the writer's joins get skew handling.
                    rebound_df = create_empty_df(self.spark, batch_df.schema).union(
                        batch_df
                    )
                    with short_lived_stages():
                        write_fn(rebound_df, f"{name}-{self._id}-{batch_id:010d}")
            finally:
                batch_df.unpersist()

        self.add_query(name, stream_df.writeStream.foreachBatch(write_batch))

    def _supervise(
        self, queries: list[StreamingQuery], poll_interval_s: int, idle_s: float | None
    ) -> None:
        while all(query.isActive for query in queries):
            # Add jitter so that polls do not always coincide with a running trigger.
            time.sleep(poll_interval_s * random.uniform(0.5, 1))
            try:
                for query in queries:
                    self._report(query)
                if idle_s is not None:
                    self._run_on_if_quiet(queries, idle_s)
            except Exception:
                _log.exception(
                    "could not look after the feed; trying again in %d s",
                    poll_interval_s,
                )

    def _run_on_if_quiet(self, queries: list[StreamingQuery], idle_s: float) -> None:
        statuses = [query.status for query in queries]
        is_busy = any(
            status["isTriggerActive"] and status["isDataAvailable"]
            for status in statuses
        )
        elapsed_s = time.monotonic() - self._last_heard
        if (
            elapsed_s >= idle_s
            and not is_busy
            and (high_water_marks := self.clock.newest())
        ):
            max_publish_time, max_event_time = high_water_marks
            now = max_publish_time + timedelta(seconds=elapsed_s)
            # Later windows are still empty. Leave them open in case the feed is only delayed.
            self.close_windows(min(now - self._wait, max_event_time + self._span))
            self.time_passed(now)

    def _report(self, query: StreamingQuery) -> None:
        """Record metrics for the batches that have completed since the last call."""
        last_progress = query.lastProgress
        run_id = query.runId
        if last_progress is None:
            return
        next_batch_id = self._reported.get(run_id, 0)
        for progress in (
            [last_progress]
            if last_progress.batchId <= next_batch_id
            else query.recentProgress
        ):
            # Idle triggers also report progress, using the ID of the upcoming batch.
            has_run = "addBatch" in progress.durationMs
            if has_run and progress.batchId >= next_batch_id:
                self._account_for(progress)
            next_batch_id = max(next_batch_id, progress.batchId + has_run)
        self._reported[run_id] = next_batch_id

    def _account_for(self, progress: StreamingQueryProgress) -> None:
        drop_counts = Counter(
            out_of_order=sum(
                op.numRowsDroppedByWatermark for op in progress.stateOperators
            )
        )
        if metrics := progress.observedMetrics.get("admission"):
            drop_counts.update(late=metrics.late, future=metrics.future)
            if metrics.event_time is not None:
                self._last_heard = time.monotonic()
                self.clock.note(
                    metrics.publish_time or metrics.event_time, metrics.event_time
                )
        for reason, count in (+drop_counts).items():
            _log.warning(
                "batch %d dropped %d rows that %s",
                progress.batchId,
                count,
                _DROP_REASON_MESSAGES[reason],
            )
        self.dropped += drop_counts
