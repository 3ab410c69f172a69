"""Streaming jobs over decoded readings that arrive in publish order.

Their state is bounded by the watermark. Readings without a publish time are skipped, because a
bad event time in one of them could advance the watermark and close every window. If the source
can deliver out of order, ``reorder_s`` sets the tolerance, and output is delayed by that amount.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.times import add_seconds
from earshot.operators import admission, locate
from earshot.rules import DEFAULT_RULES, Rules
from earshot.sources.appends import append_once, has_commit, read_committed_rows
from earshot.sources.versioned import VersionedTable
from earshot.streaming.job import StreamJob
from earshot.streaming.windows import score_closed_windows

COUNTED_FIX = (
    "adv_addr string, datetime timestamp, sniffer_addr string, n_readings bigint"
)
WINDOW_MEAN = (
    "adv_addr string, sniffer_addr string, window_start timestamp, mean_rssi double"
)
SMOOTHED_MEAN = f"{WINDOW_MEAN}, smoothed_rssi double"

_PAIR = ["adv_addr", "sniffer_addr"]


def _compute_window_means(
    job: StreamJob,
    readings: DataFrame,
    reorder_s: int,
    rules: Rules,
    also_by: Sequence[str] = (),
) -> DataFrame:
    own_readings = admission.filter_own_readings(
        readings.filter(F.col("publish_time").isNotNull()), rules
    )
    wait_s = rules.grace_s + reorder_s
    admitted = job.admit(
        own_readings, admission.discard_reason(rules), wait_s, rules.window_s
    )
    return score_closed_windows(
        admitted, job.clock.heartbeats(), wait_s, also_by=also_by, rules=rules
    )


class _LocateJob(StreamJob):
    def __init__(self, readings: DataFrame, table: str, checkpoint: str) -> None:
        super().__init__(readings.sparkSession, checkpoint)
        self._table = table

    def result(self) -> DataFrame:
        return read_committed_rows(self.spark, self._table, COUNTED_FIX)

    def _append_fixes(self, scores: DataFrame, commit: str) -> None:
        if has_commit(self.spark, self._table, commit):
            # A replayed batch skips the write, but must still run for Spark to commit its state.
            scores.count()
        append_once(
            locate.select_strongest_sniffer(scores).drop("score"),
            self._table,
            commit,
            skip_empty=True,
        )


class DeduplicatedLocateJob(_LocateJob):
    """Appends fixes from readings deduplicated by ``reading_id``, so retries cannot bias a mean."""

    def __init__(
        self,
        readings: DataFrame,
        *,
        table: str,
        checkpoint: str,
        reorder_s: int = 0,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(readings, table, checkpoint)
        # Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle.
        deduplicated = _compute_window_means(
            self, readings, reorder_s, rules, also_by=["reading_id"]
        )
        self.add_stage("locate", deduplicated, self._score_and_append, one_pass=True)

    def _score_and_append(self, once: DataFrame, commit: str) -> None:
        scores = once.groupBy("datetime", "adv_addr", "sniffer_addr").agg(
            F.avg("score").alias("score"), F.count("*").alias("n_readings")
        )
        self._append_fixes(scores, commit)


class SlidingLocateJob(_LocateJob):
    """Appends one fix per sliding window of ``span_s`` seconds, for more stable positions.

    A reading is included if it was published at most ``max_delay_s`` after its event time.
    """

    def __init__(
        self,
        readings: DataFrame,
        *,
        table: str,
        checkpoint: str,
        span_s: int = 30,
        max_delay_s: int = 20,
        reorder_s: int = 0,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(readings, table, checkpoint)
        own_readings = admission.filter_own_readings(
            readings.filter(F.col("publish_time").isNotNull()), rules
        )
        is_late = F.col("publish_time") > add_seconds("event_time", max_delay_s)
        discard_reason = F.when(admission.is_future(rules), "future").when(
            is_late, "late"
        )
        wait_s = max_delay_s + reorder_s
        admitted = self.admit(own_readings, discard_reason, wait_s, span_s)
        scores = score_closed_windows(
            admitted, self.clock.heartbeats(), wait_s, span_s=span_s, rules=rules
        )
        self.add_stage("locate", scores, self._append_fixes, one_pass=True)


class SmoothedRssiJob(StreamJob):
    """Appends the mean RSSI per window, beacon and sniffer, and its exponential moving average.

    ``weight`` is the smoothing factor applied to the latest mean, and the average resets after a
    gap of ``rules.expiry_s``. Spark does not support custom state after an aggregation, so the
    last average of each active pair is stored in a small state table that seeds the next batch.
    """

    def __init__(
        self,
        readings: DataFrame,
        *,
        table: str,
        checkpoint: str,
        weight: float = 0.3,
        reorder_s: int = 0,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        if not 0 < weight < 1:
            raise ValueError("weight must lie between 0 and 1")
        super().__init__(readings.sparkSession, checkpoint)
        self._table = table
        self._weight = weight
        self._pause_s = rules.expiry_s
        self._levels = VersionedTable(
            self.spark, (self.checkpoint / "levels").path, WINDOW_MEAN
        )
        means = _compute_window_means(self, readings, reorder_s, rules).select(
            *_PAIR,
            F.col("window.start").alias("window_start"),
            F.col("score").alias("mean_rssi"),
        )
        self.add_stage("smooth", means, self._append_smoothed)

    def result(self) -> DataFrame:
        return read_committed_rows(self.spark, self._table, SMOOTHED_MEAN)

    def _append_smoothed(self, means: DataFrame, commit: str) -> None:
        previous_state = self._levels.read()
        seed_rows = previous_state.withColumn("is_carried", F.lit(True))
        smoothed = self._smoothed(
            means.unionByName(seed_rows, allowMissingColumns=True)
        )
        new_rows = smoothed.filter(F.col("is_carried").isNull()).drop("is_carried")
        written = append_once(new_rows, self._table, commit)
        latest_window_start = written.select(F.max("window_start")).scalar()
        next_state = (
            previous_state.union(written.drop("mean_rssi"))
            .filter(add_seconds("window_start", self._pause_s) > latest_window_start)
            .groupBy(*_PAIR)
            .agg(
                F.max("window_start").alias("window_start"),
                F.max_by("mean_rssi", "window_start").alias("mean_rssi"),
            )
        )
        self._levels.replace(next_state, commit)

    def _smoothed(self, means: DataFrame) -> DataFrame:
        """Add ``smoothed_rssi``. Each pair has one row per window, regardless of reading volume."""
        pair_window = Window.partitionBy(*_PAIR).orderBy("window_start")
        is_continuation = F.col("window_start") < add_seconds(
            F.lag("window_start").over(pair_window), self._pause_s
        )
        weighted = means.withColumn(
            "weight", F.when(is_continuation, self._weight).otherwise(1.0)
        )
        schema = f"{means.schema.toDDL()}, smoothed_rssi double"
        return weighted.sortWithinPartitions(*_PAIR, "window_start").mapInArrow(
            _compute_exponential_averages, schema
        )


def _compute_exponential_averages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the exponential moving average over sorted rows. A weight of 1 resets it."""
    ema = 0.0
    for batch in batches:
        ema_values = []
        for weight, mean in zip(
            batch["weight"].to_pylist(), batch["mean_rssi"].to_pylist()
        ):
            ema = weight * mean + (1 - weight) * ema
            ema_values.append(ema)
        yield batch.drop_columns("weight").append_column(
            "smoothed_rssi", pa.array(ema_values)
        )
