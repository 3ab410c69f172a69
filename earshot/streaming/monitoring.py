"""Streaming feed monitoring: message counts by outcome and detection of silent sniffers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.times import (
    DAY_S,
    HOUR_S,
    MINUTE_S,
    period_number,
    period_start,
    add_seconds,
)
from earshot.operators import admission, decode
from earshot.rules import DEFAULT_RULES, Rules
from earshot.sources.versioned import MergeSpec
from earshot.streaming.job import StreamJob
from earshot.streaming.sinks import TimePartitionedTable, TimeoutLog

OUTCOMES = ("undecodable", "foreign", "future", "late", "accepted")
_COUNT_COLUMNS = ["n_messages", *(f"n_{outcome}" for outcome in OUTCOMES)]

INGEST_COUNTS_SCHEMA = "minute_start timestamp, " + ", ".join(
    f"{name} bigint" for name in _COUNT_COLUMNS
)
SILENCE_SCHEMA = "sniffer_addr string, silent_from timestamp, resumed_at timestamp"


class IngestMetricsJob(StreamJob):
    """Counts raw messages by publish minute and by the first matching entry in ``OUTCOMES``.

    The counts are additive, so messages may arrive in any order.
    """

    def __init__(
        self,
        messages: DataFrame,
        *,
        table: str,
        checkpoint: str,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(messages.sparkSession, checkpoint)
        merge_spec = MergeSpec(dict.fromkeys(_COUNT_COLUMNS, "sum"))
        self._counts = TimePartitionedTable(
            self.spark, table, INGEST_COUNTS_SCHEMA, "minute_start", DAY_S, merge_spec
        )
        outcome = (
            F.when(F.col("reason").isNotNull(), "undecodable")
            .when(
                ~(admission.is_own_beacon(rules) & admission.is_own_sniffer(rules)),
                "foreign",
            )
            .otherwise(F.coalesce(admission.discard_reason(rules), F.lit("accepted")))
        )
        outcomes_df = decode.decode_messages(messages).select(
            period_start("publish_time", MINUTE_S).alias("minute_start"),
            outcome.alias("outcome"),
        )
        self.add_stage(
            "count",
            outcomes_df.filter(F.col("minute_start").isNotNull()),
            self._add_counts,
        )

    def result(self) -> DataFrame:
        return self._counts.read()

    def _add_counts(self, outcomes_df: DataFrame, commit: str) -> None:
        batch_counts = outcomes_df.groupBy("minute_start").agg(
            F.count("*").alias("n_messages"),
            *(
                F.count_if(F.col("outcome") == name).alias(f"n_{name}")
                for name in OUTCOMES
            ),
        )
        self._counts.append(batch_counts, commit)


class SnifferSilenceJob(StreamJob):
    """Records gaps longer than ``silence_s`` in the publish times of the installation's sniffers.

    A gap is reported as soon as the rest of the feed has advanced that far, and its
    ``resumed_at`` is set when the sniffer publishes again. Readings must arrive in publish order.
    """

    def __init__(
        self,
        readings: DataFrame,
        *,
        table: str,
        checkpoint: str,
        silence_s: int = 2 * HOUR_S,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(readings.sparkSession, checkpoint)
        self._silence_s = silence_s
        self._log = TimeoutLog(self.spark, table, SILENCE_SCHEMA, "resumed_at", DAY_S)
        own_readings = readings.filter(admission.is_own_sniffer(rules))
        activity_df = own_readings.select("sniffer_addr", "publish_time").dropna()
        self.add_stage("watch", activity_df, self._watch, cache=False)

    def result(self) -> DataFrame:
        return self._log.read()

    def _watch(self, batch_df: DataFrame, commit: str) -> None:
        activity_df = batch_df.union(
            self._log.open_rows().select("sniffer_addr", "silent_from")
        )
        sniffer_window = Window.partitionBy("sniffer_addr").orderBy("silent_from")
        deadline = add_seconds("silent_from", self._silence_s)
        is_open = F.col("resumed_at").isNull()
        # A gap longer than silence_s cannot fit within a period of that length, so only the
        # first and last publish time of each period are needed.
        gaps = (
            activity_df.groupBy(
                "sniffer_addr", period_number("publish_time", self._silence_s)
            )
            .agg(
                F.min("publish_time").alias("first"),
                F.max("publish_time").alias("silent_from"),
            )
            .withColumn("resumed_at", F.lead("first").over(sniffer_window))
            .filter(is_open | (F.col("resumed_at") > deadline))
        )
        max_publish_time = activity_df.select(F.max("publish_time")).scalar()
        self._log.advance(gaps, commit, is_open, max_publish_time > deadline)
