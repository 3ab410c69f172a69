"""Streaming change events for a latest-position store whose entries expire."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.times import HOUR_S, add_seconds
from earshot.operators import positions
from earshot.rules import DEFAULT_RULES, Rules
from earshot.streaming.job import StreamJob
from earshot.streaming.sinks import TimeoutLog

PRESENCE_EVENT_SCHEMA = "adv_addr string, event_time timestamp, event string, from_sniffer string, to_sniffer string"


def _event_struct(
    event_time: Column,
    event_type: Column | str,
    from_sniffer: Column | None,
    to_sniffer: Column | None,
) -> Column:
    return F.struct(
        event_time.alias("event_time"),
        F.lit(event_type).alias("event"),
        F.lit(from_sniffer).cast("string").alias("from_sniffer"),
        F.lit(to_sniffer).cast("string").alias("to_sniffer"),
    )


class PresenceEventJob(StreamJob):
    """Writes ``insert``, ``update`` and ``expire`` events as fixes are appended to the history.

    A beacon expires once the latest fix across all beacons is ``rules.expiry_s`` past its own.
    Because its next fix may just be late, its last ``expire`` event stays open (provisional) and
    is retracted if that fix turns out to be an update.
    """

    def __init__(
        self,
        history: DataFrame,
        *,
        table: str,
        checkpoint: str,
        period_hours: int = 1,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(history.sparkSession, checkpoint)
        self._expiry_s = rules.expiry_s
        period_s = period_hours * HOUR_S
        self._log = TimeoutLog(
            self.spark, table, PRESENCE_EVENT_SCHEMA, "event_time", period_s
        )
        fixes = history.filter(positions.is_complete())
        self.add_stage("events", fixes, self._write_events, cache=False)

    def result(self) -> DataFrame:
        return self._log.read()

    def _write_events(self, batch_df: DataFrame, commit: str) -> None:
        # Reconstruct each stored fix from its open expire event. It arrived before this batch.
        stored_fixes = self._log.open_rows().select(
            F.lit(positions.MIN_SEQ).alias("seq"),
            "adv_addr",
            F.col("from_sniffer").alias("sniffer_addr"),
            add_seconds("event_time", -self._expiry_s).alias("datetime"),
        )
        fixes = batch_df.select(stored_fixes.columns).union(stored_fixes)
        fix_time = F.col("datetime")
        sniffer = F.col("sniffer_addr")
        successor = F.col("successor")

        # Each accepted fix emits the events that follow it: its expiry, the next write, or both.
        is_update = positions.is_replaced(self._expiry_s)
        expire_event = F.when(
            ~is_update,
            _event_struct(
                add_seconds(fix_time, self._expiry_s), "expire", sniffer, None
            ),
        )
        next_write_event = _event_struct(
            successor["datetime"],
            F.when(is_update, "update").otherwise("insert"),
            F.when(is_update, sniffer),
            successor["sniffer_addr"],
        )
        subsequent_events = positions.get_accepted_fixes(fixes).select(
            "adv_addr",
            F.inline(F.array(expire_event, next_write_event)),
            successor.isNull().alias("is_open"),
        )
        initial_inserts = (
            fixes.groupBy("adv_addr")
            .agg(F.max(positions.arrival()).alias("first"))
            .select("adv_addr", "first.*")
            .filter(F.col("seq") != positions.MIN_SEQ)
            .select(
                "adv_addr",
                F.inline(F.array(_event_struct(fix_time, "insert", None, sniffer))),
            )
            .withColumn("is_open", F.lit(False))
        )
        events = subsequent_events.union(initial_inserts).filter(
            F.col("event_time").isNotNull()
        )
        is_due = F.col("event_time") <= positions.max_fix_time(fixes)
        self._log.advance(events, commit, F.col("is_open"), is_due)
