"""Feed progress tracking, and heartbeats that advance the watermark when no data arrives."""

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.times import EPOCH, MICROS_PER_S, epoch_micros
from earshot.sources.locations import Location

END_OF_TIME = datetime(9999, 1, 1, tzinfo=timezone.utc)


class FeedClock:
    """Stores a feed's high-water marks and heartbeats in the job's checkpoint directory."""

    def __init__(self, spark: SparkSession, checkpoint: Location) -> None:
        self._spark = spark
        self._checkpoint = checkpoint
        self._heartbeats = checkpoint / "heartbeats"
        self._marks = checkpoint / "newest"
        self._own_mark: Location | None = None
        self._closed_until: datetime | None = None

    def heartbeats(self) -> DataFrame:
        """Return the timestamps passed to ``beat`` as a stream with the column ``until``."""
        self._heartbeats.make_folder()
        heartbeats_df = self._spark.readStream.text(self._heartbeats.path)
        return heartbeats_df.select(
            F.timestamp_seconds(F.col("value").cast("long")).alias("until")
        )

    def beat(self, until: datetime) -> None:
        """Emit a heartbeat that closes windows ending by ``until``, if the job has windows."""
        is_newer = self._closed_until is None or until > self._closed_until
        if is_newer and self._heartbeats.exists():
            file_name = (
                f"{'last' if until == END_OF_TIME else 'beat'}-{uuid.uuid4().hex}"
            )
            self._heartbeats.publish_text(
                file_name, str(epoch_micros(until) // MICROS_PER_S)
            )
            self._closed_until = until

    def newest(self) -> tuple[datetime, datetime] | None:
        """Return the maximum publish time and event time of the accepted readings, if any."""
        high_water_marks = [
            tuple(map(int, name.split("_"))) for name in self._marks.names()
        ]
        return (
            tuple(
                EPOCH + timedelta(microseconds=max(micros))
                for micros in zip(*high_water_marks)
            )
            or None
        )

    def note(self, publish_micros: int, event_micros: int) -> None:
        """Update the persisted high-water marks with a batch's maximum timestamps."""
        max_micros = (publish_micros, event_micros)
        if previous_marks := self.newest():
            max_micros = map(max, max_micros, map(epoch_micros, previous_marks))
        marker_name = "_".join(map(str, max_micros))
        if not (self._marks / marker_name).exists():
            self._marks.touch(marker_name)
            if self._own_mark is not None:
                self._own_mark.discard()
            self._own_mark = self._marks / marker_name

    def refuse_if_drained(self) -> None:
        """Raise if the job was drained, since its watermark would drop every new reading."""
        if (self._checkpoint / "drained").exists():
            raise RuntimeError(
                f"{self._checkpoint.path} was drained: start a new checkpoint"
            )

    def note_if_drained(self) -> None:
        """Mark the checkpoint as drained if the ``END_OF_TIME`` heartbeat was emitted.

        Call this after a run has processed every heartbeat.
        """
        if any(name.startswith("last") for name in self._heartbeats.names()):
            self._checkpoint.touch("drained")
