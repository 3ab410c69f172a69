"""Locate beacons in archived message files and append the fixes to the history table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot import schemas
from earshot.operators import admission, decode, locate
from earshot.rules import DEFAULT_RULES, Rules
from earshot.sources.appends import append_once, read_committed_rows
from earshot.sources.history import append_fixes
from earshot.sources.tables import stream_messages
from earshot.streaming.ingest import decode_and_prune_payloads
from earshot.streaming.job import StreamJob


class BackfillJob(StreamJob):
    """Backfills the history table from archived messages.

    Each ``catch_up`` processes all new files as one batch, so no reading is dropped as late. The
    checkpoint tracks processed files, which makes reruns idempotent. A window whose readings span
    two runs produces one fix per run.

    Args:
        spark: Spark session to run in.
        archive: File or directory of raw messages.
        history: Table that fixes are appended to. Existing rows are not modified.
        quarantine: Table for payloads that cannot be decoded into a reading.
        checkpoint: Checkpoint directory, exclusive to this job.
        archive_format: File format of the archive; see ``stream_messages``.
        options: Reader options for that format.
        method: Sniffer scoring method; one of ``locate.SCORING_METHODS``.
        strict: Whether to reject null and non-numeric values instead of coercing them.
        rules: Settings for the installation.
    """

    def __init__(
        self,
        spark: SparkSession,
        archive: str,
        *,
        history: str,
        quarantine: str,
        checkpoint: str,
        archive_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        method: str = "mean",
        strict: bool = False,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        locate.check_method(method)
        super().__init__(spark, checkpoint)
        self._history = history
        self._quarantine = quarantine
        self._method = method
        self._rules = rules
        messages = stream_messages(spark, archive, archive_format, options)
        # The batch is cached to write two tables, so first drop the rows and columns neither needs.
        is_own_reading = admission.is_own_beacon(rules) & admission.is_own_sniffer(
            rules
        )
        filtered_df = decode_and_prune_payloads(messages, strict).filter(
            F.col("reason").isNotNull() | is_own_reading
        )
        self.add_stage(
            "backfill",
            filtered_df.drop("adv_constructor", "publish_time"),
            self._append,
        )

    def history(self) -> DataFrame:
        return read_committed_rows(self.spark, self._history, schemas.FIX_SCHEMA)

    def _append(self, decoded_df: DataFrame, commit: str) -> None:
        append_once(decode.rejected(decoded_df), self._quarantine, commit)
        readings = decoded_df.filter(F.col("reason").isNull())
        append_fixes(
            locate.locate(readings, self._method, self._rules), self._history, commit
        )
