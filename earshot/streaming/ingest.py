"""Decode the raw feed once, into a readings table and a quarantine table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot import schemas
from earshot.operators import decode
from earshot.sources.locations import Location
from earshot.streaming.job import StreamJob


def decode_and_prune_payloads(messages: DataFrame, strict: bool) -> DataFrame:
    """Decode messages, keeping the large raw payload only for rows to be quarantined."""
    rejected_payload = F.when(F.col("reason").isNotNull(), F.col("payload"))
    return decode.decode_messages(messages, strict).withColumn(
        "payload", rejected_payload
    )


class IngestJob(StreamJob):
    """Routes each message to the readings or quarantine table. Bad payloads never fail the job.

    The tables are the partitions ``table=readings`` and ``table=quarantine`` of one file sink, so
    a single pass writes both and Spark commits them atomically, exactly once.

    Args:
        messages: Raw message stream, as returned by ``stream_messages``.
        decoded: Output directory for both tables; must be exclusive to this job.
        checkpoint: Checkpoint directory, exclusive to this job.
        strict: Whether to reject null and non-numeric values instead of coercing them.
    """

    def __init__(
        self,
        messages: DataFrame,
        *,
        decoded: str,
        checkpoint: str,
        strict: bool = False,
    ) -> None:
        super().__init__(messages.sparkSession, checkpoint)
        self._decoded = decoded
        Location(self.spark, decoded).make_folder()
        target_table = F.when(F.col("reason").isNull(), "readings").otherwise(
            "quarantine"
        )
        decoded_df = decode_and_prune_payloads(messages, strict).withColumn(
            "table", target_table
        )
        writer = (
            decoded_df.writeStream.format("parquet")
            .partitionBy("table")
            .option("path", decoded)
        )
        self.add_query("ingest", writer)

    def readings(self) -> DataFrame:
        """Return the decoded readings, unfiltered and including redelivered duplicates."""
        return self._read("readings", schemas.DECODED_MESSAGE_SCHEMA)

    def quarantined(self) -> DataFrame:
        """Return the payloads that could not be decoded, with the rejection reason."""
        return self._read("quarantine", schemas.REJECTED_MESSAGE_SCHEMA)

    def _read(self, table: str, schema: str) -> DataFrame:
        df = self.spark.read.schema(f"{schema}, table string").parquet(self._decoded)
        return df.filter(F.col("table") == table).drop("table")
