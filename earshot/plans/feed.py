"""Queries that ingest, decode, validate and filter the raw message feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot import schemas
from earshot.functions.times import millis_between
from earshot.operators import admission, decode
from earshot.plans import _sql
from earshot.plans._inputs import load_messages, load_own_readings, save
from earshot.sources.appends import read_committed_rows
from earshot.sources.locations import new_run_dir
from earshot.sources.tables import load, stream_messages, table_path
from earshot.streaming.ingest import IngestJob
from earshot.streaming.replay import Replay


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw feed unchanged to a landing table, so that it can be reprocessed later."""
    run_dir = new_run_dir(spark, "landing")
    messages = stream_messages(spark, table_path(data_dir, "sniffer_messages"))
    writer = messages.writeStream.option("checkpointLocation", f"{run_dir}/checkpoint")
    writer.trigger(availableNow=True).start(
        f"{run_dir}/messages", "parquet"
    ).awaitTermination()
    return read_committed_rows(spark, f"{run_dir}/messages", schemas.MESSAGE_SCHEMA)


STREAM_SOURCE_SQL = """
SELECT message_id, epoch_ms(epoch_ms(publish_time)) AS publish_time, payload FROM sniffer_messages
"""


def message_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw messages into a typed table of readings, and quarantine invalid messages."""
    replay = Replay(load(spark, data_dir, "sniffer_messages"), "publish_time")
    job = IngestJob(replay.stream, **replay.paths("decoded", "checkpoint"))
    replay.feed(job)
    return job.readings()


_READING_COLUMNS = """message_id, rssi, adv_addr, adv_constructor, sniffer_addr,
       epoch_ms(t) AS event_time, epoch_ms(p) AS publish_time"""

MESSAGE_INGEST_JOB_SQL = f"WITH {_sql.MESSAGES} SELECT {_READING_COLUMNS} FROM decoded"


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode archived messages in strict mode, keeping only readings with no coerced values."""
    messages = load_messages(spark, data_dir)
    return decode.accepted(decode.decode_messages(messages, strict=True))


_IS_NUMBER = """regexp_full_match({} ->> '$', '-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?')"""

_BAD_VALUES = f"""list_filter([
    CASE WHEN (j_adv_addr ->> '$') IS NULL THEN 'adv_addr' END,
    CASE WHEN (j_adv_constructor ->> '$') IS NULL THEN 'adv_constructor' END,
    CASE WHEN {_IS_NUMBER.format("j_datetime")} IS NOT TRUE THEN 'datetime' END,
    CASE WHEN {_IS_NUMBER.format("j_rssi")} IS NOT TRUE THEN 'rssi' END,
    CASE WHEN (j_sniffer_addr ->> '$') IS NULL THEN 'sniffer_addr' END
], lambda k: k IS NOT NULL)"""

DECODE_READINGS_SQL = f"""
WITH {_sql.MESSAGES} SELECT {_READING_COLUMNS} FROM decoded WHERE len({_BAD_VALUES}) = 0
"""


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's event time and the delay until its broker publish time."""
    readings = decode.accepted(decode.decode_messages(load_messages(spark, data_dir)))
    delay = millis_between("event_time", "publish_time").alias("delay_ms")
    return readings.select("message_id", "event_time", delay)


EVENT_TIME_SQL = f"""
WITH {_sql.MESSAGES} SELECT message_id, epoch_ms(t) AS event_time, p - t AS delay_ms FROM decoded
"""


def rejected_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the messages that the decoder rejects, so that faulty producers can be fixed."""
    decoded = decode.decode_messages(load_messages(spark, data_dir))
    return save(decode.rejected(decoded), "quarantine")


REJECTED_PAYLOADS_SQL = f"""
WITH {_sql.MESSAGES} SELECT message_id, payload, reason FROM parsed WHERE reason IS NOT NULL
"""


def strict_payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields that lenient decoding would silently coerce, and quarantine failures."""
    is_invalid = F.col("verdict") != "ok"
    validated = decode.validate_messages(load_messages(spark, data_dir)).select(
        "message_id",
        "verdict",
        "bad_fields",
        F.when(is_invalid, F.col("payload")).alias("payload"),
    )
    validation_results = save(validated.distinct(), "verdicts")
    save(validation_results.filter(is_invalid), "quarantine")
    return validation_results.drop("payload")


STRICT_PAYLOAD_VALIDATION_SQL = f"""
WITH {_sql.MESSAGES}
SELECT DISTINCT message_id,
       CASE WHEN reason IN ('malformed_json', 'missing_key') THEN reason
            WHEN len(bad) > 0 THEN 'bad_value' ELSE coalesce(reason, 'ok') END AS verdict,
       CASE verdict WHEN 'missing_key' THEN absent WHEN 'bad_value' THEN bad
            WHEN 'bad_timestamp' THEN ['datetime'] ELSE [] END AS bad_fields
FROM (SELECT *, {_BAD_VALUES} AS bad FROM parsed)
"""


def device_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings from our own beacons and sniffers, with their window bounds."""
    readings = load_own_readings(spark, data_dir)
    return admission.with_window_bounds(
        readings.drop("adv_constructor", "publish_time")
    )


DEVICE_FILTER_SQL = f"""
WITH {_sql.OWN_READINGS}
SELECT reading_id, rssi, adv_addr, sniffer_addr, epoch_ms(t) AS event_time,
       epoch_ms(w) AS window_start, epoch_ms(w + 10000) AS window_end
FROM own
"""


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings and distinct beacons per window, to size the streaming job's state."""
    windowed = admission.with_window_bounds(load_own_readings(spark, data_dir))
    return windowed.groupBy("window_start", "window_end").agg(
        F.count("*").alias("n_readings"),
        F.count_distinct("adv_addr").alias("n_beacons"),
    )


TUMBLING_WINDOW_SQL = f"""
WITH {_sql.OWN_READINGS}
SELECT epoch_ms(w) AS window_start, epoch_ms(w + 10000) AS window_end,
       count(*) AS n_readings, count(DISTINCT adv_addr) AS n_beacons
FROM own GROUP BY w
"""


def late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that the streaming job keeps: those neither late nor future-dated."""
    return admission.filter_on_time_readings(load_own_readings(spark, data_dir)).drop(
        "adv_constructor"
    )


LATE_DROP_SQL = f"""
WITH {_sql.OWN_READINGS}, {_sql.KEPT}
SELECT reading_id, rssi, adv_addr, sniffer_addr,
       epoch_ms(t) AS event_time, epoch_ms(p) AS publish_time
FROM kept
"""


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings the streaming job drops as late or, due to clock skew, future-dated."""
    return admission.get_discarded_readings(load_own_readings(spark, data_dir))


LATE_READINGS_SQL = f"""
WITH {_sql.OWN_READINGS}
SELECT reading_id, adv_addr, sniffer_addr, epoch_ms(w + 10000) AS window_end,
       CASE WHEN t > p THEN 'future' ELSE 'late' END AS reason,
       p - t AS delay_ms, count(*) AS n_deliveries
FROM own WHERE {_sql.IS_DISCARDED} GROUP BY ALL
"""
