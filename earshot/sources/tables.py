"""Batch and streaming readers for the input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earshot import schemas
from earshot.functions.json_values import NUMBER
from earshot.functions.times import from_epoch_seconds
from earshot.operators.decode import with_json_fields
from earshot.operators.positions import with_default_seq
from earshot.sources.locations import Location

_STRUCTURED_FILE_FORMATS = ("parquet", "orc", "json", "csv", "avro")
# By default, Spark ignores files more than a week older than the newest file it has seen.
_FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "3650000d"}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, a file or a directory, with its declared schema."""
    if table == "fix_history":
        return read_history(spark, table_path(data_dir, table))
    return spark.read.schema(schemas.TABLE_SCHEMAS[table]).parquet(
        table_path(data_dir, table)
    )


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.read.schema(schema).parquet().limit(0)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream the files under ``path`` as they arrive. A single file is read once."""
    if Location(spark, path).is_file():
        # The file stream source rejects a file path but accepts a glob matching only that file.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.options(**_FILE_STREAM_OPTIONS).options(**(options or {})).load(path)


def stream_messages(
    spark: SparkSession,
    source: str | None,
    source_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream raw messages as ``message_id, publish_time, payload``.

    Structured files contain these three columns. ``text`` files contain one payload per line. Any
    other format is treated as a connector, such as ``kafka``, configured through ``options``.
    """
    if source is None and source_format in (*_STRUCTURED_FILE_FORMATS, "text"):
        raise ValueError(f"a source of {source_format} files needs a path")
    if source_format in _STRUCTURED_FILE_FORMATS:
        return stream_files(
            spark, source, schemas.MESSAGE_SCHEMA, source_format, options
        )
    if source_format == "text":
        return _lines_to_messages(
            stream_files(spark, source, "value string", "text", options)
        )
    reader = spark.readStream.format(source_format).options(**(options or {}))
    return records_to_messages(reader.load(source))


def _lines_to_messages(lines: DataFrame) -> DataFrame:
    """Convert each line to a message with a unique ID, even if the line is a duplicate.

    A file's modification time is only an upper bound on when its lines were published, so a line's
    event time is used as its publish time and the line is never late. An event time after the
    modification time indicates clock skew, and the modification time is used instead.
    """
    metadata_cols = {
        "timestamp": F.col("_metadata.file_modification_time"),
        "line": F.uuid(),
    }
    messages = records_to_messages(lines.withColumns(metadata_cols))
    publish_time = F.least("publish_time", from_epoch_seconds(F.col("fields.datetime")))
    parsed = with_json_fields(messages, "payload", {"datetime": NUMBER})
    return parsed.withColumn("publish_time", publish_time).select(messages.columns)


def records_to_messages(records: DataFrame) -> DataFrame:
    """Convert connector records, with ``value`` bytes and a ``timestamp``, to messages.

    The message ID is a hash of the whole record, including offsets, so it is stable across
    restarts. Invalid UTF-8 bytes become replacement characters.
    """
    return records.select(
        F.xxhash64(*records.columns).alias("message_id"),
        F.col("timestamp").alias("publish_time"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("payload"),
    )


def stream_readings(spark: SparkSession, path: str) -> DataFrame:
    """Stream readings from a readings table or from an ingest job's ``decoded`` directory."""
    rows = stream_files(
        spark, path, f"{schemas.READING_SCHEMA}, message_id bigint, reason string"
    )
    rows_with_id = rows.withColumn("reading_id", F.coalesce("reading_id", "message_id"))
    return rows_with_id.filter(F.col("reason").isNull()).drop("message_id", "reason")


def stream_history(spark: SparkSession, path: str) -> DataFrame:
    """Stream a fix history. A missing ``seq`` defaults to the commit's ``seq``, or else 0."""
    return _with_commit_seq(stream_files(spark, path, schemas.SEQUENCED_FIX_SCHEMA))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a fix history. A missing ``seq`` defaults to the commit's ``seq``, or else 0."""
    reader = spark.read.schema(schemas.SEQUENCED_FIX_SCHEMA).option(
        "recursiveFileLookup", True
    )
    return _with_commit_seq(reader.parquet(path))


def _with_commit_seq(history: DataFrame) -> DataFrame:
    file_path = F.col("_metadata.file_path")
    seq_str = F.substring_index(F.substring_index(file_path, "/seq=", -1), "/", 1)
    commit_seq = F.when(file_path.contains("/seq="), seq_str.try_cast("long"))
    return with_default_seq(history.withColumn("seq", F.coalesce("seq", commit_seq)))
