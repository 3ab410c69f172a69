"""Decode raw JSON messages into typed readings. Supports batch and streaming DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.json_values import (
    NUMBER,
    TEXT,
    extract_lenient_fields,
    parse_typed,
)
from earshot.functions.times import from_epoch_seconds

# Required message keys and their value types.
MESSAGE_KEYS = {
    "rssi": NUMBER,
    "adv_addr": TEXT,
    "adv_constructor": TEXT,
    "sniffer_addr": TEXT,
    "datetime": NUMBER,
}
_TEXT_KEYS = [key for key, field_type in MESSAGE_KEYS.items() if field_type == TEXT]

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def with_json_fields(
    df: DataFrame, json_col: str, field_types: Mapping[str, str]
) -> DataFrame:
    """Add ``fields``, the struct that ``extract_lenient_fields`` parses from ``json_col``.

    The struct is passed through a single-row ``explode``. This blocks predicate pushdown, so the
    JSON is not parsed again for every expression that references the fields.
    """
    return (
        df.withColumn("fields", parse_typed(F.col(json_col), field_types))
        .withColumn(
            "fields",
            extract_lenient_fields(F.col(json_col), F.col("fields"), field_types),
        )
        .withColumn("fields", F.explode(F.array("fields")))
    )


def is_missing_any_key(keys: Iterable[str]) -> Column:
    """Check whether any of ``keys`` is missing from ``fields``. A JSON null counts as present."""
    return reduce(or_, (_field(key).isNull() for key in keys))


def decode_messages(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Add the reading columns to each message, and a rejection ``reason`` to invalid ones.

    The reason is ``malformed_json``, ``missing_key`` or ``bad_timestamp``. Mistyped values are
    coerced, with unparseable numbers becoming 0, unless ``strict`` rejects them as ``bad_value``.
    """
    clamped_rssi = F.greatest(F.lit(_INT_MIN), F.least(F.lit(_INT_MAX), _field("rssi")))
    return with_json_fields(messages, "payload", MESSAGE_KEYS).select(
        *messages.columns,
        clamped_rssi.cast("int").alias("rssi"),
        *map(_field, _TEXT_KEYS),
        from_epoch_seconds(_field("datetime")).alias("event_time"),
        _rejection_reason(strict).alias("reason"),
    )


def accepted(decoded: DataFrame) -> DataFrame:
    """Return the valid readings from the decoded messages."""
    return decoded.filter(F.col("reason").isNull()).select(
        "message_id", "rssi", *_TEXT_KEYS, "event_time", "publish_time"
    )


def rejected(decoded: DataFrame) -> DataFrame:
    """Return the invalid messages with their original payload and rejection reason."""
    return decoded.filter(F.col("reason").isNotNull()).select(
        "message_id", "payload", "reason"
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Validate each message in strict mode, adding a ``verdict`` and the ``bad_fields``."""
    verdict = F.col("verdict")
    missing_keys = F.array(
        *(F.when(_field(key).isNull(), key) for key in sorted(MESSAGE_KEYS))
    )
    bad_fields = (
        F.when(verdict == "missing_key", F.array_compact(missing_keys))
        .when(verdict == "bad_value", _field("coerced"))
        .when(verdict == "bad_timestamp", F.lit(["datetime"]))
        .otherwise(F.array())
    )
    return (
        with_json_fields(messages, "payload", MESSAGE_KEYS)
        .withColumn("verdict", _rejection_reason(strict=True).otherwise("ok"))
        .select(*messages.columns, verdict, bad_fields.alias("bad_fields"))
    )


def _rejection_reason(strict: bool) -> Column:
    reason = F.when(F.col("fields").isNull(), "malformed_json")
    reason = reason.when(is_missing_any_key(MESSAGE_KEYS), "missing_key")
    if strict:
        reason = reason.when(F.size(_field("coerced")) > 0, "bad_value")
    return reason.when(from_epoch_seconds(_field("datetime")).isNull(), "bad_timestamp")


def _field(key: str) -> Column:
    return F.col(f"fields.{key}")
