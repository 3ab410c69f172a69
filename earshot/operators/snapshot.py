"""Encode, decode and upsert latest-position entries (key: beacon address, value: fix as JSON)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.json_values import NUMBER, TEXT, quoted
from earshot.functions.times import to_epoch_seconds, from_epoch_seconds
from earshot.operators.decode import is_missing_any_key, with_json_fields

# Schema and format of a stored value. Consumers of the store depend on both.
VALUE_KEYS = {"sniffer_addr": TEXT, "adv_addr": TEXT, "datetime": NUMBER}
VALUE_FORMAT = '{"sniffer_addr": %s, "adv_addr": %s, "datetime": %s}'

_ENTRY_COLUMNS = ["store_value", "sniffer_addr", "datetime"]


def encode_entries(fixes: DataFrame) -> DataFrame:
    """Add each fix's ``store_key`` and ``store_value``. Serialization is locale-independent."""
    value = F.format_string(
        VALUE_FORMAT,
        quoted("sniffer_addr"),
        quoted("adv_addr"),
        to_epoch_seconds("datetime").cast("string"),
    )
    return fixes.withColumns({"store_key": F.col("adv_addr"), "store_value": value})


def decode_entries(entries: DataFrame, value_col: str = "store_value") -> DataFrame:
    """Parse each entry into fix columns. Invalid entries get nulls and ``is_corrupt`` set."""
    fix_time = F.when(
        ~is_missing_any_key(VALUE_KEYS), from_epoch_seconds(F.col("fields.datetime"))
    )
    is_valid = fix_time.isNotNull()
    return with_json_fields(entries, value_col, VALUE_KEYS).select(
        *entries.columns,
        F.when(is_valid, F.col("fields.sniffer_addr")).alias("sniffer_addr"),
        F.when(is_valid, F.col("fields.adv_addr")).alias("adv_addr"),
        fix_time.alias("datetime"),
        (~is_valid).alias("is_corrupt"),
    )


def merge_if_newer(entries: DataFrame, latest_fixes: DataFrame) -> DataFrame:
    """Upsert one fix per beacon into the entries, and report the action taken for each key.

    ``action`` is ``insert``, ``corrupt``, ``untouched``, ``replace`` or ``keep``. Only a strictly
    newer fix replaces an entry. Corrupt entries are never overwritten, so they can be inspected.
    Unchanged values are preserved byte for byte. Keys are unique on both sides of the join.
    """
    return _resolve_merge(decode_entries(_join_incoming(entries, latest_fixes)))


def upsert_entries(entries: DataFrame, latest_fixes: DataFrame) -> DataFrame:
    """Return the same entries as ``merge_if_newer``, parsing only those with an incoming fix."""
    matched_value = F.when(F.col("incoming").isNotNull(), F.col("store_value"))
    joined = _join_incoming(entries, latest_fixes).withColumn(
        "contested", matched_value
    )
    return _resolve_merge(decode_entries(joined, "contested")).select(
        "store_key", "store_value"
    )


def _join_incoming(entries: DataFrame, latest_fixes: DataFrame) -> DataFrame:
    incoming = encode_entries(latest_fixes).select(
        "store_key", F.struct(*_ENTRY_COLUMNS).alias("incoming")
    )
    return entries.join(incoming, "store_key", "full")


def _resolve_merge(joined: DataFrame) -> DataFrame:
    action = (
        F.when(F.col("store_value").isNull(), "insert")
        .when(F.col("is_corrupt"), "corrupt")
        .when(F.col("incoming").isNull(), "untouched")
        .when(F.col("datetime") < F.col("incoming.datetime"), "replace")
        .otherwise("keep")
    )
    should_write = F.col("action").isin("insert", "replace")
    merged_entry = F.when(should_write, F.col("incoming")).otherwise(
        F.struct(*_ENTRY_COLUMNS)
    )
    return joined.withColumn("action", action).select(
        "store_key",
        "action",
        *(merged_entry[name].alias(name) for name in _ENTRY_COLUMNS),
    )
