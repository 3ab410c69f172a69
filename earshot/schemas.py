"""Explicit schemas for the records the library reads and writes. Schemas are never inferred."""

MESSAGE_SCHEMA = "message_id bigint, publish_time timestamp, payload string"

REJECTED_MESSAGE_SCHEMA = "message_id bigint, payload string, reason string"

_READING_FIELDS = (
    "rssi int, adv_addr string, adv_constructor string, sniffer_addr string, "
    "event_time timestamp, publish_time timestamp"
)
DECODED_MESSAGE_SCHEMA = f"message_id bigint, {_READING_FIELDS}"
READING_SCHEMA = f"reading_id bigint, {_READING_FIELDS}"

FIX_COLUMNS = ["adv_addr", "sniffer_addr", "datetime"]
FIX_SCHEMA = "adv_addr string, sniffer_addr string, datetime timestamp"
SEQUENCED_FIX_SCHEMA = f"seq bigint, {FIX_SCHEMA}"

STORE_ENTRY_SCHEMA = "store_key string, store_value string"

SNIFFER_SCHEMA = (
    "sniffer_addr string, site_id bigint, floor_no int, zone_id bigint, zone_kind string, "
    "x_m double, y_m double"
)

LOAN_SCHEMA = (
    "loan_id bigint, adv_addr string, holder_id bigint, holder_kind string, "
    "valid_from timestamp, valid_to timestamp"
)

SCAN_SCHEMA = (
    "scan_id bigint, site_id bigint, scanned_at timestamp, holdout boolean, floor_no int, "
    "zone_id bigint, x_m double, y_m double, "
    "samples array<struct<sniffer_addr: string, rssi: int>>"
)

MANUFACTURER_SCHEMA = "adv_constructor string, rssi_at_1m int"

TABLE_SCHEMAS = {
    "sniffer_messages": MESSAGE_SCHEMA,
    "readings": READING_SCHEMA,
    "fix_history": SEQUENCED_FIX_SCHEMA,
    "position_store": STORE_ENTRY_SCHEMA,
    "sniffers": SNIFFER_SCHEMA,
    "beacon_loans": LOAN_SCHEMA,
    "survey_scans": SCAN_SCHEMA,
    "beacon_makers": MANUFACTURER_SCHEMA,
}
