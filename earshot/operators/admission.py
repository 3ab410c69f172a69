"""Filter readings to those from own devices and, in a live run, those that arrive on time.

Lateness is evaluated per row against the broker's publish time, not against Spark's watermark. The
result therefore does not depend on batch boundaries, and a sniffer whose clock runs ahead cannot
close the windows of other sniffers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.times import millis_between, period_start, add_seconds
from earshot.rules import DEFAULT_RULES, Rules


def is_own_beacon(rules: Rules = DEFAULT_RULES) -> Column:
    return F.col("adv_addr").startswith(rules.beacon_prefix)


def is_own_sniffer(rules: Rules = DEFAULT_RULES) -> Column:
    return F.col("sniffer_addr").startswith(rules.sniffer_prefix)


def filter_own_readings(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep readings of own beacons from own sniffers. Addresses are not trimmed or case-folded."""
    return readings.filter(is_own_beacon(rules) & is_own_sniffer(rules))


def window_start(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the inclusive start of a reading's window."""
    return period_start("event_time", rules.window_s)


def window_end(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the exclusive end of a reading's window."""
    return add_seconds(window_start(rules), rules.window_s)


def with_window_bounds(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``window_start`` and ``window_end`` to each reading."""
    return readings.withColumns(
        {"window_start": window_start(rules), "window_end": window_end(rules)}
    )


def is_future(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether event time exceeds publish time by more than the allowed clock skew."""
    return F.col("event_time") > add_seconds("publish_time", rules.clock_lead_s)


def discard_reason(rules: Rules = DEFAULT_RULES) -> Column:
    """Return ``future`` or ``late`` if a live run discards the reading.

    The result is null if the reading is on time or has no publish time.
    """
    is_late = F.col("publish_time") >= add_seconds(window_end(rules), rules.grace_s)
    return F.when(is_future(rules), "future").when(is_late, "late")


def filter_on_time_readings(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Drop the late and future-dated readings that a live run discards."""
    return readings.filter(discard_reason(rules).isNull())


def get_discarded_readings(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per reading that a live run discards, with the reason and delivery count."""
    return (
        readings.filter(discard_reason(rules).isNotNull())
        .groupBy(
            "reading_id",
            "adv_addr",
            "sniffer_addr",
            window_end(rules).alias("window_end"),
            discard_reason(rules).alias("reason"),
            millis_between("event_time", "publish_time").alias("delay_ms"),
        )
        .agg(F.count("*").alias("n_deliveries"))
    )
