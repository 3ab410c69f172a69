"""Timestamp arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_S = 60
HOUR_S = 3_600
DAY_S = 86_400
MICROS_PER_S = 1_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Epoch milliseconds of 0001-01-01T00:00:00.000Z and 9999-12-31T23:59:59.999Z.
FIRST_EPOCH_MS = -62_135_596_800_000
LAST_EPOCH_MS = 253_402_300_799_999


def epoch_micros(moment: datetime) -> int:
    """Convert a datetime to exact epoch microseconds. Naive datetimes are treated as UTC."""
    aware_dt = moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)
    return (aware_dt - EPOCH) // timedelta(microseconds=1)


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding down even for negative values."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def _seconds_to_micros(seconds: Column | int) -> Column:
    return F.lit(seconds).cast("long") * MICROS_PER_S


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to ``time``."""
    return F.timestamp_micros(F.unix_micros(time) + _seconds_to_micros(seconds))


def period_number(time: Column | str, length_s: Column | int) -> Column:
    """Return the index of the epoch-aligned period containing ``time``; negative before 1970."""
    return floor_div(F.unix_micros(time), _seconds_to_micros(length_s))


def periods_within(time: Column | str, length_s: int, radius_s: int) -> Column:
    """Return the indices of all periods within ``radius_s`` of ``time``."""
    first, last = (
        period_number(add_seconds(time, shift), length_s)
        for shift in (-radius_s, radius_s)
    )
    return F.sequence(first, last)


def period_start(time: Column | str, length_s: Column | int) -> Column:
    """Return the start of the epoch-aligned period containing ``time``."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, _seconds_to_micros(length_s)))


def utc_date(time: Column | str) -> Column:
    """Return the UTC calendar date of ``time``."""
    return F.date_from_unix_date(period_number(time, DAY_S).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return F.pmod(period_number(time, HOUR_S), F.lit(24)).cast("int")


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in whole milliseconds."""
    return F.unix_millis(end) - F.unix_millis(start)


def to_epoch_seconds(time: Column | str) -> Column:
    """Convert ``time`` to exact epoch seconds with six decimal places."""
    return (F.unix_micros(time).cast("decimal(19,0)") / MICROS_PER_S).cast(
        "decimal(19,6)"
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert fractional epoch seconds to a timestamp, truncating toward zero to milliseconds.

    Returns null outside the years 1 to 9999.
    """
    millis = (seconds * 1000.0).try_cast("long")
    return F.when(
        millis.between(FIRST_EPOCH_MS, LAST_EPOCH_MS), F.timestamp_millis(millis)
    )
