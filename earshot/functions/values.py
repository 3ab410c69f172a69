"""Shared predicates and aggregates that must behave consistently across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# RSSI range in dBm that a receiver can measure. Invalid readings appear as 0, 1 or 127.
MIN_RSSI = -120
MAX_RSSI = -1


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def is_valid_rssi(rssi: Column | str = "rssi") -> Column:
    """Return whether an RSSI value is within the measurable range."""
    return _to_column(rssi).between(MIN_RSSI, MAX_RSSI)


def has_finite_coordinates(x: str = "x_m", y: str = "y_m") -> Column:
    """Return whether both coordinates are finite; never null. Spark sorts NaN above infinity."""
    infinity = float("inf")
    return F.coalesce((F.abs(x) < infinity) & (F.abs(y) < infinity), F.lit(False))


def label_matches(label_col: str, expected: str) -> Column:
    """Return whether a manually entered label equals ``expected`` after trimming and lowercasing."""
    return F.lower(F.trim(label_col)).eqNullSafe(expected)


def argmax(value: str, score: Column | str) -> Column:
    """Aggregate to the ``value`` with the highest non-null score; ties go to the smallest value."""
    score = _to_column(score)
    return F.min_by(value, F.when(score.isNotNull(), F.struct(-score, value)))
