"""Derive each beacon's current position from the fix history.

The history is append-only, so it contains late, duplicate and conflicting rows. ``seq`` is the
arrival order; of two fixes for the same beacon and timestamp, the first to arrive wins. Rows with
equal or missing ``seq`` are treated as having arrived in timestamp order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.times import add_seconds, utc_date
from earshot.operators import timeline
from earshot.operators.partitioning import repartition_by_keys
from earshot.schemas import FIX_COLUMNS
from earshot.sources.locations import materialize

MIN_SEQ = -(2**63)
HOT_KEY_ROWS = 500_000


def with_default_seq(history: DataFrame) -> DataFrame:
    """Default ``seq`` to 0 where the column is null or missing."""
    seq = F.col("seq") if "seq" in history.columns else F.lit(None)
    return history.withColumn("seq", F.coalesce(seq, F.lit(0).cast("long")))


def is_complete() -> Column:
    """Return whether a history row has a non-null beacon, sniffer and timestamp."""
    has_beacon, has_sniffer, has_time = (
        F.col(name).isNotNull() for name in FIX_COLUMNS
    )
    return has_beacon & has_sniffer & has_time


def deduplicate_fixes(history: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Keep one fix per beacon and timestamp, computing ``extra_aggs`` over its duplicates."""
    return _aggregate_duplicates(
        repartition_by_keys(history, "datetime", "adv_addr"), *extra_aggs
    )


def _aggregate_duplicates(history: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate duplicate fixes. On unshuffled input, heavy duplication is reduced map-side."""
    first_sniffer = F.min(F.struct("seq", "sniffer_addr"))["sniffer_addr"]
    return (
        with_default_seq(history.filter(is_complete()))
        .groupBy("datetime", "adv_addr")
        .agg(first_sniffer.alias("sniffer_addr"), *extra_aggs)
    )


def compact_fixes(history: DataFrame) -> DataFrame:
    """Return one row per fix, with its UTC date, number of copies and whether they conflict."""
    fixes = deduplicate_fixes(
        history,
        F.count("*").alias("n_copies"),
        (F.min("sniffer_addr") != F.max("sniffer_addr")).alias("conflicting"),
    )
    fix_date = utc_date("datetime").alias("fix_date")
    return fixes.select(
        "adv_addr", "datetime", "sniffer_addr", fix_date, "n_copies", "conflicting"
    )


def get_latest_fixes(history: DataFrame) -> DataFrame:
    """Each beacon's newest fix, whatever the order of arrival.

    ``seq`` is only needed if a beacon can have several fixes for one time.
    """
    sort_key = (
        F.struct("datetime", _arrival_priority())
        if "seq" in history.columns
        else "datetime"
    )
    return (
        history.filter(is_complete())
        .groupBy("adv_addr")
        .agg(
            F.max_by("sniffer_addr", sort_key).alias("sniffer_addr"),
            F.max("datetime").alias("datetime"),
        )
    )


def max_fix_time(fixes: DataFrame) -> Column:
    """Return the maximum ``datetime`` as a scalar subquery. Every job uses it as "now"."""
    return fixes.select(F.max("datetime")).scalar()


def filter_unexpired(fixes: DataFrame, now: Column, expiry_s: int) -> DataFrame:
    """Add ``expires_at`` and drop rows that expire at or before ``now``; keep them if unknown."""
    return fixes.withColumn("expires_at", add_seconds("datetime", expiry_s)).filter(
        F.coalesce(F.col("expires_at") > now, F.lit(True))
    )


def present(history: DataFrame, expiry_s: int) -> DataFrame:
    """Return the latest fix and ``expires_at`` of each beacon present as of ``max_fix_time``.

    Expired fixes are filtered out first, so only the last minutes of the history are shuffled.
    """
    fixes = history.filter(is_complete())
    unexpired = filter_unexpired(fixes, max_fix_time(fixes), expiry_s)
    return get_latest_fixes(unexpired).withColumn(
        "expires_at", add_seconds("datetime", expiry_s)
    )


def arrival() -> Column:
    """Return the fix as a struct whose maximum is the earliest arrival, then the oldest fix."""
    return F.struct(
        _arrival_priority(),
        -F.unix_micros("datetime"),
        "seq",
        "datetime",
        "sniffer_addr",
    )


def get_accepted_fixes(history: DataFrame, flood_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Return the fixes a store accepts on arrival, each with the ``successor`` that replaces it.

    A fix is accepted if it is newer than all earlier arrivals, that is, if no newer fix arrived
    before it. It is replaced by the first newer fix to arrive. This reduces the replay to a single
    time-ordered scan that can be partitioned into time slices. ``successor`` is an ``arrival``
    struct or null.

    The history is shuffled once, and each slice is seeded with the earliest arrival from all later
    slices. A separate deduplication shuffle runs only if a slice has over ``flood_rows`` rows.
    """
    fixes = with_default_seq(history.filter(is_complete())).select("seq", *FIX_COLUMNS)
    fix_slice = timeline.slice_index("datetime")
    slice_stats = fixes.groupBy(fix_slice.alias("slice"), "adv_addr")
    slice_stats = materialize(
        slice_stats.agg(F.max(arrival()).alias("first"), F.count("*").alias("n"))
    )
    if not slice_stats.filter(F.col("n") > flood_rows).isEmpty():
        fixes = _aggregate_duplicates(fixes, F.min("seq").alias("seq"))
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    later_slices_window = preceding_frame.partitionBy("adv_addr").orderBy(
        F.desc("slice")
    )
    seed_rows = slice_stats.withColumn(
        "first", F.max("first").over(later_slices_window)
    ).select("slice", "adv_addr", "first.seq", "first.sniffer_addr", "first.datetime")
    newest_first = (F.desc("datetime"), "seq", "sniffer_addr")
    newer_fixes_window = preceding_frame.partitionBy("slice", "adv_addr").orderBy(
        *newest_first
    )
    successor = F.col("successor")
    precedes_successor = (F.col("seq") <= successor["seq"]) & (
        F.col("datetime") < successor["datetime"]
    )
    return (
        fixes.withColumn("slice", fix_slice)
        .unionByName(seed_rows.dropna())
        .withColumn("successor", F.max(arrival()).over(newer_fixes_window))
        .filter(
            (F.col("slice") == fix_slice) & (successor.isNull() | precedes_successor)
        )
        .drop("slice")
    )


def is_replaced(expiry_s: int | None) -> Column:
    """Return whether an accepted fix is replaced by its successor before it expires."""
    if expiry_s is None:
        return F.col("successor").isNotNull()
    return F.coalesce(
        F.col("successor.datetime") < add_seconds("datetime", expiry_s), F.lit(False)
    )


def update_log(history: DataFrame, expiry_s: int | None = None) -> DataFrame:
    """Return every accepted update to a stored position, even if the sniffer is unchanged."""
    return (
        get_accepted_fixes(history)
        .filter(is_replaced(expiry_s))
        .select(
            "adv_addr",
            "successor.datetime",
            F.col("sniffer_addr").alias("from_sniffer"),
            F.col("successor.sniffer_addr").alias("to_sniffer"),
        )
    )


def _arrival_priority() -> Column:
    """Return a sort key that is larger for earlier arrivals. Unlike ``-seq``, cannot overflow."""
    return F.bitwise_not("seq")
