"""Compute fixes from readings: score each sniffer per beacon and window, then select the best.

Both steps are aggregations with the window in the grouping key, which spreads a hot beacon or
sniffer over many tasks. A large batch is repartitioned once, by beacon and window, and neither
step needs another shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.values import argmax
from earshot.operators.admission import window_end, window_start
from earshot.operators.partitioning import repartition_by_keys
from earshot.rules import DEFAULT_RULES, Rules
from earshot.schemas import FIX_COLUMNS


def _legacy_median(rssi: str) -> Column:
    """Return the legacy installations' score: half the maximum for odd counts, else the median."""
    return F.when(F.count(rssi) % 2 == 1, F.max(rssi) / 2).otherwise(F.median(rssi))


# Spark's exact median keeps one counter per distinct value, so its buffer stays small for RSSI.
SCORING_METHODS: dict[str, Callable[[str], Column]] = {
    "mean": F.avg,
    "median": F.median,
    "median_legacy": _legacy_median,
}


def check_method(method: str) -> None:
    """Raise ``ValueError`` if the scoring method is unknown."""
    if method not in SCORING_METHODS:
        raise ValueError(
            f"unknown method {method!r}: choose one of {', '.join(SCORING_METHODS)}"
        )


def get_score_aggregate(method: str) -> Column:
    """Return the aggregate expression that scores a group's ``rssi`` values."""
    check_method(method)
    return SCORING_METHODS[method]("rssi")


def fix_time(window_end: Column | str) -> Column:
    """Return a fix's timestamp, the last millisecond of its window."""
    return F.timestamp_millis(F.unix_millis(window_end) - 1)


def window(length_s: int, slide_s: int | None = None) -> Column:
    """Return half-open, epoch-aligned event-time windows; sliding if ``slide_s < length_s``."""
    return F.window(
        "event_time", f"{length_s} seconds", f"{slide_s or length_s} seconds"
    )


def summarize_sniffers(
    readings: DataFrame, rules: Rules, **aggregates: Column
) -> DataFrame:
    """Compute ``n_readings``, ``aggregates`` and the fix time per ``window``, beacon and sniffer."""
    aliased_aggregates = (
        aggregate.alias(name) for name, aggregate in aggregates.items()
    )
    agg_exprs = [F.count("*").alias("n_readings"), *aliased_aggregates]
    device_keys = ["adv_addr", "sniffer_addr"]
    if readings.isStreaming:
        # The watermark can only finalize a group that is keyed by Spark's native window type.
        scores = readings.groupBy(window(rules.window_s), *device_keys).agg(*agg_exprs)
        return scores.withColumn("datetime", fix_time("window.end"))
    with_fix_time = readings.withColumn("datetime", fix_time(window_end(rules)))
    scores = (
        repartition_by_keys(with_fix_time, "datetime", "adv_addr")
        .groupBy("datetime", *device_keys)
        .agg(*agg_exprs)
    )
    fix_window = F.window("datetime", f"{rules.window_s} seconds")
    return scores.select(
        fix_window, *device_keys, "n_readings", *aggregates, "datetime"
    )


def sniffer_scores(
    readings: DataFrame, method: str = "mean", rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each sniffer's ``score`` and ``n_readings`` per beacon and window."""
    return summarize_sniffers(readings, rules, score=get_score_aggregate(method))


def score_with_all_methods(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Like ``sniffer_scores``, but compute one column per scoring method in a single pass."""
    return summarize_sniffers(
        readings,
        rules,
        mean_rssi=get_score_aggregate("mean"),
        median_rssi=get_score_aggregate("median"),
        legacy_median_rssi=get_score_aggregate("median_legacy"),
    )


def select_strongest_sniffer(scores: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return one fix per beacon and window, with the highest ``score`` and total ``n_readings``.

    Ties are broken by the smallest address. ``extra_aggregates`` are computed over the same groups.
    """
    return scores.groupBy("datetime", "adv_addr").agg(
        argmax("sniffer_addr", "score").alias("sniffer_addr"),
        F.max("score").alias("score"),
        F.sum("n_readings").alias("n_readings"),
        *extra_aggregates,
    )


def locate(
    readings: DataFrame, method: str = "mean", rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each beacon's nearest sniffer for every window in which it has readings."""
    return select_strongest_sniffer(sniffer_scores(readings, method, rules)).select(
        FIX_COLUMNS
    )


def collect_readings_by_beacon(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Collect each fix's readings into a sorted array. ``locate`` never builds these arrays."""
    reading_struct = F.struct("event_time", "sniffer_addr", "rssi")
    return readings.groupBy("adv_addr", window_start(rules).alias("window_start")).agg(
        F.count("*").alias("n_readings"),
        F.sort_array(F.collect_list(reading_struct)).alias("heard"),
    )


def collect_rssi_by_sniffer(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Collect the RSSI values per beacon, window and sniffer into an ascending array."""
    rssi_values = F.sort_array(F.collect_list("rssi")).cast("array<double>")
    grouped = readings.groupBy(
        "adv_addr", window_start(rules).alias("window_start"), "sniffer_addr"
    )
    return grouped.agg(rssi_values.alias("rssi_values"))
