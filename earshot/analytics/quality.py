"""Fix quality metrics and parameter sensitivity analyses. All take our own beacons' readings."""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.times import millis_between, period_start, add_seconds
from earshot.functions.values import argmax, is_valid_rssi
from earshot.operators import admission, locate, timeline
from earshot.operators.medians import lower_median
from earshot.operators.partitioning import join_summary, estimate_num_partitions
from earshot.rules import DEFAULT_RULES, Rules
from earshot.sources.locations import materialize


def compare_methods(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compare each window's strongest sniffer under mean, median and legacy median scoring."""
    mean, median, legacy = map(
        F.col, ("mean_sniffer", "median_sniffer", "legacy_sniffer")
    )
    return (
        locate.score_with_all_methods(readings, rules)
        .groupBy("datetime", "adv_addr")
        .agg(
            argmax("sniffer_addr", "mean_rssi").alias("mean_sniffer"),
            argmax("sniffer_addr", "median_rssi").alias("median_sniffer"),
            argmax("sniffer_addr", "legacy_median_rssi").alias("legacy_sniffer"),
        )
        .select("adv_addr", "datetime", mean, median, legacy)
        .withColumn("all_agree", (mean == median) & (median == legacy))
    )


def locate_with_margin(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each fix with its score, the ``runner_up`` sniffer and the ``margin_db`` over it.

    Readings are pre-aggregated, so the ranking processes only one row per sniffer and window.
    """
    rank_window = Window.partitionBy("datetime", "adv_addr").orderBy(
        F.desc("score"), "sniffer_addr"
    )
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = locate.sniffer_scores(readings, rules=rules).select(
        "adv_addr",
        "datetime",
        "sniffer_addr",
        "score",
        F.lead("sniffer_addr").over(rank_window).alias("runner_up"),
        (F.col("score") - F.lead("score").over(rank_window)).alias("margin_db"),
        F.count("*").over(full_window).alias("n_sniffers"),
        F.sum("n_readings").over(full_window).alias("n_readings"),
        F.row_number().over(rank_window).alias("place"),
    )
    return ranked.filter(F.col("place") == 1).drop("place")


def find_late_corrections(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find windows whose streaming fix was missing or wrong because readings were discarded."""
    is_admitted = admission.discard_reason(rules).isNull()
    scores = locate.summarize_sniffers(
        readings,
        rules,
        live_score=F.avg(F.when(is_admitted, F.col("rssi"))),
        full_score=F.avg("rssi"),
        n_discarded=F.count_if(~is_admitted),
    )
    return (
        scores.groupBy("datetime", "adv_addr")
        .agg(
            argmax("sniffer_addr", "live_score").alias("live_sniffer"),
            argmax("sniffer_addr", "full_score").alias("full_sniffer"),
            F.sum("n_discarded").alias("n_discarded"),
        )
        .filter(~F.col("live_sniffer").eqNullSafe(F.col("full_sniffer")))
        .select("adv_addr", "datetime", "live_sniffer", "full_sniffer", "n_discarded")
    )


def sweep_grace_periods(
    readings: DataFrame,
    grace_periods_s: Sequence[int] = (0, 10, 60, 600, 3_600),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the readings a streaming run would discard and the fixes affected, per grace period.

    ``n_missed`` counts fixes that would be missing, and ``n_wrong`` those whose sniffer would
    differ from the result with all readings. Each grace period adds columns to the same two
    aggregations, which avoids exploding rows.
    """
    grace_by_column = {f"wait_{grace_s}": grace_s for grace_s in grace_periods_s}
    aggregates = {"score": F.avg("rssi")}
    for name, grace_s in grace_by_column.items():
        is_admitted = admission.discard_reason(replace(rules, grace_s=grace_s)).isNull()
        aggregates[name] = F.avg(F.when(is_admitted, F.col("rssi")))
        aggregates[f"{name}_lost"] = F.count_if(~is_admitted)
    fixes = locate.select_strongest_sniffer(
        locate.summarize_sniffers(readings, rules, **aggregates),
        *(argmax("sniffer_addr", name).alias(name) for name in grace_by_column),
        *(F.sum(f"{name}_lost").alias(f"{name}_lost") for name in grace_by_column),
    )
    outcomes = (
        F.struct(
            F.lit(grace_s).alias("grace_s"),
            F.coalesce(F.sum(f"{name}_lost"), F.lit(0)).alias("n_discarded"),
            F.count(name).alias("n_fixes"),
            F.count_if(F.col(name).isNull()).alias("n_missed"),
            F.count_if(F.col(name) != F.col("sniffer_addr")).alias("n_wrong"),
        )
        for name, grace_s in grace_by_column.items()
    )
    return fixes.agg(F.array(*outcomes).alias("outcomes")).select(F.inline("outcomes"))


def estimate_clock_skews(readings: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Estimate each sniffer's ``skew_ms`` as the median of event time minus broker publish time."""
    offsets = readings.withColumn(
        "lead_ms", millis_between("publish_time", "event_time")
    )
    medians = lower_median(offsets, ["sniffer_addr"], "lead_ms", weight)
    return medians.select("sniffer_addr", F.col("median").alias("skew_ms"))


def locate_with_skew_correction(
    readings: DataFrame, tolerance_s: int = 5, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute fixes after correcting clock skews above ``tolerance_s``; count corrected readings."""
    skewed_clocks = estimate_clock_skews(readings).filter(
        F.abs("skew_ms") > tolerance_s * 1000
    )
    shift_micros = F.coalesce("skew_ms", F.lit(0)) * 1000
    corrected = join_summary(
        readings, skewed_clocks, ["sniffer_addr"], salted=True
    ).withColumn(
        "event_time", F.timestamp_micros(F.unix_micros("event_time") - shift_micros)
    )
    scores = locate.summarize_sniffers(
        corrected, rules, score=F.avg("rssi"), n_corrected=F.count("skew_ms")
    )
    fixes = locate.select_strongest_sniffer(
        scores, F.sum("n_corrected").alias("n_corrected")
    )
    return fixes.select("adv_addr", "datetime", "sniffer_addr", "n_corrected")


def sweep_window_lengths(
    readings: DataFrame, lengths_s: Sequence[int] = (5, 10, 30, 60)
) -> DataFrame:
    """Count fixes and sniffer switches between adjacent windows, per window length.

    Readings are scanned once and repartitioned by address and ``span``, the least common multiple
    of the lengths, with a partition count based on input size. They are then pre-aggregated at the
    greatest common divisor, so fixes for every length are computed without another shuffle.
    """
    window_length = F.explode(F.lit(sorted(set(lengths_s)))).alias("window_s")
    bucket_start = period_start("event_time", math.gcd(*lengths_s)).alias("start")
    scores = (
        readings.withColumn("span", period_start("event_time", math.lcm(*lengths_s)))
        .repartition(estimate_num_partitions(readings), "span", "adv_addr")
        .groupBy(bucket_start, "span", "adv_addr", "sniffer_addr")
        .agg(F.sum("rssi").alias("total"), F.count("*").alias("n"))
        .select("*", window_length)
        .withColumn("start", period_start("start", F.col("window_s")))
        .groupBy("start", "span", "window_s", "adv_addr", "sniffer_addr")
        .agg((F.sum("total") / F.sum("n")).alias("score"), F.sum("n").alias("n"))
    )
    fixes = scores.groupBy("start", "span", "window_s", "adv_addr").agg(
        argmax("sniffer_addr", "score").alias("sniffer_addr"), F.sum("n").alias("n")
    )
    with_previous = timeline.with_adjacent(
        fixes,
        ["window_s", "adv_addr"],
        "start",
        ["sniffer_addr"],
        max(lengths_s) + 1,
        previous=-1,
    )
    is_adjacent = add_seconds("previous.start", F.col("window_s")) == F.col("start")
    is_switch = is_adjacent & (F.col("previous.sniffer_addr") != F.col("sniffer_addr"))
    counts = with_previous.groupBy("window_s").agg(
        F.count("*").alias("n_fixes"),
        F.count_if(F.col("n") == 1).alias("n_single_reading"),
        F.count_if(is_adjacent).alias("n_adjacent"),
        F.count_if(is_switch).alias("n_switches"),
    )
    all_lengths = readings.sparkSession.range(0, 1, 1, 1).select(window_length)
    return all_lengths.join(counts, "window_s", "left").fillna(0)


def find_cloned_addresses(
    readings: DataFrame, sniffers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find addresses detected at two or more sites within the same window."""
    conflict_start = F.when(F.col("n_sites") > 1, F.col("start"))
    return (
        readings.select(
            "adv_addr", admission.window_start(rules).alias("start"), "sniffer_addr"
        )
        .distinct()
        .join(sniffers, "sniffer_addr")
        .groupBy("adv_addr", "start")
        .agg(F.count_distinct("site_id").alias("n_sites"))
        .groupBy("adv_addr")
        .agg(
            F.count("*").alias("n_windows"),
            F.count(conflict_start).alias("n_clashes"),
            F.max("n_sites").alias("max_sites"),
            F.min(conflict_start).alias("first_clash"),
            F.max(conflict_start).alias("last_clash"),
        )
        .filter(F.col("n_clashes") > 0)
    )


def find_weak_beacons(
    readings: DataFrame,
    deficit_db: float = 8,
    min_fixes: int = 6,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find beacons where most fixes score more than ``deficit_db`` below the sniffer's mean."""
    scores = locate.sniffer_scores(readings.filter(is_valid_rssi()), rules=rules)
    fixes = materialize(
        locate.select_strongest_sniffer(scores).select(
            "adv_addr", "sniffer_addr", "score"
        )
    )
    baselines = fixes.groupBy("sniffer_addr").agg(F.avg("score").alias("usual"))
    is_weak = F.round(F.col("usual") - F.col("score"), 6) > deficit_db
    return (
        join_summary(fixes, baselines, ["sniffer_addr"])
        .groupBy("adv_addr")
        .agg(
            F.count("*").alias("n_fixes"),
            F.count_if(is_weak).alias("n_weak"),
            F.avg("score").alias("mean_score"),
        )
        .filter(
            (F.col("n_fixes") >= min_fixes) & (2 * F.col("n_weak") > F.col("n_fixes"))
        )
    )
