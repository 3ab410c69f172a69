"""Occupancy metrics by location. Input fixes must have one row per beacon and timestamp."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.times import (
    MICROS_PER_S,
    MINUTE_S,
    floor_div,
    period_start,
    add_seconds,
    utc_date,
)
from earshot.functions.values import argmax
from earshot.operators import timeline
from earshot.rules import DEFAULT_RULES, Rules


def with_presence_end(fixes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``until``, each fix's exclusive end: the earlier of its expiry and the beacon's next fix."""
    fixes_with_next = timeline.with_adjacent(
        fixes, ["adv_addr"], "datetime", [], rules.expiry_s, following=1
    )
    until = F.coalesce("following.datetime", add_seconds("datetime", rules.expiry_s))
    return fixes_with_next.select(*fixes.columns, until.alias("until"))


def count_zone_occupancy_by_minute(
    fixes: DataFrame, sniffers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the beacons present in each zone at every minute boundary, omitting zero counts."""

    def last_minute_before(time_col: str) -> Column:
        return floor_div(F.unix_micros(time_col) - 1, MINUTE_S * MICROS_PER_S)

    first_minute = last_minute_before("datetime") + 1
    last_minute = last_minute_before("until")
    return (
        with_presence_end(fixes, rules)
        .filter(first_minute <= last_minute)
        .join(sniffers.select("sniffer_addr", "zone_id").dropna(), "sniffer_addr")
        .withColumn("minute", F.explode(F.sequence(first_minute, last_minute)))
        .groupBy(
            "zone_id", F.timestamp_seconds(F.col("minute") * MINUTE_S).alias("as_of")
        )
        .agg(F.count("*").alias("n_beacons"))
    )


def compute_daily_site_peaks(
    fixes: DataFrame, sniffers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the peak concurrent beacon count per site and UTC date, and when it first occurred.

    A presence interval that crosses into the next time slice emits another +1 event at the slice
    boundary. Each slice's running sum therefore starts from zero, and no window partition spans a
    site's whole history.
    """
    slice_boundary = period_start("until", timeline.SLICE_S)

    def build_event(time: Column, delta: int) -> Column:
        return F.struct(time.alias("instant"), F.lit(delta).alias("step"))

    events = F.array(
        build_event(F.col("datetime"), 1),
        build_event(F.when(slice_boundary > F.col("datetime"), slice_boundary), 1),
        build_event(F.col("until"), -1),
    )
    slice_window = Window.partitionBy(
        timeline.slice_index("instant"), "site_id"
    ).orderBy("instant")
    return (
        with_presence_end(fixes, rules)
        .join(sniffers.select("sniffer_addr", "site_id"), "sniffer_addr")
        .select("site_id", F.inline(events))
        .filter(F.col("instant").isNotNull())
        .groupBy("site_id", "instant")
        .agg(F.sum("step").alias("step"))
        .withColumn("present", F.sum("step").over(slice_window))
        .filter(F.col("present") > 0)
        .groupBy("site_id", utc_date("instant").alias("peak_date"))
        .agg(
            F.max("present").alias("peak_beacons"),
            argmax("instant", "present").alias("peak_time"),
        )
    )


def compute_usage_rollup(
    fixes: DataFrame, sniffers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Roll up time present, beacons and beacon-days per ``level``: zone, floor, site and all."""
    location_cols = ["site_id", "floor_no", "zone_id"]
    daily_fix_counts = (
        fixes.groupBy("sniffer_addr", "adv_addr", utc_date("datetime").alias("day"))
        .agg(F.count("*").alias("n_fixes"))
        .join(sniffers.select("sniffer_addr", *location_cols), "sniffer_addr", "left")
    )
    level = (
        F.when(F.grouping("site_id") == 1, "all")
        .when(F.grouping("floor_no") == 1, "site")
        .when(F.grouping("zone_id") == 1, "floor")
        .otherwise("zone")
    )
    grouping_sets = [
        ["adv_addr", "day", *location_cols[:depth]]
        for depth in range(len(location_cols) + 1)
    ]
    return (
        daily_fix_counts.groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(level.alias("level"), F.sum("n_fixes").alias("n_fixes"))
        .groupBy("level", *location_cols)
        .agg(
            (F.sum("n_fixes") * rules.window_s).alias("seconds_present"),
            F.count_distinct("adv_addr").alias("n_beacons"),
            F.count("*").alias("n_beacon_days"),
        )
    )
