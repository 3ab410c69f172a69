"""Approximate aggregations with fixed-size, mergeable sketches, where exact ones are too costly."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.times import HOUR_S, millis_between, period_start, utc_date

# A HyperLogLog sketch with 2 ** 13 registers uses up to 8 KB and has about 1.2% relative error.
_HLL_BITS = 13
# A KLL sketch is exact up to this many values, and has 0.1% rank error beyond that.
_KLL_SIZE = 3_000
_MERGE_GROUPS = 64


def _advertiser_sketch_agg() -> Column:
    # Hash first: the sketch ignores empty strings, but an empty address must still be counted.
    return F.hll_sketch_agg(F.xxhash64("adv_addr"), _HLL_BITS).alias("sketch")


def estimate_distinct_devices(readings: DataFrame, sniffers: DataFrame) -> DataFrame:
    """Roll up reading counts and estimated distinct advertisers by site-hour, site and overall."""
    hour = period_start("event_time", HOUR_S).alias("hour_start")
    level = F.get(F.lit(["site_hour", "site", "all"]), F.bit_count(F.grouping_id()))
    return (
        readings.groupBy("sniffer_addr", hour)
        .agg(F.count("*").alias("n_readings"), _advertiser_sketch_agg())
        .join(sniffers, "sniffer_addr")
        .rollup("site_id", "hour_start")
        .agg(
            level.alias("level"),
            F.sum("n_readings").alias("n_readings"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_devices"),
        )
        .select("level", "site_id", "hour_start", "n_readings", "approx_devices")
    )


def daily_summaries(fixes: DataFrame, sniffers: DataFrame) -> DataFrame:
    """Return the fix count and an HLL sketch of beacon addresses per site and UTC ``day``."""
    return (
        fixes.join(sniffers, "sniffer_addr")
        .groupBy("site_id", utc_date("datetime").alias("day"))
        .agg(F.count("*").alias("n_fixes"), _advertiser_sketch_agg())
    )


def estimate_rolling_beacon_counts(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Compute rolling fix counts and estimated distinct beacons from ``daily_summaries`` alone."""
    rolling_window = (
        Window.partitionBy("site_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    return summaries.select(
        "site_id",
        F.col("day").alias("end_date"),
        F.sum("n_fixes").over(rolling_window).alias("n_fixes"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(rolling_window)).alias(
            "approx_beacons"
        ),
    )


def estimate_signal_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = (5, 50, 95, 99)
) -> DataFrame:
    """Estimate percentiles of ``rssi`` and ``delay_ms`` per sniffer and overall (null sniffer).

    Estimates are observed values, not interpolated. The overall sketch is built by merging the
    per-sniffer sketches.
    """
    measures = {
        "rssi": F.col("rssi"),
        "delay_ms": millis_between("event_time", "publish_time"),
    }
    summaries = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(value).alias("n_values"),
            F.kll_sketch_agg_bigint(value, _KLL_SIZE).alias("sketch"),
        )
        for name, value in measures.items()
    ]
    probabilities = F.lit([percentile / 100 for percentile in percentiles])
    estimates = F.kll_sketch_get_quantile_bigint(
        F.kll_merge_agg_bigint("sketch"), probabilities
    )
    percentile = F.get(F.lit(list(percentiles)), "pos").alias("percentile")
    return (
        readings.groupBy("sniffer_addr")
        .agg(F.array(*summaries).alias("summaries"))
        .select("sniffer_addr", F.inline("summaries"))
        .filter(F.col("n_values") > 0)
        .groupingSets(
            [["measure", "sniffer_addr"], ["measure"]], "measure", "sniffer_addr"
        )
        .agg(F.sum("n_values").alias("n_values"), estimates.alias("estimates"))
        .select("*", F.posexplode("estimates").alias("pos", "estimate"))
        .select("sniffer_addr", "measure", percentile, "n_values", "estimate")
    )


def find_frequent_advertisers(
    readings: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find addresses that appear in at least ``min_share`` of rows, using a frequent-items sketch.

    There are no false negatives. Counts are overestimated by less than ``min_share / 4`` of the
    total row count. Only sketches are shuffled, regardless of address cardinality, and they are
    merged in two stages so that no task receives a sketch from every partition.
    """
    max_items_tracked = math.ceil(12 / min_share)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("adv_addr"), F.lit(max_items_tracked)
    )
    merged = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
    )
    top_items = F.call_function(
        "approx_top_k_estimate", merged, F.lit(math.ceil(2 / min_share))
    )
    return (
        readings.withColumn("part", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("part")
        .agg(sketch.alias("sketch"), F.count("*").alias("n"))
        # Group by a constant: on empty input, a global aggregate would merge zero sketches and fail.
        .groupBy(F.lit(True))
        .agg(top_items.alias("leaders"), F.sum("n").alias("total"))
        .select(F.inline("leaders"), "total")
        .toDF("adv_addr", "approx_readings", "total_readings")
        .filter(F.col("approx_readings") / F.col("total_readings") >= min_share)
    )
