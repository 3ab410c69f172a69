"""Plans that compute low-cost approximate aggregates over the full archive."""

from pyspark.sql import DataFrame, SparkSession

from earshot.analytics import sketches
from earshot.plans._inputs import load_fixes, load_own_readings, save
from earshot.sources.tables import load


def approx_distinct_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate footfall as distinct advertisers (own or foreign) per site and hour, and overall."""
    readings = load(spark, data_dir, "readings")
    return sketches.estimate_distinct_devices(
        readings, load(spark, data_dir, "sniffers")
    )


def approx_rolling_beacons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's rolling seven-day distinct beacon count from stored daily sketches."""
    daily_sketches = sketches.daily_summaries(
        load_fixes(spark, data_dir), load(spark, data_dir, "sniffers")
    )
    return sketches.estimate_rolling_beacon_counts(
        save(daily_sketches, "daily-summaries")
    )


def approx_signal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate RSSI and delay percentiles for tuning thresholds and the late-data grace period."""
    return sketches.estimate_signal_quantiles(load_own_readings(spark, data_dir))


def approx_heavy_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent advertiser addresses (heavy hitters), whether own or foreign."""
    return sketches.find_frequent_advertisers(load(spark, data_dir, "readings"))
