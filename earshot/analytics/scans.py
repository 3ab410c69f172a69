"""Accuracy and coverage metrics from ground-truth scans of a test beacon at known positions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.values import argmax, is_valid_rssi, has_finite_coordinates
from earshot.operators.locate import get_score_aggregate


def _is_usable() -> Column:
    return F.col("sniffer_addr").isNotNull() & is_valid_rssi()


def has_usable_sample() -> Column:
    """Return whether the scan has a sample with a sniffer address and a valid RSSI."""
    return F.exists(
        "samples",
        lambda sample: sample["sniffer_addr"].isNotNull()
        & is_valid_rssi(sample["rssi"]),
    )


def explode_usable_samples(scans: DataFrame) -> DataFrame:
    """Explode scans to one row per sample with a sniffer and valid RSSI, keeping scan columns."""
    return scans.select("*", F.inline("samples")).drop("samples").filter(_is_usable())


def compute_zone_accuracy(
    scans: DataFrame, sniffers: DataFrame, methods: Sequence[str] = ("mean", "median")
) -> DataFrame:
    """Compute how often the strongest sniffer is in the scan's true zone, per site and method."""
    scan_keys = ["scan_id", "site_id", "zone_id"]
    strongest_sniffers = (
        explode_usable_samples(scans.filter(F.col("zone_id").isNotNull()))
        .groupBy(*scan_keys, "sniffer_addr")
        .agg(*(get_score_aggregate(method).alias(method) for method in methods))
        .groupBy(*scan_keys)
        .agg(*(argmax("sniffer_addr", method).alias(method) for method in methods))
        .unpivot(scan_keys, list(methods), "method", "sniffer_addr")
    )
    zones = sniffers.select("sniffer_addr", F.col("zone_id").alias("found_zone"))
    return (
        strongest_sniffers.join(zones, "sniffer_addr", "left")
        .groupBy("site_id", "method")
        .agg(
            F.count("*").alias("n_scans"),
            F.count_if(F.col("found_zone") == F.col("zone_id")).alias("n_correct"),
            F.count_if(F.col("found_zone").isNull()).alias("n_unknown"),
        )
        .withColumn("accuracy", F.col("n_correct") / F.col("n_scans"))
    )


def compute_grid_coverage(scans: DataFrame, cell_size_m: float = 5) -> DataFrame:
    """Compute the undetected scan count and median best RSSI per floor and grid cell."""
    cell_keys = ["site_id", "floor_no", "cell_x", "cell_y"]
    binned_scans = scans.filter(
        F.col("floor_no").isNotNull() & has_finite_coordinates()
    ).withColumns(
        {
            "cell_x": F.floor(F.col("x_m") / cell_size_m),
            "cell_y": F.floor(F.col("y_m") / cell_size_m),
        }
    )
    return (
        binned_scans.select("scan_id", *cell_keys, F.inline_outer("samples"))
        .groupBy("scan_id", *cell_keys, "sniffer_addr")
        .agg(F.avg(F.when(_is_usable(), F.col("rssi"))).alias("signal"))
        .groupBy("scan_id", *cell_keys)
        .agg(F.max("signal").alias("best"))
        .groupBy(*cell_keys)
        .agg(
            F.count("*").alias("n_scans"),
            F.count_if(F.col("best").isNull()).alias("n_unheard"),
            F.median("best").alias("median_best_rssi"),
        )
    )
