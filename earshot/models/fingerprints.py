"""Zone and coordinate prediction from RSSI fingerprints.

Training scans are averaged into a *radio map* with one mean fingerprint per five-metre grid cell
(``spot``). A new scan is compared with the cells that share a sniffer with it, and each cell's vote
is weighted by a Gaussian kernel of the distance between the fingerprints. The map grows with floor
area rather than with the number of scans, and no pairwise comparison of scans is needed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.analytics.scans import has_usable_sample, explode_usable_samples
from earshot.functions.values import argmax, has_finite_coordinates
from earshot.operators.partitioning import find_skewed_keys, join_summary, striped_join
from earshot.sources.locations import materialize

# Tuned on a validation day held out from the training scans. Missing sniffer readings are imputed
# with the noise floor.
SPOT_M = 5.0
NOISE_FLOOR_DBM = -92.0
KERNEL_WIDTH_DB = 8.0

_SCAN = ["scan_id", "site_id"]


def predict_zones(training: DataFrame, scans: DataFrame) -> DataFrame:
    """Return the ``predicted_zone_id`` of each scan with a usable sample.

    Only the site and samples of ``scans`` are used as features. A scan that shares no sniffer with
    the training data falls back to the site's most common zone. The prediction is null if the site
    has no labelled training data.
    """
    labelled = training.filter(F.col("zone_id").isNotNull() & has_usable_sample())
    scan_predictions = (
        _compute_neighbor_votes(labelled, scans, ["zone_id"])
        .groupBy("scan_id", "zone_id")
        .agg(F.sum("vote").alias("vote"))
        .groupBy("scan_id")
        .agg(argmax("zone_id", "vote").alias("voted"))
    )
    site_fallbacks = (
        labelled.groupBy("site_id", "zone_id")
        .count()
        .groupBy("site_id")
        .agg(argmax("zone_id", "count").alias("common"))
    )
    prediction = F.coalesce("voted", "common").alias("predicted_zone_id")
    return _join_predictions(scans, scan_predictions, site_fallbacks).select(
        *_SCAN, prediction
    )


def predict_positions(training: DataFrame, scans: DataFrame) -> DataFrame:
    """Return the predicted coordinates of each scan with a usable sample.

    Only the site and samples of ``scans`` are used as features. A scan that shares no sniffer with
    the training data falls back to the site's mean position. The prediction is null if the site has
    no training data with coordinates.
    """
    labelled = training.filter(has_finite_coordinates() & has_usable_sample())
    axes = ["x_m", "y_m"]
    centroid = [
        (F.sum(F.col("vote") * F.col(axis)) / F.sum("vote")).alias(axis)
        for axis in axes
    ]
    scan_predictions = (
        _compute_neighbor_votes(labelled, scans, axes)
        .groupBy("scan_id")
        .agg(F.struct(*centroid).alias("voted"))
    )
    mean_position = F.struct(*(F.avg(axis).alias(axis) for axis in axes))
    site_fallbacks = labelled.groupBy("site_id").agg(mean_position.alias("common"))
    predictions = (
        F.coalesce("voted", "common")[axis].alias(f"predicted_{axis}") for axis in axes
    )
    return _join_predictions(scans, scan_predictions, site_fallbacks).select(
        *_SCAN, *predictions
    )


def build_radio_map(training: DataFrame) -> DataFrame:
    """Return the mean level (``typical``) per cell and sniffer, with cell labels and ``n_scans``."""
    cell_indices = (
        F.when(has_finite_coordinates(), F.floor(F.col(axis) / SPOT_M))
        for axis in ("x_m", "y_m")
    )
    # Serialise to JSON to preserve the position of nulls, which hashing directly would skip.
    cell_json = F.to_json(F.array("zone_id", "floor_no", *cell_indices))
    binned = training.withColumn("spot", F.xxhash64(cell_json))
    cell_keys = ["site_id", "spot"]
    labels = binned.groupBy(*cell_keys).agg(
        F.count("*").alias("n_scans"),
        F.max("zone_id").alias("zone_id"),
        F.avg("x_m").alias("x_m"),
        F.avg("y_m").alias("y_m"),
    )
    return (
        _build_fingerprints(binned, "spot")
        .groupBy(*cell_keys, "sniffer_addr")
        .agg(F.sum("level").alias("typical"))
        .join(labels, cell_keys)
        .withColumn("typical", F.col("typical") / F.col("n_scans"))
        .withColumn(
            "norm", F.sum(F.col("typical") ** 2).over(Window.partitionBy(*cell_keys))
        )
    )


def _build_fingerprints(scans: DataFrame, *extra_keys: str) -> DataFrame:
    level = F.greatest(F.avg("rssi") - NOISE_FLOOR_DBM, F.lit(0.0))
    return (
        explode_usable_samples(scans)
        .groupBy(*_SCAN, *extra_keys, "sniffer_addr")
        .agg(level.alias("level"))
    )


def _compute_neighbor_votes(
    training: DataFrame, scans: DataFrame, label_cols: Sequence[str]
) -> DataFrame:
    """Return one row per scan and neighbouring cell, with the cell's ``label_cols`` and ``vote``."""
    # Squared distance, omitting the scan's own norm because it is constant across cells.
    distance = F.max("norm") - 2 * F.sum(F.col("level") * F.col("typical"))
    relative_distance = F.col("distance") - F.min("distance").over(
        Window.partitionBy("scan_id")
    )
    fingerprints = materialize(_build_fingerprints(scans.select(*_SCAN, "samples")))
    skewed_keys = find_skewed_keys(fingerprints, ["site_id", "sniffer_addr"])
    return (
        striped_join(fingerprints, build_radio_map(training), skewed_keys, "scan_id")
        .groupBy("scan_id", "spot")
        .agg(
            distance.alias("distance"),
            *(F.max(name).alias(name) for name in ("n_scans", *label_cols)),
        )
        .withColumn(
            "vote",
            F.col("n_scans") * F.exp(-relative_distance / (2 * KERNEL_WIDTH_DB**2)),
        )
    )


def _join_predictions(
    scans: DataFrame, scan_predictions: DataFrame, site_fallbacks: DataFrame
) -> DataFrame:
    usable_scans = scans.filter(has_usable_sample()).select(*_SCAN)
    return join_summary(usable_scans, site_fallbacks, ["site_id"]).join(
        scan_predictions, "scan_id", "left"
    )
