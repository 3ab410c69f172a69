"""Estimation of a beacon's floor-plan coordinates from the sniffers that detected it in a window."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.values import is_valid_rssi, has_finite_coordinates
from earshot.operators import locate
from earshot.rules import DEFAULT_RULES, Rules

TYPICAL_RSSI_AT_1M = -55

_MARGIN_M = 10.0
_GRID_SIDE = 6
_NUM_STARTS = 4
# A starting point has converged once a step reduces its RMSE by less than this.
_TOLERANCE_M = 1e-4
_CHUNK_SNIFFERS = 4_096


def rssi_to_amplitude(rssi_col: str) -> Column:
    """Convert a signal level in dB to a linear amplitude, which decays with distance in free space."""
    return F.pow(10.0, F.col(rssi_col) / 20)


def compute_weighted_centroids(
    readings: DataFrame, sniffers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the amplitude-weighted mean of the sniffer positions per beacon, window and site."""
    weight = rssi_to_amplitude("score")
    return (
        locate.sniffer_scores(readings.filter(is_valid_rssi()), rules=rules)
        .join(sniffers.filter(has_finite_coordinates()), "sniffer_addr")
        .groupBy("datetime", "adv_addr", "site_id")
        .agg(
            F.min_by("floor_no", F.struct(-F.col("score"), "sniffer_addr")).alias(
                "floor_no"
            ),
            (F.sum(weight * F.col("x_m")) / F.sum(weight)).alias("x_m"),
            (F.sum(weight * F.col("y_m")) / F.sum(weight)).alias("y_m"),
            F.count("*").alias("n_sniffers"),
        )
        .select(
            "adv_addr", "datetime", "site_id", "floor_no", "x_m", "y_m", "n_sniffers"
        )
    )


def trilaterate(
    readings: DataFrame,
    sniffers: DataFrame,
    manufacturers: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Fit a position for each beacon, window and site with at least three sniffers.

    Each sniffer's range is derived from its mean path loss relative to the manufacturer's rated
    power. ``misfit_m`` is the RMSE between the fitted distances and those ranges. Positions are
    constrained to the sniffers' bounding box plus a 10-metre margin.
    """
    path_loss = F.coalesce("rssi_at_1m", F.lit(TYPICAL_RSSI_AT_1M)) - F.col("rssi")
    enriched = readings.filter(is_valid_rssi()).join(
        manufacturers, "adv_constructor", "left"
    )
    circles = F.sort_array(
        F.collect_list(F.struct("x_m", "y_m", rssi_to_amplitude("loss").alias("range")))
    )
    scenes = (
        locate.summarize_sniffers(enriched, rules, loss=F.avg(path_loss))
        .join(sniffers.filter(has_finite_coordinates()), "sniffer_addr")
        .groupBy("adv_addr", F.col("window.start").alias("window_start"), "site_id")
        .agg(F.count("*").alias("n_sniffers"), circles.alias("circles"))
        .filter(F.col("n_sniffers") >= 3)
    )
    passthrough_ddl = scenes.drop("circles").schema.toDDL()
    return scenes.mapInArrow(
        _fit_scenes, f"{passthrough_ddl}, x_m double, y_m double, misfit_m double"
    )


def _fit_scenes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = batch["n_sniffers"].to_numpy()
        offsets = np.cumsum(counts) - counts
        x, y, ranges = (
            field.to_numpy() for field in batch["circles"].flatten().flatten()
        )
        points = np.empty(len(counts), complex)
        rmse = np.empty(len(counts))
        for count in np.unique(counts):
            scene_indices = np.flatnonzero(counts == count)
            for chunk in np.array_split(
                scene_indices, 1 + (len(scene_indices) - 1) * count // _CHUNK_SNIFFERS
            ):
                rows = offsets[chunk] + np.arange(count)[:, None]
                points[chunk], rmse[chunk] = _fit_positions(
                    x[rows] + 1j * y[rows], ranges[rows]
                )
        fitted = batch.drop_columns("circles")
        for name, values in (
            ("x_m", points.real),
            ("y_m", points.imag),
            ("misfit_m", rmse),
        ):
            fitted = fitted.append_column(name, pa.array(values))
        yield fitted


def _fit_positions(
    centres: np.ndarray, ranges: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each scene's best-fit position and RMSE, given arrays of shape (sniffers, scenes).

    Positions are complex numbers. The RMSE has several local minima, so the search evaluates a grid
    and refines the best starting points. Each step moves to the mean of the nearest points on all
    circles, which never increases the error.
    """
    lower = centres.real.min(0) + 1j * centres.imag.min(0) - _MARGIN_M * (1 + 1j)
    upper = centres.real.max(0) + 1j * centres.imag.max(0) + _MARGIN_M * (1 + 1j)

    def step(
        points: np.ndarray, scene_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the updated points and the RMSE before the update."""
        deltas = points - centres[:, scene_indices]
        target_ranges = ranges[:, scene_indices]
        distances = np.abs(deltas)
        lo = lower[scene_indices]
        hi = upper[scene_indices]
        updated = points + (
            deltas * (target_ranges / np.maximum(distances, 1e-9) - 1)
        ).mean(0)
        updated = updated.real.clip(lo.real, hi.real) + 1j * updated.imag.clip(
            lo.imag, hi.imag
        )
        return updated, np.sqrt(((distances - target_ranges) ** 2).mean(0))

    grid_x, grid_y = (
        axis.reshape(-1, 1)
        for axis in np.meshgrid(*[np.linspace(0, 1, _GRID_SIDE)] * 2)
    )
    scene_indices = np.arange(len(lower))
    grid, _ = step(
        lower + grid_x * (upper - lower).real + 1j * grid_y * (upper - lower).imag,
        scene_indices[None],
    )
    start_indices = np.argsort(
        step(grid, scene_indices[None])[1], axis=0, kind="stable"
    )[:_NUM_STARTS]
    points = grid[start_indices, scene_indices].ravel()
    rmse = np.full(len(points), np.inf)
    active = np.arange(len(points))
    while len(active):
        updated, current_rmse = step(points[active], active % len(scene_indices))
        has_improved = current_rmse < rmse[active] - _TOLERANCE_M
        rmse[active] = current_rmse
        active = active[has_improved]
        points[active] = updated[has_improved]
    best_indices = (
        rmse.reshape(_NUM_STARTS, -1).argmin(0) * len(scene_indices) + scene_indices
    )
    return points[best_indices], rmse[best_indices]
