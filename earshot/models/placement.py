"""Estimate the positions of unlisted or unplaced sniffers from shared device sightings.

Two sniffers can only both receive a strong signal from a beacon if they are close together. The
relation between that shared signal level and distance is fitted on the *anchors*, the sniffers
with known coordinates. Each *unlocated* sniffer is then assigned the grid point that best fits its
estimated distances to the anchors.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.values import argmax, is_valid_rssi, has_finite_coordinates
from earshot.operators import admission, locate
from earshot.operators.partitioning import repartition_by_keys
from earshot.rules import DEFAULT_RULES, Rules
from earshot.sources.locations import materialize

LATTICE_M = 2.0
# The search covers this multiple of an estimated distance. If that needs more than SEARCH_STEPS
# grid steps, the stride is increased instead of truncating the search.
DISTANCE_SLACK = 2.0
SEARCH_STEPS = 24
# Penalty per squared grid step from the weighted centroid of the neighbours.
STEP_COST = 0.004
# Sniffers are rarely installed within this many grid steps of each other. Penalizing such points
# resolves most reflection ambiguities.
CLEARANCE_STEPS = 3
CROWDING_COST = 0.15
# Number of sightings at which a link has a confidence weight of 0.5.
HALF_TRUST_SIGHTINGS = 3
POINTS_PER_TASK = 500_000

_FLOOR = ["site_id", "floor_no"]
_UNKNOWN_FLOOR = -(2**31)


def estimate_sniffer_positions(
    readings: DataFrame,
    sniffers: DataFrame,
    reach_m: float = 12.0,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per own sniffer that reports but is ``unlisted``, or listed but ``unplaced``.

    Pass unfiltered readings, as third-party devices indicate proximity as well as own ones do.
    ``site_id``, ``floor_no``, ``x_m`` and ``y_m`` are estimated from ``n_neighbours`` anchors on
    that floor, and are null if there are none; a listed site or floor is preserved.
    ``floor_share`` is the fraction of shared sightings that supports that site and floor. Only the
    coordinates are null if the anchors share too few sightings to fit the distance model.

    ``replaces`` identifies a listed sniffer that never reports and is within ``reach_m`` of an
    unlisted one on the same floor, provided the two are mutual nearest neighbours among such pairs.
    """
    own_sniffer_readings = readings.filter(admission.is_own_sniffer(rules))
    reporting_sniffers = own_sniffer_readings.select("sniffer_addr").distinct()
    all_sniffers = materialize(
        reporting_sniffers.withColumn("reports", F.lit(True)).join(
            sniffers, "sniffer_addr", "full"
        )
    )
    status = F.when(F.col("site_id").isNull(), "unlisted").otherwise("unplaced")
    unlocated = all_sniffers.filter(
        F.col("reports") & ~has_finite_coordinates()
    ).select(
        "sniffer_addr",
        status.alias("status"),
        F.col("site_id").alias("listed_site"),
        F.col("floor_no").alias("listed_floor"),
    )
    anchors = all_sniffers.filter(F.col("reports") & has_finite_coordinates()).fillna(
        {"floor_no": _UNKNOWN_FLOOR}
    )
    anchors = anchors.select(
        F.col("sniffer_addr").alias("anchor"), *_FLOOR, "x_m", "y_m"
    )
    links = _build_sniffer_links(
        locate.sniffer_scores(
            own_sniffer_readings.filter(is_valid_rssi()), rules=rules
        ),
        sniffers,
    )
    links = _with_estimated_distance(
        materialize(links.join(anchors, "anchor")), anchors
    )
    floor_estimates = materialize(
        _select_most_likely_floor(links.join(unlocated, "sniffer_addr"))
    )
    estimates = _with_best_fit_point(floor_estimates, anchors)
    placements = unlocated.join(estimates, "sniffer_addr", "left").select(
        "sniffer_addr",
        "status",
        F.coalesce("listed_site", "site_id").alias("site_id"),
        F.coalesce("listed_floor", F.nullif("floor_no", F.lit(_UNKNOWN_FLOOR))).alias(
            "floor_no"
        ),
        (F.col("point.across") * LATTICE_M).alias("x_m"),
        (F.col("point.up") * LATTICE_M).alias("y_m"),
        F.coalesce("n_neighbours", F.lit(0)).alias("n_neighbours"),
        "floor_share",
    )
    placements = materialize(placements)
    unlisted = placements.filter(
        (F.col("status") == "unlisted") & has_finite_coordinates()
    )
    inactive = all_sniffers.filter(F.col("reports").isNull() & has_finite_coordinates())
    return placements.join(
        _replacements(unlisted, inactive, reach_m), "sniffer_addr", "left"
    )


def _build_sniffer_links(scores: DataFrame, sniffers: DataFrame) -> DataFrame:
    """Return each sniffer pair's mean ``level`` over ``n`` shared sightings, in both directions.

    A sighting links only its strongest sniffer to the others, which keeps the cost linear.
    """
    sighting_keys = ["datetime", "adv_addr"]
    sniffer_sites = sniffers.groupBy("sniffer_addr").agg(
        F.min("site_id").alias("first_site"), F.max("site_id").alias("last_site")
    )
    scores_with_sites = scores.dropna(subset=sighting_keys).join(
        sniffer_sites, "sniffer_addr", "left"
    )
    sighting_window = (
        Window.partitionBy(*sighting_keys)
        .orderBy(F.desc("score"), "sniffer_addr")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    sighting_columns = {
        "loudest": F.first("sniffer_addr").over(sighting_window),
        "top_score": F.max("score").over(sighting_window),
        "least_site": F.min("first_site").over(sighting_window),
        "greatest_site": F.max("last_site").over(sighting_window),
    }
    level = (F.col("score") + F.col("top_score")) / 2
    directed_links = (
        repartition_by_keys(scores_with_sites, *sighting_keys, like=scores)
        .withColumns(sighting_columns)
        # Exclude cloned addresses: a sighting at several sites at once does not imply proximity.
        .filter(F.col("least_site").eqNullSafe(F.col("greatest_site")))
        .filter(F.col("sniffer_addr") != F.col("loudest"))
        .select(F.array("sniffer_addr", "loudest").alias("ends"), level.alias("level"))
    )
    return (
        directed_links.withColumn("ends", F.explode(F.array("ends", F.reverse("ends"))))
        .groupBy(
            F.get("ends", 0).alias("sniffer_addr"), F.get("ends", 1).alias("anchor")
        )
        .agg(F.avg("level").alias("level"), F.count("*").alias("n"))
    )


def _log_distance(x: Column, y: Column, position: Column) -> Column:
    return F.log(
        F.greatest(F.hypot(x - position["x_m"], y - position["y_m"]), F.lit(1.0))
    )


def _with_estimated_distance(links: DataFrame, anchors: DataFrame) -> DataFrame:
    """Add ``log_distance``, predicted by linear regression on the links between anchors, if any."""
    anchor_positions = anchors.select("anchor", *_FLOOR, F.struct("x_m", "y_m"))
    anchor_links = links.join(
        anchor_positions.toDF("sniffer_addr", *_FLOOR, "own"), ["sniffer_addr", *_FLOOR]
    )
    true_log_distance = _log_distance(F.col("x_m"), F.col("y_m"), F.col("own"))
    slope, intercept = (
        anchor_links.filter(F.col("n") >= HALF_TRUST_SIGHTINGS)
        .agg(
            F.regr_slope(true_log_distance, "level"),
            F.regr_intercept(true_log_distance, "level"),
        )
        .first()
    )
    return links.withColumn(
        "log_distance", F.lit(intercept) + F.lit(slope) * F.col("level")
    )


def _select_most_likely_floor(links: DataFrame) -> DataFrame:
    """Select the floor with the most shared sightings for each unlocated sniffer.

    The result includes the ``neighbours`` on that floor and their weighted centroid.
    """
    confidence = F.col("n") / (F.col("n") + HALF_TRUST_SIGHTINGS)
    weight = confidence * F.pow(10.0, F.col("level") / 10)
    matches_listed_floor = (F.col("listed_site") == F.col("site_id")) & (
        F.col("listed_floor") == F.col("floor_no")
    )
    neighbour = F.struct("x_m", "y_m", "log_distance", confidence.alias("trust"))
    sniffer_window = Window.partitionBy("sniffer_addr")
    return (
        links.filter(F.coalesce(matches_listed_floor, F.lit(True)))
        .groupBy("sniffer_addr", *_FLOOR)
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("n_neighbours"),
            F.collect_list(neighbour).alias("neighbours"),
            *(
                (F.sum(weight * F.col(axis)) / F.sum(weight)).alias(axis)
                for axis in ("x_m", "y_m")
            ),
        )
        .withColumn("floor_share", F.col("n") / F.sum("n").over(sniffer_window))
        .withColumn(
            "place", F.row_number().over(sniffer_window.orderBy(F.desc("n"), *_FLOOR))
        )
        .filter(F.col("place") == 1)
    )


def _generate_grid_points(centres: DataFrame, radius: Column) -> DataFrame:
    """Generate the grid points within ``radius`` steps of each centre.

    ``steps`` is a point's squared distance from its centre, in grid steps.
    """
    stride = F.greatest(F.ceil(radius / SEARCH_STEPS), F.lit(1)).cast("double")
    n_strides = F.least(F.ceil(radius / stride), F.lit(SEARCH_STEPS))
    dx = F.col("across") * stride
    dy = F.col("up") * stride
    point = F.struct(
        (F.rint(F.col("x_m") / LATTICE_M) + dx).alias("across"),
        (F.rint(F.col("y_m") / LATTICE_M) + dy).alias("up"),
    )
    for axis in ("across", "up"):
        centres = centres.withColumn(axis, F.explode(F.sequence(-n_strides, n_strides)))
    grid = centres.withColumns({"point": point, "steps": dx * dx + dy * dy})
    return grid.filter(F.col("steps") <= radius * radius)


def _with_best_fit_point(unlocated: DataFrame, anchors: DataFrame) -> DataFrame:
    """Add the lowest-cost grid ``point``; null for a sniffer without estimated distances.

    Each small input row explodes into thousands of points, so the partition count is derived from
    the number of points.
    """
    n_points = unlocated.count() * (2 * SEARCH_STEPS + 1) ** 2
    n_points += anchors.count() * (2 * CLEARANCE_STEPS + 1) ** 2
    n_partitions = n_points // POINTS_PER_TASK + 1
    # Use a string join key: joining on doubles would add a shuffle with its own partitioning.
    point_key = F.col("point").cast("string").alias("spot")
    join_keys = [*_FLOOR, "spot"]
    crowding_penalties = (
        _generate_grid_points(
            anchors.join(unlocated, _FLOOR, "semi"), F.lit(CLEARANCE_STEPS)
        )
        .select(*_FLOOR, point_key, F.lit(CROWDING_COST).alias("crowding"))
        .repartition(n_partitions, *join_keys)
        .distinct()
    )
    x = F.col("point.across") * LATTICE_M
    y = F.col("point.up") * LATTICE_M

    def get_search_radius(neighbour: Column) -> Column:
        centroid_distance = F.exp(_log_distance(F.col("x_m"), F.col("y_m"), neighbour))
        return (
            centroid_distance + DISTANCE_SLACK * F.exp(neighbour["log_distance"])
        ) / LATTICE_M

    def add_squared_error(acc: Column, neighbour: Column) -> Column:
        error = _log_distance(x, y, neighbour) - neighbour["log_distance"]
        return acc + neighbour["trust"] * error**2

    search_areas = unlocated.withColumn(
        "reach", F.array_min(F.transform("neighbours", get_search_radius))
    )
    search_areas = search_areas.filter(F.col("reach").isNotNull()).repartition(
        n_partitions, "sniffer_addr"
    )
    cost = F.aggregate("neighbours", STEP_COST * F.col("steps"), add_squared_error)
    total_cost = F.round(F.col("cost") + F.zeroifnull("crowding"), 9)
    best_points = (
        _generate_grid_points(search_areas, F.col("reach"))
        # Compute the cost early so that the neighbours array is dropped before any sort.
        .select("sniffer_addr", *_FLOOR, point_key, "point", cost.alias("cost"))
        .repartition(n_partitions, *join_keys)
        .join(crowding_penalties.hint("merge"), join_keys, "left")
        .repartition(n_partitions, "sniffer_addr")
        .groupBy("sniffer_addr")
        .agg(argmax("point", -total_cost).alias("point"))
    )
    return unlocated.join(best_points, "sniffer_addr", "left")


def _replacements(
    unlisted: DataFrame, inactive: DataFrame, reach_m: float
) -> DataFrame:
    """Find mutual nearest neighbours, comparing only neighbouring cells of size ``reach_m``."""

    def assign_grid_cells(
        df: DataFrame, struct_name: str, offsets: list[int]
    ) -> DataFrame:
        position = F.struct("sniffer_addr", "floor_no", "x_m", "y_m").alias(struct_name)
        df = df.select("site_id", position)
        for axis in ("x_m", "y_m"):
            cell = F.floor(F.col(struct_name)[axis] / reach_m)
            df = df.withColumn(
                axis, F.explode(F.array(*(cell + offset for offset in offsets)))
            )
        return df

    distance = F.hypot(
        F.col("new.x_m") - F.col("old.x_m"), F.col("new.y_m") - F.col("old.y_m")
    )
    candidate_pairs = (
        assign_grid_cells(unlisted, "new", [-1, 0, 1])
        .join(assign_grid_cells(inactive, "old", [0]), ["site_id", "x_m", "y_m"])
        .filter(F.coalesce(F.col("new.floor_no") == F.col("old.floor_no"), F.lit(True)))
        .select("new.sniffer_addr", "old.sniffer_addr", distance)
        .toDF("sniffer_addr", "replaces", "replaces_distance_m")
        .filter(F.col("replaces_distance_m") <= reach_m)
    )

    def is_nearest_for(partition_col: str, tiebreak_col: str) -> Column:
        distance_window = Window.partitionBy(partition_col).orderBy(
            "replaces_distance_m", tiebreak_col
        )
        return F.row_number().over(distance_window) == 1

    is_mutual = is_nearest_for("sniffer_addr", "replaces") & is_nearest_for(
        "replaces", "sniffer_addr"
    )
    return (
        candidate_pairs.withColumn("mutual", is_mutual).filter("mutual").drop("mutual")
    )
