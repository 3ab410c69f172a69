"""Tests that the models detect synthetic patterns and that holdout labels do not leak."""

import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from earshot import schemas
from earshot.models import (
    behaviour,
    coordinates,
    fingerprints,
    forecast,
    placement,
    unusual,
)
from earshot.sources.tables import load
from tests.builders import at, beacon, fix, make_df, listed, add_row_ids, make_reading
from tests.compare import assert_rows_equal, collect_sorted_rows

DAY, HOUR = 86_400, 3_600


@pytest.mark.parametrize(
    "predict", [fingerprints.predict_zones, fingerprints.predict_positions]
)
def test_fingerprint_predictions_do_not_use_holdout_labels(spark, awkward_dir, predict):
    scans_df = load(spark, awkward_dir, "survey_scans")
    train_df = scans_df.filter("NOT holdout")
    holdout_df = scans_df.filter("holdout")
    unlabelled_df = holdout_df.select("scan_id", "site_id", "samples")
    assert_rows_equal(predict(train_df, unlabelled_df), predict(train_df, holdout_df))


def test_forecast_uses_same_day_type_without_target_leakage(spark):
    def make_day_fixes(day: int, hour: int, n_beacons: int) -> list[tuple]:
        return [
            fix(beacon_no, 1, day * DAY + hour * HOUR) for beacon_no in range(n_beacons)
        ]

    weekday_fixes = [row for day in range(-7, -2) for row in make_day_fixes(day, 9, 10)]
    rows = (
        weekday_fixes
        + make_day_fixes(-2, 15, 10)
        + make_day_fixes(-1, 15, 10)
        + make_day_fixes(0, 3, 50)
        + make_day_fixes(1, 0, 1)
    )
    history_df = make_df(spark, add_row_ids(rows), schemas.SEQUENCED_FIX_SCHEMA)
    hourly_rows = collect_sorted_rows(
        forecast.backtest(
            history_df, make_df(spark, [listed(1)], schemas.SNIFFER_SCHEMA)
        )
    )
    assert [row[2] for row in hourly_rows] == [50 * (hour == 3) for hour in range(24)]
    assert [row[3] for row in hourly_rows] == pytest.approx(
        [10 * (h == 9) for h in range(24)], abs=0.1
    )


@pytest.mark.parametrize("n_beacons", [1, 3])
def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark, n_beacons):
    fixes_df = make_df(
        spark,
        [fix(beacon_no, 1, 0) for beacon_no in range(n_beacons)],
        schemas.FIX_SCHEMA,
    )
    clusters = [
        row[-1]
        for row in collect_sorted_rows(
            behaviour.with_cluster(behaviour.build_beacon_profiles(fixes_df))
        )
    ]
    assert len(clusters) == n_beacons and len(set(clusters)) == 1


def make_route_fixes(
    beacon_no: int, day: int, hour: int, route: list[int]
) -> list[tuple]:
    return [
        fix(beacon_no, sniffer_no, day * DAY + hour * HOUR + 10 * i)
        for i, sniffer_no in enumerate(route * 6)
    ]


def test_deviations_from_baseline_are_flagged_with_reason(spark):
    baseline_fixes = [
        row
        for beacon_no in range(6)
        for day in range(8)
        for row in make_route_fixes(beacon_no, day, 9, [1, 2])
    ]
    last_day_fixes = [
        *make_route_fixes(0, 8, 10, [1, 2]),
        *make_route_fixes(1, 8, 2, [1, 2]),
        *make_route_fixes(2, 8, 9, [5]),
        *make_route_fixes(3, 8, 9, [4]),
        *make_route_fixes(4, 8, 9, [1, 3]),
        *make_route_fixes(5, 8, 9, [1, 2] * 3 + [5]),
        # A new holder has no baseline to deviate from, so is not flagged.
        *make_route_fixes(6, 8, 2, [4]),
    ]
    sniffers = [
        *map(listed, (1, 2, 3)),
        listed(4, kind="restricted"),
        listed(5, site=2),
    ]
    loans = [
        (holder_id, beacon(holder_id), holder_id, "staff", at(0), None)
        for holder_id in range(7)
    ]
    holder_days_df = unusual.flag_unusual_holder_days(
        make_df(spark, baseline_fixes + last_day_fixes, schemas.FIX_SCHEMA),
        make_df(spark, sniffers, schemas.SNIFFER_SCHEMA),
        make_df(spark, loans, schemas.LOAN_SCHEMA),
    )
    reasons = [
        "odd_hours",
        "new_site",
        "new_restricted_access",
        "new_routes",
        "site_jump",
    ]
    assert_rows_equal(
        holder_days_df.filter("is_unusual").select(
            "holder_id", "activity_date", "reasons"
        ),
        [
            (holder_id, at(8 * DAY).date(), [reason])
            for holder_id, reason in enumerate(reasons, 1)
        ],
    )


def test_repeated_misuse_and_lost_beacon_stay_flagged_as_history_grows(spark):
    baseline_fixes = [
        row
        for beacon_no in (1, 2)
        for day in range(20)
        for row in make_route_fixes(beacon_no, day, 9, [1, 2])
    ]
    misuse_fixes = [
        row
        for day in range(20, 40)
        for row in make_route_fixes(1, day, 2, [4])
        + make_route_fixes(1, day, 9, [1, 2])
    ]
    stationary_fixes = [
        fix(2, 1, seconds) for seconds in range(20 * DAY, 23 * DAY, 600)
    ]
    sniffers_df = make_df(
        spark,
        [listed(1), listed(2), listed(4, kind="restricted")],
        schemas.SNIFFER_SCHEMA,
    )
    loans_df = make_df(
        spark,
        [(n, beacon(n), n, "staff", at(0), None) for n in (1, 2)],
        schemas.LOAN_SCHEMA,
    )

    def get_flags_as_of(day: int):
        fixes_to_date = [
            row
            for row in baseline_fixes + misuse_fixes + stationary_fixes
            if row[2] < at(day * DAY)
        ]
        holder_days_df = unusual.flag_unusual_holder_days(
            make_df(spark, fixes_to_date, schemas.FIX_SCHEMA), sniffers_df, loans_df
        )
        return holder_days_df.filter(F.col("activity_date") < at(23 * DAY).date())

    reasons = {1: ["new_restricted_access"], 2: ["lying_still"]}
    assert_rows_equal(
        get_flags_as_of(23)
        .filter("is_unusual")
        .select("holder_id", "activity_date", "reasons"),
        [
            (holder_id, at(day * DAY).date(), reasons[holder_id])
            for holder_id in reasons
            for day in (20, 21, 22)
        ],
    )
    assert_rows_equal(get_flags_as_of(40), get_flags_as_of(23))


def run_sniffer_self_survey(
    spark,
    registered_positions: list[tuple],
    unregistered_positions: list[tuple],
    reach_m: float,
) -> list:
    """Estimate unregistered sniffer positions from simulated readings at random beacon positions."""
    rng = random.Random(22)
    sniffer_positions = [*unregistered_positions, *registered_positions]
    extent_m = max(max(position) for position in sniffer_positions)
    beacon_positions = [
        (rng.uniform(0, extent_m), rng.uniform(0, extent_m)) for _ in range(1_500)
    ]
    readings = [
        make_reading(
            1,
            sniffer_no,
            round(rng.gauss(-55 - 20 * math.log10(max(distance, 1)), 2)),
            10 * i,
        )
        for i, beacon_position in enumerate(beacon_positions)
        for sniffer_no, sniffer_position in enumerate(sniffer_positions)
        if (distance := math.dist(beacon_position, sniffer_position)) < reach_m
    ]
    sniffers = [
        listed(sniffer_no, x=x, y=y)
        for sniffer_no, (x, y) in enumerate(
            registered_positions, len(unregistered_positions)
        )
    ]
    estimates_df = placement.estimate_sniffer_positions(
        make_df(spark, add_row_ids(readings), schemas.READING_SCHEMA),
        make_df(spark, sniffers, schemas.SNIFFER_SCHEMA),
    )
    return estimates_df.orderBy("sniffer_addr").collect()


@pytest.mark.parametrize("spacing", [10, 40])
def test_locates_unregistered_sniffers_inside_regular_grid(spark, spacing):
    grid = [(spacing * i, spacing * j) for i in range(6) for j in range(6)]
    unregistered_positions = [
        (spacing * x, spacing * y)
        for x, y in [(1.5, 1.5), (3.2, 1.1), (2, 3.5), (4.3, 3.7)]
    ]
    for row, expected in zip(
        run_sniffer_self_survey(spark, grid, unregistered_positions, 1.8 * spacing),
        unregistered_positions,
        strict=True,
    ):
        assert (row.site_id, row.floor_no) == (1, 0) and row.n_neighbours >= 12
        assert math.dist((row.x_m, row.y_m), expected) < spacing / 2


def test_unregistered_sniffer_gets_site_and_floor_without_distance_fit(spark):
    (row,) = run_sniffer_self_survey(spark, [(0, 0)], [(8, 8)], reach_m=20)
    assert (row.site_id, row.floor_no, row.n_neighbours, row.x_m, row.y_m) == (
        1,
        0,
        1,
        None,
        None,
    )


def test_trilateration_runs_until_it_converges():
    # Closely spaced sniffers make the loss surface nearly flat around a distant beacon.
    sniffer_positions = np.array([[0], [4], [2 + 3j]])
    expected = 9.3 + 8.2j
    (estimate,), (residual,) = coordinates._fit_positions(
        sniffer_positions, np.abs(sniffer_positions - expected)
    )
    assert residual < 0.01 and abs(estimate - expected) < 0.1


def test_replacement_sniffers_are_located_and_matched_to_previous_entry(
    spark, sample_dir
):
    readings_df = load(spark, sample_dir, "readings")
    sniffers_df = load(spark, sample_dir, "sniffers")
    active_sniffers_df = (
        readings_df.groupBy("sniffer_addr").count().filter("count >= 100")
    )
    candidates_df = sniffers_df.dropna().join(
        active_sniffers_df, "sniffer_addr", "semi"
    )
    replaced_by_addr = {
        row[0]: row
        for row in {row[1]: row for row in collect_sorted_rows(candidates_df)}.values()
    }
    address = F.col("sniffer_addr")
    is_replaced = address.isin(*replaced_by_addr)
    old_address = F.when(is_replaced, F.concat(F.lit("old "), address)).otherwise(
        address
    )
    estimates_df = placement.estimate_sniffer_positions(
        readings_df, sniffers_df.withColumn("sniffer_addr", old_address)
    )
    matches = [
        (row, replaced_by_addr[row.sniffer_addr])
        for row in estimates_df.filter(is_replaced).collect()
    ]

    assert len(matches) == len(replaced_by_addr) >= 10
    assert all(row.site_id == expected[1] for row, expected in matches)
    # Neighbouring sniffers are about ten metres apart.
    assert (
        statistics.median(
            math.dist((row.x_m, row.y_m), expected[5:]) for row, expected in matches
        )
        < 6
    )
    assert sum(
        row.replaces == f"old {row.sniffer_addr}" for row, _ in matches
    ) >= 0.7 * len(matches)
