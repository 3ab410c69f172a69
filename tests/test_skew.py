"""Code paths triggered only by hot keys, large groups and long chains must give the same results."""

import math
import random
import statistics
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from earshot import schemas
from earshot.analytics import contacts, encounters, exposure, flows, sketches
from earshot.catalog import all_queries
from earshot.models import best_track, fingerprints, gains
from earshot.operators import admission, graphs, partitioning, positions, timeline
from earshot.operators.medians import lower_median
from earshot.sources.tables import load
from tests.builders import (
    at,
    beacon,
    fix,
    make_df,
    listed,
    add_row_ids,
    make_reading,
    sniffer,
    write_tables,
)
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.verdict import assert_query_result


def load_deduplicated_fixes(spark, data_dir):
    return positions.deduplicate_fixes(load(spark, data_dir, "fix_history"))


@pytest.fixture(scope="module")
def series(spark):
    rng, rows = random.Random(3), []
    for key in range(3):
        seconds = -7_200
        for _ in range(400):
            seconds += rng.choice(
                [10, 10, 170, 179.999, 180, 3_600, 9_000][: 4 + key + key // 2]
            )
            rows.append((key, at(seconds), rng.choice([None, rng.randrange(10_000)])))
    return make_df(spark, rows, "key int, time timestamp, value int")


def make_unsalted_window():
    return Window.partitionBy("key").orderBy("time")


def test_time_sliced_lag_matches_unsalted_window(series):
    sliced_df = timeline.with_preceding(
        series, ["key"], "time", F.col("value"), one=1, three=3
    )
    assert_rows_equal(
        sliced_df,
        series.select(
            "*", *(F.lag("value", n).over(make_unsalted_window()) for n in (1, 3))
        ),
    )


@pytest.mark.parametrize("ahead", [False, True])
def test_time_sliced_running_max_matches_unsalted_window(series, ahead):
    frame_bounds = (
        (1, Window.unboundedFollowing) if ahead else (Window.unboundedPreceding, 0)
    )
    sliced_df = timeline.with_running_max(
        series, ["key"], "time", F.col("value"), "top", ahead
    )
    assert_rows_equal(
        sliced_df,
        series.select(
            "*", F.max("value").over(make_unsalted_window().rowsBetween(*frame_bounds))
        ),
    )


def test_adjacent_rows_are_found_across_slices_but_not_across_gaps(series):
    rows = collect_sorted_rows(series)

    def get_expected_adjacent(index: int, offset: int) -> tuple | None:
        span = rows[max(0, index + min(offset, 0)) : index + max(offset, 0) + 1]
        is_contiguous = [
            a[0] == b[0] and (b[1] - a[1]).total_seconds() < 180
            for a, b in zip(span, span[1:])
        ]
        return rows[index + offset][1:] if sum(is_contiguous) == abs(offset) else None

    result_df = timeline.with_adjacent(
        series, ["key"], "time", ["value"], 180, back=-2, ahead=1
    )
    expected = [
        (*row, get_expected_adjacent(index, -2), get_expected_adjacent(index, 1))
        for index, row in enumerate(rows)
    ]
    assert_rows_equal(result_df.drop("slice"), expected)


def test_pre_aggregating_duplicates_preserves_accepted_fixes(spark, awkward_dir):
    history_df = load(spark, awkward_dir, "fix_history")
    expected_df = positions.get_accepted_fixes(history_df)
    assert_rows_equal(
        positions.get_accepted_fixes(history_df, flood_rows=1).select(
            expected_df.columns
        ),
        expected_df,
    )


def test_bucketed_median_is_exact(spark):
    rng = random.Random(4)
    population = [-1, 0, 255, 256] * 200 + [
        rng.randint(-(10**5), 10**5) for _ in range(800)
    ]
    groups = {size: rng.choices(population, k=size) for size in [*range(1, 40), 5_000]}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = lower_median(
        make_df(spark, [*rows, (0, None)], "key int, v bigint"), ["key"], "v"
    )
    assert_rows_equal(
        medians_df,
        [(size, statistics.median_low(groups[size]), size) for size in groups],
    )


def test_connected_components_are_merged_across_partitions(spark):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    star = [(1_500, leaf) for leaf in range(1_000, 1_200)]
    edges = [*zip(chain, chain[1:]), *star, (2_000, 2_001)]
    rng.shuffle(edges)
    roots_df = graphs.connected_components(
        make_df(spark, edges, "a bigint, b bigint").repartition(6)
    )
    nodes = {node for edge in edges for node in edge}
    assert_rows_equal(
        roots_df, [(node, node - node % 1_000) for node in nodes if node % 1_000]
    )


def write_crowd_tables(output_dir, stay_lengths: list[int]) -> str:
    """Write fixes for 60 beacons in crowds. Many pairs reach six co-locations only through these crowds."""
    rng = random.Random(6)
    rows = [
        fix(beacon_id, crowd_index % 3, 600 * crowd_index + 10 * slot)
        for crowd_index, size in enumerate(
            [60, 55, 50, 40, 40, 30, 30, 20, 8, 8, 5, 5, 3, 3]
        )
        for beacon_id in rng.sample(range(60), size)
        for slot in rng.sample(range(max(stay_lengths)), rng.choice(stay_lengths))
    ]
    return write_tables(output_dir, fix_history=add_row_ids(rows))


@pytest.mark.parametrize(
    ("stay_lengths", "is_pruned"), [([1, 1, 2, 4], True), ([2, 7, 9], False)]
)
def test_salting_crowds_preserves_all_contacts(
    spark, tmp_path, stay_lengths, is_pruned
):
    data_dir = write_crowd_tables(tmp_path, stay_lengths)
    with mock.patch.object(
        contacts, "_looked_up", wraps=contacts._looked_up
    ) as lookup_spy:
        result = contacts.find_contacts(
            load_deduplicated_fixes(spark, data_dir), stripe_rows=10
        ).toArrow()
    assert lookup_spy.called == is_pruned and result.num_rows > 100
    assert_query_result("beacon_contacts", result, data_dir)


def test_contact_groups_use_few_edges_for_long_lived_crowd(spark, tmp_path):
    rng = random.Random(9)
    shifts = [(range(200), range(15)), (range(200, 230), range(15, 30))]
    crowd_fixes = [
        fix(beacon_id, 1, 10 * slot)
        for beacon_ids, slots in shifts
        for beacon_id in beacon_ids
        for slot in slots
    ]
    # Transient beacons share five or six non-consecutive fixes with the first shift.
    transient_fixes = [
        fix(beacon_id, 1, 20 * slot)
        for beacon_id in range(300, 310)
        for slot in range(5 + beacon_id % 2)
    ]
    rows = [row for row in crowd_fixes if rng.random() < 0.95] + transient_fixes
    data_dir = write_tables(tmp_path, fix_history=add_row_ids(rows))
    components_spy = mock.Mock(wraps=graphs.connected_components)
    with mock.patch.object(graphs, "connected_components", components_spy):
        groups_df = contacts.contact_groups(
            load_deduplicated_fixes(spark, data_dir), stripe_rows=50
        )
    assert_query_result("contact_groups", groups_df, data_dir)
    assert components_spy.call_args.args[0].count() < 0.2 * math.comb(200, 2)


def test_salting_preserves_complete_encounters(spark, tmp_path):
    data_dir = write_crowd_tables(tmp_path, [1, 2, 9])
    result_df = encounters.encounters(
        load_deduplicated_fixes(spark, data_dir), stripe_rows=10
    )
    assert_query_result("stream_encounters", result_df, data_dir)


@pytest.mark.parametrize("name", ["holder_daily_presence", "position_at_loan_end"])
def test_attribution_is_exact_for_beacon_with_many_loans(spark, tmp_path, name):
    rng = random.Random(8)
    start_times = [rng.randrange(-9_000, 9_000, 50) for _ in range(1_000)]
    loans = [
        (
            beacon(1),
            rng.randrange(40),
            None,
            at(start),
            at(start + rng.choice([20, 90, 9_000])),
        )
        for start in start_times
    ]
    fixes = [
        fix(1, rng.randrange(5), seconds) for seconds in range(-10_000, 20_000, 10)
    ]
    data_dir = write_tables(
        tmp_path, fix_history=add_row_ids(fixes), beacon_loans=add_row_ids(loans)
    )
    assert_query_result(name, all_queries()[name](spark, data_dir), data_dir)


def test_exposure_propagates_across_blocks(spark, awkward_dir):
    sniffers_df = load(spark, awkward_dir, "sniffers")
    result_df = exposure.trace_exposures(
        load_deduplicated_fixes(spark, awkward_dir), sniffers_df, block_rows=20
    )
    assert_query_result("exposure_chains", result_df, awkward_dir)


def test_intra_site_exposure_takes_one_pass_over_colocated_fixes(spark, tmp_path):
    chain_fixes = [
        fix(100 * site + hop + beacon_offset, 2 * site + (hop > 0), 10 * hop)
        for site in range(8)
        for hop in range(20)
        for beacon_offset in (0, 1)
    ]
    isolated_fixes = [fix(2_000 + n, n % 16, 1_000 + 10 * n) for n in range(500)]
    sniffer_rows = [
        listed(n, site=n // 2, kind=["restricted", "office"][n % 2]) for n in range(16)
    ]
    data_dir = write_tables(
        tmp_path,
        fix_history=add_row_ids(chain_fixes + isolated_fixes),
        sniffers=sniffer_rows,
    )
    with mock.patch.object(graphs, "fan_out", wraps=graphs.fan_out) as fan_out_spy:
        sniffers_df = load(spark, data_dir, "sniffers")
        result_df = exposure.trace_exposures(
            load_deduplicated_fixes(spark, data_dir), sniffers_df, block_rows=50
        )
    assert_query_result("exposure_chains", result_df, data_dir)
    assert [call.args[0].count() for call in fan_out_spy.call_args_list] == [
        len(chain_fixes)
    ]


def test_later_exposure_passes_shuffle_only_affected_sites(spark, tmp_path):
    # Every other hop is at an unregistered sniffer, and all sites but the first start exposed.
    chain_fixes = [
        fix(
            100 * site + hop + beacon_offset,
            3 * site + (hop > 0) + hop % 2,
            100 + 10 * hop,
        )
        for site in range(24)
        for hop in range(site == 0, 7)
        for beacon_offset in (0, 1)
    ]
    cross_site_fixes = [fix(5_000, 4, 120), fix(5_000, 1, 140)]
    kinds = ["restricted", "office"]
    sniffer_rows = [
        listed(n, site=n // 3, kind=kinds[n % 3]) for n in range(72) if n % 3 < 2
    ]
    data_dir = write_tables(
        tmp_path,
        fix_history=add_row_ids(chain_fixes + cross_site_fixes),
        sniffers=sniffer_rows,
    )
    with mock.patch.object(graphs, "fan_out", wraps=graphs.fan_out) as fan_out_spy:
        sniffers_df = load(spark, data_dir, "sniffers")
        result_df = exposure.trace_exposures(
            load_deduplicated_fixes(spark, data_dir), sniffers_df, block_rows=60
        )
    assert_query_result("exposure_chains", result_df, data_dir)
    first_count, *later_counts = (
        call.args[0].count() for call in fan_out_spy.call_args_list
    )
    assert (
        first_count == len(chain_fixes + cross_site_fixes)
        and 0 < sum(later_counts) <= 28
    )


def test_hot_sniffer_is_salted_in_fingerprint_join(spark):
    def make_scan(scan_id: int) -> tuple:
        samples = [(sniffer(99), -60), (sniffer(scan_id % 20), -50)]
        return (
            scan_id,
            1,
            at(0),
            False,
            0,
            scan_id % 20,
            10.0 * (scan_id % 20),
            0.0,
            samples,
        )

    scans_df = make_df(spark, list(map(make_scan, range(1_000))), schemas.SCAN_SCHEMA)
    with mock.patch.object(
        fingerprints, "striped_join", wraps=partitioning.striped_join
    ) as join_spy:
        zones_df = fingerprints.predict_zones(scans_df, scans_df)
    assert_rows_equal(
        zones_df, [(scan_id, 1, scan_id % 20) for scan_id in range(1_000)]
    )
    assert_rows_equal(join_spy.call_args.args[2], [(1, sniffer(99), 4)])


def test_travel_times_propagate_across_blocks(spark, sample_dir):
    sniffers_df = load(spark, sample_dir, "sniffers")
    edges_df = flows.build_walkway_graph(
        load_deduplicated_fixes(spark, sample_dir), sniffers_df
    )
    assert_query_result(
        "exit_travel_times",
        flows.compute_times_to_exit(edges_df, sniffers_df, 10),
        sample_dir,
    )


def test_gains_are_unchanged_when_site_exceeds_one_task(spark, awkward_dir):
    readings_df = admission.filter_own_readings(load(spark, awkward_dir, "readings"))
    result_df = gains.calibrate_gains(
        readings_df, load(spark, awkward_dir, "sniffers"), block_rows=20
    )
    assert_query_result("sniffer_gain_calibration", result_df, awkward_dir)


@pytest.mark.parametrize(
    "name",
    ["contact_groups", "exposure_chains", "exit_travel_times", "sniffer_flow_rank"],
)
def test_long_chains_are_fully_traversed(spark, tmp_path, name):
    chain_fixes = [
        fix(500 - hop - beacon_offset, 1_000 + hop, 60 * hop + 10 * slot)
        for hop in range(300)
        for beacon_offset in (0, 1)
        for slot in range(6)
    ]
    path_fixes = [
        fix(beacon_id, 300 - step, 20 * step)
        for beacon_id in range(3)
        for step in range(301)
    ]
    sniffer_rows = [listed(0, kind="entrance"), listed(1_000, kind="restricted")]
    sniffer_rows += map(listed, range(1, 301))
    data_dir = write_tables(
        tmp_path,
        fix_history=add_row_ids(chain_fixes + path_fixes),
        sniffers=sniffer_rows,
    )
    assert_query_result(name, all_queries()[name](spark, data_dir), data_dir)


def test_track_is_optimal_for_visit_spanning_many_slices(spark, tmp_path):
    rng = random.Random(7)
    noisy_readings = [
        make_reading(beacon_id, sniffer_id, -60 - rng.randrange(spread), seconds)
        for beacon_id, spread in enumerate([2, 4, 8, 15, 30] * 4)
        for seconds in range(-4_000, 12_000, 170)
        for sniffer_id in rng.sample(range(4), rng.randint(2, 4))
    ]
    # Two sniffers tie for hours, and only the last window breaks the tie.
    tied_readings = [
        make_reading(99, sniffer_id, -60, seconds)
        for sniffer_id in (1, 2)
        for seconds in range(0, 15_000, 100)
    ]
    tied_readings.append(make_reading(99, 2, -60, 15_000))
    data_dir = write_tables(
        tmp_path, readings=add_row_ids(noisy_readings + tied_readings)
    )
    assert_query_result(
        "most_likely_track",
        all_queries()["most_likely_track"](spark, data_dir),
        data_dir,
    )


def test_long_track_with_many_near_tied_sniffers_takes_two_passes(spark):
    n_windows = 3 * 360
    n_sniffers = 1_000
    row_id = F.col("id")
    readings_df = spark.range(n_windows * n_sniffers).select(
        F.lit(beacon(0)).alias("adv_addr"),
        (row_id % n_sniffers).cast("string").alias("sniffer_addr"),
        F.timestamp_seconds(10 * F.floor(row_id / n_sniffers)).alias("event_time"),
        (-60 - F.pmod(F.xxhash64(row_id), 5)).alias("rssi"),
    )
    with mock.patch.object(
        best_track, "fan_out", wraps=best_track.fan_out
    ) as fan_out_spy:
        track = (
            best_track.compute_best_tracks(readings_df).orderBy("datetime").collect()
        )
    assert sum("slice" in call.args[1:] for call in fan_out_spy.call_args_list) == 2
    rssi_matrix = (
        readings_df.select("rssi")
        .toArrow()["rssi"]
        .to_numpy()
        .reshape(n_windows, n_sniffers)
    )
    best_scores = np.zeros(n_sniffers)
    for window_rssi in rssi_matrix:
        best_scores = window_rssi + np.maximum(best_scores, best_scores.max() - 6)
    sniffer_ids = np.array([int(row.sniffer_addr) for row in track])
    actual_score = rssi_matrix[
        np.arange(n_windows), sniffer_ids
    ].sum() - 6 * np.count_nonzero(np.diff(sniffer_ids))
    assert {row.track_score for row in track} == {actual_score} == {best_scores.max()}


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    address = (
        F.when(row_id % 1_000 == 0, "at the limit")
        .when(row_id % 2_500 == 1, "too rare")
        .when(row_id % 3 == 0, "flood")
        .otherwise(row_id.cast("string"))
    )
    readings_df = spark.range(0, 300_000, 1, 6).select(address.alias("adv_addr"))
    result_df = sketches.find_frequent_advertisers(readings_df)
    (threshold_addr, threshold_count, total), (hot_addr, hot_count, _) = (
        collect_sorted_rows(result_df)
    )
    assert (threshold_addr, hot_addr, total) == ("at the limit", "flood", 300_000)
    assert 300 <= threshold_count <= 375 and 99_860 <= hot_count <= 99_935


def test_smoothing_long_series_matches_full_history_result(spark, tmp_path):
    rng = random.Random(10)
    readings = [
        make_reading(1, 1, rng.randint(-100, -30), 10 * window) for window in range(800)
    ]
    data_dir = write_tables(tmp_path, readings=add_row_ids(readings))
    name = "stream_smoothed_rssi"
    assert_query_result(name, all_queries()[name](spark, data_dir), data_dir)


def test_quantile_error_bound_holds_when_input_far_exceeds_sketch_size(spark):
    delay_ms = F.col("id") * 7_919 % 400_000
    readings_df = spark.range(0, 400_000, 1, 5).select(
        F.least(F.col("id") % 30, F.lit(20)).cast("string").alias("sniffer_addr"),
        F.lit(-70).alias("rssi"),
        F.timestamp_millis(F.lit(0)).alias("event_time"),
        F.timestamp_millis(delay_ms).alias("publish_time"),
    )
    quantiles_df = sketches.estimate_signal_quantiles(readings_df)
    overall_df = quantiles_df.filter("sniffer_addr IS NULL AND measure = 'delay_ms'")
    estimates = dict(collect_sorted_rows(overall_df.select("percentile", "estimate")))
    assert estimates == pytest.approx(
        {p: 4_000 * p for p in (5, 50, 95, 99)}, abs=2_000
    )
