"""Brute-force reference checks for queries whose results cannot be expressed in SQL.

Each ``check_<query>(rows, run_query)`` recomputes the result with a naive algorithm, or evaluates
it against held-out ground truth. Accuracy is only asserted when the sample is large enough.
"""

import math
import statistics
from collections import Counter, defaultdict
from collections.abc import Callable
from datetime import datetime, timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest

from earshot.plans import _sql
from earshot.plans.loans import HOLDER_DAILY_PRESENCE_SQL
from tests.compare import assert_rows_equal

QueryRunner = Callable[[str], list[tuple]]

_SCORES = f"""
WITH {_sql.OWN_READINGS}
SELECT adv_addr, epoch_ms(w + 9999), sniffer_addr, avg(rssi) FROM own {{}} GROUP BY ALL"""

_MOVES = f"""
WITH {_sql.STEPS} SELECT adv_addr, epoch_ms(t), from_sniffer, sniffer_addr
FROM steps WHERE joined AND from_sniffer <> sniffer_addr"""

_FIXES = f"WITH {_sql.FIXES} SELECT epoch_ms(t), sniffer_addr, adv_addr FROM fixes ORDER BY ALL"


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def _group_beacons_by_time_and_place(run_query: QueryRunner) -> dict:
    return group_by_key(
        ((time, sniffer), beacon) for time, sniffer, beacon in run_query(_FIXES)
    )


def _get_sniffers_by_kind(run_query: QueryRunner, kind: str) -> set[str]:
    rows = run_query(
        f"SELECT sniffer_addr FROM sniffers WHERE lower(trim(zone_kind)) = '{kind}'"
    )
    return {address for (address,) in rows}


def _get_site_by_sniffer(run_query: QueryRunner) -> dict[str, int]:
    return dict(run_query("SELECT sniffer_addr, site_id FROM sniffers"))


def check_contact_groups(rows, run_query: QueryRunner) -> None:
    colocated_groups = _group_beacons_by_time_and_place(run_query).values()
    contact_counts = Counter(
        pair for beacons in colocated_groups for pair in combinations(beacons, 2)
    )
    components = {
        beacon: {beacon} for beacons in colocated_groups for beacon in beacons
    }
    for (left, right), count in contact_counts.items():
        if count >= 6:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    assert_rows_equal(
        rows, [(beacon, min(group), len(group)) for beacon, group in components.items()]
    )


def check_exposure_chains(rows, run_query: QueryRunner) -> None:
    restricted = _get_sniffers_by_kind(run_query, "restricted")
    exposed = {}
    for (time, sniffer), beacons in _group_beacons_by_time_and_place(run_query).items():
        sources = [beacon for beacon in beacons if (time.date(), beacon) in exposed]
        if sniffer in restricted or sources:
            for beacon in beacons:
                source = None if sniffer in restricted else min(sources)
                exposed.setdefault((time.date(), beacon), (time, source))
    assert_rows_equal(rows, [key + value for key, value in exposed.items()])


def check_sniffer_flow_rank(rows, run_query: QueryRunner) -> None:
    sniffers = sorted({sniffer for _, sniffer, _ in run_query(_FIXES)})
    assert [sniffer for sniffer, _ in rows] == sniffers
    index = {sniffer: i for i, sniffer in enumerate(sniffers)}
    n = len(sniffers)
    if not n:
        return
    flows = np.zeros((n, n))
    for _, _, origin, target in run_query(_MOVES):
        flows[index[origin], index[target]] += 1
    flows[flows.sum(1) == 0] = 1
    damped_transitions = 0.85 * flows / flows.sum(1, keepdims=True)
    expected = np.linalg.solve(np.eye(n) - damped_transitions.T, np.full(n, 0.15 / n))
    assert [rank for _, rank in rows] == pytest.approx(expected, rel=1e-3)
    assert sum(rank for _, rank in rows) == pytest.approx(1)


def check_exit_travel_times(rows, run_query: QueryRunner) -> None:
    site_by_sniffer = _get_site_by_sniffer(run_query)
    stays = run_query(
        f"WITH {_sql.STAYS} SELECT adv_addr, first_t, last_t, sniffer_addr FROM stays ORDER BY ALL"
    )
    travel_times = group_by_key(
        ((origin, target), arrival - start)
        for (beacon, start, end, origin), (next_beacon, arrival, _, target) in pairwise(
            stays
        )
        if beacon == next_beacon and arrival - end < 180_000
        if origin in site_by_sniffer
        and site_by_sniffer[origin] == site_by_sniffer.get(target)
    )
    edges = {
        edge: statistics.median_low(times)
        for edge, times in travel_times.items()
        if len(times) >= 3
    }
    shortest = dict.fromkeys(_get_sniffers_by_kind(run_query, "entrance"), (0, 0))
    previous = None
    while shortest != previous:
        previous = dict(shortest)
        for (origin, target), cost in edges.items():
            if target in shortest:
                candidate = (shortest[target][0] + cost, shortest[target][1] + 1)
                shortest[origin] = min(shortest.get(origin, candidate), candidate)
    assert_rows_equal(
        rows,
        [
            (sniffer, *shortest.get(sniffer, (None, None)))
            for sniffer in site_by_sniffer
        ],
    )


def check_sniffer_gain_calibration(rows, run_query: QueryRunner) -> None:
    site_by_sniffer = _get_site_by_sniffer(run_query)
    windows = group_by_key(
        ((beacon, time, site_by_sniffer[sniffer]), (sniffer, score))
        for beacon, time, sniffer, score in run_query(
            _SCORES.format("WHERE rssi BETWEEN -120 AND -1")
        )
        if sniffer in site_by_sniffer
    )
    windows = [readings for readings in windows.values() if len(readings) > 1]
    counts = Counter(sniffer for readings in windows for sniffer, _ in readings)
    assert [row[:2] for row in rows] == sorted(counts.items())
    index = {sniffer: i for i, sniffer in enumerate(sorted(counts))}
    matrix = 10 * np.eye(len(index))
    residual_sums = np.zeros(len(index))
    for readings in windows:
        indices = [index[sniffer] for sniffer, _ in readings]
        scores = np.array([s for _, s in readings])
        matrix[np.ix_(indices, indices)] += np.eye(len(readings)) - 1 / len(readings)
        residual_sums[indices] += scores - scores.mean()
    expected = 10 ** (np.linalg.solve(matrix, residual_sums) / 10)
    assert [row[2] for row in rows] == pytest.approx(expected, rel=1e-3)


def check_trilaterate_positions(rows, run_query: QueryRunner) -> None:
    circles = run_query(f"""
        WITH {_sql.OWN_READINGS}
        SELECT adv_addr, epoch_ms(w), site_id, x_m, y_m,
               10 ^ (avg(coalesce(rssi_at_1m, -55) - rssi) / 20)
        FROM own JOIN sniffers USING (sniffer_addr) LEFT JOIN beacon_makers USING (adv_constructor)
        WHERE rssi BETWEEN -120 AND -1 AND isfinite(x_m) AND isfinite(y_m)
        GROUP BY adv_addr, w, site_id, sniffer_addr, x_m, y_m""")
    windows = group_by_key((circle[:3], circle[3:]) for circle in circles)
    expected = [
        (*key, len(anchors)) for key, anchors in windows.items() if len(anchors) >= 3
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    n_suboptimal = 0
    for *key, _, fitted_x, fitted_y, fitted_rmse in rows:
        x, y, ranges = np.array(windows[tuple(key)]).T
        assert (
            x.min() - 10 <= fitted_x <= x.max() + 10
            and y.min() - 10 <= fitted_y <= y.max() + 10
        )
        grid_x = np.append(np.linspace(x.min() - 10, x.max() + 10, 100), fitted_x)[
            :, None, None
        ]
        grid_y = np.append(np.linspace(y.min() - 10, y.max() + 10, 100), fitted_y)[
            None, :, None
        ]
        grid_rmse = np.sqrt(((np.hypot(grid_x - x, grid_y - y) - ranges) ** 2).mean(2))
        assert fitted_rmse == pytest.approx(grid_rmse[-1, -1])
        n_suboptimal += fitted_rmse > grid_rmse.min() + 0.2
    assert n_suboptimal <= 0.005 * len(rows)


def check_most_likely_track(rows, run_query: QueryRunner) -> None:
    window_scores = group_by_key(
        (score[:2], score[2:]) for score in run_query(_SCORES.format(""))
    )
    assert [row[:2] for row in rows] == sorted(window_scores)
    visits = []
    for prev_row, row in pairwise([None, *rows]):
        if (
            not prev_row
            or prev_row[0] != row[0]
            or row[1] - prev_row[1] >= timedelta(seconds=180)
        ):
            visits.append([])
        visits[-1].append(row)
    for visit in visits:
        best, path_score = {}, -6 * sum(
            prev[3] != curr[3] for prev, curr in pairwise(visit)
        )
        for beacon, time, _, chosen_sniffer, _ in visit:
            path_score += dict(window_scores[beacon, time])[chosen_sniffer]
            best = {
                sniffer: score
                + max(
                    (v - 6 * (prev != sniffer) for prev, v in best.items()), default=0
                )
                for sniffer, score in window_scores[beacon, time]
            }
        assert path_score == pytest.approx(max(best.values()))
        assert all(
            row[2] == visit[0][1] and math.isclose(row[4], path_score) for row in visit
        )


def _assert_approx_counts(rows, expected) -> None:
    """Assert that the last column is within tolerance and all other columns match exactly."""
    assert_rows_equal([row[:-1] for row in rows], [row[:-1] for row in expected])
    exact = {row[:-1]: row[-1] for row in expected}
    errors = [
        abs(row[-1] - exact[row[:-1]]) / max(2, 0.05 * exact[row[:-1]]) for row in rows
    ]
    assert max(errors, default=0) <= 1


def check_approx_distinct_devices(rows, run_query: QueryRunner) -> None:
    expected = run_query(
        """
        SELECT CASE grouping(site_id, hour) WHEN 0 THEN 'site_hour' WHEN 1 THEN 'site' ELSE 'all'
               END, site_id, hour, count(*), count(DISTINCT adv_addr)
        FROM (SELECT *, date_trunc('hour', event_time::TIMESTAMP) AS hour FROM readings)
        JOIN sniffers USING (sniffer_addr) GROUP BY ROLLUP (site_id, hour) HAVING count(*) > 0"""
    )
    _assert_approx_counts(rows, expected)


def check_approx_rolling_beacons(rows, run_query: QueryRunner) -> None:
    site_by_sniffer = _get_site_by_sniffer(run_query)
    daily_beacons = group_by_key(
        ((site_by_sniffer[sniffer], time.date()), beacon)
        for time, sniffer, beacon in run_query(_FIXES)
        if sniffer in site_by_sniffer
    )
    expected = []
    for site_id, day in daily_beacons:
        weekly_beacons = [
            beacon
            for lag in range(7)
            for beacon in daily_beacons.get((site_id, day - timedelta(lag)), [])
        ]
        expected.append((site_id, day, len(weekly_beacons), len(set(weekly_beacons))))
    _assert_approx_counts(rows, expected)


def check_approx_signal_quantiles(rows, run_query: QueryRunner) -> None:
    readings = run_query(
        f"WITH {_sql.OWN_READINGS} SELECT sniffer_addr, rssi, p - t FROM own"
    )
    values = group_by_key(
        ((sniffer, measure), value)
        for sniffer_addr, *measurements in readings
        for measure, value in zip(("rssi", "delay_ms"), measurements)
        for sniffer in (sniffer_addr, None)
        if value is not None
    )
    expected = [
        (*key, p, len(samples))
        for key, samples in values.items()
        for p in (5, 50, 95, 99)
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    for sniffer, measure, percentile, n, estimate in rows:
        samples = np.array(values[sniffer, measure])
        assert estimate in samples
        assert (samples <= estimate).sum() >= (percentile / 100 - 0.005) * n
        assert (samples < estimate).sum() <= (percentile / 100 + 0.005) * n


def check_approx_heavy_advertisers(rows, run_query: QueryRunner) -> None:
    counts = dict(run_query("SELECT adv_addr, count(*) FROM readings GROUP BY ALL"))
    total = sum(counts.values())
    assert {adv_addr for adv_addr, n in counts.items() if 1000 * n >= total} <= {
        row[0] for row in rows
    }
    for adv_addr, estimate, reported_total in rows:
        assert reported_total == total
        assert counts[adv_addr] >= 0.0005 * total >= abs(estimate - counts[adv_addr])


def check_approx_companion_beacons(rows, run_query: QueryRunner) -> None:
    sightings = group_by_key(
        (beacon, (sniffer, time.isoformat()[:16]))
        for time, sniffer, beacon in run_query(_FIXES)
    )
    tracks = {
        beacon: set(track)
        for beacon, track in sorted(sightings.items())
        if len(set(track)) >= 10
    }
    similar_pairs = {
        (left, right): similarity
        for (left, left_track), (right, right_track) in combinations(tracks.items(), 2)
        if not left_track.isdisjoint(right_track)
        if (similarity := len(left_track & right_track) / len(left_track | right_track))
        >= 0.5
    }
    for left, right, similarity in rows:
        assert similarity == pytest.approx(similar_pairs[left, right])
    missed = similar_pairs.keys() - {row[:2] for row in rows}
    assert (
        len(similar_pairs) - len(rows)
        == len(missed)
        <= math.ceil(0.05 * len(similar_pairs))
    )
    assert all(similar_pairs[pair] < 1 for pair in missed)


def _load_usable_scans(
    run_query: QueryRunner, label_expr: str, holdout: bool
) -> list[tuple]:
    return run_query(
        f"""
        WITH {_sql.USABLE_SAMPLES} SELECT scan_id, site_id, {label_expr} FROM survey_scans
        WHERE holdout = {holdout} AND scan_id IN (SELECT scan_id FROM usable) ORDER BY scan_id"""
    )


def check_zone_classifier(rows, run_query: QueryRunner) -> None:
    training = _load_usable_scans(run_query, "zone_id", holdout=False)
    labels = group_by_key(
        (site, zone) for _, site, zone in training if zone is not None
    )
    held_out = _load_usable_scans(run_query, "zone_id", holdout=True)
    assert [row[:2] for row in rows] == [scan[:2] for scan in held_out]
    assert all(zone in labels.get(site, [None]) for _, site, zone in rows)
    baseline = run_query(f"""
        WITH {_sql.USABLE_SAMPLES}
        SELECT scan_id, first(zone_id ORDER BY level DESC, sniffer_addr)
        FROM (SELECT scan_id, sniffer_addr, avg(rssi) AS level FROM usable GROUP BY ALL)
        LEFT JOIN sniffers USING (sniffer_addr) GROUP BY scan_id""")
    ground_truth = {(scan, zone) for scan, _, zone in held_out if zone is not None}
    if len(ground_truth) >= 400:
        assert len(ground_truth & {(scan, zone) for scan, _, zone in rows}) > len(
            ground_truth & set(baseline)
        )


def check_fingerprint_position(rows, run_query: QueryRunner) -> None:
    position_expr = "CASE WHEN isfinite(x_m) AND isfinite(y_m) THEN [x_m, y_m] END"
    training = group_by_key(
        (site, xy)
        for _, site, xy in _load_usable_scans(run_query, position_expr, False)
        if xy
    )
    held_out = _load_usable_scans(run_query, position_expr, holdout=True)
    assert [row[:2] for row in rows] == [scan[:2] for scan in held_out]
    errors, baseline_errors = [], []
    for (_, site, *predicted), (_, _, actual) in zip(rows, held_out):
        assert (
            all(map(math.isfinite, predicted))
            if site in training
            else predicted == [None, None]
        )
        if actual and site in training:
            errors.append(math.dist(predicted, actual))
            baseline_errors.append(math.dist(np.mean(training[site], 0), actual))
    if len(errors) >= 400:
        assert sum(errors) <= 0.5 * sum(baseline_errors)


def check_next_sniffer_model(rows, run_query: QueryRunner) -> None:
    fixes = run_query(_FIXES)
    moves = run_query(_MOVES)
    cutoff = fixes[-1][0].date() - timedelta(1) if fixes else None
    assert_rows_equal(
        [row[:4] for row in rows], [move for move in moves if move[1].date() >= cutoff]
    )
    targets = group_by_key(
        (origin, target) for _, time, origin, target in moves if time.date() < cutoff
    )
    baseline = {
        origin: min(statistics.multimode(observed))
        for origin, observed in targets.items()
    }
    for _, _, origin, _, predicted in rows:
        assert predicted != origin and (predicted is not None or origin not in baseline)
    if len(rows) >= 500:
        assert sum(row[3] == row[4] for row in rows) >= sum(
            r[3] == baseline.get(r[2]) for r in rows
        )


def check_occupancy_forecast(rows, run_query: QueryRunner) -> None:
    site_by_sniffer = _get_site_by_sniffer(run_query)
    fixes = run_query(_FIXES)
    if not fixes:
        assert not rows
        return
    first_day, last_day = (
        datetime.fromordinal(fixes[i][0].toordinal()) for i in (0, -1)
    )
    forecast_day = last_day - timedelta(1)
    sightings = {
        (
            site_by_sniffer[sniffer],
            time.replace(minute=0, second=0, microsecond=0),
            beacon,
        )
        for time, sniffer, beacon in fixes
        if sniffer in site_by_sniffer
    }
    occupancy = Counter(sighting[:2] for sighting in sightings)
    history_counts = Counter(
        site_id for site_id, hour, _ in sightings if hour < forecast_day
    )
    hours = [
        (site_id, forecast_day + timedelta(hours=hour))
        for site_id in history_counts
        for hour in range(24)
    ]
    assert_rows_equal(
        [row[:3] for row in rows], [(*hour, occupancy[hour]) for hour in hours]
    )
    assert all(0 <= row[3] < math.inf for row in rows)
    if len(rows) >= 240:
        baseline = [
            history_counts[row[0]] / ((forecast_day - first_day) / timedelta(hours=1))
            for row in rows
        ]
        actual = [row[2] for row in rows]
        assert math.dist(actual, [row[3] for row in rows]) <= 0.95 * math.dist(
            actual, baseline
        )


def check_beacon_behaviour_clusters(rows, run_query: QueryRunner) -> None:
    profiles = run_query(f"""
        WITH {_sql.STEPS}
        SELECT adv_addr, count(*), count(DISTINCT sniffer_addr), count(DISTINCT epoch_ms(t)::DATE),
               count(*) FILTER (joined AND from_sniffer <> sniffer_addr) / count(*)
        FROM steps GROUP BY adv_addr""")
    assert_rows_equal([row[:5] for row in rows], profiles)
    if not rows:
        return
    labels = np.array([row[5] for row in rows])
    assert set(labels) <= {0, 1, 2, 3}
    points = np.array([(*np.log(row[1:4]), row[4]) for row in rows])
    points = (points - points.mean(0)) / np.where(
        np.ptp(points, 0) > 0, points.std(0), np.inf
    )
    centroid_sq_dists = {
        k: ((points - points[labels == k].mean(0)) ** 2).sum(1) for k in set(labels)
    }
    assigned_sq_dists = np.array(
        [centroid_sq_dists[k][index] for index, k in enumerate(labels)]
    )
    assert (
        assigned_sq_dists <= np.min(list(centroid_sq_dists.values()), 0) + 1e-9
    ).mean() >= 0.95
    assert assigned_sq_dists.sum() <= 0.55 * (points**2).sum()


def check_unusual_movement(rows, run_query: QueryRunner) -> None:
    holder_days = [row[:2] for row in run_query(HOLDER_DAILY_PRESENCE_SQL)]
    assert_rows_equal([row[:2] for row in rows], holder_days)
    assert all(is_unusual == bool(reasons) for *_, reasons, is_unusual in rows)
    if len(rows) >= 500:
        assert 0 < sum(row[-1] for row in rows) <= 0.1 * len(rows)


def check_sniffer_self_survey(rows, run_query: QueryRunner) -> None:
    unlocated_sniffers = run_query(
        """
        SELECT DISTINCT sniffer_addr, if(site_id IS NULL, 'unlisted', 'unplaced')
        FROM readings LEFT JOIN sniffers USING (sniffer_addr)
        WHERE starts_with(sniffer_addr, 'b8:27:eb:') AND isfinite(x_m + y_m) IS NOT TRUE"""
    )
    assert_rows_equal([row[:2] for row in rows], unlocated_sniffers)
    inactive_sniffers = run_query(
        "SELECT sniffer_addr, site_id FROM sniffers ANTI JOIN readings USING (sniffer_addr)"
    )
    replaced = [(row[-2], row[2]) for row in rows if row[-2] is not None]
    assert len(set(replaced)) == len(replaced) and set(replaced) <= set(
        inactive_sniffers
    )
