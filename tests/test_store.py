"""Tests for latest positions, position expiry and the store's serialization format."""

import pytest

from earshot import schemas
from earshot.operators import positions, snapshot
from earshot.sources.store import PositionStore
from tests.builders import at, beacon, fix, make_df, add_row_ids, sniffer, stored
from tests.compare import assert_rows_equal, collect_sorted_rows

INCOMING_FIXES = [
    fix(1, 1, 9.999),
    fix(1, 2, 29.999),
    fix(1, 3, 19.999),
    fix(1, 1, 29.999),
    fix(1, 2, 39.999),
    fix(2, 1, 199.999),
]


def history(spark, fixes):
    return make_df(spark, add_row_ids(fixes), schemas.SEQUENCED_FIX_SCHEMA)


def test_fixes_with_older_or_equal_timestamps_are_ignored(spark):
    assert_rows_equal(
        positions.get_latest_fixes(history(spark, INCOMING_FIXES[:4])),
        [fix(1, 2, 29.999)],
    )
    assert_rows_equal(
        positions.update_log(history(spark, INCOMING_FIXES)),
        [
            (beacon(1), at(29.999), sniffer(1), sniffer(2)),
            (beacon(1), at(39.999), sniffer(2), sniffer(2)),
        ],
    )


def test_fix_after_expiry_is_not_logged_as_update(spark):
    incoming_df = history(spark, [fix(1, 1, 0), fix(1, 2, 180), fix(1, 3, 359.999)])
    updates_df = positions.update_log(incoming_df, expiry_s=180)
    assert_rows_equal(updates_df, [(beacon(1), at(359.999), sniffer(2), sniffer(3))])


@pytest.mark.parametrize(("now", "expected"), [(219.998, [1, 2, 3]), (219.999, [2, 3])])
def test_fix_expires_at_exactly_three_minutes(spark, now, expected):
    present_df = positions.present(
        history(spark, [*INCOMING_FIXES, fix(3, 1, now)]), 180
    )
    assert [row[0] for row in collect_sorted_rows(present_df)] == list(
        map(beacon, expected)
    )


def test_entries_serialize_to_exact_json(spark):
    entries_df = snapshot.encode_entries(
        make_df(spark, [('a"\\\n/é', "[s]", at(39.999))], schemas.FIX_SCHEMA)
    )
    expected_json = r'{"sniffer_addr": "[s]", "adv_addr": "a\"\\\n/é", "datetime": 1740960039.999000}'
    assert_rows_equal(
        entries_df.select("store_key", "store_value"), [('a"\\\n/é', expected_json)]
    )


def test_entries_round_trip_through_encoding_and_decoding(spark):
    edge_case_addrs = ["", "null", "📡\x00\x1f\x7f", "{}", "100%s"]
    fixes = [
        (addr, addr[::-1], at(10 * n - 0.001))
        for addr in edge_case_addrs
        for n in range(-50, 50)
    ]
    entries_df = snapshot.encode_entries(make_df(spark, fixes, schemas.FIX_SCHEMA))
    decoded_df = snapshot.decode_entries(entries_df.select("store_key", "store_value"))
    assert_rows_equal(decoded_df.select(schemas.FIX_COLUMNS), fixes)


def test_merge_reports_each_action_and_is_idempotent(spark):
    # The corrupt value is synthetic test data.
    entries = [
        stored(1, 1, 10),
        stored(2, 1, 20),
        stored(3, 1, 30),
        (beacon(4), "held for repair"),
    ]
    incoming_df = make_df(
        spark, [fix(beacon_id, 2, 20) for beacon_id in (1, 2, 4, 5)], schemas.FIX_SCHEMA
    )
    merged_df = snapshot.merge_if_newer(
        make_df(spark, entries, schemas.STORE_ENTRY_SCHEMA), incoming_df
    )
    actions = [
        action
        for _, action in collect_sorted_rows(merged_df.select("store_key", "action"))
    ]
    assert actions == ["replace", "keep", "untouched", "corrupt", "insert"]
    updated_df = merged_df.select("store_key", "store_value")
    assert_rows_equal(updated_df, [stored(1, 2, 20), *entries[1:], stored(5, 2, 20)])
    assert_rows_equal(
        snapshot.merge_if_newer(updated_df, incoming_df).select(updated_df.columns),
        updated_df,
    )


def test_store_is_seeded_once_and_expires_entries_by_event_time(spark, tmp_path):
    store = PositionStore(spark, str(tmp_path))
    retained_entries = [
        stored(2, 1, 20.001),
        stored(3, 1, 9_999),
        (beacon(4), "not json"),
    ]
    store.seed(
        make_df(
            spark, [stored(1, 1, 20), *retained_entries], schemas.STORE_ENTRY_SCHEMA
        )
    )
    store.upsert(
        make_df(spark, [fix(5, 1, 200)], schemas.FIX_SCHEMA), "first", expiry_s=180
    )
    store.seed(make_df(spark, [stored(9, 9, 0)], schemas.STORE_ENTRY_SCHEMA))
    assert_rows_equal(store.entries(), [*retained_entries, stored(5, 1, 200)])


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 2, 0)])
def test_upsert_with_expiry_is_independent_of_batch_order(spark, tmp_path, order):
    store = PositionStore(spark, str(tmp_path))
    fixes = [fix(1, 1, 500), fix(2, 1, 1_000), fix(1, 2, 100)]
    for batch_id in order:
        store.upsert(
            make_df(spark, [fixes[batch_id]], schemas.FIX_SCHEMA),
            f"batch-{batch_id}",
            expiry_s=180,
        )
    assert_rows_equal(store.entries(), [stored(2, 1, 1_000)])
    assert_rows_equal(store.entries_at(at(1_179.999), 180), [stored(2, 1, 1_000)])
    assert_rows_equal(store.entries_at(at(1_180), 180), [])


def test_only_applied_updates_are_logged(spark, tmp_path):
    store = PositionStore(spark, f"{tmp_path}/store", log=f"{tmp_path}/log")
    entries = [stored(1, 7, 10), stored(2, 7, 99), (beacon(3), "not json")]
    store.seed(make_df(spark, entries, schemas.STORE_ENTRY_SCHEMA))
    incoming_df = history(
        spark,
        [fix(beacon_id, n, 10 + 10 * n) for n in (1, 2) for beacon_id in (1, 2, 3, 4)],
    )
    for commit_id in ("first", "first", "replayed"):
        store.upsert(incoming_df, commit_id)
    updates = [(1, 20, 7, 1), (1, 30, 1, 2), (4, 30, 1, 2)]
    expected = [
        (beacon(beacon_id), at(seconds), *map(sniffer, sniffer_ids))
        for beacon_id, seconds, *sniffer_ids in updates
    ]
    assert_rows_equal(store.updates(), expected)


def test_snapshot_remains_readable_after_many_commits(spark, tmp_path):
    store = PositionStore(spark, str(tmp_path))
    store.seed(make_df(spark, [stored(1, 1, 0)], schemas.STORE_ENTRY_SCHEMA))
    snapshot_df = store.entries()
    for batch_id in range(1, 31):
        store.upsert(
            make_df(spark, [fix(1, 2, batch_id)], schemas.FIX_SCHEMA),
            f"batch-{batch_id}",
        )
    assert_rows_equal(snapshot_df, [stored(1, 1, 0)])
    assert_rows_equal(store.entries(), [stored(1, 2, 30)])
