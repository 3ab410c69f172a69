"""Round-trip tests for the fix history table, regardless of how many files a commit has."""

import os
import random

import pytest

from earshot import schemas
from earshot.catalog import all_queries
from earshot.sources import tables
from earshot.sources.history import append_fixes
from earshot.sources.retention import apply_retention
from earshot.streaming.backfill import BackfillJob
from earshot.streaming.events import PresenceEventJob
from tests.builders import (
    add_parquet_file,
    at,
    fix,
    make_df,
    make_message,
    add_row_ids,
    sniffer,
    write_tables,
)
from tests.compare import assert_rows_equal
from tests.verdict import assert_query_result

N_BEACONS = 12
RNG = random.Random(20)
SIGHTINGS = [
    (beacon_no, RNG.randrange(3), seconds)
    for seconds in range(-200, 200, 10)
    for beacon_no in range(N_BEACONS)
]
FIXES = [
    fix(beacon_no, sniffer_no, seconds + 9.999)
    for beacon_no, sniffer_no, seconds in SIGHTINGS
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Return a directory whose ``fix_history`` is one backfill commit with random file mtimes."""
    base_dir = tmp_path_factory.mktemp("written")
    messages = [
        make_message(beacon_no, sniffer_no, -60, seconds)
        for beacon_no, sniffer_no, seconds in SIGHTINGS
    ]
    add_parquet_file(
        base_dir / "archive", add_row_ids(messages), schemas.MESSAGE_SCHEMA
    )
    history_path = base_dir / "fix_history.parquet"
    paths = {name: str(base_dir / name) for name in ("quarantine", "checkpoint")}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        BackfillJob(
            spark, str(base_dir / "archive"), history=str(history_path), **paths
        ).catch_up()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = list(history_path.rglob("*.parquet"))
    assert len(files) >= 8
    for file in files:
        os.utime(file, (0, RNG.randrange(10**9)))
    return base_dir


@pytest.mark.parametrize("name", ["update_log", "latest_position", "beacon_stays"])
def test_queries_run_directly_on_backfill_output(spark, tmp_path, data_dir, name):
    reference_dir = write_tables(tmp_path, fix_history=add_row_ids(FIXES))
    result_df = all_queries()[name](spark, str(data_dir))
    assert_query_result(name, result_df, reference_dir)
    assert name != "update_log" or result_df.count() == len(FIXES) - N_BEACONS


def test_every_written_fix_emits_an_event(spark, tmp_path, data_dir):
    history_stream = tables.stream_history(spark, f"{data_dir}/fix_history.parquet")
    job = PresenceEventJob(
        history_stream, table=f"{tmp_path}/events", checkpoint=f"{tmp_path}/job"
    )
    job.catch_up()
    assert_rows_equal(
        job.result().select("adv_addr", "to_sniffer", "event_time"), FIXES
    )


def test_history_is_readable_as_date_partitioned_parquet(spark, data_dir):
    history_df = spark.read.parquet(f"{data_dir}/fix_history.parquet")
    partition_df = history_df.filter("fix_date = DATE '2025-03-03'").select(
        schemas.FIX_COLUMNS
    )
    assert_rows_equal(partition_df, FIXES[len(FIXES) // 2 :])


def test_earlier_commit_wins_ties_and_appends_are_idempotent(spark, tmp_path):
    path = tmp_path / "fix_history.parquet"
    add_parquet_file(path, [fix(1, 9, 0)], schemas.FIX_SCHEMA)
    for commit_id, sniffer_no in [("z", 5), ("a", 1), ("z", 2)]:
        fixes_df = make_df(
            spark, [fix(1, sniffer_no, 0), fix(2, sniffer_no, 0)], schemas.FIX_SCHEMA
        )
        append_fixes(fixes_df, str(path), commit_id)
    assert tables.load(spark, str(tmp_path), "fix_history").count() == 5
    latest_df = all_queries()["latest_position"](spark, str(tmp_path))
    assert_rows_equal(latest_df, [fix(1, 9, 0), fix(2, 5, 0)])


def test_retention_counts_each_expired_fix_once_across_retries_and_later_runs(
    spark, tmp_path
):
    first_day_fixes = [fix(1, 1, 0), fix(1, 2, 0), fix(2, 1, 10)]
    rows = add_row_ids([*first_day_fixes, fix(1, 1, 86_400), fix(1, 1, 700_000)])
    history_df = make_df(spark, rows, schemas.SEQUENCED_FIX_SCHEMA)
    counts_path = f"{tmp_path}/counts"
    for output_name in ("first", "first", "retried"):
        retained_df, hourly_df = apply_retention(
            history_df, f"{tmp_path}/{output_name}", counts_path
        )
    assert_rows_equal(tables.read_history(spark, f"{tmp_path}/first"), rows[3:])
    assert_rows_equal(hourly_df, [(sniffer(1), at(0), 2, 2)])
    extended_df = retained_df.union(
        make_df(spark, [(9, *fix(1, 1, 800_000))], schemas.SEQUENCED_FIX_SCHEMA)
    )
    retained_df, hourly_df = apply_retention(
        extended_df, f"{tmp_path}/second", counts_path
    )
    assert_rows_equal(
        hourly_df, [(sniffer(1), at(0), 2, 2), (sniffer(1), at(86_400), 1, 1)]
    )
    assert retained_df.count() == 2
