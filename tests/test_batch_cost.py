"""Tests that live tables stay correct and write incrementally over micro-batches with late fixes."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from earshot import schemas
from earshot.sources import tables
from earshot.streaming.store_sync import StoreSyncJob
from earshot.streaming.visits import VisitJob
from earshot.streaming.zones import (
    EncounterJob,
    RestrictedZoneAlertJob,
    ZoneHeadcountJob,
)
from tests.builders import (
    add_parquet_file,
    at,
    beacon,
    fix,
    listed,
    add_row_ids,
    stored,
    write_tables,
)
from tests.verdict import assert_query_result

N_BATCHES = 30
LIVE_TABLES = {
    "stream_encounters": (EncounterJob, []),
    "stream_visits": (VisitJob, []),
    "stream_zone_headcount": (ZoneHeadcountJob, ["sniffers"]),
    "stream_restricted_zone_alerts": (
        RestrictedZoneAlertJob,
        ["sniffers", "beacon_loans"],
    ),
}


def generate_fix_batches() -> list[tuple]:
    """Generate fixes for a new set of beacons each minute, plus a few late or duplicate fixes."""
    rng, rows = random.Random(21), []
    for minute in range(N_BATCHES):
        for event_minute in [minute] * 36 + rng.choices(range(minute + 1), k=4):
            beacon_index = 10 * event_minute + rng.randrange(10)
            seconds = 60 * event_minute + 10 * rng.randrange(6)
            rows.append(fix(beacon_index, rng.randrange(3), seconds))
    return add_row_ids(rows)


def count_parquet_rows(directory: Path) -> int:
    return sum(pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet"))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("batches"),
        fix_history=generate_fix_batches(),
        position_store=[stored(beacon_index, 1, 300) for beacon_index in range(5_000)],
        sniffers=[listed(0, kind="restricted"), listed(1), listed(2, zone=1)],
        beacon_loans=[
            (i, beacon(i), i, "staff", at(0), None) for i in range(0, 300, 4)
        ],
    )


@pytest.fixture(scope="module")
def outcomes(spark, data_dir, side_by_side) -> dict:
    def run_job(name: str) -> tuple:
        input_dir = Path(data_dir, f"{name}-inbox")
        output_dir = Path(data_dir, name)
        input_dir.mkdir()
        history_stream = tables.stream_history(spark, str(input_dir))
        checkpoint = f"{output_dir}/checkpoint"
        if name in LIVE_TABLES:
            job_class, lookups = LIVE_TABLES[name]
            lookups = (tables.load(spark, data_dir, table) for table in lookups)
            job = job_class(
                history_stream,
                *lookups,
                table=f"{output_dir}/table",
                checkpoint=checkpoint,
            )
            read_result = job.result
        else:
            job = StoreSyncJob(
                history_stream, store=f"{output_dir}/table", checkpoint=checkpoint
            )
            job.store.seed(tables.load(spark, data_dir, "position_store"))
            read_result = job.store.entries
        rows = generate_fix_batches()
        row_counts = [count_parquet_rows(output_dir)]
        for start in range(0, len(rows), batch_size := len(rows) // N_BATCHES):
            add_parquet_file(
                input_dir,
                rows[start : start + batch_size],
                schemas.SEQUENCED_FIX_SCHEMA,
            )
            job.catch_up()
            row_counts.append(count_parquet_rows(output_dir))
        return read_result().toArrow(), row_counts

    return side_by_side(run_job)


@pytest.mark.parametrize("name", [*LIVE_TABLES, "store_sync_job"])
def test_rows_written_scale_with_batch_size_not_table_size(outcomes, data_dir, name):
    result, row_counts = outcomes[(name,)].result()
    assert_query_result(name, result, data_dir)
    early_writes = row_counts[5] - row_counts[0]
    late_writes = row_counts[-1] - row_counts[-6]
    assert late_writes < 1.5 * early_writes
    # This bound includes rows rewritten by periodic compaction of small directories.
    assert row_counts[-1] - row_counts[0] < 2 * early_writes * N_BATCHES / 5
