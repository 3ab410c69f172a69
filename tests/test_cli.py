"""End-to-end CLI tests, from raw message files to the jobs' output tables."""

import pytest

from earshot import schemas
from earshot.cli import main
from earshot.sources.appends import read_committed_rows
from earshot.sources.store import PositionStore
from earshot.streaming.signals import COUNTED_FIX
from tests.builders import add_parquet_file, fix, make_message, add_row_ids, stored
from tests.compare import assert_rows_equal
from tests.verdict import assert_query_result


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Run a CLI command in the test Spark session, expanding ``@`` to the temp directory."""
    monkeypatch.setattr("earshot.cli.get_session", lambda settings: spark)
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_downstream_jobs_consume_service_tables(spark, tmp_path, run):
    messages = [make_message(1, 1, rssi, 1) for rssi in (-50, -52, -99)]
    messages += [make_message(1, 2, -61, 2), make_message(2, 2, -70, 25)]
    add_parquet_file(tmp_path / "feed", add_row_ids(messages), schemas.MESSAGE_SCHEMA)
    add_parquet_file(
        tmp_path / "dump", [stored(9, 9, -500)], schemas.STORE_ENTRY_SCHEMA
    )
    fixes = [fix(1, 1, 19.999), fix(2, 2, 39.999)]
    entries = [stored(1, 1, 19.999), stored(2, 2, 39.999)]

    run(
        "serve --source @feed --history @history --store @store --decoded @decoded "
        "--checkpoint @serve --seed-store @dump --no-expiry "
        "--method median --window-s 20 --drain"
    )
    assert_rows_equal(
        read_committed_rows(spark, f"{tmp_path}/history", schemas.FIX_SCHEMA), fixes
    )

    run("dump --table @store --output @export")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/export"), [*entries, stored(9, 9, -500)]
    )

    run("sync-store --history @history --store @replica --checkpoint @sync --once")
    assert_rows_equal(PositionStore(spark, f"{tmp_path}/replica").entries(), entries)

    run("compact --history @history --table @by-day --quarantine @skipped")
    compacted_df = spark.read.parquet(f"{tmp_path}/by-day")
    assert_rows_equal(compacted_df.select(schemas.FIX_COLUMNS), fixes)

    run(
        "deduplicated-fixes --source @decoded --table @once --checkpoint @dedup --drain"
    )
    deduplicated_df = read_committed_rows(spark, f"{tmp_path}/once", COUNTED_FIX)
    assert_rows_equal(deduplicated_df.select("n_readings"), [(4,), (1,)])


def test_as_of_closes_windows_and_expires_entries(spark, tmp_path, run):
    messages = [
        make_message(1, 1, -60, 1),
        make_message(2, 1, -60, 61),
        make_message(2, 2, -60, 71),
    ]
    add_parquet_file(tmp_path / "feed", add_row_ids(messages), schemas.MESSAGE_SCHEMA)
    run(
        "serve --source @feed --history @history --store @store --decoded @decoded "
        "--checkpoint @serve --update-log @log --as-of 2025-03-03T00:02:00"
    )
    store = PositionStore(spark, f"{tmp_path}/store", f"{tmp_path}/log")
    assert (store.entries().count(), store.updates().count()) == (2, 1)
    run("dump --table @store --as-of 2025-03-03T00:04:00 --output @present")
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/present"), [stored(2, 2, 79.999)])


def test_backfill_appends_to_existing_history(spark, tmp_path, run):
    add_parquet_file(
        tmp_path / "archive",
        add_row_ids([make_message(1, 1, -70, 1, delay=900)]),
        schemas.MESSAGE_SCHEMA,
    )
    add_parquet_file(tmp_path / "history", [fix(2, 2, 9.999)], schemas.FIX_SCHEMA)
    run(
        "backfill --source @archive --history @history --quarantine @bad --checkpoint @job"
    )
    history_df = read_committed_rows(spark, f"{tmp_path}/history", schemas.FIX_SCHEMA)
    assert_rows_equal(history_df, [fix(1, 1, 9.999), fix(2, 2, 9.999)])


def test_strict_ingest_quarantines_invalid_values(spark, tmp_path, run):
    messages = [make_message(1, 1, -70, 1), make_message(1, 1, None, 2)]
    add_parquet_file(tmp_path / "feed", add_row_ids(messages), schemas.MESSAGE_SCHEMA)
    run("ingest --source @feed --decoded @decoded --checkpoint @job --strict --once")
    decoded_df = spark.read.parquet(f"{tmp_path}/decoded").select(
        "message_id", "table", "reason"
    )
    assert_rows_equal(
        decoded_df, [(1, "readings", None), (2, "quarantine", "bad_value")]
    )


def test_streaming_job_accepts_lookup_tables(spark, tmp_path, awkward_dir, run):
    run(
        f"alerts --source {awkward_dir}/fix_history.parquet --table @alerts --checkpoint @job "
        f"--sniffers {awkward_dir}/sniffers.parquet --once "
        f"--beacon-loans {awkward_dir}/beacon_loans.parquet"
    )
    run("dump --table @alerts --output @export")
    alerts_df = spark.read.parquet(f"{tmp_path}/export").drop("period")
    assert_query_result("stream_restricted_zone_alerts", alerts_df, awkward_dir)


def test_runs_query_by_name(spark, tmp_path, awkward_dir, run):
    run(f"query locate_mean --data {awkward_dir} --output @fixes")
    assert_query_result(
        "locate_mean", spark.read.parquet(f"{tmp_path}/fixes"), awkward_dir
    )


def test_lists_queries_with_descriptions(capsys):
    main(["list"])
    assert (
        "latest_position                 Each beacon's newest"
        in capsys.readouterr().out
    )


def test_rejects_unknown_method(run, capsys):
    with pytest.raises(SystemExit):
        run(
            "backfill --source @a --history @b --quarantine @c --checkpoint @d --method Mean"
        )
    assert "invalid choice" in capsys.readouterr().err
