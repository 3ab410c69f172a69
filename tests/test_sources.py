"""Tests for data sources and the write guarantees of output tables."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from earshot import schemas
from earshot.sources import locations, tables
from earshot.sources.appends import append_once, read_committed_rows
from earshot.sources.compaction import compact_history
from earshot.sources.versioned import VersionedTable
from tests.builders import add_parquet_file, at, fix, make_df, add_row_ids
from tests.compare import assert_rows_equal, collect_sorted_rows

ROW_SCHEMA = "day bigint, n bigint"


def make_failing_df(spark):
    """Return a DataFrame whose write fails after other tasks have written their output."""
    fail_on_last_row = F.when(F.col("id") < 99, F.col("id")).otherwise(
        F.raise_error("lost executor")
    )
    return spark.range(0, 100, 1, 20).select("id", fail_on_last_row).toDF("day", "n")


def test_appends_are_atomic_idempotent_and_preserve_existing_files(spark, tmp_path):
    add_parquet_file(tmp_path, [(0, 0)], ROW_SCHEMA)
    with pytest.raises(Exception, match="lost executor"):
        append_once(make_failing_df(spark), str(tmp_path), "first")
    assert_rows_equal(read_committed_rows(spark, str(tmp_path), ROW_SCHEMA), [(0, 0)])
    for commit_id, n in [("first", 1), ("second", 2), ("first", 3)]:
        append_once(make_df(spark, [(1, n)], ROW_SCHEMA), str(tmp_path), commit_id)
    assert_rows_equal(
        read_committed_rows(spark, str(tmp_path), ROW_SCHEMA), [(0, 0), (1, 1), (1, 2)]
    )


def test_versioned_table_overwrites_only_specified_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ROW_SCHEMA, "day")
    assert_rows_equal(table.read(), [])
    table.replace(make_df(spark, [(-1, 1), (2, 2), (3, 3)], ROW_SCHEMA), "first")
    table.replace(make_df(spark, [(2, 20)], ROW_SCHEMA), "second", emptied=[3])
    table.replace(make_df(spark, [(2, 99)], ROW_SCHEMA), "second")
    assert_rows_equal(table.read(), [(-1, 1), (2, 20)])
    assert_rows_equal(table.read([-1, 7]), [(-1, 1)])


def test_versioned_table_rejects_schema_mismatch(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), ROW_SCHEMA).replace(
        make_df(spark, [(1, 1)], ROW_SCHEMA), "first"
    )
    with pytest.raises(ValueError, match="another kind of table"):
        VersionedTable(spark, str(tmp_path), "other string").read()


def test_readers_are_isolated_from_failed_and_later_writes(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ROW_SCHEMA)
    table.replace(make_df(spark, [(1, 1)], ROW_SCHEMA), "first")
    with pytest.raises(Exception, match="lost executor"):
        table.replace(make_failing_df(spark), "second")
    snapshot_df = table.read()
    table.replace(make_df(spark, [(2, 2)], ROW_SCHEMA), "second")
    assert_rows_equal(snapshot_df, [(1, 1)])
    assert_rows_equal(table.read(), [(2, 2)])


def test_long_running_writer_vacuums_only_its_own_versions(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), ROW_SCHEMA, "day").append(
        make_df(spark, [(1, 0)], ROW_SCHEMA), "earlier"
    )
    existing_paths = set(tmp_path.rglob("*"))
    table = VersionedTable(spark, str(tmp_path), ROW_SCHEMA, "day", keep_s=0)
    for n in range(1, 19):
        table.append(make_df(spark, [(1, n)], ROW_SCHEMA), f"commit-{n}")
    assert_rows_equal(table.read(), [(1, n) for n in range(19)])
    assert all(path.exists() for path in existing_paths)
    assert len(list((tmp_path / "data").iterdir())) <= 5


def test_recompaction_overwrites_date_partitions_without_duplicates(spark, tmp_path):
    paths = str(tmp_path / "fixes"), str(tmp_path / "quarantine")
    rows = add_row_ids(
        [fix(1, 1, -0.001), (None, "s", at(0)), fix(1, 2, 9.999), fix(1, 3, 9.999)]
    )
    compact_history(make_df(spark, rows[:3], schemas.SEQUENCED_FIX_SCHEMA), *paths)
    compacted_df = compact_history(
        make_df(spark, rows[1:], schemas.SEQUENCED_FIX_SCHEMA), *paths
    )
    assert [row[-2:] for row in collect_sorted_rows(compacted_df)] == [
        (1, False),
        (2, True),
    ]
    partition_names = sorted(path.name for path in (tmp_path / "fixes").glob("[!_.]*"))
    assert partition_names == ["fix_date=2025-03-02", "fix_date=2025-03-03"]
    assert spark.read.parquet(paths[0]).count() == 2
    assert_rows_equal(
        read_committed_rows(spark, paths[1], schemas.SEQUENCED_FIX_SCHEMA), [rows[1]]
    )


def test_compaction_is_idempotent(spark, tmp_path):
    fixes = [
        fix(beacon_id, 1, 86_400 * day) for beacon_id in range(5) for day in range(3)
    ]
    history_df = make_df(spark, add_row_ids(fixes * 2), schemas.SEQUENCED_FIX_SCHEMA)
    for _ in range(3):
        compact_history(history_df, f"{tmp_path}/fixes", f"{tmp_path}/quarantine")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/fixes").select(schemas.FIX_COLUMNS), fixes
    )
    assert len(list(tmp_path.rglob("fix_date=*"))) == 3


def test_connector_records_are_converted_to_messages(spark):
    # The second record is synthetic and deliberately invalid UTF-8.
    records = [(b"{}", at(1), 0), (b"\xff{}", at(1), 1), (b"{}", at(1), 2)]
    schema = "value binary, timestamp timestamp, offset bigint"
    messages_df = tables.records_to_messages(make_df(spark, records, schema))
    assert messages_df.select("message_id").distinct().count() == 3
    assert_rows_equal(
        messages_df.drop("message_id"), [(at(1), "{}"), (at(1), "�{}"), (at(1), "{}")]
    )


def test_intermediate_data_uses_shared_checkpoint_dir(spark):
    assert locations.new_run_dir(spark, "trial").startswith(
        spark.sparkContext.getCheckpointDir()
    )


def test_only_stages_materialized_in_temporary_scope_are_deleted(spark):
    retained_df = locations.materialize(spark.range(3))
    with locations.short_lived_stages():
        temp_files = locations.materialize(spark.range(3)).inputFiles()
    assert retained_df.count() == 3
    assert temp_files and not any(
        locations.Location(spark, path).exists() for path in temp_files
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_never_falls_back_to_local_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        locations.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
