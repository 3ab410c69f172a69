"""Compaction of the append-only history into a deduplicated, date-partitioned table."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot import schemas
from earshot.operators import positions
from earshot.sources.appends import append_once, read_committed_rows
from earshot.sources.locations import Location

COMPACTED_FIX_SCHEMA = (
    "adv_addr string, datetime timestamp, sniffer_addr string, fix_date date, "
    "n_copies bigint, conflicting boolean"
)


def compact_history(history: DataFrame, path: str, quarantine_path: str) -> DataFrame:
    """Write deduplicated fixes partitioned by ``fix_date``, and quarantine rows with nulls.

    Returns the compacted table, which is plain Parquet. Only the partitions present in ``history``
    are overwritten, so a run may cover just recent dates. Reruns are idempotent for both tables.
    Unchanged partitions are left in place. Overwritten partitions are backed up under
    ``_replaced``, which readers ignore, so a run on the wrong input loses no data.
    """
    spark = history.sparkSession
    commit = f"compaction-{uuid.uuid4().hex[:12]}"
    quarantined = read_committed_rows(
        spark, quarantine_path, schemas.SEQUENCED_FIX_SCHEMA
    )
    incomplete = (
        positions.with_default_seq(history)
        .filter(~positions.is_complete())
        .select(quarantined.columns)
    )
    append_once(incomplete.exceptAll(quarantined), quarantine_path, commit)

    table_dir = Location(spark, path)
    fixes = positions.compact_fixes(history)
    staging_dir = table_dir.draft()
    backup_dir = table_dir / f"_replaced/{commit}"
    try:
        fixes.hint("rebalance", "fix_date").write.partitionBy("fix_date").parquet(
            staging_dir.path
        )
        overlapping = set(staging_dir.names()) & set(table_dir.names())
        unchanged = _compute_partition_checksums(
            spark, staging_dir, overlapping
        ) & _compute_partition_checksums(spark, table_dir, overlapping)
        for partition in sorted(
            set(staging_dir.names()) - {partition for partition, *_ in unchanged}
        ):
            if partition in overlapping:
                backup_dir.make_folder()
                (table_dir / partition).publish_as(backup_dir / partition)
            (staging_dir / partition).publish_as(table_dir / partition)
    finally:
        staging_dir.discard()
    return spark.read.schema(COMPACTED_FIX_SCHEMA).parquet(path).select(fixes.columns)


def _compute_partition_checksums(
    spark: SparkSession, table_dir: Location, partitions: set[str]
) -> set[tuple]:
    """Return a ``(directory name, row count, checksum)`` tuple for each partition."""
    if not partitions:
        return set()
    df = spark.read.schema(COMPACTED_FIX_SCHEMA).parquet(
        *((table_dir / partition).path for partition in partitions)
    )
    partition_name = F.element_at(F.split("_metadata.file_path", "/"), -2)
    checksums = df.groupBy(partition_name).agg(
        F.count("*"), F.bit_xor(F.xxhash64(*df.columns))
    )
    return set(map(tuple, checksums.collect()))
