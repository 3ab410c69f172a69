"""Append-only Parquet tables with idempotent commits, which multiple jobs can share.

Each append is written to a staging directory and, once complete, renamed to a subdirectory named
after its commit. Existing files in the table, at any depth, are never modified.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from earshot.sources.locations import Location
from earshot.sources.tables import create_empty_df


def has_commit(spark: SparkSession, path: str, commit: str) -> bool:
    """Return whether the table at ``path`` contains ``commit``."""
    return (Location(spark, path) / commit).exists()


def append_once(
    rows: DataFrame, path: str, commit: str, skip_empty: bool = False
) -> DataFrame:
    """Append ``rows`` to the table at ``path`` unless ``commit`` already exists.

    Creates the table if needed. Returns the commit's rows read back from storage, so downstream
    steps do not recompute them. With ``skip_empty``, a write with no rows is not committed.
    """
    table_dir = Location(rows.sparkSession, path)
    commit_dir = table_dir / commit
    if not commit_dir.exists():
        staging_dir = table_dir.draft()
        observation = Observation()
        if skip_empty:
            rows = rows.observe(observation, F.count("*").alias("n_rows"))
        rows.write.parquet(staging_dir.path)
        if skip_empty and observation.get["n_rows"] == 0:
            staging_dir.discard()
            return create_empty_df(rows.sparkSession, rows.schema)
        staging_dir.publish_as(commit_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(commit_dir.path)


def read_committed_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all committed rows at ``path``. The result is empty before the first append."""
    if not Location(spark, path).exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)
