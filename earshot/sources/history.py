"""Writer for the fix history, a plain Parquet table partitioned by date.

Files contain ``adv_addr, sniffer_addr, datetime`` and are stored under
``fix_date=<date>/commit=<commit>/seq=<seq>``. All files in a commit share the same ``seq``, the
write timestamp, so file order within a commit never affects the arrival order of fixes.
"""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot import schemas
from earshot.functions.times import utc_date
from earshot.sources.locations import Location


def append_fixes(fixes: DataFrame, path: str, commit: str) -> DataFrame:
    """Append fixes to the history at ``path``, creating it if needed, and return the stored rows.

    The append is atomic per date partition and idempotent per commit. Existing files are never
    modified, so multiple jobs can append to the same history.
    """
    table_dir = Location(fixes.sparkSession, path)
    staging_dir, commit_dirs = table_dir.draft(), []
    partition_cols = {
        "fix_date": utc_date("datetime"),
        "commit": F.lit(commit),
        "seq": F.lit(time.time_ns() // 1000),
    }
    output_df = fixes.select(schemas.FIX_COLUMNS).withColumns(partition_cols)
    try:
        output_df.write.partitionBy(*partition_cols).parquet(staging_dir.path)
        for date_partition in staging_dir.names():
            (commit_partition,) = (staging_dir / date_partition).names()
            commit_dirs.append(
                commit_dir := table_dir / f"{date_partition}/{commit_partition}"
            )
            if not commit_dir.exists():
                (table_dir / date_partition).make_folder()
                (staging_dir / f"{date_partition}/{commit_partition}").publish_as(
                    commit_dir
                )
    finally:
        staging_dir.discard()
    reader = fixes.sparkSession.read.schema(schemas.FIX_SCHEMA).option(
        "recursiveFileLookup", True
    )
    return reader.parquet(*(commit_dir.path for commit_dir in commit_dirs))
