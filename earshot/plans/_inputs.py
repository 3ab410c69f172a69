"""Load and save helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import admission, positions
from earshot.operators.partitioning import spread
from earshot.sources.appends import append_once
from earshot.sources.locations import new_run_dir
from earshot.sources.tables import load


def load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived raw messages, repartitioned if needed so that decoding uses all cores."""
    return spread(load(spark, data_dir, "sniffer_messages"))


def load_own_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived readings, filtered to our own beacons and sniffers."""
    return admission.filter_own_readings(load(spark, data_dir, "readings"))


def load_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fix history, deduplicated by beacon and timestamp."""
    return positions.deduplicate_fixes(load(spark, data_dir, "fix_history"))


def save(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as a new table in the shared directory, and return the stored rows."""
    return append_once(df, new_run_dir(df.sparkSession, table), "rows")
