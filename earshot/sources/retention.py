"""Retention policy: keep individual fixes for a limited time and anonymous hourly counts forever."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.times import DAY_S, HOUR_S, period_number, period_start
from earshot.operators import positions
from earshot.sources.appends import append_once, read_committed_rows

HOURLY_COUNT_SCHEMA = (
    "sniffer_addr string, datetime timestamp, n_fixes bigint, n_beacons bigint"
)


def apply_retention(
    history: DataFrame, output_path: str, counts_path: str, retention_days: int = 7
) -> tuple[DataFrame, DataFrame]:
    """Write the retained history to a new directory and roll up expired rows into hourly counts.

    A row expires when its UTC date is more than ``retention_days`` before that of the latest fix.
    Returns the new history and all hourly counts, including those from earlier runs. Nothing is
    deleted here: the old directory can be removed once readers and the next run use
    ``output_path``.

    The counts are committed first, under a commit ID derived from the expired rows. A rerun
    therefore neither loses nor duplicates them, even after an interruption or with a different
    output directory.
    """
    epoch_day = period_number("datetime", DAY_S)
    (latest_day,) = (
        history.filter(positions.is_complete()).select(F.max(epoch_day)).first()
    )
    is_expired = F.coalesce(
        epoch_day < F.lit(latest_day) - retention_days, F.lit(False)
    )
    expired = history.filter(is_expired)
    checksum_expr = F.sum(F.xxhash64(*history.columns).cast("decimal(20, 0)"))
    n_rows, checksum = expired.select(F.count("*"), checksum_expr).first()
    if n_rows:
        hour = period_start("datetime", HOUR_S).alias("datetime")
        hourly_counts = (
            positions.deduplicate_fixes(expired)
            .groupBy("sniffer_addr", hour)
            .agg(
                F.count("*").alias("n_fixes"),
                F.count_distinct("adv_addr").alias("n_beacons"),
            )
        )
        append_once(hourly_counts, counts_path, f"retired-{n_rows}-{checksum}")
    retained = append_once(history.filter(~is_expired), output_path, "kept")
    return retained, read_committed_rows(
        history.sparkSession, counts_path, HOURLY_COUNT_SCHEMA
    )
