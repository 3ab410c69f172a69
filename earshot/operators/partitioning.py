"""Repartitioning and skew handling for stages where partition size is a poor proxy for cost."""

import math
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.sources.locations import Location, materialize

STRIPE_ROWS = 256
# Rows take up to 100x more space in a sort or an aggregation than in a Parquet file.
SHARE_BYTES = 4 << 20
_SIZE_PROBES = 64
_SALTS = 16
# Spark's default minimum input split size.
_SPLIT_BYTES = 4 << 20


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits across all cores, before expensive per-row work.

    A scan with enough splits, which includes any large scan, is returned without a shuffle.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores)
        if 2 * rows.rdd.getNumPartitions() <= num_cores
        else rows
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Like ``spread``, but based on size: a small file's splits may all share one row group."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        rows.repartition(num_cores) if size_bytes < num_cores * _SPLIT_BYTES else rows
    )


def estimate_num_partitions(rows: DataFrame) -> int:
    """Return a partition count of one per ``SHARE_BYTES`` of input files, at least one per core.

    Long file lists are sampled, because each size lookup costs a round trip.
    """
    spark = rows.sparkSession
    files = sorted(rows.inputFiles())
    sample = files[:: len(files) // _SIZE_PROBES + 1]
    size_bytes = sum(
        Location(spark, unquote(file)).size() * len(files) / len(sample)
        for file in sample
    )
    return max(
        math.ceil(size_bytes / SHARE_BYTES), spark.sparkContext.defaultParallelism
    )


def repartition_by_keys(
    rows: DataFrame, *keys: Column | str, like: DataFrame | None = None
) -> DataFrame:
    """Repartition by the ``keys`` that the next step needs, keeping partitions small.

    Spark's own shuffles cap the partition count and coalesce partitions by compressed size, so
    memory per task grows with the input. Here the partition count scales instead, with the input
    files of ``rows`` or ``like``. Streams and small inputs are returned unchanged.
    """
    if rows.isStreaming:
        return rows
    num_partitions = estimate_num_partitions(rows if like is None else like)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_partitions, *keys) if num_partitions > num_cores else rows
    )


def fan_out(rows: DataFrame, *keys: str, at_least: int = 1) -> DataFrame:
    """Repartition by the ``keys`` that the next step shuffles on anyway, without coalescing.

    Adaptive query execution coalesces partitions by size in bytes, which leaves too little
    parallelism for a step that is expensive per input row.
    """
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(shuffle_partitions, at_least), *keys)


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: list[str], salted: bool = False
) -> DataFrame:
    """Left-join ``rows``, whose keys may be skewed, with a ``summary`` aggregated by those keys.

    Spark cannot split a skewed partition while one side still has the partitioning of its
    aggregation, so the summary is materialized first. Spark then knows its actual size, and either
    broadcasts it or shuffles both sides and splits the hot keys. Spark also skips skew handling if
    the next step groups by the keys; in that case, use ``salted`` to salt them by input partition.
    """
    if salted:
        rows = rows.withColumn("salt", F.spark_partition_id() % _SALTS)
        summary = summary.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1)))
        )
        keys = [*keys, "salt"]
    return rows.join(materialize(summary), keys, "left").drop("salt")


def find_skewed_keys(
    rows: DataFrame, keys: list[str], stripe_rows: int = STRIPE_ROWS
) -> DataFrame:
    """Return keys with over ``stripe_rows`` rows and their number of ``stripes`` (salt buckets)."""
    stripe_counts = rows.groupBy(*keys).agg(
        F.ceil(F.count("*") / stripe_rows).alias("stripes")
    )
    return materialize(stripe_counts.filter(F.col("stripes") > 1))


def striped_join(
    left: DataFrame, right: DataFrame, crowds: DataFrame, salt: Column | str
) -> DataFrame:
    """Run a salted many-to-many inner join that splits each skewed key across several tasks.

    ``crowds`` holds the skewed keys of ``left``, from ``find_skewed_keys``, and defines the join
    keys. Each left row goes to the stripe (salt bucket) that its ``salt`` hashes to, and each
    right row is replicated to all stripes of its key.
    """
    join_keys = crowds.drop("stripes").columns
    num_stripes = F.coalesce("stripes", F.lit(1))

    def with_stripe(rows: DataFrame, stripe: Column) -> DataFrame:
        return (
            rows.join(crowds, join_keys, "left")
            .withColumn("stripe", stripe)
            .drop("stripes")
        )

    salted_left = with_stripe(left, F.pmod(F.xxhash64(salt), num_stripes))
    replicated_right = with_stripe(
        right, F.explode_outer(F.sequence(F.lit(0), num_stripes - 1))
    )
    # Force a sort-merge join: the optimizer's size estimate ignores the replicated rows, so it
    # might otherwise broadcast them.
    joined = fan_out(salted_left, *join_keys, "stripe").join(
        replicated_right.hint("merge"), [*join_keys, "stripe"]
    )
    return joined.drop("stripe")
