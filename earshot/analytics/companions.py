"""Detect beacons with near-identical trajectories, such as two tags on one trolley."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.times import MINUTE_S, period_number
from earshot.operators import pairs
from earshot.operators.partitioning import find_skewed_keys
from earshot.sources.locations import materialize


def find_similar_trajectories(
    fixes: DataFrame,
    min_similarity: float = 0.5,
    min_trajectory_size: int = 10,
    num_bands: int = 32,
    hashes_per_band: int = 3,
) -> DataFrame:
    """Return beacon pairs whose trajectories have a high Jaccard ``similarity``.

    A trajectory is a set of (sniffer, minute) points. MinHash LSH generates the candidate pairs,
    so beacons that only share a busy location are rarely compared. Each candidate's similarity is
    then computed exactly. A pair with similarity ``s`` is missed with probability
    ``(1 - s ** hashes_per_band) ** num_bands``: by default 1.4% at 0.5, 0.04% at 0.6, and zero for
    identical trajectories.
    """
    point_cols = ["sniffer_addr", "minute"]
    minute = period_number("datetime", MINUTE_S).alias("minute")
    trajectories = materialize(
        fixes.select("adv_addr", "sniffer_addr", minute).distinct()
    )
    buckets = _lsh_band_buckets(
        trajectories.withColumn("spot", F.xxhash64(*point_cols)),
        num_bands,
        hashes_per_band,
    )
    buckets = materialize(buckets.filter(F.col("size") >= min_trajectory_size))
    size_filter = (
        F.least("a.size", "b.size") / F.greatest("a.size", "b.size") >= min_similarity
    )
    candidates = materialize(
        pairs.find_matching_pairs(
            buckets, find_skewed_keys(buckets, ["bucket"]), "adv_addr", size_filter
        )
        .select("a.adv_addr", "b.adv_addr", F.col("a.size") + F.col("b.size"))
        .toDF("adv_a", "adv_b", "both_sizes")
        .distinct()
    )
    similarity = F.count("*") / (F.col("both_sizes") - F.count("*"))
    return (
        candidates.join(trajectories.toDF("adv_a", *point_cols), "adv_a")
        .join(
            trajectories.toDF("adv_b", *point_cols).hint("merge"),
            ["adv_b", *point_cols],
        )
        .groupBy("adv_a", "adv_b", "both_sizes")
        .agg(similarity.alias("similarity"))
        .filter(F.col("similarity") >= min_similarity)
        .drop("both_sizes")
    )


def _lsh_band_buckets(
    trajectories: DataFrame, num_bands: int, hashes_per_band: int
) -> DataFrame:
    """Return the MinHash LSH ``bucket`` and the trajectory ``size`` for each beacon and band."""

    def bucket_sql(band: int) -> str:
        seeds = range(band * hashes_per_band, (band + 1) * hashes_per_band)
        return (
            f"xxhash64({', '.join(f'min(xxhash64(spot, {seed}))' for seed in seeds)})"
        )

    buckets = F.expr(
        f"array({', '.join(bucket_sql(band) for band in range(num_bands))})"
    )
    signatures = trajectories.groupBy("adv_addr").agg(
        F.count("*").alias("size"), buckets.alias("bucket")
    )
    return signatures.withColumn("bucket", F.explode_outer("bucket"))
