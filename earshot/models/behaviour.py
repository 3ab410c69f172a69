"""Clustering of beacons by how often they appear and how much they move."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.analytics import tracks
from earshot.functions.times import utc_date
from earshot.rules import DEFAULT_RULES, Rules
from earshot.sources.locations import materialize


def build_beacon_profiles(fixes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each beacon's fix, sniffer and UTC date counts, and its moves per fix."""
    return (
        tracks.with_adjacent_fixes(fixes, rules, previous=-1)
        .groupBy("slice", "adv_addr", "sniffer_addr", utc_date("datetime").alias("day"))
        .agg(
            F.count("*").alias("n_fixes"), F.count_if(tracks.is_move()).alias("n_moves")
        )
        .groupBy("adv_addr")
        .agg(
            F.sum("n_fixes").alias("n_fixes"),
            F.count_distinct("sniffer_addr").alias("n_sniffers"),
            F.count_distinct("day").alias("n_days"),
            (F.sum("n_moves") / F.sum("n_fixes")).alias("move_rate"),
        )
    )


def with_cluster(profiles: DataFrame, n_clusters: int = 4, seed: int = 7) -> DataFrame:
    """Add a ``cluster`` column, using k-means on the standardised log counts and move rate."""
    log_counts = (F.log(name) for name in ("n_fixes", "n_sniffers", "n_days"))
    unscaled = materialize(profiles).withColumn(
        "raw", array_to_vector(F.array(*log_counts, "move_rate"))
    )
    if unscaled.isEmpty():
        return unscaled.select(*profiles.columns, F.lit(0).alias("cluster"))
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True)
    scaled = scaler.fit(unscaled).transform(unscaled)
    # The default block solver fails if there are fewer distinct profiles than clusters.
    k_means = KMeans(k=n_clusters, seed=seed, maxIter=100, tol=0.02, solver="row")
    clustered = k_means.fit(scaled).transform(scaled)
    return clustered.select(*profiles.columns, F.col("prediction").alias("cluster"))
