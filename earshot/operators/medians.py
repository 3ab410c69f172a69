"""Exact medians of high-cardinality integer columns, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.sources.locations import materialize

_BAND_BITS = 8


def lower_median(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: Column | int = 1
) -> DataFrame:
    """Compute the ``median`` and count (``n_values``) of the non-null values per key.

    An even count gives the lower middle value, and each row counts ``weight`` times. A histogram
    with buckets of width 256 locates the bucket containing the median. A second pass over ``df``
    counts only the values in that bucket, so no task holds all values of a key.
    """
    bucketed = df.dropna(subset=value_col).withColumn(
        "band", F.shiftright(value_col, _BAND_BITS)
    )
    weighted_count = F.sum(F.lit(weight)).alias("n")
    key_window = Window.partitionBy(*keys)
    median_rank = F.shiftright(F.col("n_values") + 1, 1)
    median_buckets = materialize(
        bucketed.groupBy(*keys, "band")
        .agg(weighted_count)
        .withColumns(
            {
                "n_below": F.sum("n").over(key_window.orderBy("band")) - F.col("n"),
                "n_values": F.sum("n").over(key_window),
            }
        )
        .withColumn("place", median_rank - F.col("n_below"))
        .filter(F.col("place").between(1, F.col("n")))
        .select(*keys, "band", "place", "n_values")
    )
    cumulative_count = F.sum("n").over(key_window.orderBy(value_col))
    return (
        bucketed.join(median_buckets, [*keys, "band"])
        .groupBy(*keys, "place", "n_values", value_col)
        .agg(weighted_count)
        .withColumn("reached", cumulative_count >= F.col("place"))
        .filter("reached")
        .groupBy(*keys)
        .agg(F.min(value_col).alias("median"), F.max("n_values").alias("n_values"))
    )
