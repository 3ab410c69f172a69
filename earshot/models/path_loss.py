"""Per-site log-distance path loss model for converting RSSI to distance in metres."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.analytics.scans import explode_usable_samples
from earshot.functions.values import has_finite_coordinates


def fit_path_loss(
    scans: DataFrame, sniffers: DataFrame, min_points: int = 10
) -> DataFrame:
    """Per site, fit ``rssi = rssi_at_1m - 10 * exponent * log10(metres)`` by least squares.

    Only samples from sniffers on the same floor as the scan are used. Holdout scans are excluded
    from the fit and used for ``test_rmse``. Both are computed from moments in a single pass.
    """
    join_keys = ["sniffer_addr", "site_id", "floor_no"]
    anchors = sniffers.filter(has_finite_coordinates()).select(
        *join_keys, F.struct("x_m", "y_m").alias("at")
    )
    distance = F.hypot(F.col("x_m") - F.col("at.x_m"), F.col("y_m") - F.col("at.y_m"))
    samples = (
        explode_usable_samples(scans.filter(has_finite_coordinates()))
        .join(anchors, join_keys)
        .withColumn("fade", -10 * F.log10(F.greatest(distance, F.lit(1.0))))
    )

    def train_col(name: str) -> Column:
        return F.when(~F.col("holdout"), F.col(name))

    def test_col(name: str) -> Column:
        return F.when(F.col("holdout"), F.col(name))

    slope = F.regr_slope(train_col("rssi"), train_col("fade"))
    intercept = F.regr_intercept(train_col("rssi"), train_col("fade"))
    bias = F.avg(test_col("rssi")) - intercept - slope * F.avg(test_col("fade"))
    residual_variance = (
        F.var_pop(test_col("rssi"))
        - 2 * slope * F.covar_pop(test_col("rssi"), test_col("fade"))
        + slope**2 * F.var_pop(test_col("fade"))
    )
    site_fits = samples.groupBy("site_id").agg(
        F.count(train_col("rssi")).alias("n_train"),
        intercept.alias("rssi_at_1m"),
        slope.alias("exponent"),
        F.count(test_col("rssi")).alias("n_test"),
        F.sqrt(bias**2 + F.abs(residual_variance)).alias("test_rmse"),
        (F.min(train_col("fade")) < F.max(train_col("fade"))).alias("varies"),
    )
    return site_fits.filter((F.col("n_train") >= min_points) & F.col("varies")).drop(
        "varies"
    )
