"""Model-based queries for positions, tracks and forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.models import (
    behaviour,
    best_track,
    coordinates,
    fingerprints,
    forecast,
    gains,
    next_sniffer,
    path_loss,
    placement,
    unusual,
)
from earshot.plans import _sql
from earshot.plans._inputs import load_fixes, load_own_readings
from earshot.sources.tables import load


def weighted_centroid_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate floor-plan coordinates per beacon and window as a weighted centroid of sniffers."""
    sniffers = load(spark, data_dir, "sniffers")
    return coordinates.compute_weighted_centroids(
        load_own_readings(spark, data_dir), sniffers
    )


WEIGHTED_CENTROID_POSITION_SQL = f"""
WITH {_sql.OWN_READINGS}
SELECT adv_addr, epoch_ms(w + 9999) AS datetime, site_id,
       first(floor_no ORDER BY m DESC, sniffer_addr) AS floor_no,
       weighted_avg(x_m, 10 ^ (m / 20)) AS x_m, weighted_avg(y_m, 10 ^ (m / 20)) AS y_m,
       count(*) AS n_sniffers
FROM (SELECT adv_addr, w, sniffer_addr, avg(rssi) AS m FROM own WHERE rssi BETWEEN -120 AND -1
      GROUP BY ALL)
JOIN (FROM sniffers WHERE isfinite(x_m) AND isfinite(y_m)) USING (sniffer_addr)
GROUP BY adv_addr, w, site_id
"""


def trilaterate_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trilaterate coordinates per beacon and window from the ranges to three or more sniffers."""
    return coordinates.trilaterate(
        load_own_readings(spark, data_dir),
        load(spark, data_dir, "sniffers"),
        load(spark, data_dir, "beacon_makers"),
    )


def most_likely_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each beacon's most likely track across all windows, not per window independently."""
    return best_track.compute_best_tracks(load_own_readings(spark, data_dir))


def sniffer_gain_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sniffer's gain relative to its neighbours, as unequal gains bias every fix."""
    return gains.calibrate_gains(
        load_own_readings(spark, data_dir), load(spark, data_dir, "sniffers")
    )


def sniffer_self_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate unregistered or unpositioned sniffers, and find the registered ones they replaced."""
    readings = load(spark, data_dir, "readings")
    return placement.estimate_sniffer_positions(
        readings, load(spark, data_dir, "sniffers")
    )


def path_loss_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a path loss model per site, and report its error on the held-out scans."""
    scans = load(spark, data_dir, "survey_scans")
    return path_loss.fit_path_loss(scans, load(spark, data_dir, "sniffers"))


PATH_LOSS_MODEL_SQL = f"""
WITH {_sql.USABLE_SAMPLES},
points AS (
    SELECT site_id, holdout, rssi,
           -10 * log10(greatest(sqrt((c.x_m - s.x_m) ^ 2 + (c.y_m - s.y_m) ^ 2), 1)) AS fade
    FROM usable JOIN survey_scans c USING (scan_id)
    JOIN sniffers s USING (sniffer_addr, site_id, floor_no)
    WHERE isfinite(c.x_m + c.y_m + s.x_m + s.y_m)),
fits AS (
    SELECT site_id, count(*) AS n_train, regr_intercept(rssi, fade) AS rssi_at_1m,
           regr_slope(rssi, fade) AS exponent
    FROM points WHERE NOT holdout
    GROUP BY site_id HAVING n_train >= 10 AND count(DISTINCT fade) > 1)
SELECT fits.*, count(rssi) AS n_test,
       sqrt(avg((rssi - rssi_at_1m - exponent * fade) ^ 2)) AS test_rmse
FROM fits LEFT JOIN (FROM points WHERE holdout) USING (site_id) GROUP BY ALL
"""


def _load_train_test_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    scans = load(spark, data_dir, "survey_scans")
    return scans.filter(~F.col("holdout")), scans.filter(F.col("holdout"))


def zone_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on signal fingerprints, and predict zones for the held-out scans."""
    return fingerprints.predict_zones(*_load_train_test_split(spark, data_dir))


def fingerprint_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on signal fingerprints, and predict coordinates for the held-out scans."""
    return fingerprints.predict_positions(*_load_train_test_split(spark, data_dir))


def next_sniffer_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict a beacon's next sniffer, and backtest it on the last two days."""
    return next_sniffer.backtest(load(spark, data_dir, "fix_history"))


def occupancy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each site's hourly beacon count for the last complete day, alongside the actuals."""
    history = load(spark, data_dir, "fix_history")
    return forecast.backtest(history, load(spark, data_dir, "sniffers"))


def beacon_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster beacons into four groups by how often they appear and how much they move."""
    return behaviour.with_cluster(
        behaviour.build_beacon_profiles(load_fixes(spark, data_dir))
    )


def unusual_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days that are anomalous for a holder and suggest a lost, stolen or misused beacon."""
    return unusual.flag_unusual_holder_days(
        load_fixes(spark, data_dir),
        load(spark, data_dir, "sniffers"),
        load(spark, data_dir, "beacon_loans"),
    )
