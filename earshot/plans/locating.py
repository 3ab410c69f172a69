"""Plans that compute sniffer scores and position fixes from archived readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.times import to_epoch_seconds
from earshot.operators import admission, decode
from earshot.operators import locate as locating
from earshot.plans import _sql
from earshot.plans._inputs import load_messages, load_own_readings
from earshot.sources.tables import load

_SELECT_FIXES = (
    "SELECT adv_addr, sniffer_addr, epoch_ms(w + 9999) AS datetime FROM winners"
)


def locate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw messages and return each beacon's nearest sniffer per window."""
    readings = decode.accepted(decode.decode_messages(load_messages(spark, data_dir)))
    return locating.locate(admission.filter_own_readings(readings))


LOCATE_SQL = f"WITH {_sql.MESSAGES}, {_sql.own('decoded')}, {_sql.winners('own')} {_SELECT_FIXES}"


def locate_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each beacon's nearest sniffer per window by mean RSSI of the archived readings."""
    return locating.locate(load_own_readings(spark, data_dir), "mean")


LOCATE_MEAN_SQL = f"WITH {_sql.OWN_READINGS}, {_sql.winners('own')} {_SELECT_FIXES}"


def locate_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each beacon's nearest sniffer per window by median RSSI, for outlier robustness."""
    return locating.locate(load_own_readings(spark, data_dir), "median")


LOCATE_MEDIAN_SQL = (
    f"WITH {_sql.OWN_READINGS}, {_sql.winners('own', 'median(rssi)')} {_SELECT_FIXES}"
)


def group_by_beacon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the input readings of each fix into one record per beacon and window."""
    return locating.collect_readings_by_beacon(load_own_readings(spark, data_dir))


GROUP_BY_BEACON_SQL = f"""
WITH {_sql.OWN_READINGS}
SELECT adv_addr, epoch_ms(w) AS window_start, count(*) AS n_readings,
       list(struct_pack(event_time := epoch_ms(t), sniffer_addr, rssi)
            ORDER BY t, sniffer_addr, rssi) AS heard
FROM own GROUP BY adv_addr, w
"""


def sniffer_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the RSSI values per beacon, window and sniffer."""
    return locating.collect_rssi_by_sniffer(load_own_readings(spark, data_dir))


def _per_sniffer_sql(aggregates: str) -> str:
    return f"""
    WITH {_sql.OWN_READINGS}
    SELECT adv_addr, epoch_ms(w) AS window_start, sniffer_addr, {aggregates}
    FROM own GROUP BY adv_addr, w, sniffer_addr
    """


SNIFFER_SAMPLES_SQL = _per_sniffer_sql(
    "list(rssi::DOUBLE ORDER BY rssi) AS rssi_values"
)


def _select_sniffer_columns(scores: DataFrame, *value_cols: str) -> DataFrame:
    window_start = F.col("window.start").alias("window_start")
    return scores.select("adv_addr", window_start, "sniffer_addr", *value_cols)


def sniffer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sniffer per beacon and window by mean, median and legacy median RSSI."""
    scores = locating.score_with_all_methods(load_own_readings(spark, data_dir))
    return _select_sniffer_columns(
        scores, "n_readings", "mean_rssi", "median_rssi", "legacy_median_rssi"
    )


SNIFFER_SCORES_SQL = _per_sniffer_sql(
    "count(*) AS n_readings, avg(rssi) AS mean_rssi, median(rssi) AS median_rssi, "
    f"{_sql.LEGACY_MEDIAN} AS legacy_median_rssi"
)


def mean_rssi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean RSSI score per beacon, window and sniffer."""
    return _select_sniffer_columns(
        locating.sniffer_scores(load_own_readings(spark, data_dir)), "score"
    )


MEAN_RSSI_SQL = _per_sniffer_sql("avg(rssi) AS score")


def median_rssi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median RSSI score per beacon, window and sniffer."""
    scores = locating.sniffer_scores(load_own_readings(spark, data_dir), "median")
    return _select_sniffer_columns(scores, "score")


MEDIAN_RSSI_SQL = _per_sniffer_sql("median(rssi) AS score")


def strongest_sniffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fix with its top score and reading count."""
    return locating.select_strongest_sniffer(
        locating.sniffer_scores(load_own_readings(spark, data_dir))
    )


STRONGEST_SNIFFER_SQL = f"""
WITH {_sql.OWN_READINGS}, {_sql.winners("own")}
SELECT epoch_ms(w + 9999) AS datetime, adv_addr, sniffer_addr, score, n_readings FROM winners
"""


def fix_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each reading to the beacon and timestamp of the fix it contributes to."""
    fix_time = locating.fix_time(admission.window_end()).alias("datetime")
    return load_own_readings(spark, data_dir).select("reading_id", "adv_addr", fix_time)


FIX_TIMESTAMP_SQL = f"""
WITH {_sql.OWN_READINGS} SELECT reading_id, adv_addr, epoch_ms(w + 9999) AS datetime FROM own
"""


def history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fix history with timestamps as fractional epoch seconds for a warehouse loader."""
    epoch_seconds = to_epoch_seconds("datetime").cast("double").alias("datetime")
    return load(spark, data_dir, "fix_history").select(
        "adv_addr", "sniffer_addr", epoch_seconds
    )


HISTORY_ROWS_SQL = """
SELECT adv_addr, sniffer_addr, epoch_ms(datetime) / 1000 AS datetime FROM fix_history
"""
