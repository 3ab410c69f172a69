"""Plans that measure fix quality and evaluate ways to improve it."""

from pyspark.sql import DataFrame, SparkSession

from earshot.analytics import quality, scans
from earshot.plans import _sql
from earshot.plans._inputs import load_own_readings
from earshot.sources.tables import load


def method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fixes produced by the mean, median and legacy median scoring methods."""
    return quality.compare_methods(load_own_readings(spark, data_dir))


METHOD_COMPARISON_SQL = f"""
WITH {_sql.OWN_READINGS}, {_sql.winners("own", name="a")},
{_sql.winners("own", "median(rssi)", "b")}, {_sql.winners("own", _sql.LEGACY_MEDIAN, "c")}
SELECT adv_addr, epoch_ms(w + 9999) AS datetime, a.sniffer_addr AS mean_sniffer,
       b.sniffer_addr AS median_sniffer, c.sniffer_addr AS legacy_sniffer,
       mean_sniffer = median_sniffer AND median_sniffer = legacy_sniffer AS all_agree
FROM a JOIN b USING (adv_addr, w) JOIN c USING (adv_addr, w)
"""


def fix_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fix with its score, runner-up sniffer and margin as a measure of confidence."""
    return quality.locate_with_margin(load_own_readings(spark, data_dir))


FIX_CONFIDENCE_SQL = f"""
WITH {_sql.RANKINGS}
SELECT adv_addr, epoch_ms(w + 9999) AS datetime, addrs[1] AS sniffer_addr, scores[1] AS score,
       addrs[2] AS runner_up, scores[1] - scores[2] AS margin_db, len(addrs) AS n_sniffers,
       n_readings
FROM rankings
"""


def late_data_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fixes that streaming missed or got wrong by dropping late or future-dated readings."""
    return quality.find_late_corrections(load_own_readings(spark, data_dir))


LATE_DATA_CORRECTIONS_SQL = f"""
WITH {_sql.OWN_READINGS}, {_sql.KEPT},
{_sql.winners("own", name="whole")}, {_sql.winners("kept", name="live")}
SELECT adv_addr, epoch_ms(w + 9999) AS datetime, live.sniffer_addr AS live_sniffer,
       whole.sniffer_addr AS full_sniffer,
       whole.n_readings - coalesce(live.n_readings, 0) AS n_discarded
FROM whole LEFT JOIN live USING (adv_addr, w)
WHERE live_sniffer IS DISTINCT FROM full_sniffer
"""


def grace_period_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missed and wrong fixes for grace periods up to an hour, to weigh latency vs accuracy."""
    return quality.sweep_grace_periods(load_own_readings(spark, data_dir))


GRACE_PERIOD_SWEEP_SQL = f"WITH {_sql.OWN_READINGS}, {_sql.winners('own')} " + " UNION ALL ".join(
    f"""(
    WITH kept AS (FROM own WHERE p IS NULL OR (t <= p + 10000 AND p < w + {10 + grace_s} * 1000)),
    {_sql.winners("kept", name="live")}
    SELECT {grace_s} AS grace_s,
           (SELECT count(*) FROM own) - (SELECT count(*) FROM kept) AS n_discarded,
           count(live.score) AS n_fixes, count(*) - count(live.score) AS n_missed,
           count(*) FILTER (live.sniffer_addr <> winners.sniffer_addr) AS n_wrong
    FROM winners LEFT JOIN live USING (adv_addr, w)
    )""" for grace_s in (0, 10, 60, 600, 3_600)
)


def locate_clock_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute fixes after correcting event times for sniffer clock skew."""
    return quality.locate_with_skew_correction(load_own_readings(spark, data_dir))


LOCATE_CLOCK_CORRECTED_SQL = f"""
WITH {_sql.OWN_READINGS},
skews AS (
    SELECT sniffer_addr, quantile_disc(t - p, 0.5) AS skew FROM own
    GROUP BY ALL HAVING abs(skew) > 5000),
shifted AS (
    SELECT adv_addr, sniffer_addr, rssi, skew,
           {_sql.floor_to_multiple("(t - coalesce(skew, 0))", 10000)} AS w
    FROM own LEFT JOIN skews USING (sniffer_addr)),
{_sql.winners("shifted")}
SELECT adv_addr, epoch_ms(w + 9999) AS datetime, sniffer_addr, n_corrected
FROM winners
JOIN (SELECT adv_addr, w, count(skew) AS n_corrected FROM shifted GROUP BY ALL) USING (adv_addr, w)
"""


def window_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fixes and sniffer switches for 5, 10, 30 and 60-second windows, to tune the length."""
    return quality.sweep_window_lengths(load_own_readings(spark, data_dir))


WINDOW_LENGTH_SWEEP_SQL = f"WITH {_sql.OWN_READINGS} " + " UNION ALL ".join(f"""(
    WITH cut AS (SELECT * REPLACE ({_sql.floor_to_multiple("t", window_s * 1000)} AS w) FROM own),
    {_sql.winners("cut")}
    SELECT {window_s} AS window_s, count(*) AS n_fixes,
           count(*) FILTER (f.n_readings = 1) AS n_single_reading, count(b.w) AS n_adjacent,
           count(*) FILTER (b.sniffer_addr <> f.sniffer_addr) AS n_switches
    FROM winners f LEFT JOIN winners b ON b.adv_addr = f.adv_addr AND b.w = f.w - {window_s * 1000}
    )""" for window_s in (5, 10, 30, 60))


def cloned_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find beacon addresses seen at multiple sites in one window, whose fixes are unreliable."""
    sniffers = load(spark, data_dir, "sniffers")
    return quality.find_cloned_addresses(load_own_readings(spark, data_dir), sniffers)


CLONED_ADDRESSES_SQL = f"""
WITH {_sql.OWN_READINGS}
SELECT adv_addr, count(*) AS n_windows, count(*) FILTER (n > 1) AS n_clashes, max(n) AS max_sites,
       epoch_ms(min(w) FILTER (n > 1)) AS first_clash, epoch_ms(max(w) FILTER (n > 1)) AS last_clash
FROM (
    SELECT adv_addr, w, count(DISTINCT site_id) AS n
    FROM own JOIN sniffers USING (sniffer_addr) GROUP BY ALL)
GROUP BY adv_addr HAVING n_clashes > 0
"""


def weak_beacons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find beacons with RSSI well below the per-sniffer average, a sign of a failing battery."""
    return quality.find_weak_beacons(load_own_readings(spark, data_dir))


WEAK_BEACONS_SQL = f"""
WITH {_sql.OWN_READINGS}, {_sql.winners("own WHERE rssi BETWEEN -120 AND -1")}
SELECT adv_addr, count(*) AS n_fixes, count(*) FILTER (round(deficit, 6) > 8) AS n_weak,
       avg(score) AS mean_score
FROM (SELECT *, avg(score) OVER (PARTITION BY sniffer_addr) - score AS deficit FROM winners)
GROUP BY adv_addr HAVING n_fixes >= 6 AND 2 * n_weak > n_fixes
"""


def locate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the strongest sniffer is in the true zone, per site and scoring method."""
    sniffers = load(spark, data_dir, "sniffers")
    return scans.compute_zone_accuracy(load(spark, data_dir, "survey_scans"), sniffers)


LOCATE_ACCURACY_SQL = f"""
WITH {_sql.USABLE_SAMPLES},
scores AS (
    SELECT scan_id, sniffer_addr, 'mean' AS method, avg(rssi) AS score FROM usable GROUP BY ALL
    UNION ALL SELECT scan_id, sniffer_addr, 'median', median(rssi) FROM usable GROUP BY ALL),
winners AS (
    SELECT * FROM scores
    QUALIFY row_number() OVER (PARTITION BY scan_id, method ORDER BY score DESC, sniffer_addr) = 1)
SELECT c.site_id, method, count(*) AS n_scans, count(*) FILTER (s.zone_id = c.zone_id) AS n_correct,
       count(*) FILTER (s.zone_id IS NULL) AS n_unknown, n_correct / n_scans AS accuracy
FROM winners JOIN survey_scans c USING (scan_id) LEFT JOIN sniffers s USING (sniffer_addr)
WHERE c.zone_id IS NOT NULL GROUP BY c.site_id, method
"""
