"""Plans for monitoring and maintaining the sniffer network."""

from pyspark.sql import DataFrame, SparkSession

from earshot.analytics import network, scans
from earshot.plans import _sql
from earshot.plans._inputs import load_own_readings
from earshot.sources.tables import load


def sniffer_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sniffer's registry status, traffic, invalid RSSI count and clock skew."""
    return network.compute_sniffer_health(
        load(spark, data_dir, "readings"), load(spark, data_dir, "sniffers")
    )


SNIFFER_HEALTH_SQL = f"""
WITH {_sql.ARCHIVE},
once AS (SELECT reading_id, sniffer_addr, adv_addr, rssi, t, p, count(*) AS n FROM archive
         GROUP BY ALL)
SELECT sniffer_addr,
       CASE WHEN count(n) = 0 THEN 'silent' WHEN count(site_id) = 0 THEN 'unlisted'
            ELSE 'active' END AS status,
       coalesce(sum(n), 0)::BIGINT AS n_deliveries, count(n) AS n_readings,
       count(DISTINCT adv_addr) AS n_advertisers,
       count(*) FILTER (rssi NOT BETWEEN -120 AND -1) AS n_bad_rssi,
       epoch_ms(max(p)) AS last_published, quantile_disc(t - p, 0.5) AS skew_ms
FROM once FULL JOIN sniffers USING (sniffer_addr) GROUP BY sniffer_addr
"""


def sniffer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coverage overlap (Jaccard index) between pairs of sniffers in the same site."""
    return network.compute_sniffer_overlaps(
        load_own_readings(spark, data_dir), load(spark, data_dir, "sniffers")
    )


SNIFFER_OVERLAP_SQL = f"""
WITH {_sql.OWN_READINGS},
sightings AS (
    SELECT *, count(*) OVER (PARTITION BY sniffer_addr) AS total
    FROM (SELECT DISTINCT adv_addr, w, sniffer_addr, site_id
          FROM own JOIN sniffers USING (sniffer_addr)))
SELECT a.sniffer_addr AS sniffer_a, b.sniffer_addr AS sniffer_b, site_id, count(*) AS n_shared,
       count(*) / (max(a.total + b.total) - count(*)) AS overlap
FROM sightings a JOIN sightings b USING (adv_addr, w, site_id)
WHERE a.sniffer_addr < b.sniffer_addr GROUP BY ALL
"""


def sniffer_failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fixes that would be lost or reassigned if a sniffer failed, to plan redundancy."""
    return network.compute_failure_impact(load_own_readings(spark, data_dir))


SNIFFER_FAILURE_IMPACT_SQL = f"""
WITH {_sql.RANKINGS}
SELECT sniffer_addr, count(*) AS n_won, count(*) - count(backup) AS n_lost,
       count(backup) AS n_moved,
       first(backup ORDER BY n DESC, backup) FILTER (backup IS NOT NULL) AS main_backup
FROM (
    SELECT addrs[1] AS sniffer_addr, addrs[2] AS backup,
           count(*) OVER (PARTITION BY addrs[1], addrs[2]) AS n
    FROM rankings)
GROUP BY sniffer_addr
"""


def coverage_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate measured signal coverage on a 5-metre grid to find dead spots."""
    return scans.compute_grid_coverage(load(spark, data_dir, "survey_scans"))


COVERAGE_MAP_SQL = f"""
WITH {_sql.USABLE_SAMPLES},
best AS (
    SELECT scan_id, max(signal) AS signal
    FROM (SELECT scan_id, sniffer_addr, avg(rssi) AS signal FROM usable GROUP BY ALL) GROUP BY ALL)
SELECT site_id, floor_no, floor(x_m / 5)::BIGINT AS cell_x, floor(y_m / 5)::BIGINT AS cell_y,
       count(*) AS n_scans, count(*) - count(signal) AS n_unheard,
       median(signal) AS median_best_rssi
FROM survey_scans LEFT JOIN best USING (scan_id)
WHERE floor_no IS NOT NULL AND isfinite(x_m) AND isfinite(y_m) GROUP BY ALL
"""


def foreign_device_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize readings the device filter drops, including own devices with malformed addresses."""
    return network.summarize_foreign_devices(load(spark, data_dir, "readings"))


FOREIGN_DEVICE_CENSUS_SQL = f"""
WITH discarded AS (
    SELECT *, left(adv_addr, 8) AS adv_prefix,
           CASE WHEN starts_with(sniffer_addr, 'b8:27:eb:') THEN 'beacon'
                WHEN starts_with(adv_addr, '18:7a:93:') THEN 'sniffer' ELSE 'both' END AS cause
    FROM readings WHERE NOT ({_sql.IS_OWN}))
SELECT cause, adv_prefix, count(*) AS n_readings, count(DISTINCT adv_addr) AS n_devices,
       count(*) FILTER (starts_with(replace(lower(trim(adv_addr, ' ')), '-', ':'), '18:7a:93:')
                    AND starts_with(replace(lower(trim(sniffer_addr, ' ')), '-', ':'), 'b8:27:eb:'))
           AS n_recoverable,
       first(adv_constructor ORDER BY n DESC, adv_constructor) AS top_constructor
FROM (SELECT *, count(*) OVER (PARTITION BY cause, adv_prefix, adv_constructor) AS n FROM discarded)
GROUP BY cause, adv_prefix
"""
