"""Plans that measure occupancy and usage of zones, floors and sites."""

from pyspark.sql import DataFrame, SparkSession

from earshot.analytics import occupancy
from earshot.plans import _sql
from earshot.plans._inputs import load_fixes
from earshot.sources.tables import load

_PRESENCE_SPANS = f"""{_sql.FIXES},
spans AS (
    SELECT *, least(lead(t) OVER (PARTITION BY adv_addr ORDER BY t), t + 180000) AS until
    FROM fixes)"""


def zone_occupancy_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the beacons present in each zone at every minute boundary."""
    sniffers = load(spark, data_dir, "sniffers")
    return occupancy.count_zone_occupancy_by_minute(
        load_fixes(spark, data_dir), sniffers
    )


ZONE_OCCUPANCY_BY_MINUTE_SQL = f"""
WITH {_PRESENCE_SPANS}
SELECT zone_id, epoch_ms(m) AS as_of, count(*) AS n_beacons
FROM (SELECT *, unnest(range({_sql.floor_to_multiple("t", 60000)}, until, 60000)) AS m FROM spans)
JOIN sniffers USING (sniffer_addr)
WHERE m >= t AND zone_id IS NOT NULL GROUP BY ALL
"""


def site_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak concurrent beacon count per site and day, and when it was first reached."""
    sniffers = load(spark, data_dir, "sniffers")
    return occupancy.compute_daily_site_peaks(load_fixes(spark, data_dir), sniffers)


SITE_PEAK_OCCUPANCY_SQL = f"""
WITH {_PRESENCE_SPANS},
levels AS (
    SELECT site_id, epoch_ms(instant) AS instant,
           sum(sum(step)) OVER (PARTITION BY site_id ORDER BY instant)::BIGINT AS present
    FROM (
        SELECT site_id, unnest([t, until, {_sql.floor_to_multiple("until", 86400000)}]) AS instant,
               unnest([1, -1, 0]) AS step
        FROM spans JOIN sniffers USING (sniffer_addr))
    GROUP BY site_id, instant)
SELECT site_id, instant::DATE AS peak_date, max(present) AS peak_beacons,
       first(instant ORDER BY present DESC, instant) AS peak_time
FROM levels WHERE present > 0 GROUP BY ALL
"""


def space_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up presence time and distinct beacons by zone, floor and site, with a grand total."""
    return occupancy.compute_usage_rollup(
        load_fixes(spark, data_dir), load(spark, data_dir, "sniffers")
    )


SPACE_USAGE_ROLLUP_SQL = f"""
WITH {_sql.FIXES}
SELECT CASE grouping(site_id, floor_no, zone_id)
            WHEN 0 THEN 'zone' WHEN 1 THEN 'floor' WHEN 3 THEN 'site' ELSE 'all' END AS level,
       site_id, floor_no, zone_id, 10 * count(*) AS seconds_present,
       count(DISTINCT adv_addr) AS n_beacons,
       count(DISTINCT (adv_addr, epoch_ms(t)::DATE)) AS n_beacon_days
FROM fixes LEFT JOIN sniffers USING (sniffer_addr)
GROUP BY ROLLUP (site_id, floor_no, zone_id) HAVING count(*) > 0
"""
