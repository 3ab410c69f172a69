"""Plans that derive tracks, stays and flows from the fix history."""

from pyspark.sql import DataFrame, SparkSession

from earshot.analytics import flows, tracks
from earshot.plans import _sql
from earshot.plans._inputs import load_fixes
from earshot.sources.tables import load


def beacon_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each beacon's stays at a sniffer, with first fix, last fix and dwell time."""
    return tracks.compute_stays(load_fixes(spark, data_dir))


BEACON_STAYS_SQL = f"""
WITH {_sql.STAYS}
SELECT adv_addr, epoch_ms(first_t) AS first_fix, epoch_ms(last_t) AS last_fix, sniffer_addr,
       n_fixes, (last_t - first_t) / 1000 + 10 AS dwell_s
FROM stays
"""


def debounced_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debounce each track, switching to a new sniffer only after three consecutive fixes there."""
    return tracks.debounce(load_fixes(spark, data_dir))


DEBOUNCED_TRACK_SQL = f"""
WITH {_sql.STEPS},
marked AS (
    SELECT *, NOT joined OR (stayed AND lag(stayed) OVER track) AS holds
    FROM (SELECT *, joined AND from_sniffer = sniffer_addr AS stayed FROM steps)
    WINDOW track AS (PARTITION BY adv_addr ORDER BY t))
SELECT adv_addr, epoch_ms(t) AS datetime, sniffer_addr,
       last_value(CASE WHEN holds THEN sniffer_addr END IGNORE NULLS)
           OVER (PARTITION BY adv_addr ORDER BY t) AS stable_sniffer
FROM marked
"""


def sniffer_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count beacon transitions per origin and destination sniffer."""
    return tracks.count_transitions(load_fixes(spark, data_dir))


SNIFFER_TRANSITIONS_SQL = f"""
WITH {_sql.STEPS}
SELECT from_sniffer, sniffer_addr AS to_sniffer, count(*) AS n_moves,
       count(DISTINCT adv_addr) AS n_beacons,
       count(*) / sum(count(*)) OVER (PARTITION BY from_sniffer) AS share
FROM steps WHERE joined AND from_sniffer <> sniffer_addr GROUP BY from_sniffer, sniffer_addr
"""


def sniffer_flapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count single-window flaps (A -> B -> A) per sniffer pair, a sign of poor placement."""
    return tracks.count_flaps(load_fixes(spark, data_dir))


SNIFFER_FLAPPING_SQL = f"""
WITH {_sql.FIXES}
SELECT sniffer_addr AS home_sniffer, rival_sniffer, count(*) AS n_flaps,
       count(DISTINCT adv_addr) AS n_beacons, count(*) / max(at_home) AS flap_rate
FROM (
    SELECT *, lead(sniffer_addr) OVER track AS rival_sniffer,
           count(*) OVER (PARTITION BY sniffer_addr) AS at_home
    FROM fixes WINDOW track AS (PARTITION BY adv_addr ORDER BY t)
    QUALIFY rival_sniffer <> sniffer_addr AND lead(sniffer_addr, 2) OVER track = sniffer_addr
        AND lead(t) OVER track = t + 10000 AND lead(t, 2) OVER track = t + 20000)
GROUP BY 1, 2
"""


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent three-zone routes per site."""
    return tracks.find_frequent_routes(
        load_fixes(spark, data_dir), load(spark, data_dir, "sniffers")
    )


FREQUENT_ROUTES_SQL = f"""
WITH {_sql.FIXES},
zoned AS (
    SELECT adv_addr, t, site_id, zone_id, lag(zone_id) OVER track AS zone_before,
           coalesce(t - lag(t) OVER track >= 180000 OR site_id <> lag(site_id) OVER track, true)
               AS opens
    FROM fixes JOIN sniffers USING (sniffer_addr) WHERE zone_id IS NOT NULL
    WINDOW track AS (PARTITION BY adv_addr ORDER BY t)),
trips AS (
    SELECT adv_addr, site_id, lag(zone_id, 2) OVER walk AS zone_1, lag(zone_id) OVER walk AS zone_2,
           zone_id AS zone_3
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY adv_addr ORDER BY t) AS piece
        FROM zoned WHERE opens OR zone_id <> zone_before)
    WINDOW walk AS (PARTITION BY adv_addr, piece ORDER BY t))
SELECT site_id,
       row_number() OVER (PARTITION BY site_id ORDER BY count(*) DESC, zone_1, zone_2, zone_3)::INT
           AS route_rank,
       zone_1, zone_2, zone_3, count(*) AS n_trips, count(DISTINCT adv_addr) AS n_beacons
FROM trips WHERE zone_1 IS NOT NULL GROUP BY site_id, zone_1, zone_2, zone_3
QUALIFY route_rank <= 10
"""


def sniffer_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sniffers by centrality in the beacon transition graph to identify hubs."""
    return flows.flow_rank(load_fixes(spark, data_dir))


def exit_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest typical time from each sniffer to an entrance along observed paths."""
    sniffers = load(spark, data_dir, "sniffers")
    return flows.compute_times_to_exit(
        flows.build_walkway_graph(load_fixes(spark, data_dir), sniffers), sniffers
    )
