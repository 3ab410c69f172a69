"""Streaming plans. Each replays archived input in arrival order and returns the output table."""

from pyspark.sql import DataFrame, SparkSession

from earshot.plans import _sql
from earshot.sources.tables import load
from earshot.streaming.events import PresenceEventJob
from earshot.streaming.job import StreamJob
from earshot.streaming.monitoring import IngestMetricsJob, SnifferSilenceJob
from earshot.streaming.replay import Replay
from earshot.streaming.signals import (
    DeduplicatedLocateJob,
    SlidingLocateJob,
    SmoothedRssiJob,
)
from earshot.streaming.visits import VisitJob
from earshot.streaming.zones import (
    EncounterJob,
    RestrictedZoneAlertJob,
    ZoneHeadcountJob,
)

_PUBLISHED_READINGS = (
    f"{_sql.ARCHIVE}, {_sql.own('(FROM archive WHERE p IS NOT NULL)')}"
)
_FIXES_WITH_COUNTS = """
SELECT adv_addr, epoch_ms(w + 9999) AS datetime, sniffer_addr, n_readings FROM winners"""


def _run_replay(
    replay: Replay, job_type: type[StreamJob], *lookup_dfs: DataFrame, **options
) -> DataFrame:
    job = job_type(
        replay.stream, *lookup_dfs, **replay.paths("table", "checkpoint"), **options
    )
    replay.feed(job)
    return job.result()


def _replay_readings(
    spark: SparkSession, data_dir: str, job_type: type[StreamJob]
) -> DataFrame:
    return _run_replay(
        Replay(load(spark, data_dir, "readings"), "publish_time"), job_type
    )


def _replay_history(
    spark: SparkSession, data_dir: str, job_type: type[StreamJob], *lookup_names: str
) -> DataFrame:
    replay = Replay(load(spark, data_dir, "fix_history"), "seq")
    lookup_dfs = (load(spark, data_dir, name) for name in lookup_names)
    # Partition by day: a replayed batch spans days, so hourly partitions would create small files.
    return _run_replay(replay, job_type, *lookup_dfs, period_hours=24)


def stream_deduplicated_locate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream fixes, deduplicating redelivered readings so that retries do not bias the mean."""
    return _replay_readings(spark, data_dir, DeduplicatedLocateJob)


STREAM_DEDUPLICATED_LOCATE_SQL = f"""
WITH {_PUBLISHED_READINGS}, {_sql.KEPT}, {_sql.winners("(SELECT DISTINCT * FROM kept)")} {_FIXES_WITH_COUNTS}
"""


def stream_sliding_locate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream fixes over a 30-second window sliding every 10 seconds, for more stable positions."""
    return _replay_readings(spark, data_dir, SlidingLocateJob)


STREAM_SLIDING_LOCATE_SQL = f"""
WITH {_PUBLISHED_READINGS},
spread AS (
    SELECT adv_addr, sniffer_addr, rssi, unnest([w, w + 10000, w + 20000]) AS w
    FROM own WHERE t BETWEEN p - 20000 AND p + 10000),
{_sql.winners("spread")} {_FIXES_WITH_COUNTS}
"""


def stream_smoothed_rssi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream exponentially smoothed RSSI per beacon and sniffer to reduce noise from fading."""
    return _replay_readings(spark, data_dir, SmoothedRssiJob)


STREAM_SMOOTHED_RSSI_SQL = f"""
WITH {_PUBLISHED_READINGS}, {_sql.KEPT},
means AS (
    SELECT adv_addr, sniffer_addr, w, avg(rssi) AS mean_rssi,
           w - lag(w) OVER (PARTITION BY adv_addr, sniffer_addr ORDER BY w) >= 180000 AS afresh
    FROM kept GROUP BY adv_addr, sniffer_addr, w),
runs AS (
    SELECT *, count(*) FILTER (afresh) OVER (PARTITION BY adv_addr, sniffer_addr ORDER BY w) AS run
    FROM means)
SELECT adv_addr, sniffer_addr, epoch_ms(w) AS window_start, mean_rssi,
       list_reduce(list(mean_rssi) OVER (PARTITION BY adv_addr, sniffer_addr, run ORDER BY w),
                   lambda level, mean: 0.3 * mean + 0.7 * level) AS smoothed_rssi
FROM runs
"""


def stream_sniffer_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sniffers that publish nothing for over two hours, and record when they resume."""
    return _replay_readings(spark, data_dir, SnifferSilenceJob)


STREAM_SNIFFER_SILENCE_SQL = f"""
WITH {_sql.ARCHIVE}
SELECT sniffer_addr, epoch_ms(p) AS silent_from, epoch_ms(lead(p) OVER reports) AS resumed_at
FROM archive WHERE p IS NOT NULL AND starts_with(sniffer_addr, 'b8:27:eb:')
WINDOW reports AS (PARTITION BY sniffer_addr ORDER BY p)
QUALIFY coalesce(lead(p) OVER reports, max(p) OVER ()) - p > 7200000
"""


def stream_ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw messages per minute by outcome: undecodable, foreign, future, late or accepted."""
    replay = Replay(load(spark, data_dir, "sniffer_messages"), "publish_time")
    return _run_replay(replay, IngestMetricsJob)


STREAM_INGEST_METRICS_SQL = f"""
WITH {_sql.MESSAGES},
judged AS (
    SELECT *, reason IS NULL AND {_sql.IS_OWN} AS is_own, {_sql.floor_to_multiple("t", 10000)} AS w
    FROM parsed)
SELECT epoch_ms({_sql.floor_to_multiple("p", 60000)}) AS minute_start, count(*) AS n_messages,
       count(reason) AS n_undecodable, count(*) FILTER (reason IS NULL AND NOT is_own) AS n_foreign,
       count(*) FILTER (is_own AND t > p + 10000) AS n_future,
       count(*) FILTER (is_own AND p >= w + 20000) AS n_late,
       count(*) FILTER (is_own AND NOT {_sql.IS_DISCARDED}) AS n_accepted
FROM judged GROUP BY 1
"""


def stream_presence_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream insert, update and expire events for the latest-position store."""
    return _replay_history(spark, data_dir, PresenceEventJob)


STREAM_PRESENCE_EVENTS_SQL = f"""
WITH {_sql.ACCEPTED}
SELECT adv_addr, epoch_ms(t) AS event_time,
       if(t - previous_t < 180000, 'update', 'insert') AS event,
       if(event = 'update', from_sniffer, NULL) AS from_sniffer, sniffer_addr AS to_sniffer
FROM accepted
UNION ALL
SELECT adv_addr, epoch_ms(t + 180000), 'expire', sniffer_addr, NULL FROM accepted
WHERE coalesce(next_t, (SELECT max(t) FROM accepted)) >= t + 180000
"""


def stream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each beacon's fixes into visits, with their entry and exit sniffers."""
    return _replay_history(spark, data_dir, VisitJob)


STREAM_VISITS_SQL = f"""
WITH {_sql.STEPS}
SELECT adv_addr, epoch_ms(min(t)) AS first_seen, epoch_ms(max(t)) AS last_seen,
       arg_min(sniffer_addr, t) AS entry_sniffer, arg_max(sniffer_addr, t) AS exit_sniffer,
       count(*) AS n_fixes, count(DISTINCT sniffer_addr) AS n_sniffers
FROM (
    SELECT *, count(*) FILTER (NOT joined) OVER (PARTITION BY adv_addr ORDER BY t) AS visit
    FROM steps)
GROUP BY adv_addr, visit
"""


def stream_zone_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct beacons per zone and minute for a live dashboard."""
    return _replay_history(spark, data_dir, ZoneHeadcountJob, "sniffers")


STREAM_ZONE_HEADCOUNT_SQL = f"""
WITH {_sql.FIXES}
SELECT zone_id, epoch_ms({_sql.floor_to_multiple("t", 60000)}) AS minute_start,
       count(DISTINCT adv_addr) AS n_beacons, count(*) AS n_fixes
FROM fixes JOIN sniffers USING (sniffer_addr) WHERE zone_id IS NOT NULL GROUP BY ALL
"""


def stream_restricted_zone_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a beacon that is not on loan to staff is located in a restricted zone."""
    return _replay_history(
        spark, data_dir, RestrictedZoneAlertJob, "sniffers", "beacon_loans"
    )


STREAM_RESTRICTED_ZONE_ALERTS_SQL = f"""
WITH {_sql.FIXES}
SELECT adv_addr, sniffer_addr, epoch_ms({_sql.floor_to_multiple("t", 60000)}) AS minute_start,
       epoch_ms(min(t)) AS first_fix, count(*) AS n_fixes
FROM fixes f JOIN sniffers USING (sniffer_addr)
WHERE lower(trim(zone_kind, ' ')) = 'restricted' AND NOT EXISTS (
    FROM beacon_loans l WHERE lower(trim(holder_kind, ' ')) = 'staff' AND {_sql.LOAN_COVERS_FIX})
GROUP BY ALL
"""


def stream_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect pairs of beacons located at the same sniffer within 30 seconds of each other."""
    return _replay_history(spark, data_dir, EncounterJob)


STREAM_ENCOUNTERS_SQL = f"""
WITH {_sql.FIXES},
matches AS (
    SELECT a.adv_addr AS adv_a, b.adv_addr AS adv_b, sniffer_addr, greatest(a.t, b.t) AS t
    FROM fixes a JOIN fixes b USING (sniffer_addr)
    WHERE a.adv_addr < b.adv_addr AND abs(a.t - b.t) <= 30000)
SELECT adv_a, adv_b, sniffer_addr, epoch_ms({_sql.floor_to_multiple("t", 3600000)}) AS hour_start,
       epoch_ms(min(t)) AS first_match, count(*) AS n_matches
FROM matches GROUP BY ALL
"""
