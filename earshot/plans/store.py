"""Plans that read, merge and maintain the fix history and the latest-position store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot import schemas
from earshot.analytics import tracks
from earshot.functions.times import utc_hour
from earshot.operators import admission, locate, positions, snapshot
from earshot.plans import _sql
from earshot.plans._inputs import load_own_readings, save
from earshot.rules import DEFAULT_RULES
from earshot.sources.appends import read_committed_rows
from earshot.sources.compaction import compact_history
from earshot.sources.history import append_fixes
from earshot.sources.locations import materialize, new_run_dir
from earshot.sources.retention import apply_retention
from earshot.sources.store import PositionStore
from earshot.sources.tables import load, read_history
from earshot.streaming.replay import Replay
from earshot.streaming.store_sync import StoreSyncJob


def latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each beacon's newest known position, whatever the order in which its fixes arrived."""
    return positions.get_latest_fixes(load(spark, data_dir, "fix_history"))


LATEST_POSITION_SQL = f"""
WITH {_sql.LATEST} SELECT adv_addr, sniffer_addr, epoch_ms(t) AS datetime FROM latest
"""


def present_beacons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the beacons whose position has not expired as of the latest fix."""
    return positions.present(
        load(spark, data_dir, "fix_history"), DEFAULT_RULES.expiry_s
    )


PRESENT_BEACONS_SQL = f"""
WITH {_sql.LATEST}
SELECT adv_addr, sniffer_addr, epoch_ms(t) AS datetime, epoch_ms(t + 180000) AS expires_at
FROM latest WHERE t + 180000 > (SELECT max(t) FROM latest)
"""


def update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every accepted update to a stored position, with the previous and new sniffer."""
    return positions.update_log(load(spark, data_dir, "fix_history"))


UPDATE_LOG_SQL = f"""
WITH {_sql.ACCEPTED}
SELECT adv_addr, epoch_ms(t) AS datetime, from_sniffer, sniffer_addr AS to_sniffer
FROM accepted WHERE previous_t IS NOT NULL
"""


def encode_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a lost store from the history, as one key and JSON value per beacon."""
    latest_fixes = positions.get_latest_fixes(load(spark, data_dir, "fix_history"))
    store = PositionStore(spark, new_run_dir(spark, "store"))
    store.seed(snapshot.encode_entries(latest_fixes))
    return store.entries()


ENCODE_SNAPSHOT_SQL = f"""
WITH {_sql.LATEST} SELECT adv_addr AS store_key, {_sql.STORE_VALUE} AS store_value FROM latest
"""


def decode_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode a store snapshot into typed fixes and flag corrupt entries."""
    return snapshot.decode_entries(load(spark, data_dir, "position_store")).drop(
        "store_value"
    )


DECODE_SNAPSHOT_SQL = f"""
WITH {_sql.STORED}
SELECT store_key, sniffer_addr, adv_addr, epoch_ms(t) AS datetime, t IS NULL AS is_corrupt
FROM stored
"""


def merge_if_newer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the history into a copy of the store and return the merge action for each key."""
    latest_fixes = positions.get_latest_fixes(load(spark, data_dir, "fix_history"))
    merged = materialize(
        snapshot.merge_if_newer(load(spark, data_dir, "position_store"), latest_fixes)
    )
    PositionStore(spark, new_run_dir(spark, "store")).seed(merged)
    return merged.drop("store_value")


MERGE_IF_NEWER_SQL = f"""
WITH {_sql.LATEST}, {_sql.STORED}
SELECT coalesce(s.store_key, l.adv_addr) AS store_key,
       CASE WHEN s.store_key IS NULL THEN 'insert' WHEN s.t IS NULL THEN 'corrupt'
            WHEN l.t IS NULL THEN 'untouched' WHEN s.t < l.t THEN 'replace'
            ELSE 'keep' END AS action,
       if(action IN ('insert', 'replace'), l.sniffer_addr, s.sniffer_addr) AS sniffer_addr,
       epoch_ms(if(action IN ('insert', 'replace'), l.t, s.t)) AS datetime
FROM stored s FULL JOIN latest l ON s.store_key = l.adv_addr
"""


def store_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the history into a copy of the store, keeping it in sync across restarts."""
    replay = Replay(load(spark, data_dir, "fix_history"), "seq")
    job = StoreSyncJob(replay.stream, **replay.paths("store", "checkpoint"))
    job.store.seed(load(spark, data_dir, "position_store"))
    replay.feed(job)
    return job.store.entries()


_SELECT_UPSERTED = f"""
SELECT coalesce(s.store_key, l.adv_addr) AS store_key,
       if(s.store_key IS NULL OR s.t < l.t, l.store_value, s.store_value) AS store_value
FROM stored s
FULL JOIN (SELECT *, {_sql.STORE_VALUE} AS store_value FROM latest) l ON s.store_key = l.adv_addr
"""

STORE_SYNC_JOB_SQL = f"WITH {_sql.LATEST}, {_sql.STORED} {_SELECT_UPSERTED}"


def store_update_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the history into a seeded store and return the updates actually applied."""
    replay = Replay(load(spark, data_dir, "fix_history"), "seq")
    job = StoreSyncJob(
        replay.stream, **replay.paths("store", "checkpoint", "update_log")
    )
    job.store.seed(load(spark, data_dir, "position_store"))
    replay.feed(job)
    return job.store.updates()


STORE_UPDATE_LOG_JOB_SQL = f"""
WITH {_sql.ACCEPTED}, {_sql.STORED},
written AS (
    SELECT a.adv_addr, epoch_ms(a.t) AS datetime,
           coalesce(lag(a.sniffer_addr) OVER (PARTITION BY a.adv_addr ORDER BY a.t),
                    s.sniffer_addr) AS from_sniffer,
           a.sniffer_addr AS to_sniffer
    FROM accepted a LEFT JOIN stored s ON s.store_key = a.adv_addr
    WHERE s.store_key IS NULL OR s.t < a.t)
SELECT * FROM written WHERE from_sniffer IS NOT NULL
"""


def latest_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fixes from the readings published on time and upsert them into a store copy."""
    store = PositionStore(spark, new_run_dir(spark, "store"))
    store.seed(load(spark, data_dir, "position_store"))
    store.upsert(
        locate.locate(
            admission.filter_on_time_readings(load_own_readings(spark, data_dir))
        ),
        "archive",
    )
    return store.entries()


LATEST_STORE_SQL = f"""
WITH {_sql.OWN_READINGS}, {_sql.KEPT}, {_sql.winners("kept")}, {_sql.STORED},
latest AS (
    SELECT adv_addr, arg_max(sniffer_addr, w) AS sniffer_addr, max(w) + 9999 AS t
    FROM winners GROUP BY adv_addr)
{_SELECT_UPSERTED}
"""


def presence_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the history into a store with a TTL and return the entries of present beacons."""
    store = PositionStore(spark, new_run_dir(spark, "store"))
    store.upsert(
        load(spark, data_dir, "fix_history"), "history", DEFAULT_RULES.expiry_s
    )
    return store.entries()


PRESENCE_TTL_SQL = f"""
{ENCODE_SNAPSHOT_SQL} WHERE t + 180000 > (SELECT epoch_ms(max(datetime)) FROM fix_history)
"""


def store_expiry_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the store without the entries that have expired as of the latest fix."""
    entries = snapshot.decode_entries(load(spark, data_dir, "position_store"))
    latest_fix_time = positions.max_fix_time(load(spark, data_dir, "fix_history"))
    unexpired = positions.filter_unexpired(
        entries, latest_fix_time, DEFAULT_RULES.expiry_s
    )
    return save(
        unexpired.select("store_key", "store_value", "expires_at"), "swept-store"
    )


STORE_EXPIRY_SWEEP_SQL = f"""
WITH {_sql.STORED}
SELECT store_key, store_value, epoch_ms(t + 180000) AS expires_at FROM stored
WHERE coalesce(t + 180000 > (SELECT epoch_ms(max(datetime)) FROM fix_history), true)
"""


def history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the fixes computed from the archived readings to a copy of the history."""
    history_path = new_run_dir(spark, "history")
    append_fixes(load(spark, data_dir, "fix_history"), history_path, "copy")
    append_fixes(
        locate.locate(load_own_readings(spark, data_dir)), history_path, "archive"
    )
    return read_committed_rows(spark, history_path, schemas.FIX_SCHEMA)


HISTORY_APPEND_SQL = f"""
WITH {_sql.OWN_READINGS}, {_sql.winners("own")}
SELECT adv_addr, sniffer_addr, epoch_ms(epoch_ms(datetime)) AS datetime FROM fix_history
UNION ALL SELECT adv_addr, sniffer_addr, epoch_ms(w + 9999) FROM winners
"""


def history_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive into a new history by 8-hour shift and summarize it per beacon and day."""
    history_path = new_run_dir(spark, "history")
    fixes = materialize(locate.locate(load_own_readings(spark, data_dir)))
    for start_hour in (0, 8, 16):
        shift_fixes = fixes.filter(
            utc_hour("datetime").between(start_hour, start_hour + 7)
        )
        append_fixes(shift_fixes, history_path, f"shift-{start_hour}")
    return tracks.summarize_beacon_days(
        positions.deduplicate_fixes(read_history(spark, history_path))
    )


HISTORY_REPORT_JOB_SQL = f"""
WITH {_sql.OWN_READINGS}, {_sql.winners("own")}
SELECT adv_addr, t::DATE AS fix_date, count(*) AS n_fixes, count(*) FILTER (changed) AS n_changes,
       min(t) AS first_seen, max(t) AS last_seen, arg_max(sniffer_addr, t) AS last_sniffer
FROM (
    SELECT *, epoch_ms(w + 9999) AS t,
           sniffer_addr <> lag(sniffer_addr) OVER (PARTITION BY adv_addr ORDER BY w) AS changed
    FROM winners)
GROUP BY adv_addr, fix_date
"""


def history_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retain seven days of fixes in a copy of the history and roll up older ones by hour."""
    run_dir = new_run_dir(spark, "retention")
    history = load(spark, data_dir, "fix_history")
    retained, hourly_counts = apply_retention(
        history, f"{run_dir}/history", f"{run_dir}/counts"
    )
    detail = retained.select(F.lit("detail").alias("tier"), "*")
    return detail.unionByName(
        hourly_counts.withColumn("tier", F.lit("hourly")), allowMissingColumns=True
    )


HISTORY_RETENTION_JOB_SQL = f"""
WITH {_sql.FIXES},
bounds AS (SELECT {_sql.floor_to_multiple("max(t)", 86400000)} - 604800000 AS cut FROM fixes)
SELECT 'detail' AS tier, seq, adv_addr, sniffer_addr, epoch_ms(epoch_ms(datetime)) AS datetime,
       NULL::BIGINT AS n_fixes, NULL::BIGINT AS n_beacons
FROM fix_history, bounds WHERE (epoch_ms(datetime) < cut) IS NOT TRUE
UNION ALL
SELECT 'hourly', NULL, NULL, sniffer_addr, epoch_ms({_sql.floor_to_multiple("t", 3600000)}) AS hour,
       count(*), count(DISTINCT adv_addr)
FROM fixes, bounds WHERE t < cut GROUP BY sniffer_addr, hour
"""


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the history partitioned by date, removing duplicates from retries and reruns."""
    run_dir = new_run_dir(spark, "compaction")
    history = load(spark, data_dir, "fix_history")
    return compact_history(history, f"{run_dir}/fixes", f"{run_dir}/quarantine")


HISTORY_COMPACTION_SQL = f"""
WITH {_sql.HISTORY}
SELECT adv_addr, epoch_ms(t) AS datetime, arg_min(sniffer_addr, seq) AS sniffer_addr,
       epoch_ms(t)::DATE AS fix_date, count(*) AS n_copies,
       count(DISTINCT sniffer_addr) > 1 AS conflicting
FROM history GROUP BY adv_addr, t
"""
