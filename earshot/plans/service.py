"""Plans that run the presence service end to end over the archived feed."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.times import EPOCH
from earshot.operators import snapshot
from earshot.plans import _sql
from earshot.sources.history import append_fixes
from earshot.sources.locations import materialize, new_run_dir
from earshot.sources.tables import load, table_path
from earshot.streaming.backfill import BackfillJob
from earshot.streaming.replay import Replay
from earshot.streaming.service import PresenceService

_LIVE_READINGS = f"{_sql.MESSAGES}, {_sql.own('decoded')}, {_sql.KEPT}"
_SELECT_FIXES = (
    "SELECT adv_addr, sniffer_addr, epoch_ms(w + 9999) AS datetime FROM winners"
)


def _create_replay_service(
    spark: SparkSession, data_dir: str, **options
) -> tuple[Replay, PresenceService]:
    replay = Replay(load(spark, data_dir, "sniffer_messages"), "publish_time")
    paths = replay.paths("history", "store", "decoded", "checkpoint")
    return replay, PresenceService(replay.stream, **paths, **options)


def presence_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the service from empty tables and return its history, flagging fixes still stored."""
    replay, service = _create_replay_service(spark, data_dir)
    replay.feed(service)
    store_entries = snapshot.decode_entries(service.store.entries())
    join_keys = ["adv_addr", "datetime"]
    joined = service.history().join(
        store_entries.select(*join_keys, "store_key"), join_keys, "left"
    )
    in_store = F.col("store_key").isNotNull().alias("in_store")
    return joined.select("adv_addr", "sniffer_addr", "datetime", in_store)


PRESENCE_STREAM_JOB_SQL = f"""
WITH {_LIVE_READINGS}, {_sql.winners("kept")}
SELECT adv_addr, sniffer_addr, epoch_ms(w + 9999) AS datetime,
       w = max(w) OVER (PARTITION BY adv_addr) AND w + 180000 > max(w) OVER () AS in_store
FROM winners
"""


def presence_stream_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the service against a copy of an existing store and return its decoded entries."""
    replay, service = _create_replay_service(spark, data_dir, expire=False)
    initial_entries = load(spark, data_dir, "position_store")
    service.store.seed(initial_entries)
    replay.feed(service)
    # An upsert only replaces a value with a strictly newer one, so the stored text always changes.
    was_written = ~F.col("store_value").eqNullSafe(F.col("old_value"))
    return (
        snapshot.decode_entries(service.store.entries())
        .join(
            initial_entries.withColumnRenamed("store_value", "old_value"),
            "store_key",
            "left",
        )
        .select("store_key", "sniffer_addr", "datetime", was_written.alias("written"))
    )


PRESENCE_STREAM_STORE_JOB_SQL = f"""
WITH {_LIVE_READINGS}, {_sql.winners("kept")}, {_sql.STORED},
latest AS (
    SELECT adv_addr, arg_max(sniffer_addr, w) AS sniffer_addr, max(w) + 9999 AS t
    FROM winners GROUP BY adv_addr)
SELECT store_key, if(written, new_sniffer, old_sniffer) AS sniffer_addr,
       epoch_ms(if(written, new_t, old_t)) AS datetime, written
FROM (
    SELECT coalesce(s.store_key, l.adv_addr) AS store_key, s.t AS old_t, l.t AS new_t,
           s.sniffer_addr AS old_sniffer, l.sniffer_addr AS new_sniffer,
           coalesce(s.store_key IS NULL OR s.t < l.t, false) AS written
    FROM stored s FULL JOIN latest l ON s.store_key = l.adv_addr)
"""


def presence_stream_median_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the service with median scoring, which is robust to isolated outliers."""
    replay, service = _create_replay_service(spark, data_dir, method="median")
    replay.feed(service)
    return service.history()


PRESENCE_STREAM_MEDIAN_JOB_SQL = f"""
WITH {_LIVE_READINGS}, {_sql.winners("kept", "median(rssi)")} {_SELECT_FIXES}
"""


def window_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history while the feed is still open: only windows closed by the watermark."""
    replay, service = _create_replay_service(spark, data_dir)
    replay.feed(service, close_windows=False)
    return service.history()


WINDOW_CLOSE_SQL = f"""
WITH {_LIVE_READINGS}, {_sql.winners("kept")}
{_SELECT_FIXES} WHERE w + 10000 <= (SELECT max(t) - 20000 FROM kept)
"""


def quiet_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each beacon's fix count, latest fix and presence at increasing feed idle times."""
    replay, service = _create_replay_service(spark, data_dir)
    replay.feed(service, close_windows=False)
    last_published, _ = service.clock.newest() or (EPOCH, None)

    def advance_and_snapshot(idle_s: int) -> DataFrame:
        service.advance_clock(last_published + timedelta(seconds=idle_s))
        service.catch_up()
        by_beacon = service.history().groupBy(F.lit(idle_s).alias("idle_s"), "adv_addr")
        latest_fixes = by_beacon.agg(
            F.count("*").alias("n_fixes"),
            F.max_by("sniffer_addr", "datetime").alias("sniffer_addr"),
            F.max("datetime").alias("datetime"),
        )
        store_entries = service.store.entries()
        joined = latest_fixes.join(
            store_entries, F.col("adv_addr") == F.col("store_key"), "left"
        )
        in_store = F.col("store_key").isNotNull().alias("in_store")
        return materialize(joined.select(*latest_fixes.columns, in_store))

    return reduce(DataFrame.union, map(advance_and_snapshot, (0, 30, 120, 240)))


QUIET_FEED_JOB_SQL = f"""
WITH {_LIVE_READINGS}, {_sql.winners("kept")},
clocks AS (
    SELECT idle_s, (SELECT max(p) FROM kept) + 1000 * idle_s AS now
    FROM unnest([0, 30, 120, 240]) AS idle(idle_s))
SELECT idle_s, adv_addr, count(*) AS n_fixes, arg_max(sniffer_addr, w) AS sniffer_addr,
       epoch_ms(max(w) + 9999) AS datetime, max(w) + 9999 + 180000 > now AS in_store
FROM winners JOIN clocks ON w + 20000 <= now GROUP BY idle_s, now, adv_addr
"""


def presence_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the history with fixes from all archived messages, including late ones."""
    run_dir = new_run_dir(spark, "backfill")
    paths = {
        name: f"{run_dir}/{name}" for name in ("history", "quarantine", "checkpoint")
    }
    append_fixes(load(spark, data_dir, "fix_history"), paths["history"], "copy")
    job = BackfillJob(spark, table_path(data_dir, "sniffer_messages"), **paths)
    job.catch_up()
    return job.history()


PRESENCE_BACKFILL_JOB_SQL = f"""
WITH {_sql.MESSAGES}, {_sql.own("decoded")}, {_sql.winners("own")}
{_SELECT_FIXES} UNION ALL SELECT adv_addr, sniffer_addr, epoch_ms(epoch_ms(datetime)) FROM fix_history
"""
