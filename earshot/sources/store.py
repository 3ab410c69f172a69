"""The latest-position store: one JSON value per beacon, backed by a versioned table.

The store is merge-on-read. Keeping the latest fix is order-independent, so an upsert only appends
entries for the beacons in its batch, and reads select the latest entry per key. Expiry is a cutoff
timestamp stored with the table. Neither upserts nor expiry need to read, parse or rewrite existing
data.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.times import MICROS_PER_S, epoch_micros
from earshot.operators import positions, snapshot
from earshot.sources.appends import append_once, read_committed_rows
from earshot.sources.versioned import NO_CUTOFF, MergeSpec, VersionedTable

UPDATE_LOG_SCHEMA = (
    "adv_addr string, datetime timestamp, from_sniffer string, to_sniffer string"
)

# Entries are ordered by event time, with ties broken in favor of the earliest write.
_STORE_ROW_SCHEMA = (
    "store_key string, "
    "entry struct<micros: bigint, earliness: bigint, sniffer_addr: string, store_value: string>"
)
_KEEP_LATEST_MERGE = MergeSpec(
    {"entry": "max"}, "entry.micros > cutoff", ("store_key", "entry.store_value")
)
# Sentinel timestamp later than any fix, so a corrupt entry is never overwritten and never expires.
_CORRUPT_MICROS = 2**62


class PositionStore:
    """Stores the latest fix for each beacon. Readers always see a complete version.

    If ``log`` is set, every update to an existing entry is appended to the table at that path.
    """

    def __init__(self, spark: SparkSession, path: str, log: str | None = None) -> None:
        self._spark = spark
        self._table = VersionedTable(
            spark, path, _STORE_ROW_SCHEMA, merge=_KEEP_LATEST_MERGE
        )
        self._log = log

    def entries(self) -> DataFrame:
        """Return the current ``store_key, store_value`` rows."""
        return self._table.read().select(*_KEEP_LATEST_MERGE.shown)

    def entries_at(self, now: datetime, expiry_s: int) -> DataFrame:
        """Return the current entries that are unexpired as of ``now``, even if no job is running."""
        is_unexpired = F.col("entry.micros") > _expiry_cutoff(
            epoch_micros(now), expiry_s
        )
        return self._table.read().filter(is_unexpired).select(*_KEEP_LATEST_MERGE.shown)

    def updates(self) -> DataFrame:
        """Return the logged updates, with the previous and new sniffer."""
        return read_committed_rows(self._spark, self._log, UPDATE_LOG_SCHEMA)

    def seed(self, snapshot_df: DataFrame) -> None:
        """Initialize a new store from ``snapshot_df``. Does nothing if the store already exists.

        Values are parsed unless ``snapshot_df`` already has ``sniffer_addr`` and ``datetime``.
        """
        if self._table.last_commit() is None:
            is_decoded = {"sniffer_addr", "datetime"} <= set(snapshot_df.columns)
            self._table.replace(
                self._rows(snapshot_df if is_decoded else _decoded(snapshot_df)), "seed"
            )

    def upsert(
        self, history: DataFrame, commit: str, expiry_s: int | None = None
    ) -> None:
        """Upsert each beacon's latest fix from ``history`` if it is newer than the stored one.

        If ``expiry_s`` is set, entries at least that much older than the latest fix ever upserted
        are removed. Expiry is therefore based on event time and independent of batch order.
        """
        fixes = history.filter(positions.is_complete())
        if self._log is not None:
            append_once(self._replacements(fixes, expiry_s), self._log, commit)
        latest_micros = (
            expiry_s and fixes.select(F.max(F.unix_micros("datetime"))).first()[0]
        )
        rows = self._rows(snapshot.encode_entries(positions.get_latest_fixes(fixes)))
        self._table.append(rows, commit, cutoff=_expiry_cutoff(latest_micros, expiry_s))

    def expire(self, now: datetime, expiry_s: int) -> None:
        """Remove entries that have expired as of ``now``, even if no newer fix has arrived."""
        self._table.raise_cutoff(_expiry_cutoff(epoch_micros(now), expiry_s))

    def _rows(self, entries: DataFrame) -> DataFrame:
        entry = F.struct(
            F.coalesce(F.unix_micros("datetime"), F.lit(_CORRUPT_MICROS)).alias(
                "micros"
            ),
            F.lit(-self._table.version()).cast("long").alias("earliness"),
            F.coalesce("sniffer_addr", F.lit("")).alias("sniffer_addr"),
            "store_value",
        )
        return entries.select("store_key", entry.alias("entry"))

    def _replacements(self, fixes: DataFrame, expiry_s: int | None) -> DataFrame:
        stored_fixes = self._table.read().select(
            F.lit(positions.MIN_SEQ).alias("seq"),
            F.col("store_key").alias("adv_addr"),
            "entry.sniffer_addr",
            F.timestamp_micros("entry.micros").alias("datetime"),
        )
        matched_fixes = stored_fixes.join(
            fixes.select("adv_addr").distinct(), "adv_addr", "semi"
        )
        combined_fixes = matched_fixes.unionByName(
            positions.with_default_seq(fixes).select(stored_fixes.columns)
        )
        return positions.update_log(combined_fixes, expiry_s)


def _decoded(snapshot_df: DataFrame) -> DataFrame:
    return snapshot.decode_entries(snapshot_df.select("store_key", "store_value"))


def _expiry_cutoff(now_micros: int | None, expiry_s: int | None) -> int:
    return NO_CUTOFF if now_micros is None else now_micros - expiry_s * MICROS_PER_S
