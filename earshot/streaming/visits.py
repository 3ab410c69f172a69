"""Streaming sessionization of fixes into visits: periods of continuous beacon presence."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import WindowSpec

from earshot.functions.times import HOUR_S, add_seconds
from earshot.operators import timeline
from earshot.rules import DEFAULT_RULES, Rules
from earshot.sources.locations import materialize
from earshot.sources.versioned import MergeSpec
from earshot.streaming.ledger import LedgerJob
from earshot.streaming.sinks import TimePartitionedTable, get_nearby_periods

VISIT_SCHEMA = (
    "adv_addr string, first_seen timestamp, last_seen timestamp, entry_sniffer string, "
    "exit_sniffer string, n_fixes bigint, n_sniffers bigint"
)
_STOP_SCHEMA = (
    "adv_addr string, first_seen timestamp, last_seen timestamp, sniffer_addr string, "
    "first_fix timestamp, last_fix timestamp, n_fixes bigint"
)


class VisitJob(LedgerJob):
    """Maintains all visits, including ongoing ones. A late fix may extend a visit or merge two.

    The state is one partial aggregate (a *stop*) per visit and sniffer. Stops can be merged
    without rereading the fixes, and give an exact distinct count of a visit's sniffers without
    collecting them into a list. Each batch writes only the visits it changes: old rows are
    retracted with ``weight`` -1 and new rows are inserted with ``weight`` 1.
    """

    def __init__(
        self,
        history: DataFrame,
        *,
        table: str,
        checkpoint: str,
        period_hours: int = 1,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        period_s = period_hours * HOUR_S
        super().__init__(history, checkpoint, period_s)
        self._gap_s = rules.expiry_s
        self._stops = self._signed_table((self.checkpoint / "stops").path, _STOP_SCHEMA)
        self._visits = self._signed_table(table, VISIT_SCHEMA)

    def result(self) -> DataFrame:
        return self._visits.read().drop("weight")

    def update(
        self, new_fixes: DataFrame, existing_fixes: DataFrame, commit: str
    ) -> None:
        periods = get_nearby_periods(new_fixes, "datetime", self._period_s, self._gap_s)
        if not periods:
            return
        old_stops = materialize(self._stops_near(new_fixes, min(periods)))
        stops = old_stops.drop("last_seen").unionByName(
            materialize(self._stops_within_slices(new_fixes))
        )
        merged_stops = self._with_visits_joined(stops).withColumn("weight", F.lit(1))
        stop_changes = materialize(
            merged_stops.unionByName(old_stops.withColumn("weight", F.lit(-1)))
        )
        visit_changes = stop_changes.groupBy(
            "first_seen", "last_seen", "adv_addr", "weight"
        ).agg(
            F.min_by("sniffer_addr", "first_fix").alias("entry_sniffer"),
            F.max_by("sniffer_addr", "last_fix").alias("exit_sniffer"),
            F.sum("n_fixes").alias("n_fixes"),
            F.count("*").alias("n_sniffers"),
        )
        # Write the stops last, because a replayed batch must start from the same state.
        self._visits.append(visit_changes, commit)
        self._stops.append(stop_changes, commit)

    def _signed_table(self, path: str, schema: str) -> TimePartitionedTable:
        merge = MergeSpec(
            {"weight": "sum"}, "weight != 0", StructType.fromDDL(schema).names
        )
        weighted_schema = f"{schema}, weight bigint"
        return TimePartitionedTable(
            self.spark, path, weighted_schema, "last_seen", self._period_s, merge
        )

    def _stops_near(self, new_fixes: DataFrame, first_period: int) -> DataFrame:
        """Read the stops of visits that new fixes may affect. Stops are partitioned by visit end."""
        time_ranges = new_fixes.groupBy(F.col("adv_addr").alias("beacon")).agg(
            add_seconds(F.min("datetime"), -self._gap_s).alias("since"),
            add_seconds(F.max("datetime"), self._gap_s).alias("until"),
        )
        overlaps = (F.col("last_seen") > F.col("since")) & (
            F.col("first_seen") < F.col("until")
        )
        stops = self._stops.read(self._stops.periods_from(first_period)).drop("weight")
        return stops.join(
            time_ranges, (F.col("adv_addr") == F.col("beacon")) & overlaps, "semi"
        )

    def _visit_start(
        self, start_col: str, end_col: str, window_spec: WindowSpec
    ) -> Column:
        """Return the start of each interval's visit. ``window_spec`` must order by ``start_col``."""
        max_prior_end = F.max(end_col).over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_visit = F.coalesce(
            F.col(start_col) >= add_seconds(max_prior_end, self._gap_s), F.lit(True)
        )
        return F.max(F.when(is_new_visit, F.col(start_col))).over(window_spec)

    def _stops_within_slices(self, fixes: DataFrame) -> DataFrame:
        slice_window = Window.partitionBy("slice", "adv_addr").orderBy("datetime")
        return (
            fixes.withColumn("slice", timeline.slice_index("datetime"))
            .withColumn(
                "first_seen", self._visit_start("datetime", "datetime", slice_window)
            )
            .groupBy("slice", "adv_addr", "first_seen", "sniffer_addr")
            .agg(
                F.min("datetime").alias("first_fix"),
                F.max("datetime").alias("last_fix"),
                F.count("*").alias("n_fixes"),
            )
            .drop("slice")
        )

    def _with_visits_joined(self, stops: DataFrame) -> DataFrame:
        """Merge visits that overlap or are within the gap. The window sees one row per visit."""
        beacon_window = Window.partitionBy("adv_addr").orderBy("first_seen")
        merged_visits = (
            stops.groupBy("adv_addr", "first_seen")
            .agg(F.max("last_fix").alias("until"))
            .withColumn(
                "start", self._visit_start("first_seen", "until", beacon_window)
            )
            .withColumn(
                "last_seen",
                F.max("until").over(Window.partitionBy("adv_addr", "start")),
            )
        )
        return (
            stops.join(merged_visits, ["adv_addr", "first_seen"])
            .groupBy(
                "adv_addr",
                F.col("start").alias("first_seen"),
                "last_seen",
                "sniffer_addr",
            )
            .agg(
                F.min("first_fix").alias("first_fix"),
                F.max("last_fix").alias("last_fix"),
                F.sum("n_fixes").alias("n_fixes"),
            )
        )
