"""Streaming jobs for zone headcounts, restricted-zone alerts and beacon encounters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.analytics.encounters import encounters
from earshot.analytics.loans import with_active_loan
from earshot.functions.times import (
    HOUR_S,
    MINUTE_S,
    period_number,
    period_start,
    periods_within,
)
from earshot.functions.values import label_matches
from earshot.sources.versioned import MergeSpec
from earshot.streaming.ledger import LedgerJob
from earshot.streaming.sinks import TimePartitionedTable

HEADCOUNT_SCHEMA = (
    "zone_id bigint, minute_start timestamp, n_beacons bigint, n_fixes bigint"
)
ALERT_SCHEMA = (
    "adv_addr string, sniffer_addr string, minute_start timestamp, first_fix timestamp, "
    "n_fixes bigint"
)
ENCOUNTER_SCHEMA = (
    "adv_a string, adv_b string, sniffer_addr string, hour_start timestamp, "
    "first_match timestamp, n_matches bigint"
)


def _union_with_nearby_fixes(
    new_fixes: DataFrame, existing_fixes: DataFrame, join_key: str, margin_s: int = 0
) -> DataFrame:
    """Union new fixes, flagged ``is_new``, with existing ones of the same key in nearby minutes."""
    minutes = F.explode(periods_within("datetime", MINUTE_S, margin_s)).alias("minute")
    affected_keys = new_fixes.select(join_key, minutes).distinct()
    existing_with_minute = existing_fixes.withColumn(
        "minute", period_number("datetime", MINUTE_S)
    )
    nearby_fixes = existing_with_minute.join(
        affected_keys, [join_key, "minute"], "semi"
    ).select(*new_fixes.columns, F.lit(False))
    return new_fixes.withColumn("is_new", F.lit(True)).union(nearby_fixes)


class ZoneHeadcountJob(LedgerJob):
    """Maintains exact counts of distinct beacons and fixes per zone and minute."""

    def __init__(
        self,
        history: DataFrame,
        sniffers: DataFrame,
        *,
        table: str,
        checkpoint: str,
        period_hours: int = 1,
    ) -> None:
        period_s = period_hours * HOUR_S
        super().__init__(history, checkpoint, period_s)
        self._zones = sniffers.select("sniffer_addr", "zone_id").dropna()
        merge = MergeSpec({"n_beacons": "sum", "n_fixes": "sum"})
        self._counts = TimePartitionedTable(
            self.spark, table, HEADCOUNT_SCHEMA, "minute_start", period_s, merge
        )

    def result(self) -> DataFrame:
        return self._counts.read()

    def update(
        self, new_fixes: DataFrame, existing_fixes: DataFrame, commit: str
    ) -> None:
        minute = period_start("datetime", MINUTE_S).alias("minute_start")
        increments = (
            _union_with_nearby_fixes(new_fixes, existing_fixes, "adv_addr")
            .join(self._zones, "sniffer_addr")
            .groupBy("zone_id", minute, "adv_addr")
            .agg(
                F.bool_and("is_new").cast("long").alias("n_beacons"),
                F.count_if("is_new").alias("n_fixes"),
            )
            .filter(F.col("n_fixes") > 0)
            .drop("adv_addr")
        )
        self._counts.append(increments, commit)


class RestrictedZoneAlertJob(LedgerJob):
    """Maintains one alert per beacon, restricted sniffer and minute, unless on loan to staff."""

    def __init__(
        self,
        history: DataFrame,
        sniffers: DataFrame,
        loans: DataFrame,
        *,
        table: str,
        checkpoint: str,
        period_hours: int = 1,
    ) -> None:
        period_s = period_hours * HOUR_S
        super().__init__(history, checkpoint, period_s)
        self._restricted = sniffers.filter(label_matches("zone_kind", "restricted"))
        self._staff_loans = loans.filter(label_matches("holder_kind", "staff"))
        merge = MergeSpec({"first_fix": "min", "n_fixes": "sum"})
        self._alerts = TimePartitionedTable(
            self.spark, table, ALERT_SCHEMA, "minute_start", period_s, merge
        )

    def result(self) -> DataFrame:
        return self._alerts.read()

    def update(
        self, new_fixes: DataFrame, existing_fixes: DataFrame, commit: str
    ) -> None:
        restricted_fixes = new_fixes.join(self._restricted, "sniffer_addr", "semi")
        violations = with_active_loan(restricted_fixes, self._staff_loans).filter(
            F.col("loan_id").isNull()
        )
        alerts = violations.select(
            "adv_addr",
            "sniffer_addr",
            period_start("datetime", MINUTE_S).alias("minute_start"),
            F.col("datetime").alias("first_fix"),
            F.lit(1).alias("n_fixes"),
        )
        self._alerts.append(alerts, commit)


class EncounterJob(LedgerJob):
    """Maintains, per sniffer and hour, the beacon pairs seen at most ``within_s`` seconds apart."""

    def __init__(
        self,
        history: DataFrame,
        *,
        table: str,
        checkpoint: str,
        within_s: int = 30,
        period_hours: int = 1,
    ) -> None:
        period_s = period_hours * HOUR_S
        super().__init__(history, checkpoint, period_s, reach_s=within_s)
        self._within_s = within_s
        merge = MergeSpec({"first_match": "min", "n_matches": "sum"})
        self._encounters = TimePartitionedTable(
            self.spark, table, ENCOUNTER_SCHEMA, "hour_start", period_s, merge
        )

    def result(self) -> DataFrame:
        return self._encounters.read()

    def update(
        self, new_fixes: DataFrame, existing_fixes: DataFrame, commit: str
    ) -> None:
        fixes = _union_with_nearby_fixes(
            new_fixes, existing_fixes, "sniffer_addr", self._within_s
        )
        self._encounters.append(
            encounters(fixes, self._within_s, is_new=F.col("is_new")), commit
        )
