"""Incrementally updated sink tables. Each micro-batch writes only its changes."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.times import period_number, periods_within
from earshot.sources.versioned import MergeSpec, VersionedTable


def get_nearby_periods(
    df: DataFrame, time_col: str, period_s: int, margin_s: int = 0
) -> set[int]:
    """Return the periods within ``margin_s`` of any row. Scales with time range, not row count."""
    periods = df.select(
        F.explode(periods_within(time_col, period_s, margin_s)).alias("period")
    )
    return set(periods.agg(F.collect_set("period")).first()[0])


class TimePartitionedTable:
    """A versioned table with one partition per ``period_s`` seconds of ``time_col``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time_col: str,
        period_s: int,
        merge: MergeSpec | None = None,
    ) -> None:
        self._table = VersionedTable(
            spark, path, f"{schema}, period bigint", "period", merge
        )
        self._period = period_number(time_col, period_s)

    def periods_from(self, first_period: int) -> set[int]:
        """Return the non-empty periods at or after ``first_period``."""
        return {
            int(period)
            for period in self._table.partitions()
            if int(period) >= first_period
        }

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        return self._table.read(periods).drop("period")

    def append(self, df: DataFrame, commit: str) -> None:
        self._table.append(df.withColumn("period", self._period), commit)


class TimeoutLog:
    """A log of finalized rows, plus one open row per key for a timeout that can still be cancelled.

    Open rows are the job's entire state, and become visible in the log once they are due. Both
    kinds are updated in one atomic commit, so a reader never sees a duplicate timeout, or a
    timeout together with the row that cancelled it.
    """

    _DUE, _WAITING = "due", "_waiting"

    def __init__(
        self, spark: SparkSession, path: str, schema: str, time_col: str, period_s: int
    ):
        self._table = VersionedTable(spark, path, f"{schema}, part string", "part")
        self._period = period_number(time_col, period_s).cast("string")

    def read(self) -> DataFrame:
        """Return the finalized rows and the open rows that are due."""
        return self._table.read().drop("part")

    def open_rows(self) -> DataFrame:
        return self._table.read([self._DUE, self._WAITING]).drop("part")

    def advance(
        self, df: DataFrame, commit: str, is_open: Column, is_due: Column
    ) -> None:
        """Append the finalized rows of ``df`` and overwrite all open rows with the rest."""
        partition = (
            F.when(~is_open, self._period)
            .when(is_due, self._DUE)
            .otherwise(self._WAITING)
        )
        self._table.append(
            df.withColumn("part", partition), commit, [self._DUE, self._WAITING]
        )
