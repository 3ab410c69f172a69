"""Base class for streaming jobs that must count each fix once, even if late or duplicated."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot import schemas
from earshot.functions.times import MINUTE_S, period_number
from earshot.operators import positions
from earshot.sources.locations import materialize
from earshot.streaming.job import StreamJob
from earshot.streaming.sinks import TimePartitionedTable, get_nearby_periods

_BLOCK_S = 5 * MINUTE_S


class LedgerJob(StreamJob, ABC):
    """Consumes the history stream and deduplicates it against a ledger of processed fixes.

    Fixes can be arbitrarily late, so a watermark would drop some, and without one Spark's state
    would grow unbounded. The ledger is a time-partitioned table instead, and each micro-batch reads
    only the five-minute blocks it overlaps. ``period_s`` must not change for a given checkpoint.

    Args:
        history: Stream of fixes, as returned by ``stream_history``.
        checkpoint: Checkpoint directory, exclusive to this job. It also holds the ledger.
        period_s: Partition period of the ledger and result tables; a whole number of hours.
        reach_s: Time range around a new fix within which ``update`` needs the existing fixes.
    """

    def __init__(
        self, history: DataFrame, checkpoint: str, period_s: int, reach_s: int = 0
    ):
        super().__init__(history.sparkSession, checkpoint)
        self._period_s = period_s
        self._reach_s = reach_s
        ledger_path = (self.checkpoint / "ledger").path
        schema = f"{schemas.FIX_SCHEMA}, block bigint, commit string"
        self._ledger = TimePartitionedTable(
            self.spark, ledger_path, schema, "datetime", period_s
        )
        self.add_stage(
            "follow", history.filter(positions.is_complete()), self._enter, cache=False
        )

    @abstractmethod
    def update(
        self, new_fixes: DataFrame, existing_fixes: DataFrame, commit: str
    ) -> None:
        """Apply ``new_fixes`` to the result, given the ``existing_fixes`` in the same blocks."""

    def _enter(self, batch_df: DataFrame, commit: str) -> None:
        blocks = get_nearby_periods(batch_df, "datetime", _BLOCK_S, self._reach_s)
        ledger_df = self._ledger.read(
            {block * _BLOCK_S // self._period_s for block in blocks}
        )
        # Parquet statistics on the block column let the scan skip files from unrelated batches.
        nearby_df = ledger_df.filter(f"block IN ({', '.join(map(str, blocks))})")
        existing_fixes = nearby_df.filter(F.col("commit") != commit).select(
            schemas.FIX_COLUMNS
        )
        new_fixes = positions.deduplicate_fixes(batch_df).join(
            existing_fixes, ["datetime", "adv_addr"], "anti"
        )
        new_fixes = materialize(new_fixes)
        metadata_cols = {
            "block": period_number("datetime", _BLOCK_S),
            "commit": F.lit(commit),
        }
        self._ledger.append(new_fixes.withColumns(metadata_cols), commit)
        self.update(new_fixes, existing_fixes, commit)
