"""Sync the latest-position store with a fix history that other jobs append to."""

from pyspark.sql import DataFrame

from earshot.sources.store import PositionStore
from earshot.streaming.job import StreamJob


class StoreSyncJob(StreamJob):
    """Upserts fixes, which may arrive out of order. No watermark is needed, and nothing expires.

    Args:
        history: The stream of fixes, e.g. from ``stream_history``.
        store: Directory of the latest-position store, new or existing.
        checkpoint: The job's checkpoint directory.
        update_log: Optional table to which every replacement in the store is appended.
    """

    def __init__(
        self,
        history: DataFrame,
        *,
        store: str,
        checkpoint: str,
        update_log: str | None = None
    ) -> None:
        super().__init__(history.sparkSession, checkpoint)
        self.store = PositionStore(self.spark, store, update_log)
        self.add_stage("sync", history, self.store.upsert, cache=False)
