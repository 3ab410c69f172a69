"""The presence service, which turns raw messages into a fix history and a position store."""

from datetime import datetime

from pyspark.sql import DataFrame

from earshot import schemas
from earshot.operators import admission, locate
from earshot.rules import DEFAULT_RULES, Rules
from earshot.sources.appends import read_committed_rows
from earshot.sources.history import append_fixes
from earshot.sources.store import PositionStore
from earshot.sources.tables import stream_readings
from earshot.streaming.ingest import IngestJob
from earshot.streaming.windows import score_closed_windows


class PresenceService(IngestJob):
    """Ingests the feed, then streams the decoded readings to locate each beacon.

    Each fix is computed once, when its window closes, and is written to both the history and the
    store. The only streaming state is one running score per open window, beacon and sniffer.

    Args:
        messages: Raw message stream, as returned by ``stream_messages``.
        history: Table that fixes are appended to. Other jobs may also append to it.
        store: Directory of the latest-position store, new or existing.
        decoded: Output directory for the readings and quarantine tables; see ``IngestJob``.
        checkpoint: Checkpoint directory, exclusive to this job.
        update_log: Optional table that logs every update to an existing store entry.
        method: Sniffer scoring method; one of ``locate.SCORING_METHODS``.
        expire: Whether store entries are removed ``rules.expiry_s`` after their fix.
        strict: Whether to reject null and non-numeric values instead of coercing them.
        reorder_s: How far out of publish order the source may deliver messages. Fixes are
            delayed by the same amount.
        rules: Settings for the installation.
    """

    def __init__(
        self,
        messages: DataFrame,
        *,
        history: str,
        store: str,
        decoded: str,
        checkpoint: str,
        update_log: str | None = None,
        method: str = "mean",
        expire: bool = True,
        strict: bool = False,
        reorder_s: int = 0,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        locate.check_method(method)
        super().__init__(
            messages, decoded=decoded, checkpoint=checkpoint, strict=strict
        )
        self.store = PositionStore(self.spark, store, update_log)
        self._history = history
        self._expiry_s = rules.expiry_s if expire else None

        own_readings = admission.filter_own_readings(
            stream_readings(self.spark, decoded), rules
        )
        wait_s = rules.grace_s + reorder_s
        accepted_readings = self.admit(
            own_readings, admission.discard_reason(rules), wait_s, rules.window_s
        )
        scores = score_closed_windows(
            accepted_readings, self.clock.heartbeats(), wait_s, method, rules=rules
        )
        self.add_stage("locate", scores, self._publish_fixes)

    def history(self) -> DataFrame:
        return read_committed_rows(self.spark, self._history, schemas.FIX_SCHEMA)

    def time_passed(self, now: datetime) -> None:
        if self._expiry_s is not None:
            self.store.expire(now, self._expiry_s)

    def _publish_fixes(self, scores: DataFrame, commit: str) -> None:
        fixes = append_fixes(
            locate.select_strongest_sniffer(scores), self._history, commit
        )
        self.store.upsert(fixes, commit, self._expiry_s)
