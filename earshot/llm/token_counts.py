"""Token totals by source, language and tokenizer version, maintained incrementally by signed deltas.

Only changed documents need to be tokenized when the corpus changes. Each batch of changes is
aggregated into a small delta and committed by a single rename, keyed by batch id. Addition is
commutative, so batches may arrive in any order and from multiple writers.
"""

import hashlib
import json
import uuid
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm import batches
from earshot.llm.columns import sanitize_text
from earshot.llm.tokenizing import ENCODE_SLICE_BYTES, Encoder
from earshot.sources.appends import append_once
from earshot.sources.locations import Location

KEY_COLUMNS = ("source", "lang", "tokenizer_version")
MEASURE_COLUMNS = ("n_documents", "n_tokens", "n_bytes")
_TOTALS_SCHEMA = ", ".join(
    [
        *(f"{key} string" for key in KEY_COLUMNS),
        *(f"{name} long" for name in MEASURE_COLUMNS),
    ]
)


def count_tokens(documents: DataFrame, encoder: Encoder) -> DataFrame:
    """Add ``n_tokens``, ``n_bytes`` and ``tokenizer_version``, replacing columns of those names.

    Texts are never truncated, and a null text is treated as empty.
    """
    broadcast_encoder = batches.share(documents.sparkSession, encoder)

    def compute_lengths(texts: pa.Array) -> list[np.ndarray]:
        return [
            np.diff(broadcast_encoder.value.encode(texts)[1]),
            np.diff(batches.get_utf8_buffers(texts)[1]),
        ]

    counts = batches.with_computed_columns(
        documents,
        compute_lengths,
        "n_tokens long, n_bytes long",
        sanitize_text(),
        slice_bytes=ENCODE_SLICE_BYTES,
    )
    return counts.withColumn("tokenizer_version", F.lit(encoder.version))


def build_insert_delta(counts: DataFrame) -> DataFrame:
    """Build the delta that adds these ``count_tokens`` rows. Duplicate rows are each counted."""
    return _to_signed_delta(counts, 1)


def build_delete_delta(counts: DataFrame) -> DataFrame:
    """Build the delta that retracts these rows, which must match the rows that were inserted."""
    return _to_signed_delta(counts, -1)


def build_update_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build the delta for documents whose text, source, language or tokenizer changed."""
    return build_delete_delta(before).union(build_insert_delta(after))


def _to_signed_delta(counts: DataFrame, sign: int) -> DataFrame:
    measures = (F.lit(1), F.zeroifnull("n_tokens"), F.zeroifnull("n_bytes"))
    return counts.select(
        *(F.col(key).cast("string") for key in KEY_COLUMNS),
        *(
            (sign * measure.cast("long")).alias(name)
            for measure, name in zip(measures, MEASURE_COLUMNS)
        ),
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    sums = deltas.groupBy(*KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in MEASURE_COLUMNS)
    )
    return sums.filter(F.greatest(*map(F.abs, MEASURE_COLUMNS)) > 0)


class TokenRollup:
    """Token totals stored at ``path`` as the latest snapshot plus any uncompacted deltas.

    Null is a valid key, and a null count is treated as zero. Keys whose totals are all zero are
    dropped. A delete that arrives before its insert shows as a negative total until the insert does.
    """

    def __init__(self, spark: SparkSession, path: str, fold_every: int = 16) -> None:
        """Deltas are compacted into a new snapshot whenever ``fold_every`` have accumulated."""
        self._spark = spark
        self._deltas = Location(spark, path) / "deltas"
        self._snapshots = Location(spark, path) / "snapshots"
        self._fold_every = fold_every

    def commit(self, batch_id: str, delta: DataFrame, *extra_deltas: DataFrame) -> bool:
        """Commit deltas atomically. If ``batch_id`` is already committed, skip it and return False."""
        name = f"batch-{hashlib.sha256(batch_id.encode()).hexdigest()[:32]}"
        if (self._deltas / name).exists():
            return False
        append_once(
            _sum_deltas(reduce(DataFrame.union, extra_deltas, delta)),
            self._deltas.path,
            name,
        )
        delta_names, paths = self._state()
        if len(paths) >= self._fold_every:
            self._fold(delta_names, paths)
        return True

    def totals(self) -> DataFrame:
        """Return ``n_documents``, ``n_tokens`` and ``n_bytes`` per key; empty before any commit."""
        return self._sum_of(self._state()[1])

    def _state(self) -> tuple[list[str], list[str]]:
        """Return all committed delta names, and the latest snapshot and uncompacted delta paths."""
        compacted, paths = set(), []
        if snapshots := self._snapshots.names():
            latest_snapshot = self._snapshots / snapshots[-1]
            compacted = set(json.loads((latest_snapshot / "deltas.json").read_text()))
            paths.append((latest_snapshot / "totals").path)
        uncompacted = [name for name in self._deltas.names() if name not in compacted]
        return [*compacted, *uncompacted], paths + [
            (self._deltas / name).path for name in uncompacted
        ]

    def _sum_of(self, paths: list[str]) -> DataFrame:
        return _sum_deltas(self._spark.read.schema(_TOTALS_SCHEMA).parquet(*paths))

    def _fold(self, delta_names: list[str], paths: list[str]) -> None:
        staging_dir = self._snapshots.draft()
        self._sum_of(paths).write.parquet((staging_dir / "totals").path)
        staging_dir.publish_text("deltas.json", json.dumps(sorted(delta_names)))
        staging_dir.publish_as(
            self._snapshots / f"{len(delta_names):012d}-{uuid.uuid4().hex[:12]}"
        )
