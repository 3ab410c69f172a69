"""Pack documents into fixed-capacity training sequences using first-fit decreasing.

Documents are split into pieces no longer than one sequence. The pieces are hash-partitioned into
groups of bounded size and each group is packed independently, so a large source or document cannot
skew a single task. A few thousand pieces per group is enough to leave very little padding.
"""

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm import batches
from earshot.llm.columns import sanitize_text
from earshot.llm.tokenizing import ENCODE_SLICE_BYTES, Encoder

CAPACITY = 2048
GROUP_BYTES = 4 << 20
# Per-document overhead added to the text size, so that groups of empty texts stay bounded.
_DOCUMENT_BYTES = 64
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class TournamentTree:
    """Tracks the free space in each bin. Each internal node stores the maximum of its subtree."""

    def __init__(self, n_bins: int, capacity: int) -> None:
        self._capacity = capacity
        self._first_leaf = 1 << max(n_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin with enough space and return ``(bin_index, offset)``."""
        free_space, node = self._room, 1
        if free_space[node] < size:
            raise ValueError(f"no bin has room for {size}")
        while node < self._first_leaf:
            node = 2 * node + (free_space[2 * node] < size)
        placement = node - self._first_leaf, self._capacity - free_space[node]
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement


def pack_documents(
    documents: DataFrame,
    encoder: Encoder,
    capacity: int = CAPACITY,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece to a sequence.

    Returns one row per piece: ``doc_id, start, length, doc_tokens, ids, sequence_id, offset``.
    ``start`` is the piece's position in its document and ``offset`` is its position in its
    sequence, which has no gaps. ``ids`` holds little-endian unsigned 32-bit integers. A document
    that fits in one sequence is never split; a longer one fills whole sequences and its remainder
    is packed. Sequence ids are unique but not consecutive. Each group holds about ``group_bytes``
    of text.

    For distinct rows the result depends on ``seed`` but not on partitioning, as pieces of equal
    length are ordered by id. Null text is treated as empty. Duplicate rows and rows with a null id
    are all packed. Other columns are ignored, and empty input produces no pieces.
    """
    if capacity < 1 or group_bytes < 1:
        raise ValueError("capacity and group_bytes must be positive")
    texts_df = documents.select(
        sanitize_text().alias("text"), F.col("doc_id").cast("long")
    )
    total_bytes = (
        texts_df.select(F.sum(F.octet_length("text") + _DOCUMENT_BYTES)).first()[0] or 0
    )
    broadcast_encoder = batches.share(documents.sparkSession, encoder)
    id_type = encoder.id_type

    def tokenize_and_split(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        occurrences = Counter()
        for batch in record_batches:
            for texts, doc_ids in batches.iter_slices(
                batch.columns, ENCODE_SLICE_BYTES
            ):
                yield _split_into_pieces(
                    doc_ids,
                    *broadcast_encoder.value.encode(texts),
                    capacity,
                    occurrences,
                )

    def pack_group(pieces: pa.Table) -> pa.Table:
        return _first_fit_decreasing(pieces, capacity, id_type)

    piece_hash = F.xxhash64(F.lit(seed), "doc_id", "start", "salt")
    pieces_df = texts_df.mapInArrow(tokenize_and_split, f"{_PIECE_SCHEMA}, salt long")
    grouped = pieces_df.withColumn(
        "group", F.pmod(piece_hash, total_bytes // group_bytes + 1)
    ).groupBy("group")
    return grouped.applyInArrow(
        pack_group, f"{_PIECE_SCHEMA}, sequence_id long, offset long"
    )


def _split_into_pieces(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_offsets: np.ndarray,
    capacity: int,
    occurrences: Counter,
) -> pa.RecordBatch:
    # The salt distinguishes rows that share a doc_id, by content checksum and occurrence count.
    salts = []
    for doc_id, doc_token_ids in zip(
        doc_ids.to_pylist(), np.split(token_ids, doc_offsets[1:-1])
    ):
        checksum = zlib.crc32(doc_token_ids)
        salts.append(occurrences[doc_id, checksum] << 32 | checksum)
        occurrences[doc_id, checksum] += 1
    doc_tokens = np.diff(doc_offsets)
    n_pieces = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(doc_ids)), n_pieces)
    starts = capacity * batches.concat_ranges(np.zeros_like(n_pieces), n_pieces)
    piece_offsets = np.append(doc_offsets[doc_indices] + starts, len(token_ids))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": np.diff(piece_offsets),
            "doc_tokens": doc_tokens[doc_indices],
            "ids": batches.split_to_binary_array(token_ids, piece_offsets),
            "salt": np.array(salts, np.int64)[doc_indices],
        }
    )


def _first_fit_decreasing(
    pieces: pa.Table, capacity: int, id_type: np.dtype
) -> pa.Table:
    tie_breakers = [(name, "ascending") for name in ("doc_id", "start", "salt")]
    pieces = pieces.sort_by([("length", "descending"), *tie_breakers])
    lengths = pieces["length"].to_pylist()
    # First fit leaves at most one bin half empty, which bounds the number of bins needed.
    bins = TournamentTree(2 * sum(lengths) // capacity + 1, capacity)
    bin_indices, offsets = np.array([bins.place(length) for length in lengths]).T
    token_ids = np.frombuffer(b"".join(pieces["ids"].to_pylist()), id_type).astype(
        "<u4"
    )
    return pa.table(
        {
            **{
                name: pieces[name]
                for name in ("doc_id", "start", "length", "doc_tokens")
            },
            "ids": batches.split_to_binary_array(
                token_ids, batches.lengths_to_offsets(lengths)
            ),
            "sequence_id": (pieces["group"][0].as_py() << 32) + bin_indices,
            "offset": offsets,
        }
    )


def assemble_sequences(
    pieces_df: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from ``pack_documents`` into sequences.

    Returns one row per sequence: ``sequence_id, doc_ids, lengths, ids``. ``lengths`` lists the
    piece lengths in order, for building an attention mask that prevents cross-document attention.
    ``ids`` is padded to ``capacity``, unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"), F.sum("length").alias("n")
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_ids = F.rpad(token_ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little")))
    return sequences_df.select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
        F.when(F.bit_count("n") == 1, token_ids).otherwise(padded_ids).alias("ids"),
    )
