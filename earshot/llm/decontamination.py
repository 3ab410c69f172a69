"""Benchmark decontamination: detect and remove test set passages in training documents.

Texts are normalized and tokenized into words: A-Z are lowercased, and every non-alphanumeric ASCII
character is a separator. The word windows (n-grams) of the benchmark items are hashed into a set
that is broadcast. Each task hashes every window of its documents and verifies each hit word by
word, so hash collisions never cause false positives. The corpus is not shuffled.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm import batches
from earshot.llm.columns import let, sanitize_text
from earshot.sources.locations import materialize

WINDOW_WORDS = 13
BROADCAST_BYTES = 16 << 20
_FINDINGS = (
    "n_words long, n_hit long, item_ids array<string>, "
    "spans array<struct<start: long, end: long>>"
)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Case-folding lookup table: maps each byte to its lowercase form, or to 0 for a word separator.
_FOLDED = np.array(
    [ord(bytes([b]).lower()) if b > 127 or chr(b).isalnum() else 0 for b in range(256)],
    np.uint8,
)


class _NormalizedWords:
    """The normalized words of a batch of texts as one flat array, with their byte offsets."""

    def __init__(self, texts: pa.Array) -> None:
        data, self.text_bounds = batches.get_utf8_buffers(texts)
        folded = _FOLDED[data]
        is_word_byte = np.concatenate([[False], folded > 0, [False]])
        continues_word = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(is_word_byte[1:] & ~continues_word)
        self.ends = np.flatnonzero(is_word_byte[:-1] & ~continues_word)
        word_offsets = batches.lengths_to_offsets(self.ends - self.starts)
        self.values = batches.split_to_binary_array(
            folded[is_word_byte[1:-1]], word_offsets
        )
        self.counts = np.diff(np.searchsorted(self.starts, self.text_bounds))
        self.text = np.repeat(np.arange(len(texts)), self.counts)


def _window_hashes(codes: np.ndarray, widths: Sequence[int]):
    """Yield ``(width, hashes)`` for each of ``widths``, with one hash per sliding window."""
    hashes = np.zeros(len(codes) + 1, np.uint64)
    codes = codes.astype(np.uint64)
    for width in range(1, max(widths, default=0) + 1):
        hashes = (hashes[:-1] + codes[width - 1 :]) * _MULTIPLIER
        if width in widths:
            yield width, hashes


class WindowSet:
    """Hash index of the word windows in benchmark items. Stores the words to verify matches."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int) -> None:
        words = _NormalizedWords(texts)
        encoded = words.values.dictionary_encode()
        self._item_ids = item_ids.to_pylist()
        self._vocabulary = encoded.dictionary
        self._codes = encoded.indices.to_numpy() + 1
        self._by_width = {}
        window_widths = np.minimum(words.counts, window)[words.text]
        # A single-hash Bloom filter, at most 1/16 full, lets most windows skip the binary search.
        flag_bits = (16 * len(self._codes) + 1).bit_length()
        self._flags = np.zeros(1 << min(flag_bits, 24), bool)
        self._shift = 64 - min(flag_bits, 24)
        for width, hashes in _window_hashes(
            self._codes, np.unique(window_widths).tolist()
        ):
            starts = np.flatnonzero(window_widths[: len(hashes)] == width)
            starts = starts[words.text[starts] == words.text[starts + width - 1]]
            # Deduplicate windows across items, so each hit is verified against a single entry.
            columns = [self._codes[starts + offset] for offset in range(width)]
            order = np.lexsort([*columns, hashes[starts]])
            starts = starts[order]
            entries = np.unique(
                np.concatenate([batches.find_run_starts(c[order]) for c in columns])
            )
            postings = pa.ListArray.from_arrays(
                np.append(entries, len(starts)), words.text[starts]
            )
            self._by_width[width] = hashes[starts[entries]], starts[entries], postings
            self._flags[hashes[starts] >> self._shift] = True

    def search(self, words: _NormalizedWords) -> tuple[np.ndarray, list[set[str]]]:
        """Return a mask of the words in any matching window, and the matched item IDs per text."""
        codes = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy() + 1
        is_hit = np.zeros(len(codes), bool)
        matched_items = [set() for _ in words.counts]
        for width, hashes in _window_hashes(codes, list(self._by_width)):
            entry_hashes, entry_starts, postings = self._by_width[width]
            starts = np.flatnonzero(self._flags[hashes >> self._shift])
            starts = starts[words.text[starts] == words.text[starts + width - 1]]
            low, high = (
                np.searchsorted(entry_hashes, hashes[starts], side)
                for side in ("left", "right")
            )
            starts, entries = np.repeat(starts, high - low), batches.concat_ranges(
                low, high - low
            )
            for offset in range(width):
                is_match = (
                    codes[starts + offset]
                    == self._codes[entry_starts[entries] + offset]
                )
                starts, entries = starts[is_match], entries[is_match]
            for offset in range(width):
                is_hit[starts + offset] = True
            item_offsets = postings.offsets.to_numpy()
            item_indices = postings.values.to_numpy()
            for text_idx, entry in set(
                zip(words.text[starts].tolist(), entries.tolist())
            ):
                matched_items[text_idx].update(
                    item_indices[item_offsets[entry] : item_offsets[entry + 1]]
                )
        return is_hit, [
            {self._item_ids[i] for i in indices} for indices in matched_items
        ]


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: int = 5,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with the ``item_id, text`` rows of ``benchmark_df``.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. Adds
    ``n_words``, ``n_hit`` (words covered by any matching window), ``item_ids`` (sorted, as
    strings), ``spans`` (each run of matched words, as zero-based, end-exclusive UTF-8 byte offsets)
    and ``contaminated`` (at least one word and at least ``min_percent`` percent of words match).

    A benchmark larger than ``broadcast_bytes`` is split into chunks, with one scan per chunk and
    the same result. Null and empty texts have no words in either input, and texts are never
    truncated. Items with a null ID are matched like any other but omitted from ``item_ids``, and
    duplicate items count once. Duplicate documents get identical results. Existing columns with
    the same name as an output column are replaced.
    """
    if window < 1:
        raise ValueError("window must be positive")
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    item_bytes = F.octet_length("text") + F.octet_length(sanitize_text("item_id"))
    n_chunks = (
        items_df.select(F.sum(item_bytes)).first()[0] or 0
    ) // broadcast_bytes + 1
    chunk_id = F.pmod(F.xxhash64("item_id", "text"), n_chunks)
    *previous_chunks, last_chunk = (
        items_df.filter(chunk_id == i) for i in range(n_chunks)
    )
    if previous_chunks:
        previous_df = _find_matches_by_text(documents_df, previous_chunks, window)
        joined_df = documents_df.join(
            previous_df, F.sha2(sanitize_text(), 256) == previous_df["digest"], "left"
        )
        findings_df = _scan(joined_df, last_chunk, window, previous_df["earlier"])
        findings_df = findings_df.drop(previous_df["digest"], previous_df["earlier"])
    else:
        findings_df = _scan(documents_df, last_chunk, window)
    meets_threshold = 100 * F.col("n_hit") >= min_percent * F.col("n_words")
    return findings_df.withColumn(
        "contaminated", (F.col("n_hit") > 0) & meets_threshold
    )


def _find_matches_by_text(
    documents_df: DataFrame, chunks: list[DataFrame], window: int
) -> DataFrame:
    """Return one row per distinct matching text, with a finding for each chunk it matches."""
    all_hits_df = None
    for chunk in chunks:
        hits_df = _scan(documents_df.select("text"), chunk, window).filter(
            F.col("n_hit") > 0
        )
        digest = F.sha2(sanitize_text(), 256)
        finding = F.struct("item_ids", "spans")
        hits_df = materialize(
            hits_df.select(digest.alias("digest"), finding.alias("finding")).distinct()
        )
        all_hits_df = hits_df if all_hits_df is None else all_hits_df.union(hits_df)
    return materialize(
        all_hits_df.groupBy("digest").agg(F.collect_list("finding").alias("earlier"))
    )


def _scan(
    documents_df: DataFrame, items_df: DataFrame, window: int, *earlier: Column
) -> DataFrame:
    item_ids, item_texts = (
        column.combine_chunks() for column in items_df.toArrow().columns
    )
    windows_broadcast = batches.share(
        documents_df.sparkSession, WindowSet(item_ids, item_texts, window)
    )

    def compute_findings(texts: pa.Array, earlier: pa.Array | None = None) -> tuple:
        words = _NormalizedWords(texts)
        is_hit, matched_ids = windows_broadcast.value.search(words)
        if earlier is not None:
            _merge_previous_findings(earlier.to_pylist(), words, is_hit, matched_ids)
        n_hit = np.bincount(words.text[is_hit], minlength=len(texts))
        return (
            words.counts,
            n_hit,
            [sorted(ids - {None}) for ids in matched_ids],
            _build_hit_spans(words, is_hit),
        )

    return batches.with_computed_columns(
        documents_df, compute_findings, _FINDINGS, sanitize_text(), *earlier
    )


def _merge_previous_findings(
    earlier: list, words: _NormalizedWords, is_hit: np.ndarray, matched_ids: list[set]
) -> None:
    for text_idx, findings in enumerate(earlier):
        for finding in findings or ():
            matched_ids[text_idx].update(finding["item_ids"])
            for span in finding["spans"]:
                byte_range = words.text_bounds[text_idx] + np.array(
                    [span["start"], span["end"]]
                )
                is_hit[slice(*np.searchsorted(words.starts, byte_range))] = True


def _build_hit_spans(words: _NormalizedWords, is_hit: np.ndarray) -> pa.Array:
    hits = np.flatnonzero(is_hit)
    # Gaps and islands: the text index and (word index - hit index) are both constant within a run.
    run_starts = batches.find_run_starts(hits - np.arange(len(hits)) + words.text[hits])
    first_words = hits[run_starts]
    last_words = hits[np.append(run_starts, len(hits))[1:] - 1]
    text_starts = words.text_bounds[words.text[first_words]]
    span_bounds = [
        words.starts[first_words] - text_starts,
        words.ends[last_words] - text_starts,
    ]
    list_offsets = np.searchsorted(
        words.text[first_words], np.arange(len(words.text_bounds))
    )
    return pa.ListArray.from_arrays(
        list_offsets, pa.StructArray.from_arrays(span_bounds, ["start", "end"])
    )


def drop_contaminated_documents(findings_df: DataFrame) -> DataFrame:
    """Filter ``find_contamination`` output to uncontaminated rows, leaving their text unchanged."""
    return findings_df.filter(~F.col("contaminated"))


def remove_contaminated_spans(findings_df: DataFrame) -> DataFrame:
    """Remove every span reported by ``find_contamination`` from ``text``, preserving nulls."""
    text_bytes = sanitize_text().cast("binary")
    spans = F.col("spans")
    starts = F.concat(F.array(F.lit(0).cast("long")), spans["end"])
    ends = F.concat(spans["start"], F.array(F.octet_length(text_bytes).cast("long")))
    clean_segments = let(
        text_bytes,
        lambda c: F.zip_with(starts, ends, lambda s, e: F.substr(c, s + 1, e - s)),
    )
    clean_text = F.concat_ws("", clean_segments.cast("array<string>"))
    return findings_df.withColumn(
        "text", F.when(F.size(spans) > 0, clean_text).otherwise(F.col("text"))
    )
