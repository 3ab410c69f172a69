"""Toxicity scoring of deobfuscated text, using markers learned from labelled documents.

A marker is a word or a word prefix. Scores follow a noisy-OR model: each marker in a text
independently makes it toxic with its own probability. An insult therefore counts as much in a long
text as in a short one, and length alone never causes a text to be flagged.
"""

import heapq
import math
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm import batches
from earshot.llm.columns import sanitize_text
from earshot.llm.deobfuscation import Deobfuscator, with_restored_text
from earshot.sources.locations import materialize

THRESHOLD = 0.7
SAMPLE_ROWS = 30_000
BATCH_MARKERS = 2_000
_STEM_LENGTHS = (4, 5, 6)
# Weight of a clean example containing a marker, relative to a toxic one.
_CLEAN_WEIGHT = 4
_MIN_SUPPORT = 0.5
# Examples are near-duplicates if at least this fraction of their MinHash values match.
_NEAR_DUPLICATE_SIMILARITY = 0.75
_NUM_MINHASHES = 16


@dataclass(frozen=True)
class ToxicityModel:
    """A deobfuscator, per-marker probabilities and the background probability without markers.

    Every marker starts with a space. Whole-word markers also end with one.
    """

    deobfuscator: Deobfuscator
    markers: dict[str, float]
    background: float


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    deobfuscator: Deobfuscator,
    sample_rows: int = SAMPLE_ROWS,
    batch_markers: int = BATCH_MARKERS,
) -> ToxicityModel:
    """Learn markers from at most ``sample_rows`` of the ``doc_id, toxic`` rows of ``labels``.

    Rows are sampled by hash, and every marker associated with the toxic class is a candidate.
    Candidates are fetched ``batch_markers`` at a time, which does not affect the result. Null
    labels are dropped and texts are deduplicated. Without toxic examples the model has no markers
    and predicts nothing as toxic.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    sample = (
        valid_labels.distinct()
        .orderBy(F.xxhash64("doc_id"), "toxic")
        .limit(sample_rows)
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    words = F.array_distinct(F.split("restored", " ")).alias("words")
    examples = with_restored_text(texts, deobfuscator).select("toxic", words).distinct()
    examples = materialize(examples.withColumn("example", F.xxhash64("words")))
    features = examples.select(
        "example", "toxic", F.explode(_extract_markers("words")).alias("marker")
    )
    counts = examples.select(
        F.count("*"), F.count_if("toxic"), F.sum(F.size("words"))
    ).first()
    toxic_examples = examples.filter("toxic").select(
        "example", _minhash_signature("words").alias("signature")
    )
    toxic_examples = toxic_examples.toArrow().sort_by("example")
    markers, background = _select_markers(
        _find_candidate_markers(features), toxic_examples, batch_markers, *counts
    )
    return ToxicityModel(deobfuscator, markers, background)


def _extract_markers(words_col: str) -> Column:
    def extract_word_markers(word: Column) -> Column:
        padded = F.concat(F.lit(" "), word, F.lit(" "))
        return F.array(
            padded, *(F.substring(padded, 1, 1 + length) for length in _STEM_LENGTHS)
        )

    return F.array_distinct(
        F.flatten(F.transform(F.array_remove(words_col, ""), extract_word_markers))
    )


def _minhash_signature(words_col: str) -> Column:
    def min_hash(seed: int) -> Column:
        return F.array_min(
            F.transform(words_col, lambda word: F.xxhash64(word, F.lit(seed)))
        )

    return F.array(*map(min_hash, range(_NUM_MINHASHES)))


def _find_canonical_indices(signatures: pa.ChunkedArray) -> np.ndarray:
    """Map each example to the index of the first example in its near-duplicate group."""
    hashes = (
        signatures.combine_chunks().flatten().to_numpy().reshape(-1, _NUM_MINHASHES)
    )
    canonical_indices = np.arange(len(hashes))
    remaining = np.arange(len(hashes))
    while len(remaining):
        is_duplicate = (hashes[remaining] == hashes[remaining[0]]).mean(
            axis=1
        ) >= _NEAR_DUPLICATE_SIMILARITY
        canonical_indices[remaining[is_duplicate]] = remaining[0]
        remaining = remaining[~is_duplicate]
    return canonical_indices


def _find_candidate_markers(features: DataFrame) -> DataFrame:
    """Return markers associated with the toxic class, one row per toxic example containing them."""
    counts = features.groupBy("marker").agg(
        F.count_if("toxic").alias("n_toxic"),
        F.count_if(~F.col("toxic")).alias("n_clean"),
    )
    candidates = materialize(
        counts.filter(F.col("n_toxic") >= 2 + _CLEAN_WEIGHT * F.col("n_clean"))
    )
    occurrences = features.filter("toxic").join(candidates, "marker")
    return materialize(occurrences.select("marker", "n_clean", "example"))


def _fetch_candidate_batch(
    candidates: DataFrame, weights: pa.Table, evaluated: list[str], batch_size: int
) -> pa.Table:
    """Collect the unevaluated markers with the highest support, and the examples containing them.

    Support never increases, so markers below ``_MIN_SUPPORT`` can safely be pruned.
    """
    spark = candidates.sparkSession
    evaluated_df = spark.createDataFrame(
        pa.table({"marker": pa.array(evaluated, pa.string())})
    )
    occurrences = candidates.join(evaluated_df, "marker", "anti")
    occurrences = occurrences.join(
        F.broadcast(spark.createDataFrame(weights)), "example"
    )
    scored = occurrences.groupBy("marker", "n_clean").agg(
        F.sort_array(F.collect_list("example")).alias("examples"),
        (F.sum("say") - _CLEAN_WEIGHT * F.col("n_clean")).alias("support"),
    )
    sort_keys = F.desc("support"), F.length("marker").desc(), "marker"
    return (
        scored.filter(F.col("support") >= _MIN_SUPPORT)
        .orderBy(*sort_keys)
        .limit(batch_size)
        .toArrow()
    )


def _select_markers(
    candidates: DataFrame,
    toxic_examples: pa.Table,
    batch_markers: int,
    n_examples: int,
    n_toxic: int,
    n_words: int,
) -> tuple[dict[str, float], float]:
    """Select markers greedily and return their probabilities and the background probability.

    A marker must co-occur with the toxic label more than any word in the sample would by chance.
    Selecting it halves the weight (the ``say`` column) of the examples it covers. Once covered,
    near-duplicates count as a single example, so a text's other words do not become markers however
    often it is duplicated.

    A batch is processed until a marker outside it could rank highest. All unevaluated markers are
    then re-ranked to fetch the next batch.
    """
    ids = toxic_examples["example"].to_numpy()
    canonical_indices = _find_canonical_indices(toxic_examples["signature"])
    weights = np.ones(len(toxic_examples))
    selected = {}
    indices_by_marker = {}
    evaluated = []

    def make_heap_entry(marker: str, n_clean: int, indices: np.ndarray) -> tuple:
        return (
            (_CLEAN_WEIGHT * n_clean - weights[indices].sum(), -len(marker), marker),
            marker,
            n_clean,
            indices,
        )

    def estimate_background() -> float:
        n_covered = np.count_nonzero(weights < 1)
        return (n_toxic - n_covered + 1) / (n_examples - n_covered + 2)

    def is_significant(indices: np.ndarray) -> bool:
        probabilities = np.where(
            weights[indices] < 1, n_toxic / n_examples, estimate_background()
        )
        return np.log(probabilities).sum() + math.log(n_words / len(indices)) < 0

    def deduplicate_covered(indices: np.ndarray) -> np.ndarray:
        covered = indices[weights[indices] < 1]
        _, first_indices = np.unique(canonical_indices[covered], return_index=True)
        return np.concatenate([indices[weights[indices] == 1], covered[first_indices]])

    def evaluate_marker(marker: str, n_clean: int, indices: np.ndarray) -> None:
        evaluated.append(marker)
        overlapping = [
            other
            for other in selected
            if other.startswith(marker) or marker.startswith(other)
        ]
        new_indices = np.setdiff1d(
            indices,
            np.concatenate(
                [indices[:0], *(indices_by_marker[other] for other in overlapping)]
            ),
        )
        deduplicated = deduplicate_covered(new_indices)
        if weights[
            deduplicated
        ].sum() - _CLEAN_WEIGHT * n_clean >= _MIN_SUPPORT and is_significant(
            deduplicated
        ):
            selected[marker], indices_by_marker[marker] = (len(indices) + 1) / (
                len(indices) + n_clean + 2
            ), indices
            weights[new_indices] /= 2

    is_last_batch = False
    while not is_last_batch:
        weight_table = pa.table({"example": ids, "say": weights})
        batch = _fetch_candidate_batch(
            candidates, weight_table, evaluated, batch_markers
        )
        indices = (
            np.searchsorted(ids, example_ids.values.to_numpy())
            for example_ids in batch["examples"]
        )
        heap = sorted(
            map(
                make_heap_entry,
                batch["marker"].to_pylist(),
                batch["n_clean"].to_pylist(),
                indices,
            )
        )
        is_last_batch = len(heap) < batch_markers
        cutoff = (math.inf,) if is_last_batch else heap[-1][0]
        while heap and heap[0][0] <= cutoff:
            priority, *candidate = heapq.heappop(heap)
            if (updated_entry := make_heap_entry(*candidate))[0] == priority:
                evaluate_marker(*candidate)
            else:
                heapq.heappush(heap, updated_entry)
    return selected, min(float(estimate_background()), 0.5)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, and ``is_toxic`` for scores of at least ``threshold``.

    Null and empty texts get the model's background score. Texts are never truncated, duplicate
    rows get the same score, and existing columns with the output names are overwritten.
    """
    automaton = ahocorasick.Automaton()
    for marker in model.markers:
        automaton.add_word(marker, marker)
    automaton.make_automaton()
    broadcast_model = batches.share(documents.sparkSession, (model, automaton))

    def score_text(text: str) -> float:
        model, automaton = broadcast_model.value
        matches = (
            automaton.iter(f" {model.deobfuscator.restore(text)} ")
            if model.markers
            else ()
        )
        matched_markers = sorted({marker for _, marker in matches})
        return 1 - (1 - model.background) * math.prod(
            1 - model.markers[m] for m in matched_markers
        )

    def score_batch(texts: pa.Array) -> list[list[float]]:
        return [[score_text(text) for text in texts.to_pylist()]]

    scored = batches.with_computed_columns(
        documents, score_batch, "toxicity double", sanitize_text()
    )
    return scored.withColumn("is_toxic", F.col("toxicity") >= threshold)
