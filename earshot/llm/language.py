"""Language identification with a nearest-centroid classifier.

Each text is an L2-normalized TF-IDF vector over hashed character n-grams. Each language is
clustered into several centroids, since it can appear in several styles and scripts. A text is
assigned the language of the centroid with the highest cosine similarity, unless its distance
exceeds the rejection threshold learned from that language's training texts.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from earshot.llm import batches
from earshot.llm.columns import sanitize_text

UNDETERMINED = "und"
ACCEPTED_SHARE = 0.995
_LONGEST_NGRAM = 3
_FEATURE_BITS = 16
_N_FEATURES = 1 << _FEATURE_BITS
_FEATURE_TYPE = np.min_scalar_type(_N_FEATURES - 1)
_MULTIPLIER = np.uint32(0x9E3779B1)
_CLUSTERING_STEPS = 25
_N_DRAWS = 1 << 62
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights and centroids, with a language and a rejection threshold for each centroid."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    max_distances: np.ndarray


@dataclass(frozen=True)
class _Vectors:
    """Sparse unit vectors in COO format: text ``rows[i]`` has ``weights[i]`` at ``features[i]``."""

    n_rows: int
    rows: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, idf: np.ndarray) -> "_Vectors":
        rows, features, counts = _count_ngrams(texts)
        weights = (1 + np.log(counts)) * idf[features]
        norms = np.sqrt(np.bincount(rows, weights**2))
        return cls(
            len(texts), rows, features, (weights / norms[rows]).astype(np.float32)
        )

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the cosine similarity matrix of shape ``(n_rows, n_centroids)``."""
        similarities = np.zeros((self.n_rows, len(centroids)))
        row_starts = batches.find_run_starts(self.rows)
        for column, centroid in zip(similarities.T, centroids):
            products = centroid[self.features] * self.weights
            column[self.rows[row_starts]] = np.add.reduceat(products, row_starts)
        return similarities

    def sums(self, cluster_ids: np.ndarray, n_clusters: int) -> np.ndarray:
        """Return the sum of the vectors in each cluster."""
        flat_indices = cluster_ids[self.rows] * _N_FEATURES + self.features
        return np.bincount(
            flat_indices, self.weights, n_clusters * _N_FEATURES
        ).reshape(n_clusters, -1)


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the lowercased, space-delimited words, and the text offsets."""
    padded = "".join(f" {text} " for text in texts.to_pylist())
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    char_map = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(char_map):
        is_word_char = unicodedata.category(chr(code_point))[0] in "LM"
        char_map[code_point] = ord(chr(code_point).lower()[0] if is_word_char else " ")
    code_points = char_map[code_points]
    offsets = batches.lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 2)
    is_space = code_points == ord(" ")
    is_extra_space = np.append(False, is_space[1:] & is_space[:-1])
    is_extra_space[offsets[:-1]] = False
    return code_points[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _extract_sorted_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-gram features, sorted within each text, and the text offsets."""
    code_points, offsets = _to_code_points(texts)
    features_by_length = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for shift in range(_LONGEST_NGRAM):
        hashes = (hashes[:-1] + code_points[shift:]) * _MULTIPLIER
        features_by_length.append((hashes >> 32 - _FEATURE_BITS).astype(_FEATURE_TYPE))
    features_by_text = [
        np.concatenate(
            [
                features[start : max(start, stop - shift)]
                for shift, features in enumerate(features_by_length)
            ]
        )
        for start, stop in pairwise(offsets.tolist())
    ]
    for features in features_by_text:
        # For 16-bit integers, NumPy's stable sort is a radix sort, which runs in linear time.
        features.sort(kind="stable")
    return np.concatenate(features_by_text), batches.lengths_to_offsets(
        [len(features) for features in features_by_text]
    )


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(rows, features, counts)`` for the n-grams of lowercased words, including spaces."""
    features, offsets = _extract_sorted_features(texts)
    is_run_start = np.append(True, features[1:] != features[:-1])
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    rows = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(run_starts, offsets))
    )
    counts = np.diff(run_starts, append=len(features))
    return rows, features[run_starts].astype(np.int64), counts


def training_label() -> Column:
    """Return a row's training label: its ``lang``, or null if its ``text`` has no letters."""
    return F.when(sanitize_text().rlike(_LETTER), F.col("lang").cast("string"))


def fit_language_model(
    documents: DataFrame,
    n_centroids: int = 4,
    sample_rows: int = 1000,
    accepted_share: float | None = ACCEPTED_SHARE,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Args:
        documents: Training data. Document frequencies and rejection thresholds are not sampled.
        n_centroids: Maximum number of clusters per language.
        sample_rows: Maximum number of distinct texts to cluster per language, sampled by hash.
        accepted_share: Fraction of a language's own texts that fall within its threshold. If None,
            scoring is skipped and no text is rejected by distance until
            ``fit_rejection_thresholds`` is called.
        max_languages: Maximum number of languages; more raise ``ValueError``. This bounds the
            model size, as each centroid takes 256 KiB.
    """
    training_df = documents.select(
        sanitize_text().alias("text"), F.col("lang").cast("string")
    )
    training_df = training_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    )
    training_df = training_df.withColumn("draw", F.pmod(F.xxhash64("text"), _N_DRAWS))
    count_exprs = F.count("*").alias("n_texts"), F.count_distinct("draw").alias(
        "n_distinct"
    )
    lang_counts = (
        training_df.groupBy("lang")
        .agg(*count_exprs)
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(lang_counts) > max_languages:
        raise ValueError(f"lang has more than max_languages={max_languages} values")
    idf = 1 + np.log(
        (1 + sum(row.n_texts for row in lang_counts))
        / (1 + _compute_document_frequencies(training_df))
    )

    def cluster_language(sample: pa.Table) -> pa.Table:
        cluster_sums = _spherical_k_means(
            sample.sort_by("draw")["text"][:sample_rows], idf, n_centroids
        )
        serialized = [vector.astype("<f4").tobytes() for vector in cluster_sums]
        return pa.table(
            {"lang": sample["lang"][: len(serialized)], "vector": serialized}
        )

    grouped = _sample_per_language(training_df, lang_counts, sample_rows).groupBy(
        "lang"
    )
    cluster_rows = sorted(
        grouped.applyInArrow(cluster_language, "lang string, vector binary").collect()
    )
    cluster_sums = np.frombuffer(
        b"".join(row.vector for row in cluster_rows), "<f4"
    ).reshape(-1, _N_FEATURES)
    languages = np.array([row.lang for row in cluster_rows], object)
    is_valid = _is_correctly_labeled(cluster_sums, languages)
    model = LanguageModel(
        idf,
        _l2_normalize(cluster_sums[is_valid]),
        languages[is_valid],
        np.ones(is_valid.sum()),
    )
    if accepted_share is None:
        return model
    return fit_rejection_thresholds(
        identify_language(training_df, model), model, accepted_share
    )


def fit_rejection_thresholds(
    scored_df: DataFrame, model: LanguageModel, accepted_share: float = ACCEPTED_SHARE
) -> LanguageModel:
    """Fit the rejection thresholds on training rows scored by ``identify_language``."""
    return replace(
        model,
        max_distances=_compute_distance_thresholds(model, scored_df, accepted_share),
    )


def _compute_document_frequencies(df: DataFrame) -> np.ndarray:
    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_N_FEATURES, np.int64)
        for batch in record_batches:
            for (texts,) in batches.iter_slices(batch.columns):
                counts += np.bincount(_count_ngrams(texts)[1], minlength=_N_FEATURES)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts_df = df.select("text").mapInArrow(
        count_partition, "feature long, n long"
    )
    features, counts = partial_counts_df.groupBy("feature").sum("n").toArrow().columns
    return np.bincount(features.to_numpy(), counts.to_numpy(), _N_FEATURES)


def _sample_per_language(
    df: DataFrame, lang_counts: list[Row], sample_rows: int
) -> DataFrame:
    """Sample about ``sample_rows`` distinct texts per language, filtering before the shuffle."""
    fractions = F.map_from_arrays(
        F.lit([row.lang for row in lang_counts]).cast("array<string>"),
        F.lit([sample_rows / row.n_distinct for row in lang_counts]).cast(
            "array<double>"
        ),
    )
    return df.filter(F.col("draw") / _N_DRAWS <= fractions[F.col("lang")]).distinct()


def _spherical_k_means(
    texts: pa.ChunkedArray, idf: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Run spherical k-means, seeded with the first texts, and return each cluster's vector sum."""
    vector_batches = [
        _Vectors.of(batch, idf)
        for chunk in texts.chunks
        for (batch,) in batches.iter_slices([chunk])
    ]
    seeds = _Vectors.of(texts[:n_clusters].combine_chunks(), idf)
    sums = seeds.sums(np.arange(seeds.n_rows), seeds.n_rows)
    for _ in range(_CLUSTERING_STEPS):
        previous_sums, centroids = sums, _l2_normalize(sums)
        sums = sum(
            batch.sums(batch.cosines(centroids).argmax(1), len(centroids))
            for batch in vector_batches
        )
        sums = sums[sums.any(axis=1)]
        if np.array_equal(previous_sums, sums):
            break
    return sums


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _is_correctly_labeled(
    cluster_sums: np.ndarray, languages: np.ndarray
) -> np.ndarray:
    """Return a mask of the clusters to keep.

    A cluster closer to another language than to its own is treated as mislabeled. Each language
    always keeps at least its best cluster.
    """
    label_mask = languages[:, None] == np.unique(languages)
    similarities = (
        _l2_normalize(cluster_sums) @ _l2_normalize(label_mask.T @ cluster_sums).T
    )
    margins = similarities[label_mask] - similarities.max(axis=1, initial=0)
    return margins == [margins[languages == lang].max() for lang in languages]


def _compute_distance_thresholds(
    model: LanguageModel, scored_df: DataFrame, accepted_share: float
) -> np.ndarray:
    """Return, per centroid, the ``accepted_share`` quantile of its language's cosine distances."""
    # Round up to thousandths so that the exact percentile needs at most 1,001 counters.
    threshold = (
        F.percentile(F.ceil(1000 * (1 - F.col("similarity"))), accepted_share) / 1000
    )
    correct_df = scored_df.filter(F.col("lang") == F.col("nearest_lang"))
    thresholds_by_lang = dict(correct_df.groupBy("lang").agg(threshold).collect())
    return np.array([thresholds_by_lang.get(lang, 1.0) for lang in model.languages])


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted ``language``, along with ``centroid``, ``nearest_lang`` and ``similarity``.

    ``language`` is ``und`` if the distance to the nearest centroid exceeds its threshold. Null
    texts, texts without letters, and all texts scored by an empty model get a null centroid,
    similarity 0 and ``und`` in both language columns. Ties are broken by language name. Texts are
    never truncated, duplicate rows get the same result, and existing output columns are
    overwritten.
    """
    broadcast_model = batches.share(documents.sparkSession, model)

    def predict_batch(texts: pa.Array) -> tuple:
        model = broadcast_model.value
        similarities = _Vectors.of(texts, model.idf).cosines(model.centroids)
        # Append a column of zeros as a sentinel for "no centroid".
        similarities = np.pad(similarities, [(0, 0), (0, 1)])
        sentinel = len(model.centroids)
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        centroid_ids = np.where(has_letter, similarities.argmax(axis=1), sentinel)
        similarity = similarities[np.arange(len(texts)), centroid_ids].clip(0, 1)
        nearest_lang = np.append(model.languages, UNDETERMINED)[centroid_ids]
        is_accepted = 1 - similarity <= np.append(model.max_distances, 0)[centroid_ids]
        language = np.where(is_accepted, nearest_lang, UNDETERMINED)
        return (
            language,
            pa.array(centroid_ids, mask=centroid_ids == sentinel),
            nearest_lang,
            similarity,
        )

    schema = "language string, centroid long, nearest_lang string, similarity double"
    return batches.with_computed_columns(
        documents, predict_batch, schema, sanitize_text()
    )


def apply_rejection_thresholds(scored_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Recompute ``language`` using the rejection thresholds of ``model``.

    The rows must have been scored with the same centroids.
    """
    max_distances = F.lit(model.max_distances.tolist()).cast("array<double>")
    is_accepted = 1 - F.col("similarity") <= F.get(
        max_distances, F.col("centroid").cast("int")
    )
    language = F.when(is_accepted, F.col("nearest_lang")).otherwise(UNDETERMINED)
    return scored_df.withColumn("language", language)
