"""Tests for language identification: held-out accuracy, outlier rejection and edge cases."""

import random
import tracemalloc
from collections import Counter
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from earshot.llm import language, queries
from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    LANGUAGES,
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)

TO_GREEK = str.maketrans("abdefghilnorstwy", "αβδεφγηιλνορστωυ")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(11)
    rows = [
        (generate_text(rng, rng.randint(8, 200), lang), lang)
        for lang in [*LANGUAGES] * 60
    ]
    # Add a second script for "en", and label noise: a fifth of the "ru" texts are labelled "de".
    rows += [
        (generate_text(rng, 80).lower().translate(TO_GREEK), "en") for _ in range(40)
    ]
    rows += [(generate_text(rng, 80, "ru"), "de") for _ in range(15)]
    rows += [(None, "xx"), ("123", "yy"), ("no label", None), *[rows[0]] * 100]
    return language.fit_language_model(
        make_df(spark, rows, "text string, lang string"), sample_rows=70
    )


def detect_languages(spark, texts: list, model, column: str = "language") -> list[str]:
    result_df = language.identify_language(
        documents(spark, texts).select("doc_id", "text"), model
    )
    return [lang for _, lang in collect_sorted_rows(result_df.select("doc_id", column))]


def test_classifies_held_out_texts(spark, model):
    rng = random.Random(12)
    texts = [generate_text(rng, 60, lang) for lang in [*LANGUAGES] * 20]
    texts += [generate_text(rng, 60).lower().translate(TO_GREEK)]
    assert detect_languages(spark, texts, model) == [*LANGUAGES] * 20 + ["en"]


def test_each_language_has_multiple_unit_norm_centroids(model):
    assert set(model.languages) == set(LANGUAGES) and len(model.languages) > 2 * len(
        LANGUAGES
    )
    assert np.linalg.norm(model.centroids, axis=1) == pytest.approx(1, abs=1e-5)


def test_rejects_outliers_but_reports_nearest_language(spark, model):
    outlier_texts = ["没有空格的文字" * 9, "kuuluu joka ikkunaan " * 9]
    assert detect_languages(spark, outlier_texts, model) == ["und", "und"]
    assert set(detect_languages(spark, outlier_texts, model, "nearest_lang")) <= set(
        LANGUAGES
    )


def test_ties_resolve_to_first_language(spark, model):
    labels = np.array(["aa", "bb"], object)
    duplicate_centroids = model.centroids[[0, 0]]
    tied_model = replace(
        model, centroids=duplicate_centroids, languages=labels, max_distances=np.ones(2)
    )
    assert detect_languages(spark, ["der die das"], tied_model) == ["aa"]


def test_handles_edge_case_rows_and_conflicting_columns(odd_documents):
    df = add_conflicting_columns(
        odd_documents, "language", "similarity", "draw", "rank"
    )
    result_df = language.identify_language(df, language.fit_language_model(df))
    letter_flags = [
        (doc_id, any(map(str.isalpha, text or "")))
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    expected = [
        (doc_id, "en" if has_letter else "und") for doc_id, has_letter in letter_flags
    ]
    scored_df = result_df.filter("similarity BETWEEN 0 AND 1")
    assert_rows_equal(scored_df.select("doc_id", "nearest_lang"), expected)


def test_handles_empty_inputs(spark, no_documents, model):
    assert language.identify_language(no_documents, model).isEmpty()
    assert detect_languages(
        spark, ["words"], language.fit_language_model(no_documents)
    ) == ["und"]


def test_query_scores_once_and_matches_fitted_model_rejections(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(13)
    texts = [
        (generate_text(rng, rng.randint(3, 80), lang), lang)
        for lang in [*LANGUAGES] * 40
    ]
    # Synthetic edge cases: texts with no words or no label, and a letter recently added to Unicode.
    texts += [
        (None, "en"),
        ("", "en"),
        ("123", "de"),
        ("no label", None),
        ("\U0001e4d0", "de"),
    ] * 4
    rows = [(doc_id, *row) for doc_id, row in enumerate(texts)]
    rows += [*rows[:5], (None, *texts[0]), (0, *texts[1])]
    df = make_df(spark, rows, "doc_id long, text string, lang string")
    df.write.parquet(str(tmp_path / "documents.parquet"))
    df = df.withColumn("held_out", queries._in_fold(2, 4))
    scored_df = language.identify_language(
        df, language.fit_language_model(df.filter("NOT held_out"))
    )
    rejected = F.col("language") == "und"
    expected = scored_df.select(
        "doc_id", "held_out", "nearest_lang", "similarity", rejected
    ).collect()
    assert any(
        is_rejected and nearest_lang != "und"
        for _, _, nearest_lang, _, is_rejected in expected
    )

    monkeypatch.setattr(
        language, "identify_language", Mock(wraps=language.identify_language)
    )
    result = queries.document_languages(spark, str(tmp_path)).collect()
    assert Counter(result) == Counter(expected)
    assert language.identify_language.call_count == 1


def test_ngram_counts_match_reference_and_respect_text_boundaries():
    normalised = {
        "": " ",
        "12 !": " ",
        "a": " a ",
        " Ab,  ab\n": " ab ab ",
        "ДА 𐐀": " да 𐐨 ",
    }
    texts = [text for text in [*normalised, ""] for _ in range(2)]
    expected = Counter()
    for row_index, text in enumerate(texts):
        for start in range(len(normalised[text])):
            ngram_hash = 0
            for char in normalised[text][start : start + 3]:
                ngram_hash = (
                    (ngram_hash + ord(char)) * int(language._MULTIPLIER) % 2**32
                )
                expected[row_index, ngram_hash >> 16] += 1
    row_indices, features, counts = language._count_ngrams(pa.array(texts))
    assert list(zip(zip(row_indices, features), counts)) == sorted(expected.items())


def test_ngram_counting_uses_bounded_memory_per_character():
    text = generate_text(random.Random(14), 50_000)
    tracemalloc.start()
    try:
        language._count_ngrams(pa.array([text]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 40 * len(text)


def test_raises_when_max_languages_is_exceeded(odd_documents):
    with pytest.raises(ValueError, match="max_languages"):
        language.fit_language_model(odd_documents, max_languages=0)
