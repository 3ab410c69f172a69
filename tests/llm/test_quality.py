"""Tests for the quality rules, using a pure-Python reference and synthetic spam."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from earshot.llm import quality
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    LANGUAGES,
    documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    add_conflicting_columns,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_base_metrics(text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def distance(left: list[float], right: list[float]) -> float:
    pairs = [*zip(left, right), *zip(right, left)]
    return math.sqrt(sum(p * math.log2(2 * p / (p + q)) for p, q in pairs if p) / 2)


@pytest.fixture(scope="module")
def profiles(spark):
    rng = random.Random(2)
    spam_texts = ["buy now BUY!!! $$$ " * (500 + n) for n in range(20)]
    english_df = documents(
        spark,
        [generate_text(rng, 300) for _ in range(40)]
        + spam_texts
        + spam_texts[:1] * 100,
    )
    russian_df = documents(
        spark, [generate_text(rng, 300, "ru") for _ in range(40)], lang="ru"
    )
    rare_language_df = documents(spark, spam_texts[:3], lang="xx")
    return quality.fit_profiles(english_df.union(russian_df).union(rare_language_df))


def test_profiles_reflect_clean_majority_of_each_language(profiles):
    assert [profile.lang for profile in profiles] == ["en", "ru"]
    for profile in profiles:
        assert set(LANGUAGES[profile.lang][0].split()) <= set(profile.word_shares)
        assert (
            sum(profile.class_shares) == pytest.approx(1)
            and profile.class_shares[0] > 0.8
        )


def test_base_metrics_match_reference_on_repetitive_text(spark, profiles):
    rng = random.Random(3)
    fragments = ["a ", "b ", "a b ", "a\t", "\n", "a b a b a b a b ", "c#\n"]
    texts = ["".join(rng.choices(fragments[: 2 + n % 6], k=n % 70)) for n in range(300)]
    result_df = quality.evaluate_quality(documents(spark, texts), profiles).select(
        "doc_id", *BASE_METRIC_COLUMNS
    )
    assert_rows_equal(
        result_df,
        [(doc_id, *compute_base_metrics(text)) for doc_id, text in enumerate(texts)],
    )


def test_handles_edge_case_rows_and_conflicting_columns(odd_documents):
    docs_df = add_conflicting_columns(
        odd_documents, "KEPT", "n_words", "shares", "word", "count", "rank"
    )
    result_df = quality.evaluate_quality(docs_df, quality.fit_profiles(docs_df))
    expected = [
        (doc_id, *compute_base_metrics(text))
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert_rows_equal(result_df.select("doc_id", *BASE_METRIC_COLUMNS), expected)
    assert result_df.where("base_failed AND kept").isEmpty()
    assert_rows_equal(
        quality.fit_and_evaluate_quality(docs_df),
        result_df.select("doc_id", *quality.RESULT_COLUMNS),
    )


def test_rejects_spam_and_keeps_prose_regardless_of_language_label(spark, profiles):
    rng = random.Random(4)
    words = generate_text(rng, 200).split()
    spam_texts = [
        "!! ".join(words).upper(),
        "$$$ ".join(words),
        " ".join(word for word in words if len(word) > 5),
        " ".join(str(rng.randrange(10**6)) for _ in words),
    ]
    clean_texts = [
        generate_text(rng, n_words, lang)
        for n_words in (20, 80, 2000)
        for lang in ("en", "ru")
    ]
    result_df = quality.evaluate_quality(
        documents(spark, spam_texts + clean_texts), profiles
    )
    result_rows = collect_sorted_rows(
        result_df.select("doc_id", "base_failed", "kept", "profile")
    )
    assert [row[1:3] for row in result_rows] == [(False, False)] * 4 + [
        (False, True)
    ] * 6
    assert [row[3] for row in result_rows[4:]] == ["en", "ru"] * 3


def generate_keyword_spam(
    rng: random.Random, n_words: int, lang: str = "en"
) -> list[str]:
    """Generate synthetic keyword spam from a language's long words, excluding its common words."""
    return [
        word for word in generate_text(rng, 3 * n_words, lang).split() if len(word) > 6
    ][:n_words]


@pytest.mark.parametrize("label", [None, "mixed"])
def test_rejects_keyword_spam_in_mixed_language_corpus(spark, label):
    rng = random.Random(6)
    spam_texts = [" ".join(generate_keyword_spam(rng, 150, lang)) for lang in LANGUAGES]
    mixed_texts = [generate_text(rng, 200, lang) for lang in [*LANGUAGES] * 4]
    corpus_df = documents(spark, spam_texts).union(
        documents(spark, mixed_texts, 10, label)
    )
    for index, lang in enumerate(LANGUAGES, 1):
        texts = [generate_text(rng, 200, lang) for _ in range(20)]
        corpus_df = corpus_df.union(documents(spark, texts, 100 * index, lang))
    result_rows = quality.fit_and_evaluate_quality(corpus_df.coalesce(2)).collect()
    assert {row.doc_id for row in result_rows if not row.kept} == {0, 1, 2}
    assert "und" not in {row.profile for row in result_rows}


def test_keeps_prose_and_rejects_spam_in_language_with_few_common_words(spark):
    rng = random.Random(7)
    spam_texts = [" ".join(generate_keyword_spam(rng, 400))]
    low_stopword_texts = [
        " ja ".join(" ".join(generate_keyword_spam(rng, 19)) for _ in range(10))
        for _ in range(20)
    ]
    english_df = documents(
        spark, spam_texts + [generate_text(rng, 200) for _ in range(20)]
    )
    corpus_df = english_df.union(
        documents(spark, spam_texts + low_stopword_texts, 100, "xx")
    ).coalesce(2)
    filtered_df = corpus_pipeline.drop_low_quality(spark, corpus_df, "").select(
        "doc_id"
    )
    assert_rows_equal(
        filtered_df, [(doc_id,) for doc_id in [*range(1, 21), *range(101, 121)]]
    )


def test_word_distribution_rule_applies_without_language_labels(spark):
    rng = random.Random(8)
    texts = [
        " ".join(generate_keyword_spam(rng, 150)),
        *(generate_text(rng, 200) for _ in range(20)),
    ]
    result_df = quality.fit_and_evaluate_quality(documents(spark, texts, lang=None))
    assert_rows_equal(result_df.where("NOT kept").select("doc_id"), [(0,)])


def test_length_guards_exempt_short_texts_from_distribution_rules(spark, profiles):
    short_df = documents(spark, [" ".join(map(str, range(100, 125)))])
    assert quality.evaluate_quality(short_df, profiles).first().kept
    for overrides in ({"class_guard_chars": 0}, {"word_guard_words": 0}):
        assert (
            not quality.evaluate_quality(
                short_df, profiles, quality.QualityRules(**overrides)
            )
            .first()
            .kept
        )


def test_distances_match_jensen_shannon_reference(spark, profiles):
    text = generate_text(random.Random(5), 150)
    profile_shares = profiles[0].word_shares
    text_shares = [text.split().count(word) / 150 for word in profile_shares]
    expected = distance(
        [*text_shares, 1 - sum(text_shares)],
        [*profile_shares.values(), 1 - sum(profile_shares.values())],
    )
    result_row = quality.evaluate_quality(documents(spark, [text]), profiles).first()
    assert result_row.word_distance == pytest.approx(expected)
    boundary_distances = [
        quality.jensen_shannon_distance(F.lit([1.0, 0.0]), F.lit([p, 1 - p]))
        for p in (1.0, 0.0)
    ]
    assert tuple(spark.range(1).select(boundary_distances).first()) == (0.0, 1.0)


def test_profile_ties_are_broken_by_name(spark, profiles):
    shares = profiles[0].class_shares, profiles[0].word_shares
    tied_profiles = [quality.LanguageProfile(name, *shares) for name in "ba"]
    assert (
        quality.evaluate_quality(documents(spark, ["some text"]), tied_profiles)
        .first()
        .profile
        == "a"
    )


def test_only_base_rules_apply_without_profiles(spark, no_documents):
    assert quality.fit_profiles(no_documents) == []
    assert (
        quality.evaluate_quality(no_documents, []).isEmpty()
        and quality.fit_and_evaluate_quality(no_documents).isEmpty()
    )
    result_row = quality.evaluate_quality(
        documents(spark, [" ".join(map(str, range(500)))]), []
    ).first()
    assert result_row.kept and result_row.class_distance is None


def test_raises_when_max_languages_is_exceeded(odd_documents):
    with pytest.raises(ValueError, match="max_languages"):
        quality.fit_profiles(odd_documents, min_documents=1, max_languages=1)


def test_filter_plan_has_no_python_udf_shuffle_or_repeated_evaluation(
    odd_documents, profiles
):
    plan = get_executed_plan(
        quality.evaluate_quality(odd_documents, profiles).where("kept")
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert plan.count("array_min(") == 1
