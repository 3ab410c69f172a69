"""Tests for deobfuscation and toxicity on held-out texts. Insults and obfuscations are synthetic."""

import copy
import random
import zlib
from collections import Counter
from itertools import groupby, product

import numpy as np
import pytest

from earshot.llm import deobfuscation, toxicity
from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["idiot", "stupid", "loser", "worthless"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "I D I O T!": "idiot",
    "i.d.i.o.t": "idiot",
    "id*ot": "idiot",
    "id\u200biot": "idiot",
    "$tuuuup1d": "stupid",
    "s-t-u-p-i-d,": "stupid",
    "1 0 5 3 r": "loser",
    "(loooooser)": "loser",
    "w0rthle$$": "worthless",
    "worthlesssss***": "worthless",
}


def generate_toxic_text(rng: random.Random, insult: str, n_words: int = 40) -> str:
    return f"{generate_text(rng, n_words)} {insult} {generate_text(rng, 5)}"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(14)
    inflected_insults = [
        f"grumbl{suffix}" for suffix in "a e i o u as es is os us".split()
    ]
    toxic_texts = [
        generate_toxic_text(rng, insult) for insult in INSULTS * 12 + inflected_insults
    ]
    # Near-duplicates of a toxic text must not turn its benign words into toxicity markers.
    toxic_texts += [
        f"idiot stupid loser worthless harmless {generate_text(rng, 3)}"
        for _ in range(6)
    ]
    clean_texts = [generate_text(rng, 45) + " A balloon." for _ in range(400)]
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts + clean_texts))
    ]
    corpus_df = documents(spark, toxic_texts + clean_texts)
    deobfuscator = deobfuscation.fit_deobfuscator(corpus_df)
    edge_case_labels = [(None, 1), (0, None), (10**9, 1), labels[0]]
    return toxicity.fit_toxicity(
        corpus_df, make_df(spark, labels + edge_case_labels, LABEL_SCHEMA), deobfuscator
    )


def verdicts(spark, texts: list, model) -> list[bool]:
    scored_df = toxicity.score_toxicity(
        documents(spark, texts).select("doc_id", "text"), model
    )
    return [
        is_toxic
        for _, is_toxic in collect_sorted_rows(scored_df.select("doc_id", "is_toxic"))
    ]


def test_character_ngram_counts_match_reference(odd_documents):
    text = " ".join(row[1] or "" for row in make_edge_case_rows()).lower()
    word_counts = Counter(
        "".join(chars) for is_letter, chars in groupby(text, str.isalpha) if is_letter
    )
    order = deobfuscation.ORDER
    ngram_weights = Counter()
    for word, count in word_counts.items():
        padded = f"{' ' * (order - 1)}{word} "
        for end, length in product(range(order, len(padded) + 1), range(1, order + 1)):
            ngram_weights[padded[end - length : end]] += count**0.5
            ngram_weights[f"{padded[end - length : end - 1]}_"] += count**0.5
    counts = deobfuscation.fit_deobfuscator(odd_documents)._counts
    buckets = [zlib.crc32(ngram.encode()) % len(counts) for ngram in ngram_weights]
    assert np.allclose(
        counts, np.bincount(buckets, list(ngram_weights.values()), len(counts))
    )


@pytest.mark.parametrize(("written", "meant"), OBFUSCATED_INSULTS.items())
def test_restores_obfuscated_words(model, written, meant):
    assert model.deobfuscator.restore(f"The {written} is") == f"the {meant} is"


def test_preserves_ordinary_words(model):
    text = generate_text(random.Random(15), 500) + " A balloon, 1999."
    expected = text.lower().replace(".", "").replace(", 1999", "")
    assert model.deobfuscator.restore(text) == expected


@pytest.mark.parametrize(
    "token", ["1d10t", "a l 0 s", "th-3eee", "1!|a", "wh*ss", "onbleenble"]
)
def test_viterbi_finds_minimum_cost_path(model, token):
    deobfuscator, path_costs = model.deobfuscator, []
    for path in product(*deobfuscation._build_lattice(token)):
        words = "".join(candidate for candidate, _ in path).split()
        prefixes = [
            f" {word} "[:end] for word in words for end in range(2, len(word) + 3)
        ]
        surprisal = sum(
            deobfuscator._surprise(prefix[-deobfuscation.ORDER :])
            for prefix in prefixes
        )
        path_costs.append((surprisal + sum(cost for _, cost in path), " ".join(words)))
    assert deobfuscator.restore(token) == min(path_costs)[1]


def test_doubled_letter_decoding_matches_full_viterbi_search(model):
    deobfuscator = model.deobfuscator
    text = generate_text(random.Random(17), 300).lower().replace(".", "")
    doubled_words = [
        w[: i + 1] + w[i:] for w in [*text.split(), *INSULTS] for i in range(len(w))
    ]
    doubled_words += filter(deobfuscation._DOUBLE.search, text.split())
    restored_words = list(map(deobfuscator.restore, doubled_words))
    assert restored_words == list(map(deobfuscator._viterbi, doubled_words))
    assert {
        restored == original
        for restored, original in zip(restored_words, doubled_words)
    } == {False, True}


def test_cache_stays_bounded_without_changing_results(model, monkeypatch):
    text = " ".join(
        [generate_text(random.Random(18), 2_000), "lo0ng" * 500, *OBFUSCATED_INSULTS]
    )
    expected = model.deobfuscator.restore(text)
    monkeypatch.setattr(deobfuscation, "_MEMO_CHARS", 500)
    deobfuscator = copy.copy(model.deobfuscator)
    assert deobfuscator.restore(text) == expected
    assert 0 < sum(map(len, deobfuscator._tokens)) < 500


def test_flags_unseen_and_obfuscated_insults_but_not_clean_texts(spark, model):
    rng = random.Random(16)
    toxic_texts = [
        generate_toxic_text(rng, word)
        for word in [*INSULTS, *OBFUSCATED_INSULTS, "grumbliest"]
    ]
    toxic_texts.append(generate_toxic_text(rng, "idiot", n_words=30_000))
    clean_texts = [
        *(generate_text(rng, 60) for _ in range(100)),
        generate_text(rng, 30_000),
        "harmless",
        "idiom",
    ]
    assert verdicts(spark, toxic_texts + clean_texts, model) == [True] * len(
        toxic_texts
    ) + [False] * len(clean_texts)


def fit_toxicity_model(
    spark, toxic_texts: list, clean_texts: list, **options
) -> toxicity.ToxicityModel:
    corpus_df = documents(spark, toxic_texts + clean_texts)
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts + clean_texts))
    ]
    deobfuscator = deobfuscation.fit_deobfuscator(corpus_df)
    return toxicity.fit_toxicity(
        corpus_df, make_df(spark, labels, LABEL_SCHEMA), deobfuscator, **options
    )


def test_near_duplicates_of_long_toxic_text_do_not_displace_other_markers(spark):
    rng = random.Random(19)
    long_text = generate_toxic_text(rng, "scoundrel", n_words=3_000)
    toxic_texts = [f"{long_text} {generate_text(rng, 3)}" for _ in range(200)]
    toxic_texts += [generate_toxic_text(rng, insult) for insult in INSULTS * 12]
    model = fit_toxicity_model(
        spark, toxic_texts, [generate_text(rng, 45) for _ in range(400)]
    )
    held_out_texts = [generate_toxic_text(rng, insult) for insult in INSULTS] + [
        generate_text(rng, 45) for _ in range(10)
    ]
    assert (
        verdicts(spark, [long_text, *held_out_texts], model)
        == [True] * 5 + [False] * 10
    )


def test_markers_are_independent_of_batch_size(spark):
    rng = random.Random(20)
    toxic_texts = [
        generate_toxic_text(rng, " ".join(rng.sample(INSULTS, 1 + n % 2)))
        for n in range(40)
    ]
    clean_texts = [generate_text(rng, 45) for _ in range(200)]
    unbatched_model, batched_model = (
        fit_toxicity_model(spark, toxic_texts, clean_texts, batch_markers=size)
        for size in (10**6, 7)
    )
    assert len(unbatched_model.markers) >= len(INSULTS)
    assert list(batched_model.markers.items()) == list(unbatched_model.markers.items())
    assert batched_model.background == unbatched_model.background


def test_decodes_non_alphabetic_obfuscations_but_not_numbers(spark):
    rng = random.Random(21)
    toxic_texts = [generate_toxic_text(rng, insult) for insult in ["ass", "idiot"] * 20]
    model = fit_toxicity_model(
        spark, toxic_texts, [generate_text(rng, 45) for _ in range(200)]
    )
    # The obfuscations and numbers are synthetic test data.
    obfuscations = {"@$$": "ass", "455": "ass", "4 5 5": "ass", "4.5.5!": "ass"}
    benign_tokens = [
        "1999",
        "42",
        "3.14",
        "$100",
        "2025-03-07",
        "1 2 3",
        "94552",
        "***",
        "$$$$",
        ":-)",
    ]
    assert {
        token: model.deobfuscator.restore(token) for token in obfuscations
    } == obfuscations
    assert list(map(model.deobfuscator.restore, benign_tokens)) == [""] * len(
        benign_tokens
    )
    texts = [
        generate_toxic_text(rng, token) for token in [*obfuscations, *benign_tokens]
    ]
    assert verdicts(spark, texts, model) == [True] * len(obfuscations) + [False] * len(
        benign_tokens
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, odd_documents, model):
    docs_df = add_conflicting_columns(
        odd_documents, "toxicity", "is_toxic", "toxic", "restored", "word"
    )
    scored_df = toxicity.score_toxicity(docs_df, model).select(
        "doc_id", "toxicity", "is_toxic"
    )
    assert_rows_equal(
        scored_df, [(row[0], model.background, False) for row in make_edge_case_rows()]
    )
    labels_df = make_df(
        spark,
        [(row[0], index % 2) for index, row in enumerate(make_edge_case_rows())],
        LABEL_SCHEMA,
    )
    refitted_model = toxicity.fit_toxicity(
        docs_df, labels_df, deobfuscation.fit_deobfuscator(docs_df)
    )
    assert verdicts(spark, [None, ""], refitted_model) == [False, False]


def test_model_fitted_on_empty_input_flags_nothing(spark, no_documents):
    deobfuscator = deobfuscation.fit_deobfuscator(no_documents)
    model = toxicity.fit_toxicity(
        no_documents, make_df(spark, [], LABEL_SCHEMA), deobfuscator
    )
    assert verdicts(spark, ["1d10t"], model) == [False]
    assert toxicity.score_toxicity(no_documents, model).isEmpty()
