"""Tests for benchmark decontamination against a brute-force n-gram search in pure Python."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from earshot.llm import decontamination
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_executed_plan,
    add_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"
RESULT_COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def normalise_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(
    rows: list[tuple], items: list[tuple], ngram_size: int = 13
) -> list[tuple]:
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = normalise_words(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + ngram_size]), set()
            ).add(item_id)
    expected = []
    sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text, *_ in rows:
        words = normalise_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= ids - {None}
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids)),
                contaminated,
            )
        )
    return expected


@pytest.mark.parametrize("broadcast_bytes", [decontamination.BROADCAST_BYTES, 150])
def test_matches_brute_force_with_single_and_chunked_broadcast(spark, broadcast_bytes):
    rng = random.Random(6)

    def random_text(n_words: int) -> str:
        return "".join(
            rng.choice("aAbÉ") + rng.choice(" ,_\n") for _ in range(n_words)
        )[:-1]

    items = [(item_id, random_text(rng.randint(4, 9))) for item_id in range(25)]
    texts = [random_text(rng.randrange(60)) for _ in range(200)]
    result_df = decontamination.find_contamination(
        add_conflicting_columns(documents(spark, texts), "digest", "earlier"),
        make_df(spark, items, ITEM_SCHEMA),
        window=6,
        broadcast_bytes=broadcast_bytes,
    )
    assert_rows_equal(
        result_df.select(RESULT_COLUMNS), brute_force(list(enumerate(texts)), items, 6)
    )
    assert {"digest", "earlier"} <= set(result_df.columns)


def test_handles_edge_cases_in_documents_and_benchmark(spark, odd_documents):
    rows = make_edge_case_rows()
    longest_text_suffix = " ".join(
        max((row[1] or "" for row in rows), key=len).split()[-20:]
    )
    items = [
        (1, None),
        (2, "..."),
        (10, "TWO, words"),
        (9, "two words"),
        (9, "two words"),
    ]
    items += [(None, "x"), (3, longest_text_suffix), (4, "école")]
    conflicting_df = add_conflicting_columns(
        odd_documents, "spans", "N_HIT", "contaminated"
    )
    result_df = decontamination.find_contamination(
        conflicting_df, make_df(spark, items, ITEM_SCHEMA)
    )
    assert_rows_equal(result_df.select(RESULT_COLUMNS), brute_force(rows, items))
    assert "Exchange" not in get_executed_plan(result_df)


def test_ngrams_do_not_cross_document_boundaries(spark):
    fragments_df = documents(spark, ["one two", "three", "one t", "wo three"]).coalesce(
        1
    )
    result_df = decontamination.find_contamination(
        fragments_df, make_df(spark, [(1, "one two three")], ITEM_SCHEMA)
    )
    assert result_df.filter("n_hit > 0").isEmpty()


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(decontamination, "_MULTIPLIER", np.uint64(0))
    windows = decontamination.WindowSet(
        pa.array(["1", "2"]), pa.array(["a b", "b c"]), 2
    )
    is_hit, matched_ids = windows.search(
        decontamination._NormalizedWords(pa.array(["b a", "c b c"]))
    )
    assert is_hit.tolist() == [False, False, False, True, True] and matched_ids == [
        set(),
        {"2"},
    ]


def test_removes_contaminated_spans_or_documents(spark):
    texts = [
        "Né. What IS it? Dé what is it",
        *("what is it " + "so " * n for n in (57, 58)),
    ]
    benchmark_df = make_df(spark, [(1, "what is it")], ITEM_SCHEMA)
    result_df = decontamination.find_contamination(
        documents(spark, [*texts, None]), benchmark_df
    )
    expected_cleaned = [
        (0, "Né. ? Dé "),
        (1, texts[1][10:]),
        (2, texts[2][10:]),
        (3, None),
    ]
    assert_rows_equal(
        decontamination.remove_contaminated_spans(result_df).select("doc_id", "text"),
        expected_cleaned,
    )
    filtered_df = decontamination.drop_contaminated_documents(result_df).select(
        "doc_id", "text"
    )
    assert_rows_equal(filtered_df, [(2, texts[2]), (3, None)])


def test_handles_empty_inputs(spark, no_documents):
    benchmark_df = make_df(spark, [(1, "a")], ITEM_SCHEMA)
    assert decontamination.find_contamination(no_documents, benchmark_df).isEmpty()
    result_df = decontamination.find_contamination(
        documents(spark, ["a", ""]), make_df(spark, [], ITEM_SCHEMA)
    )
    assert_rows_equal(
        result_df.select(RESULT_COLUMNS), [(0, 1, 0, [], False), (1, 0, 0, [], False)]
    )
