"""Tests that packing preserves all token ids, minimizes padding and matches naive first-fit."""

import random
from collections import defaultdict
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from earshot.llm import packing
from earshot.llm.queries import BYTE_TOKENIZER
from earshot.llm.tokenizing import Encoder, get_tokenizer_path
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    get_reference_token_ids,
    make_edge_case_rows,
    generate_text,
    unpack_token_ids,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(get_tokenizer_path(BYTE_TOKENIZER), end_id=1)


def get_validated_sequence_lengths(pieces: list, capacity: int) -> list[int]:
    """Return sequence lengths, asserting each is contiguous from offset 0 and fits ``capacity``."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return [sum(length for _, length in spans) for spans in sequences.values()]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), min_size=1))
def test_tournament_tree_matches_linear_first_fit(sizes):
    tree = packing.TournamentTree(2 * sum(sizes) // 20 + 1, 20)
    bin_loads = [0] * len(sizes)
    for size in sizes:
        expected_bin = next(
            index for index, load in enumerate(bin_loads) if load + size <= 20
        )
        assert tree.place(size) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += size


def test_packs_each_token_of_edge_case_rows_exactly_once(odd_documents, encoder):
    docs_df = add_conflicting_columns(odd_documents, "ids", "group", "salt", "start")
    pieces = packing.pack_documents(docs_df, encoder, group_bytes=300_000).collect()
    get_validated_sequence_lengths(pieces, 2048)
    doc_ids, texts, *_ = zip(*make_edge_case_rows())
    expected = [
        (doc_id, start, len(ids), ids[start : start + 2048])
        for doc_id, ids in zip(doc_ids, get_reference_token_ids(BYTE_TOKENIZER, texts))
        for start in range(0, len(ids), 2048)
    ]
    assert_rows_equal(
        [(p.doc_id, p.start, p.doc_tokens, unpack_token_ids(p.ids)) for p in pieces],
        expected,
    )
    assert all(4 * piece.length == len(piece.ids) for piece in pieces)


def test_packing_has_low_padding_and_is_deterministic_per_seed(spark, encoder):
    rng = random.Random(17)
    docs_df = documents(
        spark, [generate_text(rng, int(rng.expovariate(1 / 40))) for _ in range(1500)]
    )
    options = {"capacity": 256, "group_bytes": 200_000}
    pieces = packing.pack_documents(docs_df, encoder, **options).collect()
    lengths = get_validated_sequence_lengths(pieces, 256)
    assert sum(lengths) > 0.99 * 256 * len(lengths)
    assert_rows_equal(
        packing.pack_documents(docs_df.repartition(5), encoder, **options), pieces
    )
    assert sorted(
        packing.pack_documents(docs_df, encoder, seed=1, **options).collect()
    ) != sorted(pieces)


def test_duplicate_rows_do_not_skew_groups(spark, encoder):
    duplicates_df = make_df(spark, [(1, "same", None, None)] * 6000, DOCUMENT_SCHEMA)
    pieces_df = packing.pack_documents(duplicates_df, encoder, group_bytes=40_000)
    group_sizes_df = pieces_df.groupBy(F.shiftright("sequence_id", 32)).count()
    total, max_group_size = group_sizes_df.select(
        F.sum("count"), F.max("count")
    ).first()
    assert total == 6000 and max_group_size < 1000


def test_sequences_are_padded_unless_length_is_power_of_two(spark, encoder):
    texts = ["a b c d e f g h i j k l", "a b c", None]
    long_ids, short_ids, empty_ids = get_reference_token_ids(BYTE_TOKENIZER, texts)
    pieces_df = packing.pack_documents(documents(spark, texts), encoder, capacity=16)
    sequences = packing.assemble_sequences(pieces_df, capacity=16, pad_id=300).collect()
    expected = [
        ([0, 2], [13, 1], long_ids + empty_ids + [300, 300]),
        ([1], [4], short_ids),
    ]
    assert_rows_equal(
        [(row.doc_ids, row.lengths, unpack_token_ids(row.ids)) for row in sequences],
        expected,
    )


def test_handles_empty_input(no_documents, encoder):
    assert packing.assemble_sequences(
        packing.pack_documents(no_documents, encoder)
    ).isEmpty()
