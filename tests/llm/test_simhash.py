"""Tests for SimHash fingerprints and connected components against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from earshot.llm import bit_slices, simhash
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
        for start in shingle_starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def compute_component_ids(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    components = {doc_id: {doc_id} for doc_id in fingerprints}
    for (id_a, hash_a), (id_b, hash_b) in combinations(fingerprints.items(), 2):
        if (hash_a ^ hash_b).bit_count() <= radius and components[
            id_a
        ] is not components[id_b]:
            components.update(
                dict.fromkeys(merged := components[id_a] | components[id_b], merged)
            )
    return {doc_id: min(component) for doc_id, component in components.items()}


def generate_clustered_fingerprints(
    rng: random.Random, count: int, max_bit_flips: int
) -> list[int]:
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(fingerprints) < count:
        flipped_bits = rng.sample(range(64), rng.randint(0, max_bit_flips))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return rng.sample(fingerprints, count)


def test_fingerprints_match_reference_on_edge_case_rows(odd_documents):
    result_df = simhash.with_fingerprints(
        add_conflicting_columns(odd_documents, "fingerprint")
    )
    expected = [
        (doc_id, to_signed_int64(fingerprint(text)))
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert_rows_equal(result_df.select("doc_id", "fingerprint"), expected)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 31, 63])
def test_bit_sliced_search_finds_exactly_the_pairs_within_hamming_radius(radius):
    fingerprints = generate_clustered_fingerprints(random.Random(radius), 330, 4)
    stops = np.repeat([1, 64, 65, 128, 330], [1, 63, 1, 63, 202])
    pair_batches = bit_slices.find_close_pairs(
        np.array(fingerprints, np.uint64), stops, radius
    )
    actual = [
        pair
        for left_indices, right_indices in pair_batches
        for pair in zip(left_indices, right_indices)
    ]
    candidate_pairs = ((i, j) for i, j in combinations(range(330), 2) if j < stops[i])
    expected = [
        (i, j)
        for i, j in candidate_pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize(
    "limits", [{}, {"bucket_rows": 30, "block_links": 100}, {"radius": 3}]
)
def test_connected_components_match_brute_force(spark, limits):
    fingerprints = dict(
        enumerate(generate_clustered_fingerprints(random.Random(7), 700, 4))
    )
    rows = [(doc_id, to_signed_int64(value)) for doc_id, value in fingerprints.items()]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        result_df = simhash.find_duplicate_components(
            make_df(spark, rows, "doc_id long, fingerprint long"), **limits
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = compute_component_ids(fingerprints, limits.get("radius", 2))
    assert_rows_equal(result_df.drop("fingerprint"), list(expected.items()))


def test_deduplication_keeps_one_document_per_component(spark, odd_documents):
    original = generate_text(random.Random(8), 20_000)
    duplicates_df = documents(
        spark, [original, original.upper(), f"{original} postscript"], first_id=100
    )
    docs_df = add_conflicting_columns(
        odd_documents.union(duplicates_df), "fingerprint", "component_id", "node"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.schema == docs_df.schema
    # Null, empty and blank texts form one component. Both rows with a null doc_id are retained.
    distinct_ids = {row[0] for row in make_edge_case_rows()} - {-4, -3}
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (*distinct_ids, None, 100)],
    )


def test_handles_empty_input(no_documents):
    assert simhash.drop_near_duplicates(no_documents).isEmpty()
