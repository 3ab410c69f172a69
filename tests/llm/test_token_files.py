"""Round-trip tests for Elias-Fano encoding and the token files built on it."""

import math
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm import token_files
from earshot.llm.elias_fano import EliasFano
from earshot.llm.queries import WORD_TOKENIZER
from earshot.llm.tokenizing import Encoder, get_tokenizer_path
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    documents,
    get_reference_token_ids,
    make_edge_case_rows,
    generate_text,
    unpack_token_ids,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(get_tokenizer_path(WORD_TOKENIZER), end_id=1)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(-3, 3)).map(sorted))
def test_elias_fano_round_trips_sorted_values(values):
    sequence = EliasFano(EliasFano.encode(values))
    assert sequence.select(0, len(sequence)).tolist() == list(sequence) == values


def test_elias_fano_is_compact_and_selects_across_sample_boundaries():
    rng = random.Random(9)
    values = list(accumulate(rng.choice([0, 1, 700, 5000]) for _ in range(10_240)))
    encoded = EliasFano.encode(values)
    assert 8 * len(encoded) / len(values) < 2.2 + math.log2(values[-1] / len(values))
    indices = [0, 1, 255, 256, 257, 512, 5000, 10_239, 10_240]
    for start, stop in ((a, b) for a in indices for b in indices if a <= b):
        assert EliasFano(encoded).select(start, stop).tolist() == values[start:stop]
    with pytest.raises(ValueError, match="descend"):
        EliasFano.encode([2, 1])


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, tmp_path, odd_documents, encoder
):
    path = str(tmp_path / "a folder")
    rows = make_edge_case_rows()
    token_files.write_token_files(
        add_conflicting_columns(odd_documents, "part", "ids"), path, encoder, 100
    )
    stored_rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    expected = zip(
        (row[0] for row in rows),
        get_reference_token_ids(WORD_TOKENIZER, [row[1] for row in rows]),
    )
    assert_rows_equal(
        [(row.doc_id, unpack_token_ids(row.ids)) for row in stored_rows], list(expected)
    )
    non_null_ids = sorted(row[0] for row in rows if row[0] is not None)
    assert [row.doc_id for row in stored_rows] == [None, None, *non_null_ids]
    end_offsets = list(accumulate(len(row.ids) // 4 for row in stored_rows))
    assert [(row.start, row.start + row.n_tokens) for row in stored_rows] == list(
        zip([0, *end_offsets], end_offsets)
    )


def test_shard_supports_random_access_and_memory_mapping(spark, tmp_path, encoder):
    texts = [generate_text(random.Random(n), n % 30) for n in range(600)]
    token_files.write_token_files(
        documents(spark, texts, 2**40), str(tmp_path), encoder
    )
    expected = get_reference_token_ids(WORD_TOKENIZER, texts)
    first_file = min((tmp_path / "shards").iterdir())
    with pa.OSFile(str(first_file)) as file:
        shard = token_files.ShardReader(file)
        assert [
            shard.find(2**40 + n).tolist() for n in range(len(shard))
        ] == expected[: len(shard)]
        mapped_tokens = np.memmap(
            first_file, "<u2", "r", shape=shard.bounds[len(shard)]
        )
        assert mapped_tokens[shard.bounds[7] : shard.bounds[8]].tolist() == expected[7]
        with pytest.raises(KeyError):
            shard.find(5)


def test_ignores_failed_task_output_and_refuses_to_overwrite(spark, tmp_path, encoder):
    token_files.write_token_files(documents(spark, ["a", "b"]), str(tmp_path), encoder)
    # Simulate a truncated file left behind by a lost executor.
    (truncated_file := tmp_path / "shards" / "000000-0000-lost.tokens").write_bytes(
        b"\x07\x00"
    )
    assert token_files.read_token_files(spark, str(tmp_path)).count() == 2
    with pytest.raises(ValueError, match="not a complete"), pa.OSFile(
        str(truncated_file)
    ) as file:
        token_files.ShardReader(file)
    with pytest.raises(FileExistsError):
        token_files.write_token_files(documents(spark, ["c"]), str(tmp_path), encoder)


def test_handles_empty_input(spark, tmp_path, no_documents, encoder):
    token_files.write_token_files(no_documents, str(tmp_path), encoder)
    assert token_files.read_token_files(spark, str(tmp_path)).isEmpty()
