"""Tests that per-word encoding matches the ids the tokenizers library produces for whole texts."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from earshot.llm import tokenizing
from earshot.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from earshot.llm.tokenizing import Encoder, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, get_reference_token_ids

WHITESPACE_CHARS = "    \n\t\r\x0b\x1c\x7f\x85\xa0\u1680\u2003\u2028\u3000"
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"\u0301\u0338aZ9'.<=_ßéÉ×ΣİĀ中😀",
    "'s",
    "'re",
    " word",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=20
)


def encode_texts(encoder: Encoder, texts: list) -> list[list[int]]:
    ids, offsets = encoder.encode(
        pa.array(["skipped", *(text or "" for text in texts)])[1:]
    )
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_matches_reference_tokenizer_on_mixed_whitespace(name):
    encoder = Encoder(get_tokenizer_path(name))
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))

    @settings(deadline=None, max_examples=300, database=None)
    @given(TEXTS_STRATEGY)
    def assert_matches_reference(texts):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert encode_texts(encoder, texts) == expected

    assert_matches_reference()


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_encodes_edge_case_texts_when_cache_overflows(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 100)
    encoder = Encoder(get_tokenizer_path(name), end_id=1)
    expected = get_reference_token_ids(name, EDGE_CASE_TEXTS)
    assert [encode_texts(encoder, EDGE_CASE_TEXTS) for _ in range(3)] == [expected] * 3


def test_supports_multiword_tokens_and_ids_above_uint16(tmp_path):
    Tokenizer(models.WordLevel({"?": 0, "a b": 1}, "?")).save(
        str(tmp_path / "phrases.json")
    )
    encoder = Encoder(get_tokenizer_path("phrases.json", str(tmp_path)), end_id=70_000)
    assert encode_texts(encoder, ["a b", "a c"]) == [[1, 70_000], [0, 70_000]]
