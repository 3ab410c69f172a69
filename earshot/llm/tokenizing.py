"""Tokenization with a ``tokenizers`` file, caching the token ids of each word per worker."""

import hashlib
import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from earshot.llm.batches import split_to_binary_array, get_utf8_buffers

# Use large slices because the lookup table of cached words is rebuilt for each slice.
ENCODE_SLICE_BYTES = 6 << 20
_CACHE_BYTES = 16 << 20
_CALL_TEXTS = 1024
_ID_LIST = pa.list_(pa.uint32())
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_IS_LETTER, _IS_PUNCTUATION, _IS_BLANK = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (string.ascii_letters, string.punctuation, " \n")
)
_PROBE = (
    "It's one of the  best,\r\n\n\tisn't it?\nNo.\n\n 12 345 \xa0 é \u0301 ΟΣ 中 文 \n"
)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encode texts to the same ids as the ``tokenizers`` library, without special tokens.

    Most tokenizers pre-tokenize at word boundaries. For those, texts are split at the same
    boundaries and the ids of each word are cached, which saves most of the work. If preprocessing
    maps plain Latin words character by character, such words are passed directly to the model.
    Both properties are detected with probe strings, and the fallback is to encode each text whole.
    Special token strings in a text are treated as ordinary text, so a document cannot inject an
    end-of-document token.

    Attributes:
        version: The tokenizer file's name and a hash of its content.
        id_type: The smallest little-endian dtype that fits every token id.
    """

    def __init__(self, path: str, end_id: int | None = None) -> None:
        """Load the tokenizer at ``path``. If given, ``end_id`` is appended to every document."""
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = end_id
        self._tokenizer = None
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], _ID_LIST)
        digest = hashlib.sha256(self._definition.encode()).hexdigest()
        self.version = f"{Path(path).stem}@{digest[:12]}"
        max_id = max(end_id or 0, *self._loaded().get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._by_word = self._splits_after_words()
        self._spelling = self._model_spelling()

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_tokenizer": None}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the document offsets."""
        if self._by_word:
            words, text_offsets = _split_at_word_boundaries(texts)
            dict_encoded = words.dictionary_encode()
            id_lists = self._remembered(dict_encoded.dictionary).take(
                dict_encoded.indices
            )
        else:
            id_lists = self._whole(texts)
            text_offsets = np.arange(len(texts) + 1)
        ids = id_lists.values.to_numpy().astype(self.id_type)
        offsets = id_lists.offsets.to_numpy()[text_offsets].astype(np.int64)
        if self._end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _loaded(self) -> Tokenizer:
        if self._tokenizer is None:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.encode_special_tokens = True
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return self._tokenizer

    def _model_inputs(self, text: str) -> list[str]:
        normalizer = self._loaded().normalizer
        pre_tokenizer = self._loaded().pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _splits_after_words(self) -> bool:
        if not all(
            token.special
            for token in self._loaded().get_added_tokens_decoder().values()
        ):
            return False
        probe = (
            "".join(f"a{mark}é{mark}{mark}s{mark} " for mark in string.punctuation)
            + _PROBE
        )
        words = (
            _split_at_word_boundaries(pa.array([probe]))[0]
            .cast(pa.string())
            .to_pylist()
        )
        return sum(map(self._model_inputs, words), []) == self._model_inputs(probe)

    def _model_spelling(self) -> dict[int, str] | None:
        """Map the space and Latin letters to their model input, or return None if context matters."""
        model_inputs = {
            letter: "".join(self._model_inputs(f" {letter}"))
            for letter in _LATIN_LETTERS
        }
        space = model_inputs["a"].removesuffix("a")
        letter_map = {
            letter: mapped.removeprefix(space)
            for letter, mapped in model_inputs.items()
        }
        char_map = str.maketrans({" ": space, **letter_map})
        bigrams = " " + "".join(
            first + second for first in _LATIN_LETTERS for second in _LATIN_LETTERS
        )
        return (
            char_map
            if self._model_inputs(bigrams) == [bigrams.translate(char_map)]
            else None
        )

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], _ID_LIST)]
        for start in range(0, len(texts), _CALL_TEXTS):
            strings = texts[start : start + _CALL_TEXTS].to_pylist()
            encodings = self._loaded().encode_batch_fast(
                strings, add_special_tokens=False
            )
            chunks.append(pa.array([encoding.ids for encoding in encodings], _ID_LIST))
        return pa.concat_arrays(chunks)

    def _plain(self, words: pa.Array) -> pa.ListArray:
        tokenize = self._loaded().model.tokenize
        char_map = self._spelling
        translated = (word.translate(char_map) for word in words.to_pylist())
        id_lists = ([token.id for token in tokenize(word)] for word in translated)
        return pa.array(id_lists, _ID_LIST, size=len(words))

    def _remembered(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._word_ids.nbytes > _CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be cached early.
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(cache_indices < 0)
        new_words = words.take(misses).cast(pa.string())
        is_plain = np.array(
            pc.match_substring_regex(new_words, f"^ [{_LATIN_LETTERS}]+$"), bool
        )
        is_plain &= self._spelling is not None
        for mask, encode in ((is_plain, self._plain), (~is_plain, self._whole)):
            cache_indices[misses[mask]] = len(self._words) + np.arange(mask.sum())
            self._word_ids = pa.concat_arrays(
                [self._word_ids, encode(new_words.filter(mask))]
            )
            self._words = pa.concat_arrays([self._words, words.take(misses[mask])])
        return self._word_ids.take(cache_indices)


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning all words and the index of each text's first word.

    A boundary lies between a visible character and a space or newline, or between a letter and
    punctuation.
    """
    data, text_offsets = get_utf8_buffers(texts)
    positions = np.flatnonzero((_IS_BLANK | _IS_PUNCTUATION)[data])
    prev1, prev2, prev3 = (data[np.maximum(positions - lag, 0)] for lag in (1, 2, 3))
    # In UTF-8, non-ASCII whitespace starts with C2 or E1 to E3, and Latin-1 letters with C3.
    after_visible = (
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    after_letter = _IS_LETTER[prev1] | (prev2 == 0xC3) & ~np.isin(
        prev1, list("×÷".encode())
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = np.where(
        _IS_BLANK[data[positions]], after_visible, after_letter
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return split_to_binary_array(data, boundaries), np.searchsorted(
        boundaries, text_offsets
    )
