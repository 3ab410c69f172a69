"""Text deobfuscation: restore words such as ``1d10t``, ``i d i o t`` and ``idiooot``.

Obfuscation is modeled as a noisy channel. Each observed character has a few candidate decodings,
each with a cost, which together form a lattice. Viterbi decoding finds the path that minimizes
channel cost plus surprisal under a character language model of the corpus. All costs are in nats.
"""

import math
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm import batches
from earshot.llm.columns import sanitize_text

ORDER = 5
_SLOTS = 1 << 21
_PRIOR_COUNT = 3.0
_UNSEEN_CHARACTER = 1e-3
_TALLY_SLICE_BYTES = 16 << 20

# Maps each leetspeak symbol to the letters it can represent. An asterisk masks any vowel.
_LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
    "*": "aeiou",
}
_SUBSTITUTION_COST = 1.0
_SPACER_COST = 1.0
_GENUINE_SYMBOL_COST = 4.0
_NO_WORD_COST = 4.0
_STRETCH_COST = 0.5
_DOUBLING_COST = 7.0

# Three or more space-separated single characters form one token; other tokens end at whitespace.
_SPACED = re.compile(r"\s(\S \S(?: \S)+[^\w\s]*)(?!\S)")
# Matches either a sequence of unambiguous letters or a run of one character.
_PART = re.compile(r"((?:([^\W\d_])(?!\2))+)|((.)\4*)")
_DOUBLE = re.compile(r"(.)\1")
_PUNCTUATION = ".,;:?\"')[]{}"
_MEMO_CHARS = 4 << 20
# Fixed per-entry overhead, which caps the number of cache entries even when keys are short.
_ENTRY_CHARS = 4


class _BoundedCache(dict):
    """Memoizes a function of a string, evicting half of the entries when over the size limit."""

    def __init__(self, function: Callable[[str], object]) -> None:
        self._function, self._chars = function, 0

    def __missing__(self, key: str) -> object:
        while self._chars > _MEMO_CHARS:
            # Evict the newer half, since frequent keys tend to be inserted early.
            for evicted_key in list(islice(self, len(self) // 2, None)):
                self._chars -= len(evicted_key) + _ENTRY_CHARS
                del self[evicted_key]
        result = self[key] = self._function(key)
        self._chars += len(key) + _ENTRY_CHARS
        return result


class Deobfuscator:
    """Decodes obfuscated text using a table of hashed character n-gram counts."""

    def __init__(self, counts: np.ndarray) -> None:
        self._counts = counts
        self._surprises = _BoundedCache(self._surprise)
        self._tokens = _BoundedCache(self._restore_token)

    def __reduce__(self) -> tuple:
        return type(self), (self._counts,)

    def restore(self, text: str) -> str:
        """Return the most likely decoding of ``text``, as lowercase words joined by single spaces."""
        tokens = []
        for i, segment in enumerate(_SPACED.split(f" {text.lower()}")):
            tokens += [segment] if i % 2 else segment.split()
        return " ".join(filter(None, map(self._tokens.__getitem__, tokens)))

    def _restore_token(self, token: str) -> str:
        if token.isalpha():
            return self._restore_word(token)
        token = token.rstrip(f"!{_PUNCTUATION}").lstrip(_PUNCTUATION)
        if len(token) > 3 and token[-3:] == 3 * token[-1] and not token[-1].isalnum():
            # Strip a trailing run of one symbol, which is decoration rather than part of the word.
            token = token.rstrip(token[-1] + _PUNCTUATION)
        if token.isalpha():
            return self._tokens[token]
        return self._viterbi(token)

    def _restore_word(self, word: str) -> str:
        """Decode an alphabetic word, skipping Viterbi if it has at most one doubled letter."""
        double_match = _DOUBLE.search(word)
        if not double_match:
            return word
        repeat_idx = double_match.start() + 1
        if _DOUBLE.search(word, repeat_idx):
            return self._viterbi(word)
        context = f" {word[:repeat_idx]}"[1 - ORDER :]
        # The two paths (keep or drop the repeat) converge to the same state after these letters.
        lookahead = f"{word} "[repeat_idx : repeat_idx + ORDER - 1]
        net_keep_cost = self._cost(context, lookahead) - _DOUBLING_COST
        if net_keep_cost > 0 and net_keep_cost > self._cost(context, lookahead[1:]):
            return word[:repeat_idx] + word[repeat_idx + 1 :]
        return word

    def _cost(self, context: str, letters: str) -> float:
        """Return the total surprisal of ``letters`` given ``context``."""
        surprisals, total = self._surprises, 0.0
        for letter in letters:
            context = context[1 - ORDER :] + letter
            total += surprisals[context]
        return total

    def _viterbi(self, token: str) -> str:
        """Return the lowest-cost decoding. Each state (model context) holds a cost and backpointer.

        A token with no letters is either decoded in full or, if no such path costs less than its
        literal interpretation, treated as a number or decoration and decoded to an empty string.
        """
        has_letters = any(map(str.isalpha, token))
        max_cost = math.inf if has_letters else _literal_cost(token)
        paths = {" ": (0.0, None)}
        for candidates in _build_lattice(token, genuine_symbols=has_letters):
            prev_paths, paths = paths, {}
            needs_scoring = (
                len(prev_paths) > 1 or len(candidates) > 1 or not has_letters
            )
            for context, (cost, backpointer) in prev_paths.items():
                for candidate, channel_cost in candidates:
                    state = context
                    total = cost + channel_cost
                    next_backpointer = backpointer
                    if candidate and not candidate == context == " ":
                        next_backpointer = (backpointer, candidate)
                        state = (
                            " "
                            if candidate == " "
                            else (context + candidate)[1 - ORDER :]
                        )
                        if needs_scoring:
                            # Later letters don't depend on the context, so cost the same on all paths.
                            total += self._cost(context, candidate[: ORDER - 1])
                    if total < (paths[state][0] if state in paths else max_cost):
                        paths[state] = total, next_backpointer
            if not paths:
                return ""
        segments, backpointer = [], paths[" "][1]
        while backpointer:
            backpointer, segment = backpointer
            segments.append(segment)
        return "".join(reversed(segments)).rstrip()

    def _surprise(self, ngram: str) -> float:
        """Return the last character's surprisal, using each shorter context as the next's prior."""
        probability = _UNSEEN_CHARACTER
        for start in reversed(range(len(ngram))):
            context_count = self._count(f"{ngram[start:-1]}_")
            ngram_count = min(self._count(ngram[start:]), context_count)
            probability = (ngram_count + _PRIOR_COUNT * probability) / (
                context_count + _PRIOR_COUNT
            )
        return -math.log(probability)

    def _count(self, key: str) -> float:
        return self._counts.item(zlib.crc32(key.encode()) % _SLOTS)


def _literal_cost(token: str) -> float:
    """Return the cost of treating a token as a number or decoration.

    Separators and repeated characters cost the same as they do within a word.
    """
    total = _NO_WORD_COST
    for _, _, run, character in _PART.findall(token):
        cost = _GENUINE_SYMBOL_COST if character in _LEETSPEAK else _SPACER_COST
        total += cost * len(run) if len(run) < 3 else cost + 2 * _STRETCH_COST
    return total


def _build_lattice(
    token: str, genuine_symbols: bool = True
) -> Iterator[list[tuple[str, float]]]:
    """Yield each step's ``(candidate, cost)`` pairs: letters, a word boundary, or a deletion."""
    for plain_letters, _, run, character in _PART.findall(token):
        if plain_letters or character.isalpha():
            candidates = [(plain_letters or character, 0.0)]
        elif character in _LEETSPEAK:
            candidates = [
                (letter, _SUBSTITUTION_COST) for letter in _LEETSPEAK[character]
            ]
            if genuine_symbols:
                candidates += [("", _GENUINE_SYMBOL_COST), (" ", _GENUINE_SYMBOL_COST)]
        else:
            candidates = [("", _SPACER_COST), (" ", 0.0)]
        yield candidates
        if len(run) > 1:
            deletion = ("", _DOUBLING_COST if len(run) == 2 else _STRETCH_COST)
            # Cap the run at three characters, since no word repeats one more often in a row.
            yield from [[*candidates, deletion]] * min(len(run) - 1, 2)
    yield [(" ", 0.0)]


def fit_deobfuscator(documents_df: DataFrame) -> Deobfuscator:
    """Fit a ``Deobfuscator`` by counting the corpus's character n-grams in a fixed-size hash table.

    Words are weighted by the square root of their frequency so that rare words keep their spelling.
    """
    tokens_df = documents_df.select(sanitize_text().alias("text")).mapInArrow(
        _count_words, "token string, n long"
    )
    letter_runs = F.regexp_extract_all(F.lower("token"), F.lit(r"\p{L}+"), 0)
    words_df = tokens_df.select(F.explode(letter_runs).alias("word"), "n")
    weighted_df = words_df.groupBy("word").agg(F.sqrt(F.sum("n")).alias("n"))
    padded = F.concat(F.lit(" " * (ORDER - 1)), "word", F.lit(" "))
    ngrams = F.regexp_extract_all(padded, F.lit(f"(?=(.{{{ORDER}}}))."))
    ngram_counts_df = (
        weighted_df.select(F.explode(ngrams).alias("gram"), "n")
        .groupBy("gram")
        .sum("n")
    )
    suffixes = [F.right("gram", F.lit(length + 1)) for length in range(ORDER)]
    contexts = [
        F.concat(F.left(suffix, F.lit(n)), F.lit("_"))
        for n, suffix in enumerate(suffixes)
    ]
    keyed_df = ngram_counts_df.select(
        F.explode(F.array(*suffixes, *contexts)).alias("key"), "sum(n)"
    )
    slots, counts = (
        keyed_df.groupBy(F.crc32("key") % _SLOTS).sum("sum(n)").toArrow().columns
    )
    return Deobfuscator(
        np.bincount(slots.to_numpy(), counts.to_numpy(), _SLOTS).astype(np.float32)
    )


def _count_words(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate token counts per slice, so that only distinct tokens are split into words."""
    for batch in texts:
        for (text_slice,) in batches.iter_slices(batch.columns, _TALLY_SLICE_BYTES):
            counts = pc.ascii_split_whitespace(text_slice).flatten().value_counts()
            yield pa.record_batch(counts.flatten(), ["token", "n"])


def with_restored_text(
    documents_df: DataFrame, deobfuscator: Deobfuscator
) -> DataFrame:
    """Add a ``restored`` column with the full deobfuscated text, or an empty string for null text."""
    model_broadcast = batches.share(documents_df.sparkSession, deobfuscator)

    def restore_texts(texts: pa.Array) -> list[list[str]]:
        return [[model_broadcast.value.restore(text) for text in texts.to_pylist()]]

    return batches.with_computed_columns(
        documents_df, restore_texts, "restored string", sanitize_text()
    )
