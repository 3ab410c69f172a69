"""Quality rules: reject documents whose distributions are far from those of any known language.

Each document has two histograms, one of character classes and one of common words. Each is compared
with a language profile by Jensen-Shannon distance. The first detects all-caps text, symbol-heavy
text and numeric tables; the second detects keyword lists and keyword stuffing. Everything uses
built-in Spark functions, and evaluation needs no shuffle.
"""

import math
import string
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.columns import WHITESPACE, let, sanitize_text, with_struct_fields
from earshot.sources.locations import materialize

COMMON_WORDS = 16
MIN_DOCUMENTS = 10
MAX_LANGUAGES = 512

# Character classes other than plain letters (lowercase or caseless), whitespace and "other".
_CHAR_CLASSES = (
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r""".,;:'"\p{Pd}\p{Pi}\p{Pf}()、。，""",
    "!?¡¿！？",
)
_PLAIN_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
_N_CLASSES = len(_CHAR_CLASSES) + 3
_SYMBOLS = "#*$%&|<>"
# Function words distinguish prose from other text, so match short, mid-sentence words.
_FUNCTION_WORD = r" ([\p{L}\p{M}]{1,5})(?= )"
_SHARE_STEPS = 10_000
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_UNDETERMINED_LANG = "und"
# Profiles are ranked by these fields, in this order.
_NEAREST_PROFILE_SCHEMA = (
    "is_foreign boolean, lacks_words boolean, distance double, profile string, "
    "class_distance double, word_distance double"
)
RESULT_COLUMNS = (
    *_COUNT_COLUMNS,
    "base_failed",
    "kept",
    "profile",
    "class_distance",
    "word_distance",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet.

    Attributes:
        min_words: Shorter documents always fail.
        repeat_window: Length in words of the n-grams used to detect repetition.
        max_repeat_percent: Documents with a higher percentage of words in repeated n-grams fail.
        max_class_distance: Maximum distance of the character class histogram from the profile.
        max_word_distance: Maximum distance of the common word histogram from the profile.
        class_guard_chars: Minimum character count for the class distance check. Below it, the
            histogram is too noisy to reject a document.
        word_guard_words: Minimum word count for the word distance check, for the same reason.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_class_distance: float = 0.3
    max_word_distance: float = 0.27
    class_guard_chars: int = 250
    word_guard_words: int = 80


@dataclass(frozen=True)
class LanguageProfile:
    """Relative frequencies of character classes and common words in a language's typical text."""

    lang: str
    class_shares: Sequence[float]
    word_shares: dict[str, float]


def fit_profiles(
    documents: DataFrame,
    n_common: int = COMMON_WORDS,
    min_documents: int = MIN_DOCUMENTS,
    max_languages: int = MAX_LANGUAGES,
    rules: QualityRules = QualityRules(),
) -> list[LanguageProfile]:
    """Fit a profile for each ``lang`` with at least ``min_documents`` distinct non-empty texts.

    Every share is a median over all distinct texts, so it is robust to junk and near-duplicates
    as long as they make up less than half. The common words are the short words with the highest
    document frequency, with ties broken by sort order. Profiles are embedded in the query plan as
    literals, so more than ``max_languages`` of them raises ``ValueError``.

    Rows with a null ``lang`` may be in any language. They produce an ``und`` profile only if they
    share enough common words for ``rules`` to detect prose, or if there is no other profile.
    """
    common_words = _find_common_words(documents, n_common, min_documents, max_languages)
    metrics_df = documents.select(
        _lang_or_default(),
        _compute_text_metrics(common_words.values()).alias("measures"),
    )
    return _build_profiles(
        metrics_df, common_words, min_documents, max_languages, rules
    )


def fit_and_evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id`` and the ``evaluate_quality`` results, using profiles fitted on the corpus.

    Texts are not returned, so their metrics are computed once for both fitting and evaluation.
    """
    common_words = _find_common_words(
        documents, COMMON_WORDS, MIN_DOCUMENTS, MAX_LANGUAGES
    )
    metrics = _compute_text_metrics(common_words.values(), rules.repeat_window).alias(
        "measures"
    )
    metrics_df = materialize(documents.select("doc_id", _lang_or_default(), metrics))
    profiles = _build_profiles(
        metrics_df, common_words, MIN_DOCUMENTS, MAX_LANGUAGES, rules
    )
    result = _evaluate_rules(F.col("measures"), F.col("lang"), profiles, rules)
    return with_struct_fields(metrics_df, result, RESULT_COLUMNS).select(
        "doc_id", *RESULT_COLUMNS
    )


def evaluate_quality(
    documents: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add each document's counts, its distances from the nearest profile, and pass/fail flags.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words in a repeated n-gram).
    ``base_failed`` flags documents that are too short or too repetitive. The others are ``kept``
    unless ``class_distance`` or ``word_distance`` exceeds its threshold.

    A profile is sparse if even a text with none of its words is within ``max_word_distance``.
    Any junk would match it, so it ranks below the others unless it matches the document's optional
    ``lang``. It also rejects a text that is long enough to be expected to contain its words but
    has none. Other profiles ignore the declared language. Ties for the nearest ``profile`` are
    broken by name. With no profiles, the distances are null and reject nothing.

    Null and empty texts have zero counts and fail. Texts are never truncated, duplicate rows get
    the same result, and existing columns with the same name as a result column are replaced.
    """
    metrics = _compute_text_metrics(
        [profile.word_shares for profile in profiles], rules.repeat_window
    )
    lang = (
        _lang_or_default()
        if "lang" in map(str.lower, documents.columns)
        else F.lit(_UNDETERMINED_LANG)
    )
    result = let(metrics, lambda m: _evaluate_rules(m, lang, profiles, rules))
    return with_struct_fields(documents, result, RESULT_COLUMNS)


def _lang_or_default() -> Column:
    return F.coalesce(F.col("lang").cast("string"), F.lit(_UNDETERMINED_LANG)).alias(
        "lang"
    )


def _collect_by_language(df: DataFrame, max_languages: int) -> dict[str, list]:
    values_by_lang = dict(df.orderBy("lang").take(max_languages + 1))
    if len(values_by_lang) > max_languages:
        raise ValueError(f"lang has more than max_languages={max_languages} values")
    return values_by_lang


def _find_common_words(
    documents: DataFrame, n_common: int, min_documents: int, max_languages: int
) -> dict[str, list[str]]:
    distinct_words = F.array_distinct(
        F.regexp_extract_all(sanitize_text(), F.lit(_FUNCTION_WORD))
    )
    words = documents.select(
        _lang_or_default(), F.explode(distinct_words).alias("word")
    )
    counts = (
        words.groupBy("lang", "word")
        .count()
        .filter(2 * F.col("count") >= min_documents)
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words = counts.withColumn("rank", rank).filter(F.col("rank") <= n_common)
    word_lists = top_words.groupBy("lang").agg(F.sort_array(F.collect_list("word")))
    return _collect_by_language(word_lists, max_languages)


def _build_profiles(
    metrics_df: DataFrame,
    common_words: dict[str, list[str]],
    min_documents: int,
    max_languages: int,
    rules: QualityRules,
) -> list[LanguageProfile]:
    metrics = F.col("measures")
    words_by_lang = F.create_map(
        *(F.lit(part) for entry in common_words.items() for part in entry)
    )
    lang_words = F.coalesce(
        words_by_lang.cast("map<string, array<string>>")[F.col("lang")], F.array()
    )
    shares = F.concat(
        metrics["classes"], _look_up_shares(lang_words, metrics["words"])
    ).alias("shares")
    distinct_df = (
        metrics_df.filter(metrics["n_words"] > 0)
        .select("lang", metrics["hash"], shares)
        .distinct()
    )
    # Round the shares to bound the number of counters that an exact median keeps in memory.
    indices = range(_N_CLASSES + max(map(len, common_words.values()), default=0))
    median_exprs = (
        F.median(F.rint(F.get("shares", i) * _SHARE_STEPS)) / _SHARE_STEPS
        for i in indices
    )
    medians_df = distinct_df.groupBy("lang").agg(
        F.array(*median_exprs), F.count("*").alias("n")
    )
    medians_df = medians_df.filter(F.col("n") >= min_documents).drop("n")
    profiles = []
    for lang, medians in _collect_by_language(medians_df, max_languages).items():
        class_medians, word_medians = medians[:_N_CLASSES], zip(
            common_words.get(lang, ()), medians[_N_CLASSES:]
        )
        class_shares = [share / (sum(class_medians) or 1) for share in class_medians]
        word_shares = {word: share for word, share in word_medians if share}
        profiles.append(LanguageProfile(lang, class_shares, word_shares))
    usable_profiles = [
        p for p in profiles if p.lang != _UNDETERMINED_LANG or not _is_sparse(p, rules)
    ]
    return usable_profiles or profiles


def _zero_overlap_distance(profile: LanguageProfile) -> float:
    """Return the word distance of a text that contains none of the profile's words."""
    mass = sum(profile.word_shares.values())
    remainder, mean = 1 - mass, 1 - mass / 2
    remainder_term = remainder * math.log2(remainder / mean) if remainder > 0 else 0.0
    return math.sqrt((mass + remainder_term - math.log2(mean)) / 2)


def _is_sparse(profile: LanguageProfile, rules: QualityRules) -> bool:
    return _zero_overlap_distance(profile) <= rules.max_word_distance


def _min_words_for_sparse_check(profile: LanguageProfile, rules: QualityRules) -> float:
    """Return the minimum word count for rejecting a text with none of a sparse profile's words.

    Evidence scales with length times squared distance, so at this length it matches the threshold.
    """
    distance = _zero_overlap_distance(profile)
    if not distance:
        return math.inf
    return rules.word_guard_words * (rules.max_word_distance / distance) ** 2


def _compute_text_metrics(
    word_lists: Iterable[Iterable[str]], repeat_window: int | None = None
) -> Column:
    """Return a struct of a text's counts and histograms. Repeat counts require ``repeat_window``."""

    def build_metrics(
        text: Column, parts: Column, words: Column, marks: Column
    ) -> Column:
        n_chars = F.length(text)
        n_whitespace = F.size(parts) - 1
        counts = [F.size(words), n_chars - n_whitespace, _count(marks, _SYMBOLS)]
        if repeat_window:
            counts += [
                _count_duplicate_lines(text),
                _count_repeated_words(words, repeat_window),
            ]
        return F.struct(
            *(
                count.cast("long").alias(name)
                for count, name in zip(counts, _COUNT_COLUMNS)
            ),
            _compute_class_shares(n_chars, n_whitespace, marks).alias("classes"),
            _compute_word_shares(words, sorted(set().union(*word_lists))).alias(
                "words"
            ),
            F.xxhash64(text).alias("hash"),
        )

    def build_from_parts(text: Column, parts: Column) -> Column:
        parsed = F.struct(
            F.array_remove(parts, "").alias("words"), _marks(text).alias("marks")
        )
        return let(
            parsed,
            lambda fields: build_metrics(text, parts, fields["words"], fields["marks"]),
        )

    return let(
        sanitize_text(),
        lambda text: let(
            F.split(text, WHITESPACE), lambda p: build_from_parts(text, p)
        ),
    )


def _evaluate_rules(
    metrics: Column,
    lang: Column,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules,
) -> Column:
    n_words = metrics["n_words"]
    is_repetitive = 100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive

    def build_result(nearest: Column) -> Column:
        is_class_outlier = (metrics["word_chars"] >= rules.class_guard_chars) & (
            nearest["class_distance"] > rules.max_class_distance
        )
        is_word_outlier = (n_words >= rules.word_guard_words) & (
            (nearest["word_distance"] > rules.max_word_distance)
            | nearest["lacks_words"]
        )
        return F.struct(
            *(metrics[name].alias(name) for name in _COUNT_COLUMNS),
            base_failed.alias("base_failed"),
            (
                ~base_failed
                & ~F.coalesce(is_class_outlier | is_word_outlier, F.lit(False))
            ).alias("kept"),
            *(
                nearest[name].alias(name)
                for name in ("profile", "class_distance", "word_distance")
            ),
        )

    return let(_find_nearest_profile(metrics, lang, profiles, rules), build_result)


def _marks(text: Column) -> Column:
    """Strip plain letters and whitespace, leaving a short string that the counts can reuse."""
    stripped = F.regexp_replace(text, f"[{string.ascii_lowercase} ]+", "")
    return F.regexp_replace(stripped, f"[{WHITESPACE}{_PLAIN_LETTERS}]+", "")


def _count(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def _compute_class_shares(
    n_chars: Column, n_whitespace: Column, marks: Column
) -> Column:
    def to_shares(class_counts: Column) -> Column:
        n_plain = n_chars - n_whitespace - F.length(marks)
        n_other = F.length(marks) - _array_sum(class_counts)
        counts = F.concat(
            F.array(n_plain, n_whitespace), class_counts, F.array(n_other)
        )
        return F.transform(counts, lambda count: count / F.greatest(n_chars, F.lit(1)))

    return let(
        F.array(*(_count(marks, characters) for characters in _CHAR_CLASSES)), to_shares
    )


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]")
    )
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by n-grams of ``width`` words that occur more than once.

    Duplicates are found by sorting. Only n-grams with a repeated hash are built as strings.
    """

    def build_ngram(start: Column) -> Column:
        ngram_text = F.concat_ws(" ", F.slice(words, start + 1, width))
        return F.struct(ngram_text.alias("words"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda s, i: F.least(F.get(starts, i + 1) - s, F.lit(width))
        )
        return F.aggregate(gaps, F.lit(0), lambda acc, gap: acc + gap)

    def count_repeats(hashes: Column) -> Column:
        # Pack the hash and start index into one long, since primitive values sort fastest.
        packed = F.transform(hashes, lambda code, i: F.shiftleft(code, 32).bitwiseOR(i))
        candidates = _filter_repeated_keys(packed, lambda code: F.shiftright(code, 32))
        ngrams = F.transform(
            candidates, lambda code: build_ngram(code.bitwiseAND(2**31 - 1).cast("int"))
        )
        starts = F.sort_array(
            _filter_repeated_keys(ngrams, lambda ngram: ngram["words"])["start"]
        )
        has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(has_duplicates, let(starts, count_covered_words)).otherwise(0)

    return F.when(
        F.size(words) > width, let(_window_hashes(words, width), count_repeats)
    ).otherwise(0)


def _window_hashes(words: Column, width: int) -> Column:
    """Hash each sliding window by recursively combining the hashes of half-width windows."""
    if width == 1:
        return F.transform(words, lambda word: F.xxhash64(word))
    step = width // 2

    def combine_hashes(half_hashes: Column) -> Column:
        left, right = (
            F.slice(half_hashes, start, F.size(half_hashes) - step)
            for start in (1, 1 + step)
        )
        return F.zip_with(left, right, lambda x, y: F.shiftleft(x, step).bitwiseXOR(y))

    return let(_window_hashes(words, width - step), combine_hashes)


def _filter_repeated_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. It must be their leading sort key."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def has_duplicate(item: Column, i: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_items, i + offset)) for offset in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, has_duplicate)

    return let(F.sort_array(items), filter_duplicates)


def _compute_word_shares(words: Column, vocabulary: list[str]) -> Column:
    """Map each ``vocabulary`` word that occurs in ``words`` to its relative frequency."""

    def from_sorted(matches: Column) -> Column:
        end_indices = F.transform(
            matches, lambda w, i: F.when(~w.eqNullSafe(F.get(matches, i + 1)), i)
        )

        def from_run_ends(ends: Column) -> Column:
            def build_entry(end: Column, run_index: Column) -> Column:
                run_length = end - F.coalesce(F.get(ends, run_index - 1), F.lit(-1))
                return F.struct(matches[end], run_length / F.size(words))

            return F.map_from_entries(F.transform(ends, build_entry))

        return let(F.array_compact(end_indices), from_run_ends)

    return let(
        F.sort_array(F.filter(words, lambda word: word.isin(vocabulary))), from_sorted
    )


def _look_up_shares(words: Column, word_shares: Column) -> Column:
    return F.transform(
        words, lambda word: F.coalesce(F.try_element_at(word_shares, word), F.lit(0.0))
    )


def _find_nearest_profile(
    metrics: Column,
    lang: Column,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules,
) -> Column:
    if not profiles:
        return F.lit(None).cast(f"struct<{_NEAREST_PROFILE_SCHEMA}>")
    profile_structs = F.array(
        *(
            F.struct(
                F.lit(profile.lang).alias("lang"),
                F.lit(list(profile.class_shares)).alias("classes"),
                F.lit(list(profile.word_shares)).cast("array<string>").alias("words"),
                F.lit(list(profile.word_shares.values()))
                .cast("array<double>")
                .alias("shares"),
                F.lit(_is_sparse(profile, rules)).alias("is_sparse"),
                F.lit(_min_words_for_sparse_check(profile, rules)).alias("guard_words"),
            )
            for profile in profiles
        )
    )

    def score_profile(profile: Column) -> Column:
        shares = _look_up_shares(profile["words"], metrics["words"])
        distances = F.array(
            jensen_shannon_distance(metrics["classes"], profile["classes"]),
            jensen_shannon_distance(
                let(shares, _append_remainder), _append_remainder(profile["shares"])
            ),
        )
        is_sparse = profile["is_sparse"]
        profile_lang = profile["lang"]
        is_foreign = is_sparse & (profile_lang != lang)
        lacks_words = (
            is_sparse
            & (metrics["n_words"] >= profile["guard_words"])
            & (_array_sum(shares) == 0)
        )
        return let(
            distances,
            lambda d: F.struct(
                is_foreign, lacks_words, d[0] + d[1], profile_lang, d[0], d[1]
            ),
        )

    return F.array_min(F.transform(profile_structs, score_profile)).cast(
        f"struct<{_NEAREST_PROFILE_SCHEMA}>"
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _append_remainder(shares: Column) -> Column:
    return F.concat(shares, F.array(1 - _array_sum(shares)))


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance, from 0 to 1, between two arrays that each sum to 1."""

    def kl_term(share: Column, mean: Column) -> Column:
        return F.when(share > 0, share * F.log2(share / mean)).otherwise(0.0)

    def js_term(p: Column, q: Column) -> Column:
        mean = (F.abs(p) + F.abs(q)) / 2
        return (kl_term(p, mean) + kl_term(q, mean)) / 2

    return F.sqrt(F.greatest(_array_sum(F.zip_with(left, right, js_term)), F.lit(0.0)))
