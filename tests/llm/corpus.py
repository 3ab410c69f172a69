"""Small test corpora and related helpers. All text is synthetic."""

import random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from earshot.llm.tokenizing import get_tokenizer_path
from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Synthetic languages, each defined as (stop words, syllables used to generate all other words).
LANGUAGES = {
    "en": ("the of and to in is that it", "th er on an ing st ly wh ed ble"),
    "de": ("der die und das nicht ein zu ist", "sch ung keit ei ä ü ver pf ch tz"),
    "ru": ("и в не на что он как по", "ст но ов ра ко ли ен ть ый щи"),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "two words",
    "12345 ... !!!",
    "ÉCOLE École İstanbul ΟΔΟΣ straße",
    "no\u00a0break\u2003spaces\u0085here \u3000 and\u2028 there",
    "😀 👩\u200d👩\u200d👧 𝒳 cafe\u0301 \x00 nul",
    "line\nline\n\n \n \nline\r\nline",
    "<|endoftext|> # * $ % & | < >",
    "没有空格的文字" * 300,
]


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    """Generate random sentences in a synthetic language."""
    stop_words, syllables = (part.split() for part in LANGUAGES[lang])
    words = [
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=4))
        )
        for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 12]) for start in range(0, n_words, 12))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def documents(
    spark: SparkSession, texts: list, first_id: int = 0, lang: str = "en"
) -> DataFrame:
    rows = [(doc_id, text, lang, "web") for doc_id, text in enumerate(texts, first_id)]
    return make_df(spark, rows, DOCUMENT_SCHEMA)


def make_edge_case_rows() -> list[tuple]:
    """Build document rows with nulls in every column, unusual and very long texts, and duplicates."""
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 150_000),
        *(generate_text(rng, 60) for _ in range(20)),
    ]
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts, -5)]
    return [
        *rows,
        rows[-1],
        (None, generate_text(rng, 40), None, None),
        (None, None, None, None),
    ]


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns of an unexpected type whose names collide with output or intermediate columns."""
    return df.withColumns(
        {name: F.array(F.lit("clash")) for name in (*names, "odd.name")}
    )


def get_reference_token_ids(
    tokenizer_name: str, texts: list, end_id: int | None = 1
) -> list[list[int]]:
    """Return reference token IDs by encoding each full text with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    encoded = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids + [end_id] * (end_id is not None) for encoding in encoded]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
