"""Tests for the corpus queries on sample tables, using Python references or held-out labels."""

import hashlib
import html
import re
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from earshot.llm import queries
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import get_reference_token_ids
from tests.llm.test_decontamination import brute_force
from tests.llm.test_packing import get_validated_sequence_lengths
from tests.llm.test_quality import BASE_METRIC_COLUMNS, compute_base_metrics
from tests.llm.test_simhash import fingerprint, compute_component_ids


@pytest.fixture(scope="module")
def column(sample_dir):
    """Return a function that reads a sample table column into a dict keyed by the first column."""

    def read_column(table_name: str, column_name: str) -> dict:
        table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        return dict(
            collect_sorted_rows(table.select([table.column_names[0], column_name]))
        )

    return read_column


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_quality_verdicts(spark, sample_dir, column):
    actual = queries.quality_verdicts(spark, sample_dir).toArrow()
    texts = column("documents", "text")
    expected = [(doc_id, *compute_base_metrics(text)) for doc_id, text in texts.items()]
    assert_rows_equal(actual.select(["doc_id", *BASE_METRIC_COLUMNS]), expected)
    labels = column("labels", "quality")
    base_passed_rows = [row for row in actual.to_pylist() if not row["base_failed"]]
    low_quality_kept, high_quality_kept = (
        [row["kept"] for row in base_passed_rows if labels.get(row["doc_id"]) == label]
        for label in (0, 1)
    )
    assert np.mean(low_quality_kept) < 0.2 and np.mean(high_quality_kept) > 0.99


def test_benchmark_overlap(spark, sample_dir, column):
    texts, benchmark_items = (
        list(column(table, "text").items()) for table in ("documents", "benchmark")
    )
    expected = [
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for *counts, ids, contaminated in brute_force(texts, benchmark_items)
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.benchmark_overlap(spark, sample_dir), expected)


def test_near_duplicate_groups(spark, sample_dir, column):
    fingerprints = {
        doc_id: fingerprint(text)
        for doc_id, text in column("documents", "text").items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in compute_component_ids(fingerprints, 2).items()
    ]
    assert_rows_equal(queries.near_duplicate_groups(spark, sample_dir), expected)


def test_token_file_index(spark, sample_dir, column):
    texts = column("documents", "text")
    token_ids = get_reference_token_ids(queries.WORD_TOKENIZER, texts.values())
    starts = accumulate(map(len, token_ids), initial=0)
    expected = list(zip(texts, starts, map(len, token_ids), map(checksum, token_ids)))
    assert_rows_equal(queries.token_file_index(spark, sample_dir), expected)


def test_document_languages(spark, sample_dir, column):
    actual = queries.document_languages(spark, sample_dir).collect()
    true_langs = column("documents", "lang")
    assert {row.doc_id: row.held_out for row in actual} == {
        doc_id: assign_fold(doc_id, 4) == 2 for doc_id in true_langs
    }
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in actual if row.held_out]
        )
        > 0.98
    )


def test_page_texts(spark, sample_dir, column):
    def normalize(text: str) -> str:
        return re.sub(r"[\s-]", "", text)

    def strip_html(page: str) -> str:
        return html.unescape(re.sub(r"(?s)<head>.*?</head>|<[^>]*>", "", page))

    actual = queries.page_texts(spark, sample_dir).collect()
    expected = {
        page_id: normalize(strip_html(page))
        for page_id, page in column("pages", "html").items()
    }
    assert {row.page_id: normalize(row.text) for row in actual} == expected


def test_toxicity_scores(spark, sample_dir, column):
    actual = queries.toxicity_scores(spark, sample_dir).collect()
    labels = column("labels", "toxic")
    doc_ids = column("documents", "lang")
    assert {row.doc_id: row.held_out for row in actual} == {
        doc_id: assign_fold(doc_id, 3) == 1 for doc_id in doc_ids
    }
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in actual
    )
    clean_predictions, toxic_predictions = (
        [
            row.predicted
            for row in actual
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert np.mean(clean_predictions) < 0.03 and np.mean(toxic_predictions) > 0.7


def test_packed_pieces(spark, sample_dir, column):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    texts = column("documents", "text")
    expected = [
        (
            doc_id,
            start,
            len(chunk := ids[start : start + 2048]),
            checksum(chunk),
            len(ids),
        )
        for doc_id, ids in zip(
            texts, get_reference_token_ids(queries.BYTE_TOKENIZER, texts.values())
        )
        for start in range(0, len(ids), 2048)
    ]
    assert_rows_equal([piece[:5] for piece in pieces], expected)
    assert np.mean(get_validated_sequence_lengths(pieces, 2048)) > 0.99 * 2048
