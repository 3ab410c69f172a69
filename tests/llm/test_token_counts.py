"""Tests that incrementally maintained token totals match a full recount of the current corpus."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from earshot.llm.queries import BYTE_TOKENIZER
from earshot.llm.token_counts import (
    TokenRollup,
    count_tokens,
    build_delete_delta,
    build_insert_delta,
    build_update_delta,
)
from earshot.llm.tokenizing import Encoder, get_tokenizer_path
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    get_reference_token_ids,
    make_edge_case_rows,
    add_conflicting_columns,
)

TOKEN_COUNT_SCHEMA = (
    "source string, lang string, tokenizer_version string, n_tokens long, n_bytes long"
)


def aggregate_counts(counts: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for *key, n_tokens, n_bytes in counts:
        groups[tuple(key)].append((1, n_tokens or 0, n_bytes or 0))
    return [(*key, *map(sum, zip(*measures))) for key, measures in groups.items()]


def test_counts_edge_case_rows_and_empty_input(
    spark, tmp_path, odd_documents, no_documents
):
    encoder = Encoder(get_tokenizer_path(BYTE_TOKENIZER))
    rollup = TokenRollup(spark, str(tmp_path))
    assert_rows_equal(rollup.totals(), [])
    rollup.commit("nothing", build_insert_delta(count_tokens(no_documents, encoder)))
    docs_df = add_conflicting_columns(
        odd_documents, "n_tokens", "n_documents", "tokenizer_version"
    )
    rollup.commit("odd/name: ü", build_insert_delta(count_tokens(docs_df, encoder)))
    rows = make_edge_case_rows()
    token_ids = get_reference_token_ids(
        BYTE_TOKENIZER, [row[1] for row in rows], end_id=None
    )
    counts = [
        (source, lang, encoder.version, len(ids), len((text or "").encode()))
        for (_, text, lang, source), ids in zip(rows, token_ids)
    ]
    assert_rows_equal(rollup.totals(), aggregate_counts(counts))


def test_totals_match_recount_across_replays_and_snapshots(spark, tmp_path):
    rng, corpus, batches = random.Random(10), [], []

    def generate_count_rows(n_rows: int) -> list[tuple]:
        column_values = (
            ["web", None],
            ["en", "de", None],
            ["v1", "v2"],
            [None, 0, 5, 900],
            [7, 4000],
        )
        return [tuple(map(rng.choice, column_values)) for _ in range(n_rows)]

    for day in range(8):
        rng.shuffle(corpus)
        deleted, before, inserted = corpus[:5], corpus[5:9], generate_count_rows(12)
        after = generate_count_rows(len(before))
        corpus = corpus[9:] + inserted + after
        inserted, deleted, before, after = (
            make_df(spark, rows, TOKEN_COUNT_SCHEMA)
            for rows in (inserted, deleted, before, after)
        )
        batches.append(
            (
                f"day {day}",
                build_insert_delta(inserted),
                build_delete_delta(deleted),
                build_update_delta(before, after),
            )
        )
        rollup = TokenRollup(spark, str(tmp_path), fold_every=3)
        assert rollup.commit(*batches[-1]) and not rollup.commit(*rng.choice(batches))
        assert_rows_equal(rollup.totals(), aggregate_counts(corpus))
    assert len({path.rpartition("/")[0] for path in rollup.totals().inputFiles()}) < 3


def test_handles_delete_arriving_before_insert(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    counts_df = make_df(spark, [("a", "b", "v", 5, 9)], TOKEN_COUNT_SCHEMA)
    rollup.commit("second", build_delete_delta(counts_df))
    assert_rows_equal(rollup.totals(), [("a", "b", "v", -1, -5, -9)])
    rollup.commit("first", build_insert_delta(counts_df))
    assert_rows_equal(rollup.totals(), [])


def test_failed_batch_commits_nothing_and_can_be_retried(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    counts_df = make_df(spark, [("a", "b", "v", 5, 9)], TOKEN_COUNT_SCHEMA)
    failing_df = counts_df.withColumn(
        "n_tokens", F.raise_error("lost executor").cast("long")
    )
    with pytest.raises(Exception, match="lost executor"):
        rollup.commit(
            "batch", build_insert_delta(counts_df), build_insert_delta(failing_df)
        )
    assert_rows_equal(rollup.totals(), [])
    assert rollup.commit("batch", build_insert_delta(counts_df))
    assert_rows_equal(rollup.totals(), [("a", "b", "v", 1, 5, 9)])
