"""Tests for the corpus pipeline. All texts, insults and benchmark items are synthetic."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.builders import make_arrow_table
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)

STAGES = dict(corpus_pipeline.STAGES)
FILTER_STAGES = list(STAGES)[:-1]
FIRST_IDS = dict(zip(["clean", *FILTER_STAGES], range(0, 5000, 1000)))


def write_corpus(
    output_dir, documents: list, labels: list, benchmark_items: list
) -> str:
    pq.write_table(
        make_arrow_table(documents, DOCUMENT_SCHEMA), output_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table(labels, "doc_id bigint, toxic int"),
        output_dir / "labels.parquet",
    )
    pq.write_table(
        make_arrow_table(benchmark_items, "item_id bigint, text string"),
        output_dir / "benchmark.parquet",
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    rng = random.Random(18)
    clean_texts = [generate_text(rng, 150) for _ in range(80)]
    benchmark_text = generate_text(rng, 30)
    texts_by_source = {
        "clean": clean_texts,
        "quality_rules": [
            None,
            "too short",
            "again and " * 90,
            "## ".join(clean_texts[0].split()),
        ],
        "toxicity": [
            f"{generate_text(rng, 150)} {word}" for word in ["idiot"] * 10 + ["1d10t"]
        ],
        "simhash_near_dedup": [
            clean_texts[1],
            clean_texts[2].lower(),
            clean_texts[3].replace(". ", ".\n"),
        ],
        "benchmark_decontamination": [f"{generate_text(rng, 100)} {benchmark_text}"],
    }
    rows = [
        (doc_id, text, "en", source)
        for source, texts in texts_by_source.items()
        for doc_id, text in enumerate(texts, FIRST_IDS[source])
    ]
    labels = [(n, 0) for n in range(60)] + [
        (FIRST_IDS["toxicity"] + n, 1) for n in range(7)
    ]
    return write_corpus(
        tmp_path_factory.mktemp("planted"), rows, labels, [(1, benchmark_text)]
    )


@pytest.mark.parametrize("name", FILTER_STAGES)
def test_each_filter_drops_only_its_target_documents(spark, planted_dir, name):
    docs_df = spark.read.parquet(f"{planted_dir}/documents.parquet")
    assert_rows_equal(
        STAGES[name](spark, docs_df, planted_dir),
        docs_df.filter(docs_df.source != name),
    )


def test_packs_only_clean_documents(spark, planted_dir):
    pieces_df = corpus_pipeline.run(spark, planted_dir)
    assert collect_sorted_rows(pieces_df.select("doc_id").distinct()) == [
        (n,) for n in range(80)
    ]


@pytest.mark.parametrize("name", STAGES)
def test_stages_handle_edge_case_rows_and_conflicting_columns(
    spark, planted_dir, odd_documents, name
):
    docs_df = add_conflicting_columns(
        odd_documents, "row", "kept", "is_toxic", "fingerprint", "n_words", "ids"
    )
    result_df = STAGES[name](spark, docs_df, planted_dir)
    if name in FILTER_STAGES:
        assert result_df.dtypes == docs_df.dtypes
        assert (
            set(collect_sorted_rows(docs_df))
            >= set(result_rows := collect_sorted_rows(result_df))
            and len(result_rows) >= 20
        )
    else:
        assert result_df.filter("start = 0").count() == len(make_edge_case_rows())


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])).isEmpty()
