"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and processes a whole table.

``data_dir`` contains ``documents``, ``benchmark``, ``labels``, ``pages`` and ``conversations`` as
``<table>.parquet``. Tokenizer files are loaded from the directory set by ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm import (
    decontamination,
    deobfuscation,
    html_text,
    language,
    packing,
    quality,
    simhash,
    token_files,
    toxicity,
)
from earshot.llm.tokenizing import Encoder, get_tokenizer_path
from earshot.operators.partitioning import repartition_if_small
from earshot.sources.locations import materialize, new_run_dir
from earshot.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, table))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality against language profiles fitted on the corpus itself."""
    return quality.fit_and_evaluate_quality(_read_documents(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words overlap with benchmark items, and which items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_duplicate_components(
        simhash.with_fingerprints(_read_documents(spark, data_dir))
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as binary token files, then read them back and return a row per document."""
    path = new_run_dir(spark, "tokens")
    encoder = Encoder(get_tokenizer_path(WORD_TOKENIZER), EOS_TOKEN_ID)
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), path, encoder
    )
    tokens_df = token_files.read_token_files(spark, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training."""
    documents = _read_documents(spark, data_dir).withColumn("held_out", _in_fold(2, 4))
    model = language.fit_language_model(
        documents.filter(~F.col("held_out")), accepted_share=None
    )
    # Score each text once, and reuse the scores for both the rejection thresholds and the output.
    predictions = language.identify_language(documents, model)
    label = F.when(~F.col("held_out"), language.training_label()).alias("lang")
    scores = materialize(
        predictions.select(
            "doc_id", "held_out", label, "centroid", "nearest_lang", "similarity"
        )
    )
    return language.apply_rejection_thresholds(
        scores, language.fit_rejection_thresholds(scores, model)
    ).select(
        "doc_id",
        "held_out",
        F.col("nearest_lang").alias("lang_pred"),
        F.col("similarity").alias("score"),
        (F.col("language") == language.UNDETERMINED).alias("rejected"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of every web page."""
    pages = html_text.extract_text(
        repartition_if_small(read_table(spark, data_dir, "pages"))
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. A third of the labels are held out from training."""
    documents = _read_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = toxicity.fit_toxicity(
        documents, labels, deobfuscation.fit_deobfuscator(documents)
    )
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        F.col("is_toxic").cast("int").alias("predicted"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and return each piece's sequence and offset."""
    encoder = Encoder(get_tokenizer_path(BYTE_TOKENIZER), EOS_TOKEN_ID)
    pieces = packing.pack_documents(_read_documents(spark, data_dir), encoder)
    crc = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )
