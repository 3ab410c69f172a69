"""Pipeline that turns a raw corpus into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus
tables. Filter stages return the retained rows unchanged. Each result is checkpointed as Parquet
under ``spark.checkpoint.dir``, so losing an executor never recomputes an earlier stage.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm import (
    decontamination,
    deobfuscation,
    packing,
    quality,
    simhash,
    toxicity,
)
from earshot.llm.queries import BYTE_TOKENIZER, EOS_TOKEN_ID, read_table
from earshot.llm.tokenizing import Encoder, get_tokenizer_path
from earshot.operators.partitioning import repartition_if_small
from earshot.sources.locations import materialize


def _apply_filter(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``filter_fn``, nesting the original row in a struct to avoid column name collisions."""
    texts = repartition_if_small(docs).select("text", F.struct("*").alias("row"))
    return filter_fn(texts).select("row.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, are repetitive or match no language in the corpus.

    Null and empty texts count as too short. Duplicate rows are all kept or all dropped.
    """
    profiles = quality.fit_profiles(docs)

    def filter_by_quality(texts: DataFrame) -> DataFrame:
        return quality.evaluate_quality(
            texts.withColumn("lang", F.col("row.lang")), profiles
        ).filter("kept")

    return _apply_filter(docs, filter_by_quality)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a model trained on the labelled documents in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    training_tables = (
        read_table(spark, sf_dir, table) for table in ("documents", "labels")
    )
    model = toxicity.fit_toxicity(
        *training_tables, deobfuscation.fit_deobfuscator(docs)
    )
    return _apply_filter(
        docs, lambda texts: toxicity.score_toxicity(texts, model).filter("NOT is_toxic")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster of near-duplicates.

    Documents are linked when the SimHashes of their 3-word shingles are within Hamming distance 2.
    Null and empty texts form one cluster. Duplicate rows are reduced to one, and rows without an
    id are always kept.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the ``benchmark`` table in ``sf_dir`` by 5% or more.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")

    def decontaminate(texts: DataFrame) -> DataFrame:
        contamination = decontamination.find_contamination(texts, benchmark)
        return decontamination.drop_contaminated_documents(contamination)

    return _apply_filter(docs, decontaminate)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most 2,048 tokens.

    Returns the segments of each sequence with their token ids and a checksum of those ids. A null
    or empty text yields only the EOS token. Every row is packed, including duplicates.
    """
    segments = packing.pack_documents(
        docs, Encoder(get_tokenizer_path(BYTE_TOKENIZER), EOS_TOKEN_ID)
    )
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Texts are not truncated; empty input gives empty output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
