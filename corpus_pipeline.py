"""Corpus preprocessing pipeline: quality filtering, boilerplate removal, deduplication, decontamination, tokenization.

Every stage is a function of (spark, docs, sf_dir). ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns, including extra ones,
and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.llm.bpe import BpeModel, encode
from deskmill.llm.corpus import read_corpus, tokenizer_file, read_training_labels
from deskmill.llm.decontamination import drop_contaminated
from deskmill.llm.jaccard import drop_near_duplicates
from deskmill.llm.line_templates import drop_boilerplate
from deskmill.llm.quality import drop_low_quality, fit_quality_model
from deskmill.llm.queries import BPE_TOKENIZER
from deskmill.llm.staging import run_stages


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the line classifier. Always drops null, empty and blank texts; without labels, only those."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, sf_dir, "quality"))
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring template lines and drop boilerplate-only documents. Recomputes ``n_chars`` if present."""
    cleaned = drop_boilerplate(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words are always kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document into ``doc_id``, ``n_tokens`` and ``ids``. Null or empty text yields no tokens."""
    encoded = encode(docs, BpeModel.load(tokenizer_file(BPE_TOKENIZER)))
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids"
    )


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet and read back for the next stage."""
    return run_stages(
        read_corpus(spark, sf_dir), [stage for _, stage in STAGES], sf_dir
    )
