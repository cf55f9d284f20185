"""Shared conventions and helpers for document tables.

Operators read only the ``doc_id`` and ``text`` columns, so other input columns cannot collide with their own.
Null text is treated as empty. Ids are only passed through: they may be null or duplicated, and every row is a
separate document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.operators.joins import lookup
from deskmill.plans.execution import collect_as_literal_table

KEY_BYTES = 16


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the table at ``<data_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read ``doc_id`` and ``column`` (as ``label``) from the ``labels`` table, excluding held-out rows."""
    return (
        read_corpus(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", F.col(column).alias("label"))
    )


def tokenizer_file(filename: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the `sanitized_text` of every row."""
    return docs_df.select(
        F.col("doc_id").cast("bigint"), sanitized_text().alias("text")
    )


def extract_terms(text: Column) -> Column:
    """Extract lowercase alphanumeric terms from the text."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def digest(value: Column) -> Column:
    """Return a truncated SHA-256 hash, long enough to make collisions negligible in any corpus."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 2 * KEY_BYTES))


def text_key() -> Column:
    """Return the `digest` of ``text``, used to join results back to their rows. Duplicate texts share a key."""
    return digest(F.coalesce(F.col("text").cast("binary"), F.lit(b"")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores as needed to avoid colliding with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def is_held_out() -> Column:
    """Return whether a row is in the one-third split held out for evaluation. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, max_documents: int
) -> DataFrame:
    """Sample at most ``max_documents`` documents by id hash and return ``doc_id``, ``text`` and ``label``.

    ``labels_df`` has ``doc_id`` and ``label`` (0 or 1). Other labels and null ids are ignored. Conflicting labels
    are resolved by majority vote, with ties going to 1. Ids with multiple distinct texts are dropped as ambiguous.
    """
    docs_df = select_texts(docs_df)
    majority_labels_df = (
        labels_df.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
        .agg((F.avg("label") >= 0.5).cast("int").alias("label"))
    )
    matched_df = lookup(
        majority_labels_df, docs_df.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    sample_df = collect_as_literal_table(
        matched_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    )
    return (
        docs_df.join(F.broadcast(sample_df), "doc_id")
        .withColumn("digest", F.xxhash64("text"))
        .groupBy("doc_id", "label")
        .agg(
            F.first("text").alias("text"),
            (F.min("digest") == F.max("digest")).alias("unambiguous"),
        )
        .filter("unambiguous")
        .select("doc_id", "text", "label")
    )
