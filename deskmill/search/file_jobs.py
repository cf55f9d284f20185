"""Maintenance jobs for stored article indexes. Each writes a new index, so the old one remains searchable."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from deskmill.search.index import DocumentUpdate, Index, Term
from deskmill.search.queries import index_articles


def update_stored_index(
    spark: SparkSession,
    index_dir: str,
    output_dir: str,
    field: str,
    term: str,
    replacement_path: str | None = None,
) -> DataFrame:
    """Delete articles containing a term, add any replacements from Parquet, and return the new term statistics."""
    replacement = (
        index_articles(spark.read.parquet(replacement_path))
        if replacement_path
        else None
    )
    return (
        Index.open(spark, index_dir)
        .update(DocumentUpdate(Term(field, term), replacement))
        .append_to(output_dir)
        .terms
    )


def merge_stored_indexes(
    spark: SparkSession, index_dirs: Sequence[str], output_dir: str
) -> DataFrame:
    """Merge several indexes, or compact a single one, into one partition and return its term statistics."""
    return (
        reduce(Index.merge, (Index.open(spark, path) for path in index_dirs))
        .append_to(output_dir)
        .terms
    )
