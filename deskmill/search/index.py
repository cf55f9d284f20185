"""Build, store, update and merge inverted indexes.

Postings are generated per document row and stay in the same partition, so indexing shuffles only the
term statistics and frequent terms cannot cause skew. Files are sorted by field and term, which lets
Parquet readers use page statistics to skip unrelated terms.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.text import (
    STOP_WORDS,
    standard_tokens,
    token_counts,
    token_positions,
    remove_stop_words,
)
from deskmill.operators.relational import union_all
from deskmill.plans.execution import run_concurrently, with_column_once
from deskmill.plans.workspace import materialize
from deskmill.sources import filesystem
from deskmill.sources.tables import write_table

# Documents added together form a segment. The same ID in two segments identifies two separate documents.
DOCUMENT_KEY = ["segment", "doc_id"]
TERM_KEY = ["field", "term"]
POSTINGS_SCHEMA = "field string, term string, segment int, doc_id bigint, tf int, positions array<int>, field_len int"
TERMS_SCHEMA = "field string, term string, df bigint, total_tf bigint"
# Partition key of a stored index. Its value is the cumulative segment count, including that partition.
PART = "segments"


class Term(NamedTuple):
    """A field name and term text, exactly as indexed."""

    field: str
    text: str

    def matches(self) -> Column:
        """Return a predicate that selects this term's postings."""
        return (F.col("field") == self.field) & (F.col("term") == self.text)


class DocumentUpdate(NamedTuple):
    """A delete or upsert by term.

    Documents containing the term are deleted across all fields. Any replacement is then added, even if none matched.
    """

    term: Term
    replacement: Index | None = None


@dataclass(frozen=True)
class Analyzer:
    """Text analysis settings. Queries must use the same tokenizer and stop words as their index.

    Disabling ``keep_positions`` makes an index smaller and faster to build, but rules out phrase queries.
    """

    tokenize: Callable[[Column], Column] = standard_tokens
    stop_words: Sequence[str] = STOP_WORDS
    keep_positions: bool = True

    def terms(self, text: Column) -> Column:
        """Return an array with one (term, tf) struct per distinct term, including ``positions`` if enabled."""
        if self.keep_positions:
            return token_positions(self.tokenize(text), self.stop_words)
        return token_counts(remove_stop_words(self.tokenize(text), self.stop_words))


STANDARD_ANALYZER = Analyzer()
NO_POSITIONS_ANALYZER = Analyzer(keep_positions=False)


@dataclass(frozen=True)
class Index:
    """An immutable inverted index of stored fields, postings and term statistics. Updates return a new index."""

    documents: DataFrame
    postings: DataFrame
    terms: DataFrame
    segments: int = 1

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        fields: Sequence[str],
        analyzer: Analyzer = STANDARD_ANALYZER,
    ) -> Index:
        """Index the text ``fields`` of ``df`` and store all its columns. ``key`` must be a unique integer column."""
        documents = df.withColumnRenamed(key, "doc_id").withColumns(
            {"doc_id": F.col("doc_id").cast("bigint"), "segment": F.lit(0)}
        )
        texts = documents.unpivot(DOCUMENT_KEY, list(fields), "field", "text")
        positions = (
            F.col("positions")
            if analyzer.keep_positions
            else F.lit(None).cast("array<int>")
        )
        postings = (
            with_column_once(texts, "terms", analyzer.terms(F.col("text")))
            .withColumn(
                "field_len", F.aggregate("terms.tf", F.lit(0), lambda acc, tf: acc + tf)
            )
            .select("field", *DOCUMENT_KEY, "field_len", F.inline("terms"))
            .select(
                *TERM_KEY,
                *DOCUMENT_KEY,
                "tf",
                positions.alias("positions"),
                "field_len",
            )
        )
        return cls(documents, postings, _compute_term_statistics(postings))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Index:
        """Open a snapshot of the index at ``path``. Later appends are not visible."""
        partitions = filesystem.list_partition_values(spark, path, PART)
        if not partitions:
            raise FileNotFoundError(f"there is no index at {path}")

        def get_table_paths(table: str) -> list[str]:
            return [f"{path}/{PART}={partition}/{table}" for partition in partitions]

        terms = spark.read.schema(TERMS_SCHEMA).parquet(*get_table_paths("terms"))
        return cls(
            spark.read.parquet(
                *get_table_paths("documents"), mergeSchema=len(partitions) > 1
            ),
            spark.read.schema(POSTINGS_SCHEMA).parquet(*get_table_paths("postings")),
            terms if len(partitions) == 1 else _merge_term_statistics(terms),
            partitions[-1],
        )

    def append_to(self, path: str) -> Index:
        """Append these documents to the index at ``path``, creating it if needed, and reopen it.

        Existing data is not rewritten, and the three new tables are published atomically.
        """
        spark = self.documents.sparkSession
        appended = self._after(
            max(filesystem.list_partition_values(spark, path, PART), default=0)
        )
        with filesystem.publishing(
            spark, f"{path}/{PART}={appended.segments}"
        ) as staging_dir:

            def write_postings_and_terms() -> None:
                postings = write_table(
                    appended.postings.sortWithinPartitions(*TERM_KEY),
                    f"{staging_dir}/postings",
                )
                _compute_term_statistics(postings).sortWithinPartitions(
                    *TERM_KEY
                ).write.parquet(f"{staging_dir}/terms")

            run_concurrently(
                spark,
                write_postings_and_terms,
                lambda: appended.documents.write.parquet(f"{staging_dir}/documents"),
            )
        return Index.open(spark, path)

    def merge(self, other: Index) -> Index:
        """Return a new index with the segments of ``other`` appended. Documents are not deduplicated."""
        appended = other._after(self.segments)
        return Index(
            self.documents.unionByName(appended.documents, allowMissingColumns=True),
            self.postings.unionByName(appended.postings),
            _merge_term_statistics(self.terms.unionByName(appended.terms)),
            appended.segments,
        )

    def update(self, *updates: DocumentUpdate) -> Index:
        """Apply updates in order, batching all deletes into a single anti join on the postings."""
        merged, keys_to_delete = self, []
        for term, replacement in updates:
            keys_to_delete.append(
                merged.postings.filter(term.matches()).select(*DOCUMENT_KEY)
            )
            merged = merged.merge(replacement) if replacement else merged
        # Materialize the keys so Spark knows their size and can broadcast a small set instead of shuffling the postings.
        deleted_keys = materialize(union_all(keys_to_delete))
        postings = merged.postings.join(deleted_keys, DOCUMENT_KEY, "left_anti")
        documents = merged.documents.join(deleted_keys, DOCUMENT_KEY, "left_anti")
        return Index(
            documents, postings, _compute_term_statistics(postings), merged.segments
        )

    def _after(self, segment_offset: int) -> Index:
        def shift_segments(df: DataFrame) -> DataFrame:
            return df.withColumn("segment", F.col("segment") + segment_offset)

        return Index(
            shift_segments(self.documents),
            shift_segments(self.postings),
            self.terms,
            self.segments + segment_offset,
        )


def _compute_term_statistics(postings: DataFrame) -> DataFrame:
    return postings.groupBy(*TERM_KEY).agg(
        F.count("*").alias("df"), F.sum("tf").alias("total_tf")
    )


def _merge_term_statistics(terms: DataFrame) -> DataFrame:
    return terms.groupBy(*TERM_KEY).agg(
        F.sum("df").alias("df"), F.sum("total_tf").alias("total_tf")
    )
