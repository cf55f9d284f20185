"""Line, word and n-gram counts. Each needs a single shuffle of partially aggregated counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions import text
from deskmill.functions.numbers import sum_or_zero
from deskmill.operators.relational import group_count
from deskmill.sources.text import read_lines, write_lines

ASCII_WORD = "[a-z0-9_]+"
COUNT_LINE = "(%s,%d)"
COUNT_LINE_PATTERN = r"(?s)\A\((.*),(\d+)\)\z"


def explode_lines(documents: DataFrame, column: str) -> DataFrame:
    """Explode each non-null text into one row per ``line``."""
    return documents.select(F.explode(text.split_lines(column)).alias("line"))


def count_words(lines: DataFrame) -> DataFrame:
    """Return the count ``n`` of each space-separated ``word``, preserving case and punctuation."""
    return group_count(
        lines.select(F.explode(text.split_words("line")).alias("word")), "word"
    )


def count_words_in_files(
    spark: SparkSession, input_path: str, output_path: str, line_end: str | None = None
) -> DataFrame:
    """Count the words in text files, write the counts as ``(word,n)`` lines, and read the output back."""
    write_lines(
        count_words(read_lines(spark, input_path, line_end)),
        output_path,
        COUNT_LINE,
        ["word", "n"],
    )
    return read_lines(spark, output_path, "\n").select(
        F.regexp_extract("line", COUNT_LINE_PATTERN, 1).alias("word"),
        F.regexp_extract("line", COUNT_LINE_PATTERN, 2).cast("bigint").alias("n"),
        F.col("line").alias("saved_line"),
    )


def count_matching_lines(lines: DataFrame, search_terms: Sequence[str]) -> DataFrame:
    """Count the lines containing each search term, along with the total line and character counts."""
    match_counts = (
        F.struct(
            F.lit(term).alias("needle"),
            F.count_if(F.col("line").contains(term)).alias("matching_lines"),
        )
        for term in search_terms
    )
    totals = lines.agg(
        F.array(*match_counts).alias("matches"),
        F.count("*").alias("total_lines"),
        sum_or_zero(F.length("line")).alias("total_chars"),
    )
    return totals.select(F.inline("matches"), "total_lines", "total_chars")


def count_ngrams(
    documents: DataFrame,
    column: str,
    n: int = 2,
    pattern: str = ASCII_WORD,
    stop_words: Sequence[str] = text.STOP_WORDS,
) -> DataFrame:
    """Count the ``occurrences`` and ``documents`` for each ``ngram`` of the tokens that match ``pattern``.

    Stop words are removed first, so an n-gram can span a removed word.
    """
    tokens = text.remove_stop_words(text.extract_tokens(column, pattern), stop_words)
    return (
        documents.select(F.inline(text.token_counts(text.ngrams(tokens, n))))
        .groupBy(F.col("term").alias("ngram"))
        .agg(F.sum("tf").alias("occurrences"), F.count("*").alias("documents"))
    )
