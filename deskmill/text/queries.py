"""Text jobs on the ``articles`` table, using the word lists in ``data_files``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.text import STOP_WORDS
from deskmill.operators.relational import group_count
from deskmill.sources.tables import read_table
from deskmill.text import counting, han
from deskmill.text.spelling import check_spelling

WORD_LIST_PREFIX = "dict_"


def _read_word_lists(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Read (lang, word) rows from the files of kind ``dict_<name>``."""
    kinds = [WORD_LIST_PREFIX + name for name in names]
    entries = read_table(spark, data_dir, "data_files").filter(
        F.col("kind").isin(kinds)
    )
    name = F.substr("kind", F.lit(len(WORD_LIST_PREFIX) + 1))
    return entries.select(name.alias("lang"), F.trim("line").alias("word"))


def line_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each distinct line across all articles."""
    return group_count(
        counting.explode_lines(read_table(spark, data_dir, "articles"), "content"),
        "line",
    )


def text_totals(
    spark: SparkSession, data_dir: str, search_terms: Sequence[str] = ("a", "b")
) -> DataFrame:
    """Count the article lines containing each search term, along with the total line and character counts."""
    lines = counting.explode_lines(read_table(spark, data_dir, "articles"), "content")
    return counting.count_matching_lines(lines, search_terms)


def word_bigrams(
    spark: SparkSession,
    data_dir: str,
    n: int = 2,
    pattern: str = counting.ASCII_WORD,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Count word n-grams (bigrams by default) in the articles after removing stop words."""
    articles = read_table(spark, data_dir, "articles", spread=True)
    ngram_counts = counting.count_ngrams(articles, "content", n, pattern, stop_words)
    return ngram_counts.withColumnsRenamed({"ngram": "bigram", "documents": "articles"})


def han_bigram_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the articles into words and overlapping Han character bigrams."""
    return han.bigram_tokens(
        read_table(spark, data_dir, "articles", spread=True), "article_id", "content"
    )


def han_dictionary_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the articles using the Chinese dictionary and stop words in ``data_files``."""
    articles = read_table(spark, data_dir, "articles", spread=True)
    dictionary, stop_words = (
        _read_word_lists(spark, data_dir, name) for name in ("zh", "stop")
    )
    return han.dictionary_tokens(
        articles, "article_id", "content", dictionary, stop_words
    )


def spelling_check(
    spark: SparkSession, data_dir: str, languages: Sequence[str] = ("en", "fr")
) -> DataFrame:
    """Count the words in each article that are missing from the dictionary for its language."""
    articles = read_table(spark, data_dir, "articles", spread=True).filter(
        F.col("lang").isin(list(languages))
    )
    return check_spelling(
        articles, "article_id", "content", _read_word_lists(spark, data_dir, *languages)
    )
