"""Spell checking against per-language dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.functions.numbers import sum_or_zero
from deskmill.functions.text import extract_tokens, token_counts
from deskmill.operators.joins import lookup

LETTERS = r"\p{L}+"


def check_spelling(
    documents: DataFrame, key: str, column: str, dictionary: DataFrame
) -> DataFrame:
    """Count each document's total ``words``, ``unknown`` words and distinct unknown words.

    ``documents`` needs a ``lang`` column and ``dictionary`` has (lang, word). Matching ignores case but not accents.
    """
    term_counts = documents.select(
        key, "lang", F.inline_outer(token_counts(extract_tokens(column, LETTERS)))
    )
    known_terms = dictionary.select(
        "lang", F.lower("word").alias("term"), F.lit(True).alias("known")
    ).distinct()
    unknown_tf = F.when(F.col("known").isNull(), F.col("tf"))
    return (
        lookup(term_counts, known_terms, ["lang", "term"])
        .groupBy(key, "lang")
        .agg(
            sum_or_zero("tf").alias("words"),
            sum_or_zero(unknown_tf).alias("unknown"),
            F.count(unknown_tf).alias("distinct_unknown"),
        )
    )
