"""Tokenization of Chinese text, which has no spaces between words. Words in other scripts are not split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmill.functions.columns import indices
from deskmill.functions.text import (
    HAN,
    WORD_PATTERN,
    is_han_run,
    extract_tokens,
    ngrams,
    extract_words_and_han_runs,
)
from deskmill.operators.joins import lookup
from deskmill.session import get_parallelism

SCRIPT_RUN_PATTERN = f"{HAN}++|[^{HAN}]++"
STARTS_WITH_HAN = rf"\A{HAN}"
# A power of two, a few times the word count of a general dictionary. Bounds the size of the bucket broadcast.
HASH_BUCKETS = 2**20


def bigram_tokens(documents: DataFrame, key: str, column: str) -> DataFrame:
    """Return (key, position, token), splitting each run of Han characters into overlapping bigrams."""

    def tokenize_segment(segment: Column) -> Column:
        return F.when(
            is_han_run(segment), ngrams(F.split(segment, ""), 2, "")
        ).otherwise(F.array(segment))

    tokens = F.flatten(
        F.transform(extract_words_and_han_runs(column), tokenize_segment)
    )
    return documents.select(key, F.posexplode(tokens).alias("position", "token"))


def dictionary_tokens(
    documents: DataFrame,
    key: str,
    column: str,
    dictionary: DataFrame,
    stop_words: DataFrame,
) -> DataFrame:
    """Return (key, position, token), segmenting Han runs by forward maximum matching against the dictionary.

    ``dictionary`` and ``stop_words`` have a ``word`` column and may be of any size, since both are
    joined. Stop words are dropped after positions are assigned, so they leave gaps.
    """
    vocabulary = (
        dictionary.filter(F.length("word") > 1)
        .select(F.col("word").alias("token"))
        .distinct()
    )
    matches = lookup(
        _candidate_words(_pieces(documents, key, column), key, vocabulary),
        vocabulary,
        ["token"],
        "left_semi",
    )
    # A document is much smaller than its exploded base tokens, so explode it after the shuffle. Both sides
    # of the union are co-partitioned, so grouping and numbering need no further shuffle.
    base_tokens = _base_tokens(
        _pieces(_repartition_by_key(documents, key), key, column), key
    )
    candidates = base_tokens.unionByName(
        _repartition_by_key(matches, key).withColumn("length", F.length("token"))
    )
    sorted_candidates = F.sort_array(
        F.collect_list(F.struct("start", -F.col("length"), "length", "token"))
    )
    segment_tokens = candidates.groupBy(key, "piece_no").agg(
        _walk(sorted_candidates).alias("tokens")
    )

    preceding_segments = (
        Window.partitionBy(key)
        .orderBy("piece_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    tokens = (
        segment_tokens.withColumn(
            "offset",
            F.coalesce(F.sum(F.size("tokens")).over(preceding_segments), F.lit(0)),
        )
        .select(key, "offset", F.posexplode("tokens").alias("index", "token"))
        .select(
            key,
            (F.col("offset") + F.col("index")).cast("int").alias("position"),
            "token",
        )
    )
    return lookup(
        tokens,
        stop_words.select(F.col("word").alias("token")).distinct(),
        ["token"],
        "left_anti",
    )


def _repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition with an explicit count. AQE would coalesce by data size, which understates the downstream work."""
    spark = df.sparkSession
    return df.repartition(
        max(
            get_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
        ),
        key,
    )


def _pieces(documents: DataFrame, key: str, column: str) -> DataFrame:
    """Split each document into Han and non-Han segments, numbered from left to right."""
    return documents.select(
        key,
        F.posexplode(extract_tokens(column, SCRIPT_RUN_PATTERN)).alias(
            "piece_no", "piece"
        ),
    )


def _base_tokens(pieces: DataFrame, key: str) -> DataFrame:
    """Return each segment's fallback tokens, which are valid regardless of the dictionary.

    A Han run yields one token per character. The words between two runs are joined by spaces into a single token.
    """
    words = F.array_join(F.regexp_extract_all("piece", F.lit(WORD_PATTERN), 0), " ")
    tokens = F.when(
        F.col("piece").rlike(STARTS_WITH_HAN), F.split("piece", "")
    ).otherwise(F.array(words))
    exploded_tokens = F.posexplode(F.array_remove(tokens, "")).alias("start", "token")
    return pieces.select(key, "piece_no", exploded_tokens, F.lit(1).alias("length"))


def _candidate_words(pieces: DataFrame, key: str, vocabulary: DataFrame) -> DataFrame:
    """Return the substrings of Han runs whose length and hash bucket both occur in the vocabulary.

    Most substrings are not words, and the bucket filter drops them before a shuffle. The rest need an exact lookup.
    """
    word_lengths = vocabulary.agg(F.collect_set(F.length("token"))).scalar()
    bucket = F.hash("token").bitwiseAND(HASH_BUCKETS - 1)
    word_buckets = vocabulary.select(bucket.alias("word_bucket")).distinct()
    return (
        pieces.filter(F.col("piece").rlike(STARTS_WITH_HAN))
        .select(key, "piece_no", F.split("piece", "").alias("units"))
        .withColumn("length", F.explode(word_lengths))
        .withColumn("start", F.explode(indices(F.size("units") - F.col("length") + 1)))
        .withColumn(
            "token",
            F.concat_ws("", F.slice("units", F.col("start") + 1, F.col("length"))),
        )
        .drop("units", "length")
        .join(F.broadcast(word_buckets), bucket == F.col("word_bucket"), "left_semi")
    )


def _walk(candidates: Column) -> Column:
    """Given candidates sorted by start, greedily select the first that begins where the previous token ended."""

    def merge(acc: Column, candidate: Column) -> Column:
        updated_acc = F.struct(
            (candidate["start"] + candidate["length"]).alias("next"),
            F.concat_ws(" ", acc["text"], candidate["token"]).alias("text"),
        )
        return F.when(candidate["start"] == acc["next"], updated_acc).otherwise(acc)

    initial_acc = F.struct(
        F.lit(0).alias("next"), F.lit(None).cast("string").alias("text")
    )
    return F.aggregate(
        candidates, initial_acc, merge, lambda acc: F.split(acc["text"], " ")
    )
