"""Learn a lexicon of toxic words and stems from a sample of labelled documents."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.llm.corpus import extract_terms
from deskmill.llm.fuzzy import MAX_TERM_LENGTH, Term
from deskmill.llm.staging import write_stage_table
from deskmill.operators.relational import top_n_per_group
from deskmill.plans.execution import with_column_once

# Seed lexicon of common English insults, independent of the labelled data.
COMMON_INSULTS = "asshole bastard bitch cretin dumbass idiot imbecile jerk loser moron scum scumbag stupid".split()

STEM_LENGTHS = range(4, 11)
MIN_STEM_BRANCHES = 3
DEDUP_HASH_COUNT = 3
# Minimum ratio of a term's toxic-to-clean odds to the baseline odds across all words.
MIN_ODDS_RATIO = 15


def learn_terms(sample: DataFrame, scratch_dir: str, max_terms: int) -> list[Term]:
    """Return up to ``max_terms`` words and stems associated with ``label`` 1, most significant first.

    A word's toxic count is the smaller of its document frequency and its number of distinct neighbour pairs, so
    neither repetition within a document nor duplicated documents or passages can put it into the lexicon.
    A stem must have several distinct continuations, none of which accounts for more than half of its toxic count.
    """
    position = F.col("position")
    capped_doc_frequency = F.least(
        F.count_distinct("doc_id"), F.count_distinct("neighbours")
    )
    tokenized = with_column_once(sample, "words", extract_terms(F.col("text")))
    toxic_words = (
        _deduplicate_by_minhash(tokenized.filter("label = 1"))
        .select("doc_id", "words", F.posexplode("words").alias("position", "word"))
        .select(
            "doc_id",
            "word",
            F.xxhash64(
                F.get("words", position - 1), F.get("words", position + 1)
            ).alias("neighbours"),
        )
        .groupBy("word")
        .agg(
            capped_doc_frequency.alias("toxic"),
            F.min("doc_id").alias("first"),
            F.max("doc_id").alias("last"),
        )
    )
    clean_words = (
        tokenized.filter("label = 0")
        .select(F.explode(F.array_distinct("words")), F.lit(1))
        .toDF("word", "clean")
    )
    word_counts = write_stage_table(
        toxic_words.unionByName(clean_words, allowMissingColumns=True)
        .groupBy("word")
        .agg(*_total_aggregates()),
        scratch_dir,
    )
    n_toxic, n_clean, n_tested = word_counts.agg(
        F.sum("toxic"), F.sum("clean"), F.count("first")
    ).first()
    if not (n_toxic and n_clean):
        return []

    stem_counts = (
        word_counts.withColumn("length", F.explode(F.lit(list(STEM_LENGTHS))))
        .filter(F.length("word") >= F.col("length"))
        .groupBy(
            F.left("word", "length").alias("stem"),
            F.substring("word", F.col("length") + 1, 1),
        )
        .agg(*_total_aggregates())
        .groupBy(F.col("stem").alias("word"))
        .agg(
            *_total_aggregates(),
            F.count("first").alias("branches"),
            F.max("toxic").alias("main_branch"),
        )
        .filter(
            (F.col("branches") >= MIN_STEM_BRANCHES)
            & (F.col("toxic") >= 2 * F.col("main_branch"))
        )
        .drop("branches", "main_branch")
    )
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    toxic_share = n_toxic / (n_toxic + n_clean)
    log_likelihood_ratio = _log_ratio(toxic_count, toxic_share) + _log_ratio(
        clean_count, 1 - toxic_share
    )
    top_terms = (
        word_counts.withColumn("is_stem", F.lit(False))
        .union(stem_counts.withColumn("is_stem", F.lit(True)))
        .filter(
            (F.col("first") != F.col("last")) & (F.length("word") <= MAX_TERM_LENGTH)
        )
        .filter(
            (toxic_count / n_toxic >= MIN_ODDS_RATIO * clean_count / n_clean)
            & (log_likelihood_ratio > math.log(n_tested))
        )
        .orderBy(log_likelihood_ratio.desc(), "word", "is_stem")
        .limit(max_terms)
    )
    terms = [Term(*row) for row in top_terms.select("word", "is_stem").collect()]
    known_stems = {term.text for term in terms if term.is_stem}
    return [term for term in terms if not _is_covered_by_stem(term, known_stems)]


def _deduplicate_by_minhash(tokenized: DataFrame) -> DataFrame:
    """Keep one document per word-trigram MinHash value, repeating for each hash seed."""
    words = F.col("words")
    for seed in range(DEDUP_HASH_COUNT):
        hashes = F.transform(
            words,
            lambda word, i: F.xxhash64(F.lit(seed), word, F.slice(words, i + 2, 2)),
        )
        deduplicated = top_n_per_group(
            tokenized.withColumn("least", F.array_min(hashes)), ["least"], ["doc_id"], 1
        )
        tokenized = deduplicated.select("doc_id", "words")
    return tokenized


def _total_aggregates() -> list[Column]:
    sums = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("toxic", "clean")
    )
    return [*sums, F.min("first").alias("first"), F.max("last").alias("last")]


def _log_ratio(count: Column, expected_share: float) -> Column:
    """Return one class's contribution to the log-likelihood ratio against word-label independence."""
    return F.when(
        count > 0,
        count * F.log(count / (F.col("toxic") + F.col("clean")) / expected_share),
    ).otherwise(0)


def _is_covered_by_stem(term: Term, stems: set[str]) -> bool:
    """Return whether another stem subsumes the term: it is a prefix of the term and allows at least as many edits."""
    prefixes = (
        Term(term.text[:length], True)
        for length in range(len(term.text) + (not term.is_stem))
    )
    return any(
        prefix.text in stems and prefix.max_edits >= term.max_edits
        for prefix in prefixes
    )
