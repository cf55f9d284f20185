"""Free-text search ranked by classic TF-IDF.

A document's score is coord * sum(sqrt(tf / field length) * idf^2) / norm, summed over matching terms.
Here idf = 1 + ln(document count / (df + 1)), coord is the fraction of query terms in the document,
and norm = sqrt(sum(idf^2)) over all query terms.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmill.operators.joins import lookup
from deskmill.operators.relational import top_n_per_group, group_count
from deskmill.plans.execution import collect_as_literal_table
from deskmill.plans.workspace import materialize
from deskmill.search.index import (
    DOCUMENT_KEY,
    STANDARD_ANALYZER,
    TERM_KEY,
    Analyzer,
    Index,
)
from deskmill.session import get_parallelism
from deskmill.sources.tables import literal_table

TOP_HITS = 25
# Floating-point sums are order-dependent, so scores equal to this many decimal places count as ties.
SCORE_DECIMALS = 9
POSTINGS_PER_SHARD = 1_000_000
SETS_PER_BLOCK = 20_000

_QUERY_KEYS = ["query", "field"]


class TextQuery(NamedTuple):
    """A free-text query on one field. A document matches if it contains at least one query term."""

    query: str
    field: str


def search(
    index: Index,
    queries: Sequence[TextQuery],
    k: int = TOP_HITS,
    analyzer: Analyzer = STANDARD_ANALYZER,
) -> DataFrame:
    """Return the top ``k`` hits per query, with ``rank``, ``score``, ``total_hits`` and stored fields.

    Intended for a small number of queries. Term filters are pushed down to the scans, and stored fields are fetched
    only for the top hits. Collected or broadcast data is limited to one row per query term or ``k`` rows per query.
    """
    spark = index.postings.sparkSession
    query_terms = collect_as_literal_table(
        _tokenize_queries(
            literal_table(spark, sorted(set(queries)), "query string, field string"),
            analyzer,
        )
    )
    is_query_term = F.col("term").isin([row.term for row in query_terms.collect()])
    weights = collect_as_literal_table(
        _compute_term_weights(
            query_terms, index.terms.where(is_query_term), index.documents
        )
    )
    scores = _score_documents(
        index.postings.where(is_query_term).join(F.broadcast(weights), TERM_KEY)
    )
    top_hits = _top_k_per_query(scores, k).join(
        F.broadcast(group_count(scores, *_QUERY_KEYS, name="total_hits")), _QUERY_KEYS
    )
    return index.documents.join(F.broadcast(top_hits), DOCUMENT_KEY)


def search_in_bulk(
    index: Index,
    queries: DataFrame,
    k: int = TOP_HITS,
    analyzer: Analyzer = STANDARD_ANALYZER,
) -> DataFrame:
    """Return (query, field, segment, doc_id, score, rank) for any number of distinct (query, field) rows.

    Queries with the same term set are scored once. Matching postings are hash-partitioned into shards by document,
    so each task computes final scores for its shard and block of term sets and emits only the top ``k`` per set.
    """
    terms = F.sort_array(analyzer.terms(F.col("query"))["term"])
    tokenized_queries = materialize(queries.select(*_QUERY_KEYS, terms.alias("terms")))
    term_sets = tokenized_queries.groupBy("field", "terms").agg(
        F.min("query").alias("query")
    )
    weights = materialize(
        _compute_term_weights(
            term_sets.select(*_QUERY_KEYS, F.explode("terms").alias("term")),
            index.terms,
            index.documents,
        )
    )
    distinct_terms = weights.select(*TERM_KEY, "df").distinct()
    num_postings = distinct_terms.agg(F.sum("df")).first()[0] or 0
    num_shards = max(
        get_parallelism(queries.sparkSession),
        math.ceil(num_postings / POSTINGS_PER_SHARD),
    )
    num_blocks = max(1, math.ceil(tokenized_queries.count() / SETS_PER_BLOCK))

    postings = lookup(
        index.postings, distinct_terms.select(*TERM_KEY), TERM_KEY, "left_semi"
    )
    impacts = postings.select(
        *TERM_KEY,
        *DOCUMENT_KEY,
        F.sqrt(F.col("tf") / F.col("field_len")).alias("impact"),
    )
    sharded = impacts.withColumn(
        "shard", _hash_bucket(num_shards, DOCUMENT_KEY)
    ).withColumn("block", _explode_buckets(num_blocks))
    blocked = weights.withColumn(
        "block", _hash_bucket(num_blocks, _QUERY_KEYS)
    ).withColumn("shard", _explode_buckets(num_shards))
    term_set_hits = (
        _top_k_per_query(_top_k_per_shard(sharded, blocked, num_shards, k), k)
        .join(term_sets, _QUERY_KEYS)
        .drop("query")
    )
    return lookup(tokenized_queries, term_set_hits, ["field", "terms"], "inner").drop(
        "terms"
    )


def _hash_bucket(num_buckets: int, key: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))


def _top_k_per_shard(
    sharded: DataFrame, blocked: DataFrame, num_partitions: int, k: int
) -> DataFrame:
    """Return the top ``k`` documents per term set and shard, including possible ties at the cutoff."""

    def score_shard(postings: pd.DataFrame, weights: pd.DataFrame) -> pd.DataFrame:
        documents = postings[DOCUMENT_KEY].drop_duplicates()
        doc_indices = postings.groupby(DOCUMENT_KEY, sort=False).ngroup().to_numpy()
        impacts = postings["impact"].to_numpy()
        posting_lists = postings.groupby(TERM_KEY).indices
        results = []
        for (query, field), terms in weights.groupby(_QUERY_KEYS):
            indices_per_term = [
                posting_lists.get((field, term), np.empty(0, int))
                for term in terms["term"]
            ]
            if len(posting_indices := np.concatenate(indices_per_term)):
                hits, hit_indices, match_counts = np.unique(
                    doc_indices[posting_indices],
                    return_inverse=True,
                    return_counts=True,
                )
                posting_weights = np.repeat(
                    terms["weight"].to_numpy(), list(map(len, indices_per_term))
                )
                scores = match_counts * np.bincount(
                    hit_indices, impacts[posting_indices] * posting_weights
                )
                top_k_mask = scores >= np.sort(scores)[-k:][0] - 10.0**-SCORE_DECIMALS
                results.append(
                    documents.iloc[hits[top_k_mask]].assign(
                        query=query, field=field, score=scores[top_k_mask]
                    )
                )
        return pd.concat(results) if results else pd.DataFrame()

    cogroup_keys = ["shard", "block"]
    postings, weights = (
        df.toDF(*df.columns)
        .repartition(num_partitions, *cogroup_keys)
        .groupBy(cogroup_keys)
        for df in (sharded, blocked)
    )
    schema = f"query string, field string, {sharded.select(*DOCUMENT_KEY).schema.toDDL()}, score double"
    return postings.cogroup(weights).applyInPandas(score_shard, schema)


def _tokenize_queries(queries: DataFrame, analyzer: Analyzer) -> DataFrame:
    return queries.select(
        *_QUERY_KEYS, F.explode(analyzer.terms(F.col("query"))["term"]).alias("term")
    )


def _compute_term_weights(
    query_terms: DataFrame, term_stats: DataFrame, documents: DataFrame
) -> DataFrame:
    """Compute each query term's weight, the document-independent part of the score."""
    num_documents = documents.agg(F.count("*")).scalar()
    idf_squared = F.pow(1 + F.ln(num_documents / (F.coalesce("df", F.lit(0)) + 1)), 2)
    query_window = Window.partitionBy(*_QUERY_KEYS)
    weight = (
        F.col("idf_squared")
        / F.sqrt(F.sum("idf_squared").over(query_window))
        / F.count("*").over(query_window)
    )
    terms_with_idf = lookup(query_terms, term_stats, TERM_KEY).withColumn(
        "idf_squared", idf_squared
    )
    return terms_with_idf.select(*_QUERY_KEYS, "term", "df", weight.alias("weight"))


def _score_documents(matches: DataFrame) -> DataFrame:
    contribution = F.sqrt(F.col("tf") / F.col("field_len")) * F.col("weight")
    return matches.groupBy(*_QUERY_KEYS, *DOCUMENT_KEY).agg(
        (F.count("*") * F.sum(contribution)).alias("score")
    )


def _top_k_per_query(scores: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(
        scores,
        _QUERY_KEYS,
        [-F.round("score", SCORE_DECIMALS), "doc_id", "segment"],
        k,
        "rank",
    )
