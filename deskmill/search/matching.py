"""Unranked queries that return all hits. Each function evaluates multiple queries in a single scan.

Broadcast tables stay small: they have one row per caller-supplied query or query term.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.columns import bind
from deskmill.operators.relational import group_count
from deskmill.search.index import DOCUMENT_KEY, TERM_KEY, Index, Term
from deskmill.sources.tables import literal_table

WILDCARD_TO_LIKE_TABLE = str.maketrans(
    {"*": "%", "?": "_", "%": r"\%", "_": r"\_", "\\": r"\\"}
)


@dataclass(frozen=True)
class BooleanQuery:
    """A query matching documents that contain every ``must`` term and no ``must_not`` term.

    If ``must`` is empty, at least one ``should`` term is required.
    """

    must: Sequence[Term] = ()
    should: Sequence[Term] = ()
    must_not: Sequence[Term] = ()


def find_boolean(index: Index, queries: Mapping[str, BooleanQuery]) -> DataFrame:
    """Return (query, segment, doc_id, matched) per hit, where ``matched`` counts the distinct matching terms."""
    clauses = [
        (name, *term, term in query.must, term in query.must_not, len(set(query.must)))
        for name, query in queries.items()
        for term in sorted({*query.must, *query.should, *query.must_not})
    ]
    schema = "query string, field string, term string, required boolean, forbidden boolean, needed int"
    return (
        index.postings.filter(F.col("term").isin([text for _, _, text, *_ in clauses]))
        .join(
            F.broadcast(literal_table(index.postings.sparkSession, clauses, schema)),
            TERM_KEY,
        )
        .groupBy("query", *DOCUMENT_KEY)
        .agg(
            F.count("*").cast("int").alias("matched"),
            (
                (F.count_if("required") == F.max("needed")) & ~F.bool_or("forbidden")
            ).alias("is_hit"),
        )
        .filter("is_hit")
        .drop("is_hit")
    )


def find_phrases(
    index: Index, phrases: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Find documents where a phrase's space-separated terms occur at consecutive positions in a field.

    Returns (phrase, field, segment, doc_id, occurrences, first_position).
    """
    phrase_terms = [
        (phrase, term, offset)
        for phrase in set(phrases)
        for offset, term in enumerate(phrase.split(" "))
    ]
    phrase_terms_df = literal_table(
        index.postings.sparkSession,
        sorted(phrase_terms),
        "phrase string, term string, offset int",
    )
    positions = F.coalesce(
        "positions", F.raise_error("phrases need an index that keeps positions")
    )
    candidate_starts = F.transform(
        positions, lambda position: position - F.col("offset")
    )
    common_starts = bind(
        F.collect_list(candidate_starts),
        lambda arrays: F.aggregate(arrays, arrays[0], F.array_intersect),
    )
    return (
        index.postings.filter(
            F.col("field").isin(list(fields))
            & F.col("term").isin([term for _, term, _ in phrase_terms])
        )
        .join(F.broadcast(phrase_terms_df), "term")
        .groupBy("phrase", "field", *DOCUMENT_KEY)
        .agg(
            F.when(F.count("*") == F.size(F.split("phrase", " ")), common_starts).alias(
                "starts"
            )
        )
        .filter(F.size("starts") > 0)
        .withColumns(
            {"occurrences": F.size("starts"), "first_position": F.array_min("starts")}
        )
        .drop("starts")
    )


def find_wildcards(
    index: Index, patterns: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Match whole terms against ``*`` and ``?`` patterns and return (pattern, field, segment, doc_id, terms)."""
    conditions = {
        pattern: F.col("term").like(pattern.translate(WILDCARD_TO_LIKE_TABLE))
        for pattern in patterns
    }
    matches = _label(
        index.postings.filter(F.col("field").isin(list(fields))), "pattern", conditions
    )
    return matches.groupBy("pattern", "field", *DOCUMENT_KEY).agg(
        F.count("*").cast("int").alias("terms")
    )


def find_by_stored_fields(index: Index, conditions: Mapping[str, Column]) -> DataFrame:
    """Return the stored documents matching each named condition, with ``query`` and its ``total_hits``."""
    hits = _label(index.documents, "query", conditions)
    return hits.join(
        F.broadcast(group_count(hits, "query", name="total_hits")), "query"
    )


def _label(
    df: DataFrame, label_column: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per matching condition, with the condition's name in ``label_column``."""
    labels = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    ).cast("array<string>")
    candidates = df.filter(reduce(or_, conditions.values(), F.lit(False)))
    return candidates.withColumn(label_column, F.explode(labels)).dropna(
        subset=label_column
    )
