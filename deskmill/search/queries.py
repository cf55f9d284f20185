"""Search jobs on the ``articles`` table.

Each search accepts the ``index_dir`` of an index written by `search_index_build`. If it is omitted, the job
first builds and stores its own index with the fields and analyzer settings it needs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskmill.functions.times import utc_time
from deskmill.operators.joins import lookup
from deskmill.operators.relational import in_range
from deskmill.plans.execution import run_concurrently
from deskmill.plans.workspace import materialize, resolve_output_dir, create_scratch_dir
from deskmill.search import matching, message_index, ranking
from deskmill.search.index import (
    STANDARD_ANALYZER,
    TERM_KEY,
    NO_POSITIONS_ANALYZER,
    Analyzer,
    Index,
    Term,
)
from deskmill.search.matching import BooleanQuery
from deskmill.search.ranking import TextQuery
from deskmill.sources.tables import read_table, stream_table
from deskmill.streaming.replay import replay_in_order, create_replay_target
from deskmill.weblog.traffic import count_search_queries

FIELDS = ("title", "content")

# Default queries for the search jobs.
TEXT_QUERIES = (
    TextQuery("Search query", "title"),
    TextQuery("the budget invoice audit", "content"),
    TextQuery("hotel qqqq", "content"),
)
BOOLEAN_QUERIES = {
    "term": BooleanQuery(must=[Term("title", "search")]),
    "upper": BooleanQuery(must=[Term("title", "Search")]),
    "either": BooleanQuery(should=[Term("title", "query"), Term("title", "search")]),
    "both_not": BooleanQuery(
        must=[Term("content", "budget"), Term("content", "invoice")],
        must_not=[Term("content", "tax")],
    ),
}
PHRASES = ("search query", "search index", "budget invoice expense")
WILDCARDS = ("*.java", "se?rch*", "*_*", "?.?")


def index_articles(
    articles: DataFrame,
    fields: Sequence[str] = FIELDS,
    analyzer: Analyzer = STANDARD_ANALYZER,
) -> Index:
    """Build an index of ``articles`` without writing it to storage."""
    return Index.of(articles, "article_id", fields, analyzer)


def load_or_build_article_index(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    analyzer: Analyzer = STANDARD_ANALYZER,
    fields: Sequence[str] = FIELDS,
) -> Index:
    """Load the index at ``index_dir`` if provided, otherwise build one over the given fields of all articles."""
    if index_dir:
        return Index.open(spark, index_dir)
    articles = read_table(spark, data_dir, "articles", spread=True)
    return index_articles(articles, fields, analyzer).append_to(
        create_scratch_dir(spark)
    )


def _select_article_hits(hits: DataFrame, *columns: str) -> DataFrame:
    return hits.withColumnRenamed("doc_id", "article_id").select(*columns)


def search_index_build(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Append all articles to the index at ``index_dir`` and return its postings with document frequencies."""
    articles = read_table(spark, data_dir, "articles", spread=True)
    index = index_articles(articles).append_to(resolve_output_dir(spark, index_dir))
    postings = lookup(index.postings, index.terms, TERM_KEY, "inner")
    return _select_article_hits(
        postings, *TERM_KEY, "article_id", "tf", "positions", "field_len", "df"
    )


def search_ranked(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    queries: Sequence[TextQuery] = TEXT_QUERIES,
    k: int = ranking.TOP_HITS,
) -> DataFrame:
    """Return the top ``k`` articles per free-text query, with their titles and the total hit count."""
    hits = ranking.search(
        load_or_build_article_index(spark, data_dir, index_dir, NO_POSITIONS_ANALYZER),
        queries,
        k,
    )
    return _select_article_hits(
        hits, "query", "rank", "article_id", "score", "total_hits", "title"
    )


def search_log_replay(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    k: int = ranking.TOP_HITS,
) -> DataFrame:
    """Run every distinct search query in the access log against article content in a single batch."""
    index, query_counts = run_concurrently(
        spark,
        lambda: load_or_build_article_index(
            spark, data_dir, index_dir, NO_POSITIONS_ANALYZER, ["content"]
        ),
        lambda: materialize(
            count_search_queries(read_table(spark, data_dir, "access_log"))
        ),
    )
    hits = ranking.search_in_bulk(
        index, query_counts.withColumn("field", F.lit("content")), k
    )
    return _select_article_hits(
        hits.join(query_counts, "query"),
        "query",
        "rank",
        "article_id",
        "score",
        "asked",
    )


def search_boolean(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    queries: Mapping[str, BooleanQuery] = BOOLEAN_QUERIES,
) -> DataFrame:
    """Find articles matching exact terms combined with must, should and must-not clauses."""
    hits = matching.find_boolean(
        load_or_build_article_index(spark, data_dir, index_dir, NO_POSITIONS_ANALYZER),
        queries,
    )
    return _select_article_hits(hits, "query", "article_id", "matched")


def search_phrase(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    phrases: Sequence[str] = PHRASES,
) -> DataFrame:
    """Find articles containing the given phrases."""
    hits = matching.find_phrases(
        load_or_build_article_index(spark, data_dir, index_dir), phrases, FIELDS
    )
    return _select_article_hits(
        hits, "phrase", "field", "article_id", "occurrences", "first_position"
    )


def search_wildcard(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    patterns: Sequence[str] = WILDCARDS,
) -> DataFrame:
    """Find articles with terms that match wildcard patterns. Leading wildcards are supported."""
    hits = matching.find_wildcards(
        load_or_build_article_index(spark, data_dir, index_dir, NO_POSITIONS_ANALYZER),
        patterns,
        FIELDS,
    )
    return _select_article_hits(hits, "pattern", "field", "article_id", "terms")


def search_range(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    low: int = 1,
    high: int = 5,
) -> DataFrame:
    """Run a match-all query on indexed articles, plus inclusive and exclusive range queries on view count."""
    view_count = F.col("view_count")
    conditions = {
        "all": F.lit(True),
        "closed": in_range(view_count, low, high),
        "open": in_range(view_count, low, high, inclusive=(False, False)),
    }
    index = load_or_build_article_index(
        spark, data_dir, index_dir, NO_POSITIONS_ANALYZER, ["title"]
    )
    hits = matching.find_by_stored_fields(index, conditions)
    return _select_article_hits(hits, "query", "article_id", "title", "total_hits")


def search_index_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_until: str = "2024-03-18",
    recent_from: str = "2024-03-11",
) -> DataFrame:
    """Write separate indexes for archived and recent articles, merge them, and return the merged term statistics.

    Articles with no publication date go to the archive. An article in both indexes is kept as two documents.
    """
    articles = read_table(spark, data_dir, "articles", spread=True)
    base_dir = resolve_output_dir(spark, output_dir)
    published_at = F.col("published_at")
    archived_articles = articles.filter(
        published_at.isNull() | (published_at < utc_time(archive_until))
    )
    archive_index, recent_index = run_concurrently(
        spark,
        lambda: index_articles(archived_articles).append_to(f"{base_dir}/archive"),
        lambda: index_articles(
            articles.filter(published_at >= utc_time(recent_from))
        ).append_to(f"{base_dir}/recent"),
    )
    merged = archive_index.merge(recent_index).append_to(f"{base_dir}/merged")
    return merged.terms.join(
        merged.postings.groupBy(*TERM_KEY).agg(
            F.count_distinct("doc_id").alias("articles")
        ),
        TERM_KEY,
    )


def message_text_index_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index chat messages as a stream, restarting halfway through, and return per-tenant term statistics."""
    target = create_replay_target(spark, output_dir)
    messages = read_table(spark, data_dir, "messages", spread=True)
    texts = messages.select("message_id", "tenant_id", "content_type", "content")

    def start_stream(source: str) -> StreamingQuery:
        return message_index.start_indexing(
            stream_table(spark, source, texts.schema), target
        )

    replay_in_order(texts, "message_id", start_stream)
    return message_index.get_tenant_term_stats(target)
