"""A per-tenant index of chat messages, updated incrementally by a streaming query."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskmill.messaging.model import TEXT
from deskmill.operators.json_fields import STRICT_STRING, Field, with_json_fields
from deskmill.search.index import STANDARD_ANALYZER, Analyzer
from deskmill.streaming.batches import StreamTarget

POSTINGS = "postings"
POSTINGS_SCHEMA = (
    "tenant_id bigint, message_id bigint, term string, tf int, positions array<int>"
)


def build_message_postings(
    messages: DataFrame, analyzer: Analyzer = STANDARD_ANALYZER
) -> DataFrame:
    """Build one posting per distinct term in each text message, skipping unparseable content."""
    texts = with_json_fields(
        messages.filter(F.col("content_type") == TEXT),
        "content",
        {"text": Field("text", STRICT_STRING)},
    )
    return texts.select(
        "tenant_id", "message_id", F.inline(analyzer.terms(F.col("text")))
    )


def start_indexing(
    messages: DataFrame, target: StreamTarget, analyzer: Analyzer = STANDARD_ANALYZER
) -> StreamingQuery:
    """Start a stateless, shuffle-free stream that appends each micro-batch's postings, sorted by tenant and term."""

    def index_batch(batch: DataFrame, batch_id: int) -> None:
        postings = build_message_postings(batch, analyzer).sortWithinPartitions(
            "tenant_id", "term"
        )
        target.table(POSTINGS).commit(postings, batch_id)

    return target.start(messages, index_batch)


def get_tenant_term_stats(target: StreamTarget) -> DataFrame:
    """Return the document frequency, total term frequency and latest message ID per tenant and indexed term."""
    return (
        target.table(POSTINGS)
        .read(POSTINGS_SCHEMA)
        .groupBy("tenant_id", "term")
        .agg(
            F.count("*").alias("df"),
            F.sum("tf").alias("total_tf"),
            F.max("message_id").alias("last_message_id"),
        )
    )
