"""Entry points for the streaming jobs.

Each job resumes from ``checkpoint_dir`` and writes its tables under ``output_dir``. With a trigger ``interval``
such as ``"1 second"`` it runs until stopped; without one it processes the available data and exits. Unless
stated otherwise, ``source`` is a directory of Parquet records or ``kafka://host:port``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from deskmill.broker import topics
from deskmill.broker.payloads import ACCOUNT_FIELDS
from deskmill.messaging.service import ChatService
from deskmill.search.message_index import start_indexing
from deskmill.sources.tables import SCHEMAS, read_table, stream_table
from deskmill.streaming import counts
from deskmill.streaming.batches import StreamTarget
from deskmill.streaming.dedup import MESSAGE_DEDUPLICATOR
from deskmill.streaming.file_progress import start_file_progress
from deskmill.streaming.line_source import read_line_stream


def serve_chat(
    spark: SparkSession,
    data_dir: str,
    source: str,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
    resend_days: float | None = None,
    max_intake: int | None = None,
) -> StreamingQuery:
    """Validate, store, acknowledge and deliver incoming messages, bootstrapping from the tables in ``data_dir``.

    ``resend_days`` limits the lookback window for matching a resent message to its stored original.
    """
    tables = (
        read_table(spark, data_dir, name)
        for name in ("principals", "messages", "chats")
    )
    target = StreamTarget(spark, output_dir, checkpoint_dir, interval)
    resend_window = None if resend_days is None else timedelta(days=resend_days)
    return ChatService(*tables, target, resend_window).start(source, max_intake)


def serve_word_counts(
    spark: SparkSession,
    source: str,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
    topic: str | None = None,
) -> StreamingQuery:
    """Count words per second from ``topic`` if given, else per batch from a text directory or ``socket://host:port``."""
    target = StreamTarget(spark, output_dir, checkpoint_dir, interval)
    if topic:
        return counts.start_word_counts(
            topics.subscribe_to_lines(spark, source, topic), target, time="produced_at"
        )
    return counts.start_word_counts(counts.stream_lines(spark, source), target)


def serve_archive(
    spark: SparkSession,
    source: str,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Archive the records of all topics, partitioned by topic."""
    target = StreamTarget(spark, output_dir, checkpoint_dir, interval)
    return topics.start_archive(
        topics.subscribe(spark, source), target, partition_by=["topic"]
    )


def serve_publisher(
    spark: SparkSession,
    source: str,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
    partitions: int = 8,
    address: str | None = None,
) -> StreamingQuery:
    """Publish the records that have a topic and a key to a partitioned log, or to Kafka at ``address``."""
    target = StreamTarget(spark, output_dir, checkpoint_dir, interval)
    return topics.start_publisher(
        topics.subscribe(spark, source), target, partitions, address
    )


def serve_accounts(
    spark: SparkSession,
    source: str,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
    tags: Sequence[str] = (),
    max_intake: int | None = None,
) -> StreamingQuery:
    """Decode the ``accounts`` topic into typed columns."""
    records = topics.subscribe(spark, source, ["accounts"], tags, max_intake)
    return topics.start_consumer(
        records,
        ACCOUNT_FIELDS,
        StreamTarget(spark, output_dir, checkpoint_dir, interval),
    )


def serve_message_index(
    spark: SparkSession,
    source: str,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Index the text of messages streamed from a directory."""
    messages = stream_table(spark, source, SCHEMAS["messages"])
    return start_indexing(
        messages, StreamTarget(spark, output_dir, checkpoint_dir, interval)
    )


def serve_message_dedup(
    spark: SparkSession,
    source: str,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate messages streamed from a directory."""
    messages = stream_table(spark, source, SCHEMAS["messages"])
    return MESSAGE_DEDUPLICATOR.start(
        messages, StreamTarget(spark, output_dir, checkpoint_dir, interval)
    )


def serve_running_word_counts(
    spark: SparkSession,
    source: str,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
    initial_path: str | None = None,
) -> StreamingQuery:
    """Maintain running word counts for a text directory or socket, optionally seeded from Parquet (word, count)."""
    initial = spark.read.parquet(initial_path) if initial_path else None
    target = StreamTarget(spark, output_dir, checkpoint_dir, interval)
    return counts.start_running_counts(
        counts.explode_words(counts.stream_lines(spark, source)),
        "word",
        initial,
        target,
    )


def serve_file_progress(
    spark: SparkSession,
    source: str,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Tail a directory of text files by byte offset and record the lines and words received from each file."""
    return start_file_progress(
        read_line_stream(spark, source),
        StreamTarget(spark, output_dir, checkpoint_dir, interval),
    )
