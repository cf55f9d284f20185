"""Streaming jobs run over stored tables. Each replays its input table and returns the final output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskmill.broker.topics import subscribe_to_lines
from deskmill.functions.times import epoch_millis
from deskmill.operators.relational import run_sql
from deskmill.sources.tables import empty_table, read_table, stream_table
from deskmill.streaming import counts
from deskmill.streaming.batches import BATCH_ID
from deskmill.streaming.dedup import DEDUPLICATED, MESSAGE_DEDUPLICATOR
from deskmill.streaming.replay import (
    replay_by_week,
    replay_in_order,
    create_replay_target,
)

LINES_TOPIC = "lines"
WORD_TOTALS_SQL = "select word, count(*) as total from words group by word"


def _read_line_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "queue_records").filter(
        F.col("topic") == LINES_TOPIC
    )


def stream_word_count(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the words in the ``lines`` topic per second of producer event time, including late data."""
    target = create_replay_target(spark, output_dir)

    def start_query(source_dir: str) -> StreamingQuery:
        return counts.start_word_counts(
            subscribe_to_lines(spark, source_dir, LINES_TOPIC),
            target,
            time="produced_at",
        )

    replay_in_order(_read_line_records(spark, data_dir), "record_id", start_query)
    return counts.read_total_counts(target, "second_start timestamp_ntz, word string")


def stream_recoverable_word_count(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each batch's word counts, restarting from the checkpoint halfway, and sum them per word."""
    target = create_replay_target(spark, output_dir)

    def start_query(source_dir: str) -> StreamingQuery:
        return counts.start_word_counts(
            subscribe_to_lines(spark, source_dir, LINES_TOPIC), target
        )

    replay_in_order(_read_line_records(spark, data_dir), "record_id", start_query)
    return counts.read_total_counts(target, "word string")


def stream_sql_word_count(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    statement: str = WORD_TOTALS_SQL,
    table_name: str = "words",
) -> DataFrame:
    """Run a SQL statement on each weekly batch of words from the ``lines`` topic."""
    target = create_replay_target(spark, output_dir)

    def start_query(source_dir: str) -> StreamingQuery:
        words = counts.explode_words(
            subscribe_to_lines(spark, source_dir, LINES_TOPIC)
        ).select("word")
        return counts.start_batch_sql(words, table_name, statement, target)

    empty_result = run_sql(statement, {table_name: empty_table(spark, "word string")})
    week_start = replay_by_week(
        _read_line_records(spark, data_dir), "produced_at", start_query
    )
    return (
        target.table(counts.SQL_RESULTS)
        .read(empty_result.schema)
        .select(week_start.alias("week_start"), "*")
        .drop(BATCH_ID)
    )


def stream_running_word_count(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    initial_counts: DataFrame | None = None,
) -> DataFrame:
    """Emit a word's running count at each occurrence, starting from ``initial_counts`` (word, count)."""
    target = create_replay_target(spark, output_dir)

    def start_query(source_dir: str) -> StreamingQuery:
        words = counts.explode_words(subscribe_to_lines(spark, source_dir, LINES_TOPIC))
        return counts.start_running_counts(words, "word", initial_counts, target)

    replay_in_order(_read_line_records(spark, data_dir), "record_id", start_query)
    return (
        target.table(counts.COUNTS)
        .read("word string, running_count bigint")
        .drop(BATCH_ID)
    )


def stream_key_count(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_buckets: int = 10,
) -> DataFrame:
    """Stream the ratings in weekly batches and count each batch by item id modulo ``num_buckets``."""
    target = create_replay_target(spark, output_dir)
    ratings = read_table(spark, data_dir, "ratings").select("item_id", "rated_at")
    bucket = F.pmod("item_id", F.lit(num_buckets)).cast("int").alias("bucket")

    def start_query(source_dir: str) -> StreamingQuery:
        return counts.start_batch_counts(
            stream_table(spark, source_dir, ratings.schema), [bucket], target
        )

    week_start = replay_by_week(ratings, "rated_at", start_query)
    return (
        target.table(counts.COUNTS)
        .read("bucket int, n bigint")
        .select(week_start.alias("week_start"), "bucket", "n")
    )


def stream_event_count(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window_duration: str = "2 seconds",
) -> DataFrame:
    """Count access log lines per tumbling window of ``received_at``, including late data."""
    target = create_replay_target(spark, output_dir)
    access_log = read_table(spark, data_dir, "access_log").select(
        "line_id", "received_at"
    )
    window_start = F.window("received_at", window_duration).start.alias("window_start")

    def start_query(source_dir: str) -> StreamingQuery:
        windows = stream_table(spark, source_dir, access_log.schema).select(
            window_start
        )
        return counts.start_batch_counts(windows, ["window_start"], target)

    replay_in_order(access_log, "line_id", start_query)
    return counts.read_total_counts(target, "window_start timestamp_ntz")


def stream_message_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate messages in event-time order, dropping those whose uuid was retained less than a day earlier."""
    target = create_replay_target(spark, output_dir)
    columns = ["message_id", "uuid", "source_id", "target_id", "created_at"]
    messages = read_table(spark, data_dir, "messages").select(*columns)

    def start_query(source_dir: str) -> StreamingQuery:
        return MESSAGE_DEDUPLICATOR.start(
            stream_table(spark, source_dir, messages.schema), target
        )

    replay_in_order(messages, epoch_millis("created_at"), start_query)
    return target.table(DEDUPLICATED).read(messages.schema).drop(BATCH_ID)
