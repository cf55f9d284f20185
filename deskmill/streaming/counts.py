"""Streaming aggregations: per-batch, windowed and running counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskmill.functions.columns import ColumnOrName
from deskmill.functions.text import split_words
from deskmill.functions.times import from_instant, to_instant
from deskmill.operators.joins import lookup
from deskmill.operators.relational import group_count, run_sql
from deskmill.session import get_parallelism
from deskmill.sources.tables import empty_table
from deskmill.streaming.batches import StreamTarget
from deskmill.streaming.state import SNAPSHOT_EVERY, KeyedState

COUNTS = "counts"
SQL_RESULTS = "answers"
# Running counts are generated in blocks of this size so that a hot key is distributed across tasks.
COUNTS_PER_BLOCK = 10_000


def stream_lines(spark: SparkSession, source: str) -> DataFrame:
    """Stream text into a ``line`` column from ``socket://host:port`` or a directory of text files."""
    if source.startswith("socket://"):
        host, _, port = source.removeprefix("socket://").rpartition(":")
        raw = spark.readStream.format("socket").options(host=host, port=port).load()
    else:
        raw = spark.readStream.text(source, recursiveFileLookup=True)
    return raw.select(F.col("value").alias("line"))


def explode_words(lines: DataFrame) -> DataFrame:
    """Explode each ``line`` into one row per space-separated ``word``."""
    return lines.withColumn("word", F.explode(split_words("line"))).drop("line")


def start_batch_counts(
    stream: DataFrame, keys: Sequence[ColumnOrName], target: StreamTarget
) -> StreamingQuery:
    """Append each micro-batch's count ``n`` per key and its ``batch_time`` to the ``counts`` table.

    The job is stateless, so late data and high key cardinality are not a concern.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        counts = group_count(batch, *keys).withColumn(
            "batch_time", F.current_timestamp()
        )
        target.table(COUNTS).commit(counts, batch_id)

    return target.start(stream, process_batch)


def read_total_counts(target: StreamTarget, key_schema: str) -> DataFrame:
    """Sum the output of `start_batch_counts` per key across all committed batches."""
    counts = target.table(COUNTS).read(f"{key_schema}, n bigint")
    return counts.groupBy(*counts.columns[:-2]).agg(F.sum("n").alias("n"))


def start_word_counts(
    lines: DataFrame, target: StreamTarget, time: str | None = None
) -> StreamingQuery:
    """Count words in each micro-batch, grouped into one-second windows on the ``time`` column if given."""
    if time is None:
        return start_batch_counts(explode_words(lines), ["word"], target)
    windowed_lines = lines.select(
        F.window(time, "1 second").start.alias("second_start"), "line"
    )
    return start_batch_counts(
        explode_words(windowed_lines), ["second_start", "word"], target
    )


def start_batch_sql(
    stream: DataFrame, table_name: str, statement: str, target: StreamTarget
) -> StreamingQuery:
    """Run a SQL statement on each micro-batch, exposed as ``table_name``, and append the result to ``answers``."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        target.table(SQL_RESULTS).commit(
            run_sql(statement, {table_name: batch}), batch_id
        )

    return target.start(stream, process_batch)


def start_window_counts(
    stream: DataFrame,
    time: str,
    window_duration: str,
    target: StreamTarget,
    watermark_delay: str | None = None,
) -> StreamingQuery:
    """Count events per tumbling window, appending a window's new total whenever a batch changes it.

    State is one row per window, regardless of event volume. By default there is no watermark, so late
    events are never dropped; set ``watermark_delay`` to close windows after that delay.
    """
    events = stream.select(to_instant(time).alias("instant"))
    if watermark_delay:
        events = events.withWatermark("instant", watermark_delay)
    totals = group_count(events, F.window("instant", window_duration)).select(
        from_instant("window.start").alias("window_start"), "n"
    )
    return target.start(totals, target.table(COUNTS).commit, mode="update")


def read_window_totals(target: StreamTarget) -> DataFrame:
    """Return the latest total for each window written by `start_window_counts`."""
    updates = target.table(COUNTS).read("window_start timestamp_ntz, n bigint")
    return updates.groupBy("window_start").agg(F.max("n").alias("n"))


def start_running_counts(
    stream: DataFrame,
    key: str,
    initial: DataFrame | None,
    target: StreamTarget,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Emit (key, running_count) for every occurrence of a key, continuing from ``initial`` (key, count).

    A key that occurs k times in a batch emits the next k values after its previous count. These are generated
    from the batch's aggregate, so individual occurrences are never shuffled. The state never expires and is
    stored in the checkpoint directory.
    """
    if initial is None:
        initial = empty_table(
            target.spark, stream.select(key, F.lit(0).alias("count")).schema
        )
    initial_state = initial.select(key, F.col("count").cast("bigint"))
    state = KeyedState(
        f"{target.checkpoint_dir}/running_counts", [key], initial_state, snapshot_every
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        deltas = group_count(batch, key, name="added")
        count = F.coalesce("count", F.lit(0)) + F.col("added")
        updates = state.commit(
            lookup(deltas, state.read(before=batch_id), [key]).withColumn(
                "count", count
            ),
            batch_id,
        )
        running_counts = _explode_count_ranges(
            updates, key, F.col("count") - F.col("added") + 1, F.col("count")
        )
        target.table(COUNTS).commit(running_counts, batch_id)

    return target.start(stream, process_batch)


def _explode_count_ranges(
    ranges: DataFrame, key: str, first: Column, last: Column
) -> DataFrame:
    block_starts = F.sequence(first, last, F.lit(COUNTS_PER_BLOCK))
    blocks = ranges.select(
        key, last.alias("last"), F.explode(block_starts).alias("start")
    )
    block_end = F.least(F.col("start") + COUNTS_PER_BLOCK - 1, "last")
    return blocks.repartition(
        get_parallelism(ranges.sparkSession), key, "start"
    ).select(key, F.explode(F.sequence("start", block_end)).alias("running_count"))
