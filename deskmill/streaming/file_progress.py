"""Line numbering and per-file ingestion progress for a stream of text lines."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskmill.operators.joins import lookup
from deskmill.operators.relational import group_count
from deskmill.plans.execution import cached
from deskmill.sources.tables import empty_table
from deskmill.streaming.batches import StreamTarget
from deskmill.streaming.state import KeyedState

RANGE_KEYS = ["file_path", "part", "range_start"]
PROGRESS = "file_progress"
PROGRESS_SCHEMA = "file_path string, lines bigint, words bigint, last_line_no int"


def start_line_numbering(
    lines: DataFrame,
    target: StreamTarget,
    batch_handler: Callable[[DataFrame, int], Any],
) -> StreamingQuery:
    """Call ``batch_handler`` on each micro-batch of `read_line_stream`, as (file_path, line_no, line).

    A null ``line_no`` is filled with the line's 1-based position in the file: its position in its byte range plus the
    line count of earlier ranges and batches. Only per-range counts are summed; totals are stored in the checkpoint.
    """
    initial_state = empty_table(target.spark, "file_path string, received bigint")
    totals = KeyedState(
        f"{target.checkpoint_dir}/lines_received", ["file_path"], initial_state
    )
    running_total = F.sum("n").over(
        Window.partitionBy("file_path").orderBy("part", "range_start")
    )

    def assign_line_numbers(batch: DataFrame, batch_id: int) -> None:
        range_counts = lookup(
            group_count(batch, *RANGE_KEYS), totals.read(before=batch_id), ["file_path"]
        )
        with cached(batch), cached(
            range_counts.withColumn(
                "received", F.coalesce("received", F.lit(0)) + running_total
            )
        ) as ranges:
            totals.commit(
                ranges.groupBy("file_path").agg(F.max("received").alias("received")),
                batch_id,
            )
            line_no = F.coalesce(
                "line_no", F.col("received") - F.col("n") + F.col("place")
            ).cast("int")
            batch_handler(
                lookup(batch, ranges, RANGE_KEYS).select(
                    "file_path", line_no.alias("line_no"), "line"
                ),
                batch_id,
            )

    return target.start(lines, assign_line_numbers)


def start_file_progress(lines: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Record each batch's line count, word count and maximum line number per file."""

    def record_progress(batch: DataFrame, batch_id: int) -> None:
        line_metrics = batch.select(
            "file_path",
            F.lit(1).alias("lines"),
            F.regexp_count("line", F.lit("[^ ]+")).alias("words"),
            F.col("line_no").alias("last_line_no"),
        )
        target.table(PROGRESS).commit(_aggregate_progress(line_metrics), batch_id)

    return start_line_numbering(lines, target, record_progress)


def file_progress(target: StreamTarget) -> DataFrame:
    """Return one row per file with its totals across all committed batches."""
    return _aggregate_progress(target.table(PROGRESS).read(PROGRESS_SCHEMA))


def _aggregate_progress(progress: DataFrame) -> DataFrame:
    return progress.groupBy("file_path").agg(
        F.sum("lines").alias("lines"),
        F.sum("words").alias("words"),
        F.max("last_line_no").alias("last_line_no"),
    )
