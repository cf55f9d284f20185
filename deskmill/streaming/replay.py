"""Backfilling by replaying a stored table through a streaming job, one staged batch at a time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskmill.functions.columns import ColumnOrName, as_column
from deskmill.functions.times import week_start
from deskmill.plans.workspace import resolve_output_dir, create_scratch_dir
from deskmill.sources import filesystem
from deskmill.streaming.batches import BATCH_ID, StreamTarget

StartJob = Callable[[str], StreamingQuery]


def create_replay_target(spark: SparkSession, output_dir: str | None) -> StreamTarget:
    """Create a target in an empty or scratch directory. A reused target would treat replayed rows as new input."""
    target_dir = resolve_output_dir(spark, output_dir)
    if filesystem.list_names(spark, target_dir):
        raise FileExistsError(
            f"a replay needs an empty folder, which {target_dir} is not"
        )
    return StreamTarget.under(spark, target_dir)


def replay(df: DataFrame, batch_number: Column, start_query: StartJob) -> list[int]:
    """Replay rows through a streaming job in ascending order of their integer ``batch_number``.

    ``start_query`` takes the source directory and starts the job. The data is staged once, in parallel, and each
    batch is published by a single rename, regardless of its file count. The job processes that batch
    and is stopped, so every later batch resumes from the checkpoint. Returns the replayed batch numbers.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark)
    staging_dir = f"{scratch_dir}/waiting"
    source_dir = f"{scratch_dir}/inbox"
    df.withColumn("delivery", batch_number).write.partitionBy("delivery").parquet(
        staging_dir
    )
    filesystem.make_folder(spark, source_dir)
    batch_numbers = filesystem.list_partition_values(spark, staging_dir, "delivery")
    for number in batch_numbers:
        filesystem.rename(
            spark, f"{staging_dir}/delivery={number}", f"{source_dir}/{number}"
        )
        drain(start_query(source_dir))
    return batch_numbers


def replay_in_order(
    df: DataFrame, order_by: ColumnOrName, start_query: StartJob, num_batches: int = 2
) -> None:
    """`replay` in batches that cover equal-width ranges of the non-null numeric column ``order_by``."""
    order_by = as_column(order_by).cast("double")
    low, high = df.agg(F.min(order_by), F.max(order_by)).first()
    if low is not None:
        bucket = F.floor((order_by - low) / ((high - low) or 1.0) * num_batches)
        replay(df, F.least(bucket, F.lit(num_batches - 1)), start_query)


def replay_by_week(df: DataFrame, time_column: str, start_query: StartJob) -> Column:
    """`replay` one calendar week per batch. Returns an expression mapping the batch id to its week start (Monday)."""
    week_starts = replay(df, F.unix_date(week_start(time_column)), start_query)
    return F.date_from_unix_date(
        F.get(F.lit(week_starts).cast("array<int>"), F.col(BATCH_ID).cast("int"))
    )


def drain(query: StreamingQuery) -> None:
    """Process all available input, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    query.awaitTermination()
