"""Poll a job table for new rows with exactly-once delivery."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.operators.numbering import with_row_numbers
from deskmill.plans.execution import run_concurrently
from deskmill.sources import filesystem


class PollResult(NamedTuple):
    """The batch emitted by a poll and the updated job table."""

    batch: DataFrame
    jobs: DataFrame


@dataclass(frozen=True)
class JobQueue:
    """A job table's unique key, creation time and status columns, and its new and done status values."""

    key: str
    created: str
    status: str
    new: str = "NEW"
    done: str = "DONE"

    def poll(self, jobs_df: DataFrame, output_dir: str) -> PollResult:
        """Number the new rows by creation time, nulls last, and mark them done.

        The ``batch`` and ``jobs`` tables are committed atomically to the new directory ``output_dir``,
        so no row is emitted without being marked done. Nothing is written if there are no new rows.
        """
        spark = jobs_df.sparkSession
        is_new = F.col(self.status) == self.new
        pending_df = jobs_df.filter(is_new)
        if pending_df.isEmpty():
            return PollResult(
                pending_df.withColumn("position", F.lit(None).cast("bigint")), jobs_df
            )
        batch_df = with_row_numbers(
            pending_df, [F.col(self.created).isNull(), self.created, self.key]
        )
        updated_df = jobs_df.withColumn(
            self.status, F.when(is_new, self.done).otherwise(F.col(self.status))
        )
        with filesystem.publishing(spark, output_dir) as staging:
            run_concurrently(
                spark,
                lambda: batch_df.write.parquet(f"{staging}/batch"),
                lambda: updated_df.write.parquet(f"{staging}/jobs"),
            )
        return PollResult(
            spark.read.schema(batch_df.schema).parquet(f"{output_dir}/batch"),
            spark.read.schema(updated_df.schema).parquet(f"{output_dir}/jobs"),
        )
