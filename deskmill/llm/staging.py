"""Stage tables that hold the intermediate results of multi-step operators."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.operators.joins import lookup
from deskmill.plans.workspace import resolve_output_dir, scoped_scratch_dir
from deskmill.sources import filesystem

STAGE_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
BROADCAST_BYTES_SETTING = "spark.deskmill.llm.broadcastBytes"
BROADCAST_BYTES = 16 * 1024 * 1024
# Minimum size estimate per row, since a broadcast row uses memory however well it compresses on disk.
MIN_ROW_BYTES = 16


def write_stage_table(
    df: DataFrame, output_dir: str | None = None, large_rows: bool = False
) -> DataFrame:
    """Materialize ``df`` as a table on shared storage, where it survives executor loss.

    The step's shuffle files are then no longer needed and are cleaned up immediately, so a job's peak disk usage is
    that of its largest step rather than the sum of all steps. Small Arrow batches limit Python worker memory.
    Spark reads thousands of rows of a row group at once regardless of size, so ``large_rows`` writes one row per group.
    """
    spark = df.sparkSession
    path = f"{resolve_output_dir(spark, output_dir)}/{uuid4().hex}"
    write_options = {"parquet.page.size.row.check.min": 1} | (
        {"parquet.block.row.count.limit": 1} if large_rows else {}
    )
    original_conf = {name: spark.conf.get(name) for name in STAGE_SPARK_CONF}
    try:
        for name, value in STAGE_SPARK_CONF.items():
            spark.conf.set(name, value)
        df.write.options(**write_options).parquet(path, compression="zstd")
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


def get_stored_size_bytes(df: DataFrame) -> int:
    """Return the total on-disk size of the tables that ``df`` reads."""
    input_dirs = {posixpath.dirname(unquote(file)) for file in df.inputFiles()}
    return sum(
        filesystem.get_size_bytes(df.sparkSession, input_dir)
        for input_dir in input_dirs
    )


def join_stage_table(
    df: DataFrame, stage_table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` with a table written by `write_stage_table`.

    The table is broadcast if its size is at most ``spark.deskmill.llm.broadcastBytes``, which avoids shuffling
    the texts in ``df``. Otherwise both sides are shuffled in a way that lets Spark split skewed keys.
    """
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(BROADCAST_BYTES))
    )
    can_broadcast = (
        get_stored_size_bytes(stage_table) <= threshold
        and stage_table.count() * MIN_ROW_BYTES <= threshold
    )
    return lookup(
        df, F.broadcast(stage_table) if can_broadcast else stage_table, keys, how
    )


def run_stages(
    docs: DataFrame,
    stages: Sequence[Callable[[SparkSession, DataFrame, str], DataFrame]],
    data_dir: str,
) -> DataFrame:
    """Materialize each stage's output as the next stage's input. Each table is released once the next is written."""
    spark = docs.sparkSession
    with ExitStack() as stack:
        for stage in stages[:-1]:
            with stack.pop_all():
                docs = write_stage_table(
                    stage(spark, docs, data_dir),
                    stack.enter_context(scoped_scratch_dir(spark)),
                )
        return write_stage_table(stages[-1](spark, docs, data_dir))
