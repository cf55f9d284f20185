"""Checkpoints and intermediate tables on shared storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
from contextlib import AbstractContextManager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from deskmill.session import is_local_mode
from deskmill.sources import filesystem
from deskmill.sources.tables import write_table

SHARED_DIR_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), which may be unset only in local mode."""
    shared_dir = (
        spark.conf.get(SHARED_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="deskmill-"))
    return spark.sparkContext.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Ensure a checkpoint directory is set so Spark's iterative algorithms can truncate their lineage."""
    shared_dir = get_shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that exists for the lifetime of the application."""
    return filesystem.make_temporary_folder(spark, get_shared_dir(spark), "deskmill")


def scoped_scratch_dir(spark: SparkSession) -> AbstractContextManager[str]:
    """Provide a scratch directory scoped to a ``with`` block, for use in long-running streams."""
    return filesystem.temporary_folder(spark, get_shared_dir(spark), "deskmill")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch directory."""
    return output_dir or create_scratch_dir(spark)


def materialize(df: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write ``df`` under ``output_dir`` or a scratch directory and read it back, truncating its lineage."""
    return write_table(
        df, f"{resolve_output_dir(df.sparkSession, output_dir)}/{uuid4().hex}"
    )
