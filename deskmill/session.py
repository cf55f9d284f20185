"""SparkSession helpers and the default configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Every micro-batch generates the same few hundred classes; these two settings allow codegen cache reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    name: str = "deskmill",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, in local mode if ``local_cores`` is given, otherwise on the configured master."""
    builder = SparkSession.builder.appName(name).config(map=DEFAULT_SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            "spark.sql.shuffle.partitions", local_cores
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def clone_session(
    spark: SparkSession, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a new session on the same cluster, copying the configuration and applying ``overrides``."""
    cloned = spark.newSession()
    for name, value in (
        spark.conf.getAll | dict(overrides or {})
    ).items() - cloned.conf.getAll.items():
        # Application-level settings cannot be set on a session and do not need to be copied.
        with suppress(AnalysisException):
            cloned.conf.set(name, value)
    return cloned


def with_cloned_session(
    df: DataFrame, overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Rebind ``df`` to a session from `clone_session`, so ``overrides`` do not affect the caller's session."""
    spark = df.sparkSession
    view = f"handover_{uuid4().hex}"
    # Dropping a view uncaches its exact plan. The no-op filter changes the plan so the caller's stays cached.
    df.filter("true").createGlobalTempView(view)
    try:
        return clone_session(spark, overrides).table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def get_parallelism(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, capped at two per core in local mode."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        min(partitions, 2 * spark.sparkContext.defaultParallelism)
        if is_local_mode(spark)
        else partitions
    )
