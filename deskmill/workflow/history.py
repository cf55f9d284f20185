"""Workflow history: process instance summaries, activity ordering and definition versions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.functions.times import millis_between
from deskmill.operators.joins import lookup
from deskmill.operators.numbering import with_running_sums
from deskmill.workflow.tasks import USER_TASK


def summarize_instances(activities: DataFrame) -> DataFrame:
    """Return each instance's definition and open step count, plus its end time and duration if no steps are open."""
    open_steps = F.count_if(F.col("end_time").isNull())
    instances = activities.groupBy("instance_id").agg(
        F.min_by("definition_key", "activity_id").alias("definition_key"),
        F.min_by("definition_version", "activity_id").alias("definition_version"),
        (open_steps == 0).alias("ended"),
        open_steps.alias("open_steps"),
        F.min("start_time").alias("start_time"),
        F.when(open_steps == 0, F.max("end_time")).alias("end_time"),
    )
    return instances.withColumn("duration_ms", millis_between("start_time", "end_time"))


def number_steps(activities: DataFrame) -> DataFrame:
    """Add ``step_no`` and ``task_no`` (user tasks only), numbered per instance by start time, and ``duration_ms``."""
    is_task = F.col("kind") == USER_TASK
    counters = {"step_no": F.lit(1), "task_no": is_task.cast("int")}
    return with_running_sums(
        activities, counters, ["start_time", "activity_id"], ["instance_id"]
    ).withColumns(
        {
            "step_no": F.col("step_no").cast("int"),
            "task_no": F.when(is_task, F.col("task_no").cast("int")),
            "duration_ms": millis_between("start_time", "end_time"),
        }
    )


def summarize_definitions(activities: DataFrame) -> DataFrame:
    """Return each definition's latest version, when it was first used, and instance counts (latest vs. older)."""
    versions = activities.groupBy("definition_key").agg(
        F.max("definition_version").alias("latest_version"),
        F.count_distinct("definition_version").cast("int").alias("versions"),
    )
    is_latest = F.col("definition_version") == F.col("latest_version")
    return (
        lookup(activities, versions, ["definition_key"], "inner")
        .groupBy(*versions.columns, "instance_id")
        .agg(
            F.min(F.when(is_latest, F.col("start_time"))).alias("on_latest"),
            F.bool_or(~is_latest).alias("on_older"),
        )
        .groupBy(*versions.columns)
        .agg(
            F.min("on_latest").alias("first_used"),
            F.count("on_latest").alias("latest_instances"),
            F.count_if("on_older").alias("older_instances"),
        )
    )


def exclude_definition(
    activities: DataFrame, definition_key: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Filter out the instances of a definition, across all its versions, from each table."""
    excluded_ids = (
        activities.filter(F.col("definition_key") == definition_key)
        .select("instance_id")
        .distinct()
    )
    return {
        name: lookup(table, excluded_ids, ["instance_id"], "left_anti")
        for name, table in tables.items()
    }
