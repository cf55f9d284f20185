"""Workflow jobs on the ``activities`` and ``workflow_changes`` tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.messaging.model import is_live
from deskmill.operators.joins import lookup
from deskmill.operators.relational import filter_by_values, union_all
from deskmill.plans.execution import run_concurrently
from deskmill.plans.workspace import materialize, resolve_output_dir
from deskmill.sources.tables import read_table, write_table
from deskmill.workflow import history, lookups, tasks, variables

# Expense approval routing by amount. The first matching rule applies.
EXPENSE_RULES = (
    ("money < 500", "finance"),
    ("money <= 1000", "department_manager"),
    ("money > 1000", "general_manager"),
)
ROW_IDS = {"activities": "activity_id", "workflow_changes": "change_id"}


def _tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return tasks.get_user_tasks(read_table(spark, data_dir, "activities"))


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workflow_changes")


def task_inbox(
    spark: SparkSession,
    data_dir: str,
    assignee: int | None = None,
    instance: int | None = None,
) -> DataFrame:
    """List each assignee's open tasks, oldest first, optionally filtered by assignee or instance."""
    return tasks.build_inboxes(
        filter_by_values(
            _tasks(spark, data_dir), assignee_id=assignee, instance_id=instance
        )
    ).select(
        "task_id",
        "assignee_id",
        "position",
        "open_tasks",
        "instance_id",
        "activity_name",
        "start_time",
    )


def candidate_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unassigned tasks each user can claim, directly or through group chat membership."""
    chats = read_table(spark, data_dir, "chats").filter(is_live())
    members = chats.select(
        F.col("target_id").alias("group_id"), F.col("source_id").alias("user_id")
    )
    return tasks.get_claimable_tasks(
        _tasks(spark, data_dir),
        tasks.get_active_links(_changes(spark, data_dir)),
        members,
    )


def workflow_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the participants of each task and process instance, with their roles."""
    return tasks.get_participants(
        _tasks(spark, data_dir), tasks.get_active_links(_changes(spark, data_dir))
    )


def task_changes_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change log into the current-state ``tasks`` and ``links`` tables."""
    base_tasks = _tasks(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    changes = materialize(
        tasks.filter_effective_changes(base_tasks, _changes(spark, data_dir))
    )
    links = write_table(tasks.apply_link_changes(changes), f"{output_path}/links")
    merged_tasks = write_table(
        tasks.apply_task_changes(base_tasks, changes, links), f"{output_path}/tasks"
    )
    return merged_tasks.select(
        "task_id", "instance_id", "assignee_id", "end_time", "candidates"
    )


def instance_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each process instance has ended, with its start time, end time and duration."""
    return history.summarize_instances(read_table(spark, data_dir, "activities"))


def activity_history(
    spark: SparkSession,
    data_dir: str,
    instance: int | None = None,
    assignee: int | None = None,
    kind: str | None = None,
) -> DataFrame:
    """List each instance's activities and tasks, numbered by start time, with durations.

    The assignee and kind filters apply after numbering, so steps keep their numbers within the full instance.
    """
    activities = filter_by_values(
        read_table(spark, data_dir, "activities"), instance_id=instance
    )
    if assignee is not None:
        instance_ids = (
            filter_by_values(activities, assignee_id=assignee)
            .select("instance_id")
            .distinct()
        )
        activities = materialize(
            lookup(activities, instance_ids, ["instance_id"], "left_semi")
        )
    return filter_by_values(
        history.number_steps(activities), assignee_id=assignee, kind=kind
    ).select(
        "activity_id",
        "instance_id",
        "kind",
        "assignee_id",
        "step_no",
        "task_no",
        "duration_ms",
    )


def workflow_lookup(
    spark: SparkSession,
    data_dir: str,
    assignee: int | None = None,
    instance: int | None = None,
    kind: str | None = None,
    variable: str | None = None,
) -> DataFrame:
    """Return the open tasks, history and current variables for an assignee, an instance or both.

    If neither is specified, default to the assignee and the instance with the most open tasks.
    """
    activities = read_table(spark, data_dir, "activities")
    if assignee is None and instance is None:
        jobs = (
            partial(lookups.busiest, activities, column)
            for column in ("assignee_id", "instance_id")
        )
        assignee, instance = run_concurrently(spark, *jobs)
    return lookups.look_up_workflow(
        activities, _changes(spark, data_dir), assignee, instance, kind, variable
    )


def latest_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest version of every process definition, and how many instances use older ones."""
    return history.summarize_definitions(read_table(spark, data_dir, "activities"))


def definition_cascade_delete(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    definition_key: str = "expense",
) -> DataFrame:
    """Write both workflow tables without a definition's instances, and list the remaining rows."""
    output_path = resolve_output_dir(spark, output_dir)
    tables = {name: read_table(spark, data_dir, name) for name in ROW_IDS}
    filtered_tables = history.exclude_definition(
        tables["activities"], definition_key, tables
    )

    def write(name: str) -> DataFrame:
        written = write_table(filtered_tables[name], f"{output_path}/{name}")
        return written.select(
            F.lit(name).alias("table_name"),
            F.col(ROW_IDS[name]).alias("row_id"),
            "instance_id",
        )

    return union_all(
        run_concurrently(spark, *(partial(write, name) for name in filtered_tables))
    )


def variable_values(
    spark: SparkSession,
    data_dir: str,
    instance: int | None = None,
    name: str | None = None,
) -> DataFrame:
    """Return the current value and type of each process variable, optionally filtered by instance or name."""
    return variables.get_current_variables(
        filter_by_values(_changes(spark, data_dir), instance_id=instance, var_name=name)
    )


def expense_routing(
    spark: SparkSession, data_dir: str, rules: Sequence[tuple[str, str]] = EXPENSE_RULES
) -> DataFrame:
    """Route each request to an approval branch by applying ordered rules to its ``money`` variable."""
    return variables.choose_branches(
        variables.get_numeric_variable(_changes(spark, data_dir), "money"), rules
    )
