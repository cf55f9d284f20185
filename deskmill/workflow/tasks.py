"""User tasks: assignees, candidates and change log processing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.operators.joins import fan_out, lookup
from deskmill.operators.numbering import with_row_numbers
from deskmill.operators.relational import group_count
from deskmill.plans.workspace import materialize

# The activity kind for user tasks, and the change types that apply to them.
USER_TASK = "userTask"
CLAIM = "claim"
RELEASE = "release"
COMPLETE = "complete"
ADD_CANDIDATE = "add_candidate"
REMOVE_CANDIDATE = "remove_candidate"
# A candidate link makes a task claimable by a user, a group, or both.
LINK_KEYS = ["task_id", "user_id", "group_id"]


def get_user_tasks(activities: DataFrame) -> DataFrame:
    """Return the user task activities, with ``activity_id`` renamed to ``task_id``."""
    return activities.filter(F.col("kind") == USER_TASK).withColumnRenamed(
        "activity_id", "task_id"
    )


def build_inboxes(tasks: DataFrame) -> DataFrame:
    """Return open, assigned tasks with a per-assignee ``position`` (oldest first) and ``open_tasks`` count."""
    assigned = tasks.filter(
        F.col("end_time").isNull() & F.col("assignee_id").isNotNull()
    )
    return with_row_numbers(
        assigned, ["start_time", "task_id"], ["assignee_id"], total="open_tasks"
    )


def get_active_links(changes: DataFrame) -> DataFrame:
    """Return the candidate links whose latest change is ``add_candidate``."""
    last_add_id = F.max(
        F.when(F.col("change_type") == ADD_CANDIDATE, F.col("change_id"))
    )
    return (
        changes.filter(F.col("change_type").isin(ADD_CANDIDATE, REMOVE_CANDIDATE))
        .groupBy(*LINK_KEYS)
        .agg((last_add_id == F.max("change_id")).alias("live"))
        .filter("live")
        .drop("live")
    )


def get_claimable_tasks(
    tasks: DataFrame, links: DataFrame, members: DataFrame
) -> DataFrame:
    """Return (user_id, task_id, direct, position) for the open, unassigned tasks each user can claim.

    ``members`` has the columns (group_id, user_id).
    """
    unassigned = tasks.filter(
        F.col("end_time").isNull() & F.col("assignee_id").isNull()
    )
    claimable_links = materialize(
        lookup(links, unassigned.select("task_id", "start_time"), ["task_id"], "inner")
    )
    user_links = claimable_links.dropna(subset="user_id").withColumn(
        "direct", F.lit(True)
    )
    group_links = claimable_links.dropna(subset="group_id").drop("user_id").distinct()
    member_links = fan_out(
        group_links, members, ["group_id"], "task_id", "user_id"
    ).withColumn("direct", F.lit(False))
    claimable_tasks = (
        user_links.unionByName(member_links)
        .groupBy("user_id", "task_id", "start_time")
        .agg(F.bool_or("direct").alias("direct"))
    )
    return with_row_numbers(
        materialize(claimable_tasks), ["start_time", "task_id"], ["user_id"]
    ).drop("start_time")


def get_participants(tasks: DataFrame, links: DataFrame) -> DataFrame:
    """Return (instance_id, task_id, role, principal_id) for each assignee and candidate.

    Users linked to a task are also listed as participants of its instance, with a null ``task_id``.
    """
    task_instances = tasks.select("task_id", "instance_id")
    candidates = (
        lookup(links, task_instances, ["task_id"], "inner")
        .withColumnsRenamed(
            {"user_id": "candidate_user", "group_id": "candidate_group"}
        )
        .unpivot(
            ["instance_id", "task_id"],
            ["candidate_user", "candidate_group"],
            "role",
            "principal_id",
        )
    )
    assignees = tasks.select(
        "instance_id",
        "task_id",
        F.lit("assignee").alias("role"),
        F.col("assignee_id").alias("principal_id"),
    )
    task_role = F.struct("task_id", "role")
    instance_role = F.struct(
        F.lit(None).cast("bigint").alias("task_id"), F.lit("participant").alias("role")
    )
    roles = F.when(F.col("role") == "candidate_group", F.array(task_role)).otherwise(
        F.array(task_role, instance_role)
    )
    participants = candidates.unionByName(assignees).dropna(subset="principal_id")
    return participants.select(
        "instance_id", F.inline(roles), "principal_id"
    ).distinct()


def filter_effective_changes(tasks: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the changes to each open task, up to and including its first completion."""
    completions = changes.filter(F.col("change_type") == COMPLETE)
    first_completions = completions.groupBy("task_id").agg(
        F.min("change_id").alias("_last")
    )
    open_tasks = (
        tasks.filter(F.col("end_time").isNull())
        .select("task_id")
        .join(first_completions, "task_id", "left")
    )
    is_effective = F.col("_last").isNull() | (F.col("change_id") <= F.col("_last"))
    return (
        lookup(changes.dropna(subset="task_id"), open_tasks, ["task_id"], "inner")
        .filter(is_effective)
        .drop("_last")
    )


def apply_link_changes(changes: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Apply the output of `filter_effective_changes` to the candidate ``links`` (empty by default)."""
    active_links = get_active_links(changes)
    if links is not None:
        changed_keys = (
            changes.filter(F.col("change_type").isin(ADD_CANDIDATE, REMOVE_CANDIDATE))
            .select(*LINK_KEYS)
            .distinct()
        )
        active_links = active_links.unionByName(
            lookup(links, changed_keys, LINK_KEYS, "left_anti")
        )
    completed_ids = (
        changes.filter(F.col("change_type") == COMPLETE).select("task_id").distinct()
    )
    return lookup(active_links, completed_ids, ["task_id"], "left_anti")


def apply_task_changes(
    tasks: DataFrame, changes: DataFrame, links: DataFrame
) -> DataFrame:
    """Apply the output of `filter_effective_changes` to tasks, and count ``candidates`` from the updated links."""
    change_type = F.col("change_type")
    assignment_change_id = F.when(change_type.isin(CLAIM, RELEASE), F.col("change_id"))
    task_updates = changes.groupBy("task_id").agg(
        F.max(assignment_change_id).isNotNull().alias("_reassigned"),
        F.max_by(
            F.when(change_type == CLAIM, F.col("user_id")), assignment_change_id
        ).alias("_holder"),
        F.min(F.when(change_type == COMPLETE, F.col("changed_at"))).alias(
            "_completed_at"
        ),
    )
    updated_columns = {
        "assignee_id": F.when(F.col("_reassigned"), F.col("_holder")).otherwise(
            F.col("assignee_id")
        ),
        "end_time": F.coalesce("end_time", "_completed_at"),
        "candidates": F.coalesce("_links", F.lit(0)).cast("int"),
    }
    return (
        tasks.join(task_updates, "task_id", "left")
        .join(group_count(links, "task_id", name="_links"), "task_id", "left")
        .withColumns(updated_columns)
        .drop("_reassigned", "_holder", "_completed_at", "_links")
    )
