"""Workflow lookups by assignee or process instance, returned as one table with rows numbered per section."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.functions.times import millis_between
from deskmill.operators.numbering import with_row_numbers
from deskmill.operators.relational import group_count, filter_by_values, union_all
from deskmill.plans.workspace import materialize
from deskmill.workflow.tasks import USER_TASK, get_user_tasks
from deskmill.workflow.variables import get_current_variables

SECTION_KEYS = ["lookup", "subject_id", "section"]
DETAIL_COLUMNS = [
    "instance_id",
    "activity_id",
    "name",
    "item_type",
    "var_value",
    "start_time",
    "duration_ms",
]


def busiest(activities: DataFrame, column: str) -> int | None:
    """Return the ID in ``column`` with the most open tasks (lowest ID on ties), or None if no open task has one."""
    open_tasks = (
        get_user_tasks(activities)
        .filter(F.col("end_time").isNull())
        .dropna(subset=column)
    )
    top_row = group_count(open_tasks, column).orderBy(F.desc("n"), column).first()
    return top_row and top_row[column]


def look_up_workflow(
    activities: DataFrame,
    changes: DataFrame,
    assignee: int | None,
    instance: int | None,
    kind: str | None = None,
    variable: str | None = None,
) -> DataFrame:
    """Return the ``open`` and ``history`` sections for the assignee and instance, plus ``variable`` for the instance.

    ``kind`` filters the history and ``variable`` filters the variables. An assignee or instance of None yields no
    rows. The ID filters are pushed down to the scans, so only matching rows are numbered.
    """
    is_open = (F.col("kind") == USER_TASK) & F.col("end_time").isNull()
    in_history = F.lit(True) if kind is None else F.col("kind") == kind
    sections = F.array_compact(
        F.array(F.when(is_open, "open"), F.when(in_history, "history"))
    )

    def select_steps(lookup_type: str, subject_id: int | None) -> DataFrame:
        return activities.filter(F.col(f"{lookup_type}_id") == subject_id).select(
            F.lit(lookup_type).alias("lookup"),
            F.col(f"{lookup_type}_id").alias("subject_id"),
            F.explode(sections).alias("section"),
            "instance_id",
            "activity_id",
            F.col("activity_name").alias("name"),
            F.col("kind").alias("item_type"),
            "start_time",
            millis_between("start_time", "end_time").alias("duration_ms"),
        )

    variables = get_current_variables(
        filter_by_values(
            changes.filter(F.col("instance_id") == instance), var_name=variable
        )
    ).select(
        F.lit("instance").alias("lookup"),
        F.col("instance_id").alias("subject_id"),
        F.lit("variable").alias("section"),
        "instance_id",
        F.col("var_name").alias("name"),
        F.col("var_type").alias("item_type"),
        "var_value",
    )
    steps = union_all(
        [select_steps("assignee", assignee), select_steps("instance", instance)]
    )
    results = materialize(steps.unionByName(variables, allowMissingColumns=True))
    return with_row_numbers(
        results, ["start_time", "activity_id", "name"], SECTION_KEYS
    ).select(*SECTION_KEYS, "position", *DETAIL_COLUMNS)
