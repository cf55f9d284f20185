"""Tests for merging the workflow change log into task tables."""

from datetime import datetime

from deskmill.sources.tables import read_table
from deskmill.workflow import history, tasks, variables
from deskmill.workflow.queries import EXPENSE_RULES, task_changes_merge
from tests.support import assert_rows, collect_sorted_rows, table

NOON = datetime(2024, 3, 1, 12)
CHANGES_SCHEMA = "change_id int, task_id bigint, change_type string, user_id bigint, group_id bigint, changed_at timestamp_ntz"


def test_applying_change_log_is_idempotent(spark, data_dir, tmp_path):
    task_changes_merge(spark, data_dir, str(tmp_path))
    current_tasks, links = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("tasks", "links")
    )
    changes = tasks.filter_effective_changes(
        current_tasks, read_table(spark, data_dir, "workflow_changes")
    )
    updated_links = tasks.apply_link_changes(changes, links)
    assert collect_sorted_rows(updated_links) == collect_sorted_rows(links)
    assert collect_sorted_rows(
        tasks.apply_task_changes(current_tasks, changes, updated_links)
    ) == collect_sorted_rows(current_tasks)


def test_incremental_changes_apply_to_existing_links(spark):
    current_tasks = table(
        spark,
        [(1, 7, None), (2, 7, None)],
        "task_id bigint, assignee_id bigint, end_time timestamp_ntz",
    )
    links = table(
        spark,
        [(1, 5, None), (1, None, 6), (2, 5, None)],
        "task_id bigint, user_id bigint, group_id bigint",
    )
    entries = [
        (1, "remove_candidate", None, 6),
        (1, "release", 9, None),
        (2, "complete", None, None),
        (2, "claim", 8, None),
    ]
    changes = tasks.filter_effective_changes(
        current_tasks,
        table(
            spark,
            [(change_id, *entry, NOON) for change_id, entry in enumerate(entries)],
            CHANGES_SCHEMA,
        ),
    )
    links = tasks.apply_link_changes(changes, links)
    assert_rows(links, [(1, 5, None)])
    assert_rows(
        tasks.apply_task_changes(current_tasks, changes, links),
        [(1, None, None, 1), (2, 7, NOON, 0)],
    )


def test_first_matching_rule_selects_branch(spark):
    amounts = table(
        spark,
        [(None,), (499.99,), (500.0,), (700.0,), (1000.0,), (1000.01,)],
        "money double",
    )
    branches = [
        branch
        for _, branch in collect_sorted_rows(
            variables.choose_branches(amounts, EXPENSE_RULES)
        )
    ]
    assert branches == [None, "finance", *["department_manager"] * 3, "general_manager"]


def test_exclude_definition_is_idempotent(spark, data_dir):
    activities = read_table(spark, data_dir, "activities")
    first_result = history.exclude_definition(
        activities, "expense", {"steps": activities}
    )["steps"]
    second_result = history.exclude_definition(
        first_result, "expense", {"steps": first_result}
    )["steps"]
    assert 0 < second_result.count() == first_result.count() < activities.count()
