"""Test that query plans push down filters, prune columns and avoid repeating expensive work."""

import re
import shutil

import pytest

from deskmill.broker.queries import service_logs_normalize
from deskmill.features.queries import ratings_subtract
from deskmill.messaging import delivery
from deskmill.messaging.queries import (
    message_alerts,
    message_fan_out,
    message_owner_pages,
)
from deskmill.plans.execution import cached
from deskmill.search.queries import index_articles
from deskmill.session import clone_session, with_cloned_session
from deskmill.sources.tables import read_table
from deskmill.text.queries import word_bigrams
from deskmill.weblog.queries import client_profiles
from deskmill.workflow.queries import (
    activity_history,
    expense_routing,
    task_inbox,
    variable_values,
    workflow_lookup,
)
from tests.recording import recorded
from tests.support import (
    assert_scalable_plans,
    get_physical_plan,
    collect_sorted_rows,
    sample_dir,
    settings,
)


@pytest.mark.parametrize(
    ("query", "pushed_filter", "columns"),
    [
        (client_profiles, "StringContains(line,officeapp;)", {"line"}),
        (service_logs_normalize, "EqualTo(topic,logs)", {"record_id", "topic", "body"}),
        (
            message_owner_pages,
            "GreaterThanOrEqual(created_at,",
            {"message_id", "target_id", "created_at"},
        ),
        (
            ratings_subtract,
            "LessThan(rated_at,",
            {"user_id", "item_id", "rating", "rated_at"},
        ),
        (
            expense_routing,
            "EqualTo(var_name,money)",
            {"change_id", "instance_id", "change_type", "var_name", "var_value"},
        ),
    ],
)
def test_predicate_pushdown_and_column_pruning(spark, query, pushed_filter, columns):
    plan = get_physical_plan(query(spark, sample_dir("sf0.001")), "formatted")
    assert pushed_filter in plan
    assert (
        set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))
        == columns
    )


@pytest.mark.parametrize(
    ("query", "parameter", "column"),
    [
        (task_inbox, "assignee", "assignee_id"),
        (activity_history, "instance", "instance_id"),
        (activity_history, "assignee", "assignee_id"),
        (variable_values, "instance", "instance_id"),
        (variable_values, "name", "var_name"),
    ],
)
def test_workflow_filter_is_pushed_down_and_matches_filtering_full_result(
    spark, data_dir, query, parameter, column
):
    full_df = query(spark, data_dir).dropna(subset=column)
    value = full_df.first()[column]
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}), recorded(
        spark
    ) as run:
        actual = collect_sorted_rows(query(spark, data_dir, **{parameter: value}))
    assert f"EqualTo({column},{value})" in run.plans[0]
    assert actual == collect_sorted_rows(full_df.filter(full_df[column] == value))


def test_workflow_lookup_pushes_instance_filter_to_every_scan(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}), recorded(
        spark
    ) as run:
        workflow_lookup(spark, data_dir, instance=7)
    assert (
        run.plans[0].count("FileScan")
        == run.plans[0].count("EqualTo(instance_id,7)")
        == 2
    )


def test_detects_cross_join_in_job_that_reads_back_its_output(spark, monkeypatch):
    def cross_join(posts, members, *_):
        return posts.limit(2).crossJoin(members.drop("target_id"))

    monkeypatch.setattr(delivery, "fan_out", cross_join)
    with recorded(spark) as run:
        message_fan_out(spark, sample_dir("sf0.001"))
    with pytest.raises(AssertionError, match="NestedLoop|Cartesian"):
        assert_scalable_plans(run.plans)


def test_each_row_is_parsed_once(spark):
    assert (
        get_physical_plan(service_logs_normalize(spark, sample_dir("sf0.001"))).count(
            "from_json("
        )
        == 1
    )
    # Direct messages and group messages each have their own from_json call.
    assert (
        get_physical_plan(message_alerts(spark, sample_dir("sf0.001"))).count(
            "from_json("
        )
        == 2
    )


def test_tokens_are_never_shuffled(spark):
    postings_plan = get_physical_plan(
        index_articles(read_table(spark, sample_dir("sf0.001"), "articles")).postings
    )
    assert (
        "Exchange" not in postings_plan
        and postings_plan.count("regexp_extract_all(") == 1
    )
    assert (
        get_physical_plan(word_bigrams(spark, sample_dir("sf0.001"))).count("Exchange")
        == 1
    )


def test_only_unsplittable_files_are_repartitioned(spark, tmp_path):
    messages = read_table(spark, sample_dir("sf0.1"), "messages", spread=True)
    assert ("Exchange" in get_physical_plan(messages)) == (
        spark.sparkContext.defaultParallelism > 1
    )
    messages.repartition(3).write.parquet(f"{tmp_path}/messages.parquet")
    assert "Exchange" not in get_physical_plan(
        read_table(spark, str(tmp_path), "messages", spread=True)
    )


def test_repartition_on_read_handles_special_characters_in_path(spark, tmp_path):
    (tmp_path / "100% my data").mkdir()
    shutil.copyfile(
        f"{sample_dir('sf0.001')}/articles.parquet",
        tmp_path / "100% my data" / "articles.parquet",
    )
    assert (
        read_table(spark, f"{tmp_path}/100% my data", "articles", spread=True).count()
        > 0
    )


def test_cloned_session_preserves_caller_config_and_cache(spark):
    numbers = spark.range(3).cache()
    with cached(numbers), cached(
        with_cloned_session(numbers, {"spark.sql.caseSensitive": "true"})
    ) as cloned_df:
        assert cloned_df.count() == 3
        assert [
            df.sparkSession.conf.get("spark.sql.caseSensitive")
            for df in (numbers, cloned_df)
        ] == ["false", "true"]
    assert numbers.storageLevel.useMemory
    numbers.unpersist()


def test_clone_session_tolerates_application_level_settings(spark):
    cloned_session = clone_session(
        spark, {"spark.executor.memory": "1g", "spark.sql.shuffle.partitions": "3"}
    )
    assert cloned_session.conf.get("spark.sql.shuffle.partitions") == "3"
