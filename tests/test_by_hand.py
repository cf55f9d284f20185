"""Test jobs on small inputs against hand-computed results, to catch logic errors shared with the reference SQL.

All rows, including the corrupted ones, are synthetic test data.
"""

import json
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from deskmill.broker import queries as broker
from deskmill.directory import queries as directory
from deskmill.features import queries as features
from deskmill.messaging import queries as messaging
from deskmill.search import queries as search
from deskmill.sources.tables import SCHEMAS, as_struct
from deskmill.text import queries as text
from deskmill.weblog import queries as weblog
from deskmill.workflow import queries as workflow
from tests.support import assert_rows


def at(seconds):
    return (
        None if seconds is None else datetime(1970, 1, 1) + timedelta(seconds=seconds)
    )


@pytest.fixture
def given(spark, tmp_path):
    """Provide a function that writes a table from a subset of its columns and returns the data directory."""

    def write_table(table_name, columns, *rows):
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        schema = to_arrow_schema(as_struct(SCHEMAS[table_name]))
        pq.write_table(
            pa.Table.from_pylist(records, schema), tmp_path / f"{table_name}.parquet"
        )
        return str(tmp_path)

    return write_table


@pytest.fixture
def queued(given):
    """Provide a function that writes message bodies to a topic with IDs from 1, each twice to simulate redelivery."""

    def write_records(topic, *bodies):
        payloads = [
            body if isinstance(body, str) else json.dumps(body) for body in bodies
        ]
        return given(
            "queue_records",
            "record_id body topic",
            *[(*row, topic) for row in enumerate(payloads, 1)] * 2,
        )

    return write_records


def test_client_profiles(spark, given):
    agents = [
        "1.0;iPad;9;AppStore;7",
        "1.0;iphone;9;appstore;7",
        "1.0;IOS;9;appstore;x",
        "2;Tizen;3;web",
        "2;ios;3;;",
    ]
    lines = [
        (
            f'1.2.3.4 - - [01/Mar/2024:10:00:00 +0000] "GET /" 200 5 "-" "officeapp;{agent}"',
        )
        for agent in agents
    ]
    profiles_df = weblog.client_profiles(
        spark, given("access_log", "line", *lines, ("officeapp;1;ios;9;5tt",))
    )
    assert_rows(profiles_df, [("1.0", "IOS", "9", 1, 3, 1), ("2", "WEB", "3", 0, 1, 0)])


def test_line_frequency(spark, given):
    input_dir = given("articles", "content", ("a\na\n",), ("A\na ",), ("",), (None,))
    assert_rows(
        text.line_frequency(spark, input_dir), [("a", 2), ("", 2), ("A", 1), ("a ", 1)]
    )


def test_spelling_check(spark, given):
    given(
        "data_files",
        "kind line",
        ("dict_en", " The "),
        ("dict_en", "the"),
        ("dict_fr", "été"),
    )
    articles = (
        (1, "en", "THE teh, teh été"),
        (2, "fr", "Été ete"),
        (3, "fr", None),
        (4, "EN", "the"),
    )
    checked_df = text.spelling_check(
        spark, given("articles", "article_id lang content", *articles)
    )
    assert_rows(
        checked_df, [(1, "en", 4, 3, 2), (2, "fr", 2, 1, 1), (3, "fr", 0, 0, 0)]
    )


def test_typed_payloads_split(spark, queued):
    view = {
        "id": "v",
        "tenantId": "t",
        "type": 104,
        "sourceTableId": "s",
        "dataIds": ["b", "a", "b"],
        "formId": "f",
    }
    trigger = {"type": 200, "triggerId": "g", "formId": "f", "triggerEvent": 3, "op": 1}
    other_payloads = (
        {"type": 300, "syncType": 2},
        {"type": 301, "status": 1, "syncType": 2},
        "{",
    )
    input_dir = queued("forms", view, trigger, *other_payloads)
    assert_rows(
        broker.typed_payloads_split(spark, input_dir),
        [
            (1, "view", "v", "t", 104, None, "s", None, ["b", "a", "b"], *[None] * 5),
            (2, "trigger", None, None, 200, *[None] * 5, "g", 3, "f", None),
            (3, "sync", None, None, 300, *[None] * 8, 2),
            (4, "other", None, None, 301, 1, *[None] * 8),
        ],
    )


def test_service_logs_normalize(spark, queued):
    entry = {
        "group": " a-b",
        "artifact": "c_d",
        "version": "",
        "level": "WARN",
        "message": "x /y\t\r\nz",
    }
    assert_rows(
        broker.service_logs_normalize(spark, queued("logs", entry, {"host": ""}, "[]")),
        [
            (1, ".a.b_c.d_unKnowVersion", "WARN", "unKnow", "x-y\rz"),
            (2, "unKnowGroup_unKnowArtifact_unKnowVersion", None, "", ""),
        ],
    )


def test_batch_requests_explode(spark, queued):
    request = {"method": "get", "path": "x"}
    batch = {
        "a.b": request | {"body": '{"k": "\\""}'},
        "text": json.dumps(request),
        "list": [request],
        "half": {"path": "/y"},
    }
    duplicate_key_batch = '{"a": {"method": "put", "path": "/1"}, "a": {"method": "post", "path": "/2", "body": 5}}'
    requests_df = broker.batch_requests_explode(
        spark, queued("dispatch", batch, duplicate_key_batch, {}, '{"a": {"method"')
    )
    assert_rows(
        requests_df,
        [(1, "a.b", "GET", "/x", '{"k": "\\""}'), (2, "a", "POST", "/2", None)],
    )


def test_push_requests_build(spark, queued):
    request = {
        "channel": "sms",
        "type": "T",
        "targets": ["b", "", None, "B", "b"],
        "text": "hi",
    }
    overrides = (
        {"channel": "assistant", "text": None},
        {"channel": "SMS"},
        {"type": ""},
        {"targets": [""]},
    )
    assert_rows(
        broker.push_requests_build(
            spark,
            queued("push", request, *(request | override for override in overrides)),
        ),
        [
            (1, "ha.msg.sms", "TemplateCode", "T", "phones", "B,b", None),
            (2, "ha.msg.secretary", None, "T", "userId", "B,b", ""),
        ],
    )


def test_directory_records_encode(spark, given):
    rows = (1, 5, 'A"', at(2)), (2, None, None, None)
    input_dir = given("principals", "principal_id tenant_id fullname created_at", *rows)
    assert_rows(
        broker.directory_records_encode(spark, input_dir).drop("topic"),
        [
            (
                1,
                at(2),
                "5",
                r'{"sys_timestamp":"2000","principal_id":1,"tenant_id":5,"fullname":"A\""}',
            ),
            (2, None, None, '{"principal_id":2}'),
        ],
    )


@pytest.fixture
def process_dir(given):
    given("chats", "source_id target_id status", (8, 50, 1), (9, 50, 0), (10, 50, 3))
    given(
        "workflow_changes",
        "change_id changed_at instance_id task_id change_type user_id group_id var_name var_type var_value",
        (1, at(1), 2, 23, "add_candidate", 8, None, None, None, None),
        (2, at(1), 2, 23, "add_candidate", None, 50, None, None, None),
        (3, at(9), 2, 23, "add_candidate", 11, None, None, None, None),
        (4, at(1), 2, 23, "remove_candidate", 11, None, None, None, None),
        (5, at(1), 2, 99, "add_candidate", 8, None, None, None, None),
        *[(6, at(9), 2, None, "set_variable", None, None, "money", "long", "5")] * 2,
        (7, at(2), 2, None, "set_variable", None, None, "money", "null", None),
        (8, at(3), 2, None, "set_variable", None, None, "Money", "string", "x"),
    )
    return given(
        "activities",
        "activity_id instance_id definition_key definition_version kind activity_name assignee_id start_time end_time",
        (11, 1, "leave", 9, "startEvent", None, None, at(0), at(0)),
        (12, 1, "leave", 9, "userTask", "ask", 7, at(0), at(2.0009)),
        (22, 2, "leave", 10, "userTask", "ask", 7, at(5), None),
        (21, 2, "leave", 10, "userTask", "sign", 7, at(6), None),
        (23, 2, "leave", 10, "userTask", "file", None, at(6), None),
        (31, 3, "Leave", 1, "serviceTask", "mail", 7, at(4), at(3)),
    )


def test_task_inbox(spark, process_dir):
    inboxes_df = workflow.task_inbox(spark, process_dir)
    assert_rows(
        inboxes_df, [(22, 7, 1, 2, 2, "ask", at(5)), (21, 7, 2, 2, 2, "sign", at(6))]
    )


def test_candidate_tasks(spark, process_dir):
    assert_rows(
        workflow.candidate_tasks(spark, process_dir),
        [(8, 23, True, 1), (9, 23, False, 1)],
    )


def test_workflow_participants(spark, process_dir):
    assignees = [(1, 12, "assignee", 7), (2, 21, "assignee", 7), (2, 22, "assignee", 7)]
    candidates = [(2, 23, "candidate_user", 8), (2, 23, "candidate_group", 50)]
    participants = [
        (1, None, "participant", 7),
        (2, None, "participant", 7),
        (2, None, "participant", 8),
    ]
    assert_rows(
        workflow.workflow_participants(spark, process_dir),
        assignees + candidates + participants,
    )


def test_instance_status(spark, process_dir):
    assert_rows(
        workflow.instance_status(spark, process_dir),
        [
            (1, "leave", 9, True, 0, at(0), at(2.0009), 2000),
            (2, "leave", 10, False, 3, at(5), None, None),
            (3, "Leave", 1, True, 0, at(4), at(3), -1000),
        ],
    )


def test_activity_history(spark, process_dir):
    steps_df = workflow.activity_history(spark, process_dir).select(
        "activity_id", "step_no", "task_no", "duration_ms"
    )
    open_steps = [(22, 1, 1, None), (21, 2, 2, None), (23, 3, 3, None)]
    assert_rows(
        steps_df,
        [(11, 1, None, 0), (12, 2, 1, 2000), *open_steps, (31, 1, None, -1000)],
    )


def test_latest_definitions(spark, process_dir):
    latest_df = workflow.latest_definitions(spark, process_dir)
    assert_rows(
        latest_df, [("leave", 10, 2, at(5), 1, 1), ("Leave", 1, 1, at(4), 1, 0)]
    )


def test_variable_values(spark, process_dir):
    values_df = workflow.variable_values(spark, process_dir)
    assert_rows(
        values_df,
        [(2, "money", "null", None, at(2), 2), (2, "Money", "string", "x", at(3), 1)],
    )


def test_workflow_lookup(spark, process_dir):
    def run_lookup(**filters):
        sections_df = workflow.workflow_lookup(spark, process_dir, **filters)
        return sections_df.select("subject_id", "section", "position", "name")

    open_tasks = [(7, "open", 1, "ask"), (7, "open", 2, "sign")]
    assert_rows(
        run_lookup(assignee=7, kind="serviceTask"),
        [*open_tasks, (7, "history", 1, "mail")],
    )
    open_tasks = [(2, "open", 1, "ask"), (2, "open", 2, "sign"), (2, "open", 3, "file")]
    assert_rows(
        run_lookup(instance=2, kind="endEvent", variable="money"),
        [*open_tasks, (2, "variable", 1, "money")],
    )
    assert_rows(run_lookup(assignee=404), [])


@pytest.fixture
def company_dir(given):
    return given(
        "principals",
        "principal_id tenant_id principal_type fullname parent_id",
        (1, 5, 11, "Head", None),
        (2, 5, 11, None, 1),
        (3, 5, 11, "Lab", 2),
        (4, 6, 11, "Foreign", 1),
        (5, 5, 11, "Loop", 6),
        (6, 5, 11, "Pool", 5),
        (20, 5, 2, "In the lab", 3),
        (21, 5, 13, "In the loop", 5),
        (22, 5, 2, "Homeless", 99),
    )


def test_department_paths(spark, company_dir):
    reachable = [
        (1, 5, 0, "1", "Head", [2]),
        (2, 5, 1, "1/2", "Head/", [3]),
        (3, 5, 2, "1/2/3", "Head//Lab", []),
    ]
    unreachable = [
        (4, 6, None, None, None, []),
        (5, 5, None, None, None, [6]),
        (6, 5, None, None, None, [5]),
    ]
    assert_rows(directory.department_paths(spark, company_dir), reachable + unreachable)


def test_department_members(spark, company_dir):
    members_df = directory.department_members(spark, company_dir)
    assert_rows(
        members_df, [(3, 20, 0), (2, 20, 1), (1, 20, 2), (5, 21, 0), (6, 21, 1)]
    )


@pytest.fixture
def chats_dir(given):
    chats = (
        (1, 10, 1, 0, 2),
        (1, 11, 1, 1, 3),
        (1, 12, None, 0, 4),
        (1, 13, 2, 3, 9),
        (2, 10, 1, 0, 0),
    )
    return given("chats", "source_id target_id target_type status unread", *chats)


def test_unread_summary(spark, chats_dir):
    assert_rows(
        messaging.unread_summary(spark, chats_dir),
        [(1, 1, 2, 5, 9), (1, None, 1, 4, 9)],
    )


def test_chats_in_use(spark, given, chats_dir):
    given(
        "messages", "source_id target_id", (1, 11), (1, 11), (1, 13), (10, 2), (3, 10)
    )
    assert_rows(
        messaging.chats_in_use(spark, chats_dir).select(
            "source_id", "target_id", "unread"
        ),
        [(1, 11, 3)],
    )


def test_message_events_export(spark, given):
    columns = "message_id uuid source_id target_id target_type content created_at"
    input_dir = given(
        "messages",
        columns,
        (1, "u", 2, 3, 2, '{"a":\n', at(1.2509)),
        (2, None, 2, 3, 2, None, at(60)),
    )
    prefix = '{"action":"messages/add","content":{'
    shared_fields = '"sourceId":"2","targetId":"3","targetType":"2"'
    first_event = (
        prefix
        + '"uuid":"u","id":"1","createdAt":"1250",'
        + shared_fields
        + r',"content":"{\"a\":\n"}}'
    )
    second_event = prefix + '"id":"2","createdAt":"60000",' + shared_fields + "}}"
    exported_df = messaging.message_events_export(spark, input_dir)
    assert_rows(
        exported_df,
        [
            (1, first_event, "1970-01-01 00:00:01.25"),
            (2, second_event, "1970-01-01 00:01:00"),
        ],
    )


@pytest.fixture
def points_dir(given):
    full_vector = [2.0, 3.0, *[0.0] * 10]
    return given(
        "labelled_points",
        "point_id features hour_of_day",
        (1, full_vector, 7),
        (2, full_vector, None),
        (3, [2.0, 3.0], 7),
    )


def test_assembled_features(spark, points_dir):
    assert_rows(
        features.assembled_features(spark, points_dir),
        [(1, [7, 2, 3, *[0] * 10, 5, 6], [2, 6, 7])],
    )


def test_polynomial_features(spark, points_dir):
    expanded = [2, 4, 8, 3, 6, 12, 9, 18, 27]
    assert_rows(
        features.polynomial_features(spark, points_dir), [(1, expanded), (2, expanded)]
    )


def test_search_range(spark, given):
    rows = (1, "One", 1), (2, None, 3), (3, "", 10), (4, "Four", None)
    input_dir = given("articles", "article_id title view_count", *rows)
    all_hits = [
        ("all", 1, "One", 4),
        ("all", 2, None, 4),
        ("all", 3, "", 4),
        ("all", 4, "Four", 4),
    ]
    range_hits = [("closed", 1, "One", 2), ("closed", 2, None, 2), ("open", 2, None, 1)]
    assert_rows(search.search_range(spark, input_dir), all_hits + range_hits)
