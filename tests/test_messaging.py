"""Tests for chat jobs with no reference SQL."""

import base64
import json
from datetime import datetime, timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from deskmill.messaging import encryption, queries
from deskmill.messaging.service import ChatService
from deskmill.messaging.sync import changes_since, sync_devices
from deskmill.sources.tables import SCHEMAS, read_table, write_table
from deskmill.streaming.batches import StreamTarget
from tests.chat_model import simulate_sequentially
from tests.recording import recorded
from tests.support import (
    assert_rows,
    assert_scalable_plan,
    canonical,
    read_rows_as_dicts,
    collect_sorted_rows,
    sample_dir,
    table,
)

NOON = datetime(2024, 3, 1, 12)
ANN, BOB, CAT, TEAM, HELPER = 1, 2, 3, 10, 20


def request(
    record_id, source_id, target_id, uuid=None, content_type=0, content='{"text":"hi"}'
):
    fields = {
        "uuid": uuid,
        "sourceId": str(source_id),
        "targetId": target_id,
        "contentType": content_type,
        "content": content,
    }
    produced_at = NOON - timedelta(seconds=record_id)
    return (
        record_id,
        produced_at,
        "messages/add",
        None,
        None,
        None,
        None,
        json.dumps({"content": fields}),
    )


def make_chat_row(source_id, target_id, status=0, unread=0, notify=True, version=1):
    return (
        source_id,
        target_id,
        5,
        1,
        False,
        notify,
        False,
        status,
        unread,
        version,
        NOON,
        NOON,
    )


# These users and their messages are synthetic.
PRINCIPALS = [
    (ANN, 2, "Ann"),
    (BOB, 13, "Bob"),
    (CAT, 2, None),
    (TEAM, 1, "Team"),
    (HELPER, 7, ""),
]
OFFICE_TABLES = {
    "principals": [
        (principal_id, 5, principal_type, 0, name, None, None, NOON)
        for principal_id, principal_type, name in PRINCIPALS
    ],
    "chats": [
        make_chat_row(ANN, TEAM, status=1, unread=4),
        make_chat_row(BOB, TEAM, status=1, notify=False),
        make_chat_row(BOB, ANN, 3, 9, False),
    ],
    "messages": [(100, "old", 5, ANN, BOB, 2, 0, "{}", NOON)],
    "queue_records": [
        request(1, ANN, TEAM, "a"),
        request(2, CAT, TEAM, "not yet a member"),
        request(3, ANN, BOB, "old"),
        request(4, HELPER, ANN),
        request(5, ANN, BOB, content_type=4, content='{"name":"plan.txt"}'),
        request(6, TEAM, CAT, "makes a member"),
        request(7, BOB, TEAM, "b"),
        request(8, BOB, ANN, "a"),
        request(9, CAT, CAT),
        request(10, CAT, HELPER),
    ],
}


@pytest.fixture(scope="module")
def office_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("office")
    for name, rows in OFFICE_TABLES.items():
        table(spark, rows, SCHEMAS[name]).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def compute_expected_result(data_dir):
    return simulate_sequentially(
        *(
            read_rows_as_dicts(data_dir, name)
            for name in ("queue_records", "principals", "messages", "chats")
        )
    )


def assert_outputs_match(spark, output_dir, expected):
    def read_output(name, *columns):
        return collect_sorted_rows(spark.read.parquet(f"{output_dir}/{name}"), *columns)

    def get_expected_events(*actions):
        return [row for row in expected.feed_rows() if row[3] in actions]

    assert read_output("rejected", "record_id") == [
        (record_id,) for record_id in expected.rejected
    ]
    acks = (
        (record_id, f"u/{user_id}", message_id)
        for user_id, _, record_id, _, message_id in get_expected_events("messages/ack")
    )
    assert read_output("acks", "record_id", "ack_topic", "message_id") == canonical(
        acks
    )
    deliveries = (
        (message_id, f"u/{user_id}")
        for user_id, *_, message_id in get_expected_events("messages/add")
    )
    assert read_output("deliveries", "message_id", "topic") == canonical(deliveries)
    chat_events = (
        (user_id, action, message_id)
        for user_id, _, _, action, message_id in get_expected_events(
            "chats/add", "chats/update"
        )
    )
    assert read_output("chat_events", "user_id", "action", "message_id") == canonical(
        chat_events
    )
    push_requests = read_output("push_requests", "message_id", "user_ids", "alert")
    alerts = (
        (message_id, int(user_id), alert)
        for message_id, user_ids, alert in push_requests
        for user_id in user_ids.split(",")
    )
    assert read_output("alerts", "message_id", "user_id", "alert") == canonical(alerts)
    file_message_ids = [
        (message_id,)
        for message_id, content_type in read_output(
            "messages", "message_id", "content_type"
        )
        if content_type == 4
    ]
    assert (
        sorted(
            read_output("attachments", "carrier_id")
            + read_output("broken_attachments", "carrier_id")
        )
        == file_message_ids
    )


def test_stream_matches_sequential_reference_model(spark, tables, tmp_path):
    expected = compute_expected_result(tables)
    assert_rows(
        queries.message_transfer_stream(spark, tables, str(tmp_path)),
        expected.chat_rows(),
    )
    assert_outputs_match(spark, f"{tmp_path}/output", expected)


def test_batch_replays_and_redeliveries_are_idempotent(spark, office_dir, tmp_path):
    target = StreamTarget.under(spark, str(tmp_path))
    initial_dfs = (
        read_table(spark, office_dir, name)
        for name in ("principals", "messages", "chats")
    )
    service = ChatService(*initial_dfs, target, snapshot_every=1)
    records_df = read_table(spark, office_dir, "queue_records")
    service.process_batch(records_df.filter("record_id <= 5"), 0)
    for _ in range(2):
        service.process_batch(records_df.filter("record_id >= 4"), 1)

    def read_output(name, *columns):
        return collect_sorted_rows(
            spark.read.parquet(f"{target.output_dir}/{name}"), *columns
        )

    expected = compute_expected_result(office_dir)
    assert collect_sorted_rows(
        service.chats(), "source_id", "target_id", "status", "unread"
    ) == canonical(expected.chat_rows())
    assert_outputs_match(spark, target.output_dir, expected)
    assert read_output("messages", "record_id", "message_id") == list(
        zip([1, 2, 5, 6, 7, 9, 10], range(101, 108))
    )
    assert read_output("attachments", "carrier_id", "file_meta") == [
        (103, '{"name":"plan.txt","createdAt":"1709294395000"}')
    ]
    assert read_output("counters", "message_id", "sync_version") == [(104, 3), (108, 4)]
    assert read_output("feedback", "message_id", "created_by_id") == [(107, CAT)]
    assert read_output("alerts", "message_id", "user_id", "alert") == [
        (101, BOB, ""),
        (103, BOB, "Ann：[文件]"),
        (104, CAT, "Team：hi"),
        (105, ANN, "Bob(Team)：hi"),
        (105, BOB, ""),
        (105, CAT, "Bob(Team)：hi"),
        (106, CAT, "：hi"),
    ]
    assert read_output(
        "push_requests", "message_id", "user_ids", "alert", "notify_id", "properties"
    ) == [
        (101, "2", "", None, None),
        (103, "2", "Ann：[文件]", ANN, '{"type":"0","id":"1"}'),
        (104, "3", "Team：hi", TEAM, '{"type":"0","id":"10"}'),
        (105, "1,3", "Bob(Team)：hi", TEAM, '{"type":"0","id":"10"}'),
        (105, "2", "", None, None),
        (106, "3", "：hi", CAT, '{"type":"0","id":"3"}'),
    ]


def test_rows_read_by_small_batch_do_not_scale_with_history_size(
    spark, office_dir, tmp_path
):
    def measure_rows_read(history_size):
        work_dir = f"{tmp_path}/{history_size}"
        principals_df, chats_df, messages_df, _ = (
            read_table(spark, office_dir, name) for name in OFFICE_TABLES
        )
        id_columns = {
            "message_id": F.col("id"),
            "uuid": F.md5(F.col("id").cast("string")),
        }
        ids_df = spark.range(1000, 1000 + history_size).hint("broadcast")
        history_df = write_table(
            messages_df.union(
                messages_df.join(ids_df).withColumns(id_columns).drop("id")
            ),
            f"{work_dir}/messages",
        )
        extra_chats_df = (
            chats_df.limit(1)
            .join(ids_df)
            .withColumn("target_id", F.xxhash64("id"))
            .drop("id")
        )
        target = StreamTarget.under(spark, work_dir)
        service = ChatService(
            principals_df,
            history_df,
            write_table(chats_df.union(extra_chats_df), f"{work_dir}/chats"),
            target,
        )
        service.process_batch(
            table(spark, [request(1, ANN, TEAM, "a")], SCHEMAS["queue_records"]), 0
        )

        batch = [
            request(2, ANN, BOB, "old"),
            request(3, BOB, TEAM, "a"),
            request(4, BOB, TEAM, "c", 4, "{broken"),
        ]
        with recorded(spark) as metrics:
            service.process_batch(table(spark, batch, SCHEMAS["queue_records"]), 1)
        acks_df = target.table("acks").read("record_id bigint, message_id bigint", [1])
        assert collect_sorted_rows(acks_df, "record_id", "message_id") == [
            (2, 100),
            (3, 1000 + history_size),
            (4, 1001 + history_size),
        ]
        assert_rows(
            target.table("broken_attachments").read("carrier_id bigint"),
            [(1001 + history_size, 1)],
        )
        return metrics.rows_read

    baseline_rows_read = measure_rows_read(20_000)
    scaled_rows_read = measure_rows_read(200_000)
    assert (
        0 < baseline_rows_read < 10_000 and scaled_rows_read < 1.5 * baseline_rows_read
    )


@pytest.mark.parametrize(("days", "is_new"), [(1, True), (3, False)])
def test_resends_are_deduplicated_only_within_window(
    spark, office_dir, tmp_path, days, is_new
):
    target = StreamTarget.under(spark, str(tmp_path))
    initial_dfs = (
        read_table(spark, office_dir, name)
        for name in ("principals", "messages", "chats")
    )
    resend_df = table(spark, [request(0, ANN, BOB, "old")], SCHEMAS["queue_records"])
    delayed_resend_df = resend_df.withColumn(
        "produced_at", F.col("produced_at") + timedelta(days=2)
    )
    ChatService(*initial_dfs, target, resend_window=timedelta(days=days)).process_batch(
        delayed_resend_df, 0
    )
    assert_rows(
        target.table("acks").read("is_new boolean, message_id bigint"),
        [(is_new, 100 + is_new, 0)],
    )


def test_event_feed_matches_sequential_reference_model(spark, tables):
    feed_df = queries.user_event_feed(spark, tables)
    assert_scalable_plan(feed_df)
    assert_rows(feed_df.drop("payload"), compute_expected_result(tables).feed_rows())


def test_event_feed_payloads(spark, office_dir):
    feed_df = queries.user_event_feed(spark, office_dir).filter(F.col("user_id") == ANN)
    ack, chat_update, message = (
        json.loads(payload)
        for _, payload in collect_sorted_rows(feed_df, "position", "payload")[:3]
    )
    assert ack == {
        "action": "messages/ack",
        "content": {"uuid": "a", "id": "101", "createdAt": "1709294399000"},
    }
    assert (
        chat_update["action"],
        chat_update["content"]["unread"],
        chat_update["content"]["status"],
    ) == ("chats/update", "4", "0")
    assert (
        message["content"].items()
        >= {"id": "101", "targetType": "1", "content": '{"text":"hi"}'}.items()
    )


def test_storing_messages_is_idempotent(spark, office_dir, tmp_path):
    first_result = collect_sorted_rows(
        queries.message_store_ack(spark, office_dir, str(tmp_path))
    )
    assert (
        collect_sorted_rows(queries.message_store_ack(spark, office_dir, str(tmp_path)))
        == first_result
    )
    assert spark.read.parquet(f"{tmp_path}/messages").count() == 7


def test_messages_from_non_members_are_reported_as_undelivered(spark, tmp_path):
    data_dir = sample_dir("sf0.001")
    queries.group_chats_merge(spark, data_dir, str(tmp_path))
    memberships = {
        (row["source_id"], row["target_id"])
        for row in read_rows_as_dicts(data_dir, "chats")
        if row["status"] != 3
    }
    group_messages = (
        row
        for row in read_rows_as_dicts(data_dir, "messages")
        if row["target_type"] in (1, 11)
    )
    expected = [
        (row["message_id"],)
        for row in group_messages
        if (row["source_id"], row["target_id"]) not in memberships
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/undelivered").select("message_id"), expected
    )


def test_large_push_requests_are_chunked_without_losing_users(spark):
    requests_df = queries.alert_push_requests(
        spark, sample_dir("sf0.001"), users_per_request=3
    )
    request_rows = requests_df.withColumn(
        "users", F.split("user_ids", ",").cast("array<bigint>")
    ).collect()
    assert max(len(row.users) for row in request_rows) == 3
    exploded_rows = [
        (row.message_id, user_id, row.alert)
        for row in request_rows
        for user_id in row.users
    ]
    assert_rows(queries.message_alerts(spark, sample_dir("sf0.001")), exploded_rows)


def test_late_recalls_are_reported_as_rejected(spark, data_dir, tmp_path):
    queries.message_recall(spark, data_dir, str(tmp_path))
    rejected_recalls = spark.read.parquet(
        f"{tmp_path}/recalls/verdict=rejected"
    ).collect()
    assert rejected_recalls and all(
        row.produced_at - row.created_at > timedelta(minutes=5)
        for row in rejected_recalls
    )


def test_sync_pagination_keeps_tied_versions_on_same_page(spark):
    versions = [1, 2, 3, 3, 4]
    chats_df = table(
        spark,
        [
            make_chat_row(ANN, target_id, version=version)
            for target_id, version in enumerate(versions)
        ],
        SCHEMAS["chats"],
    )

    def get_page_after(cursor):
        cursors_df = table(spark, [(ANN, cursor)], "user_id bigint, cursor bigint")
        return collect_sorted_rows(
            changes_since(chats_df, cursors_df, page_size=2),
            "sync_version",
            "next_version",
            "last_page",
        )

    assert get_page_after(1) == [(2, 3, False), (3, 3, False), (3, 3, False)]
    assert get_page_after(3) == [(4, 4, True)]
    assert get_page_after(4) == []


def test_devices_are_synced_from_a_stored_cursor_table(spark, office_dir, tmp_path):
    table(spark, [(BOB, 1)], "user_id bigint, cursor bigint").write.parquet(
        f"{tmp_path}/cursors"
    )
    assert collect_sorted_rows(
        sync_devices(spark, office_dir, f"{tmp_path}/cursors"), "user_id", "target_id"
    ) == [(ANN, TEAM)]


def test_message_encryption_round_trip(spark, tables):
    messages_by_id = {
        row["message_id"]: row for row in read_rows_as_dicts(tables, "messages")
    }
    result = queries.message_encrypt(spark, tables).collect()
    assert sorted(row.message_id for row in result) == sorted(messages_by_id)
    for row in result:
        message = messages_by_id[row.message_id]
        assert row.restored == message["content"]
        assert row.protected == (
            message["content"] is not None and message["tenant_id"] is not None
        )
        if row.protected:
            assert row.key_index == message["source_id"]
            assert (
                base64.b64decode(row.stored, validate=True)
                != message["content"].encode()
            )
        else:
            assert (row.key_index, row.stored) == (None, message["content"])


def test_only_allowed_tenants_are_encrypted(spark, office_dir):
    assert collect_sorted_rows(
        queries.message_encrypt(spark, office_dir, tenants=[6]), "protected", "stored"
    ) == [(False, "{}")]


def test_encryption_keys_are_reused_and_scoped_to_owner(spark, tmp_path):
    plaintext_df = table(
        spark, [(1, ""), (2, "秘密" * 100)], "key_index bigint, text string"
    )
    path = str(tmp_path / "keys")
    [first_key] = collect_sorted_rows(
        encryption.get_or_create_keys(plaintext_df.limit(1), path)
    )
    keys_df = encryption.get_or_create_keys(plaintext_df, path)
    assert (
        collect_sorted_rows(keys_df)[0] == first_key
        and keys_df.select("secret_key").distinct().count() == keys_df.count() == 2
    )

    encrypted_df = encryption.encrypt_columns(
        plaintext_df, "key_index", ["text"], keys_df
    )
    assert_rows(
        encryption.decrypt_columns(encrypted_df, "key_index", ["text"], keys_df),
        plaintext_df.collect(),
    )
    wrong_key_df = encrypted_df.withColumn("key_index", 3 - F.col("key_index"))
    assert_rows(
        encryption.decrypt_columns(wrong_key_df, "key_index", ["text"], keys_df),
        [(1, None), (2, None)],
    )
    with pytest.raises(SparkRuntimeException, match="no key for owner 2"):
        encryption.encrypt_columns(
            plaintext_df, "key_index", ["text"], keys_df.filter("key_index = 1")
        ).collect()
