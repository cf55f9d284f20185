"""Test broker topics and routing. All records, including the corrupted ones, are synthetic."""

import random
from collections import Counter, defaultdict
from datetime import datetime

from pyspark.sql import functions as F

from deskmill import services
from deskmill.broker import kafka, topics
from deskmill.broker.queries import topic_consume_stream, topic_publish
from deskmill.broker.routing import route_records
from deskmill.sources.tables import SCHEMAS
from deskmill.streaming.replay import drain
from tests.support import (
    assert_rows,
    canonical,
    read_rows_as_dicts,
    collect_sorted_rows,
    run_duckdb,
    table,
)

NOON = datetime(2024, 3, 1, 12)


def make_account_record(record_id, body, tag="login"):
    return record_id, NOON, "accounts", tag, "key", None, None, body


def test_topic_wildcards_match_whole_words(spark):
    keys = ["", "a", "a.b", "a.x.b", "ab", "a.b.c"]
    records_df = table(
        spark,
        [(n, "x", key) for n, key in enumerate(keys)],
        "record_id int, exchange_name string, routing_key string",
    )
    expected = {
        "a.*": ["a.b"],
        "a.#": ["a", "a.b", "a.x.b", "a.b.c"],
        "#.b": ["a.b", "a.x.b"],
        "*": ["a", "ab"],
        "#": keys,
    }
    bindings_df = table(
        spark,
        [("x", "topic", pattern, pattern) for pattern in expected],
        SCHEMAS["queue_bindings"],
    )
    keys_by_queue = defaultdict(list)
    for record_id, queue in collect_sorted_rows(
        route_records(records_df, bindings_df), "record_id", "queue_name"
    ):
        keys_by_queue[queue].append(keys[record_id])
    assert keys_by_queue == expected


def matches_topic_pattern(pattern, words):
    if not pattern:
        return not words
    if pattern[0] == "#":
        return any(
            matches_topic_pattern(pattern[1:], words[skip:])
            for skip in range(len(words) + 1)
        )
    return (
        bool(words)
        and pattern[0] in ("*", words[0])
        and matches_topic_pattern(pattern[1:], words[1:])
    )


def test_routing_matches_brute_force_over_all_bindings(spark):
    rng = random.Random(9)
    keys = sorted(
        {
            ".".join(rng.choices(["a", "b", "c+", "", "*", "#"], k=rng.randrange(4)))
            for _ in range(150)
        }
    )
    exchange_types = ["topic", "topic", "direct", "fanout", "headers"]
    bindings = sorted(
        {
            ("x", rng.choice(exchange_types), f"queue {rng.randrange(30)}", key)
            for key in keys * 2
        }
    )

    def matches_binding(exchange_type, binding_key, key):
        word_lists = [text.split(".") if text else [] for text in (binding_key, key)]
        return {
            "fanout": True,
            "direct": binding_key == key,
            "topic": matches_topic_pattern(*word_lists),
        }.get(exchange_type)

    expected = Counter(
        (record_id, queue, "x")
        for record_id, key in enumerate(keys)
        for _, exchange_type, queue, binding_key in bindings
        if matches_binding(exchange_type, binding_key, key)
    )
    rows = [(record_id, "x", key) for record_id, key in enumerate(keys)]
    records_df = table(
        spark, rows, "record_id int, exchange_name string, routing_key string"
    )
    routed_df = route_records(
        records_df, table(spark, bindings, SCHEMAS["queue_bindings"])
    )
    assert_rows(routed_df, [(*route, count) for route, count in expected.items()])


def test_publish_partitions_by_key_and_preserves_order(spark, tables):
    log_rows = topic_publish(spark, tables).collect()
    valid_rows = (
        row
        for row in read_rows_as_dicts(tables, "queue_records")
        if row["topic"] and row["msg_key"]
    )
    expected = {
        (row["record_id"], row["topic"], row["msg_key"], row["body"])
        for row in valid_rows
    }
    assert canonical(row[:4] for row in log_rows) == canonical(expected)

    partition_by_key = {}
    offsets_by_partition = defaultdict(list)
    for row in sorted(log_rows, key=lambda row: row.record_id):
        assert (
            partition_by_key.setdefault(row.msg_key, row.partition_no)
            == row.partition_no
        )
        offsets_by_partition[row.topic, row.partition_no].append(row.offset_no)
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert set(partition_by_key.values()) == set(range(8))


def test_republish_continues_from_last_offset(spark, tmp_path):
    def publish(*rows):
        return topics.publish(
            table(spark, rows, "record_id bigint, topic string, msg_key string"),
            str(tmp_path),
        )

    publish((1, "t", "k"), (2, "t", ""))
    log_df, rejected_df = publish(
        (1, "t", "k"), (2, "t", ""), (3, "t", "k"), (3, "t", "k")
    )
    assert collect_sorted_rows(log_df, "record_id", "offset_no") == [(1, 0), (3, 1)]
    assert_rows(rejected_df, [(2, "t", "")])


def test_record_ids_are_not_deduplicated_across_topics(spark, tmp_path):
    first_batch = [(0, "a", "k"), (1, "a", "")]
    second_batch = [(0, "b", "k"), (1, "b", ""), (1, None, "k")]
    for rows in (first_batch, second_batch, first_batch + second_batch):
        records_df = table(
            spark, rows, "record_id bigint, topic string, msg_key string"
        )
        log_df, rejected_df = topics.publish(records_df, str(tmp_path))
    assert collect_sorted_rows(log_df, "topic", "record_id", "offset_no") == [
        ("a", 0, 0),
        ("b", 0, 0),
    ]
    assert_rows(rejected_df, [(1, "a", ""), (1, "b", ""), (1, None, "k")])


def test_consumer_limits_batch_size_and_skips_redeliveries(spark, tmp_path):
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    lenient_record = make_account_record(
        1, "{sys_timestamp:'5', /* again */ user:{id:'7', name:'a\tb', address:null}}"
    )

    def write_and_consume(*batches):
        for rows in batches:
            table(spark, rows, topics.RECORD_SCHEMA).coalesce(1).write.mode(
                "append"
            ).parquet(input_dir)
        drain(
            services.serve_accounts(
                spark,
                input_dir,
                output_dir,
                str(tmp_path / "checkpoint"),
                tags=["login"],
                max_intake=1,
            )
        )

    write_and_consume(
        [lenient_record, lenient_record, make_account_record(2, "{}", tag="Login")],
        [make_account_record(3, '{"event":')],
    )
    write_and_consume(
        [lenient_record, make_account_record(4, '{"event":"pay","user":{"id":1.5}}')]
    )
    records_df = spark.read.parquet(f"{output_dir}/records")
    assert collect_sorted_rows(
        records_df,
        "record_id",
        "decoded",
        "event",
        "sent_ms",
        "user_id",
        "user_name",
        "batch_id",
    ) == [
        (1, True, None, 5, 7, "a\tb", 0),
        (3, False, None, None, None, None, 1),
        (4, True, "pay", None, None, None, 2),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/rejected"), "record_id", "body"
    ) == [(3, '{"event":')]


def test_consumed_accounts_match_strict_parser_on_valid_json(spark, tables):
    consumed = {
        row.record_id: row for row in topic_consume_stream(spark, tables).collect()
    }
    _, expected = run_duckdb(
        tables,
        """SELECT DISTINCT record_id, msg_key, json_type(doc) = 'OBJECT', doc ->> '$.event',
                  try_cast(doc ->> '$.sys_timestamp' AS BIGINT), try_cast(doc ->> '$.user.id' AS BIGINT),
                  doc ->> '$.user.name', doc ->> '$.user.address.city'
           FROM (SELECT *, try_cast(body AS JSON) AS doc FROM queue_records)
           WHERE topic = 'accounts' AND tag IN ('login', 'update', 'pay')""",
    )
    assert sorted(consumed) == sorted(row[0] for row in expected)
    assert all(consumed[row[0]] == row for row in expected if row[2])


def test_records_round_trip_through_kafka_format(spark):
    record = (
        5 << kafka.PARTITION_BITS | 3,
        NOON,
        "logs",
        "tag",
        "键",
        None,
        "a.b",
        '{"a":1}',
    )
    kafka_df = kafka.to_kafka_format(table(spark, [record], topics.RECORD_SCHEMA))
    broker_metadata = {
        "offset": F.lit(5).cast("bigint"),
        "partition": F.lit(3),
        "timestamp": F.lit(f"{NOON}Z").cast("timestamp"),
    }
    assert_rows(
        kafka.from_kafka_format(kafka_df.withColumns(broker_metadata)), [record]
    )
