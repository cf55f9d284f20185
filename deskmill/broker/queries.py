"""Jobs on the captured broker records in the ``queue_records`` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskmill.broker import payloads, topics
from deskmill.broker.push import route_push_requests
from deskmill.broker.routing import route_records
from deskmill.plans.workspace import resolve_output_dir
from deskmill.sources.tables import read_or_empty, read_table, write_validated
from deskmill.streaming.batches import BATCH_ID
from deskmill.streaming.replay import replay_in_order, create_replay_target

MAX_BATCH_BYTES_PER_CORE = 128 * 1024 * 1024


def _read_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return topics.topic_records(read_table(spark, data_dir, "queue_records"), topic)


def queue_archive_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all records into an archive, restarting the query halfway through, and return the archive."""
    target = create_replay_target(spark, output_dir)
    records = read_table(spark, data_dir, "queue_records")
    replay_in_order(
        records,
        "record_id",
        lambda source: topics.start_archive(topics.subscribe(spark, source), target),
    )
    return read_or_empty(spark, target.output_dir, topics.RECORD_SCHEMA)


def topic_consume_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tags: Sequence[str] = ("login", "update", "pay"),
) -> DataFrame:
    """Consume the ``accounts`` topic into typed columns, filtering by tag and limiting the micro-batch size."""
    target = create_replay_target(spark, output_dir)
    max_batch_bytes = spark.sparkContext.defaultParallelism * MAX_BATCH_BYTES_PER_CORE

    def start_query(source: str) -> StreamingQuery:
        accounts = topics.subscribe(spark, source, ["accounts"], tags, max_batch_bytes)
        return topics.start_consumer(accounts, payloads.ACCOUNT_FIELDS, target)

    records = read_table(spark, data_dir, "queue_records").filter(
        F.col("topic") == "accounts"
    )
    replay_in_order(records, "record_id", start_query)
    fields_ddl = ", ".join(
        f"{name} {field.kind}" for name, field in payloads.ACCOUNT_FIELDS.items()
    )
    consumed = target.table(topics.RECORDS_TABLE).read(
        f"record_id bigint, msg_key string, decoded boolean, {fields_ddl}"
    )
    return consumed.drop(BATCH_ID)


def topic_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partitions: int = 8,
) -> DataFrame:
    """Publish every record once to a log partitioned by key, preserving per-key order."""
    records = read_table(spark, data_dir, "queue_records").select(
        "record_id", "topic", "msg_key", "body"
    )
    return topics.publish(
        records, resolve_output_dir(spark, output_dir), partitions
    ).accepted


def directory_records_encode(
    spark: SparkSession, data_dir: str, topic: str = "directory"
) -> DataFrame:
    """Serialize every principal as a broker record keyed by tenant, ready to be published."""
    principals = read_table(spark, data_dir, "principals")
    return topics.encode_records(
        principals, topic, record_id="principal_id", key="tenant_id", time="created_at"
    )


def exchange_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every record to the queues whose bindings match it."""
    return route_records(
        read_table(spark, data_dir, "queue_records"),
        read_table(spark, data_dir, "queue_bindings"),
    )


def typed_payloads_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the ``forms`` topic into a single typed schema, quarantining undecodable records."""
    forms = payloads.decode_forms(_read_topic(spark, data_dir, "forms"))
    result = write_validated(
        forms,
        F.col("family").isNotNull(),
        f"{resolve_output_dir(spark, output_dir)}/forms",
    )
    return result.accepted.drop("body")


def service_logs_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the ``logs`` topic into keyed, flattened entries for the central log."""
    return payloads.normalize_logs(_read_topic(spark, data_dir, "logs"))


def batch_requests_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the ``dispatch`` topic into one normalized row per named call."""
    return payloads.explode_calls(_read_topic(spark, data_dir, "dispatch"))


def push_requests_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid ``push`` topic requests partitioned by queue, and rejected ones with their drop reason."""
    requests = route_push_requests(_read_topic(spark, data_dir, "push"))
    path = f"{resolve_output_dir(spark, output_dir)}/requests"
    return write_validated(
        requests, F.col("drop_reason").isNull(), path, ["queue_name"]
    ).accepted.drop("drop_reason")
