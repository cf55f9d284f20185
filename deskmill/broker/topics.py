"""Subscribe to, publish to and archive topics. Records use the ``queue_records`` schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskmill.broker import kafka
from deskmill.functions.times import epoch_millis
from deskmill.operators.joins import lookup
from deskmill.operators.json_fields import Field, with_json_fields
from deskmill.operators.numbering import with_row_numbers
from deskmill.plans.execution import run_concurrently
from deskmill.plans.workspace import materialize
from deskmill.sources.tables import (
    SCHEMAS,
    ValidationResult,
    append_new_rows,
    as_struct,
    read_or_empty,
    stream_table,
)
from deskmill.streaming.batches import StreamTarget

RECORD_SCHEMA = SCHEMAS["queue_records"]
RECORDS_TABLE = "records"
REJECTED_TABLE = "rejected"
# Kafka record ids are only unique within a topic, so the key must include the topic.
RECORD_KEY = ["topic", "record_id"]


def subscribe(
    spark: SparkSession,
    source: str,
    topics: Sequence[str] = (),
    tags: Sequence[str] = (),
    max_intake: int | None = None,
) -> DataFrame:
    """Stream records from the start of the source, optionally filtered by topic and tag.

    ``source`` is a Parquet directory or ``kafka://host:port``. ``max_intake`` caps the micro-batch size,
    in bytes for a directory or in records for Kafka. Remaining data is deferred to later batches.
    """
    if source.startswith(kafka.SCHEME):
        records = kafka.read_records(spark, source, topics, max_intake)
    else:
        records = stream_table(spark, source, RECORD_SCHEMA, max_intake)
    for column, allowed_values in (("topic", topics), ("tag", tags)):
        if allowed_values:
            records = records.filter(F.col(column).isin(list(allowed_values)))
    return records


def subscribe_to_lines(spark: SparkSession, source: str, topic: str) -> DataFrame:
    """Stream (produced_at, line) rows from a topic of text lines, skipping null bodies."""
    return (
        subscribe(spark, source, [topic])
        .select("produced_at", F.col("body").alias("line"))
        .dropna(subset="line")
    )


def topic_records(records: DataFrame, topic: str, *columns: str) -> DataFrame:
    """Select ``record_id``, ``body`` and any extra columns for a topic, deduplicating redelivered records."""
    return (
        records.filter(F.col("topic") == topic)
        .select("record_id", *columns, "body")
        .distinct()
    )


def start_consumer(
    records: DataFrame, fields: Mapping[str, Field], target: StreamTarget
) -> StreamingQuery:
    """Leniently parse each record's JSON once into the ``records`` table; undecodable ones also go to ``rejected``.

    Redeliveries are deduplicated against the stored ids, so they can arrive arbitrarily late.
    """
    table = target.table(RECORDS_TABLE)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_records = table.without_known(
            batch.select("record_id", "msg_key", "body"), batch_id, "record_id"
        ).distinct()
        decoded = with_json_fields(new_records, "body", fields, lenient=True)
        committed = table.commit(
            decoded.withColumn("body", F.when(~F.col("decoded"), F.col("body"))),
            batch_id,
        )
        target.table(REJECTED_TABLE).commit(
            committed.filter(~F.col("decoded")).select(*new_records.columns), batch_id
        )

    return target.start(records, process_batch)


def start_archive(
    records: DataFrame, target: StreamTarget, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Write records unchanged to Parquet using Spark's exactly-once file sink."""
    return (
        target.writer(records)
        .format("parquet")
        .partitionBy(*partition_by)
        .start(target.output_dir)
    )


def encode_records(
    df: DataFrame, topic: str, record_id: str, key: str, time: str
) -> DataFrame:
    """Serialize rows as records whose JSON body holds the non-null columns, with ``time`` as ``sys_timestamp``."""
    payload_cols = (name for name in df.columns if name != time)
    body = F.struct(
        epoch_millis(time).cast("string").alias("sys_timestamp"), *payload_cols
    )
    return df.select(
        F.col(record_id).alias("record_id"),
        F.col(time).alias("produced_at"),
        F.lit(topic).alias("topic"),
        F.col(key).cast("string").alias("msg_key"),
        F.to_json(body, {"ignoreNullFields": "true"}).alias("body"),
    )


def is_publishable() -> Column:
    """Return a predicate for records with a non-empty topic and key."""
    return F.coalesce((F.col("topic") != "") & (F.col("msg_key") != ""), F.lit(False))


def publish(
    records: DataFrame, output_dir: str, num_partitions: int = 8
) -> ValidationResult:
    """Append records to the partitioned ``log`` table, and those missing a topic or key to ``rejected``.

    Keys are hashed to a ``partition_no``. Within a partition, ``offset_no`` continues from the log end offset in
    ``record_id`` order. Records already in the log are skipped. Returns both tables.
    """
    spark = records.sparkSession
    log_path = f"{output_dir}/log"
    partition_cols = ["topic", "partition_no"]
    partitioned = records.withColumn(
        "partition_no", F.pmod(F.xxhash64("msg_key"), F.lit(num_partitions)).cast("int")
    )
    schema = as_struct(f"{partitioned.schema.toDDL()}, offset_no bigint")
    log = read_or_empty(spark, log_path, schema)

    def append_to_log() -> None:
        log_tail = log.filter(
            F.col("record_id") >= records.agg(F.min("record_id")).scalar()
        )
        new_records = materialize(
            partitioned.filter(is_publishable())
            .distinct()
            .join(log_tail, RECORD_KEY, "left_anti")
        )
        end_offsets = log.groupBy(*partition_cols).agg(
            (F.max("offset_no") + 1).alias("_end")
        )
        numbered = lookup(
            with_row_numbers(
                new_records, ["record_id"], partition_cols, "offset_no", start=0
            ),
            end_offsets,
            partition_cols,
        )
        to_append = numbered.withColumn(
            "offset_no", F.col("offset_no") + F.coalesce("_end", F.lit(0))
        ).drop("_end")
        to_append.sortWithinPartitions(*partition_cols, "offset_no").write.mode(
            "append"
        ).partitionBy(*partition_cols).parquet(log_path)

    def append_rejected() -> DataFrame:
        return append_new_rows(
            records.filter(~is_publishable()).distinct(),
            f"{output_dir}/{REJECTED_TABLE}",
            *RECORD_KEY,
        )

    _, rejected = run_concurrently(spark, append_to_log, append_rejected)
    return ValidationResult(
        read_or_empty(spark, log_path, schema).select(*schema.names), rejected
    )


def start_publisher(
    records: DataFrame,
    target: StreamTarget,
    num_partitions: int = 8,
    address: str | None = None,
) -> StreamingQuery:
    """Write each micro-batch to the log with `publish`, or to the Kafka cluster at ``address`` if given."""

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if address is None:
            publish(batch, target.output_dir, num_partitions)
        else:
            target.table(REJECTED_TABLE).commit(
                batch.filter(~is_publishable()), batch_id
            )
            kafka.write_records(batch.filter(is_publishable()), address)

    return target.start(records, publish_batch)
