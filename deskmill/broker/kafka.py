"""Kafka source and sink for broker records. Reading and writing require Spark's Kafka connector on the classpath."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.times import from_instant

SCHEME = "kafka://"
# Record columns with no native Kafka field are sent as headers.
HEADER_COLUMNS = ("tag", "exchange_name", "routing_key")
PARTITION_BITS = 16


def from_kafka_format(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to records. ``record_id`` is unique per topic and increasing within a partition."""

    def get_header(name: str) -> Column:
        matching = F.filter("headers", lambda header: header["key"] == name)
        return F.try_element_at(matching, F.lit(-1))["value"].cast("string").alias(name)

    tag, exchange_name, routing_key = map(get_header, HEADER_COLUMNS)
    return kafka_df.select(
        (F.shiftleft("offset", PARTITION_BITS) + F.col("partition")).alias("record_id"),
        from_instant("timestamp").alias("produced_at"),
        "topic",
        tag,
        F.col("key").cast("string").alias("msg_key"),
        exchange_name,
        routing_key,
        F.col("value").cast("string").alias("body"),
    )


def to_kafka_format(records: DataFrame) -> DataFrame:
    """Convert records to the Kafka sink schema."""
    headers = (
        F.struct(F.lit(name).alias("key"), F.col(name).cast("binary").alias("value"))
        for name in HEADER_COLUMNS
    )
    return records.select(
        "topic",
        F.col("msg_key").cast("binary").alias("key"),
        F.col("body").cast("binary").alias("value"),
        F.filter(F.array(*headers), lambda header: header["value"].isNotNull()).alias(
            "headers"
        ),
    )


def read_records(
    spark: SparkSession, address: str, topics: Sequence[str], max_records: int | None
) -> DataFrame:
    """Stream the given topics (all topics if empty) from their earliest offsets."""
    options = {
        "kafka.bootstrap.servers": address.removeprefix(SCHEME),
        "startingOffsets": "earliest",
    }
    options |= {"subscribe": ",".join(topics)} if topics else {"subscribePattern": ".*"}
    if max_records:
        options["maxOffsetsPerTrigger"] = str(max_records)
    return from_kafka_format(
        spark.readStream.format("kafka").options(**options, includeHeaders=True).load()
    )


def write_records(records: DataFrame, address: str) -> None:
    """Write records to their topics with at-least-once delivery. Records with the same key go to the same partition."""
    to_kafka_format(records).write.format("kafka").option(
        "kafka.bootstrap.servers", address.removeprefix(SCHEME)
    ).save()
