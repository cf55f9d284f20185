"""Schemas and readers for the service's Parquet tables, and writers for job output.

The writers never overwrite or delete data: they either require a new path or append.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskmill.sources import filesystem

SCHEMAS = {
    "principals": (
        "principal_id bigint, tenant_id bigint, principal_type int, status int, fullname string, "
        "mobile string, parent_id bigint, created_at timestamp_ntz"
    ),
    "chats": (
        "source_id bigint, target_id bigint, tenant_id bigint, target_type int, pinned boolean, "
        "notify boolean, blocked boolean, status int, unread int, sync_version bigint, "
        "created_time timestamp_ntz, update_time timestamp_ntz"
    ),
    "messages": (
        "message_id bigint, uuid string, tenant_id bigint, source_id bigint, target_id bigint, "
        "target_type int, content_type int, content string, created_at timestamp_ntz"
    ),
    "queue_records": (
        "record_id bigint, produced_at timestamp_ntz, topic string, tag string, msg_key string, "
        "exchange_name string, routing_key string, body string"
    ),
    "queue_bindings": "exchange_name string, exchange_type string, queue_name string, binding_key string",
    "access_log": "line_id bigint, received_at timestamp_ntz, line string",
    "data_files": "line_id bigint, kind string, file_path string, line_no int, line string",
    "articles": (
        "article_id bigint, title string, content string, lang string, tags array<string>, label int, "
        "view_count bigint, published_at timestamp_ntz"
    ),
    "ratings": "user_id bigint, item_id bigint, rating double, rated_at timestamp_ntz",
    "labelled_points": (
        "point_id bigint, features array<double>, country string, hour_of_day int, clicked int, "
        "segment int, amount double"
    ),
    "activities": (
        "activity_id bigint, instance_id bigint, definition_key string, definition_version int, kind string, "
        "activity_name string, assignee_id bigint, start_time timestamp_ntz, end_time timestamp_ntz"
    ),
    "workflow_changes": (
        "change_id bigint, changed_at timestamp_ntz, instance_id bigint, task_id bigint, change_type string, "
        "user_id bigint, group_id bigint, var_name string, var_type string, var_value string"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
}

# Spark's default minimum split size, and the smallest input that justifies the overhead of a task.
MIN_SPLIT_BYTES = 4 * 1024 * 1024
MIN_TASK_BYTES = 256 * 1024


class ValidationResult(NamedTuple):
    """The rows that passed validation and the rows that were rejected."""

    accepted: DataFrame
    rejected: DataFrame


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    Set ``spread`` for jobs with expensive per-row work. It repartitions a single-file table that Spark
    would otherwise read with fewer tasks than there are cores, and has no effect on other tables.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    files = df.inputFiles() if spread else []
    if len(files) != 1:
        return df
    file = unquote(files[0])
    size = filesystem.get_size_bytes(spark, file)
    target_partitions = min(
        spark.sparkContext.defaultParallelism, math.ceil(size / MIN_TASK_BYTES)
    )
    num_splits = min(
        math.ceil(size / MIN_SPLIT_BYTES), filesystem.count_row_groups(spark, file)
    )
    return (
        df.repartition(target_partitions, df.columns[0])
        if 2 * num_splits <= target_partitions
        else df
    )


def stream_table(
    spark: SparkSession,
    directory: str,
    schema: StructType | str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory recursively, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(directory)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_validated(
    df: DataFrame, is_valid: Column, path: str, partition_by: Sequence[str] = ()
) -> ValidationResult:
    """Write the rows that satisfy ``is_valid`` to ``verdict=accepted`` and all others to ``verdict=rejected``.

    Both are partitions of one table, so the input is read and parsed only once.
    """
    status = F.when(is_valid, "accepted").otherwise("rejected")
    table = write_table(
        df.withColumn("verdict", status), path, ["verdict", *partition_by]
    )
    return ValidationResult(
        *(
            table.filter(F.col("verdict") == name).drop("verdict")
            for name in ValidationResult._fields
        )
    )


def as_struct(schema: StructType | str) -> StructType:
    """Return ``schema`` as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from a few literal rows. Unlike with ``createDataFrame``, the planner knows it is small."""
    fields = as_struct(schema)
    if not rows:
        return empty_table(spark, fields)
    records = (
        F.struct(
            *(
                F.lit(value).cast(field.dataType).alias(field.name)
                for value, field in zip(row, fields)
            )
        )
        for row in rows
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*records)))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from downstream plans."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in as_struct(schema)
    )
    return spark.range(1).select(*null_columns).limit(0)


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if the path does not exist."""
    if not filesystem.exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)


def append_new_rows(df: DataFrame, path: str, *keys: str) -> DataFrame:
    """Idempotently append the rows whose unique ``keys`` are not yet in the table, and return the full table."""
    spark = df.sparkSession
    existing = read_or_empty(spark, path, df.schema)
    df.join(
        existing, [df[key].eqNullSafe(existing[key]) for key in keys], "left_anti"
    ).write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
