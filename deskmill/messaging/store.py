"""Deduplicate and store messages, and build the tables derived from them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.json_values import is_object
from deskmill.functions.times import epoch_millis
from deskmill.messaging.model import (
    FILE,
    has_both_parties,
    is_assistant_message,
    user_topic,
)
from deskmill.operators.joins import lookup
from deskmill.operators.numbering import ROWS_IN_ONE_SLICE, with_running_sums
from deskmill.plans.workspace import materialize
from deskmill.sources.tables import SCHEMAS, append_new_rows, as_struct, read_or_empty

# New messages also store their request's record_id, the only deduplication key for a message without a uuid.
STORED_SCHEMA = f"{SCHEMAS['messages']}, record_id bigint"

# Enum values for the attachment table (carrier type, status) and the feedback table (type).
CARRIER_TYPE_MESSAGE = 0
ATTACHMENT_AVAILABLE, ATTACHMENT_RECALLED = 0, 1
FEEDBACK_TYPE_ASSISTANT = 2

_DEDUP_KEY = ["uuid", "_lone_record"]


def next_message_id(stored: DataFrame) -> Column:
    """Return the highest stored message id plus one (1 for an empty store) as a scalar subquery."""
    return stored.agg(F.coalesce(F.max("message_id"), F.lit(0)) + 1).scalar()


def assign_message_ids(
    admitted: DataFrame,
    stored: DataFrame,
    next_id: Column,
    scratch_dir: str | None = None,
    max_requests: float = math.inf,
) -> DataFrame:
    """Add ``is_new`` and the message's ``message_id`` and ``created_at`` to each admitted request.

    Requests that share a uuid resolve to the same message: the stored one with the lowest id, or a new one
    created from the first request. New messages get sequential ids from ``next_id`` in ``record_id`` order.
    """
    requests = admitted.withColumn(
        "_lone_record", F.when(F.col("uuid").isNull(), F.col("record_id"))
    )
    keyed_stored = stored.withColumn(
        "_lone_record", F.when(F.col("uuid").isNull(), _record_id_or_null(stored))
    )
    stored_matches = lookup(
        keyed_stored, requests.select(*_DEDUP_KEY).distinct(), _DEDUP_KEY, "left_semi"
    )
    candidates = requests.select(*_DEDUP_KEY, "record_id", "produced_at").unionByName(
        stored_matches.select(*_DEDUP_KEY, "message_id", "created_at"),
        allowMissingColumns=True,
    )
    earliest = candidates.groupBy(*_DEDUP_KEY).agg(
        F.min("message_id").alias("message_id"),
        F.when(F.min("message_id").isNull(), F.min("record_id")).alias("_origin"),
        F.coalesce(
            F.min_by("created_at", "message_id"), F.min_by("produced_at", "record_id")
        ).alias("created_at"),
    )
    deduplicated = (
        earliest
        if max_requests <= ROWS_IN_ONE_SLICE
        else materialize(earliest, scratch_dir)
    )
    is_new = F.col("_origin").isNotNull().cast("int")
    numbered = with_running_sums(
        deduplicated, {"_new": is_new}, ["_origin", "message_id"], max_rows=max_requests
    )
    messages = numbered.withColumn(
        "message_id", F.coalesce("message_id", next_id + F.col("_new") - 1)
    )
    return lookup(requests, messages, _DEDUP_KEY, "inner").select(
        *admitted.columns,
        F.col("record_id").eqNullSafe(F.col("_origin")).alias("is_new"),
        "message_id",
        "created_at",
    )


def _record_id_or_null(stored: DataFrame) -> Column:
    return (
        F.col("record_id")
        if "record_id" in stored.columns
        else F.lit(None).cast("bigint")
    )


def select_new_messages(requests_with_ids: DataFrame) -> DataFrame:
    """Select the rows to append to the message store."""
    return requests_with_ids.filter("is_new").select(*as_struct(STORED_SCHEMA).names)


def build_acks(requests_with_ids: DataFrame) -> DataFrame:
    """Build an acknowledgement for each admitted request, including duplicates."""
    return requests_with_ids.select(
        "record_id",
        user_topic("source_id").alias("ack_topic"),
        "uuid",
        "is_new",
        "message_id",
        "created_at",
    )


def store_and_acknowledge(
    admitted: DataFrame, history: DataFrame, store_dir: str
) -> DataFrame:
    """Idempotently append to the ``messages`` and ``acks`` tables, and return the ``acks`` table.

    The message store is the union of ``history`` and the messages already in ``store_dir``.
    """
    path = f"{store_dir}/messages"
    stored = read_or_empty(admitted.sparkSession, path, STORED_SCHEMA).unionByName(
        history, allowMissingColumns=True
    )
    requests_with_ids = materialize(
        assign_message_ids(materialize(admitted), stored, next_message_id(stored))
    )
    # Write messages first so that a message is never acknowledged before it is stored.
    select_new_messages(requests_with_ids).write.mode("append").parquet(path)
    return append_new_rows(
        build_acks(requests_with_ids), f"{store_dir}/acks", "record_id"
    )


def attachments(messages: DataFrame) -> DataFrame:
    """Return one row per file message. ``file_meta`` is its JSON object with ``createdAt`` added, or null if malformed."""
    metadata = F.trim("content")
    created_ms = epoch_millis("created_at")
    separator = F.when(metadata.rlike(r"\A\s*\{\s*\}"), "").otherwise(",")
    created_at_field = F.concat(
        separator, F.lit('"createdAt":"'), created_ms.cast("string"), F.lit('"')
    )
    return messages.filter(F.col("content_type") == FILE).select(
        F.col("message_id").alias("carrier_id"),
        F.lit(CARRIER_TYPE_MESSAGE).alias("carrier_type"),
        "tenant_id",
        "source_id",
        "target_id",
        "target_type",
        F.lit(ATTACHMENT_AVAILABLE).alias("status"),
        created_ms.alias("created_ms"),
        F.when(
            is_object(metadata),
            F.regexp_replace(metadata, F.lit(r"(?=\}\s*\z)"), created_at_field),
        ).alias("file_meta"),
    )


def feedback(messages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one feedback row per message sent to the assistant, with ``passthrough_cols`` appended."""
    return messages.filter(is_assistant_message() & has_both_parties()).select(
        "message_id",
        "tenant_id",
        F.col("source_id").alias("created_by_id"),
        "created_at",
        "content",
        F.lit(FEEDBACK_TYPE_ASSISTANT).alias("feedback_type"),
        *passthrough_cols,
    )
