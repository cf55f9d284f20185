"""JSON event payloads sent to clients. Numbers are serialized as strings and null fields are omitted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmill.functions.columns import ColumnOrName, as_column
from deskmill.functions.times import epoch_millis
from deskmill.messaging.model import MESSAGES_ACK, MESSAGES_ADD


def message_event() -> Column:
    """Build the event that delivers a stored message."""
    return _to_event_json(
        F.lit(MESSAGES_ADD),
        uuid="uuid",
        id=_cast_to_string("message_id"),
        tenantId=_cast_to_string("tenant_id"),
        createdAt=_cast_to_string(epoch_millis("created_at")),
        sourceId=_cast_to_string("source_id"),
        targetId=_cast_to_string("target_id"),
        targetType=_cast_to_string("target_type"),
        contentType=_cast_to_string("content_type"),
        content="content",
    )


def ack_event() -> Column:
    """Build the acknowledgement event that gives the sender the stored message's id and timestamp."""
    return _to_event_json(
        F.lit(MESSAGES_ACK),
        uuid="uuid",
        id=_cast_to_string("message_id"),
        createdAt=_cast_to_string(epoch_millis("created_at")),
    )


def chat_event(action: Column, unread: Column) -> Column:
    """Build the event that notifies the owner of a new or reactivated chat."""
    return _to_event_json(
        action,
        sourceId=_cast_to_string("source_id"),
        targetId=_cast_to_string("target_id"),
        tenantId=_cast_to_string("tenant_id"),
        targetType=_cast_to_string("target_type"),
        pinned="pinned",
        notify="notify",
        blocked="blocked",
        unread=_cast_to_string(unread),
        status=_cast_to_string("status"),
        version=_cast_to_string("sync_version"),
        createdTime=_cast_to_string(epoch_millis("created_time")),
    )


def _cast_to_string(column: ColumnOrName) -> Column:
    return as_column(column).cast("string")


def _to_event_json(action: Column, **fields: ColumnOrName) -> Column:
    content = F.struct(
        *(as_column(value).alias(name) for name, value in fields.items())
    )
    return F.to_json(
        F.struct(action.alias("action"), content.alias("content")),
        {"ignoreNullFields": "true"},
    )
