"""Match and apply recall requests for recently sent messages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.messaging.model import FILE, MESSAGES_CANCEL, RECALLED
from deskmill.messaging.store import ATTACHMENT_AVAILABLE, ATTACHMENT_RECALLED
from deskmill.operators.joins import lookup
from deskmill.operators.json_fields import Field, with_json_fields

RECALL_WINDOW = timedelta(minutes=5)
RECALL_FIELDS = {
    "action": Field("action"),
    "message_id": Field("content.id", "bigint"),
    "source_id": Field("content.userId", "bigint"),
}


def match_recalls(
    records: DataFrame, messages: DataFrame, window: timedelta = RECALL_WINDOW
) -> DataFrame:
    """Join recall requests to the sender's own earlier messages, flagging those within ``window`` as ``in_time``."""
    requests = with_json_fields(records, "body", RECALL_FIELDS).filter(
        F.col("action") == MESSAGES_CANCEL
    )
    sent_messages = messages.select("message_id", "source_id", "created_at")
    is_within_window = F.col("produced_at") <= F.col("created_at") + window
    return (
        lookup(requests, sent_messages, ["message_id", "source_id"], "inner")
        .filter(F.col("produced_at") >= F.col("created_at"))
        .select(
            "record_id",
            "message_id",
            "source_id",
            "created_at",
            "produced_at",
            is_within_window.alias("in_time"),
        )
    )


def apply_recalls(messages: DataFrame, recalls: DataFrame) -> DataFrame:
    """Flag ``recalled`` messages, set their content to null, and add ``attachment_status`` for file messages."""
    recalled_ids = (
        recalls.filter("in_time")
        .select("message_id", F.lit(True).alias("recalled"))
        .distinct()
    )
    is_recalled = F.col("recalled").isNotNull()
    attachment_status = F.when(is_recalled, ATTACHMENT_RECALLED).otherwise(
        ATTACHMENT_AVAILABLE
    )
    return messages.join(recalled_ids, "message_id", "left").withColumns(
        {
            "recalled": is_recalled,
            "content_type": F.when(is_recalled, RECALLED).otherwise(
                F.col("content_type")
            ),
            "content": F.when(~is_recalled, F.col("content")),
            "attachment_status": F.when(
                F.col("content_type") == FILE, attachment_status
            ),
        }
    )
