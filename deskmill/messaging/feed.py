"""Build the ordered event feed that each user's devices receive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.directory.principals import NO_PRINCIPAL
from deskmill.messaging import delivery, events, model
from deskmill.messaging.transfer import chat_events
from deskmill.operators.joins import lookup
from deskmill.operators.numbering import with_row_numbers
from deskmill.plans.workspace import materialize

# Sort order of events within a request. A self-addressed message is delivered twice.
ACKNOWLEDGED, CHAT_ANNOUNCED, RECEIVED, ECHOED = range(4)


def build_event_feed(
    requests_with_ids: DataFrame,
    deliveries_df: DataFrame,
    changed_chats: DataFrame,
    scratch_dir: str | None = None,
) -> DataFrame:
    """Number each user's events in request order: the acknowledgement, any chat event, then the message.

    Message payloads are joined in after the row numbers are assigned.
    """
    messages = requests_with_ids.filter("is_new")
    record_ids = messages.select("message_id", "record_id")
    acks = requests_with_ids.select(
        F.col("source_id").alias("user_id"),
        "message_id",
        F.lit(model.MESSAGES_ACK).alias("action"),
        events.ack_event().alias("payload"),
        F.lit(ACKNOWLEDGED).alias("step"),
        "record_id",
    )
    delivery_events = deliveries_df.filter(F.col("user_id") != NO_PRINCIPAL).select(
        "user_id",
        "message_id",
        F.lit(model.MESSAGES_ADD).alias("action"),
        F.lit(None).cast("string").alias("payload"),
        F.when(F.col("role") == delivery.RECIPIENT, RECEIVED)
        .otherwise(ECHOED)
        .alias("step"),
    )
    derived_events = (
        chat_events(changed_chats)
        .withColumn("step", F.lit(CHAT_ANNOUNCED))
        .unionByName(delivery_events)
    )
    all_events = materialize(
        acks.unionByName(lookup(derived_events, record_ids, ["message_id"], "inner")),
        scratch_dir,
    )
    numbered_events = with_row_numbers(all_events, ["record_id", "step"], ["user_id"])
    payloads = messages.select(
        "message_id", events.message_event().alias("message_payload")
    )
    return lookup(numbered_events, payloads, ["message_id"]).select(
        "user_id",
        "position",
        "record_id",
        "action",
        "message_id",
        F.coalesce("payload", "message_payload").alias("payload"),
    )
