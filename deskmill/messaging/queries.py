"""Chat jobs on the tables ``queue_records``, ``messages``, ``chats`` and ``principals``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.broker.topics import topic_records
from deskmill.functions.times import format_with_millis, descending_time_key, utc_time
from deskmill.messaging import chats as chat_state
from deskmill.messaging import delivery, encryption, model, store
from deskmill.messaging.admission import validate_requests, is_admitted
from deskmill.messaging.events import message_event
from deskmill.messaging.feed import build_event_feed
from deskmill.messaging.recall import apply_recalls, match_recalls
from deskmill.messaging.service import ChatService
from deskmill.messaging.sync import summarize_unread
from deskmill.messaging.transfer import (
    Counters,
    compute_changed_chats,
    materialize_deliveries,
    ingest_requests,
)
from deskmill.operators.relational import in_range, page, paginate_per_group
from deskmill.plans.execution import cached, run_concurrently
from deskmill.plans.workspace import materialize, resolve_output_dir, create_scratch_dir
from deskmill.sources.tables import (
    append_new_rows,
    read_table,
    write_validated,
    write_table,
)
from deskmill.streaming.replay import replay_in_order, create_replay_target


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def _read_requests(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return topic_records(
        read_table(spark, data_dir, "queue_records"), topic, "produced_at"
    )


def message_admit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each send request a route or rejection reason, and quarantine rejected requests with their body."""
    requests = validate_requests(
        _read_requests(spark, data_dir, model.MESSAGES_ADD),
        read_table(spark, data_dir, "principals"),
    )
    accepted, rejected = write_validated(
        requests, is_admitted(), f"{resolve_output_dir(spark, output_dir)}/requests"
    )
    return accepted.unionByName(rejected).select(
        "record_id",
        "source_id",
        "target_id",
        "sender_name",
        "target_name",
        "target_type",
        "outcome",
    )


def message_store_ack(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and store new messages with newly assigned ids, and acknowledge every accepted request."""
    principals, history = _read_tables(spark, data_dir, "principals", "messages")
    accepted = validate_requests(
        _read_requests(spark, data_dir, model.MESSAGES_ADD), principals
    ).filter(is_admitted())
    return store.store_and_acknowledge(
        accepted, history, resolve_output_dir(spark, output_dir)
    )


def message_transfer_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the chat service on all send requests, stopping and resuming halfway, and return the final chat state."""
    target = create_replay_target(spark, output_dir)
    service = ChatService(
        *_read_tables(spark, data_dir, "principals", "messages", "chats"), target
    )
    requests = read_table(spark, data_dir, "queue_records").filter(
        F.col("topic") == model.MESSAGES_ADD
    )
    replay_in_order(requests, "record_id", service.start)
    return service.chats().select(*model.CHAT_KEY, "status", "unread")


def user_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's numbered feed of acknowledgements, chat events and messages from the send requests."""
    principals, history, chats = _read_tables(
        spark, data_dir, "principals", "messages", "chats"
    )
    requests = _read_requests(spark, data_dir, model.MESSAGES_ADD)
    scratch_dir = create_scratch_dir(spark)
    counters = Counters.after(history, chats)
    ingested = ingest_requests(
        requests, principals, history, chats, counters, scratch_dir
    )
    deliveries_df = materialize_deliveries(ingested, scratch_dir)
    return build_event_feed(
        ingested.identified,
        deliveries_df,
        compute_changed_chats(ingested, deliveries_df, principals, counters),
        scratch_dir,
    )


def direct_chats_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the sender's and recipient's chats from the direct messages, and write the merged chat table."""
    chats, messages, principals = _read_tables(
        spark, data_dir, "chats", "messages", "principals"
    )
    merged = chat_state.merge_direct_messages(
        chats, messages.filter(model.is_direct_message()), principals
    )
    written = write_table(
        merged.select(*chats.columns, "event"),
        f"{resolve_output_dir(spark, output_dir)}/chats",
    )
    settings_cols = ["tenant_id", "target_type", "pinned", "notify", "blocked"]
    return written.select(
        *model.CHAT_KEY,
        *settings_cols,
        "status",
        "unread",
        "update_time",
        "sync_version",
        "event",
    )


def group_chats_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update members' chats from the group messages, and write messages from non-members to ``undelivered``."""
    chats, messages = _read_tables(spark, data_dir, "chats", "messages")
    output_path = resolve_output_dir(spark, output_dir)
    merged, _ = run_concurrently(
        spark,
        lambda: write_table(
            chat_state.merge_group_messages(chats, messages), f"{output_path}/chats"
        ),
        lambda: chat_state.find_non_member_messages(chats, messages).write.parquet(
            f"{output_path}/undelivered"
        ),
    )
    return merged.select(
        *model.CHAT_KEY, "status", "unread", "update_time", "sync_version", "event"
    )


def message_fan_out(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fan out every stored message to user topics and write the deliveries."""
    chats, messages = _read_tables(spark, data_dir, "chats", "messages")
    deliveries_df = delivery.to_topics(
        delivery.deliveries(messages, delivery.get_memberships(chats))
    )
    return write_table(
        deliveries_df, f"{resolve_output_dir(spark, output_dir)}/deliveries"
    )


def _load_alert_deliveries(
    spark: SparkSession, data_dir: str, preview_length: int
) -> DataFrame:
    chats, principals = _read_tables(spark, data_dir, "chats", "principals")
    messages = read_table(spark, data_dir, "messages", spread=True)
    members = delivery.get_memberships(chats)
    tile_grids = delivery.busy_groups(messages, members)
    return delivery.build_alert_deliveries(
        delivery.with_names(messages, principals), members, tile_grids, preview_length
    )


def message_alerts(
    spark: SparkSession, data_dir: str, preview_length: int = delivery.PREVIEW_LENGTH
) -> DataFrame:
    """Return the push alert for each stored message and recipient, respecting muted chats."""
    return delivery.to_alerts(_load_alert_deliveries(spark, data_dir, preview_length))


def alert_push_requests(
    spark: SparkSession,
    data_dir: str,
    users_per_request: int = delivery.USERS_PER_REQUEST,
) -> DataFrame:
    """Batch the recipients of each alert into push service requests."""
    pushes = delivery.build_pushes(
        _load_alert_deliveries(spark, data_dir, delivery.PREVIEW_LENGTH)
    )
    return delivery.to_push_requests(materialize(pushes), users_per_request)


def attachments_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append file messages to the attachment table, and quarantine those with malformed metadata."""
    output_path = resolve_output_dir(spark, output_dir)
    has_valid_metadata = F.col("file_meta").isNotNull()
    with cached(
        store.attachments(read_table(spark, data_dir, "messages"))
    ) as attachments:
        table, _ = run_concurrently(
            spark,
            lambda: append_new_rows(
                attachments.filter(has_valid_metadata),
                f"{output_path}/attachments",
                "carrier_id",
            ),
            lambda: append_new_rows(
                attachments.filter(~has_valid_metadata).drop("file_meta"),
                f"{output_path}/rejected",
                "carrier_id",
            ),
        )
    return table


def assistant_feedback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store messages to the assistant as feedback, and write the chat table with the senders' chats upserted."""
    chats, messages, principals = _read_tables(
        spark, data_dir, "chats", "messages", "principals"
    )
    output_path = resolve_output_dir(spark, output_dir)
    assistant_messages = messages.filter(model.is_assistant_message())
    merged = write_table(
        chat_state.merge_direct_messages(chats, assistant_messages, principals).drop(
            "gained"
        ),
        f"{output_path}/chats",
    )
    first_messages = merged.filter(F.col("event") == model.CHATS_ADD).select(
        F.col("first_message_id").alias("message_id"), F.lit(True).alias("chat_added")
    )
    flagged = assistant_messages.join(first_messages, "message_id", "left").fillna(
        {"chat_added": False}
    )
    return append_new_rows(
        store.feedback(flagged, "chat_added"), f"{output_path}/feedback", "message_id"
    )


def message_recall(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply recalls made within five minutes of sending. Late recalls are written to ``recalls`` as rejected rows."""
    messages = read_table(spark, data_dir, "messages")
    output_path = resolve_output_dir(spark, output_dir)
    matched = match_recalls(
        _read_requests(spark, data_dir, model.MESSAGES_SERVICE), messages
    )
    recalls = write_validated(matched, F.col("in_time"), f"{output_path}/recalls")
    updated = write_table(
        apply_recalls(messages, recalls.accepted), f"{output_path}/messages"
    )
    attachment_states = updated.select(
        F.col("message_id").alias("carrier_id"),
        F.col("attachment_status").alias("status"),
    )
    attachment_states.dropna().write.parquet(f"{output_path}/attachment_states")
    return updated.select(
        "message_id", "recalled", "content_type", "content", "attachment_status"
    )


def chat_settings_patch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the partial updates of the topic ``chats/update``, and write the patched chat table."""
    chats, records = _read_tables(spark, data_dir, "chats", "queue_records")
    with cached(
        chat_state.decode_patches(records.filter(F.col("topic") == model.CHATS_UPDATE))
    ) as patches:
        patched = write_table(
            chat_state.patch_settings(chats, patches),
            f"{resolve_output_dir(spark, output_dir)}/chats",
        )
    return patched.select(
        *model.CHAT_KEY, "pinned", "notify", "blocked", "status", "unread"
    )


def unread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's unread message counts by chat type."""
    return summarize_unread(read_table(spark, data_dir, "chats"))


def chats_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live chats that have at least one stored message from their owner."""
    chats, messages = _read_tables(spark, data_dir, "chats", "messages")
    return chat_state.find_live_chats(chats, messages.select(*model.CHAT_KEY))


def message_store_page(
    spark: SparkSession, data_dir: str, offset: int = 100, limit: int = 100
) -> DataFrame:
    """Return one page of stored messages ordered by id, with the overall message count in ``total``."""
    messages = read_table(spark, data_dir, "messages")
    return page(messages, ["message_id"], limit, offset).withColumn(
        "total", messages.agg(F.count("*")).scalar()
    )


def message_owner_pages(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-03-04",
    end: str = "2024-03-25",
    offsets: Sequence[int] = (0, 10),
    page_size: int = 10,
) -> DataFrame:
    """Paginate the messages each owner received from ``start`` (inclusive) to ``end`` (exclusive), newest first."""
    in_period = in_range(
        F.col("created_at"), utc_time(start), utc_time(end), inclusive=(True, False)
    )
    received = (
        read_table(spark, data_dir, "messages")
        .filter(in_period)
        .withColumnRenamed("target_id", "owner_id")
    )
    sort_keys = [descending_time_key("created_at"), F.bitwise_not("message_id")]
    pages = paginate_per_group(received, ["owner_id"], sort_keys, offsets, page_size)
    return pages.select(
        "owner_id", "position", "page_offset", "message_id", "created_at", "total"
    )


def message_events_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export stored messages as client events in JSON Lines format, and return them with formatted timestamps."""
    exported = read_table(spark, data_dir, "messages", spread=True).select(
        "message_id",
        message_event().alias("payload"),
        format_with_millis("created_at").alias("created_text"),
    )
    exported.select("payload").write.text(
        f"{resolve_output_dir(spark, output_dir)}/events"
    )
    return exported


def message_encrypt(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key_table: str | None = None,
    tenants: Sequence[int] | None = None,
) -> DataFrame:
    """Encrypt the messages of ``tenants`` (default: all) with per-sender keys, write the table and read it back.

    ``key_table`` is the path to the keys, which later runs reuse. Store it separately from the messages.
    """
    output_path = resolve_output_dir(spark, output_dir)
    is_allowed_tenant = (
        F.col("tenant_id").isNotNull()
        if tenants is None
        else F.col("tenant_id").isin(list(tenants))
    )
    key_owner = F.when(
        is_allowed_tenant & F.col("content").isNotNull(), F.col("source_id")
    )
    messages = read_table(spark, data_dir, "messages", spread=True).withColumn(
        "key_index", key_owner
    )
    keys = encryption.get_or_create_keys(messages, key_table or f"{output_path}/keys")
    written = write_table(
        encryption.encrypt_columns(messages, "message_id", ["content"], keys),
        f"{output_path}/messages",
    )
    stored = written.select(
        "message_id",
        F.col("key_index").isNotNull().alias("protected"),
        "key_index",
        F.col("content").alias("stored"),
        F.col("content").alias("restored"),
    )
    return encryption.decrypt_columns(stored, "message_id", ["restored"], keys)
