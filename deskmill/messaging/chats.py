"""Update chat rows. Unread count increments are commutative, so each batch is aggregated per chat and merged once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.columns import first_match
from deskmill.messaging import model
from deskmill.messaging.delivery import RECIPIENT, SENDER, direct_deliveries
from deskmill.messaging.model import CHAT_KEY
from deskmill.operators.changes import patch_rows
from deskmill.operators.joins import lookup
from deskmill.operators.json_fields import Field, with_json_fields

# Default settings for new chats.
NEW_CHAT_SETTINGS = {"pinned": False, "notify": True, "blocked": False}
PATCH_FIELDS = {
    "source_id": Field("content.sourceId", "bigint"),
    "target_id": Field("content.targetId", "bigint"),
    "pinned": Field("content.pinned", "boolean"),
    "notify": Field("content.notify", "boolean"),
    "blocked": Field("content.blocked", "boolean"),
    "status": Field("content.status", "int"),
}


def next_version(chats: DataFrame) -> Column:
    """Return a ``sync_version`` one greater than the table's current maximum."""
    return chats.agg(F.coalesce(F.max("sync_version"), F.lit(0)) + 1).scalar()


def find_live_chats(chats: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the live chats that match a row in ``keys``, which contains one or both key columns."""
    return lookup(
        chats.filter(model.is_live()), keys.distinct(), keys.columns, "left_semi"
    )


def aggregate_chat_updates(
    deliveries: DataFrame, latest_by: str = "created_at"
) -> DataFrame:
    """Aggregate deliveries into one update per chat. The latest message by ``latest_by`` sets the update time."""
    first_sent_id = F.min(
        F.when(
            model.is_group_message() & (F.col("role") == SENDER), F.col("message_id")
        )
    )
    return deliveries.groupBy(
        F.col("user_id").alias("source_id"), F.col("peer_id").alias("target_id")
    ).agg(
        F.count_if(F.col("role") == RECIPIENT).alias("gained"),
        F.min("message_id").alias("first_message_id"),
        F.min_by("created_at", "message_id").alias("first_at"),
        F.max_by("created_at", latest_by).alias("last_at"),
        first_sent_id.eqNullSafe(F.min("message_id")).alias("owner_posted_first"),
    )


def apply_chat_updates(
    chats: DataFrame, updates: DataFrame, principals: DataFrame, version: Column
) -> DataFrame:
    """Upsert the output of `aggregate_chat_updates` into ``chats`` and return all chats.

    Adds ``event``, ``first_message_id`` and ``gained`` for the updated chats. An update to a missing or removed
    chat initialises it with default settings and its target's tenant and type.
    """
    peers = principals.select("principal_id", "tenant_id", "principal_type")
    enriched = lookup(
        updates, peers.toDF("target_id", "peer_tenant", "peer_type"), ["target_id"]
    )
    has_update = F.col("gained").isNotNull()
    is_new = has_update & ~F.coalesce(model.is_live(), F.lit(False))
    defaults = {
        "tenant_id": F.col("peer_tenant"),
        "target_type": F.col("peer_type"),
        "unread": 0,
        "created_time": F.col("first_at"),
        **NEW_CHAT_SETTINGS,
    }
    event = first_match(
        [(is_new, model.CHATS_ADD), (_is_revived_by_owner(), model.CHATS_UPDATE)]
    )
    merged = chats.join(enriched, CHAT_KEY, "full").withColumns(
        _conditional_updates(is_new, defaults) | {"event": event}
    )
    return _bump_sync_version(merged, has_update, version).select(
        *chats.columns, "event", "first_message_id", "gained"
    )


def merge_direct_messages(
    chats: DataFrame, messages: DataFrame, principals: DataFrame
) -> DataFrame:
    """Merge direct messages and messages to the assistant into ``chats`` using `apply_chat_updates`."""
    updates = aggregate_chat_updates(
        direct_deliveries(messages.filter(model.has_both_parties()))
    )
    return apply_chat_updates(chats, updates, principals, next_version(chats))


def merge_group_messages(chats: DataFrame, messages: DataFrame) -> DataFrame:
    """Merge group messages sent by members into ``chats`` and return all chats with an ``event`` column.

    A member's unread count grows by the group total minus their own messages, avoiding a message-by-member fan-out.
    """
    sender_stats = (
        messages.filter(model.is_group_message())
        .groupBy(*CHAT_KEY)
        .agg(
            F.count("*").alias("sent"),
            F.min("message_id").alias("first_sent"),
            F.max("created_at").alias("sent_at"),
        )
        .join(chats.filter(model.is_live()), CHAT_KEY, "left_semi")
    )
    group_stats = sender_stats.groupBy("target_id").agg(
        F.sum("sent").alias("posted"),
        F.min("first_sent").alias("first_posted"),
        F.max("sent_at").alias("last_at"),
    )
    joined = lookup(
        chats.join(sender_stats, CHAT_KEY, "left"), group_stats, ["target_id"]
    ).withColumns(
        {
            "gained": F.col("posted") - F.coalesce("sent", F.lit(0)),
            "owner_posted_first": F.col("first_sent") == F.col("first_posted"),
        }
    )
    with_events = joined.withColumn(
        "event", F.when(_is_revived_by_owner(), model.CHATS_UPDATE)
    )
    has_update = model.is_live() & F.col("posted").isNotNull()
    return _bump_sync_version(with_events, has_update, next_version(chats)).select(
        *chats.columns, "event"
    )


def find_non_member_messages(chats: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the group messages that are not delivered because the sender is not a member."""
    members = chats.filter(model.is_live()).select(*CHAT_KEY)
    return lookup(
        messages.filter(model.is_group_message()), members, CHAT_KEY, "left_anti"
    )


def decode_patches(records: DataFrame) -> DataFrame:
    """Parse the chat key and settings from each (record_id, body) row. ``unread`` cannot be patched."""
    return (
        with_json_fields(records, "body", PATCH_FIELDS)
        .select("record_id", *PATCH_FIELDS)
        .dropna(subset=CHAT_KEY)
    )


def patch_settings(chats: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply the patches in ``record_id`` order and return all chats. Patches to removed chats are ignored."""
    return patch_rows(
        chats, patches, CHAT_KEY, "record_id", frozen=F.col("status") == model.REMOVED
    )


def _is_revived_by_owner() -> Column:
    return (F.col("status") == model.HIDDEN) & F.col("owner_posted_first")


def _bump_sync_version(
    chats: DataFrame, has_update: Column, version: Column
) -> DataFrame:
    changes = {
        "status": model.NORMAL,
        "unread": F.col("unread") + F.col("gained"),
        "update_time": F.col("last_at"),
        "sync_version": version,
    }
    return chats.withColumns(_conditional_updates(has_update, changes))


def _conditional_updates(
    condition: Column, values: dict[str, object]
) -> dict[str, Column]:
    return {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, value in values.items()
    }
