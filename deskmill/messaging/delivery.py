"""Fan out messages to users and build their push notifications.

A delivery is a message row with ``user_id``, the ``peer_id`` of the chat in which that user sees it,
and the user's ``role``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.directory.principals import NO_PRINCIPAL
from deskmill.functions.columns import translate_values
from deskmill.messaging import model
from deskmill.operators.joins import fan_out, lookup, compute_tile_grids
from deskmill.operators.json_fields import Field, with_json_fields
from deskmill.operators.numbering import with_row_numbers

SENDER, RECIPIENT = "sender", "recipient"

# Static alert text: media placeholders, the invitation template, and the separator after the sender's name.
MEDIA_PREVIEWS = {
    model.IMAGE: "[图片]",
    model.AUDIO: "[语音]",
    model.FILE: "[文件]",
    model.POSITION: "[位置]",
}
INVITATION_PREVIEW = "“%s”群组邀请"
NAME_SEPARATOR = "："
PREVIEW_LENGTH = 30
USERS_PER_REQUEST = 1000
# Type code of a push notification that opens a chat.
OPENS_CHAT = "0"


def get_memberships(chats: DataFrame) -> DataFrame:
    """Return (target_id, user_id, muted, since) for each live chat.

    ``since`` is the id of the message after which the membership takes effect, or null if it always applies.
    """
    return chats.filter(model.is_live()).select(
        "target_id",
        F.col("source_id").alias("user_id"),
        F.col("notify").eqNullSafe(False).alias("muted"),
        F.lit(None).cast("bigint").alias("since"),
    )


def direct_deliveries(messages: DataFrame) -> DataFrame:
    """Build deliveries for both parties of a direct message, and for only the sender of a message to the assistant."""

    def delivery_struct(user_col: str, peer_col: str, role: str) -> Column:
        return F.struct(
            F.col(user_col).alias("user_id"),
            F.col(peer_col).alias("peer_id"),
            F.lit(role).alias("role"),
        )

    sent = delivery_struct("source_id", "target_id", SENDER)
    received = delivery_struct("target_id", "source_id", RECIPIENT)
    delivery_array = F.when(
        model.is_direct_message(), F.array(sent, received)
    ).otherwise(F.array(sent))
    return messages.filter(
        model.is_direct_message() | model.is_assistant_message()
    ).select("*", F.inline(delivery_array))


def busy_groups(messages: DataFrame, members: DataFrame) -> DataFrame:
    """Compute tile grids that split the groups with the most deliveries to reduce join skew.

    The grids do not affect results, so both inputs can be approximate.
    """
    return compute_tile_grids(
        messages.filter(model.is_group_message()), members, ["target_id"]
    )


def group_deliveries(
    messages: DataFrame, members: DataFrame, tile_grids: DataFrame
) -> DataFrame:
    """Fan out group messages sent by members to all members, including the sender, and add ``muted``."""
    is_member = F.col("since").isNull() | (F.col("since") < F.col("message_id"))
    senders = members.select(F.col("user_id").alias("source_id"), "target_id", "since")
    member_messages = (
        lookup(
            messages.filter(model.is_group_message()), senders, model.CHAT_KEY, "inner"
        )
        .filter(is_member)
        .drop("since")
    )
    role = F.when(F.col("user_id") == F.col("source_id"), SENDER).otherwise(RECIPIENT)
    return (
        fan_out(
            member_messages, members, ["target_id"], "message_id", "user_id", tile_grids
        )
        .filter(is_member)
        .select(
            *messages.columns,
            "user_id",
            F.col("target_id").alias("peer_id"),
            role.alias("role"),
            "muted",
        )
    )


def deliveries(messages: DataFrame, members: DataFrame) -> DataFrame:
    """Return the union of direct and group deliveries."""
    group_deliveries_df = group_deliveries(
        messages, members, busy_groups(messages, members)
    )
    return direct_deliveries(messages).unionByName(group_deliveries_df.drop("muted"))


def to_topics(deliveries_df: DataFrame) -> DataFrame:
    """Return (message_id, topic, role) for each delivery, excluding those to `NO_PRINCIPAL`."""
    user_deliveries = deliveries_df.filter(F.col("user_id") != NO_PRINCIPAL)
    return user_deliveries.select(
        "message_id", model.user_topic("user_id").alias("topic"), "role"
    )


def with_previews(
    messages: DataFrame,
    max_length: int = PREVIEW_LENGTH,
    media_previews: Mapping[int, str] = MEDIA_PREVIEWS,
) -> DataFrame:
    """Replace ``content`` with a short ``preview``, which is null for content types that have none."""
    field_names = ("text", "title", "groupName", "applicantName", "content")
    text, title, group_name, applicant, reason = (
        F.coalesce(f"_{name}", F.lit("")) for name in field_names
    )
    truncated = F.when(
        F.length(text) > max_length,
        F.concat(F.substring(text, 1, max_length), F.lit("...")),
    )
    previews = {
        model.TEXT: truncated.otherwise(text),
        model.CARD: title,
        model.PRESENTATION: F.when(~model.is_group_message(), title),
        model.INVITATION: F.format_string(INVITATION_PREVIEW, group_name),
        model.APPLICATION: F.concat(applicant, reason),
        **media_previews,
    }
    parsed = with_json_fields(
        messages, "content", {f"_{name}": Field(name) for name in field_names}
    )
    preview = translate_values(F.col("content_type"), previews)
    return parsed.select(*messages.columns, preview.alias("preview")).drop("content")


def with_names(messages: DataFrame, principals: DataFrame) -> DataFrame:
    """Add ``sender_name`` and ``target_name``."""
    names = principals.select("principal_id", "fullname")
    with_sender = lookup(
        messages, names.toDF("source_id", "sender_name"), ["source_id"]
    )
    return lookup(with_sender, names.toDF("target_id", "target_name"), ["target_id"])


def build_alert_deliveries(
    named_messages: DataFrame,
    members: DataFrame,
    tile_grids: DataFrame,
    preview_length: int = PREVIEW_LENGTH,
) -> DataFrame:
    """Build deliveries with ``alert`` and ``muted`` columns from the output of `with_names`.

    The alert text is formatted before the fan-out.
    """
    group_suffix = F.when(
        model.is_group_message(), F.concat_ws("", F.lit("("), "target_name", F.lit(")"))
    )
    alert = F.concat(
        F.concat_ws("", "sender_name", group_suffix, F.lit(NAME_SEPARATOR)), "preview"
    )
    alerts = with_previews(named_messages, preview_length).select(
        "message_id",
        "source_id",
        "target_id",
        "target_type",
        "created_at",
        alert.alias("alert"),
    )
    muted_chats = members.filter("muted").select(
        "user_id", F.col("target_id").alias("peer_id"), "muted"
    )
    direct_alerts = lookup(
        direct_deliveries(alerts), muted_chats, ["user_id", "peer_id"]
    )
    return direct_alerts.fillna({"muted": False}).unionByName(
        group_deliveries(alerts, members, tile_grids)
    )


def to_alerts(deliveries_df: DataFrame) -> DataFrame:
    """Return (message_id, user_id, alert) for each push notification.

    Users who muted the chat get an empty alert. In a group, this also applies to the sender.
    """
    return _filter_push_recipients(deliveries_df).select(
        "message_id", "user_id", "alert"
    )


def build_pushes(deliveries_df: DataFrame) -> DataFrame:
    """Return (message_id, muted, user_id, alert, notify_id) for each push notification.

    ``notify_id`` identifies the chat that the alert opens. It is null for silent pushes to users who muted the chat.
    """
    notify_id = F.when(~F.col("muted"), F.col("peer_id")).alias("notify_id")
    return _filter_push_recipients(deliveries_df).select(
        "message_id", "muted", "user_id", "alert", notify_id
    )


def to_push_requests(
    materialized_pushes: DataFrame,
    users_per_request: int = USERS_PER_REQUEST,
    max_pushes: float = math.inf,
) -> DataFrame:
    """Batch the output of `build_pushes` into push service requests.

    Returns (message_id, muted, part, user_ids, alert, notify_id, properties). Users who get the same alert share
    a request, split into parts of at most ``users_per_request`` users. ``properties`` is the JSON that the app
    uses to locate the chat.
    """
    user_ids = F.array_join(
        F.sort_array(F.collect_list("user_id")).cast("array<string>"), ","
    )
    chat = F.struct(
        F.lit(OPENS_CHAT).alias("type"), F.col("notify_id").cast("string").alias("id")
    )
    properties = F.when(F.col("notify_id").isNotNull(), F.to_json(chat))
    return (
        with_row_numbers(
            materialized_pushes,
            ["user_id"],
            ["message_id", "muted"],
            start=0,
            max_rows=max_pushes,
        )
        .withColumn("part", F.floor(F.col("position") / users_per_request))
        .groupBy("message_id", "muted", "part", "alert", "notify_id")
        .agg(user_ids.alias("user_ids"))
        .select(
            "message_id",
            "muted",
            "part",
            "user_ids",
            "alert",
            "notify_id",
            properties.alias("properties"),
        )
    )


def _filter_push_recipients(deliveries_df: DataFrame) -> DataFrame:
    should_push = (F.col("role") == RECIPIENT) | (
        model.is_group_message() & F.col("muted")
    )
    return deliveries_df.filter(should_push).withColumn(
        "alert", F.when(F.col("muted"), "").otherwise(F.col("alert"))
    )
