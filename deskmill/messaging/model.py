"""Constants, key columns and predicates for the chat tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmill.directory.principals import (
    ASSISTANT,
    GROUP_TYPES,
    NO_PRINCIPAL,
    PERSON_TYPES,
)
from deskmill.functions.columns import ColumnOrName, as_column

# Composite key of a chat: source_id is the owner and target_id is the other party.
CHAT_KEY = ["source_id", "target_id"]

# Chat statuses. A hidden chat is reactivated by the next message; a removed chat is treated as nonexistent.
NORMAL, HIDDEN, REMOVED = 0, 1, 3

# Content types.
TEXT = 0
IMAGE = 1
AUDIO = 2
VIDEO = 3
FILE = 4
RECALLED = 5
CARD = 7
POSITION = 8
INVITATION = 9
APPLICATION = 10
PRESENTATION = 11

# Request topics, and action names for requests and events.
MESSAGES_ADD = "messages/add"
MESSAGES_ACK = "messages/ack"
MESSAGES_SERVICE = "messages/service"
MESSAGES_CANCEL = "messages/cancel"
CHATS_ADD = "chats/add"
CHATS_UPDATE = "chats/update"


def is_live() -> Column:
    """Return whether a chat has not been removed."""
    return F.col("status") != REMOVED


def is_group_message() -> Column:
    """Return whether a message is addressed to a group or department."""
    return F.col("target_type").isin(GROUP_TYPES)


def is_direct_message() -> Column:
    """Return whether a message is addressed to a person."""
    return F.col("target_type").isin(PERSON_TYPES)


def is_assistant_message() -> Column:
    """Return whether a message is addressed to the assistant."""
    return F.col("target_type") == ASSISTANT


def has_both_parties() -> Column:
    """Return whether a message has both a sender and a target."""
    return (F.col("source_id") != NO_PRINCIPAL) & (F.col("target_id") != NO_PRINCIPAL)


def user_topic(user_id: ColumnOrName) -> Column:
    """Return the topic that a user's devices subscribe to."""
    return F.concat(F.lit("u/"), as_column(user_id).cast("string"))
