"""Transform a batch of raw send requests into stored messages, deliveries and chat state.

Processing is set-based but equivalent to handling the requests sequentially in ``record_id`` order.
The results are therefore independent of a stream's batch boundaries, except for sync versions, which
increase by one per batch.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.directory.principals import GROUP_TYPES
from deskmill.messaging import delivery, events, model, store
from deskmill.messaging.admission import validate_requests, is_admitted
from deskmill.messaging.chats import (
    apply_chat_updates,
    find_live_chats,
    next_version,
    aggregate_chat_updates,
)
from deskmill.plans.execution import run_concurrently
from deskmill.plans.workspace import materialize


class IngestedBatch(NamedTuple):
    """A batch's rejected requests, its admitted requests with message ids, and the chats they may affect."""

    rejected: DataFrame
    identified: DataFrame
    chats: DataFrame
    busy_groups: DataFrame


class Counters(NamedTuple):
    """The next available message id and sync version."""

    message_id: int
    sync_version: int

    @classmethod
    def after(cls, messages: DataFrame, chats: DataFrame) -> Counters:
        """Initialize the counters from the existing ``messages`` and ``chats`` tables."""
        one_row = messages.sparkSession.range(1, numPartitions=1)
        return cls(
            *one_row.select(
                store.next_message_id(messages), next_version(chats)
            ).first()
        )


def ingest_requests(
    records: DataFrame,
    principals: DataFrame,
    stored: DataFrame,
    chats: DataFrame,
    counters: Counters,
    scratch_dir: str | None = None,
    max_requests: float = math.inf,
) -> IngestedBatch:
    """Validate distinct (record_id, produced_at, body) requests and assign message ids, reusing stored ids for duplicates."""
    requests = materialize(validate_requests(records, principals), scratch_dir)
    admitted = requests.filter(is_admitted())

    def assign_ids() -> DataFrame:
        next_id = F.lit(counters.message_id).cast("bigint")
        return materialize(
            store.assign_message_ids(
                admitted, stored, next_id, scratch_dir, max_requests
            ),
            scratch_dir,
        )

    def find_chats() -> tuple[DataFrame, DataFrame]:
        participants = admitted.select(
            F.explode(F.array("source_id", "target_id")).alias("target_id")
        )
        candidate_chats = materialize(find_live_chats(chats, participants), scratch_dir)
        return candidate_chats, delivery.busy_groups(admitted, candidate_chats)

    requests_with_ids, chat_results = run_concurrently(
        records.sparkSession, assign_ids, find_chats
    )
    return IngestedBatch(
        requests.filter(~is_admitted()).select("record_id", "outcome", "body"),
        requests_with_ids,
        *chat_results,
    )


def materialize_deliveries(
    batch: IngestedBatch, scratch_dir: str | None = None
) -> DataFrame:
    """Build and materialize the deliveries for the batch's new messages, including their alerts."""
    messages = batch.identified.filter("is_new")
    memberships = _get_batch_memberships(batch.chats, messages)
    return materialize(
        delivery.build_alert_deliveries(messages, memberships, batch.busy_groups),
        scratch_dir,
    )


def compute_changed_chats(
    batch: IngestedBatch,
    deliveries: DataFrame,
    principals: DataFrame,
    counters: Counters,
) -> DataFrame:
    """Return the updated state of the chats affected by the deliveries."""
    version = F.lit(counters.sync_version).cast("bigint")
    merged = apply_chat_updates(
        batch.chats,
        aggregate_chat_updates(deliveries, latest_by="message_id"),
        principals,
        version,
    )
    return merged.filter(F.col("gained").isNotNull())


def _get_batch_memberships(chats: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the existing memberships plus those created when a group sends a direct message in this batch."""
    existing = delivery.get_memberships(chats)
    new_memberships = (
        messages.filter(
            model.is_direct_message() & F.col("sender_type").isin(GROUP_TYPES)
        )
        .select(
            F.col("source_id").alias("target_id"),
            F.col("target_id").alias("user_id"),
            "message_id",
        )
        .groupBy("target_id", "user_id")
        .agg(F.lit(False).alias("muted"), F.min("message_id").alias("since"))
    )
    return existing.unionByName(
        new_memberships.join(existing, ["target_id", "user_id"], "left_anti")
    )


def chat_events(changed_chats: DataFrame) -> DataFrame:
    """Return (user_id, message_id, action, payload) for each new or reactivated chat, with its state before that message."""
    return changed_chats.filter(F.col("event").isNotNull()).select(
        F.col("source_id").alias("user_id"),
        F.col("first_message_id").alias("message_id"),
        F.col("event").alias("action"),
        events.chat_event(F.col("event"), F.col("unread") - F.col("gained")).alias(
            "payload"
        ),
    )
