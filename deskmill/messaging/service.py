"""End-to-end streaming chat service that can resume after a shutdown or failure at any point."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskmill.broker.topics import subscribe, topic_records
from deskmill.messaging import delivery, events, model, store
from deskmill.messaging.admission import REQUEST_FIELDS
from deskmill.messaging.transfer import (
    Counters,
    IngestedBatch,
    compute_changed_chats,
    chat_events,
    materialize_deliveries,
    ingest_requests,
)
from deskmill.operators.json_fields import with_json_fields
from deskmill.plans.execution import run_concurrently
from deskmill.plans.workspace import scoped_scratch_dir
from deskmill.streaming.batches import StreamTarget
from deskmill.streaming.state import SNAPSHOT_EVERY, KeyedState

COUNTERS_SCHEMA = "message_id bigint, sync_version bigint, last_record_id bigint"
MAX_LOOKUP_REQUESTS = 1_000


class BatchStats(NamedTuple):
    """Record count and record id range of a micro-batch."""

    size: int
    first_id: int | None
    last_id: int | None


@dataclass(frozen=True)
class ChatService:
    """Streaming job for send requests. ``history`` and ``initial_chats`` are snapshots from before the first batch.

    Its output tables are ``rejected``, ``acks``, ``messages``, ``attachments``, ``broken_attachments``, ``feedback``,
    ``deliveries``, ``alerts``, ``push_requests`` and ``chat_events``. Its state tables are ``chats``, ``uuids`` and
    ``counters``.

    State is stored sorted by key. Batches of up to `MAX_LOOKUP_REQUESTS` records push key filters down to the scans,
    so the amount read stays roughly constant as history grows. Larger batches fully scan the chats and the narrow
    uuid index. Resent messages are deduplicated against the full history or, if ``resend_window`` is set, only
    against messages created within that window before the batch.
    """

    principals: DataFrame
    history: DataFrame
    initial_chats: DataFrame
    target: StreamTarget
    resend_window: timedelta | None = None
    snapshot_every: int = SNAPSHOT_EVERY

    def start(self, source: str, max_intake: int | None = None) -> StreamingQuery:
        """Subscribe to send requests from ``source`` and process them, resuming from the checkpoint."""
        requests = subscribe(
            self.target.spark, source, [model.MESSAGES_ADD], max_intake=max_intake
        )
        return self.target.start(requests, self.process_batch)

    def chats(self) -> DataFrame:
        """Return all chats as of the latest batch."""
        return self._chats.read()

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write the outputs of one micro-batch. Idempotent, because state is only read from earlier batches."""
        stats, (counters, high_water_mark) = run_concurrently(
            self.target.spark,
            lambda: BatchStats(
                *batch.agg(F.count("*"), F.min("record_id"), F.max("record_id")).first()
            ),
            lambda: self._progress_before(batch_id),
        )
        if not stats.size:
            return
        records = topic_records(batch, model.MESSAGES_ADD, "produced_at")
        uuids, principal_ids = (
            _collect_lookup_keys(records)
            if stats.size <= MAX_LOOKUP_REQUESTS
            else (None, None)
        )
        if high_water_mark is not None and stats.first_id <= high_water_mark:
            for table_name in ("acks", "rejected"):
                records = self.target.table(table_name).without_known(
                    records, batch_id, "record_id"
                )
            stats = stats._replace(last_id=max(stats.last_id, high_water_mark))

        uuid_index = self._uuids.read(batch_id, uuids)
        if self.resend_window is not None:
            uuid_index = uuid_index.filter(
                F.col("created_at")
                >= batch.agg(F.min("produced_at") - self.resend_window).scalar()
            )
        chats = self._chats.read(batch_id, principal_ids)
        with scoped_scratch_dir(self.target.spark) as scratch_dir:
            ingested = ingest_requests(
                records,
                self.principals,
                uuid_index,
                chats,
                counters,
                scratch_dir,
                stats.size,
            )
            deliveries_df, _ = run_concurrently(
                self.target.spark,
                lambda: materialize_deliveries(ingested, scratch_dir),
                lambda: self._commit_messages(
                    ingested, counters, stats.last_id, batch_id
                ),
            )
            self._commit_deliveries(ingested, deliveries_df, counters, batch_id)

    def _commit_messages(
        self,
        ingested: IngestedBatch,
        counters: Counters,
        last_record_id: int,
        batch_id: int,
    ) -> None:
        # Commit messages first: a message must be stored before it is acknowledged or delivered.
        messages = self.target.table("messages").commit(
            store.select_new_messages(ingested.identified), batch_id
        )
        attachments = store.attachments(messages)
        is_malformed = F.col("file_meta").isNull()
        outputs = {
            "rejected": ingested.rejected,
            "acks": store.build_acks(ingested.identified).withColumn(
                "payload", events.ack_event()
            ),
            "attachments": attachments.filter(~is_malformed),
            "broken_attachments": attachments.filter(is_malformed).drop("file_meta"),
            "feedback": store.feedback(messages),
            "counters": messages.agg(
                (F.count("*") + counters.message_id).alias("message_id"),
                F.lit(counters.sync_version + 1).cast("bigint").alias("sync_version"),
                F.lit(last_record_id).cast("bigint").alias("last_record_id"),
            ),
        }
        self._commit(
            outputs,
            batch_id,
            lambda: self._uuids.commit(_build_uuid_index(messages), batch_id),
        )

    def _commit_deliveries(
        self,
        ingested: IngestedBatch,
        deliveries_df: DataFrame,
        counters: Counters,
        batch_id: int,
    ) -> None:
        def update_chats() -> None:
            changed_chats = self._chats.commit(
                compute_changed_chats(
                    ingested, deliveries_df, self.principals, counters
                ),
                batch_id,
            )
            self.target.table("chat_events").commit(
                chat_events(changed_chats), batch_id
            )

        def commit_push_requests() -> None:
            requests = delivery.to_push_requests(
                delivery.build_pushes(deliveries_df), max_pushes=deliveries_df.count()
            )
            self.target.table("push_requests").commit(requests, batch_id)

        outputs = {
            "deliveries": delivery.to_topics(deliveries_df),
            "alerts": delivery.to_alerts(deliveries_df),
        }
        self._commit(outputs, batch_id, update_chats, commit_push_requests)

    def _commit(
        self,
        outputs: Mapping[str, DataFrame],
        batch_id: int,
        *extra_tasks: Callable[[], object],
    ) -> None:
        commits = (
            partial(self.target.table(name).commit, df, batch_id)
            for name, df in outputs.items()
        )
        run_concurrently(self.target.spark, *extra_tasks, *commits)

    def _progress_before(self, batch_id: int) -> tuple[Counters, int | None]:
        """Return the batch's starting counters and the highest record id seen by any earlier batch."""
        table = self.target.table("counters")
        if (previous_batch_id := table.latest(before=batch_id)) is None:
            return Counters.after(self.history, self.initial_chats), None
        row = table.read(COUNTERS_SCHEMA, [previous_batch_id]).first()
        return Counters(row.message_id, row.sync_version), row.last_record_id

    @property
    def _chats(self) -> KeyedState:
        initial_state = self.initial_chats.withColumn(
            "unread", F.col("unread").cast("bigint")
        )
        return KeyedState(
            f"{self.target.output_dir}/chats",
            ["target_id", "source_id"],
            initial_state,
            self.snapshot_every,
        )

    @property
    def _uuids(self) -> KeyedState:
        path = f"{self.target.output_dir}/uuids"
        initial_state = _build_uuid_index(self.history)
        return KeyedState(
            path,
            ["uuid", "message_id"],
            initial_state,
            self.snapshot_every,
            only_added=True,
        )


def _build_uuid_index(messages: DataFrame) -> DataFrame:
    return messages.select("uuid", "message_id", "created_at").filter(
        F.col("uuid").isNotNull()
    )


def _collect_lookup_keys(records: DataFrame) -> tuple[set[str], set[int]]:
    """Collect the distinct non-null uuids and source/target ids of a small batch of requests to the driver."""
    fields = {name: REQUEST_FIELDS[name] for name in ("uuid", "source_id", "target_id")}
    rows = with_json_fields(records, "body", fields).select(*fields).collect()
    return {row.uuid for row in rows} - {None}, {
        principal_id for row in rows for principal_id in row[1:]
    } - {None}
