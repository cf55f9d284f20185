"""Keyed streaming state, stored as tables that a micro-batch can join against.

Spark's state store routes all rows for a key to one task and exposes only that key's state. Storing state
as a table lets a batch pre-aggregate a hot key, and lets one input row update many keys.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from deskmill.functions.columns import is_one_of
from deskmill.operators.changes import upsert
from deskmill.operators.relational import latest_rows
from deskmill.streaming.batches import BATCH_ID, BatchTable

SNAPSHOT_EVERY = 20
INITIAL_SNAPSHOT = -1
# Parquet readers skip pages using min/max key statistics, so a lookup reads about this many rows per key.
SMALL_PAGES = {"parquet.page.row.count.limit": "500"}


@dataclass(frozen=True)
class KeyedState:
    """A state table with one row per key, initialized from ``initial`` and stored sorted by key.

    Each batch writes only its changed rows. A full snapshot is written every ``snapshot_every`` batches, so a
    read never merges more than that many batches. The next batch deletes the data that the snapshot supersedes.
    If the state is append-only (``only_added``), reads skip the merge.
    """

    path: str
    keys: Sequence[str]
    initial: DataFrame
    snapshot_every: int = SNAPSHOT_EVERY
    only_added: bool = False

    def read(
        self, before: int | None = None, wanted: Collection | None = None
    ) -> DataFrame:
        """Return the state as of the start of batch ``before``, or the latest state by default.

        ``wanted`` filters on a small set of values of the first key column, reading only the pages that may contain
        them. The first such lookup has to write a sorted snapshot of the initial table.
        """
        schema = self.initial.schema
        snapshot_ids = self._snapshots.batch_ids(before)
        snapshot_id = max(snapshot_ids, default=INITIAL_SNAPSHOT)
        if snapshot_ids:
            base = self._snapshots.read(schema, [snapshot_id]).drop(BATCH_ID)
        else:
            base = (
                self.initial
                if wanted is None
                else self._write_snapshot(self.initial, INITIAL_SNAPSHOT)
            )
        change_batch_ids = [
            batch_id
            for batch_id in self._changes.batch_ids(before)
            if batch_id > snapshot_id
        ]
        tables = (
            [base, self._changes.read(schema, change_batch_ids)]
            if change_batch_ids
            else [base]
        )
        if wanted is not None:
            key_filter = is_one_of(self.keys[0], wanted)
            tables = [table.filter(key_filter) for table in tables]
        if not change_batch_ids:
            return tables[0]
        base, changes = tables
        if self.only_added:
            return base.unionByName(changes.drop(BATCH_ID))
        latest_changes = (
            changes
            if len(change_batch_ids) == 1
            else latest_rows(changes, self.keys, BATCH_ID)
        )
        return upsert(base, latest_changes.drop(BATCH_ID), self.keys)

    def commit(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Commit a batch's inserted and updated rows, which may have extra columns, and return them as stored."""
        committed = self._changes.commit(
            changes.sortWithinPartitions(*self.keys), batch_id, SMALL_PAGES
        )
        base_snapshot_id = max(
            self._snapshots.batch_ids(before=batch_id), default=INITIAL_SNAPSHOT
        )
        if batch_id - base_snapshot_id >= self.snapshot_every:
            self._write_snapshot(self.read(before=batch_id + 1), batch_id)
        # Retain the base snapshot, since this batch may be retried.
        self._snapshots.discard(before=base_snapshot_id)
        self._changes.discard(before=base_snapshot_id + 1)
        return committed

    def _write_snapshot(self, state: DataFrame, batch_id: int) -> DataFrame:
        sorted_state = state.repartitionByRange(*self.keys).sortWithinPartitions(
            *self.keys
        )
        return self._snapshots.commit(sorted_state, batch_id, SMALL_PAGES)

    @property
    def _changes(self) -> BatchTable:
        return BatchTable(
            self.initial.sparkSession, f"{self.path}/changes", is_state=True
        )

    @property
    def _snapshots(self) -> BatchTable:
        return BatchTable(
            self.initial.sparkSession, f"{self.path}/snapshots", is_state=True
        )
