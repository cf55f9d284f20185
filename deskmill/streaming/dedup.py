"""Deduplicate a time-ordered stream, retaining each key in state for a fixed period.

``dropDuplicatesWithinWatermark`` keeps an arbitrary duplicate and evicts keys at the end of a batch, so its
result depends on micro-batch boundaries. This job deterministically keeps the first row for each key, then
the first row at least one full period later, and so on.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskmill.functions.columns import bind
from deskmill.operators.joins import lookup
from deskmill.operators.relational import top_n_per_group, union_all
from deskmill.plans.execution import run_concurrently
from deskmill.plans.workspace import materialize, scoped_scratch_dir
from deskmill.sources.tables import empty_table
from deskmill.streaming.batches import BATCH_ID, BatchTable, StreamTarget

DEDUPLICATED = "kept"


@dataclass(frozen=True)
class StreamDeduplicator:
    """Deduplicates rows that share a non-null ``key``, ordering them by ``time``, then ``row_id``."""

    key: str
    time: str
    row_id: str
    period: timedelta = timedelta(days=1)
    copies_per_pass: int = 64

    def start(self, stream: DataFrame, target: StreamTarget) -> StreamingQuery:
        """Start a query that appends the deduplicated rows to the ``kept`` table.

        Keys from the most recent period are stored as state in the checkpoint directory and rewritten every batch.
        """
        schema = self._last_kept(empty_table(target.spark, stream.schema)).schema
        state_table = BatchTable(
            target.spark, f"{target.checkpoint_dir}/remembered", is_state=True
        )
        output = target.table(DEDUPLICATED)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if not (output.has(batch_id) and state_table.has(batch_id)):
                state = state_table.read(
                    schema, state_table.batch_ids(before=batch_id)[-1:]
                ).drop(BATCH_ID)
                with scoped_scratch_dir(target.spark) as scratch_dir:
                    deduped = self.apply(batch, state, scratch_dir)
                    new_state = self._recent(
                        self._last_kept(
                            deduped.select(self.key, self.time).union(state)
                        )
                    )
                    commits = lambda: output.commit(
                        deduped, batch_id
                    ), lambda: state_table.commit(new_state, batch_id)
                    run_concurrently(target.spark, *commits)
            state_table.discard(before=batch_id)

        return target.start(stream, process_batch)

    def apply(
        self,
        df: DataFrame,
        state: DataFrame | None = None,
        scratch_dir: str | None = None,
    ) -> DataFrame:
        """Deduplicate ``df``, continuing from each key's ``last_kept`` timestamp in ``state``.

        The first pass scans the first ``copies_per_pass`` rows per key, which resolves nearly all keys.
        For the remaining keys, later passes scan that many rows from every period since the last retained row,
        because the next rows to retain are near the start of those periods.
        """
        results = [df.filter(F.col(self.key).isNull())]
        keyed = df.filter(F.col(self.key).isNotNull()).withColumn(
            "_row", F.struct(*df.columns)
        )
        next_pass = self._walk(
            keyed if state is None else self._not_covered(keyed, state, "left")
        )
        while True:
            pass_result = materialize(next_pass, scratch_dir)
            results.append(pass_result.select(F.inline("kept")))
            unfinished = pass_result.filter("unfinished")
            if unfinished.isEmpty():
                return union_all(results)
            progress = unfinished.select(
                self.key, F.element_at("kept", -1)[self.time].alias("last_kept")
            )
            elapsed_periods = F.call_function(
                "div", F.col(self.time) - F.col("last_kept"), F.lit(self.period)
            )
            period_end = F.col("last_kept") + F.lit(self.period) * (elapsed_periods + 1)
            next_pass = self._walk(
                self._not_covered(keyed, progress, "inner"), period_end
            )

    def _walk(self, df: DataFrame, period_end: Column | None = None) -> DataFrame:
        """Scan each period's earliest rows, returning per key the ``kept`` rows and whether another pass is needed."""
        df = df.withColumn(
            "_end",
            F.lit(None).cast("timestamp_ntz") if period_end is None else period_end,
        )
        group_keys = [self.key] if period_end is None else [self.key, "_end"]
        earliest_rows = top_n_per_group(
            df, group_keys, [self.time, self.row_id], self.copies_per_pass, "_rank"
        )
        sorted_rows = F.sort_array(F.collect_list(F.struct("_end", "_rank", "_row")))

        def get_expiry_time(retained: Column) -> Column:
            return F.element_at(retained, -1)[self.time] + self.period

        def merge_candidate(acc: Column, candidate: Column) -> Column:
            should_retain = candidate["_row"][self.time] >= get_expiry_time(acc["kept"])
            retained = F.when(
                should_retain, F.concat(acc["kept"], F.array(candidate["_row"]))
            ).otherwise(acc["kept"])
            may_retain_more = candidate["_end"].isNull() | (
                get_expiry_time(retained) < candidate["_end"]
            )
            needs_next_pass = (
                candidate["_rank"] == self.copies_per_pass
            ) & may_retain_more
            return F.when(acc["unfinished"], acc).otherwise(
                _dedup_state(retained, needs_next_pass)
            )

        def deduplicate(candidates: Column) -> Column:
            return F.aggregate(
                candidates,
                _dedup_state(F.array(candidates[0]["_row"]), F.lit(False)),
                merge_candidate,
            )

        return (
            earliest_rows.groupBy(self.key)
            .agg(bind(sorted_rows, deduplicate).alias("_state"))
            .select(self.key, "_state.*")
        )

    def _not_covered(self, df: DataFrame, state: DataFrame, how: str) -> DataFrame:
        is_new_or_expired = F.col("last_kept").isNull() | (
            F.col(self.time) >= F.col("last_kept") + self.period
        )
        return lookup(df, state, [self.key], how).filter(is_new_or_expired)

    def _last_kept(self, df: DataFrame) -> DataFrame:
        return (
            df.filter(F.col(self.key).isNotNull())
            .groupBy(self.key)
            .agg(F.max(self.time).alias("last_kept"))
        )

    def _recent(self, state: DataFrame) -> DataFrame:
        """Evict keys whose ``last_kept`` timestamp is at least one full period older than the latest one."""
        return state.filter(
            F.col("last_kept") + self.period > state.agg(F.max("last_kept")).scalar()
        )


def _dedup_state(retained: Column, needs_next_pass: Column) -> Column:
    return F.struct(retained.alias("kept"), needs_next_pass.alias("unfinished"))


MESSAGE_DEDUPLICATOR = StreamDeduplicator(
    key="uuid", time="created_at", row_id="message_id"
)
