"""Micro-batch processing with ``foreachBatch`` and exactly-once output."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from deskmill.sources import filesystem
from deskmill.sources.tables import as_struct, empty_table

BATCH_ID = "batch_id"


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table with one ``batch_id=<n>`` partition per micro-batch.

    Partitions are only deleted from state tables (``is_state``); output tables are append-only.
    """

    spark: SparkSession
    path: str
    is_state: bool = False

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order, optionally only those less than ``before``."""
        committed = filesystem.list_partition_values(self.spark, self.path, BATCH_ID)
        return [
            batch_id for batch_id in committed if before is None or batch_id < before
        ]

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return filesystem.exists(self.spark, self._partition(batch_id))

    def latest(self, before: int) -> int | None:
        """Return the latest committed batch ID below ``before``. The usual case, ``before - 1``, needs no listing."""
        return (
            before - 1
            if self.has(before - 1)
            else max(self.batch_ids(before), default=None)
        )

    def discard(self, before: int) -> None:
        """Delete superseded state partitions with batch IDs below ``before``, if this process wrote them."""
        for batch_id in self.batch_ids(before):
            filesystem.discard(self.spark, self._partition(batch_id))

    def commit(
        self, df: DataFrame, batch_id: int, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Write a batch unless it is already committed, and return the stored rows.

        Spark replays a batch that failed or was interrupted, so downstream steps should use the
        returned DataFrame rather than ``df``.
        """
        partition = self._partition(batch_id)
        if not self.has(batch_id):
            with filesystem.publishing(
                self.spark, partition, disposable=self.is_state
            ) as staging_path:
                df.write.options(**(options or {})).parquet(staging_path)
        return df.sparkSession.read.schema(df.schema).parquet(partition)

    def read(
        self, schema: StructType | str, batch_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the ``schema`` columns and ``batch_id`` from the given batches, or from all batches by default."""
        read_schema = StructType(list(as_struct(schema))).add(BATCH_ID, "long")
        if not (self.batch_ids() if batch_ids is None else batch_ids):
            return empty_table(self.spark, read_schema)
        paths = [self.path] if batch_ids is None else map(self._partition, batch_ids)
        return (
            self.spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def before(self, batch_id: int, schema: StructType | str) -> DataFrame:
        """Read the ``schema`` columns of the table as of the start of the given batch."""
        return self.read(schema).filter(F.col(BATCH_ID) < batch_id).drop(BATCH_ID)

    def without_known(self, batch: DataFrame, batch_id: int, key: str) -> DataFrame:
        """Drop the rows whose ``key`` was already written to this table by an earlier batch.

        Only keys at or above the batch's minimum are read, so Parquet statistics skip old files when keys increase.
        """
        keys = batch.select(key)
        existing_keys = self.before(batch_id, keys.schema).filter(
            F.col(key) >= keys.agg(F.min(key)).scalar()
        )
        return batch.join(existing_keys, key, "left_anti")

    def _partition(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_ID}={batch_id}"


@dataclass(frozen=True)
class StreamTarget:
    """The output directory, checkpoint location and trigger interval of a streaming job.

    Without an ``interval`` such as ``"1 second"``, the job processes the available data and then stops.
    """

    spark: SparkSession
    output_dir: str
    checkpoint_dir: str
    interval: str | None = None

    @classmethod
    def under(
        cls, spark: SparkSession, base_dir: str, interval: str | None = None
    ) -> StreamTarget:
        """Create a target with its output and checkpoint directories under ``base_dir``."""
        return cls(spark, f"{base_dir}/output", f"{base_dir}/checkpoint", interval)

    def table(self, name: str) -> BatchTable:
        """Return the output table with the given name."""
        return BatchTable(self.spark, f"{self.output_dir}/{name}")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer that resumes from the checkpoint. Without a checkpoint, the output must be empty."""
        has_checkpoint = filesystem.exists(
            self.spark, f"{self.checkpoint_dir}/metadata"
        )
        if not has_checkpoint and filesystem.list_names(self.spark, self.output_dir):
            raise FileExistsError(
                f"{self.output_dir} holds output, but {self.checkpoint_dir} holds no checkpoint"
            )
        trigger: Mapping[str, Any] = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream.writeStream.option(
            "checkpointLocation", self.checkpoint_dir
        ).trigger(**trigger)

    def start(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], Any],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``handler(batch, batch_id)`` on every micro-batch."""
        return self.writer(stream).outputMode(mode).foreachBatch(handler).start()
