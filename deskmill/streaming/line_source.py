"""A custom streaming source that reads lines from a directory of text files. It opens no network port.

Spark's built-in file source tracks every file name and ingests whole files. This source checkpoints a
single offset (file, byte), so it can stop and resume in the middle of a file. Files must be immutable
once visible, and new file names must sort after existing ones. Tasks read byte ranges in parallel;
a line belongs to the range in which it starts, and is numbered within that range.
`file_progress.start_line_numbering` converts that to a line number within the file.

Options: ``path``; ``split_bytes``, the maximum range size; ``min_tasks``, the target task count for a
sufficiently large batch; ``byte_limit``, to pause after that many bytes of the directory; ``numbered``,
for lines prefixed with a line number and a tab. A large file may be supplied as a
directory ``file_path=<name>`` of part files.
"""

from __future__ import annotations

import io
import os
import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

SCHEMA = "file_path string, line_no int, line string, part string, range_start bigint, place bigint"
COLUMNS = [column.split()[0] for column in SCHEMA.split(",")]
SPLIT_BYTES = 64 * 1024 * 1024
MIN_SPLIT_BYTES = 256 * 1024
CHUNK_BYTES = 1024 * 1024
PARTS_PREFIX = "file_path="


def read_line_stream(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Return a stream of lines with their read positions. ``line_no`` is populated only if ``numbered`` is set."""
    # Pickle this module by value so that it does not need to be installed on the workers.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(LineSource)
    reader = spark.readStream.format(LineSource.name()).option(
        "min_tasks", spark.sparkContext.defaultParallelism
    )
    return reader.options(**options).load(path)


class LineSource(DataSource):
    """The data source that exposes `LineReader` to Spark."""

    @classmethod
    def name(cls) -> str:
        return "deskmill_lines"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema: StructType) -> LineReader:
        return LineReader(self.options)


@dataclass
class ByteRanges(InputPartition):
    """The byte ranges (file, start, end) read by one task. Small files are packed into the same partition."""

    ranges: list[tuple[str, int, int]]


class LineReader(DataSourceStreamReader):
    """A stream reader with offsets of the form ``{"file": relative path, "byte": position in the file}``."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self.path = options["path"]
        self.split_bytes = int(options.get("split_bytes", SPLIT_BYTES))
        self.min_tasks = int(options.get("min_tasks", 1))
        self.byte_limit = int(options.get("byte_limit", sys.maxsize))
        self.numbered = options.get("numbered", "false").lower() == "true"
        self._listing: list[tuple[str, int]] = []

    def initialOffset(self) -> dict:
        return {"file": "", "byte": 0}

    def latestOffset(self) -> dict:
        offset = self.initialOffset()
        remaining_bytes = self.byte_limit
        self._listing = self._files()
        for name, size in self._listing:
            if remaining_bytes <= 0:
                break
            offset = {"file": name, "byte": min(size, remaining_bytes)}
            remaining_bytes -= size
        return offset

    def partitions(self, start: dict, end: dict) -> list[ByteRanges]:
        if (end["file"], end["byte"]) < (start["file"], start["byte"]):
            raise ValueError(
                f"the files end at {end}, before the position {start} that was already read"
            )
        # Reuse the listing cached by latestOffset, unless the batch is being replayed after a restart.
        listing = (
            self._listing
            if self._listing and self._listing[-1][0] >= end["file"]
            else self._files()
        )
        pending_ranges = [
            (
                name,
                start["byte"] if name == start["file"] else 0,
                end["byte"] if name == end["file"] else size,
            )
            for name, size in listing
            if start["file"] <= name <= end["file"]
        ]
        target_bytes = (
            sum(high - low for _, low, high in pending_ranges) // self.min_tasks + 1
        )
        bytes_per_task = min(max(target_bytes, MIN_SPLIT_BYTES), self.split_bytes)
        tasks, assigned_bytes = [ByteRanges([])], 0
        for name, low, high in pending_ranges:
            for split_start in range(low, high, bytes_per_task):
                if assigned_bytes >= bytes_per_task:
                    tasks.append(ByteRanges([]))
                    assigned_bytes = 0
                split_end = min(split_start + bytes_per_task, high)
                tasks[-1].ranges.append((name, split_start, split_end))
                assigned_bytes += split_end - split_start
        return tasks

    def read(self, partition: ByteRanges) -> Iterator[pa.RecordBatch]:
        for name, start, end in partition.ranges:
            folder = name.partition("/")[0]
            file_path = (
                unquote(folder.removeprefix(PARTS_PREFIX))
                if folder.startswith(PARTS_PREFIX)
                else name
            )
            lines_read = 0
            for lines in self._chunks(name, start, end):
                line_numbers = pa.nulls(len(lines), pa.int32())
                size = len(lines)
                if self.numbered:
                    fields = pc.split_pattern(lines, "\t", max_splits=1)
                    line_numbers = pc.list_element(fields, 0).cast(pa.int32())
                    lines = pc.list_element(fields, 1)
                position_columns = (
                    pa.repeat(name, size),
                    pa.repeat(start, size),
                    pa.array(lines_read + 1 + np.arange(size)),
                )
                yield pa.record_batch(
                    [
                        pa.repeat(file_path, size),
                        line_numbers,
                        lines,
                        *position_columns,
                    ],
                    COLUMNS,
                )
                lines_read += size

    def _chunks(self, name: str, start: int, end: int) -> Iterator[pa.Array]:
        """Yield the lines that start within a byte range, in chunks of about `CHUNK_BYTES`."""
        filesystem, root = self._open()
        with io.BufferedReader(filesystem.open_input_file(f"{root}/{name}")) as file:
            position = start
            if start:
                file.seek(start - 1)
                position += len(file.readline()) - 1
            while position < end and (
                chunk := file.read(min(CHUNK_BYTES, end - position))
            ):
                if not chunk.endswith(b"\n"):
                    chunk += file.readline()
                position += len(chunk)
                yield pc.split_pattern(
                    [chunk.removesuffix(b"\n").decode("utf-8", "replace")], "\n"
                ).flatten()

    def _files(self) -> list[tuple[str, int]]:
        filesystem, root = self._open()
        listing = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        sizes = {
            info.path.removeprefix(f"{root}/"): info.size
            for info in listing
            if info.is_file
        }
        visible_files = (
            name
            for name in sizes
            if not any(part.startswith(("_", ".")) for part in name.split("/"))
        )
        return [(name, sizes[name]) for name in sorted(visible_files)]

    def _open(self) -> tuple[fs.FileSystem, str]:
        uri = (
            self.path.replace("s3a://", "s3://", 1)
            if urlparse(self.path).scheme
            else os.path.abspath(self.path)
        )
        filesystem, root = fs.FileSystem.from_uri(uri)
        return filesystem, root.rstrip("/")
