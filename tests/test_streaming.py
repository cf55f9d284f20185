"""Tests that streaming output is consistent across batch boundaries, restarts and failures."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from deskmill.sources.filesystem import publishing
from deskmill.sources.tables import stream_table
from deskmill.streaming import counts
from deskmill.streaming.batches import StreamTarget
from deskmill.streaming.dedup import DEDUPLICATED, StreamDeduplicator
from deskmill.streaming.file_progress import (
    file_progress,
    start_file_progress,
    start_line_numbering,
)
from deskmill.streaming.line_source import LineReader, read_line_stream
from deskmill.streaming.replay import drain, replay, create_replay_target
from deskmill.streaming.state import KeyedState
from tests.support import assert_rows, collect_sorted_rows, table

START = datetime(2024, 3, 1)
RESENDS_SCHEMA = "id bigint, uuid string, at timestamp_ntz"


@pytest.fixture
def target(spark, tmp_path):
    return StreamTarget.under(spark, str(tmp_path / "job"))


def run(df, batch_number, start_query):
    return replay(
        df,
        batch_number,
        lambda source: start_query(stream_table(df.sparkSession, source, df.schema)),
    )


def test_replay_runs_one_trigger_per_batch_with_zero_based_ids(spark, target):
    key = (F.col("id") % 10).alias("key")
    batch_numbers = run(
        spark.range(3000),
        F.floor(F.col("id") / 1000) * 5,
        lambda stream: counts.start_batch_counts(stream, [key], target),
    )
    assert batch_numbers == [0, 5, 10]
    expected = [(key, 100, batch_id) for key in range(10) for batch_id in range(3)]
    assert_rows(target.table(counts.COUNTS).read("key bigint, n bigint"), expected)


def test_batch_retry_after_partial_write_is_idempotent(spark, target, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "in"))
    stream = stream_table(spark, str(tmp_path / "in"), "id bigint")
    attempts = []

    def process_batch(batch_df, batch_id):
        target.table("first").commit(batch_df, batch_id)
        attempts.append(batch_id)
        if len(attempts) == 1:
            raise OSError("lost")
        target.table("second").commit(batch_df, batch_id)

    with pytest.raises(StreamingQueryException, match="lost"):
        drain(target.start(stream, process_batch))
    drain(target.start(stream, process_batch))
    assert attempts == [0, 0]
    assert [
        target.table(name).read("id bigint").count() for name in ("first", "second")
    ] == [5, 5]


def test_read_ignores_staged_output_of_failed_batch(spark, target):
    output = target.table("rows")
    output.commit(spark.range(2), 0)
    with pytest.raises(OSError), publishing(
        spark, f"{output.path}/batch_id=1"
    ) as staging_path:
        spark.range(5).write.parquet(staging_path)
        raise OSError("lost")
    assert_rows(output.read("id bigint"), [(0, 0), (1, 0)])


def test_existing_output_without_checkpoint_raises_and_is_preserved(
    spark, target, tmp_path
):
    target.table("counts").commit(spark.range(1), 0)
    with pytest.raises(FileExistsError):
        target.start(stream_table(spark, str(tmp_path), "id bigint"), print)
    assert target.table("counts").batch_ids() == [0]


def test_replay_target_rejects_directory_with_existing_output(spark, tmp_path):
    create_replay_target(spark, str(tmp_path)).table("counts").commit(spark.range(1), 0)
    with pytest.raises(FileExistsError):
        create_replay_target(spark, str(tmp_path))


def test_state_reads_are_consistent_across_snapshots(spark, tmp_path):
    schema = "key int, value string"
    state = KeyedState(
        str(tmp_path),
        ["key"],
        table(spark, [(0, "initial"), (9, "initial")], schema),
        snapshot_every=3,
    )
    for batch_id in range(5):
        state.commit(
            table(
                spark,
                [(batch_id % 2, f"batch {batch_id}"), (None, f"batch {batch_id}")],
                schema,
            ),
            batch_id,
        )
    assert_rows(state.read(before=0), [(0, "initial"), (9, "initial")])
    assert_rows(
        state.read(before=3),
        [(0, "batch 2"), (1, "batch 1"), (None, "batch 2"), (9, "initial")],
    )
    assert_rows(
        state.read(),
        [(0, "batch 4"), (1, "batch 3"), (None, "batch 4"), (9, "initial")],
    )
    assert sorted(path.name for path in (tmp_path / "changes").iterdir()) == [
        "batch_id=3",
        "batch_id=4",
    ]


def test_cleanup_deletes_only_superseded_state_written_by_current_process(
    spark, tmp_path
):
    spark.range(2).write.parquet(f"{tmp_path}/snapshots/batch_id=0")
    state = KeyedState(str(tmp_path), ["id"], spark.range(1), snapshot_every=1)
    for batch_id in (1, 2, 3, 3):
        state.commit(spark.range(10 * batch_id, 10 * batch_id + 1), batch_id)
    assert sorted(path.name[-1] for path in (tmp_path / "snapshots").iterdir()) == [
        "0",
        "2",
        "3",
    ]
    assert_rows(state.read(before=3, wanted=range(1, 40)), [(1,), (10,), (20,)])


def test_running_counts_continue_from_initial_state(spark, target):
    initial_counts = table(
        spark, [("hello", 1), ("world", 1)], "word string, count int"
    )
    lines = table(
        spark,
        [(0, "hello hello x"), (1, "y " * 25_000), (2, "hello y")],
        "batch int, line string",
    )

    def start_query(stream):
        return counts.start_running_counts(
            counts.explode_words(stream),
            "word",
            initial_counts,
            target,
            snapshot_every=2,
        )

    run(lines, F.col("batch"), start_query)
    expected = [
        ("hello", 2),
        ("hello", 3),
        ("hello", 4),
        ("x", 1),
        *(("y", n) for n in range(1, 25_002)),
    ]
    assert (
        collect_sorted_rows(
            target.table(counts.COUNTS)
            .read("word string, running_count bigint")
            .drop("batch_id")
        )
        == expected
    )


@pytest.mark.parametrize(("max_delay", "first_window"), [(None, 2), ("1 minute", 1)])
def test_late_events_are_counted_unless_max_delay_is_set(
    spark, target, max_delay, first_window
):
    next_day = START + timedelta(days=1)
    events = table(
        spark,
        [(0, START), (1, next_day), (2, START + timedelta(seconds=1))],
        "batch int, at timestamp_ntz",
    )
    run(
        events,
        F.col("batch"),
        lambda stream: counts.start_window_counts(
            stream, "at", "2 seconds", target, max_delay
        ),
    )
    assert_rows(
        counts.read_window_totals(target), [(START, first_window), (next_day, 1)]
    )


def generate_resends(minutes_apart=240):
    rng = random.Random(5)
    event_times = sorted(
        START + timedelta(minutes=rng.randrange(0, 96 * 60, minutes_apart))
        for _ in range(150)
    )
    return [
        (event_id, rng.choice(["hot", "hot", "hot", "HOT", None, *"abcd"]), event_time)
        for event_id, event_time in enumerate(event_times)
    ]


def deduplicate_sequentially(rows):
    last_emitted_at = {}
    for event_id, uuid, event_time in rows:
        if (
            uuid is None
            or uuid not in last_emitted_at
            or event_time - last_emitted_at[uuid] >= timedelta(days=1)
        ):
            last_emitted_at[uuid] = event_time
            yield event_id, uuid, event_time


@pytest.mark.parametrize(
    ("copies_per_pass", "minutes_apart"), [(1, 1), (3, 1), (3, 240), (8, 1)]
)
def test_deduplicates_hot_keys_in_multiple_passes(
    spark, copies_per_pass, minutes_apart
):
    rows = generate_resends(minutes_apart)
    deduplicated_df = StreamDeduplicator(
        "uuid", "at", "id", copies_per_pass=copies_per_pass
    ).apply(table(spark, rows, RESENDS_SCHEMA))
    assert_rows(deduplicated_df, deduplicate_sequentially(rows))


def test_deduplicates_across_restarts_and_evicts_expired_keys(spark, target):
    rows = [(-1, "once", START), *generate_resends()]
    deduplicator = StreamDeduplicator("uuid", "at", "id")
    run(
        table(spark, rows, RESENDS_SCHEMA),
        F.floor(F.col("id") / 50),
        lambda stream: deduplicator.start(stream, target),
    )
    assert_rows(
        target.table(DEDUPLICATED).read(RESENDS_SCHEMA).drop("batch_id"),
        deduplicate_sequentially(rows),
    )
    last_emitted_at = {
        uuid: event_time
        for _, uuid, event_time in deduplicate_sequentially(rows)
        if uuid
    }
    expected_state = {
        uuid: event_time
        for uuid, event_time in last_emitted_at.items()
        if max(last_emitted_at.values()) - event_time < timedelta(days=1)
    }
    assert "hot" in expected_state and "once" not in expected_state
    assert_rows(
        spark.read.parquet(f"{target.checkpoint_dir}/remembered").drop("batch_id"),
        expected_state.items(),
    )


def test_line_source_reads_each_line_exactly_once_when_resumed_at_any_offset(tmp_path):
    files = {
        "a.txt": "one\n\n二 two\n",
        "b.txt": "",
        "c.txt": "\na longer last line",
        "_SUCCESS": "hidden",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())

    def read_lines(reader, start_offset, end_offset):
        batches = (
            batch
            for partition in reader.partitions(start_offset, end_offset)
            for batch in reader.read(partition)
        )
        return [
            (row["file_path"], row["line"])
            for batch in batches
            for row in batch.to_pylist()
        ]

    options = {"path": f"file:{tmp_path}/", "split_bytes": "5"}
    for byte_limit in range(40):
        initial_reader = LineReader(options | {"byte_limit": str(byte_limit)})
        resumed_reader = LineReader(options)
        resume_offset = initial_reader.latestOffset()
        received = read_lines(
            initial_reader, initial_reader.initialOffset(), resume_offset
        )
        received += read_lines(
            resumed_reader, resume_offset, resumed_reader.latestOffset()
        )
        assert received == [
            ("a.txt", "one"),
            ("a.txt", ""),
            ("a.txt", "二 two"),
            ("c.txt", ""),
            ("c.txt", "a longer last line"),
        ]


def test_line_source_discovers_new_files_after_restart(spark, target, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    for name, content in (("a.txt", "x y\n z\n"), ("b.txt", "\n")):
        (input_dir / name).write_text(content)
        drain(start_file_progress(read_line_stream(spark, str(input_dir)), target))
    assert_rows(file_progress(target), [("a.txt", 2, 3, 2), ("b.txt", 1, 0, 1)])


def test_line_numbering_continues_across_splits_and_restarts(spark, target, tmp_path):
    (tmp_path / "in").mkdir()
    expected = [
        (name, line_no, f"{name} {line_no}")
        for name in ("a", "b")
        for line_no in range(1, 13)
    ]
    for name in ("a", "b"):
        (tmp_path / "in" / name).write_text(
            "".join(f"{line}\n" for file_path, _, line in expected if file_path == name)
        )
    for byte_limit in (33, 1000):
        lines = read_line_stream(
            spark, str(tmp_path / "in"), split_bytes=20, byte_limit=byte_limit
        )
        drain(start_line_numbering(lines, target, target.table("lines").commit))
    assert_rows(
        target.table("lines")
        .read("file_path string, line_no int, line string")
        .drop("batch_id"),
        expected,
    )
