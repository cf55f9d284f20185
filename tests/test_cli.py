"""Tests for the CLI and the streaming services it launches."""

import re
import shutil

import pytest

from deskmill import cli
from deskmill.search.sql import MESSAGE_TEXT_INDEX_STREAM
from deskmill.streaming.sql import STREAM_MESSAGE_DEDUP
from tests.support import (
    read_rows_as_dicts,
    collect_sorted_rows,
    run_duckdb,
    sample_dir,
    settings,
)


def make_dir_args(root):
    return [
        "--source",
        f"{root}/in",
        "--output-dir",
        f"{root}/out",
        "--checkpoint-dir",
        f"{root}/checkpoint",
    ]


@pytest.fixture
def serve(spark, tmp_path):
    def run_service(service, table_name, *options):
        (tmp_path / "in").mkdir()
        shutil.copyfile(
            f"{sample_dir('sf0.001')}/{table_name}.parquet",
            tmp_path / "in" / "first.parquet",
        )
        cli.main([service, *make_dir_args(tmp_path), *options])
        return lambda name: spark.read.parquet(f"{tmp_path}/out/{name}")

    return run_service


def test_cli_passes_job_options_and_saves_result(spark, data_dir, tmp_path):
    cli.main(
        [
            "--save",
            f"{tmp_path}/result",
            "text_totals",
            "--data-dir",
            data_dir,
            "--needles",
            "x",
            "y",
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result"), "needle") == [
        ("x",),
        ("y",),
    ]


def test_conf_option_overrides_spark_config(spark, data_dir):
    conf_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    with settings(spark, {conf_key: "2"}):
        cli.main(["--conf", f"{conf_key}=9", "text_totals", "--data-dir", data_dir])
        assert float(spark.conf.get(conf_key)) == 9


def test_word_count_service_resumes_from_checkpoint(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name in ("first", "second"):
        (tmp_path / "in" / name).write_text(f"the {name} file\n")
        cli.main(["serve_word_counts", *make_dir_args(tmp_path)])
    counts_df = spark.read.parquet(f"{tmp_path}/out/counts").filter(
        "word = 'the' AND batch_time IS NOT NULL"
    )
    assert collect_sorted_rows(counts_df, "batch_id", "n") == [(0, 1), (1, 1)]


def test_running_word_count_and_file_progress_services(spark, tmp_path):
    spark.sql("SELECT 'b' AS word, 5 AS count").write.parquet(f"{tmp_path}/initial")
    for job in ("counts", "progress"):
        (tmp_path / job / "in").mkdir(parents=True)
        (tmp_path / job / "in" / "lines").write_text("a b\na\n")
    cli.main(
        [
            "serve_running_word_counts",
            *make_dir_args(tmp_path / "counts"),
            "--initial-path",
            f"{tmp_path}/initial",
        ]
    )
    cli.main(["serve_file_progress", *make_dir_args(tmp_path / "progress")])
    counts_df = spark.read.parquet(f"{tmp_path}/counts/out/counts")
    assert collect_sorted_rows(counts_df, "word", "running_count") == [
        ("a", 1),
        ("a", 2),
        ("b", 6),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/progress/out/file_progress"), "lines", "words"
    ) == [(2, 3)]


def test_archive_service_writes_all_records(serve):
    read_output = serve("serve_archive", "queue_records")
    assert read_output("").count() == len(
        read_rows_as_dicts(sample_dir("sf0.001"), "queue_records")
    )


def test_publisher_service_logs_or_rejects_each_record_exactly_once(serve):
    read_output = serve("serve_publisher", "queue_records", "--partitions", "2")
    processed_ids = collect_sorted_rows(
        read_output("log"), "record_id"
    ) + collect_sorted_rows(read_output("rejected"), "record_id")
    records = read_rows_as_dicts(sample_dir("sf0.001"), "queue_records")
    assert sorted(processed_ids) == sorted({(row["record_id"],) for row in records})


def test_chat_service_acks_or_rejects_every_request(serve):
    read_output = serve(
        "serve_chat", "queue_records", "--data-dir", sample_dir("sf0.001")
    )
    records = read_rows_as_dicts(sample_dir("sf0.001"), "queue_records")
    processed_ids = collect_sorted_rows(
        read_output("acks"), "record_id"
    ) + collect_sorted_rows(read_output("rejected"), "record_id")
    assert sorted(processed_ids) == sorted(
        {(row["record_id"],) for row in records if row["topic"] == "messages/add"}
    )


def test_dedup_service_matches_reference_sql(serve):
    _, expected = run_duckdb(sample_dir("sf0.001"), STREAM_MESSAGE_DEDUP)
    read_output = serve("serve_message_dedup", "messages")
    assert collect_sorted_rows(read_output("kept"), "message_id") == sorted(
        row[:1] for row in expected
    )


def test_index_service_posting_count_matches_reference_sql(serve):
    _, terms = run_duckdb(sample_dir("sf0.001"), MESSAGE_TEXT_INDEX_STREAM)
    assert serve("serve_message_index", "messages")("postings").count() == sum(
        row[2] for row in terms
    )
