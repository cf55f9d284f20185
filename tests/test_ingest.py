"""Tests for ingestion from files, databases and job tables. All people, addresses and log lines are synthetic."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from deskmill.broker.push import batch_recipient_lists
from deskmill.ingest.arff import pivot_cells, ingest_arff_files
from deskmill.ingest.people import parse_people_with_addresses, select_age_group
from deskmill.ingest.polling import JobQueue
from deskmill.ingest.vectors import ingest_dense_vectors, ingest_sparse_vectors
from deskmill.plans.workspace import materialize, scoped_scratch_dir, get_shared_dir
from deskmill.sources import filesystem
from deskmill.sources.json_lines import infer_json_table
from deskmill.sources.tables import append_new_rows, write_table
from deskmill.sources.text import parse_delimited, read_ordered_lines
from deskmill.text.counting import count_words_in_files
from deskmill.weblog.parsing import parse_requests, write_request_table
from deskmill.weblog.traffic import log_file_stats
from tests.support import (
    assert_rows,
    collect_sorted_rows,
    settings,
    table,
    write_text_file,
)


def make_log_line(user: str, response_size: str) -> str:
    # The IP address and user name are synthetic.
    return f'10.1.2.3 - {user} [18/Jan/2024:17:56:07 +1100] "GET /a.jpg HTTP/1.1" 304 {response_size} "-" "Agent/1.0" extra'


def test_log_statistics_from_files(spark, tmp_path):
    lines = [
        make_log_line('"ANN"', "315"),
        make_log_line('"ANN"', "306"),
        make_log_line('"ANN"', "-"),
        make_log_line("-", "5000000000"),
        "?",
    ]
    assert_rows(
        log_file_stats(spark, write_text_file(tmp_path / "log", *lines)),
        [
            ("10.1.2.3", '"ANN"', "GET /a.jpg HTTP/1.1", 3, 621),
            (None, None, None, 2, 5_000_000_000),
        ],
    )


def test_malformed_log_lines_are_rejected(spark, tmp_path):
    lines_df = table(
        spark,
        [(1, make_log_line("ann", "1")), (2, "cut off")],
        "line_id bigint, line string",
    )
    requests_df, rejected_df = write_request_table(lines_df, str(tmp_path / "requests"))
    assert collect_sorted_rows(requests_df, "line_id", "logged_at") == [
        (1, datetime(2024, 1, 18, 6, 56, 7))
    ]
    assert_rows(rejected_df, [(2, "cut off")])


def test_newlines_in_log_record_are_not_field_delimiters(spark):
    lines_df = table(
        spark,
        [("\n".join("123456789"),), (make_log_line("ann", "1") + "\nmore",)],
        "line string",
    )
    assert collect_sorted_rows(parse_requests(lines_df), "user_name") == [
        (None,),
        ("ann",),
    ]


def test_word_counts_are_saved_as_lines(spark, tmp_path):
    counts_df = count_words_in_files(
        spark,
        write_text_file(tmp_path / "in", "a,1)  a,1) ", " "),
        str(tmp_path / "out"),
    )
    assert_rows(counts_df, [("a,1)", 2, "(a,1),2)"), ("", 1, "(,1)")])


@pytest.mark.parametrize(
    ("line_end", "words"), [(None, ["a", "b"]), ("\n", ["a\rb\r"])]
)
def test_carriage_return_is_line_separator_unless_overridden(
    spark, tmp_path, line_end, words
):
    counts_df = count_words_in_files(
        spark,
        write_text_file(tmp_path / "in", "a\rb\r"),
        str(tmp_path / "out"),
        line_end,
    )
    assert [word for (word,) in collect_sorted_rows(counts_df, "word")] == words


def test_line_order_is_preserved_across_input_splits(spark, tmp_path):
    lines = [f"line {i}" for i in range(3000)]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        lines_df = materialize(
            read_ordered_lines(spark, write_text_file(tmp_path / "long", *lines))
        )
    assert lines_df.select("line_order.split").distinct().count() > 5
    assert [row.line for row in lines_df.orderBy("line_order").collect()] == lines


def test_parse_delimited_supports_multi_character_separator(spark):
    lines_df = table(
        spark, [("1:: 2::4.5::x",), ("1::2",), ("1::2::NaN",)], "line string"
    )
    parsed_df = parse_delimited(
        lines_df, "user int, item int, rating double", "::"
    ).drop("line")
    assert_rows(
        parsed_df, [(1, 2, 4.5, True), (1, 2, None, False), (1, 2, None, False)]
    )


def test_select_age_group_from_text_parquet_and_json(spark, tmp_path):
    text_path = write_text_file(
        tmp_path / "people.txt", "Mia, 29", "Jo, 19", "", "Al, x"
    )
    json_path = write_text_file(
        tmp_path / "people.json", '{"name":"Mia"}', '{"age":13}', '{"name":"Al"'
    )
    selected_df = select_age_group(spark, text_path, json_path, str(tmp_path / "out"))
    assert_rows(
        selected_df,
        [
            ("text", "Jo", 19, "Name: Jo"),
            ("parquet", "Jo", 19, "Name: Jo"),
            ("json", None, 13, "Name: null"),
        ],
    )
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "rejected"))
    assert_rows(
        rejected_df, [("text", ""), ("text", "Al, x"), ("json", '{"name":"Al"')]
    )


@pytest.mark.parametrize(
    "others",
    [
        [],
        [
            '{"address":"unknown"}',
            r'{"address":"{\"city\":\"X\"}"}',
            '{"address":[{"city":"Y"}]}',
        ],
    ],
)
def test_nested_json_parsing_handles_mixed_types_and_missing_fields(spark, others):
    lines_df = table(
        spark,
        [(text,) for text in ['{"name":"Jo",\n"address":{"city":"Oslo"}}', *others]],
        "line string",
    )
    expected = [("Jo", None, "Oslo", None, "Name: Jo, City: Oslo")]
    assert_rows(
        parse_people_with_addresses(lines_df),
        expected + [(None,) * 4 + ("Name: null, City: null",)] * len(others),
    )


def test_unusual_field_names_do_not_affect_other_records(spark):
    lines = [
        '{"Name":"other","address":{"CITY":1}}',
        '{"name":"first","name":"last","":1,"OBJECT<`":{}}',
    ]
    lines_df = table(
        spark,
        [(line,) for line in [*lines, '{"name":"Jo","address":{"city":"Oslo"}}']],
        "line string",
    )
    actual = collect_sorted_rows(
        parse_people_with_addresses(lines_df.coalesce(1)), "name", "city"
    )
    assert actual == [(None, None), ("Jo", "Oslo"), ("last", None)]


def test_json_schema_is_inferred_from_all_records(spark):
    lines_df = table(
        spark,
        [('{"age":1,"mixed":1,"tags":[]}',), ('{"mixed":"x","ok":true}',), ("[1]",)],
        "line string",
    )
    parsed_df, rejected_df = infer_json_table(lines_df)
    assert dict(parsed_df.dtypes) == {
        "age": "bigint",
        "mixed": "string",
        "ok": "boolean",
        "tags": "array<string>",
    }
    assert_rows(parsed_df, [(1, "1", None, []), (None, "x", True, None)])
    assert_rows(rejected_df, [("[1]",)])


def test_input_without_json_objects_returns_no_rows(spark):
    assert_rows(parse_people_with_addresses(table(spark, [("[]",)], "line string")), [])


def test_numeric_file_path_partition_values_remain_strings(spark, tmp_path):
    write_text_file(tmp_path / "file_path=007" / "part-0", "x")
    assert collect_sorted_rows(
        read_ordered_lines(spark, str(tmp_path)), "file_path", "line"
    ) == [("007", "x")]


def test_sparse_vector_size_can_be_inferred_or_specified(spark, tmp_path):
    path = write_text_file(tmp_path / "in", "1 2:0.5", "0 9:1", "# note")
    inferred_size_df = ingest_sparse_vectors(spark, path, str(tmp_path / "own"))
    assert collect_sorted_rows(inferred_size_df, "width") == [(9,), (9,)]
    fixed_size_df = ingest_sparse_vectors(
        spark, path, str(tmp_path / "forced"), width=4
    )
    assert_rows(
        fixed_size_df,
        [
            ("1 2:0.5", True, 1.0, 4, [1], [0.5]),
            ("0 9:1", False, None, None, None, None),
        ],
    )


def test_invalid_dense_vectors_are_written_to_separate_partition(spark, tmp_path):
    ingest_dense_vectors(
        spark, write_text_file(tmp_path / "in", "1,2 3", "2 x"), str(tmp_path / "out")
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / "valid=false")), "line"
    ) == [("2 x",)]


def test_each_arff_file_is_parsed_with_its_own_header(spark, tmp_path):
    write_text_file(
        tmp_path / "in" / "a.arff",
        "@attribute size numeric",
        "@attribute kind {s,l}",
        "@data",
        "1,s",
        "2,x",
        "?\tl",
    )
    write_text_file(
        tmp_path / "in" / "b.arff", "@ATTRIBUTE note STRING\r", "@DATA\r", "1\r"
    )
    cells_df = ingest_arff_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    with pytest.raises(ValueError, match="one file"):
        pivot_cells(cells_df)
    first_df, second_df = (
        pivot_cells(cells_df.filter(cells_df.file_path.endswith(name)))
        for name in ("a.arff", "b.arff")
    )
    assert first_df.columns == ["row_no", "size", "kind"]
    assert_rows(first_df, [(1, 1.0, "s"), (2, None, "l")])
    assert_rows(second_df, [(1, "1")])


def test_recipients_are_batched_in_file_and_line_order(spark, tmp_path):
    write_text_file(tmp_path / "in" / "b.csv", "5,1")
    write_text_file(tmp_path / "in" / "a.csv", "9,1", "bad", " 7 ,1")
    requests_df = batch_recipient_lists(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), batch_size=2
    )
    assert_rows(requests_df, [(1, 0, 9, 1), (2, 0, 7, 1), (3, 1, 5, 1)])
    assert spark.read.parquet(str(tmp_path / "out" / "batches")).count() == 2


def test_second_poll_returns_empty_batch(spark, tmp_path):
    queue = JobQueue("id", "created", "status")
    jobs_df = table(
        spark,
        [(1, None, "NEW"), (2, 7, "NEW"), (3, 1, None)],
        "id int, created int, status string",
    )
    first_poll = queue.poll(jobs_df, str(tmp_path / "first"))
    assert collect_sorted_rows(first_poll.batch, "position", "id") == [(1, 2), (2, 1)]
    second_poll = queue.poll(first_poll.jobs, str(tmp_path / "second"))
    assert_rows(second_poll.batch, [])
    assert_rows(second_poll.jobs, [(1, None, "DONE"), (2, 7, "DONE"), (3, 1, None)])


def test_writers_do_not_overwrite_existing_table(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(2), path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(5), path)
    assert_rows(append_new_rows(spark.range(1, 3), path, "id"), [(0,), (1,), (2,)])


def test_scoped_scratch_dir_deletes_only_its_own_directory(spark):
    outside_scope_df = materialize(spark.range(3))
    with scoped_scratch_dir(spark) as scratch_dir:
        materialize(spark.range(3), scratch_dir)
        assert scratch_dir.startswith(get_shared_dir(spark))
    assert not filesystem.exists(spark, scratch_dir)
    assert outside_scope_df.count() == 3
