"""Tests that each corpus pipeline stage filters or transforms the output of the previous stage."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from deskmill.llm.corpus import read_corpus, tokenizer_file
from deskmill.llm.queries import BPE_TOKENIZER
from deskmill.llm.staging import write_stage_table
from tests.llm import brute_force
from tests.llm.brute_force import make_corpus, apply_random_edits, random_text
from tests.support import (
    assert_rows,
    read_rows_as_dicts,
    collect_sorted_rows,
    sample_dir,
    table,
)

FOLDER = "sf0.001"
EDGE_CASE_ROWS = [
    (90, None),
    (91, ""),
    (92, " "),
    (None, random_text(90, 30)),
    (93, random_text(91, 30_000)),
]


def after(stage, spark, rows):
    docs_df = make_corpus(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    result_df = write_stage_table(stage(spark, docs_df, sample_dir(FOLDER)))
    assert result_df.dtypes == docs_df.dtypes
    assert_rows(
        result_df.drop("doc_id", "text", "n_chars").distinct(), [docs_df.first()[2:-1]]
    )
    assert result_df.filter("NOT n_chars <=> length(text)").isEmpty()
    return result_df.select("doc_id", "text")


def test_quality_filter_drops_spam_and_blank_documents(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows_as_dicts(sample_dir(FOLDER), "documents")
    ]
    good_ids = {
        row["doc_id"]
        for row in read_rows_as_dicts(sample_dir(FOLDER), "labels")
        if row["quality"]
    }
    long_text = "\n".join(text for doc_id, text in rows if doc_id in good_ids)
    # Add null and blank texts, synthetic spam, and long high-quality documents.
    rows += [
        (-1, None),
        (-2, ""),
        (-3, " "),
        (-4, "BUY!! NOW!! " * 50),
        (-5, long_text),
        (-5, long_text),
        (None, long_text),
    ]
    filtered_df = after(corpus_pipeline.filter_quality, spark, rows)
    assert_rows(filtered_df.filter("doc_id < 0 OR doc_id IS NULL"), rows[-3:])


def test_tokenize_encodes_every_row(spark):
    encoded_df = corpus_pipeline.tokenize(
        spark, make_corpus(spark, EDGE_CASE_ROWS * 2), sample_dir(FOLDER)
    )
    has_tokens = [(90, False), (91, False), (92, False), (None, True), (93, True)]
    assert_rows(encoded_df.select("doc_id", F.col("n_tokens") > 0), has_tokens * 2)


def test_removes_boilerplate_and_drops_boilerplate_only_documents(spark):
    rows = [
        (doc_id, f"{random_text(doc_id, 20)}\nAll rights reserved.")
        for doc_id in range(5)
    ]
    cleaned_df = after(
        corpus_pipeline.remove_boilerplate,
        spark,
        [*rows, (5, "All rights reserved.\n"), *EDGE_CASE_ROWS, *EDGE_CASE_ROWS[:1]],
    )
    assert_rows(
        cleaned_df,
        [
            *((doc_id, random_text(doc_id, 20)) for doc_id in range(5)),
            *EDGE_CASE_ROWS,
            *EDGE_CASE_ROWS[:1],
        ],
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = random_text(1, 200)
    duplicate_text = random_text(2, 200)
    rows = [
        (3, text),
        (None, text),
        *[(2, apply_random_edits(text, 1, 1))] * 3,
        (7, "twice"),
        (7, "twice"),
        (8, duplicate_text),
        (9, duplicate_text),
    ]
    deduped_df = after(
        corpus_pipeline.remove_near_duplicates,
        spark,
        [*rows, *EDGE_CASE_ROWS, (94, None)],
    )
    assert_rows(
        deduped_df,
        [rows[2], (7, "twice"), (8, duplicate_text), *EDGE_CASE_ROWS, (94, None)],
    )


def test_removes_benchmark_leaks(spark):
    leak = (
        1,
        f"{random_text(1, 50)} {read_rows_as_dicts(sample_dir(FOLDER), 'benchmark')[0]['text']}",
    )
    assert_rows(
        after(
            corpus_pipeline.remove_benchmark_leaks,
            spark,
            [leak, leak, *EDGE_CASE_ROWS, *EDGE_CASE_ROWS],
        ),
        EDGE_CASE_ROWS * 2,
    )


def test_removes_benchmark_leaks_after_middle_lines_are_stripped_as_boilerplate(
    spark, tmp_path
):
    first = random_text(1, 14)
    middle = random_text(2, 20)
    last = random_text(3, 16)
    item = f"{first}\n{middle}\n{last}"
    data_dir = str(tmp_path)
    table(spark, [(1, item)], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    leaks = [
        (
            doc_id,
            f"{random_text(doc_id, 30)} {item} {random_text(doc_id + 10, doc_id * 3)}",
        )
        for doc_id in range(10, 16)
    ]
    clean_row = (1, random_text(4, 60))
    cleaned_df = write_stage_table(
        corpus_pipeline.remove_boilerplate(
            spark, make_corpus(spark, [*leaks, clean_row]), data_dir
        )
    )
    assert cleaned_df.filter(F.col("text").contains(f"{first}\n{last}")).count() == len(
        leaks
    )
    assert_rows(
        corpus_pipeline.remove_benchmark_leaks(spark, cleaned_df, data_dir).select(
            "doc_id", "text"
        ),
        [clean_row],
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, stage):
    assert_rows(
        stage(
            spark,
            write_stage_table(read_corpus(spark, sample_dir(FOLDER)).limit(0)),
            sample_dir(FOLDER),
        ),
        [],
    )


def test_pipeline_end_to_end(spark, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs_df, data_dir):
            stage_inputs.append(dict(collect_sorted_rows(docs_df, "doc_id", "text")))
            return stage(spark, docs_df, data_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded_df = corpus_pipeline.run(spark, sample_dir("sf0.01"))
    raw, filtered, cleaned, deduped, decontaminated = stage_inputs
    assert (
        raw.keys()
        > filtered.keys()
        >= cleaned.keys()
        > deduped.keys()
        > decontaminated.keys()
    )
    assert len(decontaminated) > 0.7 * len(raw) and sum(
        map(len, cleaned.values())
    ) < sum(map(len, filtered.values()))
    assert deduped.keys() == {
        row[2] for row in brute_force.jaccard_components(list(cleaned.items()))
    }
    items = [
        row["text"] for row in read_rows_as_dicts(sample_dir("sf0.01"), "benchmark")
    ]
    assert not any(item in text for item in items for text in decontaminated.values())
    expected = Tokenizer.from_file(tokenizer_file(BPE_TOKENIZER)).encode_batch(
        list(decontaminated.values())
    )
    assert_rows(
        encoded_df,
        [
            (doc_id, len(tokens.ids), tokens.ids)
            for doc_id, tokens in zip(decontaminated, expected)
        ],
    )
