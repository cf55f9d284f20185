"""Tests for the line-level CRF against brute-force enumeration, and for document scores on held-out data."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskmill.llm import queries
from deskmill.llm.corpus import (
    is_held_out,
    sample_labelled_docs,
    read_corpus,
    read_training_labels,
)
from deskmill.llm.crf import LinearChainCrf, log_likelihood
from deskmill.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tests.llm.brute_force import make_corpus
from tests.support import assert_rows, read_rows_as_dicts, collect_sorted_rows, table

FEATURES = np.random.default_rng(1).normal(size=(8, 2))
OFFSETS = np.array([0, 5, 5, 6, 8])
LABELS_SCHEMA = "doc_id bigint, label int"
# Synthetic spam.
SPAM_TEXT = "BUY!! NOW!! CHEAP!! BUY!! NOW!! CHEAP!! BUY!! NOW!!"


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return fit_quality_model(
        read_corpus(spark, data_dir), read_training_labels(spark, data_dir, "quality")
    )


@pytest.fixture(scope="module")
def good_lines(data_dir):
    good_ids = {
        row["doc_id"]
        for row in read_rows_as_dicts(data_dir, "labels")
        if row["quality"]
    }
    texts = (
        row["text"]
        for row in read_rows_as_dicts(data_dir, "documents")
        if row["doc_id"] in good_ids
    )
    return list(
        dict.fromkeys(
            line for text in texts for line in text.split("\n") if len(line) > 200
        )
    )


def test_crf_marginals_likelihood_and_gradient_match_brute_force():
    def compute_probs(params):
        emissions = FEATURES @ params[:2] + params[2]
        transitions = [
            i for start, end in pairwise(OFFSETS) for i in range(start + 1, end)
        ]
        scores = np.exp(
            [
                emissions @ y + params[3] * sum(y[i] == y[i - 1] for i in transitions)
                for y in label_seqs
            ]
        )
        return scores / scores.sum()

    label_seqs = np.array(list(product([0, 1], repeat=8)))
    params = np.array([0.7, -1.1, 0.2, 0.9])
    crf = LinearChainCrf(params[:2], *params[2:])
    assert crf.marginals(FEATURES, OFFSETS) == pytest.approx(
        compute_probs(params) @ label_seqs
    )
    log_prob, gradient = log_likelihood(crf, FEATURES, label_seqs[77], OFFSETS)
    assert log_prob == pytest.approx(np.log(compute_probs(params)[77]))
    numerical_gradient = [
        (np.log(compute_probs(params + step)[77]) - log_prob) / 1e-6
        for step in np.eye(4) * 1e-6
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_labels_each_line_and_weights_score_by_line_length(spark, model, good_lines):
    mostly_good = "\n".join(
        [
            *good_lines[:3],
            "",
            SPAM_TEXT,
            f"{SPAM_TEXT} A!!",
            f"{SPAM_TEXT} B!!",
            *good_lines[3:6],
        ]
    )
    mostly_bad = "\n".join([*good_lines[:3], " ".join([SPAM_TEXT] * 200)])
    good_row, bad_row = sorted(
        score_quality(
            make_corpus(spark, [(1, mostly_good), (2, mostly_bad)]), model
        ).collect()
    )
    assert good_row.score > 0.5 > bad_row.score
    assert good_row.n_lines == 9 and {4, 5, 6} <= set(good_row.bad_lines) <= {
        2,
        4,
        5,
        6,
        7,
    }


def test_handles_edge_case_rows(spark, model, good_lines):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, f"{SPAM_TEXT}\n" * 20_000),
        (None, good_lines[0]),
    ]
    docs_df = make_corpus(spark, [*rows, *[(6, "\n".join(good_lines))] * 2])
    scores = collect_sorted_rows(score_quality(docs_df, model), "doc_id", "score")
    assert [round(score) for _, score in scores] == [1, 0, 0, 0, 0, 1, 1]
    assert scores[1:4] == [(1, 0), (2, 0), (3, 0)] and scores[-1] == scores[-2]
    assert_rows(
        drop_low_quality(docs_df, model),
        collect_sorted_rows(docs_df.filter("doc_id IS NULL OR doc_id = 6")),
    )
    assert_rows(score_quality(make_corpus(spark, []), model), [])


def test_score_is_neutral_without_training_labels(spark):
    docs_df = make_corpus(spark, [(1, SPAM_TEXT)])
    assert collect_sorted_rows(
        score_quality(
            docs_df, fit_quality_model(docs_df, table(spark, [], LABELS_SCHEMA))
        ),
        "score",
    ) == [(0.5,)]


def test_training_sample_is_bounded_and_handles_conflicting_or_invalid_labels(spark):
    docs_df = make_corpus(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (2, None),
            (3, "c"),
            (4, "d"),
            (4, "e"),
            (5, "f"),
            (None, "g"),
        ],
    )
    labels_df = table(
        spark,
        [(1, 0), (1, 1), (2, 0), (3, None), (4, 1), (5, 7), (None, 1), (9, 1)],
        LABELS_SCHEMA,
    )
    assert_rows(sample_labelled_docs(docs_df, labels_df, 10), [(1, "a", 1), (2, "", 0)])
    assert sample_labelled_docs(docs_df, labels_df, 1).count() <= 1


def test_classifies_held_out_documents_accurately(spark, data_dir):
    assert (
        read_training_labels(spark, data_dir, "quality").filter(is_held_out()).isEmpty()
    )
    scored_df = queries.quality_scores(spark, data_dir)
    assert scored_df.schema.simpleString().startswith(
        "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int"
    )
    eval_df = scored_df.filter("held_out").join(
        read_corpus(spark, data_dir, "labels"), "doc_id"
    )
    (_, false_pos_rate), (_, true_pos_rate) = collect_sorted_rows(
        eval_df.groupBy("quality").agg(F.avg("predicted"))
    )
    assert false_pos_rate < 0.1 and true_pos_rate > 0.97
