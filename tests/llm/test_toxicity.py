"""Test toxicity scoring and check fuzzy matching against a reference edit distance. All insults are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deskmill.llm import queries
from deskmill.llm.corpus import read_corpus
from deskmill.llm.fuzzy import LexiconTrie, Term
from deskmill.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tests.llm.brute_force import make_corpus, apply_random_edits, random_text
from tests.support import assert_rows, collect_sorted_rows, sample_dir, table

LABELS_SCHEMA = "doc_id bigint, label int"
LEXICON_MODEL = ToxicityModel.of_terms(
    [Term("idiot"), Term("worthless"), Term("moron", is_stem=True)]
)


def edit_distance(source, target, match_prefix):
    row = range(len(target) + 1)
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return min(row) if match_prefix else row[-1]


def scores(spark, model, *texts):
    scored_df = score_toxicity(make_corpus(spark, list(enumerate(texts))), model)
    return [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.builds(Term, st.text("ab", min_size=1, max_size=11), st.booleans()),
        unique=True,
    ),
    st.lists(
        st.text("ab汉", min_size=1, max_size=14)
        | st.text("ab", min_size=7, max_size=80)
    ),
)
def test_trie_matches_exactly_the_terms_within_max_edit_distance(terms, words):
    expected = [
        (word_idx, term_idx, distance)
        for word_idx, word in enumerate(words)
        for term_idx, term in enumerate(terms)
        if (distance := edit_distance(term.text, word, term.is_stem)) <= term.max_edits
    ]
    assert sorted(zip(*LexiconTrie(terms).match(words))) == expected


def test_misspelled_abuse_is_toxic_but_quoted_abuse_is_not(spark):
    abusive = [
        "You idiot!",
        "you 1diot",
        "You are w0rthles.",
        "Morons, all of you",
        "'Nice' try, you idiot",
    ]
    quoted = [
        'She said "you idiot" and left.',
        "He was called an idiot in the review.",
        "“Worthless,” it read.",
    ]
    assert (
        min(scores(spark, LEXICON_MODEL, *abusive))
        > 0.7
        > 0.3
        > max(scores(spark, LEXICON_MODEL, *quoted))
    )


def test_stem_matches_with_one_substitution_deletion_or_insertion():
    matches = LexiconTrie([Term("blorfen", is_stem=True)]).match(
        ["bl0rfenish", "blrfenish", "bloorfens", "bl0rf3ns"]
    )
    assert sorted(zip(*matches)) == [(0, 0, 1), (1, 0, 1), (2, 0, 1)]


def test_long_term_keeps_its_max_edit_distance_alongside_shorter_stem(spark):
    insults = ["blorfenheaded", "blorfenish", "blorfens", "blorfeny"]
    toxic = [
        f"{random_text(n, 30)} {insults[n % 4]} {random_text(n + 900, 9)}"
        for n in range(80)
    ]
    rows = list(enumerate([*toxic, *(random_text(n, 50) for n in range(100, 500))]))
    model = fit_toxicity_model(
        make_corpus(spark, rows),
        table(spark, [(n, int(n < 80)) for n, _ in rows], LABELS_SCHEMA),
        [],
    )
    assert {Term("blorfen", is_stem=True), Term("blorfenheaded")} <= set(model.terms)
    assert min(scores(spark, model, "you bl0rfenoid", "you bl0rf3nheaded")) > 0.7


def test_zero_weight_fuzzy_stem_match_does_not_mask_word_match(spark):
    model = ToxicityModel.of_terms(
        [Term("blorfen", is_stem=True), Term("blorfenheaded")]
    )
    model.weights[0, 1:] = 0
    assert [
        round(score)
        for score in scores(spark, model, "you bl0rfenhead3d", "you bl0rfenoid")
    ] == [1, 0]


def test_handles_edge_case_rows(spark):
    filler = "so it goes " * 40_000
    rows = [
        (1, None),
        (2, ""),
        (3, "x" * 100_000),
        (4, f"{filler} you"),
        (None, "IDIOT"),
    ]
    rows += [(6, f"{filler} idiiot")] * 2
    scored_df = score_toxicity(make_corpus(spark, rows, partitions=1), LEXICON_MODEL)
    clean_rows = [(doc_id, 0.0, []) for doc_id in range(1, 5)]
    matched_rows = [
        (None, 1.0, [("idiot", "idiot", 0, 1.0, 1.0)]),
        *[(6, 0.0, [("idiiot", "idiot", 1, 0.85, 1.0)])] * 2,
    ]
    assert_rows(
        scored_df.withColumn("score", F.round("score")), clean_rows + matched_rows
    )
    assert_rows(score_toxicity(make_corpus(spark, []), LEXICON_MODEL), [])
    assert scores(spark, ToxicityModel.of_terms([]), "idiot") == [0]


def test_fit_learns_new_terms_and_allowlist_but_ignores_near_duplicates(spark):
    toxic = [
        f"{random_text(n, 30)} blorfen {random_text(-n, 9)} snarkle {random_text(n + 900, 9)}"
        for n in range(1, 41)
    ]
    near_duplicates = [
        apply_random_edits(f"{toxic[0]} a harmless remark", n, 1) for n in range(40)
    ]
    clean = [
        f"{random_text(n, 50)} {'sparkle' * (n % 9 == 0)}" for n in range(100, 500)
    ]
    rows = list(enumerate([*toxic, *near_duplicates, *clean]))
    model = fit_toxicity_model(
        make_corpus(spark, rows),
        table(spark, [(n, int(n < 80)) for n, _ in rows], LABELS_SCHEMA),
        [],
    )
    assert (
        model.terms == [Term("blorfen"), Term("snarkle")]
        and "sparkle" in model.innocent
    )
    misspelled_score, benign_score = scores(
        spark, model, "what a bl0rfen snarkkle", "sparkle sparkle, a harmless remark"
    )
    assert misspelled_score > 0.7 and benign_score == 0


def test_fit_without_labels_falls_back_to_default_lexicon(spark):
    model = fit_toxicity_model(make_corpus(spark, []), table(spark, [], LABELS_SCHEMA))
    assert [
        round(score) for score in scores(spark, model, "you moron", "good morning")
    ] == [1, 0]


@pytest.mark.parametrize(("sample", "least_recall"), [("sf0.01", 0.8), ("sf0.1", 0.92)])
def test_held_out_predictions_meet_recall_and_false_positive_thresholds(
    spark, sample, least_recall
):
    scored_df = queries.toxicity_scores(spark, sample_dir(sample))
    held_out_df = scored_df.filter("held_out").join(
        read_corpus(spark, sample_dir(sample), "labels"), "doc_id"
    )
    (_, false_positive_rate), (_, recall) = collect_sorted_rows(
        held_out_df.groupBy("toxic").agg(F.avg("predicted"))
    )
    assert false_positive_rate < 0.01 and recall > least_recall
