"""Test substring deduplication against a brute-force sliding-window count."""

import hashlib
import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deskmill.llm import queries, suffix_runs
from deskmill.llm.anchors import AnchorConfig
from deskmill.llm.suffix_dedup import dedup_substrings
from deskmill.llm.suffix_runs import Suffix, front_code, merge_runs, read_run
from tests.llm.brute_force import (
    make_corpus,
    random_text,
    find_repeated_passages,
    find_repeated_substrings,
    without_broadcasts,
)
from tests.support import assert_rows, read_rows_as_dicts, sample_dir

WORDS = st.text("ab", max_size=8).map(str.encode)


def merged(runs):
    return list(
        merge_runs(
            [
                read_run(
                    front_code(Suffix(text, text[::-1], 1) for text in sorted(run))
                )
                for run in runs
            ]
        )
    )


def assert_matches_brute_force(spark, rows, min_length, **options):
    expected = find_repeated_substrings([text for _, text in rows], min_length)
    actual_df = dedup_substrings(make_corpus(spark, rows), min_length, **options)
    assert_rows(
        actual_df, [(doc_id, *result) for (doc_id, _), result in zip(rows, expected)]
    )


@settings(deadline=None)
@given(st.lists(st.lists(WORDS), max_size=7))
def test_loser_tree_merge_returns_sorted_suffixes_with_common_prefix_lengths(runs):
    texts = sorted(text for run in runs for text in run)
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *texts], texts)
    ]
    assert merged(runs) == [
        (length, Suffix(text, text[::-1], 1))
        for length, text in zip(prefix_lengths, texts)
    ]


def test_front_coding_compresses_common_prefixes_and_avoids_recomparing_them(
    monkeypatch,
):
    runs = [
        front_code(
            Suffix(b"x" * 1000 + b"%03d" % n, b"", 1) for n in range(start, 800, 8)
        )
        for start in range(8)
    ]
    assert max(map(len, runs)) < 4000
    start_offsets = []
    original_fn = suffix_runs.common_prefix
    monkeypatch.setattr(
        suffix_runs,
        "common_prefix",
        lambda *args: start_offsets.append(args[2]) or original_fn(*args),
    )
    assert len(list(merge_runs(list(map(read_run, runs))))) == 800
    assert sum(offset < 1000 for offset in start_offsets) == len(runs) - 1


@settings(deadline=None)
@given(st.text("ab", max_size=300).map(str.encode), st.sampled_from([1, 5, 40]))
def test_pieces_cover_each_window_once_and_equal_windows_share_anchors(
    text, window_size
):
    window_starts, anchors = [], {}
    for seed, start, length, anchor, repeat_length in (
        AnchorConfig(window_size).pieces(text).tolist()
    ):
        window_starts += range(start, start + length + repeat_length - window_size + 1)
        for offset in range(length - window_size + 1):
            window_anchor = seed, anchor - offset
            assert (
                anchors.setdefault(
                    text[start + offset : start + offset + window_size], window_anchor
                )
                == window_anchor
            )
    assert window_starts == list(range(len(text) - window_size + 1))


def test_handles_edge_case_rows_and_repeats_near_min_length(spark):
    shared = random_text(1, 300)
    rows = [
        (doc_id, f"{doc_id}{shared[:length]}{doc_id}")
        for doc_id, length in enumerate([399, 400, 400, 401, 900])
    ]
    rows += [
        (5, shared[1000:1399]),
        (6, f"{shared[1000:1399]}|{shared[1400:1799]}"),
        (7, f"|{shared[1400:1799]}"),
    ]
    rows += [
        (8, None),
        (9, ""),
        (None, "é" * 200 + "è"),
        *[(10, random_text(2, 99))] * 2,
        (10, random_text(3, 99)),
    ]
    rows += [
        (11, "a" * 400),
        (12, "b" * 401),
        (13, f"<{'abc ' * 30_000}>"),
        (14, "z" * 100_000),
    ]
    rows += [
        (
            15,
            f"{random_text(4, 30_000)} {random_text(5, 99)} {random_text(6, 9)} {random_text(5, 99)}",
        )
    ]
    rows += [(16, random_text(4, 30_000)[32_500:33_100]), (17, "é" * 199 + "ê")]
    assert_matches_brute_force(spark, rows, 400)


@pytest.mark.parametrize(("alphabet", "length"), [("ab", 13), ("abcdefgh", 64)])
def test_splitting_skewed_seeds_preserves_results(spark, alphabet, length):
    rng = random.Random(length)

    def random_string(size):
        return "".join(rng.choices(alphabet, k=size))

    passages = [
        random_string(length - 3),
        random_string(length + 9),
        random_string(3 * length),
        "ab" * length,
        random_string(4),
    ]
    rows = [
        (
            n,
            "".join(
                rng.choice([*passages, random_string(3), random_string(20)])
                for _ in range(4)
            ),
        )
        for n in range(120)
    ]
    with without_broadcasts(spark):
        assert_matches_brute_force(spark, rows, length, max_variants=3)


def test_handles_corpus_without_duplicates(spark):
    assert_matches_brute_force(spark, [], 400)
    assert_matches_brute_force(spark, [(1, random_text(1, 200)), (2, None)], 400)


def test_reports_passages_over_fifty_words_even_if_too_short_to_remove(spark, tmp_path):
    longer = " ".join(f"a{n}" for n in range(51))
    shorter = " ".join(f"b{n}" for n in range(50))
    texts = [
        f"{random_text(n, 40)} {passage} {random_text(n + 9, 40)}"
        for n, passage in enumerate([longer, shorter] * 2)
    ]
    make_corpus(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (doc_id, len(text), 0, 0, hashlib.sha256(text.encode()).hexdigest(), n_words)
        for doc_id, (text, n_words) in enumerate(zip(texts, [51, 0, 51, 0]))
    ]
    assert_rows(queries.repeated_substrings(spark, str(tmp_path)), expected)
    assert_rows(
        queries.repeated_substrings(spark, str(tmp_path), passage_words=0),
        [row[:-1] for row in expected],
    )


@pytest.mark.parametrize("n_words", [1, 7])
def test_passages_match_whole_words_regardless_of_whitespace(spark, n_words):
    rng = random.Random(n_words)
    words = ["a", "ab", "é\u00a0名"]
    separators = [" ", "\n", "\t\r", "\v\f "]
    rows = [
        (n, "".join(rng.choice(words) + rng.choice(separators) for _ in range(n)))
        for n in range(40)
    ]
    rows += [
        (40, None),
        (41, " \n"),
        (None, "z " * 9_000),
        *[(42, random_text(1, 99))] * 2,
        (42, random_text(2, 99)),
    ]
    texts = [text for _, text in rows]
    expected = zip(
        rows,
        find_repeated_substrings(texts, 400),
        find_repeated_passages(texts, n_words),
    )
    with without_broadcasts(spark):
        actual_df = dedup_substrings(
            make_corpus(spark, rows), max_variants=3, passage_words=n_words
        )
        assert_rows(
            actual_df,
            [
                (doc_id, *dedup_result, passages)
                for (doc_id, _), dedup_result, passages in expected
            ],
        )


def test_sample_matches_brute_force(spark):
    rows = read_rows_as_dicts(sample_dir("sf0.001"), "documents")
    texts = [row["text"] for row in rows]
    word_counts = [
        sum(end - start for start, end in passages)
        for passages in find_repeated_passages(texts, 51)
    ]
    expected = [
        (
            row["doc_id"],
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
            n_words,
        )
        for row, (size, spans, deduped), n_words in zip(
            rows, find_repeated_substrings(texts, 400), word_counts
        )
    ]
    assert_rows(queries.repeated_substrings(spark, sample_dir("sf0.001")), expected)
