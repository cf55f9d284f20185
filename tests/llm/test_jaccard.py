"""Tests for the pigeonhole-based Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deskmill.llm import jaccard, queries
from deskmill.llm.components import connected_components
from deskmill.llm.segments import SimilarityConfig, allocate_probes
from tests.llm import brute_force
from tests.llm.brute_force import (
    make_corpus,
    apply_random_edits,
    random_text,
    without_broadcasts,
)
from tests.recording import recorded
from tests.support import (
    assert_rows,
    assert_scalable_plans,
    read_rows_as_dicts,
    sample_dir,
    table,
)


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÉé \t\n\x0b ", max_size=40), min_size=1),
    st.sampled_from([1, 2, 5]),
)
def test_hashing_preserves_shingle_intersection_sizes(texts, width):
    config = SimilarityConfig(width)
    exact = [config.shingles(text.encode()) for text in texts]
    hashed = list(map(set, config.hashed_sets(pa.array(texts))))
    assert [len(a & b) for a in exact for b in exact] == [
        len(a & b) for a in hashed for b in hashed
    ]


@settings(max_examples=300, deadline=None)
@given(st.integers(1, 600), st.floats(0, 1), st.sampled_from([30, 80, 100]))
def test_sets_at_threshold_share_a_band_with_enough_segments(
    overlap, split_ratio, percent
):
    config = SimilarityConfig(percent=percent)
    n_diffs = overlap * 100 // percent - overlap
    small, large = sorted(
        [
            overlap + int(n_diffs * split_ratio),
            overlap + n_diffs - int(n_diffs * split_ratio),
        ]
    )
    band = small.bit_length()
    assert band in config.bands(small) and band in config.bands(large)
    for size in (small, large):
        max_diffs = config.max_differences(size, config.largest_partner(size, band))
        assert (
            n_diffs
            <= max_diffs
            < len(config.place(np.zeros(1, np.uint64), band).subsets)
        )


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (1, 60)])
def test_components_match_brute_force(spark, width, percent):
    rng = random.Random(width)
    texts = [
        apply_random_edits(random_text(size, size), seed, seed % 4)
        for size in range(30, 150, 5)
        for seed in range(size, size + 4)
    ]
    for size in (8, 12, 16, 28, 32, 60, 64, 124, 256):
        at_threshold, below_threshold = (
            random_text(size + 1000 * extra, size * 5 // 4 + extra).split()
            for extra in (4, 5)
        )
        texts += map(
            " ".join,
            (
                at_threshold,
                at_threshold[: size + 4],
                below_threshold,
                below_threshold[: size + 4],
            ),
        )
    chain_words = random_text(3000, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        " ".join(rng.choices("abcdefghijklm", k=rng.randint(1, 9))) for _ in range(60)
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "A b",
        "a\tB ",
        "É",
        "é",
        random_text(4000, 40_000),
        apply_random_edits(random_text(4000, 40_000), 1, 300),
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (5, texts[5]),
        (5, "other text"),
        (None, "a b"),
        (None, "no id at all"),
    ]
    with without_broadcasts(spark), recorded(spark) as recording:
        components_df = jaccard.jaccard_components(
            make_corpus(spark, rows), SimilarityConfig(width, percent)
        )
        assert_rows(components_df, brute_force.jaccard_components(rows, width, percent))
    assert_scalable_plans(recording.plans)


def test_large_near_duplicate_group_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    pair_counts, verify = [], jaccard._verify
    monkeypatch.setattr(
        jaccard,
        "_verify",
        lambda df, *args: pair_counts.append(df.count()) or verify(df, *args),
    )
    rows = [
        (doc_id, apply_random_edits(random_text(1, 100), doc_id, 2 * (doc_id != 777)))
        for doc_id in range(1500)
    ]
    components_df = (
        jaccard.jaccard_components(make_corpus(spark, rows))
        .select("component_id", "component_size")
        .distinct()
    )
    assert_rows(components_df, [(0, 1500)])
    assert sum(pair_counts) < 10 * len(rows)


def test_similarity_graph_contains_all_edges_between_distinct_sets(spark):
    config = SimilarityConfig()
    texts = [
        apply_random_edits(random_text(1, 68), seed, seed % 3) for seed in range(150)
    ]
    edges_df, members_df = jaccard.build_similarity_graph(
        make_corpus(spark, list(enumerate(texts)))
    )
    shingles = {
        key: config.shingles(texts[doc_id].encode())
        for doc_id, key in members_df.collect()
    }
    expected_edges = [
        pair
        for pair in combinations(sorted(shingles), 2)
        if config.links(*map(shingles.get, pair))
    ]
    assert members_df.count() == 150 and len(expected_edges) > 100
    assert sorted(tuple(sorted(pair)) for pair in edges_df.collect()) == expected_edges


def test_allocate_probes_skips_most_expensive_steps():
    lookups = np.array(
        [(0, 0, 900), (0, 1, 0), (1, 0, 1), (1, 1, 2), (1, 1, 0), (2, 0, 4), (2, 1, 70)]
    )
    assert allocate_probes(*lookups.T, spare=3).tolist() == [
        False,
        False,
        True,
        True,
        False,
        True,
        False,
    ]


def test_empty_input_returns_no_rows(spark):
    assert_rows(jaccard.jaccard_components(make_corpus(spark, [])), [])


def test_finds_connected_components_spanning_multiple_tasks(spark):
    path = random.Random(1).sample(range(1, 300), 299)
    edges = [
        *zip(path, path[1:]),
        *((1500, leaf) for leaf in range(1000, 1400)),
        (7000, 7000),
        (1500, 1000),
    ]
    with without_broadcasts(spark):
        components_df = connected_components(
            table(spark, edges, "a bigint, b bigint"), links_per_task=150
        )
    assert_rows(
        components_df,
        [(node, 1) for node in range(2, 300)]
        + [(node, 1000) for node in [*range(1001, 1400), 1500]],
    )


def test_matches_brute_force_on_sample_data(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows_as_dicts(sample_dir("sf0.01"), "documents")
    ]
    assert_rows(
        queries.near_duplicate_groups(spark, sample_dir("sf0.01")),
        brute_force.jaccard_components(rows),
    )
