"""Tests for SimHash decontamination against a brute-force comparison of every window and benchmark item."""

import math
import random
import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from deskmill.llm import queries
from deskmill.llm.decontamination import (
    FINGERPRINT_BITS,
    build_block_index,
    find_contamination,
    simhash,
    join_within_radius,
)
from deskmill.llm.staging import write_stage_table
from tests.llm.brute_force import make_corpus, random_text, without_broadcasts
from tests.recording import recorded
from tests.support import (
    assert_rows,
    assert_scalable_plans,
    canonical,
    read_rows_as_dicts,
    collect_sorted_rows,
    sample_dir,
    table,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def make_shingles(words):
    return list(zip(*(words[offset:] for offset in range(5))))


def build_match_targets(text, weight_fn, min_part_weight):
    """Yield (words, word weights, minimum covered weight) for the full item and each partial target."""
    words = tokenize(text)
    shingles = make_shingles(words)
    positions = iter(range(len(words)))
    weights = [
        min(map(weight_fn, shingles[max(i - 4, 0) : i + 1])) for i in range(len(words))
    ]
    lines = [
        [next(positions) for _ in tokenize(line)]
        for line in text.split("\n")
        if tokenize(line)
    ]
    parts = [sorted({*lines[0], *lines[-1]})]
    for start in range(len(lines)):
        parts += [
            span
            for span in accumulate(lines[start:])
            if sum(weights[i] for i in span) >= min_part_weight
        ][:1]
    yield words, weights, 0
    for part in parts:
        yield [words[i] for i in part], [weights[i] for i in part], min_part_weight


def covered_weight(window, words, weights):
    remaining = Counter(make_shingles(window))
    covered = set()
    for i, shingle in enumerate(make_shingles(words)):
        if remaining[shingle]:
            remaining[shingle] -= 1
            covered.update(range(i, i + 5))
    return sum(weights[i] for i in covered)


def assert_matches_brute_force(actual, rows, items):
    item_shingles = {
        text: set(make_shingles(tokenize(text)))
        for _, text in items
        if len(tokenize(text)) >= 5
    }
    doc_freq = Counter(
        shingle for shingles in item_shingles.values() for shingle in shingles
    )

    def idf_weight(shingle=None):
        return round(math.log1p(len(item_shingles) / doc_freq.get(shingle, 1)) * 1e6)

    def find_matches(words, text):
        for target_words, weights, min_weight in build_match_targets(
            text, idf_weight, 8 * idf_weight()
        ):
            for start in range(max(len(words) - len(target_words), 0) + 1):
                window = words[start : start + len(target_words)]
                covered = covered_weight(window, target_words, weights)
                if covered >= min_weight and 5 * covered >= 4 * sum(weights):
                    yield min_weight == 0, covered, covered / sum(
                        weights
                    ), -start, -len(window)

    expected = []
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        doc_shingles = set(make_shingles(words))
        for item_id, text in {
            item for item in items if doc_shingles & item_shingles.get(item[1], set())
        }:
            if best := max(find_matches(words, text), default=None):
                expected.append((doc_id, item_id, -best[3], -best[4], best[2]))
    actual, expected = collect_sorted_rows(actual.drop("distance")), canonical(expected)
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx([row[4] for row in expected])
    return {row[0] for row in actual}


def test_simhash_is_bitwise_majority_of_word_hashes(spark):
    words_df = table(
        spark,
        [(random_text(size, size).split(),) for size in (0, 1, 2, 41, 5000)],
        "words array<string>",
    )
    hashed_df = words_df.select(
        F.expr("transform(words, word -> xxhash64(word))"), simhash(F.col("words"))
    )
    for hashes, fingerprint in hashed_df.collect():
        bit_counts = [
            sum(value >> bit & 1 for value in hashes) for bit in range(FINGERPRINT_BITS)
        ]
        assert fingerprint == sum(
            1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
        )


@pytest.mark.parametrize("radius", [3, 14])
def test_block_index_finds_each_pair_within_hamming_radius_once(spark, radius):
    rng = random.Random(radius)
    items = [(key, 9, rng.getrandbits(FINGERPRINT_BITS)) for key in range(20)]
    flips = [
        rng.sample(range(FINGERPRINT_BITS), radius + rng.randint(-3, 1))
        for _ in range(100)
    ]
    windows = [
        (9, item[2] ^ sum(1 << bit for bit in bits))
        for item in items
        for bits in [*flips, range(0, 56, 4)]
    ]
    index_df = write_stage_table(
        build_block_index(
            table(spark, items, "item_key int, n_words int, fingerprint bigint"), radius
        )
    )
    pairs = [
        (*window, key, (window[1] ^ value).bit_count())
        for window in windows
        for key, _, value in items
    ]
    matches_df = join_within_radius(
        table(spark, windows, "n_words int, fingerprint bigint"), index_df, radius
    )
    assert_rows(matches_df, [pair for pair in pairs if pair[3] <= radius])


def test_detects_exact_and_edited_copies_without_python_udfs_or_broadcasts(spark):
    long_text = random_text(1, 80)
    short_text = random_text(2, 5)
    preamble = random_text(3, 12)
    items = [
        (1, long_text),
        (1, long_text),
        (2, short_text),
        (3, f"{preamble} {random_text(4, 20)}"),
        (4, f"{preamble} {random_text(5, 20)}"),
    ]
    items += [
        (None, "la " * 9),
        (6, None),
        (7, ""),
        (8, "four words only here"),
        (9, short_text),
    ]
    words = long_text.split()
    rows = [
        (
            1,
            f"{random_text(6, 30)} {long_text.upper()}\n{random_text(7, 30)} {long_text}",
        ),
        (2, " ".join([random_text(8, 9), *words[:40], "changed", *words[41:]])),
        (3, ", ".join([*words[:30], *words[31:], random_text(9, 9)])),
        (4, " ".join([random_text(10, 20), *words[6:], random_text(11, 20)])),
        *[(5, short_text)] * 2,
        (None, f"{random_text(12, 20_000)} {items[3][1]}"),
        (7, "la " * 300),
        (20, f"{' '.join(words[:50])} {random_text(13, 50)}"),
        (21, " ".join(reversed(words))),
        (22, f"{preamble} {random_text(14, 40)} four words only here"),
        (23, None),
        (24, ""),
    ]
    with without_broadcasts(spark), recorded(spark) as recording:
        matches_df = find_contamination(
            make_corpus(spark, rows), table(spark, items, ITEMS_SCHEMA)
        )
        assert assert_matches_brute_force(matches_df, rows, items) == {
            1,
            2,
            3,
            4,
            5,
            None,
            7,
        }
    assert_scalable_plans(recording.plans)
    assert not re.search(
        "Python|Pandas|Arrow|BroadcastHashJoin", "".join(recording.plans)
    )


def test_detects_items_with_one_word_or_20_percent_of_words_changed(spark):
    items = [(size, random_text(size, size)) for size in range(11, 60)]
    rows = []
    for size, text in items:
        words, middle = text.split(), size // 2
        rows.append(
            (size, " ".join([*words[:middle], "changed", *words[middle + 1 :]]))
        )
        rows.append((-size, " ".join(words[size // 5 :] + ["changed"] * (size // 5))))
    matches_df = find_contamination(
        make_corpus(spark, rows), table(spark, items, ITEMS_SCHEMA)
    )
    assert assert_matches_brute_force(matches_df, rows, items) == {
        doc_id for doc_id, _ in rows
    }


def test_detects_partial_items_but_ignores_short_and_shared_lines(spark):
    lines = [
        random_text(seed, size) for seed, size in enumerate([4, 20, 1, 6, 6, 18, 6])
    ]
    heading = random_text(10, 12)
    items = [
        (0, "\n".join(lines)),
        *((i, f"{heading}\n\n{random_text(i, 20)}") for i in range(11, 20)),
    ]
    line_subsets = [[1], [3, 4], [0, 6], [0, 1, 3, 4, 5, 6], [3], [0]]
    excerpts = [
        *("\n".join(lines[i] for i in subset) for subset in line_subsets),
        heading,
    ]
    rows = [
        (i, f"{random_text(30, 40)} {excerpt} {random_text(31, 40)}")
        for i, excerpt in enumerate(excerpts)
    ]
    matches_df = find_contamination(
        make_corpus(spark, rows), table(spark, items, ITEMS_SCHEMA)
    )
    assert assert_matches_brute_force(matches_df, rows, items) == {0, 1, 2, 3}


def test_document_shorter_than_item_is_compared_as_single_window(spark):
    words = random_text(1, 40).split()
    rows = list(
        enumerate(map(" ".join, [words[:39], words[4:36], words[:31], words[:4]]))
    )
    matches_df = find_contamination(
        make_corpus(spark, rows), table(spark, [(7, " ".join(words))], ITEMS_SCHEMA)
    )
    assert_rows(matches_df.drop("distance"), [(0, 7, 0, 39, 0.975), (1, 7, 0, 32, 0.8)])


def test_empty_inputs_return_no_matches(spark):
    rows = [(1, random_text(1, 9))]
    assert_rows(
        find_contamination(make_corpus(spark, []), table(spark, rows, ITEMS_SCHEMA)), []
    )
    assert_rows(
        find_contamination(make_corpus(spark, rows), table(spark, [], ITEMS_SCHEMA)), []
    )


def test_matches_brute_force_on_sample_data(spark):
    data_dir = sample_dir("sf0.01")
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows_as_dicts(data_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"])
        for row in read_rows_as_dicts(data_dir, "benchmark")
    ]
    assert assert_matches_brute_force(
        queries.benchmark_contamination(spark, data_dir), rows, items
    )
