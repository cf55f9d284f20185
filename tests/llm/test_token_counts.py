"""Test trie-based token counts against exhaustive segmentation and a reference unigram tokenizer."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from deskmill.llm import queries
from deskmill.llm.corpus import tokenizer_file
from deskmill.llm.token_counts import (
    COUNT_BITS,
    SCORE_UNITS,
    ForwardTrie,
    UnigramModel,
    count_tokens,
)
from tests.llm.brute_force import make_corpus
from tests.support import (
    assert_rows,
    get_physical_plan,
    read_rows_as_dicts,
    collect_sorted_rows,
    sample_dir,
)

SMALL_MODEL = UnigramModel(
    {"▁": -1.0, "a": -2.0, "b": -2.0, "ab": -4.0, "▁a": -2.5, "bab": -3.0}
)


def segmentations(word, scores):
    if not word:
        yield 0.0, 0
    for end in range(1, len(word) + 1):
        if word[:end] in scores or end == 1:
            cost = -scores.get(word[:end], min(scores.values()) - 10)
            count = 1 if word[:end] in scores else len(word[0].encode())
            yield from (
                (cost + tail_cost, count + tail_count)
                for tail_cost, tail_count in segmentations(word[end:], scores)
            )


@settings(max_examples=150, deadline=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.integers(-6, -1).map(float),
        min_size=1,
    ),
    st.lists(st.text("abé😀", max_size=9)),
    st.sampled_from([(1000, 64), (5, 64), (1000, 3)]),
)
def test_trie_selects_segmentation_by_lowest_cost_then_fewest_tokens(
    scores, words, limits
):
    trie = ForwardTrie(UnigramModel(scores), *limits)
    for word in words:
        scaled_cost, token_count = divmod(trie.insert(word), 1 << COUNT_BITS)
        assert (scaled_cost / SCORE_UNITS, token_count) == min(
            segmentations(word, scores)
        )


def test_shared_prefix_is_scored_once():
    trie = ForwardTrie(SMALL_MODEL)
    for word in ("abab", "abba", "ab", "abab"):
        trie.insert(word)
    assert len(trie.costs) == 1 + 6


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, " "),
        (4, "bab é"),
        (4, "bab é"),
        (5, "b" * 200_000),
        (6, "a " * 99_999 + "a"),
    ]
    expected = [(1, 0, 0, 0), (2, 0, 0, 0), (None, 2, 2, -2), *[(4, 2, 5, -19)] * 2]
    expected_long_docs = [(5, 1, 200_001, -400_001), (6, 100_000, 100_000, -250_000)]
    assert_rows(
        count_tokens(make_corpus(spark, rows), SMALL_MODEL),
        expected + expected_long_docs,
    )
    assert_rows(count_tokens(make_corpus(spark, []), SMALL_MODEL), [])


def test_sample_counts_match_reference_tokenizer_without_shuffle(spark):
    scores = UnigramModel.load(tokenizer_file(queries.PIECE_TOKENIZER)).scores
    reserved = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    reference = Unigram(
        [*((token, 0.0) for token in reserved), *scores.items()],
        unk_id=0,
        byte_fallback=True,
    )
    expected = [
        (
            row["doc_id"],
            sum(len(reference.tokenize(f"▁{word}")) for word in row["text"].split(" ")),
        )
        for row in read_rows_as_dicts(sample_dir("sf0.001"), "documents")
    ]
    counts_df = queries.unigram_token_counts(spark, sample_dir("sf0.001"))
    assert "Exchange" not in get_physical_plan(counts_df)
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == sorted(expected)
    assert sum(map(math.exp, scores.values())) == pytest.approx(1)
