"""Tests for streaming BPE encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import json
import random
from array import array
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from deskmill.llm import bpe, queries
from deskmill.llm.corpus import tokenizer_file
from deskmill.llm.transducer import MergeTransducer, required_lookahead
from tests.llm.brute_force import make_corpus, random_text
from tests.support import (
    assert_rows,
    get_physical_plan,
    read_rows_as_dicts,
    sample_dir,
    table,
)

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *(
        "a",
        "the",
        "ing",
        "A",
        "Σ",
        "ΟΔΟΣ",
        "İ",
        "é",
        "é",
        "̴",
        "߽",
        "Ɤ",
        "՘",
        "汉",
        "😀",
    ),
    *(
        "ᄀ",
        "ᅡ",
        "ᆨ",
        "1",
        "²",
        "'",
        "'ll",
        "'r",
        "e",
        "s",
        "!",
        "...",
        "<",
        "̸",
        "<|endoftext|>",
    ),
    *(" ", "  ", "\n", "\t", " ", " ", "\x1c", "\x85", "\0"),
]
TEXTS = [
    None,
    "",
    " \n",
    "Don't <|endoftext|> stop ΟΔΟΣ 😀",
    "same",
    "same",
    "ab" * 100_000,
    random_text(1, 40_000),
]


@cache
def loaded(name):
    model = bpe.BpeModel.load(tokenizer_file(name))
    return model, bpe.TextEncoder(model), Tokenizer.from_file(tokenizer_file(name))


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(FRAGMENTS) | st.text(max_size=3),
            st.sampled_from([1, 1, 12]),
        )
    ),
    st.integers(1, 30),
)
def test_streaming_encode_matches_reference_for_any_block_size(
    name, fragments, block_size
):
    (_, encoder, reference), text = loaded(name), "".join(
        fragment * repeats for fragment, repeats in fragments
    )
    assert (
        array("i", b"".join(encoder.stream(text, block_size))).tolist()
        == reference.encode(text).ids
    )


@pytest.mark.parametrize("name", FILES)
def test_encodes_long_word_in_constant_memory(name):
    (model, _, reference), rng = loaded(name), random.Random(2)
    subwords = [
        token.lower() for token in model.tokens if token.isascii() and token.isalpha()
    ]
    word = "".join(rng.choices(subwords, k=6000))
    transducer, ids = model.transducer(), []
    for offset in range(0, len(word), 7):
        ids += transducer.feed(word[offset : offset + 7].encode(), ends_word=False)
        assert len(transducer.held) <= transducer.capacity < 2000
    assert ids + transducer.feed(b"", ends_word=True) == reference.encode(word).ids


def test_lookahead_covers_merge_chain_where_last_byte_changes_first_token():
    merges = [(left, left + 1, 300 + left) for left in reversed(range(40))]
    assert required_lookahead(merges) == 40
    transducer = MergeTransducer(merges, range(256), range(256))
    for padding in range(100):
        tokens = transducer.feed(
            bytes([99] * padding + list(range(41))), ends_word=True
        )
        assert tokens == [99] * padding + [0, *range(301, 340, 2)]


def test_rejects_out_of_order_merges_and_unsupported_tokenizers(tmp_path):
    with pytest.raises(ValueError, match="used before"):
        required_lookahead([(300, 3, 301), (1, 2, 300)])
    unsupported_config = json.loads(loaded(FILES[0])[2].to_str()) | {
        "pre_tokenizer": {"type": "Whitespace"}
    }
    (tmp_path / "other.json").write_text(json.dumps(unsupported_config))
    with pytest.raises(ValueError, match="unsupported"):
        bpe.BpeModel.load(str(tmp_path / "other.json"))


def test_incremental_decode_buffers_incomplete_characters():
    model, _, reference = loaded("byte_bpe_50k.json")
    assembler = model.assembler()
    for ids in (
        reference.encode("a😀汉字é").ids,
        random.Random(3).choices(range(256), k=500),
    ):
        chunks = [
            assembler.feed(np.array([token]), position == len(ids))
            for position, token in enumerate(ids, 1)
        ]
        assert "" in chunks and "".join(chunks) == reference.decode(ids)


@pytest.mark.parametrize("name", FILES)
def test_encode_and_decode_match_reference_on_edge_case_rows(spark, name):
    (model, _, reference), rows = loaded(name), list(
        zip([0, 1, 2, None, 4, 4, 6, 7], TEXTS)
    )
    encoded = [(doc_id, reference.encode(text or "").ids) for doc_id, text in rows]
    expected = [
        (doc_id, ids, reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]
    assert_rows(
        bpe.decode(bpe.encode(make_corpus(spark, rows), model), model), expected
    )


def test_decode_handles_readable_mode_invalid_ids_and_empty_input(spark):
    model, _, reference = loaded("word_bpe_49k.json")
    ids = reference.encode("Größer  ALS 汉").ids
    encoded_df = table(
        spark,
        [(1, [None, -1, *ids, 10**6]), (2, None), (3, [])],
        "doc_id bigint, ids array<int>",
    )
    assert_rows(
        bpe.decode(encoded_df, model, readable=True).drop("ids"),
        [(1, "größer als 汉"), (2, ""), (3, "")],
    )
    assert_rows(bpe.decode(bpe.encode(make_corpus(spark, []), model), model), [])


def test_sample_digests_match_reference_without_shuffle(spark):
    reference = loaded("word_bpe_49k.json")[2]
    expected = []
    for row in read_rows_as_dicts(sample_dir("sf0.001"), "documents"):
        ids = reference.encode(row["text"]).ids
        payloads = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in payloads),
            )
        )
    digests_df = queries.bpe_digests(spark, sample_dir("sf0.001"))
    assert "Exchange" not in get_physical_plan(digests_df)
    assert_rows(digests_df, expected)
