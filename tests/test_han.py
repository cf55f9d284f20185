"""Tests for dictionary-based Chinese word segmentation. All texts and word lists are synthetic."""

import pytest
from pyspark.sql import functions as F

from deskmill.text import han
from tests.recording import recorded
from tests.support import assert_rows, settings, table


@pytest.fixture(
    params=["10m", "-1"], ids=["lists broadcast", "lists shuffled"], autouse=True
)
def broadcast_threshold(spark, request):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
        yield


def segment_texts(spark, texts, dictionary, stop_words=()):
    word_list_dfs = (
        table(spark, [(word,) for word in words], "word string")
        for words in (dictionary, stop_words)
    )
    return han.dictionary_tokens(
        table(spark, texts, "id int, text string"), "id", "text", *word_list_dfs
    )


def test_only_texts_and_matched_words_are_shuffled(spark):
    filler = "天地玄黄宇宙洪荒" * 10
    texts = [(key, f"北京大学{filler} CEO") for key in range(50)]
    dictionary = ["北京大学", "大学生", "天空"]
    expected_tokens = ["北京大学", *filler, "ceo"]
    with recorded(spark) as metrics:
        assert_rows(
            segment_texts(spark, texts, dictionary),
            [
                (key, position, token)
                for key, _ in texts
                for position, token in enumerate(expected_tokens)
            ],
        )
    # Each text is shuffled once and its single match at most twice. The rest comes from dictionary preprocessing.
    assert 0 < metrics.rows_shuffled <= 3 * len(texts) + 5 * len(dictionary)


def test_small_shuffle_partitions_are_not_coalesced(spark):
    tokens_df = segment_texts(
        spark, [(key, "北京大学") for key in range(200)], ["大学"]
    )
    num_partitions = tokens_df.select(F.spark_partition_id()).distinct().count()
    assert num_partitions == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_hash_collisions_do_not_produce_false_matches(spark, monkeypatch):
    monkeypatch.setattr(han, "HASH_BUCKETS", 1)
    assert_rows(
        segment_texts(spark, [(1, "南京大学")], ["大学"]),
        [(1, 0, "南"), (1, 1, "京"), (1, 2, "大学")],
    )


def test_text_and_dictionary_edge_cases(spark):
    texts = [(1, None), (2, ""), (3, " ，。\n"), (4, "𠀀𠀁的，北 京A.b c北京")]
    dictionary = [None, "", "北", "北京", "北京", "北 京", "a.b c", "c北", "𠀀𠀁"]
    assert_rows(
        segment_texts(spark, texts, dictionary, [None, "", "的", "的", "c"]),
        [(4, 0, "𠀀𠀁"), (4, 2, "北"), (4, 3, "京"), (4, 4, "a.b"), (4, 6, "北京")],
    )
    assert_rows(segment_texts(spark, [], dictionary), [])


@pytest.mark.parametrize("key", [1, None])
def test_duplicate_keys_produce_one_token_sequence(spark, key):
    duplicate_rows = [(2, "大学 one"), (2, "大学 one"), (3, "no han"), (3, "no han")]
    conflicting_rows = [(key, "南方大学 two"), (key, "北京 one 生"), (key, None)]
    assert_rows(
        segment_texts(spark, duplicate_rows + conflicting_rows, ["北京", "大学"]),
        [(2, 0, "大学"), (2, 1, "one"), (3, 0, "no"), (3, 1, "han")]
        + [(key, 0, "北京"), (key, 1, "大学"), (key, 2, "one"), (key, 3, "生")],
    )
