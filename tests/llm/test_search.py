"""Tests for sharded block-max WAND search against brute-force BM25 scoring of every document."""

import math
import random
import re
from collections import Counter
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from deskmill.llm import queries
from deskmill.llm.search import _build_query_blocks, build_shards, search
from deskmill.llm.staging import write_stage_table
from deskmill.llm.wand import Bm25, Hits, ShardSearcher
from tests.llm.brute_force import make_corpus
from tests.support import (
    assert_rows,
    read_rows_as_dicts,
    collect_sorted_rows,
    sample_dir,
    table,
)

QUERIES_SCHEMA = "query_id bigint, text string"


def terms(text):
    return Counter(re.findall(r"[^\W_]+", (text or "").lower()))


def assert_matches_brute_force(actual, rows, query_rows, k):
    documents = [(doc_id, terms(text)) for doc_id, text in rows if doc_id is not None]
    doc_freq = Counter(term for _, counts in documents for term in counts)
    avg_doc_length = sum(counts.total() for _, counts in documents) / len(documents)

    def score(query, counts):
        norm = 1.2 * (0.25 + 0.75 * counts.total() / avg_doc_length)
        idf = {
            term: math.log1p(
                (len(documents) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            for term in query
        }
        return math.fsum(
            idf[term] * 2.2 * counts[term] / (counts[term] + norm) for term in query
        )

    expected = []
    for query_id, query in sorted(
        (query_id, terms(text)) for query_id, text in query_rows if query_id is not None
    ):
        top_k = sorted((-score(query, counts), doc_id) for doc_id, counts in documents)[
            :k
        ]
        expected += [
            (query_id, rank, doc_id, -value)
            for rank, (value, doc_id) in enumerate(top_k, 1)
            if value
        ]
    actual = collect_sorted_rows(actual)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-4
    )


@pytest.mark.parametrize(
    ("shard_bytes", "terms_per_block", "k"), [(10**8, 10**6, 5), (20_000, 60, 40)]
)
def test_top_k_is_exact_across_shard_and_query_block_sizes(
    spark, shard_bytes, terms_per_block, k
):
    rng = random.Random(1)
    weights = [1 / rank for rank in range(1, 801)]

    def make_text(length):
        return " ".join(
            f"W{word}," for word in rng.choices(range(800), weights, k=length)
        )

    rows = [(i, make_text(rng.choice([3, 20, 200]))) for i in range(800)]
    rows += [(1200 - i, rows[5][1]) for i in range(400)]
    rows += [
        (-1, None),
        (-2, ""),
        (None, "w1 w2"),
        (-3, "Été"),
        (-3, "Été"),
        (-4, make_text(100_000)),
    ]
    query_rows = [(i, make_text(rng.choice([1, 2, 5, 60]))) for i in range(30)]
    query_rows += [
        (30, rows[5][1]),
        (31, "ÉTÉ unknown"),
        (32, "unknown"),
        (33, None),
        (34, ""),
        (None, "w1"),
    ]
    shards_df = write_stage_table(build_shards(make_corpus(spark, rows), shard_bytes))
    assert_matches_brute_force(
        search(
            shards_df,
            table(spark, query_rows, QUERIES_SCHEMA),
            k,
            terms_per_block=terms_per_block,
        ),
        rows,
        query_rows,
        k,
    )


def test_one_shard_per_row_group_and_one_query_block_per_partition(spark):
    rows = [(doc_id, f"common w{doc_id}") for doc_id in range(40)]
    shards_df = build_shards(make_corpus(spark, rows, partitions=1), shard_bytes=100)
    file_metadata = [
        pq.read_metadata(urlparse(uri).path) for uri in shards_df.inputFiles()
    ]
    row_group_sizes = [
        meta.row_group(i).num_rows
        for meta in file_metadata
        for i in range(meta.num_row_groups)
    ]
    assert len(row_group_sizes) > len(file_metadata) and set(row_group_sizes) == {1}
    blocks_df = _build_query_blocks(
        shards_df, table(spark, rows, QUERIES_SCHEMA), len(rows), terms_per_block=20
    )
    partition_ids, query_ids = zip(
        *blocks_df.select(F.spark_partition_id(), "query_ids").collect()
    )
    assert sorted(partition_ids) == [0, 1, 2, 3]
    assert sorted(query_id for block in query_ids for query_id in block) == list(
        range(40)
    )


def test_wand_prunes_most_postings_of_common_term():
    n_docs = 20_000
    rare_doc_ids = np.arange(0, 20_000, 500)
    posting_counts = np.array([n_docs, len(rare_doc_ids)])
    doc_ids = np.concatenate([np.arange(n_docs), rare_doc_ids])
    posting_lists = posting_counts, doc_ids, np.ones(len(doc_ids)), np.array([0.1, 6.0])
    searcher = ShardSearcher(
        np.arange(n_docs),
        np.arange(n_docs) + 1,
        *posting_lists,
        Bm25(1.2, 0.75, n_docs / 2),
    )
    assert (
        searcher.improve(Hits.none(), np.array([0, 1]), 10).ids.tolist()
        == rare_doc_ids[:10].tolist()
    )
    assert searcher.evaluated <= 30


def test_empty_tables_and_texts_return_no_hits(spark):
    queries_df = table(spark, [(1, "word")], QUERIES_SCHEMA)
    assert_rows(
        search(write_stage_table(build_shards(make_corpus(spark, []))), queries_df), []
    )
    shards_df = write_stage_table(
        build_shards(
            make_corpus(spark, [(1, "?"), (2, "word")], partitions=1), shard_bytes=1
        )
    )
    assert collect_sorted_rows(search(shards_df, queries_df), "doc_id") == [(2,)]
    assert_rows(search(shards_df, queries_df.limit(0)), [])


def test_top_10_similar_documents_match_brute_force_on_sample_data(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows_as_dicts(sample_dir("sf0.01"), "documents")
    ]
    hits_df = queries.similar_documents(spark, sample_dir("sf0.01"))
    assert_matches_brute_force(
        hits_df, rows, [row for row in rows if row[0] % 100 == 0], 10
    )
