"""Exact BM25 top-k search for a table of queries.

Each task builds inverted index shards from its own documents, so postings are never shuffled. Document frequencies
and lengths are aggregated over all shards to make scores comparable between them. Queries then run against the
shards in blocks of bounded size. A task holds one block and one shard at a time, regardless of corpus size. It
carries each query's top hits from shard to shard, so the pruning threshold keeps rising, and emits at most k hits
per query. The global top k of those hits is the exact result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.llm.batches import (
    SLICE_BYTES,
    EncodedWords,
    to_list_array,
    coalesce_batches,
    sizes_to_offsets,
    split_batches,
)
from deskmill.llm.corpus import select_texts, sanitized_text
from deskmill.llm.staging import join_stage_table, write_stage_table
from deskmill.llm.wand import SCORE_UNITS, Bm25, Hits, ShardSearcher
from deskmill.operators.relational import top_n_per_group
from deskmill.plans.workspace import scoped_scratch_dir

SHARD_BYTES = 16 * 1024 * 1024
TOKENIZE_BATCH_BYTES = 1024 * 1024
TERMS_PER_BLOCK = 1_000_000
SHARDS_PER_TASK = 16
# ``documents`` and ``frequencies`` hold the concatenated posting lists, packed in the narrowest integer type that fits.
SHARD_SCHEMA = "ids array<bigint>, lengths array<int>, terms array<string>, sizes array<int>, documents binary, frequencies binary"
# ``codes`` holds the concatenated queries, each encoded as indices into ``wanted``.
QUERY_BLOCK_SCHEMA = "block int, query_ids array<bigint>, starts array<bigint>, wanted array<string>, idf binary, codes binary"


def build_shards(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Build the inverted index for `search` as a stage table, one row per shard of about ``shard_bytes`` of text.

    Terms are lowercased runs of letters and digits. Each shard orders its documents by length, which keeps scores
    within a block similar. Null and empty texts count as documents without terms, and duplicate rows count once per
    occurrence. Rows with a null ID are dropped because results could not refer to them.
    """

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(
            split_batches(batches, min(shard_bytes, SLICE_BYTES)), shard_bytes
        ):
            yield _build_shard(batch)
        pa.default_memory_pool().release_unused()

    return write_stage_table(
        select_texts(docs)
        .filter("doc_id IS NOT NULL")
        .mapInArrow(index_batches, SHARD_SCHEMA),
        large_rows=True,
    )


def _tokenize_batch(batch: pa.RecordBatch) -> EncodedWords:
    """Tokenize the texts in sub-batches, since tokenization uses many times the memory of its input."""
    parts = [
        EncodedWords.between_spaces(part["text"]).terms()
        for part in split_batches([batch], TOKENIZE_BATCH_BYTES)
    ]
    merged_vocabulary = pa.concat_arrays(
        [part.vocabulary for part in parts]
    ).dictionary_encode()
    code_mappings = np.split(
        merged_vocabulary.indices.to_numpy(),
        np.cumsum([len(part.vocabulary) for part in parts]),
    )
    codes = np.concatenate(
        [mapping[part.codes] for mapping, part in zip(code_mappings, parts)]
    )
    return EncodedWords(
        merged_vocabulary.dictionary,
        codes,
        sizes_to_offsets(np.concatenate([part.sizes for part in parts])),
    )


def _build_shard(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = _tokenize_batch(batch)
    # Arrow's pool retains the memory freed after tokenization, so NumPy cannot reuse it until it is released.
    pa.default_memory_pool().release_unused()
    order = np.argsort(words.sizes, kind="stable")
    sizes, documents, frequencies = _build_postings(words, np.argsort(order))
    return _single_row_batch(
        ids=batch["doc_id"].take(order),
        lengths=words.sizes[order].astype(np.int32),
        terms=words.vocabulary,
        sizes=sizes,
        documents=documents,
        frequencies=frequencies,
    )


def _build_postings(
    words: EncodedWords, local_doc_ids: np.ndarray
) -> tuple[np.ndarray, bytes, bytes]:
    """Return the posting list sizes, packed document IDs (from ``local_doc_ids``) and packed term frequencies."""
    keys = words.codes.astype(
        np.min_scalar_type((len(words.vocabulary) + 1) * len(local_doc_ids))
    )
    keys *= len(local_doc_ids)
    keys += np.repeat(local_doc_ids.astype(keys.dtype), words.sizes)
    keys.sort()
    is_boundary = np.concatenate([keys[:1] >= 0, keys[1:] != keys[:-1], [True]])
    keys = keys[is_boundary[:-1]]
    frequencies = _pack_unsigned(np.diff(np.flatnonzero(is_boundary).astype(np.int32)))
    starts = keys.searchsorted(
        np.arange(len(words.vocabulary) + 1, dtype=keys.dtype) * len(local_doc_ids)
    )
    return (
        np.diff(starts).astype(np.int32),
        _pack_unsigned(keys % len(local_doc_ids)),
        frequencies,
    )


def _pack_unsigned(values: np.ndarray) -> bytes:
    return values.astype(
        f"<u{np.min_scalar_type(values.max(initial=0)).itemsize}"
    ).tobytes()


def search(
    shards: DataFrame,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    terms_per_block: int = TERMS_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` documents per query (``query_id``, ``text``) as ``query_id``, ``rank``, ``doc_id``, ``score``.

    Each distinct query term counts once, with the IDF weight ``ln(1 + (N - df + 0.5) / (df + 0.5))``. Ties are broken
    by ascending ``doc_id``. A hit must contain at least one query term, so a null or empty query has no hits.
    Rows with the same ``query_id`` are merged into one query, and rows with a null ``query_id`` are dropped.
    """
    total_length = F.sum(
        F.aggregate(
            "lengths", F.lit(0).cast("bigint"), lambda acc, length: acc + length
        )
    )
    totals = shards.agg(F.count("*"), F.sum(F.size("ids")), total_length).first()
    n_shards, n_documents, n_terms = (total or 1 for total in totals)
    bm25 = Bm25(k1, b, n_terms / n_documents)
    blocks = _build_query_blocks(shards, queries, n_documents, terms_per_block)

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (batch[i : i + 1] for batch in batches for i in range(len(batch)))
        for _, block_rows in groupby(rows, lambda row: row["block"][0].as_py()):
            top_hits: dict[int, Hits] = {}
            for row in block_rows:
                _search_shard(row, top_hits, bm25, k)
            yield _hits_to_batch(top_hits)

    # Tasks that search several shards prune better and emit fewer hits. Each row here is a whole shard or query block.
    n_tasks = max(
        shards.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_shards / SHARDS_PER_TASK),
    )
    hits = (
        shards.coalesce(n_tasks)
        .crossJoin(blocks.hint("shuffle_replicate_nl"))
        .mapInArrow(search_shards, "query_id bigint, doc_id bigint, score double")
    )
    ranked_hits = top_n_per_group(
        hits, ["query_id"], [-F.col("score"), "doc_id"], k, "rank"
    )
    return write_stage_table(ranked_hits.select("query_id", "rank", "doc_id", "score"))


def _build_query_blocks(
    shards: DataFrame, queries: DataFrame, n_documents: int, terms_per_block: int
) -> DataFrame:
    """Group whole queries into blocks with their indexed terms and IDF weights, one row and partition per ``block``."""

    def tokenize_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, TOKENIZE_BATCH_BYTES):
            words = EncodedWords.between_spaces(batch["text"]).terms()
            query_ids = batch["query_id"].take(words.rows)
            yield pa.record_batch(
                {"query_id": query_ids, "term": words.vocabulary.take(words.codes)}
            )

    def pack_block(group: pa.Table) -> pa.Table:
        terms = group["term"].dictionary_encode().combine_chunks()
        codes = terms.indices.to_numpy().astype("<i4", copy=False)
        idf = np.empty(len(terms.dictionary), "<f8")
        idf[codes] = group["idf"]
        pa.default_memory_pool().release_unused()
        query_ids, sizes = np.unique(group["query_id"], return_counts=True)
        codes = codes[np.argsort(group["query_id"].to_numpy())]
        starts = sizes_to_offsets(sizes)[:-1]
        packed_columns = {
            "wanted": terms.dictionary,
            "idf": idf.tobytes(),
            "codes": codes.tobytes(),
        }
        row = pa.table(
            _single_row_batch(query_ids=query_ids, starts=starts, **packed_columns)
        )
        return row.add_column(0, "block", group["block"][:1])

    texts = queries.select(
        F.col("query_id").cast("bigint"), sanitized_text().alias("text")
    ).filter("query_id IS NOT NULL")
    with scoped_scratch_dir(shards.sparkSession) as scratch_dir:
        query_terms = write_stage_table(
            texts.mapInArrow(
                tokenize_queries, "query_id bigint, term string"
            ).distinct(),
            scratch_dir,
        )
        posting_sizes = shards.select(F.inline(F.arrays_zip("terms", "sizes"))).toDF(
            "term", "size"
        )
        doc_frequency = F.sum("size")
        idf_weights = (
            join_stage_table(
                posting_sizes,
                write_stage_table(query_terms.select("term").distinct(), scratch_dir),
                ["term"],
                "left_semi",
            )
            .groupBy("term")
            .agg(
                F.log1p(
                    (n_documents - doc_frequency + 0.5) / (doc_frequency + 0.5)
                ).alias("idf")
            )
        )
        n_blocks = max(math.ceil(query_terms.count() / terms_per_block), 1)
        block_id = F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)).cast("int")
        weighted_terms = join_stage_table(
            query_terms, write_stage_table(idf_weights, scratch_dir), ["term"], "inner"
        ).withColumn("block", block_id)
        blocks = write_stage_table(
            weighted_terms.groupBy("block").applyInArrow(
                pack_block, QUERY_BLOCK_SCHEMA
            ),
            large_rows=True,
        )
    # The cross join buffers a whole partition of this side in memory, so use one partition per block.
    return blocks.repartitionById(n_blocks, "block")


def _single_row_batch(**columns: np.ndarray | pa.Array | bytes) -> pa.RecordBatch:
    arrays = (
        [value] if isinstance(value, bytes) else to_list_array(value, [0, len(value)])
        for value in columns.values()
    )
    return pa.record_batch(dict(zip(columns, arrays)))


def _search_shard(
    row: pa.RecordBatch, top_hits: dict[int, Hits], bm25: Bm25, k: int
) -> None:
    """Run the row's query block against its shard and update ``top_hits`` in place."""

    def read_array(name: str, dtype: str | None = None) -> np.ndarray:
        scalar = row[name][0]
        return (
            scalar.values.to_numpy()
            if dtype is None
            else np.frombuffer(scalar.as_buffer(), dtype)
        )

    def read_postings(name: str) -> np.ndarray:
        byte_width = row[name][0].as_buffer().size // offsets[-1] if offsets[-1] else 1
        return (
            to_list_array(read_array(name, f"<u{byte_width}"), offsets)
            .take(list_indices)
            .values.to_numpy()
        )

    # Terms missing from the shard map to an empty posting list appended at the end.
    offsets = sizes_to_offsets(sizes := np.append(read_array("sizes"), 0))
    term_codes = (
        pc.index_in(row["terms"].flatten(), row["wanted"].flatten())
        .fill_null(-1)
        .to_numpy()
    )
    list_indices = np.full(len(row["wanted"].flatten()), len(sizes) - 1)
    list_indices[term_codes[term_codes >= 0]] = np.flatnonzero(term_codes >= 0)
    inverted_index = (
        sizes[list_indices],
        read_postings("documents"),
        read_postings("frequencies"),
        read_array("idf", "<f8"),
    )
    pa.default_memory_pool().release_unused()
    searcher = ShardSearcher(
        read_array("ids"), read_array("lengths"), *inverted_index, bm25
    )
    for query_id, query in zip(
        read_array("query_ids").tolist(),
        np.split(read_array("codes", "<i4"), read_array("starts")[1:]),
    ):
        top_hits[query_id] = searcher.improve(
            top_hits.get(query_id) or Hits.none(), query, k
        )


def _hits_to_batch(top_hits: dict[int, Hits]) -> pa.RecordBatch:
    doc_ids, scores = zip(*top_hits.values())
    return pa.record_batch(
        {
            "query_id": np.repeat(
                list(top_hits), [len(hit_ids) for hit_ids in doc_ids]
            ),
            "doc_id": np.concatenate(doc_ids),
            "score": np.concatenate(scores) / SCORE_UNITS,
        }
    )
