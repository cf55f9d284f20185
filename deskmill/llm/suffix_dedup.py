"""Exact deduplication of long substrings across a corpus, using a distributed merge sort of suffixes.

1. Extract suffixes at each text's `anchors`, truncated at the end of the last window they cover.
2. Drop suffixes whose seed hash is unique, since they cannot share a long prefix with any other.
3. Sort each task's suffixes, split them at sampled range bounds and front-code the runs. Only runs are shuffled.
4. Merge the runs of each range with an LCP loser tree (`suffix_runs`). This yields a slice of the sparse
   suffix array and its LCP array, which identify the repeated windows by exact byte comparison.
5. Join the repeated spans back to their texts and remove them.

Repeated word passages are found by the same sort, over texts in which each word is replaced by a fixed-width hash.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from deskmill.functions.columns import bind, indices
from deskmill.llm.anchors import PIECE_FIELDS, AnchorConfig
from deskmill.llm.batches import (
    to_list_array,
    coalesce_batches,
    sizes_to_offsets,
    split_batches,
)
from deskmill.llm.corpus import KEY_BYTES, digest, text_key
from deskmill.llm.staging import join_stage_table, write_stage_table
from deskmill.llm.suffix_runs import Suffix, front_code, merge_runs, read_run
from deskmill.operators.relational import union_all
from deskmill.plans.workspace import scoped_scratch_dir
from deskmill.session import get_parallelism

RUN_BYTES = 24 * 1024 * 1024
RANGE_BYTES = 32 * 1024 * 1024
SAMPLES_PER_RANGE = 16
SUFFIXES_PER_BLOCK = 20_000
PARTS_PER_SPLIT = 18
WORD_CODE_BYTES = 8


def dedup_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    max_variants: int = 2_000,
    passage_words: int = 0,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs at another position.

    Texts are treated as UTF-8 bytes. A substring may repeat within one text, even overlapping itself, and all
    occurrences are removed. Each output row has ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as (zero-based
    ``start``, ``end``), and the ``kept`` bytes, which may begin or end inside a character. Null, empty and short texts
    have nothing removed. Duplicate rows count as separate occurrences.

    A long sequence of short words can repeat without reaching ``min_bytes``. If ``passage_words`` is set, a second sort
    adds a ``passages`` column: the maximal spans of input words, as (zero-based ``start``, ``end``), covered by a
    sequence of that many words that also occurs elsewhere. Words are split on ASCII whitespace and compared by
    64-bit hash. Passages are only reported and do not affect what is removed.

    A seed with more than ``max_variants`` distinct contexts is lengthened to limit skew; the result is unaffected.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    keyed_docs = docs.select(
        F.col("doc_id").cast("bigint"), text_key().alias("text_key"), text.alias("text")
    )
    texts = keyed_docs.drop("doc_id")
    extra_columns = ["passages"] if passage_words else []
    spans = _find_repeated_spans(
        texts, AnchorConfig(min_bytes), max_variants
    ).withColumnRenamed("runs", "removed")
    if passage_words:
        with scoped_scratch_dir(docs.sparkSession) as scratch_dir:
            spans = write_stage_table(
                spans.join(
                    _find_repeated_passages(
                        texts, passage_words, max_variants, scratch_dir
                    ),
                    "text_key",
                    "full",
                )
            )
    empty_spans = F.array().cast(spans.schema["removed"].dataType)
    span_columns = {
        name: F.coalesce(name, empty_spans) for name in ["removed", *extra_columns]
    }
    docs_with_spans = join_stage_table(keyed_docs, spans, ["text_key"]).withColumns(
        span_columns
    )
    n_bytes = F.length("text").cast("bigint")
    deduped_text = bind(F.col("text"), _remove_repeated_spans)
    return docs_with_spans.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        "removed",
        deduped_text.alias("kept"),
        *extra_columns,
    )


def _find_repeated_spans(
    texts: DataFrame,
    config: AnchorConfig,
    max_variants: int,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the key of each text with repeated windows, and the maximal byte spans (``runs``) they cover."""
    with scoped_scratch_dir(texts.sparkSession) as scratch_dir:
        chunks = _split_skewed_seeds(
            _find_candidate_chunks(texts, config, scratch_dir),
            config,
            max_variants,
            scratch_dir,
        )
        repeats = write_stage_table(
            _find_repeats_in_runs(
                _build_sorted_runs(chunks, _sample_range_bounds(chunks, config)), config
            ),
            scratch_dir,
        )
        start = F.col("start") + F.col("first")
        end = F.col("start") + F.col("last") + F.col("echo")
        keyed_chunks = chunks.withColumn("piece_key", digest(F.col("piece"))).drop(
            "piece"
        )
        spans = (
            join_stage_table(keyed_chunks, repeats, ["piece_key"], "inner")
            .groupBy("text_key")
            .agg(
                F.sort_array(
                    F.collect_set(F.struct(start.alias("start"), end.alias("end")))
                ).alias("spans")
            )
        )
        return write_stage_table(
            spans.select("text_key", _merge_spans(F.col("spans")).alias("runs")),
            output_dir,
        )


def _find_repeated_passages(
    texts: DataFrame, n_words: int, max_variants: int, scratch_dir: str
) -> DataFrame:
    """Return the key of each text with repeated sequences of ``n_words`` words, and the ``passages`` they cover."""

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            codes = [
                b"".join(map(xxh3_64_digest, text.split()))
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch({"text_key": batch["text_key"], "text": codes})

    def to_word_span(span: Column) -> Column:
        # Round inward: a span can extend into the hashes of adjacent words when a few bytes match by chance.
        start = F.ceil(span.start / WORD_CODE_BYTES)
        end = F.floor(span.end / WORD_CODE_BYTES)
        return F.struct(start.alias("start"), end.alias("end"))

    encoded_texts = write_stage_table(
        texts.mapInArrow(hash_words, "text_key binary, text binary"), scratch_dir
    )
    spans = _find_repeated_spans(
        encoded_texts,
        AnchorConfig(n_words * WORD_CODE_BYTES),
        max_variants,
        scratch_dir,
    )
    return spans.select("text_key", F.transform("runs", to_word_span).alias("passages"))


def _find_candidate_chunks(
    texts: DataFrame, config: AnchorConfig, scratch_dir: str
) -> DataFrame:
    """Return each occurrence of a chunk (``piece``) whose seed hash occurs more than once, with its offset in the text."""

    def locate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            chunks = [config.pieces(text) for text in batch["text"].to_pylist()]
            chunk_structs = pa.StructArray.from_arrays(
                list(np.concatenate(chunks).T), PIECE_FIELDS
            )
            chunk_lists = to_list_array(
                chunk_structs, sizes_to_offsets([len(rows) for rows in chunks])
            )
            yield pa.record_batch(
                {"text_key": batch["text_key"], "pieces": chunk_lists}
            )

    fields_ddl = ", ".join(f"{name} bigint" for name in PIECE_FIELDS)
    positions = write_stage_table(
        texts.mapInArrow(
            locate_chunks, f"text_key binary, pieces array<struct<{fields_ddl}>>"
        ),
        scratch_dir,
    )
    positions = _filter_repeated_seeds(
        positions.select("text_key", F.inline("pieces")), scratch_dir
    )
    candidates = write_stage_table(
        positions.groupBy("text_key").agg(
            F.collect_set(F.struct(*PIECE_FIELDS)).alias("pieces")
        ),
        scratch_dir,
    )
    chunks = (
        join_stage_table(texts, candidates, ["text_key"], "inner")
        .select("text_key", "text", F.inline("pieces"))
        .withColumn("piece", F.substring("text", F.col("start") + 1, "length"))
    )
    return write_stage_table(
        chunks.drop("text", "length").withColumn(
            "seed_bytes", F.lit(config.seed_bytes)
        ),
        scratch_dir,
    )


def _filter_repeated_seeds(chunks: DataFrame, scratch_dir: str) -> DataFrame:
    is_repeated = (F.count("*") > 1) | (F.max("echo") > 0)
    repeated_seeds = (
        chunks.groupBy("seed")
        .agg(is_repeated.alias("recurs"))
        .filter("recurs")
        .select("seed")
    )
    return join_stage_table(
        chunks, write_stage_table(repeated_seeds, scratch_dir), ["seed"], "left_semi"
    )


def _split_skewed_seeds(
    chunks: DataFrame, config: AnchorConfig, max_variants: int, scratch_dir: str
) -> DataFrame:
    """Split chunks, preserving their windows, so that at most ``max_variants`` distinct chunks share a seed.

    All suffixes with the same seed go to one task. Identical chunks are deduplicated first, but a passage shared by
    many texts has as many distinct contexts. Splitting stops at the latest when the seed spans the whole window.
    """
    unskewed_chunks, n_offsets = [], config.offsets
    while n_offsets > 1:
        variant_counts = chunks.groupBy("seed").agg(
            F.count_distinct(F.xxhash64("piece")).alias("variants")
        )
        skewed_seeds = write_stage_table(
            variant_counts.filter(F.col("variants") > max_variants).select("seed"),
            scratch_dir,
        )
        if skewed_seeds.isEmpty():
            break
        unskewed_chunks.append(
            join_stage_table(chunks, skewed_seeds, ["seed"], "left_anti")
        )
        n_offsets = math.ceil(n_offsets / PARTS_PER_SPLIT)
        parts = _split_chunks(
            join_stage_table(chunks, skewed_seeds, ["seed"], "left_semi"),
            config.window,
            n_offsets,
        )
        chunks = write_stage_table(
            _filter_repeated_seeds(parts, scratch_dir), scratch_dir
        )
    return union_all([*unskewed_chunks, chunks])


def _split_chunks(chunks: DataFrame, window_bytes: int, n_offsets: int) -> DataFrame:
    """Split chunks into parts of at most ``n_offsets`` windows, grouped by the distance from window start to anchor.

    A part's seed is the bytes common to all windows in its distance range, so equal windows still get equal seeds.
    """
    anchor = F.col("anchor")
    last_window = F.length("piece") - window_bytes
    part_indices = F.sequence(
        F.floor((anchor - last_window) / n_offsets), F.floor(anchor / n_offsets)
    )
    new_anchor = anchor - F.col("part") * n_offsets
    seed_bytes = window_bytes - n_offsets + 1
    first = F.greatest(new_anchor - n_offsets + 1, F.lit(0))
    last = F.least(new_anchor, last_window)
    return chunks.withColumn("part", F.explode(part_indices)).select(
        "text_key",
        F.xxhash64(F.substring("piece", new_anchor + 1, seed_bytes)).alias("seed"),
        (F.col("start") + first).alias("start"),
        (new_anchor - first).alias("anchor"),
        "echo",
        F.substring("piece", first + 1, last - first + window_bytes).alias("piece"),
        F.lit(seed_bytes).alias("seed_bytes"),
    )


def _sample_range_bounds(chunks: DataFrame, config: AnchorConfig) -> list[bytes]:
    """Return seeds that partition the sorted suffixes into roughly equal ranges, using a few samples per range."""
    estimated_bytes = chunks.count() * (config.window + config.offsets)
    n_ranges = max(
        math.ceil(estimated_bytes / RANGE_BYTES), get_parallelism(chunks.sparkSession)
    )
    seeds = chunks.select(
        F.substring("piece", F.col("anchor") + 1, "seed_bytes").alias("seed")
    ).distinct()
    sample = (
        seeds.orderBy(F.xxhash64("seed"))
        .limit(n_ranges * SAMPLES_PER_RANGE)
        .toArrow()["seed"]
        .to_pylist()
    )
    return sorted(sample)[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]


def _build_sorted_runs(chunks: DataFrame, range_bounds: list[bytes]) -> DataFrame:
    """Sort and front-code each task's distinct suffixes into one ``run`` per ``range`` and batch."""

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, RUN_BYTES):
            counts_by_range = defaultdict(Counter)
            for chunk, anchor, seed_bytes, repeat_bytes in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                suffix = chunk[anchor:]
                counts_by_range[bisect_right(range_bounds, suffix[:seed_bytes])][
                    suffix, chunk[:anchor]
                ] += 1 + (repeat_bytes > 0)
            while counts_by_range:
                range_id, counts = counts_by_range.popitem()
                run = front_code(sorted(Suffix(*key, n) for key, n in counts.items()))
                yield pa.record_batch({"range": [range_id], "run": [run]})

    return chunks.select("piece", "anchor", "seed_bytes", "echo").mapInArrow(
        sort_suffixes, "range bigint, run binary"
    )


def _find_repeats_in_runs(runs: DataFrame, config: AnchorConfig) -> DataFrame:
    """Return the key of each chunk with repeated windows, and the ``first`` and ``last`` offsets they cover."""
    schema = pa.schema(
        {"piece_key": pa.binary(), "first": pa.int64(), "last": pa.int64()}
    )

    def iter_blocks(
        merged_suffixes: Iterator[tuple[int, Suffix]],
    ) -> Iterator[list[tuple[int, Suffix]]]:
        block = []
        for lcp, suffix in merged_suffixes:
            if len(block) >= SUFFIXES_PER_BLOCK and lcp < config.seed_bytes:
                yield block
                block = []
            block.append((lcp, suffix))
        yield block

    def find_repeats_in_range(group: pa.Table) -> pa.Table:
        repeats = set()
        for block in iter_blocks(
            merge_runs([read_run(run) for run in group["run"].to_pylist()])
        ):
            starts, ends = config.repeated_spans(block)
            for (_, suffix), start, end in zip(block, starts.tolist(), ends.tolist()):
                if end:
                    repeats.add(
                        (
                            sha256(suffix.lead + suffix.text).digest()[:KEY_BYTES],
                            start,
                            end,
                        )
                    )
        return (
            pa.table(list(zip(*repeats)), schema) if repeats else schema.empty_table()
        )

    return runs.groupBy("range").applyInArrow(
        find_repeats_in_range, "piece_key binary, first bigint, last bigint"
    )


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. The input must be sorted, with no span nested inside another."""
    last_index = F.size(spans) - 1

    def merge_between_gaps(gap_indices: Column) -> Column:
        start_indices = F.concat(
            F.array(F.lit(0)), F.transform(gap_indices, lambda i: i + 1)
        )
        end_indices = F.array_append(gap_indices, last_index)
        return F.zip_with(
            start_indices,
            end_indices,
            lambda i, j: spans[i].withField("end", spans[j].end),
        )

    return bind(
        F.filter(indices(last_index), lambda i: spans[i + 1].start > spans[i].end),
        merge_between_gaps,
    )


def _remove_repeated_spans(text: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), F.col("removed.end"))
    ends = F.concat(F.col("removed.start"), F.array(F.length(text)))
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(text, start + 1, end - start).cast("string"),
    )
    # array_join only accepts strings; casting between binary and string preserves the bytes.
    return F.array_join(parts, "").cast("binary")
