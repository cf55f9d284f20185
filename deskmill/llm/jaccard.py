"""Exact Jaccard similarity self-join on word shingles using pigeonhole filtering, and its connected components.

1. Partition each shingle set into segments for each of its size bands; see `segments`. Identical sets share a node.
2. Prune sets with more unique segments than allowed differences, since they cannot match any other set.
3. Index the remaining sets by their segments and all 1-deletion variants. Each set then allocates its probes by
   cost: a segment is skipped, probed for exact matches, or probed for all matches within one deletion.
4. Verify each set against the most typical candidate that its probes return. This connects a near-duplicate
   cluster of any size with one comparison per member.
5. Filter the candidate pairs that are still unconnected by size and sketch, which causes no false negatives, and
   verify the pairs that pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from deskmill.llm.batches import to_list_array, sizes_to_offsets, split_batches
from deskmill.llm.components import EDGE_SCHEMA, connected_components
from deskmill.llm.corpus import text_key, unique_column_name, sanitized_text
from deskmill.llm.segments import (
    SKETCH_WORDS,
    SimilarityConfig,
    allocate_probes,
    band_upper_bound,
    parity_sketch,
)
from deskmill.llm.staging import join_stage_table, write_stage_table
from deskmill.operators.joins import fan_out, lookup
from deskmill.operators.relational import top_n_per_group
from deskmill.plans.workspace import scoped_scratch_dir
from deskmill.sources.tables import empty_table


class SimilarityGraph(NamedTuple):
    """Undirected edges, listed once in ``pairs`` (set_key, other_set_key), and per-row ``members`` (doc_id, set_key).

    Rows with the same non-empty shingle set are implicitly connected.
    """

    pairs: DataFrame
    members: DataFrame


class _Index(NamedTuple):
    """Inverted index: the posting lists each node probes, their entries, and each node's size and sketch."""

    probes: DataFrame
    entries: DataFrame
    outlines: DataFrame


def jaccard_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` (a row count) for each row.

    The component ID is the smallest ``doc_id`` in the component, and is null only if all its IDs are null. Null,
    empty and blank texts have no shingles and form singletons. Duplicate rows are treated like any other duplicate.
    """
    return _compute_components(docs, similarity).drop("text_key", "keeper_key")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ID in each of the `jaccard_components`, preserving all columns.

    Ties are broken by the smallest text key, and duplicate rows are reduced to one.
    """
    components = _compute_components(docs, similarity).filter("component_size > 1")
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id")) & (
        F.col("text_key") == F.col("keeper_key")
    )
    key_col, count_col, rank_col = (
        unique_column_name(docs, name) for name in ("text_key", "keepers", "position")
    )
    canonical_counts = (
        components.groupBy("doc_id", "text_key")
        .agg(F.count_if(is_canonical))
        .toDF("doc_id", key_col, count_col)
    )
    canonical_counts = write_stage_table(canonical_counts)
    keyed_docs = docs.withColumn(key_col, text_key())
    unique_rows = join_stage_table(
        keyed_docs,
        canonical_counts.filter(F.col(count_col) != 1),
        ["doc_id", key_col],
        "left_anti",
    ).drop(key_col)
    if (duplicate_keys := canonical_counts.filter(F.col(count_col) > 1)).isEmpty():
        return unique_rows
    duplicate_rows = join_stage_table(
        keyed_docs, duplicate_keys, ["doc_id", key_col], "left_semi"
    )
    deduplicated = top_n_per_group(
        duplicate_rows, ["doc_id", key_col], [F.to_json(F.struct("*"))], 1, rank_col
    )
    return unique_rows.union(deduplicated.drop(key_col, rank_col))


def build_similarity_graph(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarityGraph:
    """Return all edges between distinct shingle sets, and the mapping from rows to sets.

    Large near-duplicate clusters have very many edges; `jaccard_components` finds clusters without enumerating them.
    """
    with scoped_scratch_dir(docs.sparkSession) as scratch_dir:
        rows, nodes = _build_rows_and_nodes(docs, similarity, scratch_dir)
        empty_roots = write_stage_table(
            empty_table(docs.sparkSession, EDGE_SCHEMA), scratch_dir
        )
        pairs = _unconnected_candidates(
            _build_index(nodes, similarity, scratch_dir),
            empty_roots,
            similarity,
            scratch_dir,
        )
        set_keys = write_stage_table(nodes.select("node", "set_key"), scratch_dir)
        edges = join_stage_table(
            _verify(pairs, nodes, similarity), set_keys, ["node"], "inner"
        )
        edges = join_stage_table(
            edges, set_keys.toDF("partner", "other_set_key"), ["partner"], "inner"
        )
        return SimilarityGraph(
            write_stage_table(edges.select("set_key", "other_set_key")),
            write_stage_table(rows.select("doc_id", "set_key")),
        )


def _compute_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    with scoped_scratch_dir(docs.sparkSession) as scratch_dir:
        rows, nodes = _build_rows_and_nodes(docs, similarity, scratch_dir)
        roots = _connect_nodes(nodes, similarity, scratch_dir)
        set_roots = join_stage_table(nodes, roots, ["node"]).select(
            "set_key", F.coalesce("root", "node").alias("root")
        )
        return write_stage_table(
            _label(rows, write_stage_table(set_roots, scratch_dir), scratch_dir)
        )


def _build_rows_and_nodes(
    docs: DataFrame, similarity: SimilarityConfig, scratch_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's keys and shingle count, and a ``node`` ID and representative ``text`` per candidate set."""
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        text_key().alias("text_key"),
        sanitized_text().alias("text"),
    )
    with scoped_scratch_dir(docs.sparkSession) as signatures_dir:
        signatures = write_stage_table(
            _compute_signatures(texts, similarity), signatures_dir
        )
        candidate_sets = write_stage_table(
            _filter_candidate_sets(signatures), scratch_dir
        )
        rows = write_stage_table(signatures.drop("placements"), scratch_dir)
    nodes = join_stage_table(
        texts.drop("doc_id"), candidate_sets, ["text_key"], "inner"
    ).dropDuplicates(["set_key"])
    return rows, write_stage_table(
        nodes.select(F.monotonically_increasing_id().alias("node"), "set_key", "text"),
        scratch_dir,
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's set key and size and, per band, its segment signatures and how many may differ in a match."""

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = similarity.hashed_sets(batch["text"])
            set_bands = [
                (hashes, band)
                for hashes in shingle_sets
                for band in similarity.bands(len(hashes))
            ]
            subsets = [
                similarity.place(hashes, band).subsets for hashes, band in set_bands
            ]
            max_differences = [
                similarity.max_differences(
                    len(hashes), similarity.largest_partner(len(hashes), band)
                )
                for hashes, band in set_bands
            ]
            placements = pa.StructArray.from_arrays(
                [
                    pa.array(max_differences, pa.int32()),
                    pa.array(subsets, pa.list_(pa.int64())),
                ],
                ["differences", "subsets"],
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_key": batch["text_key"],
                    "set_key": [xxh3_128_digest(hashes) for hashes in shingle_sets],
                    "n_shingles": [len(hashes) for hashes in shingle_sets],
                    "placements": to_list_array(
                        placements,
                        sizes_to_offsets(
                            [len(similarity.bands(len(s))) for s in shingle_sets]
                        ),
                    ),
                }
            )

    schema = (
        "doc_id bigint, text_key binary, set_key binary, n_shingles bigint, "
        "placements array<struct<differences int, subsets array<bigint>>>"
    )
    return texts.mapInArrow(compute_batch_signatures, schema)


def _filter_candidate_sets(signatures: DataFrame) -> DataFrame:
    """Prune sets with too many unique segments to match; return ``set_key`` and one ``text_key`` for the rest."""
    placements = signatures.select(
        "set_key", "text_key", F.posexplode("placements").alias("number", "placement")
    )
    placements = placements.select(
        "set_key",
        "text_key",
        F.xxhash64("set_key", "number").alias("owner"),
        "placement.*",
    )
    unique_counts = (
        placements.select("owner", F.explode("subsets").alias("signature"))
        .groupBy("signature")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("other"))
        .filter("owner = other")
        .groupBy("owner")
        .count()
    )
    owners = placements.groupBy("set_key", "owner", "differences").agg(
        F.min("text_key").alias("text_key")
    )
    candidates = owners.join(unique_counts, "owner", "left").filter(
        F.coalesce("count", F.lit(0)) <= F.col("differences")
    )
    return candidates.select("set_key", "text_key")


def _connect_nodes(
    nodes: DataFrame, similarity: SimilarityConfig, scratch_dir: str
) -> DataFrame:
    """Compute the `connected_components` of the nodes' similarity graph."""
    index = _build_index(nodes, similarity, scratch_dir)
    hub_aggs = F.max_by("partner", "typicality").alias("partner"), F.max(
        "typicality"
    ).alias("typicality")
    hubs = write_stage_table(
        index.entries.withColumnRenamed("node", "partner")
        .groupBy("list")
        .agg(*hub_aggs),
        scratch_dir,
    )
    hub_pairs = (
        join_stage_table(index.probes, hubs, ["list"], "inner")
        .filter("node != partner")
        .groupBy("node")
        .agg(*hub_aggs)
    )
    roots = connected_components(
        write_stage_table(_verify(hub_pairs, nodes, similarity), scratch_dir),
        scratch_dir,
    )
    pairs = _unconnected_candidates(index, roots, similarity, scratch_dir)
    return connected_components(
        roots.union(write_stage_table(_verify(pairs, nodes, similarity), scratch_dir)),
        scratch_dir,
    )


def _build_index(
    nodes: DataFrame, similarity: SimilarityConfig, scratch_dir: str
) -> _Index:
    placements = write_stage_table(_assign_bands(nodes, similarity), scratch_dir)
    probe_plan = write_stage_table(_plan_probes(placements, scratch_dir), scratch_dir)
    probes = write_stage_table(
        probe_plan.select("node", F.explode("probed").alias("list")), scratch_dir
    )
    entries = probe_plan.select(
        "node", "typicality", F.explode("indexed").alias("list")
    )
    entries = write_stage_table(
        join_stage_table(entries, probes, ["list"], "left_semi"), scratch_dir
    )
    return _Index(
        probes,
        entries,
        write_stage_table(
            placements.filter("is_home").select("node", "size", "sketch"), scratch_dir
        ),
    )


def _assign_bands(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each node's placement in each of its size bands, along with its size and sketch.

    Each segment allows two probe steps. To find all matches no larger than itself, a node needs one step more than
    the maximum number of differences; ``spare`` counts the remaining steps.
    """

    def assign_batch_bands(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows = []
            for node, hashes in zip(
                batch["node"].to_pylist(), similarity.hashed_sets(batch["text"])
            ):
                node_summary = {
                    "node": node,
                    "size": (size := len(hashes)),
                    "sketch": parity_sketch(hashes),
                }
                for band in similarity.bands(size):
                    placement = similarity.place(hashes, band)
                    spare_steps = (
                        2 * len(placement.subsets)
                        - similarity.max_differences(
                            size, min(size, band_upper_bound(band))
                        )
                        - 1
                    )
                    rows.append(
                        node_summary
                        | {
                            "is_home": size <= band_upper_bound(band),
                            "spare": spare_steps,
                        }
                        | placement._asdict()
                    )
            yield pa.RecordBatch.from_pylist(rows)

    schema = (
        "node bigint, size bigint, sketch array<bigint>, is_home boolean, spare bigint, band bigint, "
        "subsets array<bigint>, segments array<bigint>, deletions array<bigint>"
    )
    return nodes.select("node", "text").mapInArrow(assign_batch_bands, schema)


def _plan_probes(placements: DataFrame, scratch_dir: str) -> DataFrame:
    """Return each placement's ``indexed`` and ``probed`` posting lists, and a score of how common its segments are.

    Each signature has two posting lists: whole segments, keyed by the signature, and deletion variants, keyed by its
    bitwise complement. A segment's first step probes the whole-segment list for its signature. The second also probes
    the deletion list for its signature, and the whole-segment lists for its own deletion variants.
    """

    def plan_batch_probes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for node, spare_steps, shared in zip(
                batch["node"].to_pylist(), batch["spare"].to_pylist(), batch["shared"]
            ):
                segment, is_deletion, signature, n_whole, n_deleted = map(
                    np.asarray, shared.values.flatten()
                )
                is_whole = ~is_deletion
                list_keys = np.concatenate([signature, ~signature[is_whole]])
                lookups = (
                    (segment, segment[is_whole]),
                    (is_deletion, is_whole[is_whole]),
                    (n_whole - is_whole, n_deleted[is_whole]),
                )
                probed = list_keys[
                    allocate_probes(*map(np.concatenate, lookups), spare_steps)
                ]
                indexed = np.where(is_deletion, ~signature, signature)
                typicality = np.log(n_whole[is_whole]).sum()
                rows.append(
                    {
                        "node": node,
                        "typicality": typicality,
                        "indexed": indexed,
                        "probed": probed,
                    }
                )
            yield pa.RecordBatch.from_pylist(rows)

    deletion_index = F.col("position") - F.size("subsets")
    index = placements.select(
        "*",
        F.posexplode(F.concat("subsets", "deletions")).alias("position", "signature"),
    ).select(
        "node",
        "band",
        "spare",
        F.coalesce(F.get("segments", deletion_index), "position").alias("segment"),
        (deletion_index >= 0).alias("deleted"),
        "signature",
    )
    # Deletion variants are never matched to each other, so only keep signatures that occur as a whole segment.
    signature_counts = (
        index.groupBy("signature")
        .agg(
            F.count_if(~F.col("deleted")).alias("n_whole"),
            F.count_if("deleted").alias("n_deleted"),
        )
        .filter("n_whole > 0 AND n_whole + n_deleted > 1")
    )
    return (
        lookup(
            index,
            write_stage_table(signature_counts, scratch_dir),
            ["signature"],
            "inner",
        )
        .repartition("node", "band")
        .groupBy("node", "band", "spare")
        .agg(
            F.collect_list(
                F.struct("segment", "deleted", "signature", "n_whole", "n_deleted")
            ).alias("shared")
        )
        .mapInArrow(
            plan_batch_probes,
            "node bigint, typicality double, indexed array<bigint>, probed array<bigint>",
        )
    )


def _unconnected_candidates(
    index: _Index, roots: DataFrame, similarity: SimilarityConfig, scratch_dir: str
) -> DataFrame:
    """Return distinct candidate pairs of a probing ``node`` and an indexed ``partner`` in a different component.

    Pairs within a posting list's largest component are never generated, and long lists are joined in tiles.
    """
    members = index.probes.withColumn("probes", F.lit(True)).union(
        index.entries.select("node", "list", F.lit(False))
    )
    members = join_stage_table(members, roots, ["node"]).withColumn(
        "root", F.coalesce("root", "node")
    )
    components_by_list = members.groupBy("list", "root").count().groupBy("list")
    multi_component_lists = components_by_list.agg(
        F.max_by("root", "count").alias("largest"), F.count("*").alias("parts")
    ).filter("parts > 1")
    members = join_stage_table(
        members,
        write_stage_table(multi_component_lists.drop("parts"), scratch_dir),
        ["list"],
        "inner",
    )
    members = write_stage_table(
        join_stage_table(members, index.outlines, ["node"], "inner"), scratch_dir
    )

    is_minority = F.col("root") != F.col("largest")
    left = members.filter("probes").select(
        "list", is_minority.alias("meets_all"), "node", "root", "size", "sketch"
    )
    right = members.filter("NOT probes").select(
        "list",
        F.explode(
            F.when(is_minority, F.lit([True, False])).otherwise(F.lit([True]))
        ).alias("meets_all"),
        F.col("node").alias("partner"),
        *(F.col(name).alias(f"partner_{name}") for name in ("root", "size", "sketch")),
    )
    hamming_distance_sql = " + ".join(
        f"bit_count(sketch[{word}] ^ partner_sketch[{word}])"
        for word in range(SKETCH_WORDS)
    )
    min_differences = F.greatest(
        F.col("size") - F.col("partner_size"), F.expr(hamming_distance_sql)
    )
    return (
        fan_out(left, right, ["list", "meets_all"], "node", "partner")
        .filter(
            "root != partner_root AND (partner_size < size OR partner_size = size AND partner < node)"
        )
        .filter(
            min_differences * (100 + similarity.percent)
            <= F.expr("size + partner_size") * (100 - similarity.percent)
        )
        .select("node", "partner")
        .distinct()
    )


def _verify(
    pairs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the pairs that meet the similarity threshold, computed exactly on the unhashed shingles."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(2)(similarity.shingles)
        for batch in batches:
            text_pairs = zip(batch["text"], batch["partner_text"])
            is_match = [
                similarity.links(
                    get_shingles(left.as_py()), get_shingles(right.as_py())
                )
                for left, right in text_pairs
            ]
            yield batch.select(["node", "partner"]).filter(
                pa.array(is_match, pa.bool_())
            )

    texts = nodes.select("node", F.col("text").cast("binary"))
    with_node_text = lookup(pairs.select("node", "partner"), texts, ["node"], "inner")
    with_both_texts = lookup(
        with_node_text, texts.toDF("partner", "partner_text"), ["partner"], "inner"
    )
    return with_both_texts.mapInArrow(verify_batches, "node bigint, partner bigint")


def _label(rows: DataFrame, roots: DataFrame, scratch_dir: str) -> DataFrame:
    """Label each row with its component's smallest ID, size and canonical text key (``keeper_key``)."""
    group_key = F.coalesce(F.col("root").cast("string"), F.hex("set_key"))
    keyed_rows = join_stage_table(rows, roots, ["set_key"]).select(
        "doc_id", "text_key", "n_shingles", group_key.alias("group")
    )
    canonical = F.min(
        F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")
    )
    groups = (
        keyed_rows.filter("n_shingles > 0")
        .groupBy("group")
        .agg(canonical.alias("first"), F.count("*").alias("size"))
    )
    return join_stage_table(
        keyed_rows, write_stage_table(groups.filter("size > 1"), scratch_dir), ["group"]
    ).select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
        F.col("first.text_key").alias("keeper_key"),
    )
