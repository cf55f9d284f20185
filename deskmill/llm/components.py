"""Compute connected components from an edge list."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.llm.staging import write_stage_table
from deskmill.operators.joins import lookup

EDGE_SCHEMA = "node bigint, root bigint"
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame,
    staging_dir: str | None = None,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Map each non-root ``node`` of a materialized integer edge list to ``root``, its component's smallest node.

    Each task contracts about ``links_per_task`` edges. Large-star and small-star passes (Kiveris et al., 2014) merge
    the partial components. They use only each node's smallest neighbour, so no task has to collect all its edges.
    """
    edges_df = edges_df.toDF("node", "root")
    while True:
        partitioned_df = edges_df.repartition(
            max(math.ceil(edges_df.count() / links_per_task), 1)
        )
        edges_df = write_stage_table(
            partitioned_df.mapInArrow(_contract_batches, EDGE_SCHEMA), staging_dir
        )
        parents_df = edges_df.select("node", F.col("root").alias("up")).union(
            edges_df.select("root", "root")
        )
        if (
            not parents_df.groupBy("node")
            .agg((F.min("up") != F.max("up")).alias("open"))
            .filter("open")
            .count()
        ):
            return write_stage_table(edges_df.distinct(), staging_dir)
        edges_df = write_stage_table(
            _small_star(
                write_stage_table(_large_star(edges_df), staging_dir)
            ).distinct(),
            staging_dir,
        )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = (
        edges_df.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", "root")
    )
    return lookup(edges_df, min_neighbour_df, ["root"]).select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("root").alias("least"))
    return (
        lookup(edges_df, min_neighbour_df, ["node"])
        .select("root", "least")
        .union(min_neighbour_df)
        .toDF("node", "root")
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_arrays := [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]:
        yield _contract(np.hstack(edge_arrays))


def _contract(edges: np.ndarray) -> pa.RecordBatch:
    """Contract each connected component into a star using hooking and pointer jumping."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
    is_non_root = nodes != nodes[parents]
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[parents][is_non_root]}
    )
