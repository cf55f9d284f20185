"""Ancestor chains for parent-child hierarchies of any depth, with cycle detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.operators.relational import union_all
from deskmill.plans.workspace import materialize, create_scratch_dir


def ancestor_chains(nodes: DataFrame, node_id: str, parent_id: str) -> DataFrame:
    """Return each node's ``chain``: its own row followed by its ancestors', as structs without the parent column.

    A chain ends when the parent is null, unknown or already in the chain.
    Each iteration appends the next ancestor's entire chain (pointer jumping), so depth d takes about log2(d)
    joins. Every iteration is materialized to shared storage, and completed chains are not rewritten.
    """
    scratch_dir = create_scratch_dir(nodes.sparkSession)
    has_next = F.col("_next").isNotNull()
    node_struct = F.struct(*(name for name in nodes.columns if name != parent_id))
    chains = nodes.select(
        node_id, F.array(node_struct).alias("chain"), F.col(parent_id).alias("_next")
    )
    completed: list[DataFrame] = []
    while True:
        chains = materialize(chains, scratch_dir)
        all_chains = union_all([*completed, chains])
        if chains.filter(has_next).isEmpty():
            return all_chains.drop("_next")
        completed.append(chains.filter(~has_next))
        chains = _extend_chains(chains.filter(has_next), all_chains, node_id)


def _extend_chains(
    active_chains: DataFrame, all_chains: DataFrame, node_id: str
) -> DataFrame:
    ancestors = all_chains.select(
        F.col(node_id).alias("_next"),
        F.col("chain").alias("_above"),
        F.col("_next").alias("_beyond"),
    )
    distinct_count = F.size(
        F.array_union(F.col("chain")[node_id], F.col("_above")[node_id])
    )
    extended_chain = F.coalesce(
        F.slice(F.concat("chain", "_above"), 1, distinct_count), "chain"
    )
    is_acyclic = distinct_count == F.size("chain") + F.size("_above")
    return active_chains.join(ancestors, "_next", "left").select(
        node_id,
        extended_chain.alias("chain"),
        F.when(is_acyclic, F.col("_beyond")).alias("_next"),
    )
