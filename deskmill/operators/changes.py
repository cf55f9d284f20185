"""Upserts and partial updates for keyed tables. Each applies a batch to a snapshot and returns the next snapshot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.operators.joins import lookup


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace or insert whole rows, one per key. Columns found only in ``updates`` are null in unchanged rows."""
    unchanged = lookup(target, updates.select(*keys), keys, "left_anti")
    return unchanged.unionByName(updates, allowMissingColumns=True)


def patch_rows(
    target: DataFrame,
    patches: DataFrame,
    keys: Sequence[str],
    order_col: str,
    frozen: Column,
) -> DataFrame:
    """Apply partial updates ordered by ``order_col``. Only a patch's non-null fields overwrite existing values.

    Rows that match the ``frozen`` condition are not updated, including rows frozen by an earlier patch.
    Patches for keys missing from ``target`` are ignored.
    """
    fields = [name for name in patches.columns if name not in (*keys, order_col)]
    latest_values = (
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col(order_col))).alias(
            f"_new_{name}"
        )
        for name in fields
    )
    cutoffs = (
        patches.filter(frozen).groupBy(*keys).agg(F.min(order_col).alias("_frozen_at"))
    )
    is_applicable = F.col("_frozen_at").isNull() | (
        F.col(order_col) <= F.col("_frozen_at")
    )
    merged_patches = (
        lookup(patches, cutoffs, keys)
        .filter(is_applicable)
        .groupBy(*keys)
        .agg(*latest_values)
    )
    patched_cols = {
        name: F.when(frozen, F.col(name)).otherwise(F.coalesce(f"_new_{name}", name))
        for name in fields
    }
    return (
        target.join(merged_patches, list(keys), "left")
        .withColumns(patched_cols)
        .select(*target.columns)
    )
