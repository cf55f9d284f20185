"""Exact top-k maximum inner product search that avoids scoring every user-item pair.

A dot product is bounded by the product of the two norms. Items are therefore bucketed by descending norm (the
``shelf`` column), and a user's search stops once no remaining item can reach the current k-th best score. All users
are scored against the first bucket, then only against the buckets that this bound does not prune. Each tile, a
user group paired with an item bucket, runs in one task, and both sides are of bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.vectors import array_sum
from deskmill.operators.joins import fan_out
from deskmill.operators.numbering import with_row_numbers
from deskmill.operators.relational import top_n_per_group
from deskmill.plans.workspace import materialize
from deskmill.session import get_parallelism

TILE_KEY = ["shelf", "group"]
ITEMS_PER_BUCKET = 50_000
USERS_PER_GROUP = 20_000
ITEMS_PER_STEP = 128
# Scale norms up by this factor so that rounding errors cannot make an upper bound too low.
NORM_MARGIN = 1 + 1e-9


def top_products(
    users: DataFrame, items: DataFrame, k: int, items_per_bucket: int = ITEMS_PER_BUCKET
) -> DataFrame:
    """Return each user's top ``k`` items by dot product as (user_id, item_id, score, rank).

    The inputs are (user_id, factors) and (item_id, factors). Ties go to the lower item id.
    """
    items_with_norm = items.select("item_id", "factors", _norm())
    ranked_items = with_row_numbers(
        items_with_norm, [-F.col("norm"), "item_id"], start=0
    )
    bucket = F.floor(F.col("position") / items_per_bucket).cast("int").alias("shelf")
    bucketed_items = materialize(ranked_items.select(*items_with_norm.columns, bucket))
    num_groups = max(
        get_parallelism(users.sparkSession), math.ceil(users.count() / USERS_PER_GROUP)
    )
    grouped_users = users.select(
        "user_id",
        "factors",
        _norm(),
        F.pmod(F.hash("user_id"), F.lit(num_groups)).alias("group"),
    )

    first_bucket_items = bucketed_items.filter("shelf = 0").withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.lit(num_groups - 1)))
    )
    top_scores = _top_k_per_tile(
        grouped_users.withColumns({"shelf": F.lit(0), "floor": F.lit(-math.inf)}),
        first_bucket_items,
        k,
    )
    remaining_buckets = (
        bucketed_items.filter("shelf > 0")
        .groupBy("shelf")
        .agg(F.max("norm").alias("norm"))
    )
    if not remaining_buckets.isEmpty():
        top_scores = materialize(top_scores)
        tiled_users = materialize(
            _find_candidate_buckets(grouped_users, top_scores, remaining_buckets, k)
        )
        tiled_items = fan_out(
            bucketed_items,
            tiled_users.select(TILE_KEY).distinct(),
            ["shelf"],
            "item_id",
            "group",
        )
        top_scores = top_scores.union(_top_k_per_tile(tiled_users, tiled_items, k))
    return top_n_per_group(
        top_scores, ["user_id"], [-F.col("score"), "item_id"], k, "rank"
    )


def _norm() -> Column:
    return (
        F.sqrt(array_sum(F.transform("factors", lambda x: x.cast("double") * x)))
        * NORM_MARGIN
    ).alias("norm")


def _find_candidate_buckets(
    users: DataFrame, top_scores: DataFrame, buckets: DataFrame, k: int
) -> DataFrame:
    """Return one row per user and bucket whose upper bound reaches ``floor``, the user's k-th best score."""
    threshold = F.when(F.count("*") == k, F.min("score")).otherwise(-math.inf)
    candidate_buckets = F.filter(
        "shelves", lambda bucket: bucket["norm"] * F.col("norm") >= F.col("floor")
    )
    return (
        users.join(
            top_scores.groupBy("user_id").agg(threshold.alias("floor")), "user_id"
        )
        .withColumn(
            "shelves", buckets.agg(F.collect_list(F.struct("shelf", "norm"))).scalar()
        )
        .withColumn("shelf", F.explode(candidate_buckets["shelf"]))
        .drop("shelves")
    )


def _top_k_per_tile(
    tiled_users: DataFrame, tiled_items: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` items per user and tile that score at least the user's ``floor``."""

    def to_factor_matrix(table: pa.Table) -> np.ndarray:
        values = pc.list_flatten(table["factors"]).to_numpy().astype(np.float64)
        return values.reshape(len(table), len(values) // max(len(table), 1))

    def score_tile(users: pa.Table, items: pa.Table) -> pa.Table:
        items = items.sort_by([("norm", "descending")])
        user_factors = to_factor_matrix(users)
        item_factors = to_factor_matrix(items)
        item_ids = items["item_id"].to_numpy()
        user_norms = users["norm"].to_numpy()
        item_norms = items["norm"].to_numpy()
        thresholds = users["floor"].to_numpy()
        scores = np.full((len(users), k), -np.inf)
        top_ids = np.zeros((len(users), k), np.int64)
        for start in range(0, len(items), ITEMS_PER_STEP):
            active = np.flatnonzero(
                user_norms * item_norms[start] >= np.maximum(thresholds, scores[:, -1])
            )
            if not len(active):
                break
            chunk = slice(start, start + ITEMS_PER_STEP)
            candidate_scores = np.hstack(
                [scores[active], user_factors[active] @ item_factors[chunk].T]
            )
            candidate_ids = np.hstack(
                [top_ids[active], np.tile(item_ids[chunk], (len(active), 1))]
            )
            top_indices = np.lexsort([candidate_ids, -candidate_scores])[:, :k]
            scores[active], top_ids[active] = np.take_along_axis(
                candidate_scores, top_indices, 1
            ), np.take_along_axis(candidate_ids, top_indices, 1)
        is_valid = np.isfinite(scores) & (scores >= thresholds[:, None])
        user_ids = np.repeat(users["user_id"].to_numpy(), is_valid.sum(axis=1))
        return pa.table(
            {
                "user_id": user_ids,
                "item_id": top_ids[is_valid],
                "score": scores[is_valid],
            }
        )

    cogrouped = tiled_users.groupBy(TILE_KEY).cogroup(
        tiled_items.toDF(*tiled_items.columns).groupBy(TILE_KEY)
    )
    return cogrouped.applyInArrow(
        score_tile, "user_id bigint, item_id bigint, score double"
    )
