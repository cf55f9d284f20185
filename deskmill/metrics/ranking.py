"""Ranking metrics for recommendation lists.

Relevant items are kept as separate rows because their number per user is unbounded. Only hits are
collected into an array, whose size is bounded by the length of the recommendation list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.columns import indices
from deskmill.functions.numbers import is_finite, safe_divide
from deskmill.functions.vectors import array_sum

RELEVANCE_THRESHOLD = 2.5


def relevant_items(
    ratings: DataFrame, threshold: float = RELEVANCE_THRESHOLD
) -> DataFrame:
    """Return the distinct (user_id, item_id) pairs with at least one finite rating above the threshold."""
    return (
        ratings.filter(is_finite("rating") & (F.col("rating") > threshold))
        .select("user_id", "item_id")
        .distinct()
    )


def ranking_report(
    relevant: DataFrame,
    recommended: DataFrame,
    ks: Sequence[int] = (1, 3, 5),
    list_length: int = 10,
) -> DataFrame:
    """Return (metric, k, value) with precision and NDCG at each k, and mean average precision at ``list_length``.

    ``relevant`` has distinct (user_id, item_id), and ``recommended`` has (user_id, items) with the top-ranked
    item first. Metrics are averaged over users with recommendations; those with no relevant items score 0.
    """
    ranked_items = recommended.select(
        "user_id", F.posexplode("items").alias("index", "item_id")
    )
    user_hits = (
        relevant.join(ranked_items, ["user_id", "item_id"], "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("liked"),
            F.sort_array(F.collect_list("index")).alias("hits"),
        )
    )

    def hits_at_k(k: int) -> Column:
        return F.filter("hits", lambda index: index < k)

    def dcg(positions: Column) -> Column:
        return array_sum(F.transform(positions, lambda index: 1 / F.log2(index + 2)))

    precisions = F.transform(
        hits_at_k(list_length), lambda index, prior_hits: (prior_hits + 1) / (index + 1)
    )
    scores = [
        *(("precision", k, F.size(hits_at_k(k)) / k) for k in ks),
        *(
            (
                "ndcg",
                k,
                dcg(hits_at_k(k))
                / dcg(indices(F.least("liked", F.lit(k)).cast("int"))),
            )
            for k in ks
        ),
        ("map", list_length, array_sum(precisions) / F.col("liked")),
    ]
    sum_exprs = (
        F.struct(
            F.lit(metric).alias("metric"),
            F.lit(k).alias("k"),
            F.sum(score).alias("total"),
        )
        for metric, k, score in scores
    )
    num_users = recommended.agg(F.count("*")).scalar()
    totals = user_hits.agg(F.array(*sum_exprs).alias("sums")).select(F.inline("sums"))
    return totals.select("metric", "k", safe_divide("total", num_users).alias("value"))
