"""Mine frequent itemsets and association rules from text files of baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.mining.itemsets import derive_rules, mine_itemsets
from deskmill.plans.workspace import materialize
from deskmill.sources.text import read_ordered_lines


def mine_basket_files(
    spark: SparkSession,
    input_path: str,
    min_support: float = 0.3,
    min_confidence: float | None = None,
) -> DataFrame:
    """Mine frequent itemsets from lines of space-separated items, or association rules if ``min_confidence`` is set."""
    items = F.explode_outer(F.array_remove(F.split("line", " "), ""))
    baskets = read_ordered_lines(spark, input_path).select(
        F.col("line_order.row").alias("basket"), items.alias("item")
    )
    itemsets = mine_itemsets(materialize(baskets), "basket", "item", min_support)
    return (
        itemsets if min_confidence is None else derive_rules(itemsets, min_confidence)
    )
