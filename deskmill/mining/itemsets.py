"""Frequent itemset and association rule mining."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.mining.support import count_to_support, support_to_count
from deskmill.operators.joins import lookup
from deskmill.operators.relational import group_count
from deskmill.plans.workspace import materialize
from deskmill.session import get_parallelism


def mine_itemsets(
    df: DataFrame, basket_col: str, item_col: str, min_support: float
) -> DataFrame:
    """Return (items, freq) for each itemset that meets ``min_support``, with ``items`` as a sorted array.

    The input has a row per basket and item, and may contain duplicates. Infrequent items cannot belong to a
    frequent itemset, so they are pruned before baskets are collected into arrays. This bounds the largest
    basket at the mean basket size divided by ``min_support``.
    """
    min_count = support_to_count(min_support, df.select(basket_col).distinct().count())
    pairs = df.select(basket_col, item_col).dropna(subset=item_col).distinct()
    frequent_items = (
        group_count(pairs, item_col).filter(F.col("n") >= min_count).select(item_col)
    )
    grouped = (
        lookup(pairs, frequent_items, [item_col], "left_semi")
        .groupBy(basket_col)
        .agg(F.collect_list(item_col).alias("items"))
    )
    baskets = materialize(grouped.select("items"))
    fp_growth = FPGrowth(
        minSupport=count_to_support(min_count, baskets.count()),
        numPartitions=get_parallelism(df.sparkSession),
    )
    return fp_growth.fit(baskets).freqItemsets.select(
        F.sort_array("items").alias("items"), "freq"
    )


def derive_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Derive association rules (antecedent, consequent, freq, confidence) from any mined or supplied (items, freq) table."""
    sorted_itemsets = itemsets.select(F.sort_array("items").alias("items"), "freq")
    candidate_rules = (
        sorted_itemsets.filter(F.size("items") > 1)
        .withColumn("consequent", F.explode("items"))
        .select(
            F.array_remove("items", F.col("consequent")).alias("antecedent"),
            "consequent",
            "freq",
        )
    )
    return (
        lookup(
            candidate_rules,
            sorted_itemsets.toDF("antecedent", "antecedent_freq"),
            ["antecedent"],
            "inner",
        )
        .select(
            *candidate_rules.columns,
            (F.col("freq") / F.col("antecedent_freq")).alias("confidence"),
        )
        .filter(F.col("confidence") >= min_confidence)
    )
