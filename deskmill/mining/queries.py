"""Pattern mining jobs for the ``ratings``, ``activities`` and ``messages`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.messaging.model import has_both_parties, is_direct_message
from deskmill.mining.graph import cluster_vertices, weighted_edges
from deskmill.mining.itemsets import derive_rules, mine_itemsets
from deskmill.mining.sequences import mine_sequences
from deskmill.sources.tables import read_table


def _format_items(items: Column) -> Column:
    return F.array_join(items.cast("array<string>"), ",")


def frequent_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = 0.3
) -> DataFrame:
    """Mine frequent itemsets, treating each user's rated items as one transaction."""
    itemsets = mine_itemsets(
        read_table(spark, data_dir, "ratings"), "user_id", "item_id", min_support
    )
    return itemsets.select(
        _format_items(F.col("items")).alias("itemset"),
        F.size("items").alias("size"),
        "freq",
    )


def association_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.2,
    min_confidence: float = 0.8,
    itemsets: DataFrame | None = None,
) -> DataFrame:
    """Derive association rules from the ratings, or from precomputed (items, freq) ``itemsets``."""
    if itemsets is None:
        itemsets = mine_itemsets(
            read_table(spark, data_dir, "ratings"), "user_id", "item_id", min_support
        )
    return derive_rules(itemsets, min_confidence).withColumn(
        "antecedent", _format_items(F.col("antecedent"))
    )


def activity_sequences(
    spark: SparkSession, data_dir: str, min_support: float = 0.5, max_length: int = 5
) -> DataFrame:
    """Mine frequent activity sequences across process instances."""
    activities = read_table(spark, data_dir, "activities")
    patterns = mine_sequences(
        activities,
        "instance_id",
        "start_time",
        "activity_name",
        min_support,
        max_length,
    )
    return patterns.select(
        F.array_join(F.transform("sequence", _format_items), " > ").alias("pattern"),
        F.size(F.flatten("sequence")).alias("length"),
        "freq",
    )


def contact_graph_clusters(
    spark: SparkSession, data_dir: str, k: int = 2, iterations: int = 10
) -> DataFrame:
    """Cluster the direct-message graph into groups of closely connected principals."""
    direct_messages = read_table(spark, data_dir, "messages").filter(
        is_direct_message() & has_both_parties()
    )
    clusters = cluster_vertices(
        weighted_edges(direct_messages, "source_id", "target_id"), k, iterations
    )
    return clusters.withColumnRenamed("id", "principal_id")
