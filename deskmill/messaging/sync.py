"""Client-facing chat queries: unread counts and incremental sync."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmill.messaging.model import is_live
from deskmill.operators.joins import lookup
from deskmill.operators.relational import top_n_per_group, group_count
from deskmill.sources.tables import read_table


def summarize_unread(chats: DataFrame) -> DataFrame:
    """Count unread chats and messages per user and target type, and add each user's total unread count."""
    return (
        chats.filter(is_live() & (F.col("unread") > 0))
        .groupBy(F.col("source_id").alias("user_id"), "target_type")
        .agg(F.count("*").alias("chats"), F.sum("unread").alias("unread"))
        .withColumn("user_unread", F.sum("unread").over(Window.partitionBy("user_id")))
    )


def changes_since(chats: DataFrame, cursors: DataFrame, page_size: int) -> DataFrame:
    """Return each user's next page of chats with a ``sync_version`` above their cursor.

    ``cursors`` has (user_id, cursor) rows; a user without one starts from the beginning. Chats with the same
    version are never split across pages, because the next request would skip the remaining ones.
    ``next_version`` is the cursor for that request.
    """
    user_chats = chats.select(
        F.col("source_id").alias("user_id"), "target_id", "status", "sync_version"
    )
    is_after_cursor = F.col("cursor").isNull() | (
        F.col("sync_version") > F.col("cursor")
    )
    versions = lookup(
        group_count(user_chats, "user_id", "sync_version"), cursors, ["user_id"]
    ).filter(is_after_cursor)

    # Fetch one extra version to detect whether there is another page.
    earliest_versions = top_n_per_group(
        versions, ["user_id"], ["sync_version"], page_size + 1
    )
    user_window = Window.partitionBy("user_id")
    row_offset = F.sum("n").over(user_window.orderBy("sync_version")) - F.col("n")
    pages = earliest_versions.withColumn("on_page", row_offset < page_size).select(
        "user_id",
        "sync_version",
        "on_page",
        F.max(F.when(F.col("on_page"), F.col("sync_version")))
        .over(user_window)
        .alias("next_version"),
        F.bool_and("on_page").over(user_window).alias("last_page"),
    )
    return lookup(
        user_chats,
        pages.filter("on_page").drop("on_page"),
        ["user_id", "sync_version"],
        "inner",
    )


def sync_devices(
    spark: SparkSession, data_dir: str, cursors_path: str, page_size: int = 100
) -> DataFrame:
    """Return each user's next page of chat changes, reading (user_id, cursor) from a Parquet table."""
    return changes_since(
        read_table(spark, data_dir, "chats"),
        spark.read.parquet(cursors_path),
        page_size,
    )
