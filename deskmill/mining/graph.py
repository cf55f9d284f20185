"""Community detection in a weighted, undirected graph.

Uses power iteration clustering (Lin and Cohen, 2010): each vertex is initialized with its degree and
repeatedly updated to the weighted mean of its neighbours' values, so densely connected vertices converge quickly.
Unlike in Spark's built-in version, each vertex retains part of its own value. Without this damping, the pairs
and stars common in contact graphs oscillate on every iteration and are split across clusters.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.models.clustering import best_kmeans
from deskmill.models.training import repartition_and_sort
from deskmill.operators.joins import lookup
from deskmill.operators.relational import group_count
from deskmill.plans.workspace import materialize, create_scratch_dir

SELF_WEIGHT = 0.25
CHECKPOINT_INTERVAL = 5


def weighted_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Build undirected (src, dst, weight) edges, weighted by the row count in both directions and excluding self-loops."""
    without_self_loops = df.filter(F.col(src_col) != F.col(dst_col))
    endpoints = F.least(src_col, dst_col).alias("src"), F.greatest(
        src_col, dst_col
    ).alias("dst")
    return group_count(without_self_loops, *endpoints, name="weight")


def cluster_vertices(edges: DataFrame, k: int = 2, iterations: int = 10) -> DataFrame:
    """Return (id, degree, cluster) for each vertex, given (src, dst, weight) edges listed in one direction only."""
    scratch_dir = create_scratch_dir(edges.sparkSession)
    adjacency = materialize(_links(edges), scratch_dir)
    degree = F.sum("weight")
    current_value = F.max(F.when(F.col("id") == F.col("neighbour"), F.col("value")))
    next_value = (
        SELF_WEIGHT * current_value
        + (1 - SELF_WEIGHT) * F.sum(F.col("weight") * F.col("value")) / degree
    )

    vertices = adjacency.groupBy("id").agg(
        degree.alias("degree"), degree.cast("double").alias("value")
    )
    for iteration in range(1, iterations + 1):
        neighbour_values = lookup(
            adjacency,
            vertices.select(F.col("id").alias("neighbour"), "value"),
            ["neighbour"],
            "inner",
        )
        vertices = neighbour_values.groupBy("id").agg(
            degree.alias("degree"), next_value.alias("value")
        )
        if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            vertices = materialize(vertices, scratch_dir)

    min_value, max_value = vertices.agg(F.min("value"), F.max("value")).first()
    if min_value == max_value:
        return vertices.select("id", "degree", F.lit(0).alias("cluster"))
    # Min-max scale the values: their range shrinks with every iteration, while k-means uses a fixed convergence tolerance.
    scaled_features = array_to_vector(
        F.array((F.col("value") - min_value) / (max_value - min_value))
    )
    points = repartition_and_sort(vertices, "id").withColumn(
        "features", scaled_features
    )
    return (
        best_kmeans(points, k)
        .transform(points)
        .select("id", "degree", F.col("prediction").alias("cluster"))
    )


def _links(edges: DataFrame) -> DataFrame:
    """Return (id, neighbour, weight) for both directions of each edge, plus a zero-weight self-loop per vertex."""
    directions = [("src", "dst"), ("dst", "src"), ("src", "src"), ("dst", "dst")]
    edge_structs = (
        F.struct(
            F.col(from_col).alias("id"),
            F.col(to_col).alias("neighbour"),
            F.col("weight") * int(from_col != to_col),
        )
        for from_col, to_col in directions
    )
    return (
        edges.select(F.inline(F.array(*edge_structs)))
        .toDF("id", "neighbour", "weight")
        .distinct()
    )
