"""Feature engineering jobs for the ``labelled_points``, ``articles`` and ``ratings`` tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.features import buckets, categories, transforms
from deskmill.features.points import NUM_FEATURES, read_complete_points
from deskmill.features.selection import select_top_slots, chi_square_scores
from deskmill.functions.numbers import is_finite
from deskmill.functions.text import split_tokens, standard_tokens, remove_stop_words
from deskmill.functions.times import utc_time
from deskmill.functions.vectors import elementwise_product, pick_slots
from deskmill.models.training import repartition_and_sort
from deskmill.operators.relational import subtract_rows
from deskmill.operators.sampling import DEFAULT_SEED, is_sampled, assign_split
from deskmill.plans.workspace import resolve_output_dir
from deskmill.sources.tables import read_table, write_table

SUM_AND_PRODUCT = "SELECT *, features[0] + features[1] AS v3, features[0] * features[1] AS v4 FROM __THIS__"


def _read_article_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    articles = read_table(spark, data_dir, "articles", spread=True).dropna(
        subset="content"
    )
    return articles.select("article_id", split_tokens("content").alias("tokens"))


def _explode_slots(points: DataFrame, *array_cols: str) -> DataFrame:
    exploded_df = points.select(
        "point_id", F.posexplode(F.arrays_zip(*array_cols)).alias("slot", "values")
    )
    return exploded_df.select("point_id", "slot", "values.*")


def feature_buckets(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.5,
    cuts: Sequence[float] = (-0.5, 0.0, 0.5),
) -> DataFrame:
    """Binarize each point's first feature and bucketize it using fixed cut points."""
    x = buckets.nan_to_null(F.get("features", 0))
    return read_table(spark, data_dir, "labelled_points").select(
        "point_id",
        x.alias("x"),
        buckets.binarize(x, threshold).alias("flag"),
        buckets.bucketize(x, cuts).alias("bucket"),
    )


def quantile_buckets(
    spark: SparkSession, data_dir: str, num_buckets: int = 3
) -> DataFrame:
    """Bucketize finite amounts by approximate quantile, and include the lowest and highest cut points."""
    amounts = read_table(spark, data_dir, "labelled_points").filter(is_finite("amount"))
    cuts = buckets.quantile_cuts(amounts, "amount", num_buckets)
    return amounts.select(
        "point_id",
        "amount",
        F.lit(min(cuts, default=None)).cast("double").alias("low_cut"),
        F.lit(max(cuts, default=None)).cast("double").alias("high_cut"),
        buckets.bucketize("amount", cuts).alias("bucket"),
    )


def category_encoding(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    column: str = "country",
) -> DataFrame:
    """Index a string column by frequency, one-hot encode it and decode the index. Writes ``labels`` for reuse."""
    points = read_table(spark, data_dir, "labelled_points")
    labels = write_table(
        categories.fit_labels(points, column),
        f"{resolve_output_dir(spark, output_dir)}/labels",
    )
    indicators = categories.one_hot(F.col("category_index"), labels.count())
    decoded_df = categories.decode(
        categories.encode(points, column, labels), labels, "decoded"
    )
    return decoded_df.select(
        "point_id", "category_index", indicators.alias("one_hot"), "decoded"
    )


def categorical_slots(
    spark: SparkSession, data_dir: str, max_categories: int = 10
) -> DataFrame:
    """Detect low-cardinality slots and replace their values with category indices."""
    indexed_df = categories.index_categorical_slots(
        read_complete_points(spark, data_dir), "features", max_categories
    )
    return _explode_slots(indexed_df, "categories", "indexed")


def formula_features(
    spark: SparkSession, data_dir: str, formula: str = "clicked ~ country + hour_of_day"
) -> DataFrame:
    """Build a label and a feature vector from a model formula over the points' columns."""
    return categories.apply_formula(
        read_table(spark, data_dir, "labelled_points"), "point_id", formula
    )


def assembled_features(
    spark: SparkSession,
    data_dir: str,
    statement: str = SUM_AND_PRODUCT,
    columns: Sequence[str] = ("hour_of_day", "vector", "v3", "v4"),
    slice_indices: Sequence[int] = (1,),
    slice_names: Sequence[str] = ("v4", "hour_of_day"),
) -> DataFrame:
    """Derive columns with SQL, assemble them with the features (named ``vector``), and slice the result."""
    points = read_complete_points(spark, data_dir).dropna(subset="hour_of_day")
    pipeline = transforms.build_assembly_pipeline(
        statement, columns, {"vector": NUM_FEATURES}, slice_indices, slice_names
    )
    result = pipeline.transform(
        points.withColumn("vector", array_to_vector(F.col("features")))
    )
    return result.select(
        "point_id",
        *(vector_to_array(F.col(name)).alias(name) for name in ("assembled", "sliced")),
    )


def polynomial_features(
    spark: SparkSession, data_dir: str, slots: Sequence[int] = (0, 1), degree: int = 3
) -> DataFrame:
    """Compute the polynomial expansion of the selected features up to ``degree``."""
    points = read_complete_points(spark, data_dir)
    expanded_df = transforms.expand_polynomial(
        points, pick_slots("features", slots), "expanded", degree
    )
    return expanded_df.select("point_id", "expanded")


def cosine_transform(
    spark: SparkSession, data_dir: str, inverse: bool = False
) -> DataFrame:
    """Apply the orthonormal discrete cosine transform, or its inverse, to each feature vector."""
    dct_df = transforms.apply_dct(
        read_complete_points(spark, data_dir), "features", "spectrum", inverse
    )
    return dct_df.select("point_id", F.posexplode("spectrum").alias("k", "coefficient"))


def principal_components(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Project each feature vector onto the top ``k`` principal components."""
    projected_df = transforms.apply_pca(
        read_complete_points(spark, data_dir), "features", "projected", k
    )
    return projected_df.select("point_id", "projected")


def chi_square_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    slots: Sequence[int] = (8, 9, 10, 11),
    top_k: int = 1,
) -> DataFrame:
    """Rank categorical slots by chi-square statistic against ``clicked`` and write the top features to ``reduced``."""
    points = read_complete_points(spark, data_dir, "clicked")
    base_dir = resolve_output_dir(spark, output_dir)
    scores = write_table(
        chi_square_scores(points, "features", "clicked", slots), f"{base_dir}/scores"
    )
    selected_slots = select_top_slots(scores, top_k)
    reduced = pick_slots("features", sorted(selected_slots)).cast("array<double>")
    read_complete_points(spark, data_dir).select(
        "point_id", reduced.alias("features")
    ).write.parquet(f"{base_dir}/reduced")
    return scores.withColumn("selected", F.col("slot").isin(selected_slots))


def random_split(
    spark: SparkSession,
    data_dir: str,
    train_ratio: float = 0.6,
    fraction: float = 0.6,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Deterministically assign each point a train/test split and an independent sample flag."""
    split = assign_split(
        "point_id", {"train": train_ratio, "test": 1 - train_ratio}, seed
    )
    return read_table(spark, data_dir, "labelled_points").select(
        "point_id",
        split.alias("split"),
        is_sampled("point_id", fraction, seed).alias("sampled"),
    )


def ratings_subtract(
    spark: SparkSession, data_dir: str, new_from: str = "2024-03-15"
) -> DataFrame:
    """Return ratings on or after ``new_from`` whose (user, item, rating) does not appear before that date."""
    ratings = read_table(spark, data_dir, "ratings")
    is_new = F.col("rated_at") >= utc_time(new_from)
    return subtract_rows(
        ratings.filter(is_new).drop("rated_at"), ratings.filter(~is_new)
    )
