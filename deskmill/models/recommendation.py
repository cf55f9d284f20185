"""Rating prediction and item recommendation using matrix factorisation (ALS)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.numbers import is_finite
from deskmill.functions.vectors import array_sum
from deskmill.models.top_products import ITEMS_PER_BUCKET, top_products
from deskmill.operators.joins import lookup
from deskmill.operators.numbering import with_row_numbers
from deskmill.operators.relational import latest_rows
from deskmill.operators.sampling import DEFAULT_SEED
from deskmill.plans.execution import run_concurrently
from deskmill.plans.workspace import enable_checkpoints, materialize, resolve_output_dir
from deskmill.sources.tables import write_table
from deskmill.sources.text import write_lines

RATING_KEY = ["user_id", "item_id"]


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest finite rating per user and item, breaking timestamp ties by the higher rating."""
    valid_ratings = ratings.filter(is_finite("rating"))
    return latest_rows(
        valid_ratings, RATING_KEY, F.struct("rated_at", "rating")
    ).select(*RATING_KEY, "rating")


@dataclass(frozen=True)
class Recommender:
    """Factor tables (user_id, factors) and (item_id, code, factors). Predicts their dot product plus ``centre``."""

    users: DataFrame
    items: DataFrame
    centre: float

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        rank: int = 10,
        iterations: int = 10,
        regularization: float = 0.1,
        centre: float | None = None,
        model_dir: str | None = None,
    ) -> Recommender:
        """Fit ALS on the ratings minus ``centre`` (their mean by default) and write both factor tables.

        Spark's ALS requires 32-bit ids, so user and item ids are first mapped to integer indices.
        """
        spark = ratings.sparkSession
        enable_checkpoints(spark)
        base_dir = resolve_output_dir(spark, model_dir)
        centre = ratings.agg(F.avg("rating")).first()[0] if centre is None else centre
        user_index, item_index = run_concurrently(
            spark,
            lambda: _build_id_index(ratings, "user_id"),
            lambda: _build_id_index(ratings, "item_id"),
        )
        indexed_ratings = lookup(
            ratings, user_index.withColumnRenamed("code", "user"), ["user_id"], "inner"
        )
        indexed_ratings = lookup(
            indexed_ratings,
            item_index.withColumnRenamed("code", "item"),
            ["item_id"],
            "inner",
        )
        als = ALS(
            rank=rank, maxIter=iterations, regParam=regularization, seed=DEFAULT_SEED
        )
        als.setNumBlocks(spark.sparkContext.defaultParallelism)
        model = als.fit(
            indexed_ratings.select(
                "user", "item", (F.col("rating") - centre).alias("rating")
            )
        )

        def write_factors(
            id_index: DataFrame, factors: DataFrame, name: str
        ) -> DataFrame:
            factor_table = id_index.join(
                factors.toDF("code", "factors"), "code"
            ).withColumn("centre", F.lit(centre))
            return write_table(factor_table, f"{base_dir}/{name}")

        factor_tables = run_concurrently(
            spark,
            lambda: write_factors(user_index, model.userFactors, "users"),
            lambda: write_factors(item_index, model.itemFactors, "items"),
        )
        return cls(*factor_tables, centre)

    @classmethod
    def open(cls, spark: SparkSession, model_dir: str) -> Recommender:
        """Load a model that `fit` saved to ``model_dir``."""
        users, items = (
            spark.read.parquet(f"{model_dir}/{name}") for name in ("users", "items")
        )
        return cls(users, items, items.first().centre)

    def predict(
        self, pairs: DataFrame, rating_scale: tuple[float, float] | None = None
    ) -> DataFrame:
        """Add a ``prediction``, clipped to ``rating_scale`` if given. Drop pairs with an unknown user or item."""
        joined = lookup(
            pairs,
            self.users.select("user_id", F.col("factors").alias("_taste")),
            ["user_id"],
            "inner",
        )
        joined = lookup(
            joined,
            self.items.select("item_id", F.col("factors").alias("_traits")),
            ["item_id"],
            "inner",
        )
        products = F.zip_with(
            "_taste",
            "_traits",
            lambda user_factor, item_factor: user_factor.cast("double") * item_factor,
        )
        prediction = array_sum(products) + self.centre
        if rating_scale:
            prediction = F.greatest(
                F.least(prediction, F.lit(rating_scale[1])), F.lit(rating_scale[0])
            )
        return joined.select(*pairs.columns, prediction.alias("prediction"))

    def recommend(
        self, k: int = 10, items_per_shelf: int = ITEMS_PER_BUCKET
    ) -> DataFrame:
        """Return (user_id, rank, item_id, score) for each user's exact top ``k`` items, including already rated ones."""
        ranked = top_products(self.users, self.items, k, items_per_shelf)
        return ranked.select(
            "user_id", "rank", "item_id", (F.col("score") + self.centre).alias("score")
        )

    def write_factors_as_text(self, output_dir: str) -> None:
        """Write ``id,[factor, factor, ...]`` lines to the ``users`` and ``items`` subdirectories."""
        for name, factors, key_col in (
            ("users", self.users, "user_id"),
            ("items", self.items, "item_id"),
        ):
            formatted = factors.withColumn("factors", F.col("factors").cast("string"))
            write_lines(
                formatted, f"{output_dir}/{name}", "%d,%s", [key_col, "factors"]
            )


def _build_id_index(ratings: DataFrame, id_col: str) -> DataFrame:
    numbered = with_row_numbers(
        ratings.select(id_col).distinct(), [id_col], name="code", start=0
    )
    return materialize(numbered.withColumn("code", F.col("code").cast("int")))
