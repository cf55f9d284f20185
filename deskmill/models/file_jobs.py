"""Model jobs that read input files instead of the service's tables. Malformed lines are quarantined."""

from __future__ import annotations

import json

from pyspark.ml import classification, regression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.features import categories
from deskmill.ingest import arff, vectors
from deskmill.models import recipes, training
from deskmill.models.clustering import best_kmeans, with_centres
from deskmill.models.recommendation import Recommender
from deskmill.operators.sampling import train_test_split
from deskmill.sources.tables import write_validated, write_table
from deskmill.sources.text import parse_delimited, read_lines

ESTIMATORS = {
    "logistic": classification.LogisticRegression,
    "naive_bayes": classification.NaiveBayes,
    "perceptron": classification.MultilayerPerceptronClassifier,
    "tree_classifier": classification.DecisionTreeClassifier,
    "forest_classifier": classification.RandomForestClassifier,
    "boosted_classifier": classification.GBTClassifier,
    "linear": regression.LinearRegression,
    "tree_regressor": regression.DecisionTreeRegressor,
    "forest_regressor": regression.RandomForestRegressor,
    "boosted_regressor": regression.GBTRegressor,
}
RATING_SCHEMA = "user_id bigint, item_id bigint, rating double"


def train_on_vector_files(
    spark: SparkSession,
    train_path: str,
    output_dir: str,
    estimator: str = "logistic",
    settings: str = "{}",
    test_path: str | None = None,
    sparse: bool = True,
) -> DataFrame:
    """Fit and save a model on labelled vector files, then score ``test_path`` or, by default, a 30% holdout.

    ``estimator`` is a key of `ESTIMATORS`, and ``settings`` is a JSON object of its Spark ML parameters.
    """

    def load_examples(
        path: str, name: str, num_features: int | None = None
    ) -> DataFrame:
        if sparse:
            return vectors.ingest_sparse_vectors(
                spark, path, f"{output_dir}/{name}", num_features
            ).dropna(subset="label")
        return vectors.ingest_dense_vectors(spark, path, f"{output_dir}/{name}").dropna(
            subset="label"
        )

    train = load_examples(train_path, "train")
    if test_path:
        test = load_examples(test_path, "test", train.agg(F.max("width")).first()[0])
    else:
        train, test = train_test_split(train, "line", training.TRAIN_FRACTION)
    model = training.fit(
        ESTIMATORS[estimator](**json.loads(settings)),
        vectors.to_ml_examples(train).drop("line"),
    )
    model.save(f"{output_dir}/model")
    scored = model.transform(vectors.to_ml_examples(test))
    return training.select_vectors_as_arrays(
        scored, "line", "label", "prediction", "probability"
    )


def cluster_vector_files(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    k: int,
    max_iterations: int = 20,
    runs: int = 1,
) -> DataFrame:
    """Run k-means on dense vector files and return each cluster's centroid, size and sum of squared distances."""
    points = vectors.to_ml_examples(
        vectors.ingest_dense_vectors(spark, input_path, f"{output_dir}/vectors")
    )
    clustered = with_centres(
        best_kmeans(points.select("features"), k, runs, max_iterations), points
    )
    return clustered.groupBy("cluster", "centre").agg(
        F.count("*").alias("n"), F.sum("squared_distance").alias("cost")
    )


def classify_arff_files(
    spark: SparkSession, train_path: str, test_path: str, output_dir: str, label: str
) -> DataFrame:
    """Fit an information-gain decision tree on the training ARFF file and predict ``label`` for the test file.

    Rows with missing numeric features and training rows without a label are dropped.
    """
    train, test = (
        arff.pivot_cells(arff.ingest_arff_files(spark, path, f"{output_dir}/{name}"))
        for name, path in (("train", train_path), ("test", test_path))
    )
    feature_types = train.drop("row_no", label).dtypes
    numeric_cols, categorical_cols = (
        [name for name, dtype in feature_types if dtype == expected]
        for expected in ("double", "string")
    )
    labels = write_table(categories.fit_labels(train, label), f"{output_dir}/labels")
    tree = classification.DecisionTreeClassifier(
        impurity="entropy", minInstancesPerNode=2, labelCol="category_index"
    )
    examples = categories.encode(
        train.dropna(subset=[*numeric_cols, label]), label, labels
    )
    model = training.fit(
        recipes.mixed_type_tree_pipeline(
            tree, examples, numeric_cols, categorical_cols
        ),
        examples,
    )
    scored = model.transform(test.dropna(subset=numeric_cols)).withColumn(
        "category_index", F.col("prediction").cast("int")
    )
    return categories.decode(scored, labels, "predicted").select(
        "row_no", label, "predicted"
    )


def factorize_rating_files(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    rank: int = 10,
    iterations: int = 10,
    separator: str = ",",
) -> DataFrame:
    """Fit ALS on (user, item, rating) files, write the factors as tables and text, and predict the input ratings."""
    lines = parse_delimited(read_lines(spark, input_path), RATING_SCHEMA, separator)
    ratings = write_validated(
        lines, F.col("valid"), f"{output_dir}/ratings"
    ).accepted.drop("line", "valid")
    model = Recommender.fit(ratings, rank, iterations, model_dir=f"{output_dir}/model")
    model.write_factors_as_text(f"{output_dir}/text")
    return model.predict(ratings)
