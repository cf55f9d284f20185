"""Evaluate a single feature of ``labelled_points`` as a score for predicting clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.features.points import has_valid_label
from deskmill.functions.numbers import is_finite
from deskmill.metrics.binary import curve_summary, threshold_curves
from deskmill.sources.tables import read_table


def _read_scored_points(
    spark: SparkSession, data_dir: str, feature_index: int
) -> DataFrame:
    points = read_table(spark, data_dir, "labelled_points").withColumn(
        "score", F.get("features", feature_index)
    )
    return points.filter(has_valid_label("clicked") & is_finite("score"))


def binary_curves(
    spark: SparkSession, data_dir: str, feature_index: int = 0
) -> DataFrame:
    """Compute precision, recall, F-measures and ROC points at every distinct value of a feature."""
    return threshold_curves(
        _read_scored_points(spark, data_dir, feature_index),
        "score",
        F.col("clicked") == 1,
    )


def binary_auc_best_threshold(
    spark: SparkSession, data_dir: str, feature_index: int = 0
) -> DataFrame:
    """Compute the areas under a feature's ROC and precision-recall curves, and the threshold with the best F1."""
    return curve_summary(
        _read_scored_points(spark, data_dir, feature_index),
        "score",
        F.col("clicked") == 1,
    )
