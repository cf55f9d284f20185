"""Evaluate predictions stored in a Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.metrics.binary import curve_summary, threshold_curves
from deskmill.metrics.clusters import match_classes
from deskmill.metrics.multiclass import class_report, count_confusions
from deskmill.metrics.multilabel import label_set_report
from deskmill.metrics.regression import error_report

REPORTS = {
    "classes": class_report,
    "confusions": count_confusions,
    "label_sets": label_set_report,
    "errors": error_report,
    "curves": lambda df, label, score: threshold_curves(df, score, F.col(label) == 1),
    "curve_areas": lambda df, label, score: curve_summary(df, score, F.col(label) == 1),
    "clusters": lambda df, label, cluster: match_classes(df, cluster, label),
}


def evaluate_predictions(
    spark: SparkSession,
    path: str,
    report: str = "classes",
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Evaluate the rows of a Parquet table that have both a label and a prediction.

    ``report`` is one of classes, confusions, label_sets, errors, curves, curve_areas or clusters.
    """
    return REPORTS[report](
        spark.read.parquet(path).dropna(subset=[label, prediction]), label, prediction
    )
