"""Read training examples from the ``labelled_points`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.numbers import is_finite
from deskmill.functions.vectors import is_complete
from deskmill.sources.tables import read_table

NUM_FEATURES = 12
CLASSES = {"clicked": [0, 1], "segment": [0, 1, 2]}


def has_valid_label(label_col: str) -> Column:
    """Check that a categorical label is a known class, or that a numeric label is finite."""
    return (
        F.col(label_col).isin(CLASSES[label_col])
        if label_col in CLASSES
        else is_finite(label_col)
    )


def read_complete_points(
    spark: SparkSession,
    data_dir: str,
    label_col: str | None = None,
    spread: bool = False,
) -> DataFrame:
    """Read points that have a complete, finite feature vector and, if ``label_col`` is given, a valid label."""
    points = read_table(spark, data_dir, "labelled_points", spread).filter(
        is_complete("features", NUM_FEATURES)
    )
    return points.filter(has_valid_label(label_col)) if label_col else points
