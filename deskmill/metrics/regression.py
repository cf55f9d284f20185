"""Regression metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.operators.joins import lookup


def error_report(
    df: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Compute one row of n, mse, rmse, mae, r2 (null for a constant label) and explained variance in a single pass."""
    error = F.col(prediction) - F.col(label)
    mse = F.avg(error * error)
    return df.agg(
        F.count("*").alias("n"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        (1 - F.try_divide(mse, F.var_pop(label))).alias("r2"),
        (F.var_pop(prediction) + F.avg(error) ** 2).alias("explained_variance"),
    )


def joined_error_report(
    actual: DataFrame,
    predicted: DataFrame,
    join_keys: Sequence[str],
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Compute `error_report` on the inner join of actuals and predictions. Expects at most one prediction per join key."""
    return error_report(
        lookup(actual, predicted, join_keys, "inner"), label, prediction
    )
