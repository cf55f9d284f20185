"""Regression models that need their training data preprocessed: isotonic regression and time series forecasting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    IsotonicRegression,
    IsotonicRegressionModel,
    LinearRegression,
    Regressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.models.training import fit, repartition_and_sort
from deskmill.operators.joins import lookup
from deskmill.plans.workspace import materialize


def fit_isotonic(
    examples: DataFrame, feature_col: str, increasing: bool = True
) -> IsotonicRegressionModel:
    """Fit an exact least-squares isotonic regression of ``label`` on the numeric ``feature_col``.

    Examples with the same feature value are aggregated into one weighted point, so frequent values cause no skew.
    Spark then pools adjacent violators per feature range and merges only the remaining steps, which form the model.
    """
    points = examples.groupBy(feature_col).agg(
        F.avg("label").alias("label"), F.count("*").alias("weight")
    )
    return fit(
        IsotonicRegression(
            featuresCol=feature_col, weightCol="weight", isotonic=increasing
        ),
        repartition_and_sort(points, feature_col),
    )


def daily_counts(
    events: DataFrame, keys: Sequence[str], time_col: str, count_col: str
) -> DataFrame:
    """Count events per key and ``day`` over the table's full date range, filling days without events with 0."""
    counts = materialize(
        events.groupBy(*keys, F.to_date(time_col).alias("day")).agg(
            F.count("*").alias(count_col)
        )
    )
    days = counts.agg(F.sequence(F.min("day"), F.max("day"))).scalar()
    date_spine = (
        counts.select(*keys)
        .distinct()
        .withColumn("_days", days)
        .select(*keys, F.explode("_days"), F.lit(0))
    )
    return (
        counts.union(date_spine)
        .groupBy(*keys, "day")
        .agg(F.sum(count_col).alias(count_col))
    )


def forecast_from_lag(
    series: DataFrame,
    keys: Sequence[str],
    step_col: str,
    value_col: str,
    regressor: Regressor | None = None,
) -> DataFrame:
    """Add ``next_value``, the one-step-ahead forecast from a lag-1 autoregressive model.

    ``step_col`` is an integer or date column, unique per key. Consecutive rows are paired by a self-join rather
    than a window, so a series can be of any length. The model is linear unless a ``regressor`` is given.
    """
    series = materialize(series)
    features_df = series.withColumn(
        "features", array_to_vector(F.array(F.col(value_col).cast("double")))
    )
    labels_df = series.select(
        *keys,
        (F.col(step_col) - 1).alias(step_col),
        F.col(value_col).cast("double").alias("label"),
    )
    model = fit(
        regressor or LinearRegression(),
        lookup(features_df, labels_df, [*keys, step_col], "inner"),
    )
    return model.transform(features_df).select(
        *series.columns, F.col("prediction").alias("next_value")
    )
