"""A custom Spark ML linear classifier that supports pipelines, hyperparameter tuning and persistence."""

from __future__ import annotations

from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
    HasRawPredictionCol,
    HasStepSize,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.vectors import dot


class _MarginParams(
    HasFeaturesCol,
    HasRawPredictionCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    weights = Param(
        Params._dummy(),
        "weights",
        "one weight per feature slot",
        TypeConverters.toListFloat,
    )

    def _features(self, dataset: DataFrame) -> Column:
        name = self.getFeaturesCol()
        return (
            vector_to_array(F.col(name))
            if isinstance(dataset.schema[name].dataType, VectorUDT)
            else F.col(name)
        )


class MarginModel(Model, _MarginParams):
    """Linear model with margin m = dot(weights, features). Outputs raw prediction (-m, m), and class 1 if m > 0."""

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        margin = F.col("_margin")
        outputs = {
            self.getRawPredictionCol(): array_to_vector(F.array(0 - margin, margin)),
            self.getPredictionCol(): (margin > 0).cast("double"),
        }
        scored = dataset.withColumn(
            "_margin", dot(self._features(dataset), self.getOrDefault(self.weights))
        )
        return scored.withColumns(outputs).drop("_margin")


class MarginClassifier(Estimator, _MarginParams, HasLabelCol, HasMaxIter, HasStepSize):
    """Runs ``maxIter`` gradient descent steps on the logistic loss, starting from ``weights`` (zeros by default).

    With the default ``maxIter=0``, no label column is required and the model uses the initial weights.
    """

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._setDefault(maxIter=0, stepSize=1.0)
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> MarginModel:
        examples = dataset.withColumn("_x", self._features(dataset))
        if self.isDefined(self.weights):
            weights = self.getOrDefault(self.weights)
        else:
            weights = [0.0] * examples.select(F.size("_x")).first()[0]
        for _ in range(self.getMaxIter()):
            error = 1 / (1 + F.exp(-dot("_x", weights))) - F.col(self.getLabelCol())
            gradient_exprs = (
                F.avg(F.col("_error") * F.get("_x", i)) for i in range(len(weights))
            )
            gradient = examples.withColumn("_error", error).agg(*gradient_exprs).first()
            weights = [
                weight - self.getStepSize() * grad
                for weight, grad in zip(weights, gradient)
            ]
        return self._copyValues(MarginModel())._set(weights=weights)
