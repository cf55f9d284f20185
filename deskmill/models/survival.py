"""Task duration prediction with a Weibull accelerated failure time model that treats open tasks as right-censored."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import AFTSurvivalRegression, AFTSurvivalRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.vectors import sparse_vector
from deskmill.models.training import fit
from deskmill.operators.joins import lookup
from deskmill.operators.numbering import with_row_numbers
from deskmill.plans.workspace import materialize

MICROS_PER_HOUR = 3_600_000_000
QUANTILES = (0.3, 0.6)


def with_observed_hours(tasks: DataFrame, now: Column) -> DataFrame:
    """Add each task's duration in ``hours`` and an ``ended`` indicator. Open tasks are censored at ``now``."""
    hours = (
        F.timestamp_diff("MICROSECOND", "start_time", F.coalesce("end_time", now))
        / MICROS_PER_HOUR
    )
    return tasks.withColumns(
        {"hours": hours, "ended": F.col("end_time").isNotNull().cast("double")}
    )


@dataclass(frozen=True)
class DurationModel:
    """A survival model of positive ``hours`` on the categorical column ``name`` and the numeric columns ``numbers``.

    Each name, including null, has its own coefficient. The most frequent name is the baseline, with coefficient 0.
    """

    model: AFTSurvivalRegressionModel
    names: DataFrame
    numbers: Sequence[str]

    @classmethod
    def fit(
        cls,
        tasks: DataFrame,
        name: str,
        numbers: Sequence[str] = (),
        quantiles: Sequence[float] = QUANTILES,
    ) -> DurationModel:
        """Fit the model by maximum likelihood."""
        counts = tasks.groupBy(name).agg(
            F.count("*").alias("tasks"), F.count_if(F.col("ended") == 1).alias("ended")
        )
        names = materialize(
            with_row_numbers(
                materialize(counts), [-F.col("tasks"), name], name="_slot", start=0
            )
        )
        estimator = AFTSurvivalRegression(
            labelCol="hours", censorCol="ended", maxIter=200, tol=1e-8
        )
        estimator.setQuantileProbabilities(list(quantiles)).setQuantilesCol("quantiles")
        return cls(
            fit(estimator, _with_features(tasks, names, numbers)), names, numbers
        )

    def predict(self, tasks: DataFrame) -> DataFrame:
        """Add ``prediction`` (the characteristic duration) and ``quantiles``. Unseen names use the baseline."""
        return self.model.transform(
            _with_features(tasks, self.names, self.numbers)
        ).drop("features")

    def describe(self) -> DataFrame:
        """Return each name's ``tasks`` and ``ended`` counts and ``coefficient``, followed by the shared parameters."""
        weights = self.model.coefficients.toArray().tolist()
        numeric_weights = zip(self.numbers, weights[len(weights) - len(self.numbers) :])
        shared_params = {
            "intercept": self.model.intercept,
            **{f"{name}_coefficient": weight for name, weight in numeric_weights},
        }
        param_cols = {
            name: F.lit(value)
            for name, value in (shared_params | {"scale": self.model.scale}).items()
        }
        return self.names.withColumns(
            {"coefficient": F.lit(weights)[F.col("_slot")], **param_cols}
        ).drop("_slot")


def _with_features(
    tasks: DataFrame, names: DataFrame, numeric_cols: Sequence[str]
) -> DataFrame:
    """Add ``features``: the one-hot encoded name (all zeros for the baseline), followed by the numeric columns."""
    name_col = names.columns[0]
    num_names = names.count()
    name_index = F.coalesce("_slot", F.lit(0))
    indices = F.array(
        name_index, *(F.lit(num_names + offset) for offset in range(len(numeric_cols)))
    )
    features = sparse_vector(
        F.lit(num_names + len(numeric_cols)),
        indices,
        F.array((name_index > 0).cast("double"), *numeric_cols),
    )
    return (
        lookup(tasks, names.select(name_col, "_slot"), [name_col])
        .withColumn("features", features)
        .drop("_slot")
    )
