"""Shared training and tuning utilities. Examples have a unique key, a ``features`` vector and a ``label``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.text import split_lines
from deskmill.operators.sampling import DEFAULT_SEED, train_test_split
from deskmill.plans.execution import cached
from deskmill.plans.workspace import enable_checkpoints
from deskmill.session import with_cloned_session, get_parallelism
from deskmill.sources.tables import literal_table

TRAIN_FRACTION = 0.7
FIT_PARALLELISM = 4

ParamMap = Mapping[Param, Any]
ParamGrid = Mapping[Param, Sequence[Any]]


class HoldoutResult(NamedTuple):
    """A fitted model and its predictions on the holdout set."""

    model: Model
    scored: DataFrame


class Search(NamedTuple):
    """A grid search result: the best model, refitted on all examples, and (settings, metric, best) per trial."""

    model: Model
    trials: DataFrame


def repartition_and_sort(examples: DataFrame, key: str) -> DataFrame:
    """Hash-partition the examples by ``key`` at the session's parallelism and sort each partition by it.

    Seeded estimators draw random numbers per partition and row, so a deterministic layout gives the same model
    regardless of how the rows were stored or whether a partition is recomputed.
    """
    return examples.repartition(
        get_parallelism(examples.sparkSession), key
    ).sortWithinPartitions(key)


def fit(estimator: Estimator, examples: DataFrame, *overrides: ParamMap) -> Model:
    """Fit the estimator, caching the examples during training. Later parameter ``overrides`` take precedence."""
    enable_checkpoints(examples.sparkSession)
    params = {
        param: value for override in overrides for param, value in override.items()
    }
    # A classifier references the session it was fitted in and is serialized to tasks with it. In Spark 4.1 that
    # fails once an Observation has been used in that session, so fit in a cloned session.
    with cached(with_cloned_session(examples)) as cached_df:
        return estimator.fit(cached_df, params)


def fit_and_score_holdout(
    estimator: Estimator,
    examples: DataFrame,
    key: str,
    *overrides: ParamMap,
    train_share: float = TRAIN_FRACTION,
) -> HoldoutResult:
    """Fit on a reproducible random training split and score the holdout set."""
    train, test = train_test_split(examples, key, train_share)
    model = fit(estimator, repartition_and_sort(train, key), *overrides)
    return HoldoutResult(model, model.transform(test))


def select_vectors_as_arrays(df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns, skipping missing ones and converting vectors to arrays."""
    types = {field.name: field.dataType for field in df.schema}
    existing_cols = (name for name in columns if name in types)
    return df.select(
        *(
            (
                vector_to_array(F.col(name)).alias(name)
                if isinstance(types[name], VectorUDT)
                else name
            )
            for name in existing_cols
        )
    )


def save_and_reload(model: Model, path: str) -> Model:
    """Save a model to a new directory and reload it, as a scoring job would."""
    model.save(path)
    return type(model).load(path)


def describe_linear_model(spark: SparkSession, model: Model) -> DataFrame:
    """Return (part, position, value) for a fitted linear model's intercept, coefficients and loss per iteration."""
    parts = {
        "intercept": [model.intercept],
        "coefficient": model.coefficients,
        "loss": model.summary.objectiveHistory,
    }
    rows = [
        (part, position, float(value))
        for part, values in parts.items()
        for position, value in enumerate(values)
    ]
    return literal_table(spark, rows, "part string, position int, value double")


def describe_trees(spark: SparkSession, model: Model) -> DataFrame:
    """Return (line_no, rule) for the indented decision rules of a fitted tree, forest or boosted ensemble."""
    _, _, rules = model.toDebugString.rstrip().partition("\n")
    rules_df = literal_table(spark, [(rules,)], "text string")
    return rules_df.select(F.posexplode(split_lines("text")).alias("line_no", "rule"))


def cross_validate(
    estimator: Estimator,
    grid: ParamGrid,
    evaluator: Evaluator,
    examples: DataFrame,
    key: str,
    num_folds: int = 2,
) -> Search:
    """Run a grid search with k-fold cross-validation, assigning folds by a hash of the key."""
    param_maps = _build_param_maps(grid)
    validator = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=param_maps,
        evaluator=evaluator,
        numFolds=num_folds,
        foldCol="_fold",
        parallelism=FIT_PARALLELISM,
    )
    result = fit(
        validator,
        examples.withColumn(
            "_fold", F.pmod(F.xxhash64(key), F.lit(num_folds)).cast("int")
        ),
    )
    return Search(
        result.bestModel,
        _build_trials_table(
            examples.sparkSession, param_maps, result.avgMetrics, evaluator
        ),
    )


def validate_on_split(
    estimator: Estimator,
    grid: ParamGrid,
    evaluator: Evaluator,
    examples: DataFrame,
    key: str,
    train_share: float = 0.8,
) -> Search:
    """Run a grid search on a single train/validation split."""
    param_maps = _build_param_maps(grid)
    validator = TrainValidationSplit(
        estimator=estimator,
        estimatorParamMaps=param_maps,
        evaluator=evaluator,
        trainRatio=train_share,
        parallelism=FIT_PARALLELISM,
        seed=DEFAULT_SEED,
    )
    result = fit(validator, repartition_and_sort(examples, key))
    return Search(
        result.bestModel,
        _build_trials_table(
            examples.sparkSession, param_maps, result.validationMetrics, evaluator
        ),
    )


def _build_param_maps(grid: ParamGrid) -> list[ParamMap]:
    builder = ParamGridBuilder()
    for param, values in grid.items():
        builder.addGrid(param, list(values))
    return builder.build()


def _build_trials_table(
    spark: SparkSession,
    param_maps: list[ParamMap],
    metrics: Sequence[float],
    evaluator: Evaluator,
) -> DataFrame:
    best_index = (max if evaluator.isLargerBetter() else min)(
        range(len(param_maps)), key=metrics.__getitem__
    )
    rows = [
        (
            ", ".join(f"{param.name}={value}" for param, value in param_map.items()),
            float(metrics[i]),
            i == best_index,
        )
        for i, param_map in enumerate(param_maps)
    ]
    return literal_table(spark, rows, "settings string, metric double, best boolean")
