"""Pipelines that combine feature preprocessing with a model so both are fitted, saved and applied together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import OneVsRestModel
from pyspark.ml.feature import (
    HashingTF,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
    VectorIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.functions.text import HAN, WORD_PATTERN
from deskmill.functions.vectors import argmax


def categorical_tree_pipeline(
    estimator: Estimator, max_categories: int = 4
) -> Pipeline:
    """Build a tree pipeline that treats low-cardinality entries of ``features`` as unordered categories."""
    indexer = VectorIndexer(
        inputCol="features",
        outputCol="indexed",
        maxCategories=max_categories,
        handleInvalid="keep",
    )
    return Pipeline(stages=[indexer, estimator.setFeaturesCol("indexed")])


def mixed_type_tree_pipeline(
    estimator: Estimator,
    examples: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> Pipeline:
    """Build a tree pipeline for numeric and categorical columns. Null and unseen strings share an extra category.

    Trees need one bin per category, so ``maxBins`` is raised to cover the highest cardinality in ``examples``.
    """
    index_cols = [f"{name}_code" for name in categorical_cols]
    bin_counts = examples.agg(
        F.lit(estimator.getMaxBins()),
        *(F.count_distinct(name) + 1 for name in categorical_cols),
    ).first()
    estimator.setMaxBins(max(bin_counts))
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=list(categorical_cols),
                outputCols=index_cols,
                handleInvalid="keep",
            ),
            VectorAssembler(
                inputCols=[*numeric_cols, *index_cols], outputCol="attributes"
            ),
            estimator.setFeaturesCol("attributes"),
        ]
    )


def hashed_text_pipeline(classifier: Estimator, buckets: int = 1000) -> Pipeline:
    """Build a pipeline that classifies the ``text`` column using hashed term frequencies."""
    tokenizer = RegexTokenizer(
        inputCol="text", outputCol="words", pattern=f"{WORD_PATTERN}|{HAN}", gaps=False
    )
    hashing_tf = HashingTF(inputCol="words", outputCol="features", numFeatures=buckets)
    return Pipeline(stages=[tokenizer, hashing_tf, classifier])


def predict_one_vs_rest(model: OneVsRestModel, examples: DataFrame) -> DataFrame:
    """Add the highest-margin class as ``prediction``, avoiding the per-row Python UDF in ``model.transform``."""
    scored, margin_cols = examples, []
    for binary_model in model.models:
        margin_cols.append(f"_margin_{len(margin_cols)}")
        margin = vector_to_array(F.col(binary_model.getRawPredictionCol()))[1]
        scored = binary_model.transform(scored).select(
            *scored.columns, margin.alias(margin_cols[-1])
        )
    return scored.select(
        *examples.columns, argmax(F.array(*margin_cols)).alias("prediction")
    )
