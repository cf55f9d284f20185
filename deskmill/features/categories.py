"""Numeric encoding of categorical columns and vector slots."""

from __future__ import annotations

import re
from itertools import compress

from pyspark.ml.feature import RFormula, VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.columns import indices
from deskmill.operators.joins import lookup
from deskmill.operators.numbering import with_row_numbers
from deskmill.operators.relational import group_count
from deskmill.plans.workspace import materialize
from deskmill.sources.tables import empty_table


def fit_labels(df: DataFrame, column: str) -> DataFrame:
    """Index the non-null values by descending frequency, breaking ties in code point order.

    Returns (category, category_index). The labels stay in a DataFrame, so cardinality is not limited.
    """
    counts = materialize(
        group_count(df.dropna(subset=column), F.col(column).alias("category"))
    )
    indexed_df = with_row_numbers(
        counts, [-F.col("n"), "category"], name="category_index", start=0
    )
    return indexed_df.select("category", F.col("category_index").cast("int"))


def encode(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Add the ``category_index`` for a column. Null and unseen values get a null index."""
    return lookup(df, labels.withColumnRenamed("category", column), [column])


def decode(df: DataFrame, labels: DataFrame, output_col: str) -> DataFrame:
    """Map ``category_index`` back to its category and add it as ``output_col``."""
    return lookup(
        df, labels.withColumnRenamed("category", output_col), ["category_index"]
    )


def one_hot(index: Column, num_categories: int) -> Column:
    """One-hot encode a category index. The last category is dropped and encodes as all zeros."""
    indicators = F.transform(
        indices(F.lit(num_categories - 1)), lambda slot: (slot == index).cast("double")
    )
    return F.when(index.isNotNull(), indicators)


def index_categorical_slots(
    df: DataFrame, column: str, max_categories: int = 10
) -> DataFrame:
    """Add an ``indexed`` array in which values in low-cardinality slots are replaced with category indices.

    The value 0 maps to index 0 and the others follow in ascending order. The ``categories`` array
    holds the cardinality of each categorical slot, and null for continuous slots.
    """
    if df.isEmpty():
        return df.withColumns(
            {"indexed": F.col(column), "categories": F.array().cast("array<int>")}
        )
    # Add 0.0 to normalize -0.0, which VectorIndexer would otherwise count as a separate category.
    vector_df = df.withColumn(
        "_vector", array_to_vector(F.transform(column, lambda x: x + 0.0))
    )
    model = VectorIndexer(
        inputCol="_vector", outputCol="_numbered", maxCategories=max_categories
    ).fit(vector_df)
    category_maps = model.categoryMaps
    cardinalities = [
        len(category_maps[slot]) if slot in category_maps else None
        for slot in range(model.numFeatures)
    ]
    indexed = vector_to_array(F.col("_numbered"))
    slot_values = (
        F.get(column if size is None else indexed, slot)
        for slot, size in enumerate(cardinalities)
    )
    output_cols = {
        "indexed": F.array(*slot_values),
        "categories": F.lit(cardinalities).cast("array<int>"),
    }
    return (
        model.transform(vector_df).withColumns(output_cols).drop("_vector", "_numbered")
    )


def apply_formula(df: DataFrame, key: str, formula: str) -> DataFrame:
    """Apply an R-style formula and return (key, label, vector), dropping rows with a null in any formula column.

    String columns are one-hot encoded in `fit_labels` order, with the last category dropped.
    """
    formula_tokens = set(re.findall(r"[\w.]+", formula))
    input_cols = [
        name
        for name in df.columns
        if name != key and (name in formula_tokens or "." in formula_tokens)
    ]
    input_df = df.select(key, *input_cols).dropna(subset=input_cols)
    string_cols = [
        name for name, data_type in input_df.drop(key).dtypes if data_type == "string"
    ]
    row_count, *is_constant = input_df.agg(
        F.count("*"), *(F.min(name) == F.max(name) for name in string_cols)
    ).first()
    if not row_count:
        return empty_table(
            df.sparkSession,
            f"{input_df.select(key).schema.toDDL()}, label double, vector array<double>",
        )

    # Spark's encoder rejects constant columns, which produce no indicators anyway, and empty strings.
    # Prefixed hex encoding keeps values non-empty and preserves code point order.
    adjusted_formula = " - ".join([formula, key, *compress(string_cols, is_constant)])
    input_df = input_df.withColumns(
        {name: F.concat(F.lit("x"), F.hex(name)) for name in string_cols}
    )
    model = RFormula(
        formula=adjusted_formula, featuresCol="_vector", labelCol="_label"
    ).fit(input_df)
    vector = vector_to_array(F.col("_vector"))
    return model.transform(input_df).select(
        key, F.col("_label").alias("label"), vector.alias("vector")
    )
