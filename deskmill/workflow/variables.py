"""Process variables and rule-based branch routing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.functions.columns import first_match
from deskmill.functions.numbers import finite_number

SET_VARIABLE = "set_variable"


def _filter_variable_writes(changes: DataFrame) -> DataFrame:
    return changes.filter(
        (F.col("change_type") == SET_VARIABLE) & F.col("var_name").isNotNull()
    )


def get_current_variables(changes: DataFrame) -> DataFrame:
    """Return the latest type, value and timestamp per instance and variable, with a deduplicated ``writes`` count."""
    value_columns = ["var_type", "var_value", "changed_at"]
    return (
        _filter_variable_writes(changes)
        .select("instance_id", "var_name", "change_id", *value_columns)
        .distinct()
        .groupBy("instance_id", "var_name")
        .agg(
            *(F.max_by(name, "change_id").alias(name) for name in value_columns),
            F.count("*").alias("writes"),
        )
    )


def get_numeric_variable(changes: DataFrame, name: str) -> DataFrame:
    """Return a variable's latest value for each instance that set it, in column ``name``; null if non-numeric."""
    last_value = F.max_by(finite_number(F.trim("var_value")), "change_id")
    return (
        _filter_variable_writes(changes)
        .filter(F.col("var_name") == name)
        .groupBy("instance_id")
        .agg(last_value.alias(name))
    )


def choose_branches(
    instances: DataFrame, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """Add ``branch`` from the first matching (SQL condition, branch) rule, or null if none matches."""
    return instances.withColumn(
        "branch",
        first_match((F.expr(condition), branch) for condition, branch in rules),
    )
