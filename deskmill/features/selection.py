"""Chi-square feature selection for categorical features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmill.operators.joins import lookup
from deskmill.operators.relational import group_count


def chi_square_scores(
    df: DataFrame, features_col: str, label_col: str, slots: Sequence[int]
) -> DataFrame:
    """Run a chi-square independence test of each slot against the label and return (slot, statistic, degrees).

    Only observed (value, label) pairs are counted, so slot cardinality is not limited.
    Each unobserved pair contributes its expected count, and these contributions are summed per value.
    """
    slot_values = F.array(
        *(
            F.struct(
                F.lit(slot).alias("slot"), F.get(features_col, slot).alias("value")
            )
            for slot in slots
        )
    )
    observed = group_count(
        df.select(F.inline(slot_values), label_col), "slot", "value", label_col
    )
    slot_window = Window.partitionBy("slot")
    label_totals = (
        observed.groupBy("slot", label_col)
        .agg(F.sum("n").alias("with_label"))
        .withColumns(
            {
                "total": F.sum("with_label").over(slot_window),
                "labels": F.count("*").over(slot_window),
            }
        )
    )
    value_fraction = F.col("with_value") / F.col("total")
    expected = value_fraction * F.col("with_label")
    unobserved_contribution = value_fraction * (F.col("total") - F.sum("with_label"))
    degrees_of_freedom = (F.count("*") - 1) * (F.max("labels") - 1)
    return (
        lookup(observed, label_totals, ["slot", label_col], "inner")
        .withColumn("with_value", F.sum("n").over(Window.partitionBy("slot", "value")))
        .groupBy("slot", "value", "with_value", "total", "labels")
        .agg(
            (
                F.sum((F.col("n") - expected) ** 2 / expected) + unobserved_contribution
            ).alias("part")
        )
        .groupBy("slot")
        .agg(
            F.sum("part").alias("statistic"),
            degrees_of_freedom.cast("int").alias("degrees"),
        )
    )


def select_top_slots(scores: DataFrame, top_k: int) -> list[int]:
    """Return the ``top_k`` slots with the highest statistics, breaking ties by lowest slot index."""
    return [
        row.slot
        for row in scores.orderBy(F.round("statistic", 9).desc(), "slot").take(top_k)
    ]
