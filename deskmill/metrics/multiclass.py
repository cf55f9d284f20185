"""Multiclass classification metrics. The input is aggregated once, and all metrics derive from the confusion matrix."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.functions.numbers import safe_divide
from deskmill.plans.execution import collect_as_literal_table
from deskmill.sources.tables import literal_table


def count_confusions(
    df: DataFrame, label: str, prediction: str, classes: Sequence[object] = ()
) -> DataFrame:
    """Return the row count ``n`` per true and predicted class, zero-filling missing pairs of the given ``classes``."""
    pairs = df.select(label, prediction, F.lit(1).alias("n"))
    zero_counts = literal_table(
        df.sparkSession, list(product(classes, classes, [0])), pairs.schema
    )
    return (
        pairs.union(zero_counts).groupBy(label, prediction).agg(F.sum("n").alias("n"))
    )


def confusion_report(
    df: DataFrame, label: str, prediction: str, classes: Sequence[object]
) -> DataFrame:
    """Return the `count_confusions` matrix with each true class's ``support`` and false-positive rate ``fpr``."""
    matrix = collect_as_literal_table(count_confusions(df, label, prediction, classes))
    supports = matrix.groupBy(label).agg(F.sum("n").alias("support"))
    fp_count = F.sum(F.when(F.col(label) != F.col(prediction), F.col("n")).otherwise(0))
    false_positives = matrix.groupBy(prediction).agg(fp_count).toDF(label, "mistaken")
    fpr = safe_divide(
        F.col("mistaken"), matrix.agg(F.sum("n")).scalar() - F.col("support")
    )
    enriched = matrix.join(supports, label).join(false_positives, label)
    return enriched.select(*matrix.columns, "support", fpr.alias("fpr"))


def class_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Compute support, precision, recall, F1 and false-positive rate per true class, along with overall accuracy.

    An additional ``weighted`` row holds the support-weighted averages.
    """
    n, zero = F.col("n"), F.lit(0).cast("bigint")
    num_correct = F.when(F.col(label) == F.col(prediction), n).otherwise(zero)
    label_counts = F.struct(
        F.col(label).alias("class"),
        n.alias("support"),
        zero.alias("predicted"),
        num_correct.alias("tp"),
    )
    prediction_counts = F.struct(
        F.col(prediction).alias("class"),
        zero.alias("support"),
        n.alias("predicted"),
        zero.alias("tp"),
    )
    support = F.col("support")
    predicted = F.col("predicted")
    tp = F.col("tp")
    per_class = (
        count_confusions(df, label, prediction)
        .select(F.inline(F.array(label_counts, prediction_counts)))
        .groupBy("class")
        .agg(
            F.sum(support).alias("support"),
            F.sum(predicted).alias("predicted"),
            F.sum(tp).alias("tp"),
        )
        .filter(support > 0)
    )
    with_totals = per_class.agg(
        F.collect_list(F.struct("*")).alias("classes"),
        F.sum(support).alias("total"),
        F.sum(tp).alias("right"),
    ).select(F.inline("classes"), "total", "right")
    metrics = {
        "precision": safe_divide(tp, predicted),
        "recall": safe_divide(tp, support),
        "f1": safe_divide(2 * tp, support + predicted),
        "fpr": safe_divide(predicted - tp, F.col("total") - support),
    }
    scopes = F.array(F.col("class").cast("string"), F.lit("weighted"))
    return (
        with_totals.withColumn("scope", F.explode(scopes))
        .groupBy("scope")
        .agg(
            F.sum(support).alias("support"),
            *(
                safe_divide(F.sum(metric * support), F.sum(support)).alias(name)
                for name, metric in metrics.items()
            ),
            F.max(safe_divide("right", "total")).alias("accuracy"),
        )
    )
