"""Multilabel classification metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.numbers import safe_divide
from deskmill.plans.workspace import materialize


def label_set_report(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Return (metric, label, value): sample and micro averages under a null label, plus metrics per true label.

    Both columns must be non-null arrays; duplicate and null elements are ignored. The input is scanned once:
    each row contributes its full label sets to the null-label group, and each individual label to that label's group.
    """
    label_sets = df.select(
        *(F.array_distinct(F.array_compact(name)) for name in (actual, predicted))
    ).toDF("truth", "guess")
    is_overall = F.col("label").isNull()

    def count_labels(labels: Column) -> Column:
        return F.when(is_overall, F.size(labels)).otherwise(
            F.array_contains(labels, F.col("label")).cast("int")
        )

    tp = count_labels(F.array_intersect("truth", "guess"))
    num_predicted = count_labels(F.col("guess"))
    num_actual = count_labels(F.col("truth"))
    union_size = num_predicted + num_actual - tp
    row_metrics = {
        **_precision_recall_f1(tp, num_predicted, num_actual),
        "accuracy": safe_divide(tp, union_size),
        "subset_accuracy": (tp == union_size).cast("double"),
    }
    summary = materialize(
        label_sets.withColumn(
            "label",
            F.explode(
                F.array_union(F.array_union("truth", "guess"), F.array(F.lit(None)))
            ),
        )
        .groupBy("label")
        .agg(
            _to_metric_array(
                {name: F.avg(value) for name, value in row_metrics.items()}
            ).alias("means"),
            _to_metric_array(
                _precision_recall_f1(F.sum(tp), F.sum(num_predicted), F.sum(num_actual))
            ).alias("pooled"),
            F.avg(union_size - tp).alias("mistakes"),
            F.sum(num_actual).alias("uses"),
        )
        .filter(is_overall | (F.col("uses") > 0))
    )
    hamming_loss = _to_metric_array(
        {
            "hamming_loss": safe_divide(
                "mistakes", summary.agg(F.count("label")).scalar()
            )
        }
    )
    micro_averages = F.transform(
        "pooled",
        lambda entry: entry.withField(
            "metric", F.concat(F.lit("micro_"), entry["metric"])
        ),
    )
    metrics = F.when(
        is_overall, F.concat("means", hamming_loss, micro_averages)
    ).otherwise(F.col("pooled"))
    return summary.select("label", F.inline(metrics)).select(
        "metric", F.col("label").cast("string"), "value"
    )


def _to_metric_array(metrics: dict[str, Column]) -> Column:
    return F.array(
        *(
            F.struct(F.lit(name).alias("metric"), value.alias("value"))
            for name, value in metrics.items()
        )
    )


def _precision_recall_f1(
    tp: Column, num_predicted: Column, num_actual: Column
) -> dict[str, Column]:
    return {
        "precision": safe_divide(tp, num_predicted),
        "recall": safe_divide(tp, num_actual),
        "f1": safe_divide(2 * tp, num_predicted + num_actual),
    }
