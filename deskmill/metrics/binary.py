"""Binary classification curves, computed at every distinct score without binning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.columns import ColumnOrName, as_column
from deskmill.functions.numbers import safe_divide, sum_or_zero
from deskmill.operators.numbering import with_running_sums
from deskmill.plans.workspace import materialize


def threshold_curves(
    df: DataFrame, score: ColumnOrName, is_positive: Column
) -> DataFrame:
    """Compute tp, fp, precision, recall, fpr, f1 and f2 per threshold, predicting positive when score >= threshold."""

    def f_measure(beta: int) -> Column:
        precision = F.col("precision")
        recall = F.col("recall")
        return safe_divide(
            (1 + beta**2) * precision * recall, beta**2 * precision + recall
        ).alias(f"f{beta}")

    curve_points = _steps(df, score, is_positive)
    return curve_points.select(
        "threshold",
        "tp",
        "fp",
        "precision",
        "recall",
        "fpr",
        f_measure(1),
        f_measure(2),
    )


def curve_summary(df: DataFrame, score: ColumnOrName, is_positive: Column) -> DataFrame:
    """Return one row with the areas under the ROC and precision-recall curves, and the threshold with the best F1.

    The previous curve point is derived from each threshold's own counts, so the trapezoidal rule needs no second sort.
    """
    tp, fp = F.col("tp"), F.col("fp")
    prev_tp = tp - F.col("positives")
    prev_fp = fp - F.col("negatives")
    prev_precision = F.coalesce(F.try_divide(prev_tp, prev_tp + prev_fp), F.lit(1.0))
    roc_trapezoid = (
        safe_divide("negatives", "all_negatives")
        * (F.col("recall") + safe_divide(prev_tp, "all_positives"))
        / 2
    )
    pr_trapezoid = (
        safe_divide("positives", "all_positives")
        * (F.col("precision") + prev_precision)
        / 2
    )
    last_fpr, last_recall = (
        F.coalesce(F.max(name), F.lit(0.0)) for name in ("fpr", "recall")
    )
    candidate = F.struct(
        safe_divide(2 * tp, tp + fp + F.col("all_positives")).alias("best_f1"),
        F.col("threshold").alias("best_threshold"),
        (tp + fp).alias("predicted_positive"),
    )
    summary = _steps(df, score, is_positive).agg(
        (sum_or_zero(roc_trapezoid) + (1 - last_fpr) * (last_recall + 1) / 2).alias(
            "auc_roc"
        ),
        sum_or_zero(pr_trapezoid).alias("auc_pr"),
        F.max(candidate).alias("best"),
    )
    return summary.select(
        "auc_roc",
        "auc_pr",
        "best.best_threshold",
        "best.best_f1",
        "best.predicted_positive",
    )


def _steps(df: DataFrame, score: ColumnOrName, is_positive: Column) -> DataFrame:
    score_counts = df.groupBy(as_column(score).alias("threshold")).agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    )
    cumulative_counts = with_running_sums(
        materialize(score_counts),
        {"tp": F.col("positives"), "fp": F.col("negatives")},
        order=[-F.col("threshold")],
        totals={"all_positives": "tp", "all_negatives": "fp"},
    )
    return cumulative_counts.withColumns(
        {
            "precision": safe_divide("tp", F.col("tp") + F.col("fp")),
            "recall": safe_divide("tp", "all_positives"),
            "fpr": safe_divide("fp", "all_negatives"),
        }
    )
