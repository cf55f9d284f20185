"""Tests that compare metrics with Spark ML evaluators and cover edge cases."""

import random

import pytest
from pyspark.ml import evaluation
from pyspark.sql import functions as F

from deskmill.metrics.binary import curve_summary
from deskmill.metrics.multiclass import class_report, count_confusions
from deskmill.metrics.multilabel import label_set_report
from deskmill.metrics.ranking import ranking_report
from deskmill.metrics.regression import error_report, joined_error_report
from tests.support import assert_rows, table

PREDICTIONS_SCHEMA = "label double, prediction double"
MULTILABEL_SCHEMA = "label array<double>, prediction array<double>"


@pytest.fixture
def chance():
    return random.Random(4)


def assert_matches_evaluator(actual, evaluator, df, metric_names):
    expected = {
        key: evaluator.setMetricName(spark_metric).evaluate(df)
        for key, spark_metric in metric_names.items()
    }
    assert {key: actual[key] for key in metric_names} == pytest.approx(expected)


def test_roc_auc_with_tied_scores_matches_spark_evaluator(spark, chance):
    # Integer scores avoid negative zero, which Spark's evaluator treats as a separate threshold.
    df = table(
        spark,
        [(n % 2, round(10 * chance.gauss(n % 2, 1))) for n in range(500)],
        "label double, score double",
    )
    evaluator = evaluation.BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    )
    assert_matches_evaluator(
        curve_summary(df, "score", F.col("label") == 1).first(),
        evaluator,
        df,
        {"auc_roc": "areaUnderROC"},
    )


def test_f1_tie_selects_higher_threshold(spark):
    df = table(
        spark,
        [(4.0, True), (3.0, False), (2.0, False), (1.0, True)],
        "score double, truth boolean",
    )
    summary = curve_summary(df, "score", F.col("truth")).first()
    assert (summary.best_threshold, summary.best_f1, summary.predicted_positive) == (
        4.0,
        2 / 3,
        1,
    )


def test_weighted_multiclass_metrics_match_spark_evaluator(spark, chance):
    df = table(
        spark,
        [(chance.choice([0, 0, 1, 2]), chance.choice([0, 1, 3])) for _ in range(200)],
        PREDICTIONS_SCHEMA,
    )
    report = {
        row.scope: row for row in class_report(df, "label", "prediction").collect()
    }
    assert set(report) == {"0.0", "1.0", "2.0", "weighted"}
    metric_names = {
        "precision": "weightedPrecision",
        "recall": "weightedRecall",
        "fpr": "weightedFalsePositiveRate",
    }
    metric_names |= {"f1": "f1", "accuracy": "accuracy"}
    assert_matches_evaluator(
        report["weighted"],
        evaluation.MulticlassClassificationEvaluator(),
        df,
        metric_names,
    )


def test_confusion_matrix_includes_zero_counts(spark):
    counts_df = count_confusions(
        table(spark, [(0, 1), (0, 1)], "a int, b int"), "a", "b", classes=[0, 1]
    )
    assert_rows(counts_df, [(0, 0, 0), (0, 1, 2), (1, 0, 0), (1, 1, 0)])


def test_multilabel_metrics_match_spark_evaluator(spark, chance):
    rows = [
        [
            chance.sample(range(4), chance.randint(min_labels, 3))
            for min_labels in (1, 0)
        ]
        for _ in range(60)
    ]
    df = table(spark, rows, MULTILABEL_SCHEMA)
    report = {
        (row.metric, row.label): row.value
        for row in label_set_report(df, "label", "prediction").collect()
    }
    overall_metrics = {
        "precision": "precision",
        "recall": "recall",
        "f1": "f1Measure",
        "accuracy": "accuracy",
    }
    overall_metrics |= {
        "hamming_loss": "hammingLoss",
        "subset_accuracy": "subsetAccuracy",
        "micro_f1": "microF1Measure",
    }
    metric_names = {
        (metric, None): spark_metric for metric, spark_metric in overall_metrics.items()
    } | {("recall", "3.0"): "recallByLabel"}
    sorted_labels_df = df.select(
        *(F.sort_array(name).alias(name) for name in df.columns)
    )
    assert_matches_evaluator(
        report,
        evaluation.MultilabelClassificationEvaluator(metricLabel=3.0),
        sorted_labels_df,
        metric_names,
    )


def test_regression_metrics_match_spark_evaluator(spark, chance):
    df = table(
        spark, [(n, n + chance.gauss(1, 3)) for n in range(100)], PREDICTIONS_SCHEMA
    )
    metric_names = {
        "mse": "mse",
        "rmse": "rmse",
        "mae": "mae",
        "r2": "r2",
        "explained_variance": "var",
    }
    assert_matches_evaluator(
        error_report(df).first(), evaluation.RegressionEvaluator(), df, metric_names
    )


def test_r2_is_null_for_constant_label(spark):
    labels_df = table(spark, [(1, 2.0), (1, 2.0), (9, 5.0)], "key int, label double")
    predictions_df = table(spark, [(1, 4.0)], "key int, prediction double")
    assert_rows(
        joined_error_report(labels_df, predictions_df, ["key"]),
        [(2, 4.0, 2.0, 2.0, None, 4.0)],
    )


def test_ranking_metrics_match_spark_evaluator(spark, chance):
    rows = [
        (n, chance.sample(range(20), n % 8), chance.sample(range(20), 10))
        for n in range(40)
    ]
    df = table(spark, rows, f"user_id int, {MULTILABEL_SCHEMA}")
    relevant_df = df.select("user_id", F.explode("label").alias("item_id"))
    report_df = ranking_report(
        relevant_df, df.select("user_id", F.col("prediction").alias("items"))
    )
    metric_names = {
        ("precision", 3): "precisionAtK",
        ("ndcg", 3): "ndcgAtK",
        ("map", 10): "meanAveragePrecision",
    }
    assert_matches_evaluator(
        {row[:2]: row.value for row in report_df.collect()},
        evaluation.RankingEvaluator(k=3),
        df,
        metric_names,
    )
