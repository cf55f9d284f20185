"""Test model reports against reference fits and metrics computed with NumPy."""

from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import functions as F

from deskmill.features.points import read_complete_points
from deskmill.models import queries
from deskmill.sources.tables import SCHEMAS, read_table
from tests.support import assert_rows, read_rows_as_dicts, collect_sorted_rows, table

NOON = datetime(2024, 3, 1, 12)


def load_point_arrays(spark, data_dir, label_col):
    return map(
        np.array,
        zip(
            *collect_sorted_rows(
                read_complete_points(spark, data_dir, label_col),
                "point_id",
                "features",
                label_col,
            )
        ),
    )


def write(spark, data_dir, table_name, rows):
    table(spark, rows, SCHEMAS[table_name]).coalesce(1).write.parquet(
        f"{data_dir}/{table_name}.parquet"
    )
    return str(data_dir)


def point(number, x, amount, country=None, clicked=0):
    return number, [0.0] * 6 + [x] + [0.0] * 5, country, 0, clicked, 0, amount


def fit_isotonic(x, y):
    knots, knot_indices = np.unique(x, return_inverse=True)
    blocks = []
    for block in zip(
        np.bincount(knot_indices, y), np.bincount(knot_indices), [1] * len(knots)
    ):
        while blocks and blocks[-1][0] / blocks[-1][1] > block[0] / block[1]:
            block = np.add(block, blocks.pop())
        blocks.append(block)
    return knots, np.concatenate(
        [[total / count] * int(width) for total, count, width in blocks]
    )


def test_linear_summary_minimises_elastic_net_objective(spark, examples, tmp_path):
    ids, x, y = load_point_arrays(spark, examples, "amount")
    rows = sorted(
        queries.linear_model_summary(spark, examples, str(tmp_path)).collect()
    )
    weights = np.array([row.coefficient for row in rows])
    feature_std = x.std(axis=0, ddof=1)
    residuals = y - x @ weights - rows[0].intercept

    def objective(errors, scaled_weights):
        return (
            np.mean(errors**2) / 2
            + 0.24 * np.abs(scaled_weights).sum()
            + 0.03 * scaled_weights @ scaled_weights / y.std(ddof=1)
        )

    x_scaled = (x - x.mean(axis=0)) / np.maximum(feature_std, 1e-9)
    ref_weights = np.zeros(12)
    for index in list(range(12)) * 50:
        column = x_scaled[:, index]
        covariance = np.mean(
            column
            * (y - y.mean() - x_scaled @ ref_weights + column * ref_weights[index])
        )
        ref_weights[index] = (
            np.sign(covariance)
            * max(abs(covariance) - 0.24, 0)
            / (np.mean(column**2) + 0.06 / y.std(ddof=1))
        )
    assert objective(residuals, weights * feature_std) <= 1.01 * objective(
        y - y.mean() - x_scaled @ ref_weights, ref_weights
    )
    assert [row.slot for row in rows] == list(range(12)) and weights[11] == 0
    mse = np.mean(residuals**2)
    assert rows[0][3:] == pytest.approx((len(y), mse**0.5, 1 - mse / y.var()))
    assert_rows(
        spark.read.parquet(f"{tmp_path}/residuals").drop("label"),
        zip(ids.tolist(), residuals.tolist()),
    )
    history = [
        value
        for _, value in collect_sorted_rows(spark.read.parquet(f"{tmp_path}/objective"))
    ]
    assert 1 < len(history) <= 11 and history == sorted(history, reverse=True)


def test_constant_label_gives_zero_coefficients_and_null_r2(spark, tmp_path):
    input_dir = write(
        spark, tmp_path, "labelled_points", [point(n, float(n), 2.5) for n in range(5)]
    )
    assert_rows(
        queries.linear_model_summary(spark, input_dir),
        [(index, 0.0, 2.5, 5, 0.0, None) for index in range(12)],
    )


def test_confusion_matrix_matches_reference_logistic_models(spark, data_dir):
    ids, x, segments = load_point_arrays(spark, data_dir, "segment")
    x = np.column_stack([x, np.ones(len(x))])
    held_out = ids % 10 >= 8
    margins = []
    for segment in range(3):
        weights, train = np.zeros(13), x[~held_out]
        for _ in range(25):
            p = 0.5 * (1 + np.tanh(train @ weights / 2))
            gradient = train.T @ ((segments[~held_out] == segment) - p)
            weights += np.linalg.pinv(train.T * (p * (1 - p)) @ train) @ gradient
        margins.append(x[held_out] @ weights)
    expected_counts = Counter(zip(segments[held_out], np.argmax(margins, axis=0)))
    rows = collect_sorted_rows(queries.one_vs_rest_confusion(spark, data_dir))
    matrix = np.array([row[2] for row in rows]).reshape(3, 3)
    for segment, prediction, n, support, fpr in rows:
        assert abs(n - expected_counts[segment, prediction]) <= 2
        assert support == (segments[held_out] == segment).sum()
        assert fpr == pytest.approx(
            (matrix[:, segment].sum() - matrix[segment, segment])
            / (matrix.sum() - support)
        )


def test_confusion_matrix_counts_all_rows_of_separate_test_set(spark, planted_dir):
    report = queries.one_vs_rest_confusion(
        spark, planted_dir, planted_dir, iterations=5, regularization=0.1
    )
    assert collect_sorted_rows(report, "segment", "support") == [
        (segment, 200) for segment in range(3) for _ in range(3)
    ]


def test_saved_isotonic_model_matches_exact_fit_on_thousands_of_values(spark, tmp_path):
    rng = np.random.default_rng(8)
    x = np.where(np.arange(6000) % 3, rng.random(6000), 0.5)
    y = 40 * x**2 + rng.normal(0, 0.05, 6000)
    input_dir = write(
        spark,
        tmp_path,
        "labelled_points",
        map(point, range(-3000, 3000), x.tolist(), y.tolist()),
    )
    held_out = np.abs(np.arange(-3000, 3000)) % 10 >= 6
    curve = np.interp(x, *fit_isotonic(x[~held_out], y[~held_out]))
    columns = (
        np.arange(-3000, 3000),
        x,
        y,
        held_out,
        curve,
        np.full(6000, np.mean((curve - y)[held_out] ** 2)),
    )
    result = queries.isotonic_saved_model(spark, input_dir, f"{tmp_path}/model")
    assert_rows(result, zip(*(column.tolist() for column in columns)))
    assert IsotonicRegressionModel.load(f"{tmp_path}/model").predict(
        0.5
    ) == pytest.approx(curve[0])


def test_isotonic_predictions_are_null_without_training_data(spark, tmp_path):
    input_dir = write(spark, tmp_path, "labelled_points", [point(17, 1.0, 2.0)])
    assert_rows(
        queries.isotonic_saved_model(spark, input_dir),
        [(17, 1.0, 2.0, True, None, None)],
    )


def test_survival_summary_maximises_likelihood(spark, examples, tmp_path):
    activities = read_rows_as_dicts(examples, "activities")
    censor_time = max(
        time
        for row in activities
        for time in (row["start_time"], row["end_time"])
        if time
    )
    tasks = [row for row in activities if row["kind"] == "userTask"]
    for task in tasks:
        task["hours"] = (
            (task["end_time"] or censor_time) - task["start_time"]
        ) / timedelta(hours=1)
    valid_tasks = [task for task in tasks if task["hours"] > 0]
    report = queries.survival_model_summary(spark, examples, str(tmp_path))
    summary = {row.activity_name: row for row in report.collect()}
    assert {name: row.tasks for name, row in summary.items()} == Counter(
        task["activity_name"] for task in valid_tasks
    )
    assert sum(row.ended for row in summary.values()) == sum(
        task["end_time"] is not None for task in valid_tasks
    )
    baseline = max(summary.values(), key=lambda row: row.tasks)
    assert baseline.coefficient == 0 and len(
        {row.coefficient for row in summary.values()}
    ) == len(summary)

    indicators = [
        [task["activity_name"] == name for name in summary] for task in valid_tasks
    ]
    x = np.column_stack(
        [
            indicators,
            [
                (task["definition_version"], task["start_time"].hour)
                for task in valid_tasks
            ],
        ]
    )
    weights = [
        *(row.coefficient + baseline.intercept for row in summary.values()),
        *baseline[5:7],
    ]
    z = (
        np.log([task["hours"] for task in valid_tasks]) - np.dot(x, weights)
    ) / baseline.scale
    ended = np.array([task["end_time"] is not None for task in valid_tasks])
    gradients = np.column_stack(
        [(np.exp(z) - ended)[:, None] * x, (np.exp(z) - ended) * z - ended]
    )
    newton_step_gain = (
        gradients.sum(axis=0)
        @ np.linalg.pinv(gradients.T @ gradients)
        @ gradients.sum(axis=0)
        / 2
    )
    assert newton_step_gain / len(valid_tasks) < 1e-5

    quantiles = (
        np.exp(np.dot(x, weights))[:, None] * (-np.log([0.7, 0.4])) ** baseline.scale
    )
    ids = [task["activity_id"] for task in valid_tasks]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quantiles"), zip(ids, quantiles.tolist())
    )
    rejected_df = (
        spark.read.parquet(f"{tmp_path}/tasks")
        .filter("verdict = 'rejected'")
        .select("task_id")
    )
    assert_rows(
        rejected_df, [(task["activity_id"],) for task in tasks if task["hours"] <= 0]
    )


def test_topic_weights_cover_every_term(spark, planted_dir):
    rows = queries.topic_term_weights(spark, planted_dir, k=3).collect()
    texts = [
        row["content"] or "" for row in read_rows_as_dicts(planted_dir, "articles")
    ]
    term_counts = Counter(
        word for text in texts for word in text.split() if word[-1].isdigit()
    ) + Counter("汉字")
    for topic in range(3):
        weights = {row.term: row.weight for row in rows if row.topic == topic}
        assert set(weights) == set(term_counts) and sum(
            weights.values()
        ) == pytest.approx(1)
    assert rows[0].log_perplexity == pytest.approx(
        -rows[0].log_likelihood / term_counts.total()
    )


def test_tree_rules_error_matches_tree_classifier(spark, data_dir):
    predictions = collect_sorted_rows(
        queries.tree_classifier(spark, data_dir, depth=2), "label", "prediction"
    )
    error = np.mean([label != prediction for label, prediction in predictions])
    assert (
        0
        < error
        == pytest.approx(
            queries.tree_rules(spark, data_dir, depth=2).first().test_error
        )
    )


def test_entropy_tree_handles_high_cardinality_country_feature(spark, tmp_path):
    rows = [
        point(n, 0.0, 0.0, f"country {n % 300}", int(n % 300 % 7 < 3))
        for n in range(3000)
    ]
    predictions = queries.entropy_tree_classifier(
        spark, write(spark, tmp_path, "labelled_points", rows)
    )
    assert predictions.filter("label != prediction").count() == 0


def test_forest_predictions_are_independent_of_input_partitioning(
    spark, planted_dir, tmp_path
):
    points = read_table(spark, planted_dir, "labelled_points")
    points.repartition(3, F.col("point_id") % 7).write.parquet(
        f"{tmp_path}/labelled_points.parquet"
    )
    expected, actual = (
        queries.forest_regressor(spark, path, trees=4)
        for path in (planted_dir, str(tmp_path))
    )
    assert_rows(actual, collect_sorted_rows(expected))


def test_days_without_messages_are_zero_filled_and_forecast(spark, tmp_path):
    days = [0, 0, 2, 2, 4, 4]
    rows = [
        (n, None, 7, 1, 2, 2, 0, None, NOON + timedelta(days=day))
        for n, day in enumerate(days)
    ]
    forecast = queries.message_volume_forecast(
        spark, write(spark, tmp_path, "messages", rows)
    )
    dates = [NOON.date() + timedelta(days=day) for day in range(5)]
    assert_rows(
        forecast, zip([7] * 5, dates, [2, 0, 2, 0, 2], [0.0, 2.0, 0.0, 2.0, 0.0])
    )
