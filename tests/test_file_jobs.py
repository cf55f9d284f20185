"""Tests for file-based training, pattern mining, indexing and evaluation jobs. All file contents are synthetic."""

import pytest

from deskmill.metrics.file_jobs import evaluate_predictions
from deskmill.mining.file_jobs import mine_basket_files
from deskmill.models import file_jobs
from deskmill.models.recommendation import Recommender
from deskmill.search.file_jobs import merge_stored_indexes, update_stored_index
from deskmill.search.queries import index_articles
from tests.support import assert_rows, collect_sorted_rows, table, write_text_file


def test_sparse_test_file_uses_training_vector_size(spark, tmp_path):
    train_path = write_text_file(
        tmp_path / "train",
        *(f"{n % 2} {1 + 899 * (n % 2)}:{n + 1}" for n in range(40)),
        "broken",
    )
    test_path = write_text_file(tmp_path / "test", "0 1:9", "1 900:9", "1 901:9")
    predictions_df = file_jobs.train_on_vector_files(
        spark, train_path, f"{tmp_path}/out", "naive_bayes", test_path=test_path
    )
    assert collect_sorted_rows(predictions_df, "line", "prediction") == [
        ("0 1:9", 0.0),
        ("1 900:9", 1.0),
    ]


def test_dense_files_are_split_into_train_and_test_sets(spark, tmp_path):
    path = write_text_file(
        tmp_path / "in", *(f"{2 * n + 1},{n} {n % 3}" for n in range(60))
    )
    predictions_df = file_jobs.train_on_vector_files(
        spark, path, f"{tmp_path}/out", "linear", '{"regParam": 0}', sparse=False
    )
    labels, predictions = zip(
        *collect_sorted_rows(predictions_df, "label", "prediction")
    )
    assert 5 < len(labels) < 30 and predictions == pytest.approx(labels)


def test_vector_files_are_clustered(spark, tmp_path):
    path = write_text_file(tmp_path / "in", "0 0", "0 2", "9 9", "not numbers")
    clusters_df = file_jobs.cluster_vector_files(spark, path, f"{tmp_path}/out", k=2)
    assert_rows(
        clusters_df.drop("cluster"), [([0.0, 1.0], 2, 2.0), ([9.0, 9.0], 1, 0.0)]
    )


def test_arff_classifier_predicts_test_file_labels(spark, tmp_path):
    header = [
        "@attribute size numeric",
        "@attribute colour {red,blue}",
        "@attribute kind {fruit,other}",
        "@data",
    ]
    rows = [
        f"{n},{c},{'fruit' if n < 5 and c == 'red' else 'other'}"
        for n in range(10)
        for c in ("red", "blue")
    ]
    train_path = write_text_file(tmp_path / "train.arff", *header, *rows, "?,red,fruit")
    test_path = write_text_file(
        tmp_path / "test.arff", *header, "1,red,?", "1,blue,?", "8,red,?"
    )
    predictions_df = file_jobs.classify_arff_files(
        spark, train_path, test_path, f"{tmp_path}/out", label="kind"
    )
    assert collect_sorted_rows(predictions_df, "row_no", "predicted") == [
        (1, "fruit"),
        (2, "other"),
        (3, "other"),
    ]


def test_model_trained_on_rating_files_can_be_reloaded(spark, tmp_path):
    lines = (
        f"{2**40 + user}::{item}::{5 if (user + item) % 2 else 1}"
        for user in range(8)
        for item in range(8)
    )
    path = write_text_file(tmp_path / "in", *lines)
    predictions_df = file_jobs.factorize_rating_files(
        spark, path, f"{tmp_path}/out", rank=2, separator="::"
    )
    ratings, predictions = zip(
        *collect_sorted_rows(predictions_df, "rating", "prediction")
    )
    assert len(ratings) == 64 and predictions == pytest.approx(ratings, abs=0.3)
    loaded_model = Recommender.open(spark, f"{tmp_path}/out/model")
    assert_rows(
        loaded_model.predict(predictions_df.drop("prediction")),
        predictions_df.collect(),
    )


def test_basket_mining_counts_duplicate_and_empty_lines(spark, tmp_path):
    path = write_text_file(tmp_path / "in", "a b", "a b", "a  a", "")
    assert_rows(mine_basket_files(spark, path, min_support=0.6), [(["a"], 3)])
    assert_rows(
        mine_basket_files(spark, path, min_support=0.5, min_confidence=0.9),
        [(["b"], "a", 2, 1.0)],
    )


def test_stored_indexes_are_updated_and_merged(spark, tmp_path):
    schema = "article_id bigint, title string, content string"
    index_articles(table(spark, [(1, "old", "x"), (2, "kept", "x")], schema)).append_to(
        f"{tmp_path}/first"
    )
    table(spark, [(1, "new", None)], schema).write.parquet(f"{tmp_path}/new")
    update_stored_index(
        spark,
        f"{tmp_path}/first",
        f"{tmp_path}/second",
        "title",
        "old",
        f"{tmp_path}/new",
    )
    terms_df = merge_stored_indexes(
        spark, [f"{tmp_path}/first", f"{tmp_path}/second"], f"{tmp_path}/both"
    )
    assert collect_sorted_rows(terms_df, "term", "df") == [
        ("kept", 2),
        ("new", 1),
        ("old", 1),
        ("x", 3),
    ]


def test_stored_predictions_are_evaluated(spark, tmp_path):
    predictions_df = table(
        spark, [(1, 1), (0, 1), (0, 0), (None, 1)], "label double, prediction double"
    )
    predictions_df.write.parquet(f"{tmp_path}/scored")
    assert evaluate_predictions(spark, f"{tmp_path}/scored").first().accuracy == 2 / 3
    assert (
        evaluate_predictions(spark, f"{tmp_path}/scored", "curve_areas").first().auc_roc
        == 0.75
    )
