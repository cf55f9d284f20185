"""Tests for feature jobs with no reference SQL, and for options the reference SQL does not cover."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskmill.features import buckets, categories, queries, transforms
from deskmill.features.points import read_complete_points
from deskmill.features.selection import chi_square_scores
from deskmill.sources.tables import write_table
from tests.support import assert_rows, read_rows_as_dicts, collect_sorted_rows, table


def make_vectors_df(spark, *vectors):
    return table(
        spark, [(list(map(float, vector)),) for vector in vectors], "v array<double>"
    )


def documents(spark, *texts):
    return table(
        spark,
        [(doc_id, text.split()) for doc_id, text in enumerate(texts)],
        "id int, tokens array<string>",
    )


def test_bucket_lower_bounds_are_inclusive(spark):
    df = table(
        spark, [(x,) for x in (-math.inf, -0.5, -0.0, 0.2, 0.5, math.nan)], "x double"
    )
    bucketed_df = df.select(buckets.bucketize("x", [0.5, 0, -0.5, 0]))
    assert [row[0] for row in bucketed_df.collect()] == [0, 1, 2, 2, 3, None]


def test_quantile_splits_are_within_relative_error(spark, tables):
    rows = queries.quantile_buckets(spark, tables).collect()
    amounts = [row["amount"] for row in read_rows_as_dicts(tables, "labelled_points")]
    amounts = np.array(
        [amount for amount in amounts if amount is not None and math.isfinite(amount)]
    )
    [splits] = {(row.low_cut, row.high_cut) for row in rows}
    assert len(rows) == len(amounts)
    for tertile, split in enumerate(splits, start=1):
        target_rank = tertile * len(amounts) / 3
        tolerance = 0.001 * len(amounts) + 1
        assert (
            split in amounts
            and (amounts < split).sum() <= target_rank + tolerance
            and (amounts <= split).sum() >= target_rank - tolerance
        )
    assert all(
        row.bucket == sum(split <= row.amount for split in set(splits)) for row in rows
    )


def test_fitted_labels_encode_new_data(spark):
    labels = categories.fit_labels(
        table(spark, [(letter,) for letter in "abcaac"], "letter string"), "letter"
    )
    new_df = table(spark, [("b",), ("c",), ("unseen",)], "letter string")
    assert_rows(
        categories.encode(new_df, "letter", labels),
        [("b", 2), ("c", 1), ("unseen", None)],
    )


def test_formula_supports_dot_and_interaction_terms(spark):
    df = table(
        spark,
        [(7, 1, "", 2.0, 3.0), (8, 0, "b", 4.0, 5.0)],
        "id int, y int, kind string, a double, b double",
    )
    assert_rows(
        categories.apply_formula(df, "id", "y ~ . - b"),
        [(7, 1.0, [1.0, 2.0]), (8, 0.0, [0.0, 4.0])],
    )
    assert_rows(
        categories.apply_formula(df, "id", "y ~ a:b"),
        [(7, 1.0, [6.0]), (8, 0.0, [20.0])],
    )


def test_constant_string_column_produces_no_dummy_variable(spark):
    df = table(
        spark,
        [(7, 1, "same", 2.0), (8, 0, "same", 4.0)],
        "id int, y int, kind string, a double",
    )
    assert_rows(
        categories.apply_formula(df, "id", "y ~ kind + a"),
        [(7, 1.0, [2.0]), (8, 0.0, [4.0])],
    )


def test_inverse_dct_restores_input_vector(spark):
    spectrum_df = transforms.apply_dct(
        make_vectors_df(spark, [0, 1, -2, 3]), "v", "spectrum"
    )
    restored_df = transforms.apply_dct(
        spectrum_df, "spectrum", "restored", inverse=True
    )
    assert_rows(restored_df.select("restored"), [([0.0, 1.0, -2.0, 3.0],)])


def test_principal_components_match_numpy(spark, examples):
    points = np.array(
        [
            vector
            for _, vector in collect_sorted_rows(
                read_complete_points(spark, examples), "point_id", "features"
            )
        ]
    )
    projected = np.array(
        [
            vector
            for _, vector in collect_sorted_rows(
                queries.principal_components(spark, examples)
            )
        ]
    )
    _, eigenvectors = np.linalg.eigh(np.cov(points.T))
    assert np.abs(projected) == pytest.approx(
        np.abs(points @ eigenvectors[:, :-4:-1]), abs=1e-6
    )


def test_chi_square_includes_empty_contingency_cells(spark):
    df = table(
        spark, [([0.0, 1.0], 0)] * 3 + [([1.0, 1.0], 1)] * 2, "v array<double>, y int"
    )
    assert_rows(chi_square_scores(df, "v", "y", [0, 1]), [(0, 5.0, 1), (1, 0.0, 0)])


def test_vectors_are_reduced_to_selected_feature(spark, data_dir, tmp_path):
    [(feature_index,)] = collect_sorted_rows(
        queries.chi_square_selection(spark, data_dir, str(tmp_path)).filter("selected"),
        "slot",
    )
    expected_df = read_complete_points(spark, data_dir).select(
        "point_id", F.slice("features", feature_index + 1, 1)
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/reduced")
    ) == collect_sorted_rows(expected_df)


def test_split_and_sample_are_unbiased_and_independent(spark, data_dir):
    rows = collect_sorted_rows(queries.random_split(spark, data_dir))
    for half in (rows[: len(rows) // 2], rows[len(rows) // 2 :]):
        is_train, is_sampled = np.array(
            [(split == "train", sampled) for _, split, sampled in half]
        ).T
        for mask, expected_fraction in (
            (is_train, 0.6),
            (is_sampled, 0.6),
            (is_train & is_sampled, 0.36),
        ):
            assert abs(mask.sum() - expected_fraction * len(half)) < 4 * math.sqrt(
                0.24 * len(half)
            )
