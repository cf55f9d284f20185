"""Evaluate models on held-out rows against the best constant-prediction baseline."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, OneVsRest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import Observation
from pyspark.sql import functions as F

from deskmill.features.points import read_complete_points
from deskmill.models import queries, recipes, training
from deskmill.models.margin import MarginClassifier
from deskmill.models.recommendation import RATING_KEY, Recommender
from deskmill.models.survival import DurationModel
from deskmill.models.topics import TopicModel
from tests.support import (
    assert_scalable_plan,
    read_rows_as_dicts,
    collect_sorted_rows,
    table,
)

# Indices of the continuous features that distinguish the segments.
SEGMENT_SLOTS = (2, 3, 4, 5)
SEGMENT_OPTIONS = {"slots": SEGMENT_SLOTS, "standardize": False}


def make_blobs(spark, centres, size=150):
    rng = random.Random(3)
    rows = [
        (label, [rng.gauss(x, 0.5) for x in centre])
        for label, centre in enumerate(centres)
        for _ in range(size)
    ]
    points = table(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "id int, label double, features array<double>",
    )
    return points.coalesce(2).withColumn("features", array_to_vector(F.col("features")))


@pytest.mark.parametrize(
    "query",
    [
        queries.logistic_with_overrides,
        queries.multinomial_logistic,
        queries.tree_classifier,
        queries.entropy_tree_classifier,
        queries.forest_classifier,
        queries.boosted_classifier,
        queries.perceptron_classifier,
        queries.naive_bayes_articles,
        queries.text_classifier,
    ],
)
def test_classifiers_halve_majority_class_baseline_error(spark, examples, query):
    result = query(spark, examples)
    assert_scalable_plan(result)
    _, labels, predictions, probabilities = map(np.array, zip(*result.collect()))
    assert (labels != predictions).sum() < (
        len(labels) - max(Counter(labels).values())
    ) / 2
    assert probabilities.sum(axis=1) == pytest.approx(1)


@pytest.mark.parametrize(
    "query",
    [
        queries.linear_regression,
        queries.tree_regressor,
        queries.forest_regressor,
        queries.boosted_regressor,
    ],
)
def test_regressors_explain_most_of_the_variance(spark, examples, query):
    labels, predictions = np.array(
        collect_sorted_rows(query(spark, examples), "label", "prediction")
    ).T
    assert np.mean((labels - predictions) ** 2) < 0.3 * labels.var()


def test_isotonic_regression_is_non_decreasing_and_beats_mean_baseline(spark, examples):
    _, predictions, labels = np.array(
        collect_sorted_rows(
            queries.isotonic_regression(spark, examples), "x", "prediction", "label"
        )
    ).T
    assert (np.diff(predictions) >= 0).all()
    assert np.mean((labels - predictions) ** 2) < 0.8 * labels.var()


def test_click_model_is_sparse_and_loss_decreases(spark, examples):
    rows = collect_sorted_rows(queries.logistic_click_model(spark, examples))
    weights, losses = (
        [value for part, _, value in rows if part == name]
        for name in ("coefficient", "loss")
    )
    assert len(weights) == 12 and weights[0] > 0 and weights.count(0.0) >= 8
    assert len(losses) > 1 and losses == sorted(losses, reverse=True)


def test_one_vs_rest_predictions_match_spark_ml(spark):
    points = make_blobs(spark, [(0, 0), (1, 0), (0, 1)], size=40)
    model = training.fit(OneVsRest(classifier=LogisticRegression(maxIter=3)), points)
    actual = recipes.predict_one_vs_rest(model, points)
    assert collect_sorted_rows(actual, "id", "prediction") == collect_sorted_rows(
        model.transform(points), "id", "prediction"
    )


def test_grid_searches_flag_best_params(spark, examples):
    by_auc = collect_sorted_rows(
        queries.text_classifier_cross_validation(spark, examples),
        "metric",
        "best",
        "settings",
    )
    assert [is_best for _, is_best, _ in by_auc] == [False] * 5 + [True]
    auc_10, auc_1000 = (
        max(auc for auc, _, params in by_auc if f"numFeatures={n}," in params)
        for n in (10, 1000)
    )
    assert auc_10 < auc_1000 == by_auc[-1][0]
    by_error = sorted(
        queries.linear_regression_tuning(spark, examples).collect(),
        key=lambda row: row.metric,
    )
    assert [row.best for row in by_error] == [True] + [False] * 11


def test_later_param_overrides_take_precedence_in_session_with_observation(spark):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    points = make_blobs(session, [(0, 0), (2, 2)])
    estimator = LogisticRegression(maxIter=10)
    model = training.fit(
        estimator,
        points,
        {estimator.maxIter: 20, estimator.threshold: 1.0},
        {estimator.maxIter: 3},
    )
    assert (model.getMaxIter(), estimator.getMaxIter()) == (3, 10)
    assert collect_sorted_rows(
        model.transform(points).select("prediction").distinct()
    ) == [(0.0,)]


def test_loaded_model_scores_every_complete_point(spark, examples):
    scored = queries.saved_model_scores(spark, examples).join(
        read_complete_points(spark, examples), "point_id", "full"
    )
    missing, accuracy = scored.agg(
        F.count_if(F.isnull("prediction")), F.expr("avg(int(prediction = clicked))")
    ).first()
    assert missing == 0 and accuracy > 0.85


def test_margin_classifier_pipeline_fits_saves_and_loads(spark, tmp_path):
    df = table(
        spark,
        [(x, 1.0, float(x > 0)) for x in (-2.0, -1.0, 1.0, 3.0)],
        "x double, one double, label double",
    )
    assembler = VectorAssembler(inputCols=["x", "one"], outputCol="features")
    untrained = Pipeline(stages=[assembler, MarginClassifier()]).fit(df)
    assert collect_sorted_rows(untrained.transform(df), "prediction") == [(0.0,)] * 4
    Pipeline(stages=[assembler, MarginClassifier(maxIter=3)]).fit(df).save(
        str(tmp_path / "model")
    )
    assert (
        PipelineModel.load(str(tmp_path / "model"))
        .transform(df)
        .filter("prediction = label")
        .count()
        == 4
    )


def test_duration_model_accounts_for_censored_tasks(spark):
    rng = random.Random(6)
    hours = [
        (name, rng.expovariate(1 / mean))
        for name, mean in (("quick", 2), ("slow", 20))
        for _ in range(600)
    ]
    df = table(
        spark,
        [(name, min(h, 10), float(h < 10)) for name, h in hours],
        "name string, hours double, ended double",
    )
    model = DurationModel.fit(df.coalesce(2), "name")
    predicted_hours = dict(
        collect_sorted_rows(model.predict(df).select("name", "prediction").distinct())
    )
    assert predicted_hours == pytest.approx({"quick": 2, "slow": 20}, rel=0.2)


def test_duration_quantiles_are_ordered_and_calibrated(spark, examples):
    tasks = queries.task_duration_survival(spark, examples).collect()
    assert all(0 < task.quantiles[0] < task.quantiles[1] for task in tasks)
    assert np.mean(
        [task.ended and task.hours <= task.quantiles[1] for task in tasks]
    ) == pytest.approx(0.6, abs=0.15)


@pytest.mark.parametrize("optimizer", ["online", "em"])
def test_topics_separate_two_vocabularies(spark, optimizer):
    rng = random.Random(7)
    texts = [
        (n, [f"{'xy'[n % 2]}{rng.randrange(5)}" for _ in range(20)]) for n in range(60)
    ]
    documents = table(spark, texts, "id int, tokens array<string>").coalesce(2)
    topics = TopicModel.fit(
        documents, "id", k=2, max_iterations=20, optimizer=optimizer
    )
    assert sorted(
        "".join(term[0] for term in row.terms) for row in topics.top_terms().collect()
    ) == ["xxx", "yyy"]
    likelihood, perplexity = topics.quality(documents)
    assert likelihood < 0 < perplexity


@pytest.mark.parametrize("optimizer", ["online", "em"])
def test_topic_quality_matches_likelihood_bound_without_per_document_matrix_pass(
    spark, monkeypatch, optimizer
):
    rng = random.Random(3)
    schema = "id int, tokens array<string>"
    texts = [
        (n, [f"w{rng.randrange(n)}" for _ in range(n)]) for n in (0, 5, 20, 90)
    ] + [(None, ["w1"]), (1, None)]
    documents = table(spark, texts, schema).coalesce(2)
    topics = TopicModel.fit(documents, "id", k=3, max_iterations=2, optimizer=optimizer)
    term_indices = {row.term: row.term_index for row in topics.vocabulary.collect()}
    log_likelihood = topics.model.logLikelihood
    input_sizes = []
    monkeypatch.setattr(
        topics.model,
        "logLikelihood",
        lambda df: input_sizes.append(df.count()) or log_likelihood(df),
    )

    def score_document(counts):
        # The model seeds inference by row position, so score each document as the first row.
        return log_likelihood(
            spark.createDataFrame(
                [(Vectors.sparse(len(term_indices), counts),)], ["features"]
            ).repartition(1)
        )

    unseen_texts = [(1, ["w1", "unknown", "w1", "w2"])]
    topic_bound = score_document({})
    for rows, input_df in [
        (texts, documents),
        (unseen_texts, table(spark, unseen_texts, schema)),
    ]:
        term_counts = [
            Counter(
                term_indices[token] for token in tokens or [] if token in term_indices
            )
            for _, tokens in rows
        ]
        expected = topic_bound + sum(
            score_document(dict(counts)) - topic_bound
            for counts in term_counts
            if counts
        )
        perplexity = -expected / sum(counts.total() for counts in term_counts)
        assert topics.quality(input_df) == pytest.approx(
            (expected, perplexity), rel=1e-9
        )
    assert not any(input_sizes)


def test_every_article_gets_a_topic_mixture(spark, examples):
    rows = queries.article_topics(spark, examples).collect()
    assert len(rows) == sum(
        row["content"] is not None for row in read_rows_as_dicts(examples, "articles")
    )
    assert {round(sum(row.mixture), 6) for row in rows if row.topic is not None} == {
        1.0
    }
    assert len({row.topic for row in rows} - {None}) > 3
    empty_article_ids = {
        row["article_id"]
        for row in read_rows_as_dicts(examples, "articles")
        if row["content"] == ""
    }
    assert {row[1:] for row in rows if row.article_id in empty_article_ids} == {
        (None, None, None)
    }


def test_predicted_ratings_beat_mean_baseline(spark, examples):
    ratings, predictions = np.array(
        collect_sorted_rows(
            queries.rating_predictions(spark, examples), "rating", "prediction"
        )
    ).T
    assert np.mean((ratings - predictions) ** 2) < ratings.var()


def test_every_user_gets_ten_recommendations(spark, examples):
    recommendations = queries.item_recommendations(spark, examples)
    assert_scalable_plan(recommendations)
    users = {
        row["user_id"]
        for row in read_rows_as_dicts(examples, "ratings")
        if row["rating"] is not None
    }
    assert collect_sorted_rows(recommendations, "user_id", "rank") == [
        (user, rank) for user in sorted(users) for rank in range(1, 11)
    ]


@pytest.mark.parametrize("items_per_shelf", [1000, 7, 3])
def test_recommendations_are_exact_for_any_item_block_size(spark, items_per_shelf):
    user_factors, item_factors = (
        np.random.default_rng(seed).normal(size=(num_rows, 3)).astype("f")
        for seed, num_rows in ((1, 9), (2, 23))
    )
    users = table(
        spark, enumerate(user_factors.tolist()), "user_id bigint, factors array<float>"
    )
    item_rows = [
        (2**40 + index, index, factors)
        for index, factors in enumerate(item_factors.tolist())
    ]
    items = table(spark, item_rows, "item_id bigint, code int, factors array<float>")
    top_items = Recommender(users, items, centre=3.0).recommend(4, items_per_shelf)
    expected = np.argsort(-user_factors @ item_factors.T, axis=1)[:, :4] + 2**40
    assert [
        item
        for _, _, item in collect_sorted_rows(top_items, "user_id", "rank", "item_id")
    ] == expected.ravel().tolist()


def test_norm_pruning_preserves_recommendations_including_ties(spark):
    rng = np.random.default_rng(4)
    user_factors = np.vstack([rng.integers(-3, 4, (40, 3)), [0, 0, 0]]).astype("f")
    item_factors = (
        rng.integers(-2, 3, (900, 3)) * rng.choice([1, 1, 1, 8], (900, 1))
    ).astype("f")
    users = table(
        spark, enumerate(user_factors.tolist()), "user_id bigint, factors array<float>"
    )
    items = table(
        spark, enumerate(item_factors.tolist()), "item_id bigint, factors array<float>"
    )
    top_items = Recommender(users, items, centre=0.0).recommend(5, items_per_shelf=300)
    expected = np.argsort(-user_factors @ item_factors.T, axis=1, kind="stable")[:, :5]
    assert [
        item
        for _, _, item in collect_sorted_rows(top_items, "user_id", "rank", "item_id")
    ] == expected.ravel().tolist()


def test_factors_can_be_written_as_text(spark, tmp_path):
    users, items = (
        table(spark, [(7, [0.5, -1.0])], f"{key} bigint, factors array<float>")
        for key in RATING_KEY
    )
    Recommender(users, items, centre=0.0).write_factors_as_text(str(tmp_path))
    assert (
        collect_sorted_rows(spark.read.text([f"{tmp_path}/users", f"{tmp_path}/items"]))
        == [("7,[0.5, -1.0]",)] * 2
    )


def test_recommendation_precision_beats_random_baseline(spark, examples):
    ratings = read_rows_as_dicts(examples, "ratings")
    relevant_pairs = {
        (row["user_id"], row["item_id"])
        for row in ratings
        if (row["rating"] or 0) > 2.5
    }
    baseline_precision = len(relevant_pairs) / np.prod(
        [len({row[key] for row in ratings}) for key in RATING_KEY]
    )
    report = queries.recommendation_ranking_report(spark, examples)
    assert (
        report.filter("metric = 'precision' AND k = 5").first().value
        > 5 * baseline_precision
    )


def test_tree_rules_split_on_informative_features(spark, examples):
    rules = [
        rule.strip()
        for _, rule, _ in collect_sorted_rows(
            queries.tree_rules(spark, examples, depth=2)
        )
    ]
    assert rules[0].startswith(
        tuple(f"If (feature {index} <=" for index in SEGMENT_SLOTS)
    )
    assert {f"Predict: {segment}.0" for segment in range(3)} <= set(rules)
