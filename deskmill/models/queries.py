"""Model jobs on the service's tables.

Unless documented otherwise, each job fits on a deterministic 70% training split and returns predictions
for the holdout set. If ``model_dir`` is given, the model is also saved there.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Pipeline, classification, regression
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import StandardScaler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.features.points import CLASSES, NUM_FEATURES, read_complete_points
from deskmill.functions.text import standard_tokens, remove_stop_words
from deskmill.functions.vectors import argmax, pick_slots
from deskmill.metrics.binary import curve_summary
from deskmill.metrics.multiclass import class_report, confusion_report
from deskmill.metrics.ranking import ranking_report, relevant_items
from deskmill.models import recipes, training
from deskmill.models.margin import MarginClassifier
from deskmill.models.recommendation import RATING_KEY, Recommender, get_latest_ratings
from deskmill.models.regression import daily_counts, fit_isotonic, forecast_from_lag
from deskmill.models.survival import QUANTILES, DurationModel, with_observed_hours
from deskmill.models.topics import TopicModel
from deskmill.operators.sampling import DEFAULT_SEED, train_test_split
from deskmill.plans.workspace import materialize, resolve_output_dir, create_scratch_dir
from deskmill.sources.tables import (
    empty_table,
    literal_table,
    read_table,
    write_validated,
    write_table,
)
from deskmill.workflow.tasks import get_user_tasks

MARGIN_WEIGHTS = {
    "zero": [0.0] * NUM_FEATURES,
    "given": [2.0, -0.125, *[0.0] * 9, 1.25],
}
RATING_SCALE = (0.5, 5.0)
SURVIVAL_SUMMARY = (
    "activity_name string, tasks bigint, ended bigint, coefficient double, intercept double, "
    "version_coefficient double, hour_coefficient double, scale double"
)


def _read_points(
    spark: SparkSession, data_dir: str, label_col: str | None = None, *extra_cols: str
) -> DataFrame:
    label_exprs = [F.col(label_col).cast("double").alias("label")] if label_col else []
    points = read_complete_points(spark, data_dir, label_col)
    return points.select(
        "point_id",
        array_to_vector(F.col("features")).alias("features"),
        *label_exprs,
        *extra_cols,
    )


def _read_labelled_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    articles = training.repartition_and_sort(
        read_table(spark, data_dir, "articles").filter(F.col("label").isin(0, 1)),
        "article_id",
    )
    text = F.concat_ws("\n", "title", "content")
    return articles.select(
        "article_id", text.alias("text"), F.col("label").cast("double")
    )


def _tokenize_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    articles = read_table(spark, data_dir, "articles").dropna(subset="content")
    return materialize(
        articles.select(
            "article_id", remove_stop_words(standard_tokens("content")).alias("tokens")
        )
    )


def _prepare_task_durations(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Return user tasks with a positive duration. The rest go to the ``verdict=rejected`` partition of ``tasks``."""
    activities = read_table(spark, data_dir, "activities")
    as_of_time = activities.agg(F.max(F.greatest("start_time", "end_time"))).scalar()
    covariates = F.col("definition_version").alias("version"), F.hour(
        "start_time"
    ).alias("hour")
    tasks = with_observed_hours(get_user_tasks(activities), as_of_time)
    tasks = tasks.select("task_id", "activity_name", "hours", "ended", *covariates)
    return write_validated(tasks, F.col("hours") > 0, f"{output_dir}/tasks").accepted


def _last_id_digit_at_least(digit: int) -> Column:
    return F.abs(F.col("point_id") % 10) >= digit


def _build_segment_tree(depth: int) -> Pipeline:
    tree = classification.DecisionTreeClassifier(
        impurity="gini", maxDepth=depth, seed=DEFAULT_SEED
    )
    return recipes.categorical_tree_pipeline(tree)


def _predict_holdout(
    estimator: Estimator, examples: DataFrame, model_dir: str | None
) -> DataFrame:
    key_col = examples.columns[0]
    model, scored = training.fit_and_score_holdout(estimator, examples, key_col)
    if model_dir:
        model.save(model_dir)
    return training.select_vectors_as_arrays(
        scored, key_col, "label", "prediction", "probability"
    )


def custom_linear_classifier(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, Sequence[float]] = MARGIN_WEIGHTS,
) -> DataFrame:
    """Score all points in a single pass, using one pipeline stage per named weight vector."""
    classifiers = [
        MarginClassifier(
            weights=vector,
            rawPredictionCol=f"{name}_raw",
            predictionCol=f"{name}_class",
        )
        for name, vector in weights.items()
    ]
    points = _read_points(spark, data_dir)
    model = Pipeline(
        stages=[VectorSizeHint(inputCol="features", size=NUM_FEATURES), *classifiers]
    ).fit(points)
    results = (
        F.struct(
            F.lit(name).alias("model"),
            vector_to_array(F.col(f"{name}_raw")).alias("raw"),
            F.col(f"{name}_class").cast("int").alias("prediction"),
        )
        for name in weights
    )
    scored = model.transform(points).select("point_id", F.inline(F.array(*results)))
    return scored.select(
        "model",
        "point_id",
        *(F.col("raw")[i].alias(f"raw_{i}") for i in (0, 1)),
        "prediction",
    )


def logistic_click_model(
    spark: SparkSession,
    data_dir: str,
    regularization: float = 0.3,
    elastic_net: float = 0.8,
) -> DataFrame:
    """Fit an elastic-net logistic click model on all points and return its coefficients and loss history."""
    estimator = classification.LogisticRegression(
        maxIter=10, regParam=regularization, elasticNetParam=elastic_net
    )
    return training.describe_linear_model(
        spark, training.fit(estimator, _read_points(spark, data_dir, "clicked"))
    )


def logistic_holdout_auc(
    spark: SparkSession, data_dir: str, regularization: float = 0.1
) -> DataFrame:
    """Fit an L2-regularised logistic click model on 60% of the points and report AUC metrics on the holdout set."""
    estimator = classification.LogisticRegression(
        maxIter=20, tol=1e-4, regParam=regularization, standardization=False
    )
    _, scored = training.fit_and_score_holdout(
        estimator, _read_points(spark, data_dir, "clicked"), "point_id", train_share=0.6
    )
    return curve_summary(
        scored, vector_to_array(F.col("rawPrediction"))[1], F.col("label") == 1
    )


def logistic_with_overrides(
    spark: SparkSession, data_dir: str, iterations: int = 30, threshold: float = 0.55
) -> DataFrame:
    """Predict clicks with logistic regression, overriding the estimator's parameters for this fit only."""
    estimator = classification.LogisticRegression(maxIter=10, regParam=0.01)
    hyperparams = {
        estimator.maxIter: iterations,
        estimator.regParam: 0.1,
        estimator.threshold: threshold,
    }
    column_params = {estimator.probabilityCol: "click_probability"}
    _, scored = training.fit_and_score_holdout(
        estimator,
        _read_points(spark, data_dir, "clicked"),
        "point_id",
        hyperparams,
        column_params,
    )
    return training.select_vectors_as_arrays(
        scored, "point_id", "label", "prediction", "click_probability"
    )


def multinomial_logistic(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict segments with multinomial logistic regression."""
    estimator = classification.LogisticRegression(
        family="multinomial", maxIter=20, regParam=0.01
    )
    return _predict_holdout(
        estimator, _read_points(spark, data_dir, "segment"), model_dir
    )


def one_vs_rest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one-vs-rest logistic regression on 80% of the points and report per-segment metrics on the holdout set."""
    base_classifier = classification.LogisticRegression(
        maxIter=100, tol=1e-6, regParam=0.01
    )
    estimator = classification.OneVsRest(
        classifier=base_classifier, parallelism=training.FIT_PARALLELISM
    )
    train, test = train_test_split(
        _read_points(spark, data_dir, "segment"), "point_id", 0.8
    )
    predictions = recipes.predict_one_vs_rest(training.fit(estimator, train), test)
    return class_report(
        predictions.withColumn("label", F.col("label").cast("int")),
        "label",
        "prediction",
    )


def one_vs_rest_confusion(
    spark: SparkSession,
    data_dir: str,
    test_dir: str | None = None,
    iterations: int = 100,
    tolerance: float = 1e-6,
    intercept: bool = True,
    regularization: float = 0.0,
    elastic_net: float = 0.0,
) -> DataFrame:
    """Fit one-vs-rest logistic regression and return the confusion matrix with each segment's false-positive rate.

    Evaluates on the points in ``test_dir`` if given, otherwise on a holdout of points whose id ends in 8 or 9.
    """
    points = _read_points(spark, data_dir, "segment")
    train = points if test_dir else points.filter(~_last_id_digit_at_least(8))
    test = (
        _read_points(spark, test_dir, "segment")
        if test_dir
        else points.filter(_last_id_digit_at_least(8))
    )
    base_classifier = classification.LogisticRegression(
        maxIter=iterations,
        tol=tolerance,
        fitIntercept=intercept,
        regParam=regularization,
        elasticNetParam=elastic_net,
    )
    model = training.fit(
        classification.OneVsRest(
            classifier=base_classifier, parallelism=training.FIT_PARALLELISM
        ),
        train,
    )
    predictions = recipes.predict_one_vs_rest(model, test).withColumn(
        "segment", F.col("label").cast("int")
    )
    return confusion_report(predictions, "segment", "prediction", CLASSES["segment"])


def tree_classifier(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, depth: int = 5
) -> DataFrame:
    """Predict segments with a decision tree."""
    return _predict_holdout(
        _build_segment_tree(depth), _read_points(spark, data_dir, "segment"), model_dir
    )


def tree_rules(spark: SparkSession, data_dir: str, depth: int = 5) -> DataFrame:
    """Return the decision rules of `tree_classifier`, one line per row, with the tree's ``test_error``."""
    model, scored = training.fit_and_score_holdout(
        _build_segment_tree(depth), _read_points(spark, data_dir, "segment"), "point_id"
    )
    test_error = scored.agg(
        F.avg((F.col("label") != F.col("prediction")).cast("int"))
    ).scalar()
    return training.describe_trees(spark, model.stages[-1]).withColumn(
        "test_error", test_error
    )


def entropy_tree_classifier(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict clicks from the features and country with a decision tree that splits on information gain."""
    tree = classification.DecisionTreeClassifier(
        impurity="entropy", minInstancesPerNode=2, seed=DEFAULT_SEED
    )
    points = _read_points(spark, data_dir, "clicked", "country")
    return _predict_holdout(
        recipes.mixed_type_tree_pipeline(tree, points, ["features"], ["country"]),
        points,
        model_dir,
    )


def forest_classifier(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, trees: int = 20
) -> DataFrame:
    """Predict segments with a random forest."""
    forest = classification.RandomForestClassifier(
        numTrees=trees, maxDepth=5, seed=DEFAULT_SEED
    )
    return _predict_holdout(
        recipes.categorical_tree_pipeline(forest),
        _read_points(spark, data_dir, "segment"),
        model_dir,
    )


def boosted_classifier(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, trees: int = 10
) -> DataFrame:
    """Predict clicks with gradient-boosted trees."""
    gbt = classification.GBTClassifier(maxIter=trees, maxDepth=5, seed=DEFAULT_SEED)
    return _predict_holdout(
        recipes.categorical_tree_pipeline(gbt),
        _read_points(spark, data_dir, "clicked"),
        model_dir,
    )


def perceptron_classifier(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    hidden: Sequence[int] = (5, 4),
) -> DataFrame:
    """Predict segments with a multilayer perceptron on standardised features."""
    mlp = classification.MultilayerPerceptronClassifier(
        featuresCol="scaled",
        layers=[NUM_FEATURES, *hidden, len(CLASSES["segment"])],
        maxIter=100,
        tol=1e-4,
        seed=DEFAULT_SEED,
    )
    estimator = Pipeline(
        stages=[
            StandardScaler(inputCol="features", outputCol="scaled", withMean=True),
            mlp,
        ]
    )
    return _predict_holdout(
        estimator, _read_points(spark, data_dir, "segment"), model_dir
    )


def naive_bayes_articles(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Classify articles as technical or not with multinomial naive Bayes on hashed term frequencies."""
    estimator = recipes.hashed_text_pipeline(
        classification.NaiveBayes(smoothing=1.0), buckets=4096
    )
    return _predict_holdout(
        estimator, _read_labelled_articles(spark, data_dir), model_dir
    )


def text_classifier(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Classify articles as technical or not with logistic regression on hashed term frequencies."""
    estimator = recipes.hashed_text_pipeline(
        classification.LogisticRegression(maxIter=10, regParam=0.001)
    )
    return _predict_holdout(
        estimator, _read_labelled_articles(spark, data_dir), model_dir
    )


def text_classifier_cross_validation(
    spark: SparkSession, data_dir: str, folds: int = 2
) -> DataFrame:
    """Grid-search the text classifier's ``numFeatures`` and ``regParam`` by cross-validated ROC AUC."""
    tokenizer, hashing_tf, lr = recipes.hashed_text_pipeline(
        classification.LogisticRegression(maxIter=10)
    ).getStages()
    grid = {hashing_tf.numFeatures: [10, 100, 1000], lr.regParam: [0.1, 0.01]}
    # The tokenizer has nothing to tune, so run it once instead of once per fold and parameter combination.
    tokenized = tokenizer.transform(_read_labelled_articles(spark, data_dir)).drop(
        "text"
    )
    estimator = Pipeline(stages=[hashing_tf, lr])
    evaluator = BinaryClassificationEvaluator()
    return training.cross_validate(
        estimator, grid, evaluator, tokenized, "article_id", folds
    ).trials


def saved_model_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload a click model, then score all points, including unlabelled ones."""
    model = training.fit(
        classification.LogisticRegression(maxIter=10),
        _read_points(spark, data_dir, "clicked"),
    )
    loaded_model = training.save_and_reload(
        model, model_dir or f"{create_scratch_dir(spark)}/model"
    )
    return training.select_vectors_as_arrays(
        loaded_model.transform(_read_points(spark, data_dir)),
        "point_id",
        "prediction",
        "probability",
    )


def linear_regression(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict amounts with elastic-net linear regression and add a ``residual`` column."""
    estimator = regression.LinearRegression(
        maxIter=10, regParam=0.3, elasticNetParam=0.8
    )
    predictions = _predict_holdout(
        estimator, _read_points(spark, data_dir, "amount"), model_dir
    )
    return predictions.withColumn("residual", F.col("label") - F.col("prediction"))


def linear_model_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    regularization: float = 0.3,
    elastic_net: float = 0.8,
    iterations: int = 10,
) -> DataFrame:
    """Fit an elastic-net linear regression of amounts on all points and report its coefficients, RMSE and R2.

    Writes per-point residuals to the ``residuals`` table, and the initial and per-iteration loss to ``objective``.
    """
    points = _read_points(spark, data_dir, "amount")
    base_dir = resolve_output_dir(spark, output_dir)
    estimator = regression.LinearRegression(
        maxIter=iterations, regParam=regularization, elasticNetParam=elastic_net
    )
    model = training.fit(estimator, points)
    history = list(enumerate(model.summary.objectiveHistory))
    write_table(
        literal_table(spark, history, "iteration int, objective double"),
        f"{base_dir}/objective",
    )
    residual = (F.col("label") - F.col("prediction")).alias("residual")
    residuals = write_table(
        model.transform(points).select("point_id", "label", residual),
        f"{base_dir}/residuals",
    )
    mse = F.avg(F.col("residual") * F.col("residual"))
    metrics = residuals.agg(
        F.count("*"), F.sqrt(mse), 1 - F.try_divide(mse, F.var_pop("label"))
    ).toDF("n", "rmse", "r2")
    coefficients = F.posexplode(F.lit(model.coefficients.toArray().tolist())).alias(
        "slot", "coefficient"
    )
    return metrics.select(
        coefficients, F.lit(model.intercept).alias("intercept"), *metrics.columns
    )


def linear_regression_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search twelve parameter combinations for the linear model of amounts by RMSE on one validation split."""
    lr = regression.LinearRegression()
    grid = {
        lr.regParam: [0.1, 0.01],
        lr.fitIntercept: [True, False],
        lr.elasticNetParam: [0.0, 0.5, 1.0],
    }
    points = _read_points(spark, data_dir, "amount")
    return training.validate_on_split(
        lr, grid, RegressionEvaluator(), points, "point_id"
    ).trials


def tree_regressor(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, depth: int = 5
) -> DataFrame:
    """Predict amounts with a regression tree."""
    tree = regression.DecisionTreeRegressor(maxDepth=depth, seed=DEFAULT_SEED)
    return _predict_holdout(
        recipes.categorical_tree_pipeline(tree),
        _read_points(spark, data_dir, "amount"),
        model_dir,
    )


def forest_regressor(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, trees: int = 20
) -> DataFrame:
    """Predict amounts with a random forest."""
    forest = regression.RandomForestRegressor(
        numTrees=trees, maxDepth=5, seed=DEFAULT_SEED
    )
    return _predict_holdout(
        recipes.categorical_tree_pipeline(forest),
        _read_points(spark, data_dir, "amount"),
        model_dir,
    )


def boosted_regressor(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, trees: int = 10
) -> DataFrame:
    """Predict amounts with gradient-boosted trees."""
    gbt = regression.GBTRegressor(maxIter=trees, maxDepth=5, seed=DEFAULT_SEED)
    return _predict_holdout(
        recipes.categorical_tree_pipeline(gbt),
        _read_points(spark, data_dir, "amount"),
        model_dir,
    )


def _read_feature_and_amount(
    spark: SparkSession, data_dir: str, feature_index: int
) -> DataFrame:
    points = read_complete_points(spark, data_dir, "amount")
    return points.select(
        "point_id",
        F.get("features", feature_index).alias("x"),
        F.col("amount").alias("label"),
    )


def isotonic_regression(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    feature_index: int = 6,
    increasing: bool = True,
) -> DataFrame:
    """Predict amounts with isotonic regression on a single feature ``x``."""
    train, test = train_test_split(
        _read_feature_and_amount(spark, data_dir, feature_index),
        "point_id",
        training.TRAIN_FRACTION,
    )
    model = fit_isotonic(train, "x", increasing)
    if model_dir:
        model.save(model_dir)
    return model.transform(test)


def isotonic_saved_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    feature_index: int = 6,
) -> DataFrame:
    """Fit, save and reload an increasing isotonic regression of amounts on one feature, then score all points.

    Points whose id ends in 6 to 9 are held out for ``test_mse``. Predictions are null if the training set is empty.
    """
    points = _read_feature_and_amount(spark, data_dir, feature_index).withColumn(
        "held_out", _last_id_digit_at_least(6)
    )
    if (train := points.filter(~F.col("held_out"))).isEmpty():
        predictions = points.withColumn("prediction", F.lit(None).cast("double"))
    else:
        model = training.save_and_reload(
            fit_isotonic(train, "x"), model_dir or f"{create_scratch_dir(spark)}/model"
        )
        predictions = model.transform(points)
    test_mse = (
        predictions.filter("held_out")
        .agg(F.avg((F.col("prediction") - F.col("label")) ** 2))
        .scalar()
    )
    return predictions.withColumn("test_mse", test_mse).withColumnRenamed(
        "label", "amount"
    )


def task_duration_survival(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quantiles: Sequence[float] = QUANTILES,
) -> DataFrame:
    """Predict user task duration quantiles in hours from the activity name, treating open tasks as censored.

    Tasks with a zero or negative duration are quarantined in the ``tasks`` table.
    """
    tasks = _prepare_task_durations(
        spark, data_dir, resolve_output_dir(spark, output_dir)
    ).drop("version", "hour")
    train, test = train_test_split(tasks, "task_id", training.TRAIN_FRACTION)
    scored = DurationModel.fit(train, "activity_name", quantiles=quantiles).predict(
        test
    )
    return training.select_vectors_as_arrays(
        scored, *tasks.columns, "prediction", "quantiles"
    )


def survival_model_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a survival model of all user task durations on name, version and start hour, and report its parameters.

    Writes per-task quantiles to the ``quantiles`` table. Zero or negative durations are quarantined in ``tasks``.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    if (tasks := _prepare_task_durations(spark, data_dir, base_dir)).isEmpty():
        return empty_table(spark, SURVIVAL_SUMMARY)
    model = DurationModel.fit(tasks, "activity_name", ["version", "hour"])
    training.select_vectors_as_arrays(
        model.predict(tasks), "task_id", "quantiles"
    ).write.parquet(f"{base_dir}/quantiles")
    return model.describe()


def message_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily messages per tenant and make one-day-ahead forecasts with a linear model fitted on all days."""
    daily_volume = daily_counts(
        read_table(spark, data_dir, "messages"), ["tenant_id"], "created_at", "messages"
    )
    return forecast_from_lag(daily_volume, ["tenant_id"], "day", "messages")


def article_topics(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    optimizer: str = "online",
    min_documents: int = 1,
    max_document_share: float = 1.0,
) -> DataFrame:
    """Fit a topic model on all articles and return each one's topic distribution, dominant topic and its top terms.

    All three are null for an article with no terms.
    """
    documents = _tokenize_articles(spark, data_dir)
    vocab_filters = {
        "min_documents": min_documents,
        "max_document_share": max_document_share,
    }
    model = TopicModel.fit(
        documents, "article_id", k, optimizer=optimizer, **vocab_filters
    )
    doc_topics = model.mixtures(documents).withColumn("topic", argmax("mixture"))
    return doc_topics.join(model.top_terms(), "topic", "left").select(
        "article_id", "mixture", "topic", "terms"
    )


def topic_term_weights(
    spark: SparkSession, data_dir: str, k: int = 10, optimizer: str = "online"
) -> DataFrame:
    """Return all topic-term weights for the articles, with the model's log-likelihood and log-perplexity."""
    documents = _tokenize_articles(spark, data_dir)
    model = TopicModel.fit(documents, "article_id", k, optimizer=optimizer)
    log_likelihood, log_perplexity = map(F.lit, model.quality(documents))
    return model.term_weights().withColumns(
        {"log_likelihood": log_likelihood, "log_perplexity": log_perplexity}
    )


def rating_predictions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, rank: int = 10
) -> DataFrame:
    """Fit ALS on 80% of the ratings and predict the holdout set, dropping cold-start users and items."""
    ratings = materialize(get_latest_ratings(read_table(spark, data_dir, "ratings")))
    train, test = train_test_split(ratings, F.struct(*RATING_KEY), 0.8)
    return Recommender.fit(train, rank, model_dir=model_dir).predict(test, RATING_SCALE)


def item_recommendations(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Fit ALS on all ratings and return the top ``k`` items for each user."""
    ratings = materialize(get_latest_ratings(read_table(spark, data_dir, "ratings")))
    return Recommender.fit(ratings, model_dir=model_dir).recommend(k)


def recommendation_ranking_report(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Compute ranking metrics for `item_recommendations` against each user's relevant items."""
    ranked_items = F.sort_array(F.collect_list(F.struct("rank", "item_id")))["item_id"]
    user_recs = (
        item_recommendations(spark, data_dir, k=k)
        .groupBy("user_id")
        .agg(ranked_items.alias("items"))
    )
    return ranking_report(
        relevant_items(read_table(spark, data_dir, "ratings")),
        materialize(user_recs),
        list_length=k,
    )
