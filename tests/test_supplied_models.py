"""Tests for user-supplied MLlib estimators as base models."""

import numpy as np
import pytest
from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import Normalizer, VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, when

from tests import brute_force
from tests.comparing import (
    assert_tables_equal,
    collect_column,
    collect_sorted_rows,
    get_constant_value,
    query_rows,
)
from tests.exact_models import get_exact_models
from textvane.errors import SettingsError, TrainingError
from textvane.functions.ngrams import WORDS_1_2
from textvane.operators.pooling import WordVectors
from textvane.operators.supplied import positive_class_score
from textvane.operators.vocabulary import TermBlock
from textvane.plans.classify import (
    COMBINED,
    MEAN_OF_BASES,
    classify,
    predict_saved,
    stack_learners,
)
from textvane.plans.settings import JobSettings, Preset
from textvane.plans.training import train_bases
from textvane.queries import jobs, vectors_sql
from textvane.queries.inputs import load_clean_examples, reviews, reviews_path
from textvane.sources.tables import read_table, table_path


def test_score_falls_back_from_probability_to_margin_to_prediction(spark):
    points_df = spark.range(40, numPartitions=1).selectExpr(
        "array(double(id), id % 3) AS x", "double(id % 7 + id > 22) y"
    )
    train_df = points_df.select(
        array_to_vector("x").alias("features"), F.col("y").alias("label")
    )
    outlier_df = spark.range(1).select(array_to_vector(lit([-1e6, 0.0])), lit(0.0))
    vectors = [row.features for row in train_df.union(outlier_df).collect()]

    def collect_scores(model):
        output_df = model.transform(train_df.union(outlier_df))
        return [
            score
            for (score,) in output_df.select(
                positive_class_score(model, output_df)
            ).collect()
        ]

    forest = RandomForestClassifier(numTrees=5, probabilityCol="votes").fit(train_df)
    assert collect_scores(forest) == [
        forest.predictProbability(vector)[1] for vector in vectors
    ]
    svc_pipeline = Pipeline(
        stages=[LinearSVC(maxIter=3, regParam=0.1, rawPredictionCol="margins")]
    ).fit(train_df)
    margins = [
        svc_pipeline.stages[0].coefficients.dot(vector)
        + svc_pipeline.stages[0].intercept
        for vector in vectors
    ]
    np.testing.assert_allclose(
        collect_scores(svc_pipeline), brute_force.sigmoid(margins)
    )
    regressor = LinearRegression().fit(train_df)
    np.testing.assert_allclose(
        collect_scores(regressor),
        brute_force.sigmoid([regressor.predict(vector) for vector in vectors]),
    )
    assert collect_scores(regressor)[-1] == pytest.approx(np.exp(-50), rel=1e-9, abs=0)
    with pytest.raises(SettingsError, match="Normalizer gives no probability"):
        collect_scores(Normalizer(inputCol="features"))


def test_stack_of_three_output_types_matches_exact_solutions(spark, small_dir):
    result_df = jobs.stack_supplied_models(spark, small_dir)
    examples_df, test_df = (
        result_df.filter(F.col("corpus") == corpus) for corpus in ("labeled", "test")
    )
    exact = get_exact_models(small_dir)
    pooled_rows = query_rows(
        small_dir,
        f"SELECT corpus, line_no, features FROM ({vectors_sql.MEAN_POOL}) ORDER BY line_no",
    )
    train_features = np.array(
        [row[2] for row in pooled_rows if row[0] == "labeled" and row[1] in exact.lines]
    )

    def fit_predict_ridge(train_mask, x_eval):
        mean = train_features[train_mask].mean(axis=0)
        std = train_features[train_mask].std(axis=0)
        x_train, x_eval = (
            (x - mean) / np.where(std > 1e-12, std, 1)
            for x in (train_features[train_mask], x_eval)
        )
        weights = np.linalg.solve(
            x_train.T @ x_train + np.eye(len(mean)),
            x_train.T @ exact.labels[train_mask],
        )
        return brute_force.sigmoid(x_eval @ weights + exact.labels[train_mask].mean())

    base_cols = ("p_forest", "p_hinge", "p_ridge")
    oof_scores, test_scores = (
        np.column_stack([collect_column(df, "line_no", col) for col in base_cols])
        for df in (examples_df, test_df)
    )
    folds = collect_column(examples_df, "line_no", "fold")
    for fold in range(1, 6):
        np.testing.assert_allclose(
            oof_scores[folds == fold, 2],
            fit_predict_ridge(folds != fold, train_features[folds == fold]),
            atol=1e-5,
        )
    test_features = np.array([row[2] for row in pooled_rows if row[0] == "test"])
    np.testing.assert_allclose(
        test_scores[:, 2], fit_predict_ridge(folds > 0, test_features), atol=1e-5
    )

    weights, intercept = brute_force.solve_logistic_primal(
        oof_scores, exact.labels, 1.0
    )
    for df, scores in ((examples_df, oof_scores), (test_df, test_scores)):
        expected = brute_force.sigmoid(scores @ weights + intercept)
        np.testing.assert_allclose(
            collect_column(df, "line_no", "p"), expected, rtol=2e-3
        )
        assert (
            min(
                brute_force.rank_correlation(scores[:, col], scores[:, 2])
                for col in (0, 1)
            )
            > 0.7
        )
    in_sample_auc = brute_force.pairwise_auc(
        exact.labels, collect_column(examples_df, "line_no", "p")
    )
    assert (
        get_constant_value(result_df, "meta_auc") == pytest.approx(in_sample_auc)
        and get_constant_value(test_df, "fold") is None
    )


def test_fold_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, tiny_dir
):
    examples_df = load_clean_examples(spark, tiny_dir)
    is_held_out = F.col("line_no") % 3 == 0
    flipped_df = examples_df.withColumn(
        "sentiment",
        when(is_held_out, 1 - F.col("sentiment")).otherwise(F.col("sentiment")),
    )
    forest = RandomForestClassifier(numTrees=5, maxDepth=3, seed=42)
    presets = {
        "on_vectors": Preset(forest),
        "on_ratios": Preset(forest, (TermBlock(WORDS_1_2, "nb"),)),
    }
    vectors = WordVectors(read_table(spark, tiny_dir, "word_vectors"))
    before_df, after_df = (
        train_bases(
            df, presets, {1: is_held_out, 2: ~is_held_out}, vectors, refit=False
        ).scores.drop("sentiment")
        for df in (examples_df, flipped_df.repartition(5))
    )
    np.testing.assert_allclose(
        collect_sorted_rows(before_df.filter("fold = 1")),
        collect_sorted_rows(after_df.filter("fold = 1")),
    )
    assert not np.allclose(
        collect_sorted_rows(before_df.filter("fold = 2")),
        collect_sorted_rows(after_df.filter("fold = 2")),
    )


def test_stack_of_custom_learners_and_preset_gives_same_scores_after_reload(
    spark, tiny_dir, tmp_path
):
    labeled_path, test_path = (
        reviews_path(tiny_dir, role) for role in ("labeled", "test")
    )
    slicer = VectorSlicer(inputCol="features", outputCol="few", indices=list(range(20)))
    learners = [
        Preset(
            NaiveBayes(featuresCol="x", labelCol="y"),
            (TermBlock(WORDS_1_2, max_terms=300),),
        ),
        "tfidf_char",
        Pipeline(
            stages=[slicer, DecisionTreeClassifier(featuresCol="few", maxDepth=2)]
        ),
    ]
    options = {
        "artifacts": str(tmp_path),
        "cv_folds": 2,
        "saved_vectors": table_path(tiny_dir, "word_vectors"),
    }
    result = stack_learners(spark, labeled_path, test_path, learners, **options)
    assert result.predictions.columns == [
        "line_no",
        "id",
        "base_1",
        "tfidf_char",
        "base_3",
        "sentiment",
    ]
    assert len(result.report.values("fold_auc", MEAN_OF_BASES)) == 2
    reloaded_result = predict_saved(
        spark, result.model_path, test_path, str(tmp_path / "again.csv")
    )
    assert_tables_equal(
        reloaded_result.predictions.toArrow(), result.predictions.toArrow()
    )


@pytest.mark.parametrize(
    "options",
    [
        {"mode": "bayes"},
        {"mode": "pair", "pair_models": ("bayes", "tfidf_word"), "search_alpha": True},
    ],
)
def test_custom_learners_support_holdout_cross_validation_and_pair_mode(
    spark, tiny_dir, tmp_path, options
):
    training_sizes = []
    custom_presets = {
        "bayes": Preset(
            lambda size: training_sizes.append(size) or NaiveBayes(),
            (TermBlock(WORDS_1_2),),
        )
    }
    labeled_path = reviews_path(tiny_dir, "labeled")
    result = classify(
        spark,
        labeled_path,
        artifacts=str(tmp_path),
        own_presets=custom_presets,
        cv_folds=2,
        **options,
    )
    labels = get_exact_models(tiny_dir).labels
    assert len(training_sizes) == 4 and max(training_sizes) == (
        len(labels),
        labels.sum(),
    )
    for metric, fold_filter in (
        ("holdout_auc", "fold = 0"),
        ("pooled_auc", "fold > 0"),
    ):
        expected = brute_force.pairwise_auc(
            *zip(
                *result.validation.filter(fold_filter)
                .select("sentiment", "bayes")
                .collect()
            )
        )
        assert result.report.value(metric, "bayes") == pytest.approx(expected)
    assert len(result.report.values("grid_auc", COMBINED)) == 21 * (
        options["mode"] == "pair"
    )


def test_pair_query_blends_tfidf_with_naive_bayes(spark, tiny_dir):
    result_df = jobs.blend_supplied_pair(spark, tiny_dir)
    exact = get_exact_models(tiny_dir)
    train_features, test_features = brute_force.build_term_features(
        exact.texts, exact.labels, exact.test_texts, [TermBlock(WORDS_1_2)]
    )
    class_stats = [
        (
            train_features[exact.labels == label].sum(axis=0) + 0.1,
            sum(exact.labels == label) + 0.1,
        )
        for label in (0, 1)
    ]
    log_joint_neg, log_joint_pos = (
        test_features @ np.log(totals / totals.sum()) + np.log(size)
        for totals, size in class_stats
    )
    tfidf, bayes, blended = (
        collect_column(result_df, "line_no", name)
        for name in ("p_tfidf", "p_bayes", "sentiment")
    )
    np.testing.assert_allclose(
        bayes, brute_force.sigmoid(log_joint_pos - log_joint_neg)
    )
    alpha = 0.05 * np.argmax(get_constant_value(result_df, "grid_auc"))
    np.testing.assert_allclose(blended, alpha * tfidf + (1 - alpha) * bayes)


def test_non_writable_python_model_predicts_but_is_not_saved(
    spark, tiny_dir, tmp_path, caplog
):
    class BaseRate(Estimator, Model):
        def _fit(self, df):
            (self.rate,) = df.agg(avg("label")).first()
            return self

        def _transform(self, df):
            return df.withColumns({"probability": lit(self.rate), "prediction": lit(1)})

    labeled_path, test_path = (
        reviews_path(tiny_dir, role) for role in ("labeled", "test")
    )
    custom_presets = {"rate": Preset(BaseRate(), (TermBlock(WORDS_1_2),))}
    result = classify(
        spark,
        labeled_path,
        test_path,
        artifacts=str(tmp_path),
        mode="rate",
        own_presets=custom_presets,
        holdout_ratio=0,
    )
    assert get_constant_value(result.predictions, "sentiment") == pytest.approx(
        get_exact_models(tiny_dir).labels.mean()
    )
    assert result.model_path is None and "not MLWritable" in caplog.text


def test_rejects_invalid_settings_and_single_class_input(spark, tiny_dir, tmp_path):
    labeled_df = reviews(spark, tiny_dir)
    bayes = Preset(NaiveBayes(), (TermBlock(WORDS_1_2),))
    for learners, n_folds, message in (
        ([], 5, "one base"),
        ([bayes], 1, "two folds"),
        ([7], 5, "neither an estimator"),
    ):
        with pytest.raises(SettingsError, match=message):
            stack_learners(
                spark,
                labeled_df,
                None,
                learners,
                artifacts=str(tmp_path),
                cv_folds=n_folds,
            )
    with pytest.raises(TrainingError, match="both classes"):
        stack_learners(
            spark,
            labeled_df.filter("sentiment = 1"),
            None,
            [bayes],
            artifacts=str(tmp_path),
        )
    with pytest.raises(SettingsError, match="cannot be called 'fold'"):
        JobSettings(own_presets={"fold": bayes})
    with pytest.raises(SettingsError, match="two different"):
        JobSettings(mode="pair", pair_models=("w2v", "w2v"))
