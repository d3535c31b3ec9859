"""Tests for scoring with saved MLlib models trained outside textvane. The reviews are synthetic test data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    CountVectorizerModel,
    IndexToString,
    SQLTransformer,
    StringIndexer,
    Tokenizer,
)
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import TrainValidationSplit

from tests import brute_force
from tests.comparing import collect_column, collect_sorted_rows
from tests.exact_models import PRESETS, get_exact_models
from textvane.cli import main
from textvane.errors import InputError
from textvane.execution import create_small_df
from textvane.operators.corpus import conform_reviews
from textvane.operators.foreign import ExternalModel
from textvane.plans.classify import predict_saved
from textvane.queries import jobs

# Term counts of "great" and "dull" in each test review.
TEST_COUNTS = np.array([[2, 0], [0, 1], [0, 0], [0, 0]])


@pytest.fixture(scope="module")
def labeled(spark):
    """Return mostly positive reviews, so that ``StringIndexer`` assigns index 0 to the positive label."""
    rows = [
        (
            int(n % 3 > 0),
            ("neg", "pos")[n % 3 > 0],
            f"a {('dull', 'great')[n % 3 > 0]} film",
        )
        for n in range(30)
    ]
    return create_small_df(
        spark,
        [*rows, (0, "neg", "great"), (1, "pos", "dull")],
        "y int, verdict string, text string",
    )


@pytest.fixture(scope="module")
def test_reviews(spark):
    rows = [
        (1, "a", "Great great film"),
        (2, "a", '"dull"'),
        (5, None, None),
        (9, "b", "unseen words"),
    ]
    return create_small_df(spark, rows, "line_no long, id string, review string")


def fit_pipeline(labeled_df, *last_stages, first_stages=()):
    vectorizer = CountVectorizerModel.from_vocabulary(
        ["great", "dull"], inputCol="words", outputCol="features"
    )
    stages = [
        *first_stages,
        Tokenizer(inputCol="text", outputCol="words"),
        vectorizer,
        *last_stages,
    ]
    return Pipeline(stages=stages).fit(labeled_df.coalesce(1))


@pytest.mark.parametrize("learner", [LogisticRegression, LinearSVC, LinearRegression])
def test_each_output_type_scores_positive_class_regardless_of_label_indexing(
    spark, labeled, test_reviews, tmp_path, learner
):
    baseline = fit_pipeline(
        labeled, learner(labelCol="y", regParam=0.1, maxIter=8)
    ).stages[-1]
    expected = brute_force.sigmoid(
        TEST_COUNTS @ baseline.coefficients.toArray() + baseline.intercept
    )
    indexer = StringIndexer(inputCol="verdict", outputCol="label")
    model = fit_pipeline(
        labeled, learner(regParam=0.1, maxIter=8), first_stages=[indexer]
    )
    assert (
        model.stages[0].labels == ["pos", "neg"]
        and expected[0] > expected[2] > expected[1]
    )

    model.save(f"{tmp_path}/model")
    result = predict_saved(
        spark, f"{tmp_path}/model", test_reviews, f"{tmp_path}/out.csv"
    )
    assert [row[:2] for row in collect_sorted_rows(result.predictions)] == [
        row[:2] for row in collect_sorted_rows(test_reviews)
    ]
    np.testing.assert_allclose(
        pd.read_csv(result.output).sentiment, expected, atol=1e-6
    )


def test_scoring_handles_unseen_label_class_and_postprocessing_stages(
    labeled, test_reviews
):
    indexer = StringIndexer(
        inputCols=["text", "y"], outputCols=["unused", "label"], handleInvalid="keep"
    )
    decoder = IndexToString(
        inputCol="prediction", outputCol="name", labels=["1", "0", "other"]
    )
    model = fit_pipeline(
        labeled,
        LogisticRegression(probabilityCol="chances", regParam=0.01),
        decoder,
        first_stages=[indexer],
    )
    great_score, dull_score, *_ = collect_column(
        ExternalModel(model).score(conform_reviews(test_reviews)), "line_no", "p"
    )
    assert great_score > 0.9 and dull_score < 0.2


def test_cli_predict_requires_text_column_for_tuned_model_without_input_col(
    spark, labeled, test_reviews, tmp_path
):
    lowercase_stage = SQLTransformer(
        statement="SELECT *, lower(body) AS text FROM __THIS__"
    )
    train_df = labeled.selectExpr("text AS body", "y AS label")
    naive_bayes = NaiveBayes()
    pipeline = Pipeline(
        stages=[lowercase_stage, *fit_pipeline(labeled).stages, naive_bayes]
    )
    param_grid = [{naive_bayes.smoothing: 1.0}]
    evaluator = BinaryClassificationEvaluator()
    search = TrainValidationSplit(
        estimator=pipeline, estimatorParamMaps=param_grid, evaluator=evaluator
    )
    search.setSeed(1).fit(train_df.coalesce(1)).save(f"{tmp_path}/model")
    test_reviews.write.parquet(f"{tmp_path}/test")

    command = f"predict --model {tmp_path}/model --test {tmp_path}/test --output {tmp_path}/out.csv".split()
    assert main(command) == 1 and not (tmp_path / "out.csv").exists()
    assert main([*command, "--text-column", "body"]) == 0
    odds = (
        22
        / 12
        * ((21 / 23) / (2 / 13)) ** TEST_COUNTS[:, 0]
        * ((2 / 23) / (11 / 13)) ** TEST_COUNTS[:, 1]
    )
    np.testing.assert_allclose(
        pd.read_csv(tmp_path / "out.csv").sentiment, odds / (1 + odds)
    )


def test_model_that_drops_rows_is_rejected(labeled, test_reviews):
    filter_stage = SQLTransformer(
        statement="SELECT * FROM __THIS__ WHERE size(words) > 1"
    )
    model = PipelineModel(
        [fit_pipeline(labeled, NaiveBayes(labelCol="y")), filter_stage]
    )
    with pytest.raises(InputError, match="2 scores for 4 reviews"):
        ExternalModel(model).score(conform_reviews(test_reviews))


def test_external_model_scores_correlate_with_exact_word_model(spark, small_dir):
    result_df = jobs.predict_foreign_models(spark, small_dir)
    exact_models = get_exact_models(small_dir)
    rows = collect_sorted_rows(result_df)
    expected = exact_models.test_scores(PRESETS["tfidf_word"])
    for name in ("logistic", "hinge", "ridge"):
        model_rows = [row[1:] for row in rows if row[0] == name]
        assert [row[:2] for row in model_rows] == exact_models.test_keys
        assert np.corrcoef([row[2] for row in model_rows], expected)[0, 1] > 0.7
