"""Tests for word vector and classifier pipeline stages, model export, and stream scoring with the latest model."""

import json

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, lit
from tests.comparing import assert_matches_sql, collect_column, collect_sorted_rows
from tests.exact_models import STANDALONE_PRESETS, get_exact_models
from tests.new_session import run_in_new_session
from textvane.cli import main
from textvane.errors import InputError, SettingsError
from textvane.functions.ngrams import WORDS_1_2
from textvane.ml import MeanWordVectors, ReviewClassifier
from textvane.operators.vocabulary import TermBlock
from textvane.plans.classify import classify, predict_saved, stack_learners
from textvane.plans.settings import Preset
from textvane.queries import jobs, streams, vectors_sql
from textvane.queries.inputs import (
    load_labeled_and_test,
    reviews_path,
    read_raw_reviews,
)
from textvane.sources.tables import table_path
from textvane.streaming.jobs import MicroBatchConfig
from textvane.streaming.reviews import score_with_latest_model


def probabilities(model, df):
    return collect_column(
        model.transform(df).withColumn("p1", vector_to_array("probability")[1]),
        "line_no",
        "p1",
    )


def test_join_based_mean_pooling_handles_duplicate_line_numbers(spark, awkward_dir):
    stage = MeanWordVectors(
        savedVectors=table_path(awkward_dir, "word_vectors"),
        outputCol="mean",
        standardize=False,
    )
    df = load_labeled_and_test(spark, awkward_dir).withColumns(
        {"features": lit("kept"), "clean": lit("kept")}
    )
    result_df = stage.fit(df, {stage.maxSharedValues: 20 * 200}).transform(df)
    assert result_df.columns == [*df.columns, "mean"]
    means_df = result_df.where("features = clean").select(
        "corpus", "line_no", vector_to_array("mean").alias("features")
    )
    assert_matches_sql(
        means_df,
        awkward_dir,
        f"SELECT * EXCLUDE n_known FROM ({vectors_sql.MEAN_POOL})",
    )


@pytest.mark.parametrize(
    "values", [{"mode": "bm25"}, {"mode": "pair"}, {"mode": "stack", "numFolds": 1}]
)
def test_invalid_params_fail_fast(spark, values):
    with pytest.raises(SettingsError):
        ReviewClassifier(**values).fit(spark.range(1))


def test_join_based_classifier_scores_duplicate_rows_without_fan_out(spark, tiny_dir):
    stage = ReviewClassifier(mode="tfidf_word", maxSharedTerms=0, keyCol="line_no")
    model = stage.fit(read_raw_reviews(spark, tiny_dir))
    test_df = read_raw_reviews(spark, tiny_dir, "test")
    expected = get_exact_models(tiny_dir).test_scores(STANDALONE_PRESETS["tfidf_word"])
    assert model.classifier.needs_join
    np.testing.assert_allclose(
        probabilities(model, test_df.union(test_df)), expected.repeat(2), atol=2e-3
    )


def test_exported_stacked_model_reproduces_scores_in_new_session(
    spark, awkward_dir, tmp_path
):
    labeled_path, test_path = (
        reviews_path(awkward_dir, role) for role in ("labeled", "test")
    )
    learners = ["nbsvm_word", "w2v", Preset(NaiveBayes(), (TermBlock(WORDS_1_2),))]
    options = {"cv_folds": 2, "saved_vectors": table_path(awkward_dir, "word_vectors")}
    result = stack_learners(
        spark, labeled_path, test_path, learners, artifacts=f"{tmp_path}/job", **options
    )
    command = [
        "export",
        "--model",
        result.model_path,
        "--output",
        f"{tmp_path}/new/unit",
    ]
    assert (main(command), main(command)) == (0, 1)
    assert [path.name for path in (tmp_path / "new").iterdir()] == ["unit"]
    script = f"""
        from pyspark.ml import PipelineModel
        rows = PipelineModel.load({command[-1]!r}).transform(spark.read.parquet({test_path!r}))
        print([float(probability[1]) for _, probability in sorted(rows.select("line_no", "probability").collect())])
    """
    reloaded_scores = json.loads(run_in_new_session(script).splitlines()[-1])
    np.testing.assert_allclose(
        reloaded_scores,
        collect_column(result.predictions, "line_no", "sentiment"),
        rtol=1e-9,
    )


def test_exported_ensemble_matches_job_predictions(spark, tiny_dir, tmp_path):
    labeled_path, test_path = (
        reviews_path(tiny_dir, role) for role in ("labeled", "test")
    )
    options = {
        "mode": "pair",
        "pair_models": ("tfidf_word", "w2v"),
        "saved_vectors": table_path(tiny_dir, "word_vectors"),
    }
    job_df = classify(
        spark,
        labeled_path,
        test_path,
        artifacts=str(tmp_path),
        holdout_ratio=0,
        **options,
    ).predictions
    expected = [
        pytest.approx(row, abs=1e-4)
        for row in collect_sorted_rows(job_df.select("line_no", "id", "sentiment"))
    ]
    assert (
        collect_sorted_rows(jobs.predict_exported_ensemble(spark, tiny_dir)) == expected
    )


def test_streaming_scores_match_exact_model(spark, tiny_dir):
    scores = collect_column(
        streams.stream_newest_model(spark, tiny_dir), "line_no", "sentiment"
    )
    np.testing.assert_allclose(
        scores,
        get_exact_models(tiny_dir).test_scores(STANDALONE_PRESETS["tfidf_word"]),
        atol=2e-3,
    )


def test_running_stream_loads_retrained_model(spark, tiny_dir, tmp_path):
    source_dir = tmp_path / "source"
    model_path = f"{tmp_path}/models/tfidf_word"
    test_path = reviews_path(tiny_dir, "test")
    source_dir.mkdir()
    with pytest.raises(InputError, match="no model has been saved"):
        score_with_latest_model(spark, str(source_dir), f"{tmp_path}/job", model_path)

    def train_and_write_batch(train_df, batch, file_name):
        classify(
            spark, train_df, artifacts=str(tmp_path), mode="tfidf_word", holdout_ratio=0
        )
        pq.write_table(batch, source_dir / f".{file_name}")
        (source_dir / f".{file_name}").rename(source_dir / file_name)

    labeled_df = read_raw_reviews(spark, tiny_dir)
    reviews = pq.read_table(test_path).sort_by("line_no")
    train_and_write_batch(labeled_df, reviews[:25], "early.parquet")
    job = score_with_latest_model(
        spark,
        str(source_dir),
        f"{tmp_path}/job",
        model_path,
        pace=MicroBatchConfig(interval="200 milliseconds"),
    )
    try:
        job.queries[0].processAllAvailable()
        train_and_write_batch(
            labeled_df.withColumn("sentiment", 1 - col("sentiment")),
            reviews[25:],
            "late.parquet",
        )
        job.queries[0].processAllAvailable()
    finally:
        job.stop()

    flipped_scores = pd.read_csv(
        predict_saved(spark, model_path, test_path, f"{tmp_path}/out.csv").output
    ).sentiment
    _, _, scores, versions = zip(*collect_sorted_rows(job.table.read()))
    np.testing.assert_allclose(
        scores, [*(1 - flipped_scores[:25]), *flipped_scores[25:]], atol=2e-3
    )
    assert [int(version[:8]) for version in versions] == [1] * 25 + [2] * 35
