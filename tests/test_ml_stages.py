"""Tests that the library's stages work with MLlib pipelines, hyperparameter tuning and model loading."""

import json

import numpy as np
import pytest
from pyarrow import csv
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, unwrap_udt

from tests import brute_force
from tests.comparing import collect_column, get_constant_value
from tests.exact_models import make_preset, get_exact_models
from tests.new_session import run_in_new_session
from textvane.cli import main
from textvane.queries import corpus, jobs
from textvane.queries.inputs import load_clean_examples, reviews_path
from textvane.sources.versions import resolve_current_path


def to_long_format(model, df):
    entries = df.withColumn("vector", unwrap_udt("vector")).selectExpr(
        "line_no",
        "inline(zip_with(vector.indices, vector.values, (i, v) -> struct(i AS index, v AS value)))",
    )
    return entries.join(model.vocabulary(), "index").select(
        "line_no", "block", "term", "value"
    )


def test_tuning_selects_best_candidate_and_matches_exact_scores(spark, tiny_dir):
    result = jobs.tune_and_export_model(spark, tiny_dir)
    exact = get_exact_models(tiny_dir)
    labeled_df, test_df = (
        result.filter(col("corpus") == name) for name in ("labeled", "test")
    )
    folds = collect_column(labeled_df, "line_no", "fold")
    assert list(folds) == list(
        collect_column(corpus.stratified_folds(spark, tiny_dir), "line_no", "fold")
    )

    candidates = [
        make_preset("logistic", weighting, (1, 2), c=c)
        for weighting in ("tfidf", "nb")
        for c in (2, 4, 8)
    ]
    oof_scores = [
        exact.out_of_fold_scores(candidate, folds) for candidate in candidates
    ]
    aucs = [
        [
            brute_force.pairwise_auc(exact.labels[folds == k], p[folds == k])
            for k in range(1, 6)
        ]
        for p in oof_scores
    ]
    mean_aucs = get_constant_value(result, "mean_aucs")
    best_index = get_constant_value(result, "best") - 1
    np.testing.assert_allclose(mean_aucs, np.mean(aucs, axis=1), atol=0.003)
    assert best_index == np.argmax(mean_aucs)
    np.testing.assert_allclose(
        collect_column(labeled_df, "line_no", "p"), oof_scores[best_index], atol=2e-3
    )
    np.testing.assert_allclose(
        collect_column(test_df, "line_no", "p"),
        exact.test_scores(candidates[best_index]),
        atol=2e-3,
    )


def test_pipeline_model_loaded_in_new_session_reproduces_scores(
    spark, awkward_dir, tmp_path
):
    labeled_path, test_path = (
        reviews_path(awkward_dir, role) for role in ("labeled", "test")
    )
    command = f"tune --labeled {labeled_path} --test {test_path} --artifacts {tmp_path} --cv-folds 2 --candidates"
    assert main([*command.split(), '{"charLengths": [3, 5], "c": 4}']) == 0
    script = f"""
        from pyspark.ml import PipelineModel
        model = PipelineModel.load({resolve_current_path(spark, f"{tmp_path}/models/tuned")!r})
        rows = model.transform(spark.read.parquet({test_path!r})).select("line_no", "probability").collect()
        print([float(probability[1]) for _, probability in sorted(rows)])
    """
    reloaded_scores = json.loads(run_in_new_session(script).splitlines()[-1])
    saved_predictions = csv.read_csv(
        tmp_path / "predictions.csv",
        parse_options=csv.ParseOptions(newlines_in_values=True),
    )
    np.testing.assert_allclose(
        reloaded_scores, saved_predictions["sentiment"], rtol=1e-12
    )
    expected = get_exact_models(awkward_dir).test_scores(
        make_preset("logistic", "tfidf", (1, 2), (3, 5), c=4)
    )
    np.testing.assert_allclose(reloaded_scores, expected, atol=2e-3)
