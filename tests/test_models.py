"""Tests for single-model training and validation against exact reference solutions."""

import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests import brute_force
from tests.comparing import (
    assert_tables_equal,
    collect_column,
    get_constant_value,
    query_rows,
)
from tests.exact_models import (
    PRESETS,
    STANDALONE_PRESETS,
    get_exact_models,
    products,
    scores,
)
from textvane.errors import SettingsError, TrainingError
from textvane.execution import create_small_df
from textvane.operators.weight_tables import StoredTermModels
from textvane.plans.settings import JobSettings
from textvane.plans.training import train_bases
from textvane.queries import evaluation, evaluation_sql, inputs
from textvane.sources.tables import read_table

WORD_MODEL = STANDALONE_PRESETS["tfidf_word"]


def read_stored_folds(data_dir):
    min_fold_by_line = dict(
        query_rows(
            data_dir, "SELECT line_no, min(fold) FROM heldout_scores GROUP BY line_no"
        )
    )
    return np.array(
        [
            min_fold_by_line.get(line_no, -1)
            for line_no in get_exact_models(data_dir).lines
        ]
    )


def test_sparse_model_converges_within_fifteen_iterations(spark, small_dir):
    exact = get_exact_models(small_dir)
    capped_preset = replace(
        WORD_MODEL, learner=replace(WORD_MODEL.learner, max_iter=15)
    )
    examples = inputs.load_clean_examples(spark, small_dir)
    training = train_bases(
        examples, {"p": capped_preset}, {1: col("line_no") < 100}, refit=False
    )
    expected = exact.held_out_scores(WORD_MODEL, exact.lines < 100)
    np.testing.assert_allclose(
        collect_column(training.scores, "line_no", "p"), expected, atol=1e-4
    )


def test_fit_reports_convergence_status(spark, tiny_dir, caplog):
    capped_preset = replace(WORD_MODEL, learner=replace(WORD_MODEL.learner, max_iter=2))
    presets = {"whole": WORD_MODEL, "hurried": capped_preset} | JobSettings(
        svm_max_iter=3
    ).presets("svm_word")
    default_model, capped_model, hinge_model = train_bases(
        inputs.load_clean_examples(spark, tiny_dir), presets
    ).models.values()
    assert default_model.converged and 2 < default_model.iterations < 100
    assert [
        (model.converged, model.iterations) for model in (capped_model, hinge_model)
    ] == [(False, 2), (False, 3)]
    assert caplog.text.count("has not converged") == 1


def test_meta_model_matches_exact_solution(spark, small_dir):
    matrix = np.array(
        query_rows(
            small_dir,
            f"FROM ({evaluation_sql.LEVEL1_MATRIX}) WHERE complete ORDER BY line_no",
        )
    )
    labels, features = matrix[:, 1], matrix[:, 2:7]
    weights, intercept = brute_force.solve_logistic_primal(features, labels, 1.0)
    result = evaluation.stack_meta_model(spark, small_dir)
    p = collect_column(result, "line_no", "p")
    np.testing.assert_allclose(
        p, brute_force.sigmoid(features @ weights + intercept), rtol=1e-5
    )
    assert get_constant_value(result, "auc") == pytest.approx(
        brute_force.pairwise_auc(labels, p)
    )


@pytest.mark.parametrize("common_terms", [0, 500])
def test_shuffle_join_scores_match_broadcast_scores_on_skewed_text(
    spark, awkward_dir, capsys, common_terms
):
    broadcast_scorer = inputs.load_saved_linear_models(spark, awkward_dir)
    weights = read_table(spark, awkward_dir, "linear_weights")
    join_scorer = StoredTermModels(
        weights,
        broadcast_scorer.weightings,
        broadcast_scorer.rules,
        max_shared_rows=0,
        common_terms=common_terms,
    )
    duplicate_texts = spark.range(10**6, 10**6 + 500).selectExpr(
        "id AS line_no", "1 AS sentiment", "'the film' AS clean"
    )
    texts = inputs.load_clean_examples(spark, awkward_dir).unionByName(duplicate_texts)
    assert_tables_equal(
        *(
            scorer.score(texts).toArrow().flatten()
            for scorer in (join_scorer, broadcast_scorer)
        )
    )
    join_scorer.score(texts).explain()
    join_input_plan = capsys.readouterr().out.partition("SortMergeJoin [block")[2]
    assert not common_terms or re.search(
        "BroadcastHashJoin .* LeftAnti", join_input_plan
    )


def test_training_raises_descriptive_errors(spark):
    rows = [(n, n % 2, f"good film {'x' * (n + 2)}") for n in range(6)]
    examples = create_small_df(spark, rows, "line_no long, sentiment int, clean string")
    with pytest.raises(TrainingError, match="3 positive and 0 negative"):
        train_bases(examples, {"model": WORD_MODEL}, {1: col("sentiment") == 0})
    with pytest.raises(TrainingError, match="no word term survives"):
        train_bases(examples, {"model": WORD_MODEL})
    with pytest.raises(SettingsError, match="needs word vectors"):
        train_bases(examples, {"model": PRESETS["w2v"]})
