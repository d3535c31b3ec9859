"""End-to-end tests for classification jobs: scores, reports and output files."""

import csv
from pathlib import Path

import numpy as np
import pytest

from tests import brute_force
from tests.comparing import (
    assert_tables_equal,
    collect_column,
    collect_sorted_rows,
    get_constant_value,
    query_rows,
)
from tests.exact_models import (
    CONVERGED_NB_PRESET,
    DEFAULT_STACK,
    PRESETS,
    STANDALONE_PRESETS,
    assert_close_to_exact,
    get_exact_models,
)
from textvane.errors import InputError, SettingsError
from textvane.operators.ensembles import ALPHAS
from textvane.operators.word_vectors import VectorSettings
from textvane.plans.classify import (
    COMBINED,
    MEAN_OF_BASES,
    classify,
    predict_saved,
    validate,
)
from textvane.plans.settings import JobSettings
from textvane.plans.training import train_bases
from textvane.queries import corpus, jobs
from textvane.queries.inputs import reviews_path, read_raw_reviews
from textvane.sources.versions import resolve_current_path


def collect_result_columns(result, data_dir):
    """Assert that the result contains exactly the test reviews, and return its columns ordered by line_no."""
    table = result.toArrow().sort_by("line_no")
    keys = zip(table["line_no"].to_pylist(), table["id"].to_pylist(), strict=True)
    assert list(keys) == get_exact_models(data_dir).test_keys
    return {name: table[name].to_numpy() for name in table.column_names}


def get_holdout_mask(spark, data_dir):
    return (
        collect_column(corpus.stratified_holdout(spark, data_dir), "line_no", "split")
        == "valid"
    )


def get_fold_assignments(spark, data_dir):
    return collect_column(corpus.stratified_folds(spark, data_dir), "line_no", "fold")


@pytest.fixture
def held_out_scores(monkeypatch):
    """Return a getter for the latest job's labels and held-out base model scores, ordered by line_no."""
    training_results = []

    def spy_train_bases(*args):
        training_results.append(train_bases(*args))
        return training_results[-1]

    def get_latest_scores(*bases):
        return [
            collect_column(training_results[-1].scores, "line_no", name)
            for name in ("sentiment", *bases)
        ]

    monkeypatch.setattr("textvane.plans.classify.train_bases", spy_train_bases)
    return get_latest_scores


def test_presets_match_documented_objectives_and_term_blocks():
    def summarize_presets(presets):
        return {
            name: (
                preset.learner.loss,
                preset.learner.c,
                preset.learner.penalty,
                preset.blocks,
            )
            for name, preset in presets.items()
        }

    assert summarize_presets(JobSettings().all_presets()) == summarize_presets(PRESETS)
    for mode in (
        "w2v",
        "tfidf_word",
        "tfidf_char",
        "tfidf_both",
        "nbsvm_word",
        "nbsvm_char",
        "nbsvm_both",
    ):
        assert summarize_presets(JobSettings(mode=mode).bases()) == summarize_presets(
            {mode: (PRESETS | STANDALONE_PRESETS)[mode]}
        )
    assert summarize_presets(
        JobSettings(nb_converge=True).presets("nbsvm_both")
    ) == summarize_presets({"nbsvm_both": CONVERGED_NB_PRESET})
    assert tuple(JobSettings(mode="stack", cv_folds=5).bases()) == DEFAULT_STACK


def assert_stacked(columns, base_cols):
    design_matrix = np.column_stack(
        [*(columns[name] for name in base_cols), np.ones(len(columns["sentiment"]))]
    )
    log_odds = np.log(columns["sentiment"] / (1 - columns["sentiment"]))
    np.testing.assert_allclose(
        design_matrix @ np.linalg.lstsq(design_matrix, log_odds)[0], log_odds, atol=1e-8
    )


def assert_alpha_blended(columns, second_col):
    alpha = columns["alpha"][0]
    grid_aucs = columns["grid_auc"][0]
    assert len(grid_aucs) == len(ALPHAS) and alpha == ALPHAS[grid_aucs.argmax()]
    np.testing.assert_allclose(
        columns["sentiment"],
        alpha * columns["p_tfidf"] + (1 - alpha) * columns[second_col],
    )


@pytest.mark.parametrize(
    ("query", "preset"),
    [
        (jobs.submit_tfidf_word, STANDALONE_PRESETS["tfidf_word"]),
        (jobs.submit_tfidf_char, STANDALONE_PRESETS["tfidf_char"]),
        (jobs.submit_nbsvm_word, PRESETS["nbsvm_word"]),
        (jobs.submit_nbsvm_char, PRESETS["nbsvm_char"]),
        (jobs.submit_nbsvm_both, PRESETS["nbsvm_both"]),
        (jobs.submit_nbsvm_converged, CONVERGED_NB_PRESET),
    ],
)
def test_single_model_matches_exact_solution(spark, awkward_dir, query, preset):
    exact = get_exact_models(awkward_dir)
    columns = collect_result_columns(query(spark, awkward_dir), awkward_dir)
    assert_close_to_exact(preset, columns["sentiment"], exact.test_scores(preset))
    holdout_mask = get_holdout_mask(spark, awkward_dir)
    auc = brute_force.pairwise_auc(
        exact.labels[holdout_mask], exact.held_out_scores(preset, holdout_mask)
    )
    np.testing.assert_allclose(
        columns["holdout_auc"], auc, atol=0.1 if preset.learner.penalty else 0.01
    )


def test_baseline_reports_cross_validation_auc(spark, tiny_dir):
    exact = get_exact_models(tiny_dir)
    preset = STANDALONE_PRESETS["tfidf_both"]
    columns = collect_result_columns(jobs.submit_tfidf_both(spark, tiny_dir), tiny_dir)
    assert_close_to_exact(preset, columns["sentiment"], exact.test_scores(preset))
    folds = get_fold_assignments(spark, tiny_dir)
    aucs = [
        brute_force.pairwise_auc(
            exact.labels[folds == k], exact.held_out_scores(preset, folds == k)
        )
        for k in range(1, 6)
    ]
    np.testing.assert_allclose(columns["cv_auc"], np.mean(aucs), atol=0.005)


@pytest.mark.parametrize(
    ("query", "base", "second"),
    [
        (jobs.submit_ensemble, "w2v", "p_vectors"),
        (jobs.submit_blend_tfidf_nbsvm, "nbsvm_both", "p_nbsvm"),
    ],
)
def test_two_model_blend_uses_equal_weights(
    spark, awkward_dir, held_out_scores, query, base, second
):
    columns = collect_result_columns(query(spark, awkward_dir), awkward_dir)
    assert_close_to_exact(
        PRESETS["tfidf_both"],
        columns["p_tfidf"],
        get_exact_models(awkward_dir).test_scores(PRESETS["tfidf_both"]),
    )
    np.testing.assert_allclose(
        columns["sentiment"], (columns["p_tfidf"] + columns[second]) / 2
    )
    labels, tfidf_scores, other_scores = held_out_scores("tfidf_both", base)
    expected = get_exact_models(awkward_dir).held_out_scores(
        PRESETS["tfidf_both"], get_holdout_mask(spark, awkward_dir)
    )
    assert_close_to_exact(PRESETS["tfidf_both"], tfidf_scores, expected)
    np.testing.assert_allclose(
        columns["holdout_auc"],
        brute_force.pairwise_auc(labels, (tfidf_scores + other_scores) / 2),
    )


def test_blend_weight_is_tuned_on_holdout(spark, tiny_dir):
    exact = get_exact_models(tiny_dir)
    holdout_mask = get_holdout_mask(spark, tiny_dir)
    columns = collect_result_columns(
        jobs.submit_blend_searched(spark, tiny_dir), tiny_dir
    )
    assert_alpha_blended(columns, "p_nbsvm")
    tfidf_auc = brute_force.pairwise_auc(
        exact.labels[holdout_mask],
        exact.held_out_scores(PRESETS["tfidf_both"], holdout_mask),
    )
    assert columns["grid_auc"][0][-1] == pytest.approx(tfidf_auc, abs=0.011)


def test_blend_weight_is_tuned_on_out_of_fold_scores(spark, tiny_dir):
    exact = get_exact_models(tiny_dir)
    folds = get_fold_assignments(spark, tiny_dir)
    columns = collect_result_columns(
        jobs.submit_ensemble_searched(spark, tiny_dir), tiny_dir
    )
    assert_alpha_blended(columns, "p_vectors")
    oof_scores = exact.out_of_fold_scores(PRESETS["tfidf_both"], folds)
    assert columns["grid_auc"][0][-1] == pytest.approx(
        brute_force.pairwise_auc(exact.labels, oof_scores), abs=0.002
    )


def test_default_stack_matches_exact_solution(spark, tiny_dir, held_out_scores):
    columns = collect_result_columns(jobs.submit_stack(spark, tiny_dir), tiny_dir)
    base_cols = ["p_c2", "p_c8", "p_word13", "p_char36", "p_nbsvm"]
    for name, base in zip(base_cols, DEFAULT_STACK, strict=True):
        assert_close_to_exact(
            PRESETS[base],
            columns[name],
            get_exact_models(tiny_dir).test_scores(PRESETS[base]),
        )
    assert_stacked(columns, base_cols)
    labels, *base_scores = held_out_scores(*DEFAULT_STACK)
    expected_oof = get_exact_models(tiny_dir).out_of_fold_scores(
        PRESETS["tfidf_both_c8"], get_fold_assignments(spark, tiny_dir)
    )
    assert_close_to_exact(PRESETS["tfidf_both_c8"], base_scores[1], expected_oof)
    weights, intercept = brute_force.solve_logistic_primal(
        np.column_stack(base_scores), labels, 1.0
    )
    np.testing.assert_allclose(
        columns["meta_auc"],
        brute_force.pairwise_auc(labels, weights @ base_scores),
        atol=5e-4,
    )
    expected_stacked = brute_force.sigmoid(
        weights @ [columns[name] for name in base_cols] + intercept
    )
    np.testing.assert_allclose(columns["sentiment"], expected_stacked, rtol=1e-4)


def test_validation_report_has_all_metrics_for_both_models_and_blend(
    spark, awkward_dir, held_out_scores
):
    rows = {
        row[:3]: row for row in jobs.validation_report(spark, awkward_dir).collect()
    }
    labels, tfidf_scores, nbsvm_scores, folds = held_out_scores(
        "tfidf_both", "nbsvm_both", "fold"
    )
    expected_oof = get_exact_models(awkward_dir).out_of_fold_scores(
        PRESETS["tfidf_both"], get_fold_assignments(spark, awkward_dir)
    )
    assert_close_to_exact(PRESETS["tfidf_both"], tfidf_scores[folds > 0], expected_oof)

    blends = [
        step * 0.05 * tfidf_scores + (1 - step * 0.05) * nbsvm_scores
        for step in range(21)
    ]
    expected_grid = [
        brute_force.pairwise_auc(labels[folds > 0], blend[folds > 0])
        for blend in blends
    ]
    best_index = np.argmax(np.round(expected_grid, 12))
    scope_masks = {("fold", k): folds == k for k in range(1, 6)} | {
        ("holdout", 0): folds == 0,
        ("pooled", 0): folds > 0,
    }
    assert len(rows) == 21
    for model, scores in {
        "tfidf": tfidf_scores,
        "nbsvm": nbsvm_scores,
        "mix": blends[best_index],
    }.items():
        aucs = [
            brute_force.pairwise_auc(labels[mask], scores[mask])
            for mask in scope_masks.values()
        ]
        for ((scope, fold), mask), auc in zip(scope_masks.items(), aucs, strict=True):
            *metrics, grid_auc = rows[scope, model, fold][3:]
            class_counts = labels[mask].sum(), (1 - labels[mask]).sum()
            expected = [
                *class_counts,
                auc,
                np.mean(aucs[:5]),
                np.std(aucs[:5]),
                best_index * 0.05,
                *expected_grid,
            ]
            assert [*metrics, *grid_auc] == pytest.approx(expected)


def test_validate_metrics_match_training_report(spark, tiny_dir, tmp_path):
    options = {"artifacts": str(tmp_path), "mode": "tfidf_word", "cv_folds": 2}
    report = classify(spark, reviews_path(tiny_dir, "labeled"), **options).report
    metrics = validate(spark, reviews_path(tiny_dir, "labeled"), **options)
    reported_aucs = [
        auc
        for scope in ("fold", "holdout", "pooled")
        for auc in report.values(f"{scope}_auc", "tfidf_word")
    ]
    assert [row[5] for row in collect_sorted_rows(metrics)] == pytest.approx(
        reported_aucs
    )
    assert (
        get_constant_value(metrics, "alpha"),
        report.values("converged", "tfidf_word"),
    ) == (None, [1] * 4)


def test_rerun_reuses_stored_word_vectors(spark, tiny_dir, tmp_path, monkeypatch):
    def run_job():
        paths = (
            reviews_path(tiny_dir, role) for role in ("labeled", "test", "unlabeled")
        )
        result = classify(
            spark,
            *paths,
            artifacts=str(tmp_path),
            vectors=VectorSettings(size=8),
            holdout_ratio=0,
        )
        return result.predictions.toArrow()

    first_predictions = run_job()
    monkeypatch.setattr("textvane.sources.vector_store.learn_word_vectors", None)
    assert_tables_equal(run_job(), first_predictions)


def test_stacks_heterogeneous_base_models(spark, small_dir):
    result = jobs.submit_stack_mixed(spark, small_dir)
    columns = collect_result_columns(result, small_dir)
    for name, base in (("p_tfidf", "tfidf_word"), ("p_svm", "svm_word")):
        assert_close_to_exact(
            PRESETS[base],
            columns[name],
            get_exact_models(small_dir).test_scores(PRESETS[base]),
        )
    assert_stacked(columns, ["p_tfidf", "p_svm", "p_vectors"])
    assert get_constant_value(result, "meta_auc") > 0.85
    assert brute_force.rank_correlation(columns["sentiment"], columns["p_tfidf"]) > 0.85


def test_learned_word_vectors_classify_held_out_reviews(spark, small_dir):
    columns = collect_result_columns(
        jobs.submit_word_vectors(spark, small_dir), small_dir
    )
    assert columns["holdout_auc"][0] > 0.75
    baseline = get_exact_models(small_dir).test_scores(STANDALONE_PRESETS["tfidf_word"])
    assert brute_force.rank_correlation(columns["sentiment"], baseline) > 0.6


def test_reloaded_model_weights_match_exact_solution(spark, awkward_dir):
    exact = get_exact_models(awkward_dir)
    features, _ = brute_force.build_term_features(
        exact.texts, exact.labels, [], STANDALONE_PRESETS["tfidf_word"].blocks
    )
    weights, intercept = brute_force.solve_logistic_primal(features, exact.labels, 1.0)
    bias_row, *term_rows = collect_sorted_rows(
        jobs.train_and_save_model(spark, awkward_dir)
    )
    assert bias_row == ("bias", "", None, pytest.approx(intercept, abs=1e-3))
    np.testing.assert_allclose([weight for *_, weight in term_rows], weights, atol=1e-3)


def test_job_writes_reloadable_model_ordered_predictions_and_reports(
    spark, awkward_dir, tmp_path
):
    labeled_path, test_path = (
        reviews_path(awkward_dir, role) for role in ("labeled", "test")
    )
    bases = ("nbsvm_word", "tfidf_char", "w2v")
    options = {
        "mode": "stack",
        "cv_folds": 2,
        "stack_models": bases,
        "vectors": VectorSettings(size=8, epochs=1),
    }
    result = classify(
        spark, labeled_path, test_path, artifacts=str(tmp_path), **options
    )

    with Path(tmp_path, "predictions.csv").open(newline="") as file:
        header, *rows = csv.reader(file)
    assert header == ["id", "sentiment"]
    expected = [
        (id_ or "", score)
        for _, id_, score in collect_sorted_rows(
            result.predictions.select("line_no", "id", "sentiment")
        )
    ]
    assert [(id_, float(score)) for id_, score in rows] == expected

    reloaded_result = predict_saved(
        spark, result.model_path, test_path, str(tmp_path / "again.csv")
    )
    assert_tables_equal(
        reloaded_result.predictions.toArrow(), result.predictions.toArrow()
    )

    invalid_lines = query_rows(
        awkward_dir,
        "SELECT line_no FROM labeled_reviews WHERE coalesce(sentiment, 2) NOT IN (0, 1)",
    )
    quarantined = spark.read.parquet(
        resolve_current_path(spark, f"{tmp_path}/quarantine/bad_labels")
    )
    assert collect_sorted_rows(quarantined.select("line_no")) == sorted(invalid_lines)
    assert result.report.value("bad_labels") == len(invalid_lines)
    assert len(result.report.values("fold_auc", MEAN_OF_BASES)) == 2
    assert (
        result.report.value("meta_intercept", COMBINED)
        == result.model.combiner.intercept
    )
    saved_report = spark.read.json(
        resolve_current_path(spark, f"{tmp_path}/reports/stack")
    )
    assert saved_report.count() == result.report.table(spark).count()


def test_job_respects_row_and_term_limits(spark, tiny_dir, tmp_path):
    labeled_path, test_path = (
        reviews_path(tiny_dir, role) for role in ("labeled", "test")
    )
    options = {
        "mode": "tfidf_word",
        "max_train_rows": 40,
        "max_test_rows": 3,
        "tfidf_max_terms": 25,
        "holdout_ratio": 0,
    }
    result = classify(
        spark, labeled_path, test_path, artifacts=str(tmp_path), **options
    )
    assert (
        collect_sorted_rows(result.predictions.select("line_no", "id"))
        == get_exact_models(tiny_dir).test_keys[:3]
    )
    assert result.model.bases["tfidf_word"].features.size == 25
    assert result.report.value("holdout_auc", "tfidf_word") is None


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({"mode": "forest"}, "unknown mode"),
        ({"mode": "stack"}, "two folds"),
        ({"mode": "stack", "cv_folds": 3, "stack_models": ()}, "one base"),
        (
            {"mode": "stack", "cv_folds": 3, "stack_models": ("svm_word", "forest")},
            "unknown base model 'forest'",
        ),
    ],
)
def test_invalid_settings_raise_on_construction(options, message):
    with pytest.raises(SettingsError, match=message):
        JobSettings(**options)


def test_custom_presets_can_be_stacked():
    custom_presets = {"plain_words": STANDALONE_PRESETS["tfidf_word"]}
    settings = JobSettings(
        mode="stack",
        cv_folds=2,
        stack_models=("plain_words", "svm_char"),
        own_presets=custom_presets,
    )
    assert settings.bases() == custom_presets | {"svm_char": PRESETS["svm_char"]}


def test_missing_input_path_or_column_raises(spark, tiny_dir, tmp_path):
    labeled_df = read_raw_reviews(spark, tiny_dir)
    for inputs, message in (
        ((labeled_df.drop("sentiment"),), "labeled input lacks .* sentiment"),
        ((labeled_df, labeled_df.drop("id")), "test input lacks .* id"),
        ((str(tmp_path / "absent.tsv"),), "does not exist"),
    ):
        with pytest.raises(InputError, match=message):
            classify(spark, *inputs, artifacts=str(tmp_path))
