"""Tests for joint fits, which share one compact cache of term counts. Size thresholds are lowered to trigger them."""

import pickle
from dataclasses import replace
from itertools import repeat

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.sql.functions import lit, pmod

from tests.comparing import collect_column
from tests.exact_models import PRESETS, assert_close_to_exact, get_exact_models
from textvane.execution import create_small_df
from textvane.operators import common_words, joint_fits
from textvane.operators.linear import Learner
from textvane.plans.settings import JobSettings, Preset
from textvane.plans.training import train_bases
from textvane.queries.inputs import load_clean_examples


@pytest.fixture
def passes(monkeypatch):
    """Force joint fitting for term models, and record the cached batch RDD and number of fits for each pass."""
    calls = []
    original_add_up = joint_fits._TrainingPasses.add_up

    def spy_add_up(self, visit, chosen):
        calls.append((self.lots, len(chosen)))
        return original_add_up(self, visit, chosen)

    monkeypatch.setattr(joint_fits, "MAX_VECTOR_ENTRIES", 0)
    monkeypatch.setattr(joint_fits._TrainingPasses, "add_up", spy_add_up)
    return calls


def make_fold_filters(n_folds):
    return {fold + 1: pmod("line_no", lit(n_folds)) == fold for fold in range(n_folds)}


def test_joint_fit_matches_exact_solution_without_feature_vectors(
    spark, awkward_dir, passes, monkeypatch
):
    monkeypatch.delattr(Learner, "solve")
    exact = get_exact_models(awkward_dir)
    preset = PRESETS["tfidf_both"]
    training = train_bases(
        load_clean_examples(spark, awkward_dir), {"p": preset}, make_fold_filters(2)
    )
    expected = exact.out_of_fold_scores(preset, exact.lines % 2)
    np.testing.assert_allclose(
        collect_column(training.scores, "line_no", "p"), expected, atol=1e-4
    )
    assert training.models["p"].converged


def test_term_indices_and_counts_do_not_overflow_16_bits(spark, passes, monkeypatch):
    words = [
        "".join(letters)
        for letters in np.random.default_rng(0).choice(list("abcdefghij"), (40_000, 8))
    ]
    texts = [" ".join(words[n % 4 :: 4]) for n in range(8)] + [
        "",
        "unseen",
        "good " * 70_000,
        "good dull",
        "dull",
    ]
    rows = [(n, n % 2, text) for n, text in enumerate(texts)]
    examples = create_small_df(spark, rows, "line_no long, sentiment int, clean string")
    presets = {"p": replace(PRESETS["tfidf_word"], learner=Learner(tolerance=1e-6))}
    joint_model = train_bases(examples, presets).models["p"]
    monkeypatch.undo()
    standalone_model = train_bases(examples, presets).models["p"]
    assert passes and joint_model.features.size > 2**16
    np.testing.assert_allclose(joint_model.weights, standalone_model.weights, atol=1e-5)


def test_joint_nbsvm_ranking_matches_exact_solution(spark, tiny_dir, passes):
    exact = get_exact_models(tiny_dir)
    presets = JobSettings().presets("nbsvm_both")
    training = train_bases(
        load_clean_examples(spark, tiny_dir),
        presets,
        {1: make_fold_filters(3)[1]},
        refit=False,
    )
    expected = exact.held_out_scores(PRESETS["nbsvm_both"], exact.lines % 3 == 0)
    assert_close_to_exact(
        PRESETS["nbsvm_both"],
        collect_column(training.scores, "line_no", "nbsvm_both"),
        expected,
    )
    assert passes and training.fold_models[1]["nbsvm_both"].iterations == 20


def test_training_passes_do_not_leak_shuffles_or_cache(
    spark, tiny_dir, passes, monkeypatch
):
    shuffle_counts = []
    original_advance = joint_fits._TrainingPasses.advance

    def spy_advance(*args):
        original_advance(*args)
        shuffle_counts.append(
            spark.sparkContext._jsc.sc()
            .env()
            .mapOutputTracker()
            .shuffleStatuses()
            .size()
        )

    monkeypatch.setattr(joint_fits._TrainingPasses, "advance", spy_advance)
    train_bases(
        load_clean_examples(spark, tiny_dir),
        JobSettings(nb_max_iter=3).presets("nbsvm_word"),
    )
    assert len(shuffle_counts) > 3 and max(shuffle_counts) == shuffle_counts[0]
    assert not any(batch_rdd.is_cached for batch_rdd, _ in passes)


def make_single_iteration_presets(*names):
    return {
        name: replace(PRESETS[name], learner=Learner(max_iter=1, stop_early=True))
        for name in names
    }


def test_all_folds_share_cache_and_training_passes(spark, tiny_dir, passes):
    train_bases(
        load_clean_examples(spark, tiny_dir),
        make_single_iteration_presets("tfidf_both"),
        make_fold_filters(5),
    )
    assert len({batch_rdd.id() for batch_rdd, _ in passes}) == 1
    assert [n_fits for _, n_fits in passes[:4]] == [6] * 4


def test_fits_over_weight_limit_run_sequentially_with_same_scores(
    spark, tiny_dir, passes, monkeypatch
):
    train_args = (
        load_clean_examples(spark, tiny_dir),
        make_single_iteration_presets("tfidf_both"),
        make_fold_filters(2),
    )
    joint_scores = train_bases(*train_args, refit=False).scores
    passes.clear()
    monkeypatch.setattr(joint_fits, "_WEIGHTS_AT_ONCE", 1)
    sequential_scores = train_bases(*train_args, refit=False).scores
    assert {n_fits for _, n_fits in passes} == {1}
    np.testing.assert_allclose(
        *(
            collect_column(df, "line_no", "tfidf_both")
            for df in (sequential_scores, joint_scores)
        ),
        atol=1e-6,
    )


def test_cache_uses_under_three_bytes_per_entry(spark, tiny_dir, passes):
    examples = load_clean_examples(spark, tiny_dir)
    (model,) = train_bases(
        examples, make_single_iteration_presets("tfidf_both"), make_fold_filters(2)
    ).models.values()
    batch_rdd, _ = passes[0]
    assert batch_rdd.map(pickle.dumps).map(len).sum() < 3 * model.features.n_entries(
        examples.count()
    )


def test_hinge_and_logistic_models_share_training_passes(spark, small_dir, passes):
    exact = get_exact_models(small_dir)
    presets = make_single_iteration_presets("tfidf_word") | JobSettings().presets(
        "svm_word"
    )
    scores = train_bases(
        load_clean_examples(spark, small_dir),
        presets,
        {1: make_fold_filters(5)[1]},
        refit=False,
    ).scores
    expected = exact.held_out_scores(PRESETS["svm_word"], exact.lines % 5 == 0)
    assert_close_to_exact(
        PRESETS["svm_word"], collect_column(scores, "line_no", "svm_word"), expected
    )
    assert passes[2][1] == 2


@pytest.mark.parametrize("text", ["", "good film " * 50], ids=["empty", "usual"])
def test_batch_size_is_bounded_for_unbounded_input(text):
    batch_texts, _ = next(joint_fits._to_column_batches(repeat((text, 1))))
    assert len(batch_texts) * (len(text) + 16) < 2**20


@pytest.mark.parametrize("name", ["tfidf_char", "nbsvm_char"])
def test_entries_per_partition_are_bounded(spark, small_dir, passes, monkeypatch, name):
    monkeypatch.setattr(joint_fits, "_ENTRIES_PER_TASK", 40_000)
    train_bases(
        load_clean_examples(spark, small_dir).coalesce(1),
        make_single_iteration_presets(name),
    )
    batch_rdd, _ = passes[0]
    sizes = [
        sum(len(terms) for terms, *_ in partition)
        for partition in batch_rdd.glom().collect()
    ]
    assert max(sizes) < 2 * 40_000 < sum(sizes) / 4


def test_custom_estimator_scores_are_unaffected_by_joint_fit(
    spark, tiny_dir, passes, monkeypatch
):
    bayes_presets = {"bayes": Preset(NaiveBayes(), PRESETS["tfidf_word"].blocks)}
    examples = load_clean_examples(spark, tiny_dir)
    folds = {1: make_fold_filters(3)[1]}
    combined_scores = train_bases(
        examples,
        make_single_iteration_presets("tfidf_word") | bayes_presets,
        folds,
        refit=False,
    ).scores
    monkeypatch.undo()
    standalone_scores = train_bases(examples, bayes_presets, folds, refit=False).scores
    assert passes and set(combined_scores.columns) == {
        *standalone_scores.columns,
        "tfidf_word",
    }
    np.testing.assert_allclose(
        *(
            collect_column(df, "line_no", "bayes")
            for df in (combined_scores, standalone_scores)
        )
    )


def fit_with_and_without_word_compression(examples, name, passes, monkeypatch):
    """Return the models and cached batches with and without common words replacing their character n-grams."""
    results = []
    presets = {
        name: replace(PRESETS[name], learner=Learner(max_iter=2, stop_early=True))
    }
    for compression_threshold in (0, 2**60):
        monkeypatch.setattr(joint_fits, "_FEW_CHARACTER_ENTRIES", compression_threshold)
        model = train_bases(examples, presets).models[name]
        results.append(
            (
                model,
                [joint_fits._PackedLot(*batch) for batch in passes[-1][0].collect()],
            )
        )
    return zip(*results, strict=True)


@pytest.mark.parametrize("name, max_words", [("tfidf_both", 2**16), ("nbsvm_both", 3)])
def test_word_compression_preserves_weights(
    spark, passes, monkeypatch, name, max_words
):
    words = ["a", "banana", "bandana", "nana", "good", "goods", "dull", "o" * 30]
    rng = np.random.default_rng(0)
    texts = [" ".join(rng.choice(words, n % 9)) for n in range(60)] + [
        "unseen",
        "good " * 70_000 + "goods",
    ]
    rows = [(n, n % 2, text) for n, text in enumerate(texts)]
    examples = create_small_df(spark, rows, "line_no long, sentiment int, clean string")
    monkeypatch.setattr(joint_fits, "_OCCURRENCES_PER_TASK", 0)
    monkeypatch.setattr(joint_fits, "_RARE", 20)
    monkeypatch.setattr(common_words, "_MAX_WORDS", max_words)
    (actual, expected), (batches, _) = fit_with_and_without_word_compression(
        examples, name, passes, monkeypatch
    )
    assert any(len(batch.words) for batch in batches)
    np.testing.assert_allclose(actual.weights, expected.weights, atol=1e-5)


def test_sequential_fits_reuse_cached_term_counts(spark, tiny_dir, passes, monkeypatch):
    monkeypatch.setattr(joint_fits, "_WEIGHTS_AT_ONCE", 1)
    train_bases(
        load_clean_examples(spark, tiny_dir),
        make_single_iteration_presets("tfidf_both"),
        make_fold_filters(2),
        refit=False,
    )
    assert len({batch_rdd.id() for batch_rdd, _ in passes}) == 1 and {
        n_fits for _, n_fits in passes
    } == {1}


@pytest.mark.parametrize(
    "n_fits, most, sizes", [(6, 4, [4, 2]), (6, 5, [4, 2]), (6, 3, [3, 3]), (5, 8, [5])]
)
def test_batch_fits_limits_unpaired_fits(n_fits, most, sizes):
    batches = joint_fits._batch_fits(range(n_fits), most)
    assert [len(batch) for batch in batches] == sizes and [
        n for batch in batches for n in batch
    ] == list(range(n_fits))


def test_word_compression_halves_lookups_per_pass(
    spark, small_dir, passes, monkeypatch
):
    monkeypatch.setattr(joint_fits, "_OCCURRENCES_PER_TASK", 0)
    _, caches = fit_with_and_without_word_compression(
        load_clean_examples(spark, small_dir), "tfidf_both", passes, monkeypatch
    )
    compressed_lookups, uncompressed_lookups = (
        sum(len(batch.terms) + len(batch.words) for batch in batches)
        for batches in caches
    )
    assert compressed_lookups < uncompressed_lookups / 2


@pytest.mark.parametrize("name", ["tfidf_char", "nbsvm_char"])
def test_word_compression_halves_cache_size(
    spark, small_dir, passes, monkeypatch, name
):
    monkeypatch.setattr(joint_fits, "_OCCURRENCES_PER_TASK", 0)
    models, caches = fit_with_and_without_word_compression(
        load_clean_examples(spark, small_dir), name, passes, monkeypatch
    )
    compressed_bytes, uncompressed_bytes = (
        sum(array.nbytes for batch in batches for array in batch) for batches in caches
    )
    assert compressed_bytes < uncompressed_bytes / 2
    np.testing.assert_allclose(*(model.weights for model in models), atol=1e-5)


def test_long_texts_with_few_terms_are_partitioned_by_byte_size(
    spark, passes, monkeypatch
):
    monkeypatch.setattr(joint_fits, "_TEXT_BYTES_PER_TASK", 50_000)
    examples = spark.range(
        20 * spark.sparkContext.defaultParallelism, numPartitions=1
    ).selectExpr(
        "id AS line_no",
        "int(id % 2) AS sentiment",
        "trim(repeat(IF(id % 2 = 1, 'good ', 'dull '), 1000)) AS clean",
    )
    train_bases(examples, make_single_iteration_presets("tfidf_char"))
    batch_rdd, _ = passes[0]
    n_texts = [
        sum(joint_fits._PackedLot(*batch).signs.size for batch in partition)
        for partition in batch_rdd.glom().collect()
    ]
    assert max(n_texts) <= 10 and sum(n_texts) == examples.count()


def test_gradient_aggregation_input_per_task_is_bounded(
    spark, tiny_dir, passes, monkeypatch
):
    partition_sizes = []
    original_summed = joint_fits._summed

    def spy_summed(gradient_chunks, n_tasks):
        partition_sizes.append(
            gradient_chunks.mapValues(np.size)
            .partitionBy(n_tasks)
            .values()
            .glom()
            .map(sum)
            .collect()
        )
        return original_summed(gradient_chunks, n_tasks)

    monkeypatch.setattr(joint_fits, "_summed", spy_summed)
    monkeypatch.setattr(joint_fits, "_SUMMANDS_PER_TASK", 1000)
    (model,) = train_bases(
        load_clean_examples(spark, tiny_dir),
        make_single_iteration_presets("nbsvm_char"),
    ).models.values()
    assert max(map(max, partition_sizes)) < 1.1 * model.features.size
