"""Tests that training keeps storage, shuffles and task memory bounded. Limits are lowered so that tests reach them."""

import time
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, unwrap_udt

from textvane.execution import create_small_df
from textvane.functions.arrays import from_matrix
from textvane.functions.ngrams import CHARS_3_5, WORD, WORDS_1_2, NgramRange
from textvane.functions.term_matrix import TermLookup, count_terms
from textvane.operators import linear, supplied, term_features
from textvane.operators.classifier import ModelInputs
from textvane.operators.linear import Learner
from textvane.operators.term_features import fit_term_features
from textvane.operators.vocabulary import TermBlock
from textvane.plans import training
from textvane.plans.settings import JobSettings, Preset
from textvane.queries.inputs import load_clean_examples


def make_two_fold_filters():
    return {fold: col("line_no") % 2 == fold - 1 for fold in (1, 2)}


def test_fits_run_sequentially_when_vectors_exceed_cache_budget(
    spark, tiny_dir, monkeypatch
):
    intervals, original_fit = [], Learner.fit

    def timed_fit(*args):
        start = time.monotonic()
        model = original_fit(*args)
        intervals.append((start, time.monotonic()))
        return model

    monkeypatch.setattr(Learner, "fit", timed_fit)
    monkeypatch.setattr(training, "CACHED_ENTRIES_PER_CORE", 1)
    training.train_bases(
        load_clean_examples(spark, tiny_dir),
        JobSettings(nb_max_iter=2).presets("nbsvm_word"),
        make_two_fold_filters(),
    )
    timestamps = [timestamp for interval in intervals for timestamp in interval]
    assert len(intervals) == 3 and timestamps == sorted(timestamps)


def test_packed_counts_use_five_bytes_per_entry_and_preserve_large_counts(spark):
    texts = [
        "",
        "good film",
        *("good " * n + "dull film" for n in (254, 255, 256, 70_000)),
        "unseen",
    ]
    rows = [(n, n % 2, text) for n, text in enumerate(texts)]
    examples = create_small_df(
        spark, rows, "line_no long, sentiment int, clean string"
    ).coalesce(2)
    features = fit_term_features(examples, [TermBlock(WORDS_1_2), TermBlock(CHARS_3_5)])
    prepared = ModelInputs(features.space).prepare(examples)
    packed_rows, direct_rows = (
        features.with_vectors(df, "vector").sort("line_no").collect()
        for df in (prepared, examples)
    )
    assert [row.vector for row in packed_rows] == [row.vector for row in direct_rows]
    assert (
        len(b"".join(packed_rows[2].term_counts))
        == 5 * len(packed_rows[2].vector.indices)
        > 0
    )


def test_supplied_learners_share_one_text_shuffle(spark, tiny_dir, monkeypatch, capsys):
    original_cached = supplied.cached
    monkeypatch.setattr(
        supplied, "cached", lambda df: df.explain() or original_cached(df)
    )
    presets = {
        f"bayes_{n}": Preset(NaiveBayes(smoothing=n), (TermBlock(WORDS_1_2),))
        for n in (1, 2)
    }
    models = training.train_bases(load_clean_examples(spark, tiny_dir), presets).models
    assert [model.model.getSmoothing() for model in models.values()] == [1, 2]
    _, plan = capsys.readouterr().out.split("== Physical Plan ==")
    after_shuffle, _, before_shuffle = plan.partition("Exchange")
    assert "term_vector" in after_shuffle and "Python" not in before_shuffle


def test_scaling_converges_to_same_model_faster_with_weak_regularization(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    scales = np.geomspace(1e-4, 0.05, 40)
    values = rng.standard_normal((2000, len(scales)))
    labels = values.mean(axis=1) * 8 + rng.logistic(size=len(values)) > 0
    df = create_small_df(
        spark,
        zip((values * scales).tolist(), map(int, labels)),
        "x array<double>, sentiment int",
    )
    vectors = df.select(array_to_vector("x").alias("features"), "sentiment")
    learner = Learner(penalty=1e-8, tolerance=1e-8)
    shape = (*values.shape, values.size, 0.05)
    scaled_model, scaled_iterations, _ = learner.solve(vectors, *shape)
    monkeypatch.setattr(linear, "_EVEN_PENALTY", learner.penalty)
    baseline_model, baseline_iterations, _ = learner.solve(vectors, *shape)
    assert scaled_iterations < baseline_iterations / 3
    np.testing.assert_allclose(
        *(
            model.coefficients.toArray() * scales
            for model in (scaled_model, baseline_model)
        ),
        atol=5e-3,
    )


def test_entries_per_partition_are_bounded(spark, tiny_dir, monkeypatch):
    partition_sizes = []
    original_solve = Learner.solve

    def solve_spy(learner, vectors, *shape):
        entries = F.sum(F.size(unwrap_udt("features")["indices"]))
        partition_sizes.extend(
            size
            for _, size in vectors.groupBy(spark_partition_id()).agg(entries).collect()
        )
        return original_solve(learner, vectors, *shape)

    examples = load_clean_examples(spark, tiny_dir).coalesce(1)
    presets = JobSettings(nb_max_iter=1).presets("nbsvm_char")
    monkeypatch.setattr(Learner, "solve", solve_spy)
    monkeypatch.setattr(linear, "MAX_ENTRIES_PER_PARTITION", 8000)
    training.train_bases(examples, presets)
    assert max(partition_sizes) < 2 * 8000 < sum(partition_sizes)


@pytest.mark.parametrize("compact", [False, True])
def test_large_count_batch_is_sliced_for_weighting(compact):
    term_ids = np.arange(1_000_000, dtype=np.int32).reshape(2000, 500)
    batch = pa.StructArray.from_arrays(
        [from_matrix(term_ids), from_matrix(term_ids % 300 + 1)], ["ids", "counts"]
    )
    slices = list(
        term_features._iter_count_slices(
            [term_features._pack_counts(batch) if compact else batch]
        )
    )
    assert pa.concat_arrays(slices).equals(batch) and max(map(len, slices)) < 300


def test_long_format_features_use_single_python_pass(
    spark, tiny_dir, monkeypatch, capsys
):
    monkeypatch.setattr(term_features, "_ROWS_PER_BATCH", 100)
    examples = load_clean_examples(spark, tiny_dir)
    features = fit_term_features(examples, [TermBlock(WORDS_1_2)])
    long_df = features.long_table(examples)
    long_df.explain()
    assert "ArrowEvalPython" not in capsys.readouterr().out
    assert long_df.distinct().count() == features.n_entries(examples.count())


def test_concurrent_fits_use_fewer_partitions_each(spark, tiny_dir, monkeypatch):
    def raise_partition_count(learner, df, *_):
        raise InterruptedError(df.rdd.getNumPartitions())

    monkeypatch.setattr(Learner, "fit", raise_partition_count)
    cores = spark.sparkContext.defaultParallelism
    presets = JobSettings().presets("tfidf_word", "svm_word")
    with pytest.raises(InterruptedError, match=f"^{-(-cores // 3)}$"):
        training.train_bases(
            load_clean_examples(spark, tiny_dir).repartition(cores),
            presets,
            make_two_fold_filters(),
        )


def test_large_text_batch_is_counted_in_half_megabyte_slices():
    texts = pa.array([" ".join(["good film"] * 100)] * 2000)
    vocabulary = pa.array(["film", "good film"])
    slices = list(term_features._count_batches([texts], [WORDS_1_2], [vocabulary]))
    assert (
        pa.concat_arrays(slices).to_pylist()
        == [{"ids": [0, 1], "counts": [100, 100]}] * 2000
    )
    assert max(map(len, slices)) < 530


@pytest.mark.parametrize(
    "size, n_partitions", [(200, 24), (200_000, 5), (10_000_000, 3)]
)
def test_supplied_learner_uses_fewer_bounded_partitions_for_wide_vectors(
    spark, size, n_partitions
):
    examples = spark.range(100).selectExpr(
        "id AS line_no", "id % 2 AS sentiment", "id AS _vector"
    )
    features = SimpleNamespace(
        size=size, n_entries=lambda n: 48_000_000, with_vectors=lambda df, name: df
    )
    with supplied.cache_training_vectors(examples, 100, features) as vectors_df:
        assert (vectors_df.rdd.getNumPartitions(), vectors_df.count()) == (
            n_partitions,
            100,
        )


def test_term_lookup_finds_terms_of_any_length_with_bounded_memory():
    texts = [
        "",
        "caf\u00e9",
        *("o" * n for n in range(1, 70)),
        *(f"pair {n} of words" for n in range(100_000)),
    ]
    terms = pa.array(texts)
    tracemalloc.start()
    lookup = TermLookup(terms)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 100 * len(terms)
    assert lookup.places(terms[1:]).tolist() == list(range(1, len(terms)))
    assert lookup.places(
        pa.array(["o" * 70, "pair", "oo\0", ""], pa.large_string())
    ).tolist() == [-1, -1, -1, 0]
    assert not len(lookup.places(terms[:0]))


def test_only_distinct_word_ngrams_are_materialized_as_strings(monkeypatch):
    concat_sizes = []
    original_join = pc.binary_join_element_wise
    monkeypatch.setattr(
        pc,
        "binary_join_element_wise",
        lambda *parts: concat_sizes.append(len(parts[0])) or original_join(*parts),
    )
    texts = pa.array(["very good a film", "", "good", "good film"] * 500)
    terms, _, columns, counts = count_terms(texts, NgramRange(WORD, 2, 4))
    assert Counter(terms.take(columns).to_pylist()) == {
        "very good": 500,
        "good film": 1000,
        "very good film": 500,
    }
    assert sum(concat_sizes) == 3 and set(counts) == {1}
