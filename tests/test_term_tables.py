"""Tests for vocabularies and weights too large for one machine. Limits are lowered to force the distributed path."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col, spark_partition_id, unwrap_udt

from tests import brute_force
from tests.comparing import assert_tables_equal, collect_column, collect_sorted_rows
from tests.exact_models import PRESETS, assert_close_to_exact, get_exact_models
from textvane.functions.ngrams import CHARS_3_4, WORDS_1_2, WORDS_1_3
from textvane.operators import term_tables
from textvane.operators.corpus import clean_reviews
from textvane.operators.linear import Learner
from textvane.operators.lookups import join_lookup_table
from textvane.operators.term_features import TermFeatures
from textvane.operators.term_tables import TableModel, fit_terms
from textvane.operators.vocabulary import TermBlock, Vocabularies
from textvane.plans.classify import classify, predict_saved
from textvane.plans.settings import JobSettings, Preset
from textvane.plans.training import train_bases
from textvane.queries import jobs
from textvane.queries.inputs import load_clean_examples, reviews, reviews_path
from textvane.sources.model_store import load_saved_weights


@pytest.fixture
def fetched(spark, monkeypatch):
    """Record the row count of every result collected to the driver."""
    row_counts, df_class = [], type(spark.range(1))

    def record_row_count(action):
        def wrapper(df):
            row_counts.append(len(result := action(df)))
            return result

        return wrapper

    for name in ("collect", "toArrow", "toPandas"):
        monkeypatch.setattr(df_class, name, record_row_count(getattr(df_class, name)))
    return row_counts


@pytest.mark.parametrize("weighting", ["tfidf", "nb"])
def test_joined_features_match_broadcast_features(
    spark, awkward_dir, many_partitions, weighting
):
    blocks = [
        TermBlock(WORDS_1_3, weighting, None),
        TermBlock(CHARS_3_4, weighting, 500),
    ]
    vocabularies = Vocabularies(load_clean_examples(spark, awkward_dir), blocks)
    broadcast = fit_terms(vocabularies).features(blocks)
    assert isinstance(
        fit_terms(vocabularies, broadcast.size).features(blocks), TermFeatures
    )
    joined = fit_terms(vocabularies, broadcast.size - 1).features(blocks)
    assert_tables_equal(joined.terms.toArrow(), broadcast.table().toArrow())

    def collect_vectors(features):
        df = features.with_vectors(
            clean_reviews(reviews(spark, awkward_dir, "test")), "vector"
        )
        return (
            df.withColumn("vector", unwrap_udt("vector"))
            .select("line_no", "vector.*")
            .toArrow()
        )

    assert_tables_equal(collect_vectors(joined), collect_vectors(broadcast))


def test_uncapped_job_keeps_all_eligible_terms_without_collecting_them(
    spark, awkward_dir, fetched
):
    result = jobs.submit_full_vocabulary(spark, awkward_dir)
    max_collected_rows = max(fetched)
    exact = get_exact_models(awkward_dir)
    block = TermBlock(WORDS_1_3, "tfidf", None)
    train, test = brute_force.build_term_features(
        exact.texts, exact.labels, exact.test_texts, [block]
    )
    assert max_collected_rows < 100 < train.shape[1] / 5

    rows = sorted(result.collect())
    assert [row[:3] for row in rows] == [
        (*key, train.shape[1]) for key in exact.test_keys
    ]
    assert [row.indices for row in rows] == [
        np.flatnonzero(values).tolist() for values in test
    ]
    assert [] in [row.vals for row in rows]
    np.testing.assert_allclose(
        np.concatenate([row.vals for row in rows]), test[test != 0]
    )
    weights, intercept = brute_force.solve_logistic_primal(train, exact.labels, 4.0)
    expected = brute_force.sigmoid(test @ weights + intercept)
    np.testing.assert_allclose([row.sentiment for row in rows], expected, atol=2e-3)


def test_table_backed_job_validates_saves_and_scores_like_broadcast_job(
    spark, tiny_dir, tmp_path
):
    labeled, test = (reviews_path(tiny_dir, role) for role in ("labeled", "test"))
    options = {"mode": "tfidf_word", "tfidf_max_terms": 400}
    broadcast = classify(
        spark, labeled, test, artifacts=f"{tmp_path}/shared", **options
    )
    joined = classify(
        spark,
        labeled,
        test,
        artifacts=f"{tmp_path}/joined",
        max_shared_terms=10,
        **options,
    )
    assert isinstance(joined.model.bases["tfidf_word"], TableModel)
    np.testing.assert_allclose(
        collect_sorted_rows(joined.validation),
        collect_sorted_rows(broadcast.validation),
        atol=1e-6,
    )

    reloaded = predict_saved(spark, joined.model_path, test, f"{tmp_path}/again.csv")
    for result in (joined, reloaded):
        scores = (
            collect_column(job.predictions, "line_no", "sentiment")
            for job in (result, broadcast)
        )
        np.testing.assert_allclose(*scores, atol=1e-6)
    assert_tables_equal(
        *(
            load_saved_weights(spark, job.model_path).drop("weight").toArrow()
            for job in (joined, broadcast)
        )
    )


@pytest.fixture
def passes(monkeypatch):
    """Record one entry each time texts are tokenized for a join."""
    calls = []
    original_long_counts = term_tables._long_counts
    monkeypatch.setattr(
        term_tables,
        "_long_counts",
        lambda *args: calls.append(args) or original_long_counts(*args),
    )
    return calls


def test_ensemble_base_models_are_scored_with_one_join_per_model_type(
    spark, awkward_dir, passes
):
    nb_blocks = TermBlock(WORDS_1_2, "nb", 300), TermBlock(CHARS_3_4, "nb", 300)
    presets = JobSettings(tfidf_max_terms=300).presets(
        "tfidf_both", "tfidf_word13", "tfidf_char36"
    )
    presets["ratios"] = Preset(presets["tfidf_both"].learner, nb_blocks)
    presets["ridge"] = Preset(
        LinearRegression(regParam=1.0, solver="normal"), nb_blocks
    )
    presets["bayes"] = Preset(NaiveBayes(), (TermBlock(WORDS_1_3, "tfidf", None),))
    examples = load_clean_examples(spark, awkward_dir)
    texts = clean_reviews(reviews(spark, awkward_dir, "test"))
    runs = train_bases(examples, presets, max_shared_terms=0), train_bases(
        examples, presets
    )
    passes.clear()
    joined, broadcast = (run.inputs.scores(texts, run.models) for run in runs)
    assert len(passes) == 2 and joined.columns == broadcast.columns
    np.testing.assert_allclose(
        *(
            collect_sorted_rows(df.select("line_no", *presets))
            for df in (joined, broadcast)
        ),
        atol=1e-4,
    )


def test_folds_and_models_share_one_join_with_separate_features(
    spark, awkward_dir, passes
):
    nb_blocks = TermBlock(WORDS_1_2, "nb", 300), TermBlock(CHARS_3_4, "nb", 300)
    presets = {
        "words": Preset(NaiveBayes(), (TermBlock(WORDS_1_3, "tfidf", None),)),
        "ratios": Preset(LinearRegression(regParam=1.0, solver="normal"), nb_blocks),
    }
    examples = load_clean_examples(spark, awkward_dir)
    folds = {fold: col("line_no") % 2 == fold - 1 for fold in (1, 2)}
    joined = train_bases(
        examples, presets, folds, refit=False, max_shared_terms=0
    ).scores
    assert len(passes) == 1
    assert_tables_equal(
        joined.toArrow(),
        train_bases(examples, presets, folds, refit=False).scores.toArrow(),
    )


def test_table_backed_weights_converge_to_exact_solution(
    spark, tiny_dir, fetched, monkeypatch, configure
):
    configure("spark.sql.shuffle.partitions", "2")
    monkeypatch.delattr(Learner, "solve")
    presets = JobSettings(svm_max_iter=12).presets("tfidf_word13", "svm_word")
    training = train_bases(
        load_clean_examples(spark, tiny_dir),
        presets,
        max_shared_terms=0,
        max_shared_weights=0,
    )
    assert training.models["tfidf_word13"].converged and max(fetched) < 100
    scores = training.inputs.scores(
        clean_reviews(reviews(spark, tiny_dir, "test")), training.models
    )
    for name in presets:
        exact = get_exact_models(tiny_dir).test_scores(PRESETS[name])
        assert_close_to_exact(
            PRESETS[name], collect_column(scores, "line_no", name), exact
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_join_key_is_spread_across_partitions(
    spark, many_partitions, configure, how
):
    configure("spark.sql.shuffle.partitions", "16")
    skewed_df = spark.range(30_000, numPartitions=16).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 5000) AS key"
    )
    lookup_df = skewed_df.groupBy("key").count().where("key < 4000")
    joined_df = join_lookup_table(
        skewed_df, lookup_df, ["key"], "count", how=how, max_hot_keys=10
    )
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row[:-1] for row in rows) == sorted(
        map(tuple, skewed_df.join(lookup_df, "key", how).collect())
    )
    assert max(Counter(row.task for row in rows).values()) < 2000
