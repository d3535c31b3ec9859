"""Tests for exact AUC, the blend weight search, and the error bounds of approximate operators."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import array_repeat, col, explode, lit

from tests.brute_force import pairwise_auc
from tests.comparing import collect_sorted_rows, query_rows
from textvane.execution import create_small_df
from textvane.functions.ngrams import CHARS_3_4, WORDS_1_2
from textvane.operators.auc import approximate_auc, overall_auc, roc_auc
from textvane.operators.ensembles import ALPHAS, fit_greedy_blend, search_alpha
from textvane.operators.sketches import find_frequent_terms, estimate_vocabulary_sizes
from textvane.queries import (
    blends,
    blends_sql,
    evaluation,
    evaluation_sql,
    terms,
    terms_sql,
)


@pytest.fixture(scope="module")
def hard_scores():
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 6000)
    signal = rng.normal(labels, 1.5)
    return labels, {
        "smooth": signal,
        "tied": np.round(signal),
        "constant": 0 * signal,
        "at_the_ends": 1 / (1 + np.exp(-40 * signal)),
        "crowded": 0.5 + 1e-13 * signal,
    }


def create_scores_df(spark, labels, models):
    tables = (
        pa.table({"model": pa.repeat(name, len(p)), "sentiment": labels, "p": p})
        for name, p in models.items()
    )
    return spark.createDataFrame(pa.concat_tables(tables))


def all_term_counts_sql(max_word_n, max_char_n):
    corpus_filters = (f"corpus = '{name}'" for name in ("labeled", "test", "unlabeled"))
    return " UNION ALL ".join(
        terms_sql.term_counts(predicate, max_word_n, max_char_n)
        for predicate in corpus_filters
    )


def test_auc_matches_pairwise_reference(spark, hard_scores, many_partitions):
    labels, models = hard_scores
    for name, n_positive, n_negative, auc in roc_auc(
        create_scores_df(spark, labels, models), ["model"]
    ).collect():
        assert (n_positive, n_negative) == (labels.sum(), 6000 - labels.sum())
        assert auc == pytest.approx(pairwise_auc(labels, models[name]), abs=1e-12)


def test_auc_matches_mllib(spark, hard_scores):
    labels, models = hard_scores
    # Adding 0.0 normalizes negative zeros, which MLlib ranks below 0.0.
    scores_df = create_scores_df(spark, labels, {"tied": models["tied"] + 0.0})
    exact_evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="p", labelCol="sentiment", numBins=0
    )
    assert overall_auc(scores_df) == pytest.approx(exact_evaluator.evaluate(scores_df))


def test_auc_ignores_invalid_rows(spark):
    rows = [
        (0, 0.1),
        (0, 0.4),
        (1, 0.4),
        (1, 0.8),
        (1, None),
        (0, float("nan")),
        (0, float("inf")),
        (2, 0.9),
        (None, 0.0),
    ]
    scores_df = create_small_df(spark, rows, "sentiment int, p double")
    assert collect_sorted_rows(roc_auc(scores_df)) == [(2, 2, 0.875)]
    assert collect_sorted_rows(roc_auc(scores_df.filter("sentiment = 1"))) == [
        (2, 0, None)
    ]
    assert collect_sorted_rows(roc_auc(scores_df.limit(0))) == [(0, 0, None)]


def test_alpha_search_breaks_ties_by_lowest_weight(spark):
    scores_df = create_small_df(
        spark, [(0, 0.1, 0.7), (1, 0.9, 0.3)], "sentiment int, a double, b double"
    )
    assert ALPHAS[
        search_alpha(scores_df, col("a"), col("b")).best_step
    ] == pytest.approx(0.35)
    assert search_alpha(scores_df, col("a"), col("a")).best_step == 0
    assert search_alpha(scores_df.limit(0), col("a"), col("b")).best_step is None
    assert not list(fit_greedy_blend(scores_df.filter("sentiment = 1"), ["a", "b"]))


def test_approx_auc_is_within_error_bound_for_tied_and_clustered_scores(
    spark, hard_scores
):
    labels, models = hard_scores
    repeated_df = create_scores_df(spark, labels, models).withColumn(
        "copy", explode(array_repeat(lit(0), 30))
    )
    for name, _, _, auc in approximate_auc(repeated_df, ["model"]).collect():
        assert auc == pytest.approx(pairwise_auc(labels, models[name]), abs=0.0012)


def test_approx_auc_query_is_within_error_bound(spark, data_dir):
    exact = sorted(query_rows(data_dir, evaluation_sql.ROC_AUC))
    assert collect_sorted_rows(evaluation.approx_roc_auc(spark, data_dir)) == [
        pytest.approx(row, abs=0.0012) for row in exact
    ]


def test_approx_percentiles_are_monotonic_and_within_error_bound(spark, data_dir):
    bounds_sql = f"""
        SELECT file_name, line_no, min(percentile) OVER ties, max(percentile) OVER ties
        FROM ({blends_sql.RANK_PERCENTILE}) JOIN submission_rows USING (file_name, line_no)
        WINDOW ties AS (PARTITION BY file_name, coalesce(sentiment, 'nan'::DOUBLE))"""
    bounds = {
        (name, line_no): (low, high)
        for name, line_no, low, high in query_rows(data_dir, bounds_sql)
    }
    requests_sql = f"""
        SELECT request_id, inputs, shares
        FROM blend_requests JOIN ({blends_sql.CHECK_BLEND_REQUESTS}) USING (request_id)"""
    requests = {
        request_id: rest for request_id, *rest in query_rows(data_dir, requests_sql)
    }

    rows = collect_sorted_rows(blends.approx_rank_blend(spark, data_dir))
    pairs_by_file = defaultdict(set)
    assert [row[:3] for row in rows] == sorted(
        row[:3] for row in query_rows(data_dir, blends_sql.BLEND_FILES_RANK_MEAN)
    )
    for request_id, line_no, _, percentiles, blended in rows:
        inputs, weights = requests[request_id]
        assert blended == pytest.approx(np.dot(weights, percentiles))
        for name, percentile in zip(inputs, percentiles, strict=True):
            low, high = bounds[name, line_no]
            assert max(low - 0.002, 0) <= percentile <= min(high + 0.002, 1)
            pairs_by_file[name].add((low, percentile))
    for pairs in pairs_by_file.values():
        exact, estimated = np.array(sorted(pairs)).T
        assert (np.diff(exact) > 0).all() and (np.diff(estimated) >= 0).all()


def test_approx_vocabulary_sizes_are_within_error_bound(spark, data_dir):
    exact = query_rows(
        data_dir,
        f"SELECT block, n, sum(tf), count(DISTINCT term) FROM ({all_term_counts_sql(3, 6)}) GROUP BY ALL",
    )
    expected = [(*row[:3], pytest.approx(row[3], rel=0.03)) for row in sorted(exact)]
    assert (
        collect_sorted_rows(terms.approx_vocabulary_size(spark, data_dir)) == expected
    )


def test_approx_frequent_terms_includes_all_frequent_and_no_rare_terms(spark, data_dir):
    exact = dict(
        query_rows(
            data_dir,
            f"SELECT term, sum(tf) FROM ({all_term_counts_sql(2, 0)}) GROUP BY term",
        )
    )
    total = sum(exact.values())
    rows = collect_sorted_rows(terms.approx_frequent_terms(spark, data_dir))
    assert {term for term, count in exact.items() if count >= 0.0002 * total} <= {
        row[0] for row in rows
    }
    for term, estimate, reported_total in rows:
        assert reported_total == total
        assert exact[term] >= 0.0001 * total
        assert exact[term] - 0.00005 * total <= estimate <= exact[term]


def test_sketches_handle_empty_text(spark):
    texts_df = create_small_df(spark, [("",)], "clean string")
    assert find_frequent_terms(texts_df, WORDS_1_2).isEmpty()
    assert collect_sorted_rows(estimate_vocabulary_sizes(texts_df, [CHARS_3_4])) == [
        ("char", 3, 0, 0),
        ("char", 4, 0, 0),
    ]


def test_auc_accumulates_negative_counts_per_group_across_arrow_batches(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = np.random.default_rng(3)
    groups = {
        name: (rng.integers(0, 2, 60), rng.integers(0, 40, 60) / 40)
        for name in (None, "a", "b")
    }
    rows = [
        (name, int(label), p)
        for name, columns in groups.items()
        for label, p in zip(*columns, strict=True)
    ]
    auc_df = roc_auc(
        create_small_df(spark, rows, "model string, sentiment int, p double"), ["model"]
    )
    assert dict(auc_df.select("model", "auc").collect()) == pytest.approx(
        {k: pairwise_auc(*v) for k, v in groups.items()}
    )
