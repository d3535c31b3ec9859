"""Tests the array helpers against plain Python implementations on arbitrary text."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, create_labels_df
from textvane.execution import Scratch, create_small_df
from textvane.llm.documents import deduplicate_by_key
from textvane.llm.learning import fit_calibration, sample_labelled_documents
from textvane.llm.text_statistics import compute_text_counts, compute_text_statistics
from textvane.llm.words import split_words

TEXTS = st.lists(
    st.text("ab é😀#|\t\n\r\x0b\x0c\x1c\u00a0\x00", max_size=40), max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_splits_words_on_ascii_whitespace(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    expected = [brute_force.split_on_whitespace(text) for text in texts]
    assert words.counts().tolist() == list(map(len, expected))
    assert words.spaced().to_pylist() == [
        f"{word} ".encode() for row in expected for word in row
    ]


@given(TEXTS)
@settings(deadline=None)
def test_counts_are_exact_and_statistics_are_independent_of_batching(texts):
    batch = pa.array(texts, pa.string())
    assert list(zip(*compute_text_counts(batch, split_words(batch)).values())) == list(
        map(brute_force.quality_counts, texts)
    )
    for text, row in zip(texts, compute_text_statistics(batch)):
        assert np.isfinite(row).all() and np.array_equal(
            compute_text_statistics(pa.array([text]))[0], row
        )


def test_calibration_recovers_known_probabilities_and_stays_finite_when_separable():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(20_000, 1))
    labels = rng.random(20_000) < 1 / (1 + np.exp(1 - 3 * scores[:, 0]))
    calibration = fit_calibration(scores, labels, np.ones(20_000))
    np.testing.assert_allclose(
        [*calibration.slopes, calibration.intercept], [3, -1], atol=0.1
    )
    separable_scores = np.array([[-1.0], [1.0]])
    np.testing.assert_allclose(
        fit_calibration(separable_scores, np.array([0, 1]), np.ones(2))(
            separable_scores
        ),
        [1 / 3, 2 / 3],
        atol=1e-6,
    )


def test_sample_is_capped_per_class_and_reweighted(spark):
    docs = create_documents_df(
        spark,
        [(n, f"text {n}") for n in range(23)] + [(0, "a repeat"), (None, "no id")],
    )
    edge_case_labels = create_small_df(
        spark, [(0, 0), (None, 1), (99, 1)], "doc_id long, label int"
    )
    with Scratch(spark, "test") as scratch:
        sample = sample_labelled_documents(
            docs,
            create_labels_df(spark, [1] + [0] * 20 + [None, 7]).union(edge_case_labels),
            5,
            scratch,
        )
        rows = collect_sorted_rows(sample.rows.select("label", "weight", "text"))
    assert (sample.n_negative, sample.n_positive) == (20, 1)
    assert [row[:2] for row in rows] == [(0, 4.0)] * 5 + [(1, 1.0)] and rows[-1][
        2
    ] == "a repeat"


def test_deduplicate_by_key_keeps_minimum_text_per_id(spark):
    docs = create_documents_df(
        spark, [(1, "b"), (1, "a"), (2, None), (2, "c"), (None, "d"), (3, "e")]
    )
    assert collect_sorted_rows(
        deduplicate_by_key(docs, "doc_id", "text").select("doc_id", "text")
    ) == [(1, "a"), (2, None), (3, "e")]
