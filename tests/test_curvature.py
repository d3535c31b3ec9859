"""Tests that Hessian preconditioning speeds up slow-converging fits without changing the optimum."""

from dataclasses import replace

import numpy as np
import pyarrow as pa

from tests.exact_models import PRESETS
from textvane.execution import create_small_df
from textvane.functions.curvature import (
    HessianApproximation,
    centred_gram_matrix,
    compute_gram_triangle,
)
from textvane.operators import joint_fits
from textvane.operators.linear import Learner
from textvane.plans.training import train_bases


def test_hessian_divide_solves_linear_system():
    rng = np.random.default_rng(0)
    columns = [[0], [0, 1, 2], [2, 4]]
    samples, (diagonal, factors, gradient) = (
        rng.random((600, 3)),
        rng.random((3, 6)) + 0.1,
    )
    gram = centred_gram_matrix(
        compute_gram_triangle(np.array_split(np.c_[samples, np.ones(600)], 7), 4), 4
    )
    np.testing.assert_allclose(gram, 599 * np.cov(samples.T), atol=0.01)
    projection = (
        np.array([np.isin(range(6), term_indices) for term_indices in columns])
        * factors
    )
    step = HessianApproximation(diagonal, gram, pa.array(columns), factors).divide(
        gradient, np.arange(6)
    )
    np.testing.assert_allclose(
        (np.diag(diagonal) + projection.T @ gram @ projection) @ step, gradient
    )


def newton_weights(features, labels, c):
    """Solve L2-regularized logistic regression by Newton's method and return the weights without the intercept."""
    features, penalty = np.c_[features, np.ones(len(features))], np.append(
        np.full(features.shape[1], 1 / c), 0.0
    )
    weights = np.zeros(len(penalty))
    for _ in range(15):
        p = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (p * (1 - p)) @ features + np.diag(penalty)
        weights -= np.linalg.solve(hessian, (p - labels) @ features + penalty * weights)
    return weights[:-1]


def test_preconditioning_halves_iterations_for_weakly_regularized_fit(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    words = np.array(
        ["".join(letters) for letters in rng.choice(list("abcdefghijklmnop"), (25, 6))]
    )
    word_indices = np.minimum(rng.zipf(1.5, (3000, 4)), len(words)) - 1
    labels = (
        rng.standard_normal(len(words))[word_indices].mean(axis=1)
        + rng.logistic(size=len(word_indices))
        > 0
    )
    rows = [
        (n, int(labels[n]), " ".join(words[indices]))
        for n, indices in enumerate(word_indices)
    ]
    examples_df = create_small_df(
        spark, rows, "line_no long, sentiment int, clean string"
    )
    presets = {"p": replace(PRESETS["tfidf_both"], learner=Learner(c=50.0))}
    baseline = train_bases(examples_df, presets).models["p"]
    monkeypatch.setattr(joint_fits, "MAX_VECTOR_ENTRIES", 0)
    monkeypatch.setattr(joint_fits, "_FEW_CHARACTER_ENTRIES", 0)
    preconditioned = train_bases(examples_df, presets).models["p"]
    assert (
        preconditioned.converged and preconditioned.iterations < baseline.iterations / 2
    )
    vector_rows = (
        preconditioned.features.with_vectors(examples_df, "vector")
        .sort("line_no")
        .collect()
    )
    exact_weights = newton_weights(
        np.array([row.vector.toArray() for row in vector_rows]), labels, 50.0
    )
    assert np.linalg.norm(
        preconditioned.weights - exact_weights
    ) < 0.001 * np.linalg.norm(exact_weights)
