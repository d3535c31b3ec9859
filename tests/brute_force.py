"""Brute-force reference implementations used to validate the library's Spark results."""

import math
from collections import Counter

import numpy as np

from textvane.functions.ngrams import WORD, NgramRange
from textvane.operators.vocabulary import TFIDF


def count_ngrams(clean_text: str, ngram_range: NgramRange) -> Counter:
    lengths = range(ngram_range.shortest, ngram_range.longest + 1)
    if ngram_range.block == WORD:
        words = [word for word in clean_text.split() if len(word) > 1]
        return Counter(
            " ".join(words[i : i + n])
            for n in lengths
            for i in range(len(words) - n + 1)
        )
    padded = [f" {word} " for word in clean_text.split()]
    char_ngrams = Counter(
        word[i : i + n]
        for word in padded
        for n in lengths
        for i in range(len(word) - n + 1)
    )
    return char_ngrams + Counter(
        word for word in padded if len(word) < ngram_range.shortest
    )


def build_term_features(
    train_texts, labels, new_texts, blocks
) -> tuple[np.ndarray, np.ndarray]:
    """Return dense feature matrices for the training texts and the new texts."""
    matrices = []
    for block in blocks:
        counts = [
            count_ngrams(text, block.ngrams) for text in [*train_texts, *new_texts]
        ]
        total, df = Counter(), [Counter(), Counter()]
        for terms, label in zip(counts, labels, strict=False):
            total.update(terms if block.weighting == TFIDF else terms.keys())
            df[label].update(terms.keys())
        eligible = [
            term
            for term in total
            if block.min_df <= df[0][term] + df[1][term] <= block.max_df * len(labels)
        ]
        vocabulary = sorted(
            sorted(eligible, key=lambda term: (-total[term], term))[: block.max_terms]
        )
        term_index = {term: i for i, term in enumerate(vocabulary)}
        matrix = np.zeros((len(counts), len(vocabulary)))
        for row, terms in enumerate(counts):
            for term in terms.keys() & term_index.keys():
                matrix[row, term_index[term]] = (
                    1 + math.log(terms[term]) if block.weighting == TFIDF else 1
                )
        negative, positive = (
            np.array([doc_freq[term] for term in vocabulary]) for doc_freq in df
        )
        if block.weighting == TFIDF:
            matrix *= np.log((1 + len(labels)) / (1 + negative + positive)) + 1
            matrix /= np.maximum(
                np.sqrt(np.einsum("ij,ij->i", matrix, matrix)), 1e-300
            )[:, None]
        else:
            matrix *= np.log((positive + 1) / (negative + 1))
        matrices.append(matrix)
    return tuple(
        np.split(
            np.hstack(matrices) if len(matrices) > 1 else matrices[0], [len(labels)]
        )
    )


def sigmoid(margins):
    return 1 / (1 + np.exp(-np.clip(margins, -50, 50)))


def solve_logistic_primal(
    features: np.ndarray, labels: np.ndarray, c: float
) -> tuple[np.ndarray, float]:
    """Return the exact weights and intercept of an L2-regularised logistic regression."""
    duals, intercept = solve_logistic_dual(features @ features.T, labels, c)
    return features.T @ duals, intercept


def solve_logistic_dual(
    kernel: np.ndarray, labels: np.ndarray, c: float
) -> tuple[np.ndarray, float]:
    """Return the exact dual coefficients and intercept of a logistic regression, using damped Newton steps."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel)
    singular_values = np.sqrt(eigenvalues[eigenvalues > 1e-8])
    eigenvectors = eigenvectors[:, eigenvalues > 1e-8]
    design = np.c_[eigenvectors * singular_values, np.ones(len(labels))]
    ridge = np.r_[np.full(len(singular_values), 1 / c), 0]

    def objective(weights):
        return (
            np.logaddexp(0, (1 - 2 * labels) * (design @ weights)).sum()
            + ridge @ weights**2 / 2
        )

    solution = np.zeros(design.shape[1])
    for _ in range(100):
        p = sigmoid(design @ solution)
        hessian = (design.T * (p * (1 - p))) @ design + np.diag(ridge)
        step = np.linalg.solve(hessian, design.T @ (p - labels) + ridge * solution)
        while objective(solution - step) > objective(solution) + 1e-12:
            step /= 2
        solution -= step
        if np.abs(step).max() < 1e-9:
            break
    return eigenvectors @ (solution[:-1] / singular_values), solution[-1]


def solve_hinge_dual(kernel: np.ndarray, labels: np.ndarray, c: float) -> np.ndarray:
    """Return the dual coefficients of the exact hinge-loss solution, using sequential minimal optimisation (SMO)."""
    signs = 2.0 * labels - 1
    lower = np.minimum(signs * c, 0)
    upper = np.maximum(signs * c, 0)
    duals = np.zeros(len(labels))
    gradient = signs.copy()
    while True:
        i = np.where(duals < upper, gradient, -np.inf).argmax()
        j = np.where(duals > lower, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-3:
            return duals
        curvature = max(kernel[i, i] + kernel[j, j] - 2 * kernel[i, j], 1e-12)
        step = min(
            upper[i] - duals[i],
            duals[j] - lower[j],
            (gradient[i] - gradient[j]) / curvature,
        )
        duals[[i, j]] += step, -step
        gradient -= step * (kernel[i] - kernel[j])


def pairwise_auc(labels, scores) -> float | None:
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    positive = scores[labels == 1][:, None]
    negative = scores[labels == 0]
    if not positive.size or not negative.size:
        return None
    return float(((positive > negative) + (positive == negative) / 2).mean())


def rank_correlation(x, y) -> float:
    def compute_midranks(values):
        sorted_values = np.sort(values)
        return np.searchsorted(sorted_values, values, "left") + np.searchsorted(
            sorted_values, values, "right"
        )

    return float(np.corrcoef(compute_midranks(x), compute_midranks(y))[0, 1])
