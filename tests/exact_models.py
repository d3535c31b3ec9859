"""Reference scores from exactly solved models on a test dataset, computed without Spark."""

from functools import cache

import numpy as np

from tests import brute_force
from tests.comparing import query_rows
from textvane.functions.ngrams import NgramRange
from textvane.operators.linear import HINGE, Learner
from textvane.operators.vocabulary import TermBlock
from textvane.plans.settings import Preset
from textvane.queries.text_sql import LABELED_AND_TEST_WORDS


def make_preset(loss, weighting, words=None, characters=None, **hyperparams) -> Preset:
    """Build a preset from its documented values, which are hard-coded here to stay independent of the library."""
    ranges = (
        NgramRange(block, *lengths)
        for block, lengths in (("word", words), ("char", characters))
        if lengths
    )
    return Preset(
        Learner(loss, **hyperparams),
        tuple(TermBlock(r, weighting, 200_000, 2, 0.95) for r in ranges),
    )


PRESETS = {
    "tfidf_word": make_preset("logistic", "tfidf", (1, 2), c=4),
    "tfidf_char": make_preset("logistic", "tfidf", None, (3, 5), c=4),
    "tfidf_both": make_preset("logistic", "tfidf", (1, 2), (3, 5), c=4),
    "tfidf_word13": make_preset("logistic", "tfidf", (1, 3), c=4),
    "tfidf_char36": make_preset("logistic", "tfidf", None, (3, 6), c=4),
    "tfidf_both_c2": make_preset("logistic", "tfidf", (1, 2), (3, 5), c=2),
    "tfidf_both_c8": make_preset("logistic", "tfidf", (1, 2), (3, 5), c=8),
    "svm_word": make_preset(
        "hinge", "tfidf", (1, 2), penalty=1e-5, max_iter=30, stop_early=True
    ),
    "svm_char": make_preset(
        "hinge", "tfidf", None, (3, 6), penalty=1e-5, max_iter=30, stop_early=True
    ),
    "svm_both": make_preset(
        "hinge", "tfidf", (1, 2), (3, 6), penalty=1e-5, max_iter=30, stop_early=True
    ),
    "nbsvm_word": make_preset(
        "logistic", "nb", (1, 2), penalty=1e-5, max_iter=20, stop_early=True
    ),
    "nbsvm_char": make_preset(
        "logistic", "nb", None, (3, 4), penalty=1e-5, max_iter=20, stop_early=True
    ),
    "nbsvm_both": make_preset(
        "logistic", "nb", (1, 2), (3, 4), penalty=1e-5, max_iter=20, stop_early=True
    ),
    "w2v": make_preset("logistic", None, c=1),
}
STANDALONE_PRESETS = {
    "tfidf_word": make_preset("logistic", "tfidf", (1, 2), c=1),
    "tfidf_char": make_preset("logistic", "tfidf", None, (3, 5), c=1),
    "tfidf_both": make_preset("logistic", "tfidf", (1, 2), (3, 5), c=1),
}
CONVERGED_NB_PRESET = make_preset("logistic", "nb", (1, 2), (3, 4), c=4)
DEFAULT_STACK = (
    "tfidf_both_c2",
    "tfidf_both_c8",
    "tfidf_word13",
    "tfidf_char36",
    "nbsvm_both",
)


class ExactModels:
    """Reference scorer for a dataset's labeled examples and test reviews, ordered by line number."""

    def __init__(self, data_dir: str) -> None:
        rows = query_rows(data_dir, f"FROM {LABELED_AND_TEST_WORDS} ORDER BY line_no")
        examples = [row for row in rows if row[0] == "labeled" and row[3] in (0, 1)]
        self.lines = np.array([row[1] for row in examples])
        self.labels = np.array([row[3] for row in examples])
        self.texts = np.array([" ".join(row[4]) for row in examples], object)
        self.test_keys = [row[1:3] for row in rows if row[0] == "test"]
        self.test_texts = [" ".join(row[4]) for row in rows if row[0] == "test"]

    def test_scores(self, preset: Preset) -> np.ndarray:
        """Fit on all labeled examples and score the test reviews."""
        return scores(preset, self.texts, self.labels, self.test_texts)

    def held_out_scores(self, preset: Preset, held_out: np.ndarray) -> np.ndarray:
        """Score the held-out examples with a model fitted on the remaining examples."""
        return scores(
            preset, self.texts[~held_out], self.labels[~held_out], self.texts[held_out]
        )

    def out_of_fold_scores(self, preset: Preset, folds: np.ndarray) -> np.ndarray:
        """Score each example with a model fitted on the other folds."""
        oof_scores = np.zeros(len(folds))
        for fold in np.unique(folds):
            oof_scores[folds == fold] = self.held_out_scores(preset, folds == fold)
        return oof_scores


get_exact_models = cache(ExactModels)


@cache
def compute_block_kernels(
    block: TermBlock, texts: tuple, labels: tuple, new_texts: tuple
) -> tuple:
    """Return a block's training Gram matrix, the linear kernel between new and training rows, and the feature count."""
    x_train, x_new = brute_force.build_term_features(texts, labels, new_texts, [block])
    return x_train @ x_train.T, x_new @ x_train.T, x_train.shape[1]


def products(preset: Preset, texts, labels, new_texts) -> list:
    """Sum the kernel matrices and feature counts over all blocks of a preset."""
    kernels = (
        compute_block_kernels(block, tuple(texts), tuple(labels), tuple(new_texts))
        for block in preset.blocks
    )
    return [sum(parts) for parts in zip(*kernels, strict=True)]


def scores(preset: Preset, texts, labels, new_texts) -> np.ndarray:
    """Fit on ``texts`` and return probabilities for ``new_texts`` (for hinge loss, margins without the intercept)."""
    kernel, cross_kernel, _ = products(preset, texts, labels, new_texts)
    learner = preset.learner
    c = 1 / (learner.penalty * len(labels)) if learner.penalty else learner.c
    if learner.loss == HINGE:
        return cross_kernel @ brute_force.solve_hinge_dual(kernel, labels, c)
    duals, intercept = brute_force.solve_logistic_dual(kernel, labels, c)
    return brute_force.sigmoid(cross_kernel @ duals + intercept)


def assert_close_to_exact(
    preset: Preset, actual: np.ndarray, expected: np.ndarray
) -> None:
    """Assert that scores match the reference; early-stopped models only need a high rank correlation."""
    if preset.learner.penalty:
        assert brute_force.rank_correlation(actual, expected) > 0.85
    else:
        np.testing.assert_allclose(actual, expected, atol=2e-3)
