"""An iterative solver for a :class:`Learner`'s objective, for callers that compute losses and gradients themselves."""

import math

import numpy as np

from textvane.functions.minimising import Preconditioner, minimise
from textvane.operators.linear import HINGE, Features, Learner, LinearModel


class ModelSolver:
    """Exposes candidate ``weights`` and an ``intercept`` to evaluate, and sets ``model`` when optimisation ends.

    It is initialised from the total and positive example counts, and from each column's sum and sum of squares. Like
    :meth:`Learner.solve`, it optimises over features that are mean-centred and scaled by their standard deviation.
    """

    def __init__(
        self,
        learner: Learner,
        features: Features,
        counts: np.ndarray,
        sums: np.ndarray,
        sum_squares: np.ndarray,
    ) -> None:
        self.learner = learner
        self.features = features
        self.model = None
        n, n_positive = map(round, counts)
        self.n_examples = n
        self._penalty = learner.penalty_for(n)
        self._mean = sums / n
        added_stddev = (
            learner.added_deviation(n, features.min_deviation(n, self._penalty)) or 1.0
        )
        self._deviation = np.sqrt(
            (np.maximum(0.0, sum_squares / n - self._mean**2) + added_stddev**2)
            * n
            / (n - 1)
        )
        log_odds = (
            0.0 if learner.loss == HINGE else math.log(n_positive / (n - n_positive))
        )
        initial_point = np.append(np.zeros(features.size), log_odds)
        self._curvature = None
        self._points = minimise(
            initial_point, learner.max_iter, learner.tolerance, self._divide
        )
        self._go_to(next(self._points))

    def advance(
        self, loss: float, intercept_gradient: float, gradient: np.ndarray
    ) -> None:
        """Advance one step, given the summed loss, intercept gradient and weight gradient at the current candidate."""
        n, weights = self.n_examples, self.weights
        gradient = (
            gradient - intercept_gradient * self._mean
        ) / n + self._penalty * weights
        objective = loss / n + self._penalty * (weights @ weights) / 2
        try:
            self._go_to(
                self._points.send(
                    (
                        objective,
                        np.append(gradient / self._deviation, intercept_gradient / n),
                    )
                )
            )
        except StopIteration as stop:
            point, iterations = stop.value
            self._go_to(point)
            self._curvature = None
            converged = self.learner.has_converged(iterations, n)
            self.model = LinearModel(
                self.features, self.weights, self.intercept, iterations, converged
            )

    @property
    def gains_from_curvature(self) -> bool:
        """Whether preconditioning helps: the loss is smooth, the penalty is weak and the fit runs to convergence."""
        return self.learner.loss != HINGE and self.learner.evenness(self.n_examples) < 1

    def steer_by(
        self, preconditioner: Preconditioner, intercept_curvature: float
    ) -> None:
        """Set the weight preconditioner and intercept curvature for subsequent steps."""
        self._curvature = preconditioner, intercept_curvature

    def _divide(self, gradient: np.ndarray) -> np.ndarray:
        if self._curvature is None:
            return gradient
        preconditioner, intercept_curvature = self._curvature
        weight_step = preconditioner(gradient[:-1] * self._deviation) * self._deviation
        return np.append(weight_step, gradient[-1] / intercept_curvature).astype(
            gradient.dtype
        )

    def _go_to(self, point: np.ndarray) -> None:
        self.weights = point[:-1] / self._deviation
        self.intercept = float(point[-1] - self.weights @ self._mean)


def compute_losses_and_gradients(
    margins: np.ndarray, signs: np.ndarray, is_hinge: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-example losses and margin gradients, with one row per fit. A sign of 0 marks a held-out example."""
    signed_margins = signs * margins
    is_hinge = is_hinge[:, None]
    losses = np.where(
        is_hinge,
        np.maximum(0.0, 1 - signed_margins),
        np.logaddexp(0.0, -signed_margins),
    ) * (signs != 0)
    return losses, -signs * np.where(
        is_hinge, signed_margins < 1, (1 - np.tanh(signed_margins / 2)) / 2
    )
