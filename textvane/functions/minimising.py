"""L-BFGS quasi-Newton optimisation (Nocedal and Wright 2006) with a caller-evaluated objective.

The optimiser is a generator that yields each point to evaluate and is sent the objective value and gradient. This
lets multiple optimisers share a single pass over the data.
"""

import math
from collections import deque
from collections.abc import Callable, Generator, Sequence
from typing import NamedTuple

import numpy as np

_HISTORY_SIZE = 10
# Improvement varies between iterations, so convergence is checked over a window, as in MLlib.
_CONVERGENCE_WINDOW = 20
_MAX_LINE_SEARCH_STEPS = 20
# Strong Wolfe constants: c1 (sufficient decrease) and c2 (curvature).
_LEAST_GAIN, _MOST_SLOPE = 1e-4, 0.9

# Applies an approximate inverse Hessian to a gradient. The approximation may change during optimisation.
Preconditioner = Callable[[np.ndarray], np.ndarray]


class _LineSearchPoint(NamedTuple):
    step: float
    value: float
    slope: float


def minimise(
    point: np.ndarray, max_iter: int, tolerance: float, precondition: Preconditioner
) -> Generator[np.ndarray, tuple, tuple]:
    """Iterate until the relative improvement or gradient norm is within tolerance. Return ``(point, iterations)``."""
    value, gradient = yield point
    history = deque(maxlen=_HISTORY_SIZE)
    recent_values = deque([math.inf], _CONVERGENCE_WINDOW)
    iterations = 0
    while (
        iterations < max_iter
        and min(recent_values[0] - value, np.linalg.norm(gradient)) > tolerance * value
    ):
        direction = _compute_search_direction(gradient, history, precondition)
        result = yield from _search_line(
            point, direction, _LineSearchPoint(0.0, value, gradient @ direction)
        )
        if result is None:
            if not history:
                break
            history.clear()
            continue
        step, value, new_gradient = result
        point_delta = step * direction
        grad_delta = new_gradient - gradient
        if (curvature := float(point_delta @ grad_delta)) > 0:
            history.append(
                (
                    point_delta.astype(np.float32),
                    grad_delta.astype(np.float32),
                    curvature,
                )
            )
        point = point + point_delta
        gradient = new_gradient
        iterations = iterations + 1
        recent_values.append(value)
    return point, iterations


def _compute_search_direction(
    gradient: np.ndarray,
    history: Sequence[tuple[np.ndarray, np.ndarray, float]],
    precondition: Preconditioner,
) -> np.ndarray:
    """Compute a descent direction using the L-BFGS two-loop recursion."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction = -gradient.astype(np.float32)
    alphas = []
    for point_delta, grad_delta, curvature in reversed(history):
        alphas.append(float(point_delta @ direction) / curvature)
        direction -= alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    direction = precondition(direction) * (
        curvature / float(grad_delta @ precondition(grad_delta))
    )
    for point_delta, grad_delta, curvature in history:
        direction += (
            alphas.pop() - float(grad_delta @ direction) / curvature
        ) * point_delta
    return direction.astype(np.float64)


def _search_line(
    point: np.ndarray, direction: np.ndarray, start: _LineSearchPoint
) -> Generator[np.ndarray, tuple, tuple | None]:
    """Return ``(step, value, gradient)`` for a strong Wolfe step, else the best sufficient-decrease step or None."""
    low, high, step, best = start, None, 1.0, None
    for _ in range(_MAX_LINE_SEARCH_STEPS if start.slope < 0 else 0):
        value, gradient = yield point + step * direction
        trial = _LineSearchPoint(step, value, gradient @ direction)
        if value > start.value + _LEAST_GAIN * step * start.slope or value >= low.value:
            high = trial
        else:
            best = step, value, gradient
            if abs(trial.slope) <= -_MOST_SLOPE * start.slope:
                break
            if trial.slope * (high.step - low.step if high else 1.0) >= 0:
                high = low
            low = trial
        step = _cubic_interpolate(*sorted([low, high])) if high else 1.5 * step
    return best


def _cubic_interpolate(left: _LineSearchPoint, right: _LineSearchPoint) -> float:
    """Return the minimiser of the cubic interpolating two trial points, clamped away from both endpoints."""
    width = right.step - left.step
    d1 = left.slope + right.slope - 3 * (right.value - left.value) / width
    d2 = math.sqrt(max(0.0, d1**2 - left.slope * right.slope))
    denominator = right.slope - left.slope + 2 * d2
    return right.step - width * (
        min(0.9, max(0.1, (right.slope + d2 - d1) / denominator))
        if denominator
        else 0.5
    )
