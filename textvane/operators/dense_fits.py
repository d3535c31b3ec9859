"""Joint training of linear models on large dense datasets, directly from the untransformed rows.

Each fit's features are an affine transform of the same array, so the transform is applied to its weights and gradient
instead of to every row. No fit needs its own copy of the data, and all fits share each pass.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from textvane.execution import broadcast_value
from textvane.functions.arrays import to_matrix
from textvane.operators.array_sums import sum_over_partitions
from textvane.operators.joint_fits import FitSpec, membership_columns
from textvane.operators.linear import HINGE, LinearModel
from textvane.operators.model_search import ModelSolver, compute_losses_and_gradients


def fit_dense_jointly(
    examples: DataFrame, fits: Sequence[FitSpec]
) -> list[LinearModel]:
    """Train one model per fit on dense features. The caller should cache ``examples``, which is scanned repeatedly."""
    frames = broadcast_value([(fit.features.origin, fit.features.axes) for fit in fits])
    solvers = [
        ModelSolver(fit.learner, fit.features, sums[:2], *np.split(sums[2:], 2))
        for fit, sums in zip(
            fits,
            _sum_over_batches(examples, fits, partial(_compute_moments, frames=frames)),
            strict=True,
        )
    ]
    while active := [
        (fit, solver)
        for fit, solver in zip(fits, solvers, strict=True)
        if solver.model is None
    ]:
        _advance_solvers(examples, *zip(*active, strict=True))
    return [solver.model for solver in solvers]


def _advance_solvers(
    examples: DataFrame, fits: Sequence[FitSpec], solvers: Sequence[ModelSolver]
) -> None:
    weights = np.array([solver.features.axes @ solver.weights for solver in solvers])
    intercepts = np.array(
        [
            [solver.intercept - solver.features.origin @ row]
            for solver, row in zip(solvers, weights)
        ]
    )
    is_hinge = np.array([fit.learner.loss == HINGE for fit in fits])

    def sum_losses_and_gradients(rows: np.ndarray, signs: np.ndarray) -> np.ndarray:
        losses, margin_gradients = compute_losses_and_gradients(
            weights @ rows.T + intercepts, signs, is_hinge
        )
        return np.column_stack(
            [losses.sum(axis=1), margin_gradients.sum(axis=1), margin_gradients @ rows]
        )

    for solver, sums in zip(
        solvers,
        _sum_over_batches(examples, fits, sum_losses_and_gradients),
        strict=True,
    ):
        solver.advance(
            sums[0],
            sums[1],
            (sums[2:] - sums[1] * solver.features.origin) @ solver.features.axes,
        )


def _compute_moments(
    rows: np.ndarray, signs: np.ndarray, frames: Broadcast
) -> np.ndarray:
    """Return each fit's example count, positive count, and per-feature sums and sums of squares."""
    moments = []
    for (origin, axes), fit_signs in zip(frames.value, signs, strict=True):
        values = (rows[fit_signs != 0] - origin) @ axes
        moments.append(
            np.hstack(
                [
                    len(values),
                    (fit_signs > 0).sum(),
                    values.sum(axis=0),
                    (values**2).sum(axis=0),
                ]
            )
        )
    return np.array(moments)


def _sum_over_batches(
    examples: DataFrame, fits: Sequence[FitSpec], func: Callable[..., np.ndarray]
) -> np.ndarray:
    """Sum ``func(rows, signs)`` over all batches. The result has one row per fit."""
    n_features = fits[0].features.size

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = 0.0
        for features, labels, *masks in (batch.columns for batch in batches):
            signs = np.array([mask.to_numpy(False) for mask in masks]) * (
                2 * labels.to_numpy() - 1
            )
            total = total + func(to_matrix(features, n_features), signs)
        return total

    training_df = examples.select("features", "sentiment", *membership_columns(fits))
    return sum_over_partitions(training_df, aggregate_partition).reshape(len(fits), -1)
