"""A cheaply invertible approximation of a linear model's Hessian, used as a preconditioner.

Frequent words, their character n-grams and the bigrams of common phrases are nearly collinear. Curvature along their
shared direction grows with the sample count, while curvature along their differences comes only from regularisation.
A solver with diagonal scaling therefore needs more passes as the data grows. The approximation affects only the
search direction, not the objective.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from textvane.functions.arrays import parent_row_indices, slice_by_total_size, to_lists

_ROWS_PER_MATMUL = 256
_PAIRS_PER_SLICE = 2**18


class HessianApproximation:
    """The matrix ``diag(diagonal) + B.T @ block @ B``, where row i of B holds the ``factors`` of ``columns[i]``."""

    def __init__(
        self,
        diagonal: np.ndarray,
        block: np.ndarray,
        columns: pa.ListArray,
        factors: np.ndarray,
    ) -> None:
        self._rows = parent_row_indices(columns)
        self._terms = columns.flatten().to_numpy()
        self._roots = np.sqrt(diagonal)
        self._values = (factors / self._roots)[self._terms]
        system = block @ self._overlaps(len(block))
        system[np.diag_indices_from(system)] += 1.0
        self._core = np.linalg.solve(system, block)

    def divide(self, gradient: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Apply the inverse to a gradient restricted to the term indices ``places``, using the Woodbury identity."""
        scaled = np.bincount(places, gradient, len(self._roots)) / self._roots
        coefficients = self._core @ np.bincount(
            self._rows, self._values * scaled[self._terms], len(self._core)
        )
        np.subtract.at(scaled, self._terms, self._values * coefficients[self._rows])
        return (scaled / self._roots)[places]

    def _overlaps(self, size: int) -> np.ndarray:
        """Compute the Gram matrix of the scaled rows of B from pairs of entries that share a term."""
        term_order = np.argsort(self._terms)
        gram = np.zeros(size * size)
        entries_by_term = to_lists(
            self._terms[term_order], term_order, len(self._roots)
        )
        for chunk in slice_by_total_size(
            entries_by_term.value_lengths().to_numpy()[self._terms], _PAIRS_PER_SLICE
        ):
            matches = entries_by_term.take(self._terms[chunk])
            left = chunk.start + parent_row_indices(matches)
            right = matches.flatten().to_numpy()
            np.add.at(
                gram,
                self._rows[left] * size + self._rows[right],
                self._values[left] * self._values[right],
            )
        return gram.reshape(size, size)


def compute_gram_triangle(batches: Iterable[np.ndarray], n_cols: int) -> np.ndarray:
    """Compute the flattened lower triangle of the Gram matrix ``X.T @ X`` from row batches of X."""
    gram = np.zeros((n_cols, n_cols), np.float32)
    buffer = np.zeros((0, n_cols), np.float32)
    for batch in batches:
        buffer = np.vstack([buffer, batch], dtype=np.float32)
        if len(buffer) >= _ROWS_PER_MATMUL:
            gram += buffer.T @ buffer
            buffer = buffer[:0]
    gram += buffer.T @ buffer
    return gram[np.tri(n_cols, dtype=bool)]


def centred_gram_matrix(triangle: np.ndarray, n_cols: int) -> np.ndarray:
    """Expand the output of :func:`compute_gram_triangle` to a full matrix and project out the last column."""
    gram = np.empty((n_cols, n_cols))
    lower_mask = np.tri(n_cols, dtype=bool)
    gram[lower_mask] = gram.T[lower_mask] = triangle
    # Add diagonal jitter so float32 rounding cannot produce negative curvature between identical columns.
    gram[np.diag_indices(n_cols)] *= 1 + 1e-5
    gram[:-1, :-1] -= np.outer(gram[-1, :-1], gram[-1, :-1] / gram[-1, -1])
    return gram[:-1, :-1]
