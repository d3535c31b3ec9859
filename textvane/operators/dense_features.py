"""Standardised dense features, such as averaged word vectors, in an array column called ``features``."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, arrow_udf, col, lit, zip_with

from textvane.errors import TrainingError
from textvane.execution import limit_partitions, broadcast_value
from textvane.functions.arrays import from_matrix, to_matrix
from textvane.functions.scores import double_array_literal
from textvane.operators.array_sums import sum_over_partitions

DENSE = "dense"

# Approximate curvature of the loss: the mean of p * (1 - p) for a reasonably accurate classifier.
_LOSS_CURVATURE = 0.1


@dataclass(frozen=True)
class Scaling:
    """Per-dimension mean and population standard deviation. Constant dimensions use a deviation of 1."""

    mean: np.ndarray
    deviation: np.ndarray

    def apply(self, features: Column) -> Column:
        """Centre and scale an array column."""
        centred = zip_with(
            features, double_array_literal(self.mean), lambda value, mean: value - mean
        )
        return zip_with(
            centred,
            double_array_literal(self.deviation),
            lambda value, std: value / std,
        )


@dataclass(frozen=True)
class DenseFeatures:
    """Features defined by the affine transform ``(x - origin) @ axes`` of an input array x."""

    origin: np.ndarray
    axes: np.ndarray
    weighting: ClassVar[str] = DENSE

    @classmethod
    def unchanged(cls, size: int) -> "DenseFeatures":
        """Return the identity transform."""
        return cls(np.zeros(size), np.eye(size))

    @classmethod
    def standardised(cls, scaling: Scaling) -> "DenseFeatures":
        """Return a transform that centres and scales each dimension, without rotation."""
        return cls(scaling.mean, np.diag(1 / scaling.deviation))

    @property
    def size(self) -> int:
        """The number of features."""
        return len(self.origin)

    def vectors(self) -> Column:
        """Return the transformed features as an MLlib vector column."""
        if not self.origin.any() and np.array_equal(self.axes, np.eye(self.size)):
            return array_to_vector(col("features"))
        broadcast_transform = broadcast_value((self.origin, self.axes))

        @arrow_udf("array<double>")
        def transform_features(features: pa.Array) -> pa.Array:
            origin, axes = broadcast_transform.value
            return from_matrix((to_matrix(features, len(origin)) - origin) @ axes)

        return array_to_vector(transform_features("features"))

    def with_vectors(self, texts: DataFrame, output_col: str) -> DataFrame:
        """Add the transformed features as an MLlib vector column."""
        return texts.withColumn(output_col, self.vectors())

    def dot(self, weights: np.ndarray) -> Column:
        """Return the dot product of each row's transformed features with ``weights``."""
        raw_weights = self.axes @ weights
        products = zip_with(
            "features",
            double_array_literal(raw_weights),
            lambda value, weight: value * weight,
        )
        return aggregate(
            products,
            lit(-float(self.origin @ raw_weights)),
            lambda acc, value: acc + value,
        )

    def n_entries(self, n_examples: int) -> int:
        """Return the total number of values across all training vectors."""
        return n_examples * self.size

    def min_deviation(self, n_examples: int, penalty: float) -> float:
        """Return the standard deviation below which regularisation, rather than the loss, determines a weight."""
        return math.sqrt(penalty / _LOSS_CURVATURE)

    def weight_table(
        self, weights: np.ndarray, intercept: float
    ) -> tuple[pa.Table, float]:
        """Return the equivalent weights (one row per dimension) and intercept for the untransformed input."""
        raw_weights = self.axes @ weights
        dim_names = [str(dim) for dim in range(self.size)]
        columns = {
            "block": [DENSE] * self.size,
            "term": dim_names,
            "factor": np.ones(self.size),
            "weight": raw_weights,
        }
        return pa.table(columns), intercept - float(self.origin @ raw_weights)


def fit_scalings(
    examples: DataFrame, training_masks: Sequence[Column] | None = None
) -> list[Scaling]:
    """Fit one scaling per training set in a single aggregation. Defaults to one set containing all examples."""
    if examples.isEmpty():
        raise TrainingError("there are no examples to standardise on")
    metrics = Summarizer.metrics("count", "mean", "variance", "min", "max")
    summaries = (
        metrics.summary(col("vector"), mask.cast("double"))
        for mask in training_masks or [lit(True)]
    )
    vectors_df = limit_partitions(examples).withColumn(
        "vector", array_to_vector("features")
    )
    scalings = []
    for count, *stats in vectors_df.select(*summaries).first():
        mean, variance, minimum, maximum = (stat.toArray() for stat in stats)
        is_constant = (minimum == maximum) | (variance <= 0)
        std = np.sqrt(np.where(is_constant, 1.0, variance * (count - 1) / count))
        scalings.append(Scaling(np.where(is_constant, minimum, mean), std))
    return scalings


def fit_dense_features(
    examples: DataFrame, scalings: Sequence[Scaling]
) -> list[DenseFeatures]:
    """Return standardised features for each scaling, rotated onto the examples' principal axes.

    The L2 penalty is rotation-invariant, so the rotation neither changes scores nor causes data leakage. It
    decorrelates the features; without it, the solver would need ten times as many passes.
    """
    mean = scalings[-1].mean
    std = scalings[-1].deviation

    def compute_scatter_matrix(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        scaled_batches = (
            (to_matrix(batch["features"], len(mean)) - mean) / std for batch in batches
        )
        return sum(matrix.T @ matrix for matrix in scaled_batches)

    scatter = sum_over_partitions(
        limit_partitions(examples).select("features"), compute_scatter_matrix
    )
    _, rotation = np.linalg.eigh(scatter.reshape(len(mean), -1))
    return [
        DenseFeatures(scaling.mean, rotation / scaling.deviation[:, None])
        for scaling in scalings
    ]
