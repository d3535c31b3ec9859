"""L2-penalised logistic and hinge-loss models, trained by MLlib."""

import logging
import math
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_repeat, col, count_if, lit

from textvane.errors import SettingsError, TrainingError

log = logging.getLogger(__name__)

LOGISTIC, HINGE = "logistic", "hinge"

_ESTIMATORS = {LOGISTIC: LogisticRegression, HINGE: LinearSVC}
_VARIANCE_PADDING_VALUE = 1e20
# Each partition returns a dense gradient per iteration, so it should hold far more entries than there are features.
_ENTRIES_PER_FEATURE = 16
_MIN_ENTRIES_PER_PARTITION = 500_000
# A partition's vectors are cached as one block, at 12 bytes per entry.
MAX_ENTRIES_PER_PARTITION = 32_000_000
# At or above this penalty, solvers do well with uniform scaling across all terms.
_EVEN_PENALTY = 2.5e-5
# The penalty dominates a column's weight when its standard deviation is below about this multiple of sqrt(penalty).
_PENALISED_DEVIATION = 10


class Features(Protocol):
    """The interface a learner requires of fitted features."""

    size: int
    weighting: str

    def with_vectors(self, texts: DataFrame, output_col: str) -> DataFrame:
        """Add each row's features as an MLlib vector."""

    def n_entries(self, n_examples: int) -> int:
        """Return the total number of entries in the training vectors."""

    def min_deviation(self, n_examples: int, penalty: float) -> float:
        """Return the minimum standard deviation to assume for a column; see :func:`_build_variance_padding_row`."""


@dataclass(frozen=True)
class LinearModel:
    """Weights over fitted features. A row's margin is the dot product of weights and features, plus the intercept.

    On a newly trained model, ``iterations`` and ``converged`` report how the solver terminated.
    """

    features: Features
    weights: np.ndarray
    intercept: float
    iterations: int | None = None
    converged: bool | None = None


@dataclass(frozen=True)
class Learner:
    """Minimises the mean loss plus a penalty times half the summed squared weights; the intercept is not penalised.

    The penalty is ``penalty`` if set. Otherwise it is ``1 / (c * n)`` for n examples, which is equivalent to
    weighting the summed loss by ``c``.

    The stopping criterion is the same for any dataset size: the solver converges when the objective's relative
    improvement, or its gradient, falls below ``tolerance``. A fit that reaches ``max_iter`` first has not converged,
    and logs a warning unless ``stop_early`` is set.
    """

    loss: str = LOGISTIC
    c: float = 1.0
    penalty: float | None = None
    max_iter: int = 4000
    tolerance: float = 1e-5
    stop_early: bool = False

    def __post_init__(self) -> None:
        if self.loss not in _ESTIMATORS or not self.c > 0 or self.max_iter < 1:
            raise SettingsError(f"not a valid learner: {self}")

    def fit(
        self, examples: DataFrame, n_examples: int, features: Features
    ) -> LinearModel:
        """Train a model. ``examples`` must contain both classes and the features' input column."""
        vectors = features.with_vectors(examples, "_vector").selectExpr(
            "_vector AS features", "sentiment"
        )
        min_stddev = features.min_deviation(n_examples, self.penalty_for(n_examples))
        model, *convergence_info = self.solve(
            vectors,
            n_examples,
            features.size,
            features.n_entries(n_examples),
            min_stddev,
        )
        return LinearModel(
            features, model.coefficients.toArray(), model.intercept, *convergence_info
        )

    def solve(
        self,
        vectors: DataFrame,
        n_examples: int,
        n_features: int,
        n_entries: float,
        stddev: float,
    ) -> tuple[Model, int, bool]:
        """Fit an MLlib model on ``features`` and ``sentiment``, and return ``(model, iterations, converged)``."""
        stddev = self.added_deviation(n_examples, stddev)
        train_df = vectors.withColumn("weight", lit(1.0)).union(
            _build_variance_padding_row(vectors, n_features, n_examples, stddev)
        )
        entries_per_partition = max(
            _ENTRIES_PER_FEATURE * n_features, _MIN_ENTRIES_PER_PARTITION
        )
        entries_per_partition = min(
            entries_per_partition, MAX_ENTRIES_PER_PARTITION // 2
        )
        n_partitions_with_padding = (
            count_vector_partitions(vectors.sparkSession, n_entries) + 1
        )
        n_partitions = max(
            2,
            min(
                math.ceil(n_entries / entries_per_partition), n_partitions_with_padding
            ),
        )
        model = _ESTIMATORS[self.loss](
            labelCol="sentiment",
            weightCol="weight",
            standardization=False,
            regParam=self.penalty_for(n_examples),
            maxIter=self.max_iter,
            tol=self.tolerance,
            aggregationDepth=max(2, math.ceil(math.log(n_partitions, 32))),
        ).fit(train_df.coalesce(n_partitions))
        iterations = (
            model.summary() if self.loss == HINGE else model.summary
        ).totalIterations
        return model, iterations, self.has_converged(iterations, n_examples)

    def penalty_for(self, n_examples: int) -> float:
        """Return the L2 penalty coefficient, relative to the mean loss."""
        return self.penalty or 1.0 / (self.c * n_examples)

    def evenness(self, n_examples: int) -> float:
        """Return how uniform feature scaling should be, from fully uniform (1) to per-column (near 0).

        A weaker penalty widens the curvature gap between common and rare terms, so without scaling the iteration count
        grows with the dataset. Scaling does not change the minimiser, but would change a model that stops early.
        """
        return (
            1.0
            if self.stop_early
            else min(1.0, self.penalty_for(n_examples) / _EVEN_PENALTY)
        )

    def added_deviation(self, n_examples: int, min_stddev: float) -> float:
        """Return how much of the features' ``min_deviation`` to pad every column's standard deviation with."""
        lower_bound = min(
            min_stddev, _PENALISED_DEVIATION * math.sqrt(self.penalty_for(n_examples))
        )
        return max(lower_bound, min_stddev * math.sqrt(self.evenness(n_examples)))

    def has_converged(self, iterations: int, n_examples: int) -> bool:
        """Return whether a finished fit converged, and warn if it reached ``max_iter`` unexpectedly."""
        converged = iterations < self.max_iter
        if not (converged or self.stop_early):
            log.warning(
                "a fit on %d examples has not converged after %d iterations",
                n_examples,
                iterations,
            )
        return converged


def count_vector_partitions(spark: SparkSession, n_entries: float) -> int:
    """Return the smallest multiple of the core count that keeps each partition within the entry limit."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(n_entries / MAX_ENTRIES_PER_PARTITION / cores))


def repartition_for_vectors(texts: DataFrame, n_entries: int) -> DataFrame:
    """Repartition texts if their vectors, which are much larger than the text, would exceed the partition limit."""
    if n_entries <= MAX_ENTRIES_PER_PARTITION * texts.rdd.getNumPartitions():
        return texts
    return texts.repartition(count_vector_partitions(texts.sparkSession, n_entries))


def require_both_classes(
    examples: DataFrame, training_sets: list[Column] | None = None
) -> list[int]:
    """Validate that each training set has both classes and return their sizes. Defaults to one set of all examples."""
    predicates = training_sets or [lit(True)]
    per_class = (
        examples.groupBy("sentiment").agg(array(*map(count_if, predicates))).collect()
    )
    counts = {label: [0] * len(predicates) for label in (0, 1)} | {
        label: sizes for label, sizes in per_class
    }
    for n_negative, n_positive in zip(counts[0], counts[1], strict=True):
        if not (n_negative and n_positive):
            raise TrainingError(
                f"training needs both classes, but has {n_positive} positive and {n_negative} negative examples"
            )
    return [sum(sizes) for sizes in zip(counts[0], counts[1], strict=True)]


def _build_variance_padding_row(
    rows: DataFrame, n_features: int, n_examples: int, stddev: float
) -> DataFrame:
    """Build a synthetic row that adds ``stddev ** 2`` to every column's variance without affecting the loss.

    MLlib always standardises columns internally, even with ``standardization=False``. For rare terms this
    inflates the penalty's curvature, and L-BFGS needs hundreds of passes over the data instead of a few dozen.
    Variance grows with weight times value squared, but loss only with weight times value. A huge value with a
    tiny weight therefore evens out the standard deviations while changing the objective by less than rounding error.
    """
    return rows.sparkSession.range(1, numPartitions=1).select(
        array_to_vector(array_repeat(col("id") + _VARIANCE_PADDING_VALUE, n_features)),
        lit(0),
        lit(n_examples * (stddev / _VARIANCE_PADDING_VALUE) ** 2),
    )
