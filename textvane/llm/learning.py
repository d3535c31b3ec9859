"""Shared training utilities: bounded sampling of labelled texts, MLlib input preparation and calibration."""

from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from textvane.execution import Scratch
from textvane.functions.arrays import to_lists
from textvane.llm.arrays import sigmoid
from textvane.llm.documents import to_struct_array

# A floating-point sum of two terms is order-independent, so the model does not depend on task completion order.
_SOLVER_PARTITIONS = 2
_NEWTON_STEPS = 50
_FLOOR_EM_ITERATIONS = 8


@dataclass(frozen=True)
class LabelledSample:
    """A sample of labelled texts. ``rows`` has doc_id, text, label and ``weight``, the inverse sampling rate."""

    rows: DataFrame
    n_negative: int
    n_positive: int

    def has_both_classes(self) -> bool:
        """Return whether there are both positive and negative examples."""
        return self.n_negative > 0 and self.n_positive > 0

    def base_rate(self) -> float:
        """Return the smoothed positive rate over all labelled documents, or 0.5 if there are none."""
        return (self.n_positive + 1) / (self.n_positive + self.n_negative + 2)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_per_class: int, scratch: Scratch
) -> LabelledSample:
    """Sample the full texts of up to ``max_per_class`` documents per class, selected by id hash.

    ``labels`` has doc_id and label. Labels other than 0 and 1, null ids and labels without a matching document are
    ignored. Duplicate ids are deduplicated to their maximum label and minimum text. Sampling uses only the ids,
    so only the selected texts are shuffled.
    """
    valid_labels = scratch.pin(
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    class_counts = {0: 0, 1: 0} | dict(valid_labels.groupBy("label").count().collect())
    class_samples = [
        valid_labels.filter(col("label") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_per_class)
        .withColumn("weight", lit(max(1.0, count / max_per_class)))
        for label, count in class_counts.items()
    ]
    texts = docs.select("doc_id", "text").join(
        broadcast(reduce(DataFrame.union, class_samples)), "doc_id"
    )
    rows = texts.groupBy("doc_id", "label", "weight").agg(F.min("text").alias("text"))
    return LabelledSample(scratch.pin(rows), class_counts[0], class_counts[1])


def repartition_for_solver(df: DataFrame, *keys: str) -> DataFrame:
    """Partition and sort a bounded training set by unique keys, giving the same layout on any cluster."""
    partition_id = pmod(F.hash(*keys), lit(_SOLVER_PARTITIONS))
    return df.repartitionById(_SOLVER_PARTITIONS, partition_id).sortWithinPartitions(
        *keys
    )


def to_sparse_vectors(
    rows: np.ndarray, indices: np.ndarray, values: np.ndarray, n_rows: int, size: int
) -> pa.Array:
    """Convert entries sorted by row and index to MLlib sparse vectors."""
    return to_struct_array(
        {
            "type": np.zeros(n_rows, np.int8),
            "size": np.full(n_rows, size, np.int32),
            "indices": to_lists(rows, indices.astype(np.int32), n_rows),
            "values": to_lists(rows, values.astype(np.float64), n_rows),
        }
    )


@dataclass(frozen=True)
class Calibration:
    """A sigmoid that maps a small set of raw model scores to a probability between ``floor`` and 1."""

    slopes: np.ndarray
    intercept: float
    floor: float = 0.0

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return self.floor + (1 - self.floor) * sigmoid(
            (scores * self.slopes).sum(axis=1) + self.intercept
        )


def fit_calibration(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> Calibration:
    """Fit Platt scaling (Platt 1999) on a matrix of raw scores with one row per example.

    Targets are smoothed away from 0 and 1 based on the class counts, so separable scores give finite slopes.
    """
    n_positive = np.sum(labels == 1)
    n_negative = np.sum(labels == 0)
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([scores, np.ones(len(scores))])

    def loss(coefficients: np.ndarray) -> float:
        margins = design @ coefficients
        return weights @ (np.logaddexp(0.0, margins) - targets * margins)

    coefficients = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(design @ coefficients)
        hessian = (design.T * weights * probabilities * (1 - probabilities)) @ design
        step = np.linalg.lstsq(
            hessian, design.T @ (weights * (targets - probabilities)), rcond=1e-10
        )[0]
        if np.abs(step).max() < 1e-9:
            break
        coefficients = min(
            (
                coefficients + step_size * step
                for step_size in (0, 1, 1 / 4, 1 / 16, 1 / 256)
            ),
            key=loss,
        )
    return Calibration(coefficients[:-1], float(coefficients[-1]))


def fit_noisy_calibration(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> Calibration:
    """Like :func:`fit_calibration`, but assume a fraction of examples is labelled 1 independently of the scores.

    This label noise would flatten a plain sigmoid. Expectation-maximisation attributes it to the floor instead,
    initialised with the positives that score no higher than the median negative.
    """
    calibration = fit_calibration(scores, labels, weights)
    noise_probabilities = labels * (
        calibration(scores) <= np.median(calibration(scores[labels == 0]))
    )
    for _ in range(_FLOOR_EM_ITERATIONS if noise_probabilities.any() else 0):
        floor = float(np.average(noise_probabilities, weights=weights))
        calibration = replace(
            fit_calibration(scores, labels, weights * (1 - noise_probabilities)),
            floor=floor,
        )
        noise_probabilities = labels * floor / calibration(scores)
    return calibration
