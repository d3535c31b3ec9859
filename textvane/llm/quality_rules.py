"""A quality filter: two fixed rules, then a calibrated logistic model on hashed word and character n-grams.

Each feature is an n-gram's relative frequency among n-grams of the same type in the text. A margin is therefore a mean
of weights, which scoring computes directly from the hashes in Arrow batches, without building vectors or shuffling.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, row_number, when

from textvane.execution import Scratch, cached
from textvane.llm.arrays import rolling_hashes, window_starts
from textvane.llm.documents import map_texts, to_struct_array
from textvane.llm.learning import (
    Calibration,
    fit_calibration,
    repartition_for_solver,
    sample_labelled_documents,
    to_sparse_vectors,
)
from textvane.llm.text_statistics import COUNTS, compute_text_counts
from textvane.llm.words import Words, to_code_points, decode_utf8, split_words

_COUNT_FIELDS = ", ".join(f"{name} long" for name in COUNTS)
_WORD_ORDERS, _CHARACTER_ORDERS = (1, 2), (2, 4)
# Every fourth example of each class is held out from training and used to calibrate the margins.
_CALIBRATION_STRIDE = 4
_UNCALIBRATED = Calibration(np.ones(1), 0.0)


@dataclass(frozen=True)
class Thresholds:
    """Quality filter thresholds.

    A text passes with at least ``min_words`` words, at most ``max_repeat_percent`` of them repeated, and a
    probability of at least ``keep``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    keep: float = 0.5
    high: float = 0.9

    def base_failed(self) -> Column:
        """Return whether a row's counts violate either fixed rule."""
        n_words = col("n_words")
        return (n_words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        )


@dataclass(frozen=True)
class NgramModel:
    """A linear model with one weight per hash bucket and sigmoid calibration. The bucket count is a power of two."""

    weights: np.ndarray
    intercept: float
    calibration: Calibration

    def margins(self, texts: pa.Array, words: Words) -> np.ndarray:
        """Return the uncalibrated log-odds that each text is of good quality."""
        margins = np.full(len(texts), self.intercept)
        for rows, buckets, totals in _hash_ngrams(texts, words, len(self.weights)):
            margins += np.bincount(rows, self.weights[buckets], len(texts)) / totals
        return margins


def ngram_feature_vector(n_buckets: int) -> Column:
    """Return the hashed n-gram features of the ``text`` column as a sparse MLlib vector."""

    def vectorize(texts: pa.Array) -> pa.Array:
        ngram_groups = list(_hash_ngrams(texts, split_words(texts), n_buckets))
        flat_indices = np.concatenate(
            [rows * n_buckets + buckets for rows, buckets, _ in ngram_groups]
        )
        unique_indices, inverse = np.unique(flat_indices, return_inverse=True)
        values = np.bincount(
            inverse,
            np.concatenate([1 / totals[rows] for rows, _, totals in ngram_groups]),
        )
        return to_sparse_vectors(
            unique_indices // n_buckets,
            unique_indices % n_buckets,
            values,
            len(texts),
            n_buckets,
        )

    return map_texts(vectorize, VectorUDT(), slice_bytes=2**17)


def fit_ngram_quality(
    docs: DataFrame,
    labels: DataFrame,
    thresholds: Thresholds = Thresholds(),
    max_per_class: int = 1_500,
    hash_bits: int = 16,
    reg_param: float = 0.01,
    max_iter: int = 40,
) -> NgramModel:
    """Train the n-gram model on ``docs`` (doc_id, text) and ``labels`` (doc_id, label; 1 is good quality).

    At most ``max_per_class`` full texts are sampled per class. Texts that fail the fixed rules are excluded, since they
    are rejected regardless of the model. If fewer than two classes remain, all texts get the smoothed base rate.
    """
    with Scratch(docs.sparkSession, "quality") as scratch:
        counts = map_texts(
            lambda texts: to_struct_array(
                compute_text_counts(texts, split_words(texts))
            ),
            _COUNT_FIELDS,
        )
        sample = sample_labelled_documents(docs, labels, max_per_class, scratch).rows
        sample_counts = sample.select("doc_id", "label", counts.alias("counts")).select(
            "doc_id", "label", "counts.*"
        )
        rank_in_class = row_number().over(
            Window.partitionBy("label").orderBy(F.hash("doc_id"), "doc_id")
        )
        splits = scratch.pin(
            sample_counts.filter(~thresholds.base_failed()).select(
                "doc_id",
                "label",
                (rank_in_class % _CALIBRATION_STRIDE == 0).alias("calibrates"),
            )
        )
        n_negative, n_positive = splits.agg(
            count_if(col("label") == 0), count_if(col("label") == 1)
        ).first()
        if not (n_negative and n_positive):
            return NgramModel(
                np.zeros(2),
                math.log((n_positive + 1) / (n_negative + 1)),
                _UNCALIBRATED,
            )

        examples = sample.join(broadcast(splits.drop("label")), "doc_id")
        train_df = repartition_for_solver(examples.filter("NOT calibrates"), "doc_id")
        with cached(
            train_df.select(
                "label", ngram_feature_vector(2**hash_bits).alias("features")
            )
        ) as vectors:
            lr_model = LogisticRegression(
                regParam=reg_param, elasticNetParam=0.5, maxIter=max_iter, tol=1e-4
            ).fit(vectors)
        model = NgramModel(
            lr_model.coefficients.toArray(), lr_model.intercept, _UNCALIBRATED
        )
        if min(n_negative, n_positive) < _CALIBRATION_STRIDE:
            return model
        return replace(
            model, calibration=_calibrate(model, examples.filter("calibrates"))
        )


def apply_quality_rules(
    docs: DataFrame, model: NgramModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return ``doc_id``, the text counts, ``base_failed``, ``kept``, ``probability`` and ``tier`` for each row.

    The tier is ``rejected``, ``medium`` or ``high``; probability thresholds are inclusive. A null or empty text has
    zero counts and fails the fixed rules. Rows are scored independently, including those with null or duplicate ids.
    Texts are never truncated, other columns are not read, and empty input gives an empty result.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        probability = model.calibration(model.margins(texts, words)[:, None])
        return to_struct_array(
            compute_text_counts(texts, words) | {"probability": probability}
        )

    scored = docs.select(
        "doc_id",
        map_texts(score_texts, f"{_COUNT_FIELDS}, probability double").alias("judged"),
    )
    passed = ~thresholds.base_failed() & (col("probability") >= thresholds.keep)
    tier = (
        when(~passed, "rejected")
        .when(col("probability") >= thresholds.high, "high")
        .otherwise("medium")
    )
    result_cols = (
        thresholds.base_failed().alias("base_failed"),
        passed.alias("kept"),
        "probability",
        tier.alias("tier"),
    )
    return scored.select("doc_id", "judged.*").select("doc_id", *COUNTS, *result_cols)


def _hash_ngrams(
    texts: pa.Array, words: Words, n_buckets: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each n-gram type, yield the row and bucket of every occurrence and the count per text (at least 1)."""
    shift = np.uint64(65 - n_buckets.bit_length())
    ngram_inputs = ((words.hashes(), words.rows()), _WORD_ORDERS), (
        to_code_points(decode_utf8(texts)),
        _CHARACTER_ORDERS,
    )
    for (values, rows), orders in ngram_inputs:
        lengths = np.diff(np.searchsorted(rows, np.arange(len(texts) + 1)))
        for order in orders:
            starts = window_starts(rows, order)
            buckets = (rolling_hashes(values, order)[starts] >> shift).view(np.int64)
            yield rows[starts], buckets, np.maximum(lengths - order + 1, 1)


def _calibrate(model: NgramModel, examples: DataFrame) -> Calibration:
    margin = map_texts(
        lambda texts: pa.array(model.margins(texts, split_words(texts))), "double"
    )
    table = (
        examples.select("doc_id", "label", "weight", margin.alias("margin"))
        .toArrow()
        .sort_by("doc_id")
    )
    return fit_calibration(
        table["margin"].to_numpy()[:, None],
        table["label"].to_numpy(),
        table["weight"].to_numpy(),
    )
