"""Column expressions for labels, scores, margins and logits."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr, get, lit, log, nanvl, size, when

# Margins are clipped to +-MAX_MARGIN before the sigmoid, and probabilities to
# [MIN_PROBABILITY, 1 - MIN_PROBABILITY] before the logit.
MAX_MARGIN = 50.0
MIN_PROBABILITY = 1e-6


def is_binary_label(value: Column) -> Column:
    """Return true for 0 and 1, and false for any other value, including null."""
    return value.isNotNull() & value.isin(0, 1)


def is_finite(score: Column) -> Column:
    """Return true for finite scores, and false for null, NaN and infinity."""
    return score.isNotNull() & (F.abs(score) < float("inf"))


def finite_or_null(score: Column) -> Column:
    """Replace non-finite scores with null."""
    return when(is_finite(score), score)


def nan_to_null(score: Column) -> Column:
    """Replace NaN with null."""
    return nanvl(score, lit(None))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to ``[low, high]``. Null and NaN map to null rather than a bound."""
    cleaned = nan_to_null(value)
    return when(cleaned < low, low).when(cleaned > high, high).otherwise(cleaned)


def sigmoid(margin: Column) -> Column:
    """Convert a margin to a positive-class probability, clipping it to +-50 first."""
    return 1.0 / (1.0 + exp(-clip(margin, -MAX_MARGIN, MAX_MARGIN)))


def logit(probability: Column) -> Column:
    """Convert a probability to log-odds, clipping it away from 0 and 1 first."""
    clipped = clip(probability, MIN_PROBABILITY, 1.0 - MIN_PROBABILITY)
    return log(clipped / (1.0 - clipped))


def positive_probability(logits: Column) -> Column:
    """Return the softmax probability of class 1, or null unless there are exactly two finite logits."""
    neg_logit, pos_logit = (get(logits, index).cast("double") for index in (0, 1))
    is_valid = (size(logits) == 2) & is_finite(neg_logit) & is_finite(pos_logit)
    return when(is_valid, 1.0 / (1.0 + exp(neg_logit - pos_logit)))


def mix(alpha: Column | float, first: Column, second: Column) -> Column:
    """Return the weighted average of two scores, with weights ``alpha`` and ``1 - alpha``."""
    return alpha * first + (1.0 - alpha) * second


def sum_in_order(values: Iterable[Column]) -> Column:
    """Sum columns from left to right so that floating-point results are deterministic."""
    return reduce(operator.add, values)


def double_array_literal(values: Iterable[float]) -> Column:
    """Build an array literal of finite doubles in one JVM call, whereas ``lit`` makes one per value."""
    return expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")
