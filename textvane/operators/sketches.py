"""Approximate aggregations with known error, for when exact results would shuffle every term or score."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    lit,
    percentile_approx,
    size,
    split,
    when,
    xxhash64,
)

from textvane.execution import pin, create_small_df
from textvane.functions.ngrams import WORD, NgramRange
from textvane.functions.scores import double_array_literal
from textvane.operators.terms import count_terms_per_slice

# One less than a power of two, so the grid supports a bitwise binary search.
QUANTILES = 1023

_QUANTILE_ACCURACY = 10_000
# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14


def quantile_grid(score: Column) -> Column:
    """Aggregate scores into ``QUANTILES`` ascending approximate quantiles at evenly spaced probabilities.

    The fraction of grid points below any value is within 0.0006 of the fraction of scores below it.
    """
    midpoints = double_array_literal((i + 0.5) / QUANTILES for i in range(QUANTILES))
    return percentile_approx(score, midpoints, _QUANTILE_ACCURACY)


def estimate_vocabulary_sizes(
    texts: DataFrame, rules: Sequence[NgramRange]
) -> DataFrame:
    """Count ``occurrences`` and estimate ``distinct_terms`` with HyperLogLog, per ``block`` and n-gram length ``n``."""
    ngram_length = when(col("block") == WORD, size(split("term", " "))).otherwise(
        length("term")
    )
    sizes_df = (
        count_terms_per_slice(texts, rules)
        .groupBy("block", ngram_length.alias("n"))
        .agg(
            F.sum("occurrences").alias("occurrences"),
            hll_sketch_estimate(hll_sketch_agg(xxhash64("term"), _REGISTER_BITS)).alias(
                "distinct_terms"
            ),
        )
    )
    expected_keys = (
        (rule.block, n)
        for rule in rules
        for n in range(rule.shortest, rule.longest + 1)
    )
    keys_df = create_small_df(texts.sparkSession, expected_keys, "block string, n int")
    return keys_df.join(sizes_df, ["block", "n"], "left").fillna(0)


def find_frequent_terms(
    texts: DataFrame, rule: NgramRange, min_share: float = 0.0002
) -> DataFrame:
    """Return the terms that make up at least ``min_share`` of ``all_occurrences``, each with a count ``estimate``.

    Each slice of the input emits only terms whose local share exceeds ``min_share / 4`` and aggregates the rest
    under a null key, which bounds the rows shuffled per slice. Estimates undercount by at most ``min_share / 4`` of
    the total, no frequent term is missed, and every returned term has a share of at least ``0.75 * min_share``.
    """
    max_error = min_share / 4
    term_key = when(col("share") > max_error, col("term")).alias("term")
    counts_df = pin(
        count_terms_per_slice(texts, [rule])
        .groupBy(term_key)
        .agg(F.sum("occurrences").alias("estimate"))
    )
    total = counts_df.agg(F.sum("estimate")).first()[0] or 0
    frequent_df = counts_df.dropna().filter(
        col("estimate") >= (min_share - max_error) * total
    )
    return frequent_df.withColumn("all_occurrences", lit(total).cast("long"))
