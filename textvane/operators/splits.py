"""Exact-size holdout and k-fold splits that are independent of row order and cluster size.

Examples are ranked by a seeded hash of ``line_no``, and splits are defined by cutpoints in that ranking. The
cutpoint hashes are found with a few histogram passes over a narrow projection. The split itself is then a plain
column expression, so it never requires sorting, shuffling or joining the text data.
"""

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, lit, shiftright, when, xxhash64

from textvane.errors import SettingsError
from textvane.functions.scores import sum_in_order

DEFAULT_SEED = 42

_HASH_BITS = 64
_BITS_PER_PASS = 9

# Maps each stratum's row count to its split sizes.
_SplitSizer = Callable[[dict[int, int]], dict[int, list[int]]]


def shuffle_key(seed: int, salt: Column) -> Column:
    """Return a pseudo-random sort key per ``line_no``. A different seed or salt gives an independent ordering."""
    return xxhash64(lit(seed), salt, "line_no")


def stratified_holdout(
    examples: DataFrame, ratio: float = 0.2, seed: int = DEFAULT_SEED
) -> Column:
    """Flag ``ceil(ratio * n)`` examples as held out, allocated across classes by the largest remainder method."""
    fraction = _to_fraction(ratio)

    def compute_sizes(counts: dict[int, int]) -> dict[int, list[int]]:
        total = sum(counts.values())
        n_holdout = math.ceil(fraction * total)
        quotas = {label: n_holdout * count // total for label, count in counts.items()}
        labels_by_remainder = sorted(
            counts, key=lambda label: (-(n_holdout * counts[label] % total), label)
        )
        for label in labels_by_remainder[: n_holdout - sum(quotas.values())]:
            quotas[label] += 1
        return {
            label: [quota, counts[label] - quota] for label, quota in quotas.items()
        }

    return (
        _assign_splits(
            examples, col("sentiment"), shuffle_key(seed, lit("holdout")), compute_sizes
        )
        == 0
    )


def random_holdout(
    examples: DataFrame, ratio: float = 0.1, seed: int = DEFAULT_SEED
) -> Column:
    """Flag ``ratio * n`` examples (rounded half to even) as held out, without stratification."""
    fraction = _to_fraction(ratio)

    def compute_sizes(counts: dict[int, int]) -> dict[int, list[int]]:
        return {
            stratum: [round(fraction * n), n - round(fraction * n)]
            for stratum, n in counts.items()
        }

    return (
        _assign_splits(
            examples, lit(0), shuffle_key(seed, lit("holdout")), compute_sizes
        )
        == 0
    )


def stratified_folds(
    examples: DataFrame, n_folds: int = 5, seed: int = DEFAULT_SEED
) -> Column:
    """Return each example's 1-based fold number. Fold sizes differ by at most one, overall and within each class."""
    if n_folds < 2:
        raise SettingsError(f"cross-validation needs at least two folds, not {n_folds}")

    def compute_sizes(counts: dict[int, int]) -> dict[int, list[int]]:
        # Assign remainder rows to folds round-robin, continuing from where the previous class stopped.
        fold_sizes, offset = {}, 0
        for label, count in sorted(counts.items()):
            base_size, remainder = divmod(count, n_folds)
            fold_sizes[label] = [
                base_size + ((fold - offset) % n_folds < remainder)
                for fold in range(n_folds)
            ]
            offset += remainder
        return fold_sizes

    return (
        _assign_splits(
            examples, col("sentiment"), shuffle_key(seed, lit("folds")), compute_sizes
        )
        + 1
    )


def split_name(is_holdout: Column) -> Column:
    """Return ``valid`` for held-out rows and ``train`` otherwise."""
    return when(is_holdout, "valid").otherwise("train")


def _to_fraction(ratio: float) -> Fraction:
    if not 0 <= ratio < 1:
        raise SettingsError(
            f"the held-out ratio must be at least 0 and below 1, not {ratio}"
        )
    return Fraction(str(ratio))


@dataclass
class _CutpointSearch:
    """Radix selection state for the hash at ``rank`` among a stratum's ``candidates`` that start with ``prefix``."""

    stratum: int
    rank: int
    prefix: int | None = None
    candidates: int = 0

    def narrow(self, histogram: list[Row], new_bits: int) -> None:
        for stratum, prefix, count in histogram:
            if stratum == self.stratum and self.prefix in (None, prefix >> new_bits):
                if self.rank < count:
                    self.prefix, self.candidates = prefix, count
                    return
                self.rank -= count


def _assign_splits(
    examples: DataFrame, stratum: Column, key: Column, compute_sizes: _SplitSizer
) -> Column:
    """Return each row's 0-based split index, dividing every stratum into the requested sizes in ``key`` order.

    Each pass counts rows by a longer key prefix, only within buckets that contain a cutpoint. A pass therefore
    collects at most ``2 ** _BITS_PER_PASS`` counts per cutpoint, regardless of table size.
    """
    keys_df = examples.select(stratum.alias("stratum"), key.alias("key"))
    remaining_bits = _HASH_BITS - _BITS_PER_PASS
    histogram = _count_prefixes(keys_df, remaining_bits)
    counts = Counter()
    for stratum_id, _, count in histogram:
        counts[stratum_id] += count
    cutpoints = [
        _CutpointSearch(stratum_id, rank)
        for stratum_id, sizes in compute_sizes(counts).items()
        for rank in accumulate(sizes)
        if rank < counts[stratum_id]
    ]
    for cut in cutpoints:
        cut.narrow(histogram, _BITS_PER_PASS)

    while cutpoints and remaining_bits:
        can_resolve_all = all(cut.candidates <= 2**_BITS_PER_PASS for cut in cutpoints)
        new_bits = (
            remaining_bits if can_resolve_all else min(remaining_bits, _BITS_PER_PASS)
        )
        bucket = array(col("stratum").cast("long"), shiftright("key", remaining_bits))
        is_candidate = bucket.isin(
            [lit([cut.stratum, cut.prefix]).cast("array<long>") for cut in cutpoints]
        )
        remaining_bits -= new_bits
        histogram = _count_prefixes(keys_df.filter(is_candidate), remaining_bits)
        for cut in cutpoints:
            cut.narrow(histogram, new_bits)

    indicators = (
        ((stratum == cut.stratum) & (key >= cut.prefix)).cast("int")
        for cut in cutpoints
    )
    return sum_in_order([lit(0), *indicators])


def _count_prefixes(keys_df: DataFrame, remaining_bits: int) -> list[Row]:
    return sorted(
        keys_df.groupBy("stratum", shiftright("key", remaining_bits)).count().collect()
    )
