"""Mix sources to target weights by upsampling and downsampling whole documents.

Each source's sampling rate is its target divided by its total word count. A document is emitted ``floor(rate)``
times, plus once more if a seeded hash of its id falls below the fractional part of the rate. Source statistics stay in
a DataFrame, so the number of sources is unbounded, and no step collects a source's documents in one place.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from textvane.errors import SettingsError
from textvane.execution import (
    Scratch,
    broadcast_if_small,
    checkpoint_to_parquet,
    create_small_df,
)
from textvane.llm.words import WORD_PATTERN
from textvane.operators.ordering import with_position


@dataclass(frozen=True)
class Mixture:
    """Settings for allocating ``budget`` times the corpus word count across sources by weight.

    ``weights`` is either a mapping from source to weight, where missing sources get 0, or a sequence cycled over the
    sources in code-point order, nulls last. Each source is capped at ``max_rate`` times its own word count, and any
    excess is redistributed among the others.

    Each document is sampled once regardless of its length, so a source meets its target in expectation.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_rate: float = 4.0
    seed: int = 42

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not (
            weights and all(weight >= 0 for weight in weights) and sum(weights) > 0
        ):
            raise SettingsError("weights may not be negative, and one must be positive")
        if not (self.budget >= 0 and self.max_rate > 0):
            raise SettingsError(f"not a valid mixture: {self}")


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute how many copies of each row of ``docs`` (doc_id, text, source) the mix includes.

    Returns doc_id, source, ``size`` (word count), the source's ``source_size``, ``target`` and ``rate``, and
    ``copies``. A null text has size 0 and is sampled normally, but a source with no words has rate 0. Null is treated
    as a separate source. Duplicate rows are all counted and share a sampling key; rows with a null id are keyed by text.
    Texts are counted in full, no other columns are read, and empty input returns no rows.
    """
    sizes = checkpoint_to_parquet(_compute_document_sizes(docs))
    plan = _with_copy_counts(
        sizes, _compute_sampling_rates(sizes, mixture), mixture.seed
    )
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Resample ``docs`` using the copy counts described in :func:`plan_mix`, preserving all columns."""
    with Scratch(docs.sparkSession, "mixing") as scratch:
        rates = _compute_sampling_rates(
            scratch.pin(_compute_document_sizes(docs)), mixture
        )
    plan = _with_copy_counts(
        docs.select("source", _sampling_key(), struct("*").alias("row")),
        rates,
        mixture.seed,
    )
    return plan.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")


def _sampling_key() -> Column:
    return (
        when(col("doc_id").isNull(), xxhash64("text"))
        .otherwise(xxhash64("doc_id"))
        .alias("draw_key")
    )


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    return docs.select("doc_id", "source", _sampling_key(), word_count.alias("size"))


def _with_copy_counts(df: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    uniform = (
        shiftrightunsigned(xxhash64("draw_key", lit(seed).cast("long")), 11) / 2.0**53
    )
    copies = floor("rate") + (uniform < col("rate") - floor("rate")).cast("long")
    return df.join(rates, col("source").eqNullSafe(col("name"))).withColumn(
        "copies", copies
    )


def _compute_sampling_rates(sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Return a materialised lookup table of each source's ``name``, ``source_size``, ``target`` and ``rate``."""
    with Scratch(sizes.sparkSession, "sources") as scratch:
        totals = scratch.pin(
            sizes.groupBy(col("source").alias("name")).agg(
                F.sum("size").alias("source_size")
            )
        )
        sources = scratch.pin(_with_source_weights(totals, mixture.weights))
        target = least(
            mixture.max_rate * col("source_size"),
            _solve_words_per_weight(sources, mixture) * col("weight"),
        )
        rate = least(
            coalesce(try_divide(target, "source_size"), lit(0.0)),
            lit(float(mixture.max_rate)),
        )
        return broadcast_if_small(
            sources.select(
                "name", "source_size", target.alias("target"), rate.alias("rate")
            )
        )


def _with_source_weights(
    totals: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = create_small_df(
            totals.sparkSession, weights.items(), "source string, weight double"
        )
        totals = totals.join(
            broadcast(weights_df), col("source").eqNullSafe(col("name")), "left"
        )
        weight = coalesce("weight", lit(0.0))
    else:
        totals = with_position(totals, [col("name").asc_nulls_last()])
        weight = get(
            lit([float(weight) for weight in weights]),
            (col("position") % len(weights)).cast("int"),
        )
    return totals.select("name", "source_size", weight.alias("weight"))


def _solve_words_per_weight(sources: DataFrame, mixture: Mixture) -> float:
    """Find the words per unit weight at which the capped targets sum to the budget, or all sources are capped."""
    words_per_weight = 0.0
    while True:
        is_capped = mixture.max_rate * col("source_size") <= words_per_weight * col(
            "weight"
        )
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size"))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight:
            return words_per_weight
        next_estimate = (
            mixture.budget * total_size - mixture.max_rate * (capped_size or 0)
        ) / uncapped_weight
        if next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate
