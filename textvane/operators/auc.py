"""Per-group ROC AUC, either exact as a rank statistic (Hanley and McNeil, 1982) or estimated from quantile sketches."""

from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    spark_partition_id,
    stddev_pop,
    when,
)

from textvane.functions.scores import is_finite, is_binary_label
from textvane.operators.sketches import quantile_grid

# Pair counts overflow 64-bit integers at a few billion rows.
_PAIR_COUNT_TYPE = "decimal(38, 0)"
# Merge a group's partial counts, one per range partition. Each positive also outranks all negatives in lower ranges.
_MERGE_RANGES_SQL = f"""aggregate(
    sort_array(collect_list(struct(_range, n_pos, n_neg, half_wins))),
    struct(0L AS n_pos, 0L AS n_neg, cast(0 AS {_PAIR_COUNT_TYPE}) AS half_wins),
    (below, part) -> struct(
        below.n_pos + part.n_pos AS n_pos,
        below.n_neg + part.n_neg AS n_neg,
        below.half_wins + part.half_wins + cast(part.n_pos AS {_PAIR_COUNT_TYPE}) * (2 * below.n_neg) AS half_wins))"""


def roc_auc(
    scores: DataFrame,
    group_cols: Sequence[str] = (),
    score: str = "p",
    label: str = "sentiment",
) -> DataFrame:
    """Compute ``n_pos``, ``n_neg`` and the exact ``auc`` per group. The AUC is null if either class is missing.

    A tied pair counts as 0.5. Rows without a finite score or a 0/1 label are ignored, but their group still
    appears in the output. Ties are aggregated before the first shuffle and the distinct scores are
    range-partitioned, so neither a skewed group nor a skewed score ends up in a single task.
    """
    is_valid = is_finite(col(score)) & is_binary_label(col(label))
    score_counts = scores.groupBy(
        *group_cols, when(is_valid, col(score)).alias("_score")
    ).agg(
        count_if(is_valid & (col(label) == 1)).alias("n_pos"),
        count_if(is_valid & (col(label) == 0)).alias("n_neg"),
    )
    sorted_df = score_counts.repartitionByRange(
        *group_cols, "_score"
    ).sortWithinPartitions(*group_cols, "_score")
    counts = sorted_df.select(*group_cols, "n_pos", "n_neg")
    partials = (
        counts.mapInArrow(
            _compute_partial_auc_counts,
            counts.withColumn("half_wins", lit(None).cast(_PAIR_COUNT_TYPE)).schema,
        )
        .groupBy(*group_cols, spark_partition_id().alias("_range"))
        .agg(*(F.sum(name).alias(name) for name in ("n_pos", "n_neg", "half_wins")))
    )
    totals = (
        partials.groupBy(*group_cols)
        .agg(expr(_MERGE_RANGES_SQL).alias("_total"))
        .select(*group_cols, "_total.*")
    )
    auc = expr("try_divide(double(half_wins), 2D * n_pos * n_neg)")
    return totals.withColumn("auc", auc).drop("half_wins")


def _compute_partial_auc_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate counts by group in a sorted partition. Each positive adds 2 per lower-ranked negative and 1 per tie."""
    last_group, running_negatives = None, 0
    for batch in batches:
        keys, n_pos, n_neg = (
            batch.columns[:-2],
            batch["n_pos"].to_numpy(),
            batch["n_neg"].to_numpy(),
        )
        is_group_start = np.arange(len(batch)) == 0
        for key in keys:
            is_group_start[1:] |= (
                np.diff(
                    key.dictionary_encode(null_encoding="encode").indices.to_numpy()
                )
                != 0
            )
        starts = np.flatnonzero(is_group_start)
        n_neg_below = np.cumsum(n_neg) - n_neg
        group_offsets = n_neg_below[starts]
        group_offsets[0] -= running_negatives * (
            [key[0].as_py() for key in keys] == last_group
        )
        n_neg_below -= group_offsets[np.cumsum(is_group_start) - 1]
        last_group = [key[-1].as_py() for key in keys]
        running_negatives = n_neg_below[-1] + n_neg[-1]

        weights = 2 * n_neg_below + n_neg
        dtype = np.int64 if int(n_pos.sum()) * int(weights.max()) < 2**63 else object
        pair_counts = [
            Decimal(int(total))
            for total in np.add.reduceat(
                n_pos.astype(dtype) * weights.astype(dtype), starts
            )
        ]
        sums = [
            np.add.reduceat(n_pos, starts),
            np.add.reduceat(n_neg, starts),
            pa.array(pair_counts, pa.decimal128(38)),
        ]
        yield pa.record_batch(
            [*(key.take(starts) for key in keys), *sums],
            [*batch.schema.names, "half_wins"],
        )


def overall_auc(scores: DataFrame, score: str = "p") -> float | None:
    """Return the exact AUC over all rows, or None if either class is missing."""
    return roc_auc(scores, score=score).first()["auc"]


def summarize_folds(fold_aucs: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the count, mean, population standard deviation, min and max of the non-null fold AUCs."""
    return fold_aucs.groupBy(*group_cols).agg(
        count("auc").cast("int").alias("n_folds"),
        avg("auc").alias("mean_auc"),
        stddev_pop("auc").alias("std_auc"),
        F.min("auc").alias("min_auc"),
        F.max("auc").alias("max_auc"),
    )


def approximate_auc(
    scores: DataFrame,
    group_cols: Sequence[str] = (),
    score: str = "p",
    label: str = "sentiment",
) -> DataFrame:
    """Approximate :func:`roc_auc` in a single aggregation. Counts are exact and ``auc`` is accurate to within 0.0012.

    Each class is summarised by evenly spaced quantiles, and the AUC is estimated from the two summaries.
    The error is bounded by the sum of their rank errors, even when scores are clustered or tied.
    Only sketches are shuffled, and the input may be a streaming DataFrame.
    """
    positive_score, negative_score = (
        when(is_finite(col(score)) & (col(label) == value), col(score))
        for value in (1, 0)
    )
    sketches = scores.groupBy(*group_cols).agg(
        count(positive_score).alias("n_pos"),
        count(negative_score).alias("n_neg"),
        quantile_grid(positive_score).alias("_positives"),
        quantile_grid(negative_score).alias("_negatives"),
    )
    auc = arrow_udf(_compute_grid_aucs, "double")("_positives", "_negatives")
    return sketches.select(*group_cols, "n_pos", "n_neg", auc.alias("auc"))


def _compute_grid_aucs(positives: pa.Array, negatives: pa.Array) -> pa.Array:
    """Return the AUC for each pair of ascending quantile grids, or null if either grid is null."""

    def grid_auc(positive_grid: pa.Array, negative_grid: pa.Array) -> float:
        ranks = [
            np.searchsorted(negative_grid, positive_grid, side)
            for side in ("left", "right")
        ]
        return np.mean(ranks) / len(negative_grid)

    pairs = zip(positives, negatives, strict=True)
    return pa.array(
        [
            grid_auc(a.values, b.values) if a.is_valid and b.is_valid else None
            for a, b in pairs
        ],
        pa.float64(),
    )
