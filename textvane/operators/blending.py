"""Blending of prediction files by weighted mean, mean rank or mean log-odds.

Functions take predictions in the schema that :func:`textvane.operators.alignment.validate_requests` accepts and
requests in the schema it returns. Any number of requests is processed in a single pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from textvane.errors import SettingsError
from textvane.execution import broadcast_if_small
from textvane.functions.scores import finite_or_null, logit, nan_to_null, sigmoid
from textvane.operators.alignment import (
    ID_MISMATCH,
    LOGIT_MEAN,
    MEAN,
    METHODS,
    OK,
    RANK_MEAN,
    REJECTION_REASONS,
)
from textvane.operators.ordering import with_position
from textvane.operators.sketches import QUANTILES, quantile_grid

# Quantile grids take 8 kB each.
_MAX_BROADCAST_GRIDS = 10_000


def with_percentiles(predictions: DataFrame) -> DataFrame:
    """Add ``score_rank``, the zero-based rank by score within each file, and the matching ``percentile`` in [0, 1].

    Ties are broken by line number. Missing scores sort last.
    """
    sort_cols = [nan_to_null(col("sentiment")).asc_nulls_last(), "line_no"]
    return with_position(predictions, sort_cols, ["file_name"]).select(
        *predictions.columns,
        col("position").alias("score_rank"),
        expr("position / greatest(1, group_size - 1) AS percentile"),
    )


def blend_by_line(
    validated_requests: DataFrame, predictions: DataFrame, method: str
) -> DataFrame:
    """Blend the valid requests for ``method``, returning ``request_id``, ``line_no``, ``id`` and ``sentiment``.

    The mean and mean log-odds are null if any input score is missing. Rows are grouped by line
    number, so an id repeated on many lines does not cause skew.
    """
    if method not in METHODS:
        raise SettingsError(REJECTION_REASONS["bad_method"])
    inputs = _explode_request_inputs(validated_requests, method, [OK])
    if method == RANK_MEAN:
        predictions = with_percentiles(predictions.join(inputs, "file_name", "semi"))
        value = col("percentile")
    else:
        value = logit(col("sentiment")) if method == LOGIT_MEAN else col("sentiment")
    # sum() skips nulls but not NaN, so use NaN to propagate missing scores.
    total = F.sum(col("share") * coalesce(value, lit(float("nan"))))
    blended = (
        predictions.join(inputs, "file_name")
        .groupBy("request_id", "line_no", "id")
        .agg(total.alias("sentiment"))
    )
    postprocess = sigmoid if method == LOGIT_MEAN else nan_to_null
    return blended.withColumn("sentiment", postprocess(col("sentiment")))


def blend_by_id(validated_requests: DataFrame, predictions: DataFrame) -> DataFrame:
    """Blend the ``mean`` requests by matching on id, regardless of line order.

    Returns ``request_id``, ``id``, ``status`` and ``sentiment``. Only ids with status ``ok`` are blended. Other statuses
    are ``missing`` (absent from an input), ``repeated`` (duplicated in an input) and ``no_score`` (null or non-finite).
    """
    inputs = _explode_request_inputs(validated_requests, MEAN, [OK, ID_MISMATCH])
    file_scores = (
        predictions.join(inputs, "file_name", "semi")
        .groupBy("file_name", "id")
        .agg(
            count("*").alias("n_lines"),
            F.max(finite_or_null(col("sentiment"))).alias("score"),
        )
    )
    status_sql = f"""CASE
        WHEN count(*) < max(n_inputs) THEN 'missing'
        WHEN max(n_lines) > 1 THEN 'repeated'
        WHEN count(score) < count(*) THEN 'no_score'
        ELSE '{OK}' END AS status"""
    return (
        file_scores.join(inputs, "file_name")
        .groupBy("request_id", "id")
        .agg(expr(status_sql), expr("sum(share * score) AS sentiment"))
        .withColumn("sentiment", expr(f"IF(status = '{OK}', sentiment, NULL)"))
    )


def blend_by_approximate_rank(
    validated_requests: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Blend the ``rank_mean`` requests without sorting the files. Also returns the per-input ``percentiles``.

    Each score is looked up in its file's quantile grid. The resulting percentile is within 0.002 of an exact
    percentile for that score, is identical for tied scores, and is non-decreasing in the score.
    """
    inputs = _explode_request_inputs(validated_requests, RANK_MEAN, [OK])
    scores = predictions.join(inputs, "file_name", "semi").withColumn(
        "score", nan_to_null(col("sentiment"))
    )
    grids = scores.groupBy("file_name").agg(
        quantile_grid(col("score")).alias("grid"),
        count("score").alias("n_scored"),
        count("*").alias("n_lines"),
    )
    ranked = scores.join(
        broadcast_if_small(grids, _MAX_BROADCAST_GRIDS), "file_name"
    ).withColumn("below", lit(0))
    # Binary search for the number of quantiles below the score, one bit at a time.
    for bit in reversed(range(QUANTILES.bit_length())):
        ranked = ranked.withColumn(
            "below",
            expr(f"below + IF(grid[below + {2**bit - 1}] >= score, 0, {2**bit})"),
        )
    percentile = expr(
        f"least(1D, below / {QUANTILES} * n_scored / greatest(1, n_lines - 1))"
    )
    return (
        ranked.select("file_name", "line_no", "id", percentile.alias("percentile"))
        .join(inputs, "file_name")
        .groupBy("request_id", "line_no", "id")
        .agg(
            expr(
                "sort_array(collect_list(struct(slot, percentile))).percentile AS percentiles"
            ),
            expr("sum(share * percentile) AS sentiment"),
        )
    )


def _explode_request_inputs(
    validated_requests: DataFrame, method: str, statuses: list[str]
) -> DataFrame:
    """Filter requests by method and status, and explode them to one row per input for joining to the predictions."""
    filtered = validated_requests.filter(
        (col("blend_method") == method) & col("status").isin(statuses)
    )
    exploded = filtered.selectExpr(
        "request_id", "shares", "posexplode(inputs) AS (slot, file_name)"
    )
    return broadcast_if_small(
        exploded.selectExpr(
            "request_id",
            "slot",
            "file_name",
            "shares[slot] AS share",
            "size(shares) AS n_inputs",
        )
    )
