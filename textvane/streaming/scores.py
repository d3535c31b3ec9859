"""Streaming jobs that blend scores, keep the latest predictions and track AUC.

Rows may arrive arbitrarily late, so none of these jobs sets a watermark that would drop them.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    col,
    current_timestamp,
    exists,
    expr,
    isnull,
    struct,
    when,
)

from textvane.errors import SettingsError
from textvane.functions.scores import (
    sum_in_order,
    is_finite,
    nan_to_null,
    positive_probability,
)
from textvane.operators.alignment import ID_MISMATCH, OK, REJECTION_REASONS
from textvane.operators.auc import approximate_auc
from textvane.operators.corpus import filter_valid_labels
from textvane.sources.versions import publish_table
from textvane.streaming.jobs import MicroBatchConfig, StreamJob

PREDICTION_SCHEMA = "file_name string, line_no long, id string, sentiment double"
CALL_SCHEMA = "call_id long, model_name string, id string, logits array<float>, scored_at timestamp"
HELD_OUT_SCHEMA = "line_no long, model_name string, fold int, p double"

STATUS_UNMATCHED = "no_partner"


def blend_score_stream(
    spark: SparkSession,
    source_path: str,
    job_dir: str,
    weights: Mapping[str, float],
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> StreamJob:
    """Append each line's weighted mean as soon as its score has arrived from every file in ``weights``.

    The table is a changelog of each line's ``status``; read it with :func:`get_blended_lines` and
    :func:`get_unblended_lines`. The only state is one aggregation by line, which keeps the first record from each
    file, so duplicate scores are ignored and not logged.
    """
    total_weight = sum(weights.values())
    if not total_weight or not math.isfinite(total_weight):
        raise SettingsError(REJECTION_REASONS["bad_weights"])

    job = StreamJob(
        spark, job_dir, pace, "line_no long, id string, sentiment double, status string"
    )
    scores = job.read(source_path, PREDICTION_SCHEMA).filter(
        col("file_name").isin(list(weights))
    )
    # In a streaming query, current_timestamp() is the micro-batch timestamp, which is stable across replays.
    scores = scores.withColumn(
        "delivery", struct(current_timestamp().alias("arrived"), "id", "sentiment")
    )
    first_records = (
        F.min(when(col("file_name") == name, col("delivery"))) for name in weights
    )
    lines = scores.groupBy("line_no").agg(array(*first_records).alias("files"))
    files = col("files")
    updated_lines = lines.filter(array_contains(files["arrived"], current_timestamp()))
    status = (
        when(array_min(files["id"]) != array_max(files["id"]), ID_MISMATCH)
        .when(exists(files, isnull), STATUS_UNMATCHED)
        .otherwise(OK)
    )
    mean = sum_in_order(
        weight / total_weight * files[i]["sentiment"]
        for i, weight in enumerate(weights.values())
    )
    output_cols = {
        "id": array_min(files["id"]),
        "sentiment": when(status == OK, nan_to_null(mean)),
        "status": status,
    }
    return job.write(updated_lines.withColumns(output_cols).drop("files"))


def get_blended_lines(changelog: DataFrame) -> DataFrame:
    """Return ``line_no``, ``id`` and ``sentiment`` for the completed lines of a streaming blend."""
    return changelog.filter(col("status") == OK).drop("status")


def get_unblended_lines(changelog: DataFrame) -> DataFrame:
    """Return the unblended lines with their ``status``: ``id_mismatch``, or ``no_partner`` if scores are pending."""
    lines = changelog.groupBy("line_no").agg(
        expr(f"bool_or(status = '{OK}') AS blended"),
        expr(f"bool_or(status = '{ID_MISMATCH}') AS mismatched"),
    )
    return lines.filter("NOT blended").selectExpr(
        "line_no", f"IF(mismatched, '{ID_MISMATCH}', '{STATUS_UNMATCHED}') AS status"
    )


def track_latest_predictions(
    spark: SparkSession,
    source_path: str,
    job_dir: str,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> StreamJob:
    """Upsert the probability from the latest call for each model and id, breaking ties by highest ``call_id``.

    Null timestamps are treated as oldest. Calls without an id or without two finite logits are quarantined.
    Map-side partial aggregation limits skew: a hot key shuffles only one row per task.
    """
    schema = "model_name string, id string, call_id long, scored_at timestamp, p double"
    job = StreamJob(spark, job_dir, pace, schema, keys=("model_name", "id"))
    calls = job.read(source_path, CALL_SCHEMA).withColumn(
        "p", positive_probability(col("logits"))
    )
    is_valid = col("id").isNotNull() & col("p").isNotNull()
    latest_call = F.max(struct("scored_at", "call_id", "p")).alias("call")
    latest_df = calls.filter(is_valid).groupBy("model_name", "id").agg(latest_call)
    return job.write(latest_df.select("model_name", "id", "call.*")).set_aside(
        calls.filter(~is_valid).drop("p")
    )


def track_model_auc(
    spark: SparkSession,
    source_path: str,
    labeled_df: DataFrame,
    job_dir: str,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> StreamJob:
    """Maintain exact class counts and an approximate AUC for each model and fold.

    Scores are deduplicated by line and model. State holds the keys of all valid scores seen so far, plus two quantile
    sketches per model and fold. Each micro-batch reads only its new scores and a column-pruned copy of the labels.
    """
    schema = "model_name string, fold int, n_pos long, n_neg long, auc double"
    job = StreamJob(spark, job_dir, pace, schema, keys=("model_name", "fold"))
    labels = (
        filter_valid_labels(labeled_df)
        .select("line_no", col("sentiment").cast("byte"))
        .sortWithinPartitions("line_no")
    )
    labels = spark.read.schema(labels.schema).parquet(
        publish_table(labels, f"{job_dir}/labels")
    )
    valid_df = (
        job.read(source_path, HELD_OUT_SCHEMA)
        .filter(is_finite(col("p")))
        .join(labels, "line_no")
    )
    return job.write(
        approximate_auc(
            valid_df.dropDuplicates(["line_no", "model_name"]), ["model_name", "fold"]
        )
    )
