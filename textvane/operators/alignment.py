"""Alignment checks for prediction files and validation of blend requests.

*Predictions* have one row per ``file_name`` and ``line_no``, with ``id`` and the score in ``sentiment``.
*Requests* have ``request_id``, ``blend_method``, ``inputs`` (file names) and ``weights``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

MEAN = "mean"
RANK_MEAN = "rank_mean"
LOGIT_MEAN = "logit_mean"
METHODS = (MEAN, RANK_MEAN, LOGIT_MEAN)

OK = "ok"
ID_MISMATCH = "id_mismatch"
# Reasons for rejecting a request, in the order they are checked.
REJECTION_REASONS = {
    "bad_method": f"the method must be one of {', '.join(METHODS)}",
    "no_inputs": "there are no inputs",
    "weight_count": "there must be one weight for each input",
    "bad_weights": "the weights must be finite and must not add up to 0",
    "missing_file": "an input holds no predictions",
    ID_MISMATCH: "an input's ids differ from those of the first input",
}


def validate_requests(requests: DataFrame, predictions: DataFrame) -> DataFrame:
    """Validate each request before blending.

    Returns ``request_id``, ``blend_method`` (``mean`` if null), ``inputs``, ``status`` (``ok`` or a key of
    ``REJECTION_REASONS``), the first offending ``bad_input``, and ``shares``, the weights normalised to sum to 1. A
    request with mismatched ids keeps its ``shares``, because it can still be blended by id.

    Files are compared by a 128-bit fingerprint of their (line, id) pairs, which takes a single scan and avoids
    shuffling the rows.
    """
    fingerprints = predictions.groupBy("file_name").agg(
        expr(
            "array(count(*), bit_xor(xxhash64(line_no, id)), bit_xor(xxhash64(1, id, line_no))) AS fingerprint"
        )
    )
    request_files = (
        requests.selectExpr("request_id", "posexplode(inputs) AS (slot, file_name)")
        .join(fingerprints, "file_name", "left")
        .groupBy("request_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(slot, file_name, fingerprint))) AS files"
            )
        )
    )
    enriched = requests.join(request_files, "request_id", "left").selectExpr(
        "request_id",
        f"coalesce(blend_method, '{MEAN}') AS blend_method",
        "inputs",
        "IF(size(weights) > 0, weights, array_repeat(1D, size(inputs))) AS weights",
        "filter(files, file -> file.fingerprint IS NULL).file_name AS absent",
        "filter(files, file -> file.fingerprint != files[0].fingerprint).file_name AS unlike",
    )
    validated = enriched.withColumn(
        "total", expr("aggregate(weights, 0D, (total, weight) -> total + weight)")
    ).withColumn(
        "status",
        expr(f"""CASE
            WHEN blend_method NOT IN {METHODS} THEN 'bad_method'
            WHEN inputs IS NULL OR size(inputs) = 0 THEN 'no_inputs'
            WHEN size(weights) != size(inputs) THEN 'weight_count'
            WHEN exists(weights, weight -> weight IS NULL OR abs(weight) >= double('inf')) OR total = 0
                THEN 'bad_weights'
            WHEN size(absent) > 0 THEN 'missing_file'
            WHEN size(unlike) > 0 THEN '{ID_MISMATCH}'
            ELSE '{OK}' END"""),
    )
    return validated.selectExpr(
        "request_id",
        "blend_method",
        "inputs",
        "status",
        f"CASE status WHEN 'missing_file' THEN absent[0] WHEN '{ID_MISMATCH}' THEN unlike[0] END AS bad_input",
        f"IF(status IN ('{OK}', '{ID_MISMATCH}'), transform(weights, weight -> weight / total), NULL) AS shares",
    )


def compare_files(predictions: DataFrame, base_file: str | None = None) -> DataFrame:
    """Compare each file with ``base_file``, which defaults to the first file by name.

    For each file, counts the rows, the missing, extra and duplicate ids, the non-finite scores, and the
    lines that do not match the base file. Ids are aggregated per file before the join, so a
    placeholder id repeated on many lines is joined only once.
    """
    if base_file is None:
        (base_file,) = predictions.agg(F.min("file_name")).first()
    base_df = predictions.filter(col("file_name") == lit(base_file))
    n_base_rows, n_base_ids = base_df.agg(count("*"), count_distinct("id")).first()

    line_stats = (
        predictions.join(
            base_df.selectExpr("line_no", "id AS base_id", "true AS in_base"),
            "line_no",
            "left",
        )
        .groupBy("file_name")
        .agg(
            expr("count(*) AS n_rows"),
            expr(
                "count_if(sentiment IS NULL OR abs(sentiment) >= double('inf')) AS bad_scores"
            ),
            expr(
                f"count(*) + {n_base_rows} - count(in_base) - count_if(in_base AND id <=> base_id) AS mismatched_lines"
            ),
        )
    )
    id_stats = (
        predictions.groupBy("file_name", "id")
        .count()
        .join(base_df.selectExpr("id", "true AS in_base").distinct(), "id", "left")
        .groupBy("file_name")
        .agg(
            expr(f"{n_base_ids} - count(in_base) AS missing_ids"),
            expr("count(id) - count(in_base) AS extra_ids"),
            expr("count_if(count > 1) AS repeated_ids"),
        )
    )
    return line_stats.join(id_stats, "file_name").selectExpr(
        "file_name",
        "n_rows",
        "missing_ids",
        "extra_ids",
        "repeated_ids",
        "bad_scores",
        "mismatched_lines",
        "mismatched_lines = 0 AS aligned",
    )
