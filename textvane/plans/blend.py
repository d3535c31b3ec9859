"""Jobs that blend prediction files, for a single request or a table of requests."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from textvane.errors import InputError
from textvane.execution import pin, create_small_df
from textvane.operators.alignment import MEAN, OK, REJECTION_REASONS, validate_requests
from textvane.operators.blending import blend_by_line
from textvane.operators.ordering import with_running_totals
from textvane.sources.lines import REFUSED_FILE
from textvane.sources.predictions import (
    check_output_path,
    parse_prediction_files,
    write_prediction_files,
    write_predictions,
)
from textvane.sources.quarantine import set_aside
from textvane.sources.versions import publish_table

log = logging.getLogger(__name__)


class BlendResult(NamedTuple):
    """Result of a blend. In ``inputs`` and ``predictions``, ``line_no`` is the 1-based data row number per file.

    ``inputs`` also has ``file_line``, the physical line on which each row starts.
    """

    predictions: DataFrame
    inputs: DataFrame
    shares: list[float]
    output: str


def blend_files(
    spark: SparkSession,
    inputs: Sequence[str],
    output: str,
    method: str = MEAN,
    weights: Sequence[float] | None = None,
    single_file: bool = True,
    quarantine: str | None = None,
) -> BlendResult:
    """Blend prediction files that list the same ids in the same order, and write the result.

    Weights are equal by default, may be negative, and are normalized by their sum. An invalid request raises an
    error that names the offending input. Files may be compressed, and quoted ids may span multiple lines.
    Malformed lines are written to ``quarantine`` if it is set, and raise an error otherwise.
    """
    paths = [str(path) for path in inputs]
    if not paths:
        raise InputError(REJECTION_REASONS["no_inputs"])
    check_output_path(spark, output, single_file)
    predictions = read_prediction_inputs(spark, list(dict.fromkeys(paths)), quarantine)
    request = create_small_df(
        spark,
        [(0, method, paths, weights and list(weights))],
        "request_id long, blend_method string, inputs array<string>, weights array<double>",
    )
    validated = pin(validate_requests(request, predictions))
    result = validated.first()
    if result.status != OK:
        raise InputError(
            REJECTION_REASONS[result.status]
            + (f": {result.bad_input}" if result.bad_input else "")
        )
    log.info("blending by %s with the weights %s", result.blend_method, result.shares)

    blended = pin(
        blend_by_line(validated, predictions, result.blend_method).drop("request_id")
    )
    return BlendResult(
        blended,
        predictions,
        result.shares,
        write_predictions(blended, output, single_file),
    )


def review_requests(
    requests: DataFrame, predictions: DataFrame, report: str
) -> DataFrame:
    """Validate requests and write each one's status, offending input and normalized weights to ``report`` as JSON."""
    validated = pin(validate_requests(requests, predictions))
    log.info(
        "the status and weights of each request are in %s",
        publish_table(validated, report, "json"),
    )
    return validated


def process_requests(
    requests: DataFrame,
    predictions: DataFrame,
    method: str,
    output: str,
    report: str,
    single_file: bool = True,
) -> DataFrame:
    """Blend all valid requests for ``method`` in one batch, and write ``request_<id>.csv`` for each.

    A rejected request does not fail the others; its rejection reason is written to ``report``.
    """
    blended = pin(
        blend_by_line(
            review_requests(requests, predictions, report), predictions, method
        )
    )
    output_df = blended.withColumn(
        "file_name", expr("'request_' || request_id || '.csv'")
    )
    write_prediction_files(output_df, output, single_file)
    return blended


def read_prediction_inputs(
    spark: SparkSession, paths: Sequence[str], quarantine: str | None = None
) -> DataFrame:
    """Read prediction files, using each file's path as its ``file_name``.

    An invalid header always raises an error. Malformed lines raise an error unless ``quarantine`` is set.
    """
    parsed = parse_prediction_files(spark, paths)
    file_audits = parsed.audit().collect()
    if quarantine:
        set_aside(parsed.rejected(), quarantine, "prediction_lines")
    if any(
        not audit.header_ok or (audit.n_rejected and not quarantine)
        for audit in file_audits
    ):
        error = (
            parsed.rejected()
            .orderBy(col("reason") != REFUSED_FILE, "file_name", "file_line")
            .first()
        )
        reason = (
            "the header must start with id,sentiment"
            if error.reason == REFUSED_FILE
            else error.reason
        )
        raise InputError(f"{error.file_name}, line {error.file_line}: {reason}")

    rows = parsed.accepted().withColumn("line_no", col("file_line") - 1)
    if (
        rows.groupBy("file_name")
        .agg(expr("max(line_no) > count(*) AS has_gaps"))
        .filter("has_gaps")
        .count()
    ):
        # Renumber the rows so that blank, malformed and continuation lines do not misalign the files.
        rows = with_running_totals(
            rows.withColumn("line_no", lit(1)),
            {"line_no": F.sum},
            "file_line",
            ["file_name"],
        )
    return pin(rows.select("file_name", "line_no", "id", "sentiment", "file_line"))
