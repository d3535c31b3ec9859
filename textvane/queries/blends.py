"""Queries that validate, rank, blend and write the prediction files in ``submission_rows``."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, lit, transform

from textvane.errors import InputError
from textvane.execution import run_concurrently, scratch_folder, create_small_df
from textvane.operators import blending
from textvane.operators.alignment import (
    LOGIT_MEAN,
    MEAN,
    OK,
    RANK_MEAN,
    validate_requests,
    compare_files,
)
from textvane.plans.blend import blend_files, review_requests, process_requests
from textvane.sources.filesystem import Location
from textvane.sources.lines import is_visible_file_name
from textvane.sources.predictions import (
    read_records,
    read_written_predictions,
    write_prediction_files,
)
from textvane.sources.tables import read_table

log = logging.getLogger(__name__)

_ARCHIVE_SUFFIXES = [".zst", ".tar.gz"]
_COMPRESSED_RUNS = {
    "run_01.csv": "a.csv.bz2",
    "run_03.csv": "b.csv.xz",
    "run_07.csv": "c.csv",
}
# Input files and weights for each output, in execution order.
_COMPRESSED_BLENDS = {
    "mix.csv.gz": {"a.csv.bz2": 1, "b.csv.xz": 3},
    "final.csv.zip": {"mix.csv.gz": 1, "c.csv": 1},
}


def check_blend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each blend request's validation status and, if it is valid, its normalized weights."""
    validated_df = validate_requests(*_read_requests_and_predictions(spark, data_dir))
    return validated_df.selectExpr(
        "request_id",
        "status",
        "bad_input",
        f"IF(status = '{OK}', shares, NULL) AS shares",
    )


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each prediction file differs from the first one."""
    return compare_files(read_table(spark, data_dir, "submission_rows"))


def rank_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's rank and percentile within its file."""
    return blending.with_percentiles(
        read_table(spark, data_dir, "submission_rows")
    ).drop("sentiment")


def blend_files_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the weighted mean requests and write one file per request."""
    return _run_blend_requests(spark, data_dir, MEAN)


def blend_files_rank_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the weighted mean rank requests and write one file per request."""
    return _run_blend_requests(spark, data_dir, RANK_MEAN)


def blend_files_logit_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the weighted mean log-odds requests and write one file per request."""
    return _run_blend_requests(spark, data_dir, LOGIT_MEAN)


def blend_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the weighted mean requests, matching rows by id so that line order does not matter."""
    requests, predictions = _read_requests_and_predictions(spark, data_dir)
    return blending.blend_by_id(validate_requests(requests, predictions), predictions)


def approx_rank_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the weighted mean rank requests using quantile sketches instead of sorting."""
    requests, predictions = _read_requests_and_predictions(spark, data_dir)
    validated_df = review_requests(
        requests, predictions, scratch_folder(spark, "blend-report")
    )
    return blending.blend_by_approximate_rank(validated_df, predictions)


def write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each prediction table as an uncompressed CSV file and return the rows read back."""
    output = scratch_folder(spark, "predictions")
    write_prediction_files(
        read_table(spark, data_dir, "submission_rows"), output, compress=False
    )
    return read_written_predictions(spark, output, unpack=False)


def publish_prediction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each prediction table as one file, overwriting a longer version, and return all stored records."""
    predictions = read_table(spark, data_dir, "submission_rows").filter(
        is_visible_file_name(col("file_name"))
    )
    folder = scratch_folder(spark, "published")
    for df in (predictions.union(predictions), predictions):
        write_prediction_files(df, folder, compress=False)
    return read_records(spark, folder, unpack=False).withColumnRenamed(
        "file_name", "path"
    )


def archive_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each prediction table as a Zstandard file for downstream jobs and as a tar archive for distribution.

    Returns the rows read back from both, so that the copies can be verified before the source table is dropped.
    """
    folder = scratch_folder(spark, "archive")
    predictions = read_table(spark, data_dir, "submission_rows")
    archive_names = transform(
        lit(_ARCHIVE_SUFFIXES), lambda suffix: concat("file_name", suffix)
    )
    write_prediction_files(
        predictions.withColumn("file_name", explode(archive_names)), folder
    )
    return read_written_predictions(spark, folder)


def blend_compressed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write three runs as bzip2, xz and plain files, blend two into gzip, then blend that with the third into zip.

    Returns the rows read back from all five files, with each file's first two (magic) bytes. A rejected blend
    writes no file.
    """
    folder = Location(spark, scratch_folder(spark, "compressed"))
    runs = read_table(spark, data_dir, "submission_rows").filter(
        col("file_name").isin(*_COMPRESSED_RUNS)
    )
    write_prediction_files(
        runs.replace(_COMPRESSED_RUNS, subset=["file_name"]), folder.path
    )
    for output, input_weights in _COMPRESSED_BLENDS.items():
        try:
            paths = [(folder / name).path for name in input_weights]
            blend_files(
                spark, paths, (folder / output).path, MEAN, list(input_weights.values())
            )
        except InputError as error:
            log.warning("%s is not written: %s", output, error)

    def read_with_magic_bytes(name: str) -> DataFrame:
        df = read_written_predictions(spark, (folder / name).path, name).fillna(
            "", "id"
        )
        return df.withColumn("magic", lit((folder / name).read_bytes(2).hex()))

    empty_df = create_small_df(
        spark,
        [],
        "file_name string, row_no long, id string, sentiment double, magic string",
    )
    file_dfs = run_concurrently(
        spark, [partial(read_with_magic_bytes, name) for name in folder.children()]
    )
    return reduce(DataFrame.union, file_dfs, empty_df)


def _run_blend_requests(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    folder = scratch_folder(spark, "blends")
    return process_requests(
        *_read_requests_and_predictions(spark, data_dir),
        method,
        f"{folder}/output",
        f"{folder}/report",
    )


def _read_requests_and_predictions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "blend_requests"), read_table(
        spark, data_dir, "submission_rows"
    )
