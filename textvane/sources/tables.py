"""Batch and streaming readers for Parquet tables."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from textvane.errors import MissingColumnsError
from textvane.sources.filesystem import Location

# The typical size of a file split and of a Parquet row group.
_SPLIT_BYTES = 128 * 1024 * 1024
# Below this size, task startup overhead exceeds the time spent processing the text.
_MIN_TASK_BYTES = 128 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_texts(spark: SparkSession, path: str, partition_key: str) -> DataFrame:
    """Read a table for CPU-intensive processing, repartitioning it if the scan would leave cores idle."""
    df = spark.read.parquet(path)
    if (
        partition_key not in df.columns
        or len(df.inputFiles()) >= spark.sparkContext.defaultParallelism
    ):
        return df
    return repartition_if_small(df, path, [partition_key])


def repartition_if_small(
    df: DataFrame, path: str, partition_keys: Sequence[str]
) -> DataFrame:
    """Repartition a small input across as many cores as its size justifies. Large inputs are returned unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = Location(df.sparkSession, str(path)).size()
    if size_bytes >= parallelism * _SPLIT_BYTES:
        return df
    return df.repartition(
        min(parallelism, 2 + size_bytes // _MIN_TASK_BYTES), *partition_keys
    )


def stream_table(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and newly arriving Parquet files at ``path`` with an explicit schema.

    Unless ``files_per_batch`` is set, a backlog is processed in micro-batches of one split per core.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", spark.sparkContext.defaultParallelism * _SPLIT_BYTES
        )
    if Location(spark, path).is_file():
        # The file stream source requires a folder or a glob, so use a glob that matches only this file.
        folder, slash, name = path.rpartition("/")
        path = f"{folder}{slash}{{{name}}}"
    return reader.parquet(path)


def require_columns(
    df: DataFrame, required_columns: Iterable[str], description: str
) -> None:
    """Raise ``MissingColumnsError`` if any required column is missing."""
    missing = [name for name in required_columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(description, missing)
