"""Cluster execution utilities: shared scratch storage, size checks and concurrent actions."""

import gc
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from textvane.errors import InputError, SettingsError
from textvane.sources.filesystem import hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 1_000_000
MAX_CONCURRENT_ACTIONS = 8

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
_SHARED_DIR_LOCK = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder for as long as it runs.
    """
    sc = spark.sparkContext
    with _SHARED_DIR_LOCK:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
                raise SettingsError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="textvane-")
            fs, temp_path = hadoop_path(spark, shared_dir)
            fs.deleteOnExit(temp_path)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str, parent: str | None = None) -> str:
    """Return a unique path under ``parent``, which defaults to the shared directory."""
    return (
        f"{(parent or get_shared_dir(spark)).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    )


def pin(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame as a reliable checkpoint that survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Checkpoint to Parquet, which is much cheaper than :func:`pin` for many narrow rows or column-pruned scans.

    The files are kept until the application exits, since a lazily evaluated result may still read them.
    """
    return Scratch(rows.sparkSession, "pinned").pin(rows)


class Scratch:
    """A temporary directory for intermediate data under ``parent``, which defaults to the shared directory.

    It is deleted on context exit when used as a context manager, and on application exit otherwise.
    """

    def __init__(
        self, spark: SparkSession, prefix: str, parent: str | None = None
    ) -> None:
        self.folder = scratch_folder(spark, prefix, parent)
        self._system, self._path = hadoop_path(spark, self.folder)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.close()

    def close(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)

    def new_path(self) -> str:
        """Return a unique path in this directory."""
        return f"{self.folder}/{uuid.uuid4().hex}"

    def pin(self, rows: DataFrame) -> DataFrame:
        """Write a DataFrame to Parquet in this directory and read it back."""
        path = self.new_path()
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


class IterationCheckpoint:
    """A checkpoint for iterative algorithms that retains only the latest state in a scratch directory."""

    def __init__(self, scratch: Scratch) -> None:
        self._parent, self._current = scratch.folder, None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write a new checkpoint before deleting the previous one, which ``rows`` may depend on."""
        previous, self._current = self._current, Scratch(
            rows.sparkSession, "version", self._parent
        )
        checkpointed_df = self._current.pin(rows)
        if previous:
            previous.close()
        return checkpointed_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame and unpersist it on context exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection on the driver, which Spark relies on to clean up unused shuffle files."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def limit_partitions(rows: DataFrame, partitions_per_core: int = 8) -> DataFrame:
    """Cap the number of partitions per core, for passes where each partition emits a model-sized aggregate."""
    return rows.coalesce(
        partitions_per_core * rows.sparkSession.sparkContext.defaultParallelism
    )


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Checkpoint a narrow join input and add a broadcast hint if it has at most ``max_rows`` rows.

    Larger inputs use a sort-merge join, where adaptive query execution handles skewed keys.
    """
    checkpointed_df = pin(rows)
    return (
        broadcast(checkpointed_df)
        if checkpointed_df.count() <= max_rows
        else checkpointed_df.hint("merge")
    )


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a small DataFrame, such as a model, to Arrow. Raise ``InputError`` if it exceeds ``max_rows``."""
    if rows.count() > max_rows:
        raise InputError(f"{description} has more than {max_rows:,} rows")
    return rows.toArrow()


def broadcast_value(value: Any) -> Broadcast:
    """Broadcast a model-sized value to the executors. The caller must ensure it is small enough."""
    return SparkSession.active().sparkContext.broadcast(value)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of parameters or metrics that can be read without a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


class ResourceBudget:
    """A weighted semaphore for concurrent actions. An action that requests more than the total runs alone."""

    def __init__(self, total: int) -> None:
        self._total = total
        self._left = total
        self._returned = threading.Condition()

    @contextmanager
    def using(self, amount: int) -> Iterator[None]:
        """Acquire ``amount``, blocking until it is available, and release it on context exit."""
        amount = min(amount, self._total)
        with self._returned:
            self._returned.wait_for(lambda: self._left >= amount)
            self._left -= amount
        try:
            yield
        finally:
            with self._returned:
                self._left += amount
                self._returned.notify_all()


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Any]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
