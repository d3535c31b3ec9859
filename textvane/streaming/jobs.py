"""Lifecycle management for streaming jobs.

A job stores its checkpoints, result table and quarantined rows in one directory. Restarting it with the
same directory resumes processing with exactly-once semantics. State is stored off-heap in RocksDB
unless the session configures another state store provider.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from textvane.sources.growing_tables import AppendTable, UpsertTable
from textvane.sources.tables import stream_table

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Tracking the state row count would require a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class MicroBatchConfig:
    """Micro-batch size and trigger. Without an ``interval`` such as ``"1 minute"``, a job stops once caught up."""

    files_per_batch: int | None = None
    interval: str | None = None


class StreamJob:
    """The streaming queries that maintain one table. Rows are upserted on ``keys`` if given, otherwise appended."""

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        pace: MicroBatchConfig,
        schema: str,
        keys: tuple[str, ...] = (),
    ) -> None:
        self.spark = spark
        self.folder = job_dir
        self.pace = pace
        path = f"{job_dir}/table"
        self.table = (
            UpsertTable(spark, path, schema, keys)
            if keys
            else AppendTable(spark, path, schema)
        )
        self.queries: list[StreamingQuery] = []
        self._quarantine_schema = None

    def read(self, source_path: str, schema: str) -> DataFrame:
        """Read the Parquet files at ``source_path`` as a stream."""
        return stream_table(
            self.spark, str(source_path), schema, self.pace.files_per_batch
        )

    def write(
        self,
        stream: DataFrame,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> "StreamJob":
        """Start writing each micro-batch's new or updated rows to the table, applying ``transform`` first if given."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not self.table.write(
                transform(batch_df) if transform else batch_df, str(batch_id)
            ):
                # A replayed batch is already in the table, but must still run to commit its state.
                batch_df.write.format("noop").mode("append").save()

        self._start(
            stream.writeStream.outputMode("update").foreachBatch(write_batch), "table"
        )
        return self

    def set_aside(self, stream: DataFrame) -> "StreamJob":
        """Start appending invalid rows to the quarantine table."""
        self._quarantine_schema = stream.schema
        self._start(
            stream.writeStream.format("parquet").option(
                "path", f"{self.folder}/quarantine"
            ),
            "quarantine",
        )
        return self

    def quarantined(self) -> DataFrame:
        """Return the rows quarantined so far."""
        return self.spark.read.schema(self._quarantine_schema).parquet(
            f"{self.folder}/quarantine"
        )

    def result(self) -> DataFrame:
        """Wait for the job to terminate and return its result table."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.table.read()

    def stop(self) -> None:
        """Stop all of the job's queries."""
        for query in self.queries:
            query.stop()

    def _start(self, writer: DataStreamWriter, sink_name: str) -> None:
        trigger = (
            {"processingTime": self.pace.interval}
            if self.pace.interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{sink_name}"
        ).trigger(**trigger)
        with _apply_state_defaults(self.spark):
            self.queries.append(writer.start())


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults only while a query starts, since it copies the session config at startup."""
    with _START_LOCK:
        unset_keys = [
            key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_DEFAULTS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
