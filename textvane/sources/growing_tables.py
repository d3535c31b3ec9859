"""Parquet tables written incrementally in named batches. Each batch write is atomic and idempotent."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, min_by, struct
from pyspark.sql.types import StructType

from textvane.execution import create_small_df
from textvane.sources.versions import VersionedOutput

_SNAPSHOT = "snapshot"


class AppendTable:
    """An append-only table that reads as the union of all its batches."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark, self.schema = spark, schema
        self.columns = StructType.fromDDL(schema).names
        self._versions = VersionedOutput(spark, path)

    def has(self, batch_id: str) -> bool:
        """Return whether the batch has been committed."""
        return self._versions.has(f"batch-{batch_id}")

    def write(self, df: DataFrame, batch_id: str) -> bool:
        """Append a batch unless ``batch_id`` is already committed. Return whether it was written."""
        if self.has(batch_id):
            return False
        with self._versions.publish(f"batch-{batch_id}") as folder:
            df.select(*self.columns).write.parquet(folder)
        return True

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._read([version.path for version in self._versions.newest_first()])

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)


class UpsertTable(AppendTable):
    """A merge-on-read table in which a batch's rows replace earlier rows with the same ``keys``.

    A batch stores only its own rows, so its write cost does not grow with the table. After every
    ``compact_every`` batches the table is compacted into a snapshot, which keeps reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 16,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.compact_every = compact_every

    def write(self, df: DataFrame, batch_id: str) -> bool:
        """Upsert a batch unless ``batch_id`` is already committed. Keys must be unique within the batch."""
        written = super().write(df, batch_id)
        if len(self._live_folders()) > self.compact_every:
            with self._versions.publish(_SNAPSHOT) as folder:
                self.read().write.parquet(folder)
        return written

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        folders = self._live_folders()
        if len(folders) <= 1:
            return self._read(folders)
        version_dfs = (
            self._read([folder]).withColumn("_age", lit(-index))
            for index, folder in enumerate(folders)
        )
        values = struct(*(name for name in self.columns if name not in self.keys))
        latest = (
            reduce(DataFrame.union, version_dfs)
            .groupBy(*self.keys)
            .agg(min_by(values, "_age").alias("_values"))
        )
        return latest.select(*self.keys, "_values.*").select(*self.columns)

    def _live_folders(self) -> list[str]:
        """Return the folders of the latest snapshot, if any, and all later batches, oldest first."""
        folders = []
        for version in self._versions.newest_first():
            folders.insert(0, version.path)
            if version.label == _SNAPSHOT:
                break
        return folders
