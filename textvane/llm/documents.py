"""Shared DataFrame utilities for handling row keys and processing texts in size-bounded batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    col,
    count,
    expr,
    java_method,
    lit,
    min_by,
    struct,
)
from pyspark.sql.types import DataType

from textvane.execution import pin
from textvane.functions.arrays import slice_by_bytes

SLICE_BYTES = 2**20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Log2 of the maximum number of 64-bit words in the Bloom filter. Each id sets three bits in a single word.
_FILTER_WORD_BITS = 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    The default batch holds 10,000 full documents, and every task keeps several off-heap copies of it.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 4 * SLICE_BYTES)


def trigger_executor_gc(spark: SparkSession) -> None:
    """Trigger garbage collection on the executors to return heap allocated by earlier sorts to the OS.

    The JVM otherwise retains that memory, and the Python workers of later stages share its container.
    """
    n_tasks = spark.sparkContext.defaultParallelism
    spark.range(n_tasks, numPartitions=n_tasks).select(
        java_method(lit("java.lang.System"), lit("gc"))
    ).collect()


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    return_type: str | DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a function that returns one result per text to the ``text`` column, treating nulls as empty strings.

    Each call receives about ``slice_bytes`` of complete texts, so memory usage scales with that limit or the
    longest text rather than with partition size.
    """
    limit_arrow_batch_size(SparkSession.active())

    @arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.fill_null("")
            yield from (
                function(texts[chunk]) for chunk in slice_by_bytes(texts, slice_bytes)
            )
        # The Python worker is reused and would otherwise retain its peak memory through all later stages.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return apply_to_slices(col("text").cast("string"))


def to_struct_array(fields: dict[str, np.ndarray | pa.Array]) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def deduplicate_by_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the smallest ``order_by`` value for each key.

    The duplicate check reads only the key column, and the full rows are shuffled only if duplicates exist.
    """
    non_null_df = df.filter(col(key).isNotNull())
    if non_null_df.groupBy(key).agg(count("*").alias("n")).filter("n > 1").count() == 0:
        return non_null_df
    return (
        non_null_df.groupBy(key)
        .agg(min_by(struct("*"), struct(order_by)).alias("row"))
        .select("row.*")
    )


def split_by_ids(
    docs: DataFrame, selected_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose ``doc_id`` may be in ``selected_ids`` and rows whose id definitely is not.

    Null is treated as a regular id. A stage that updates few rows only needs to join the first DataFrame. The split
    uses a Bloom filter with a fixed maximum size. Beyond roughly ten million ids it saturates and produces more false
    positives, but never false negatives.
    """
    hash_sql = "xxhash64(string(doc_id))"
    word_index = expr(f"{hash_sql} & {2**_FILTER_WORD_BITS - 1}")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(({hash_sql} >> {_FILTER_WORD_BITS + 6 * n}) & 63))"
            for n in range(3)
        )
    )
    bloom_filter = broadcast(
        pin(
            selected_ids.groupBy(word_index.alias("word")).agg(
                bit_or(bitmask).alias("bits")
            )
        )
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    might_contain = col("bits").bitwiseAND(bitmask) == bitmask
    return tuple(
        rows.join(
            bloom_filter, (col("word") == word_index) & might_contain, how
        ).select("row.*")
        for how in ("semi", "anti")
    )
