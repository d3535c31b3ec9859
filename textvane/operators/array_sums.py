"""Element-wise summation of model-sized arrays across partitions."""

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_CHUNK_SIZE = 2**10
_CHUNK_SCHEMA = "chunk long, values binary"


def sum_over_partitions(
    df: DataFrame, partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray]
) -> np.ndarray:
    """Apply ``partition_fn`` to each non-empty partition and return the flattened element-wise sum of the results.

    The arrays are split into chunks, which are shuffled and summed on the executors. Only the final
    array is collected to the driver, regardless of the number of partitions.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is not None:
            flat = (
                partition_fn(chain([first_batch], batches)).astype(np.float64).ravel()
            )
            yield _to_chunk_batch(
                {
                    start: flat[start : start + _CHUNK_SIZE]
                    for start in range(0, len(flat), _CHUNK_SIZE)
                }
            )

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for chunk, values in zip(
                batch["chunk"].to_pylist(), batch["values"], strict=True
            ):
                sums[chunk] = sums.get(chunk, 0.0) + np.frombuffer(values.as_buffer())
        if sums:
            yield _to_chunk_batch(sums)

    total = (
        df.mapInArrow(map_partition, _CHUNK_SCHEMA)
        .repartition("chunk")
        .mapInArrow(sum_chunks, _CHUNK_SCHEMA)
        .toArrow()
    )
    return np.frombuffer(b"".join(total.sort_by("chunk")["values"].to_pylist()))


def _to_chunk_batch(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "chunk": list(chunks),
            "values": [values.tobytes() for values in chunks.values()],
        }
    )
