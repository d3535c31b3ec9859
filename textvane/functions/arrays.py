"""Conversions between Arrow columns and NumPy arrays for vectorised batch processing inside Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def parent_row_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each element in the flattened lists."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def to_lists(row_indices: np.ndarray, values: np.ndarray, n_rows: int) -> pa.ListArray:
    """Group values into one list per row. The input must be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def packed(lists: pa.ListArray) -> pa.BinaryArray:
    """Serialise each numeric list to bytes to avoid per-element transfer overhead in Spark."""
    flat_values = lists.flatten().to_numpy()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    buffers = [
        None,
        pa.py_buffer((offsets - offsets[0]) * flat_values.itemsize),
        pa.py_buffer(flat_values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lists), buffers).cast(
        pa.binary()
    )


def unpacked(values: pa.BinaryArray, kind: type[np.number]) -> pa.ListArray:
    """Deserialise binary values into lists of dtype ``kind``. This is the inverse of :func:`packed`."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    flat_values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        kind
    )
    return pa.ListArray.from_arrays(
        ((offsets - offsets[0]) // flat_values.itemsize).astype(np.int32), flat_values
    )


def to_matrix(lists: pa.ListArray | pa.ChunkedArray, n_cols: int) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), n_cols)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def slice_by_bytes(texts: pa.Array, target_bytes: int = 2**20) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of about ``target_bytes`` each, to bound task memory."""
    return slice_by_total_size(pc.binary_length(texts).to_numpy(), target_bytes)


def slice_by_total_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose sizes sum to about ``target_size`` each."""
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // target_size)) + 1
    return (slice(start, stop) for start, stop in pairwise([0, *starts, len(sizes)]))


def rebatch_by_elements(
    batches: Iterable[pa.RecordBatch], lists: str, target_elements: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that the column named by ``lists`` has about ``target_elements`` elements per batch."""
    buffer, n_buffered = [], 0
    for batch in batches:
        lengths = batch[lists].value_lengths().fill_null(0).to_numpy()
        for row_slice in slice_by_total_size(lengths, target_elements // 8 + 1):
            buffer.append(batch[row_slice])
            n_buffered += lengths[row_slice].sum()
            if n_buffered >= target_elements:
                yield pa.concat_batches(buffer)
                buffer, n_buffered = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[Any, Iterator[pa.RecordBatch]]]:
    """Yield each key value with an iterator over its batch slices. The input must be sorted by ``key``."""

    def split_by_key() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = pc.run_end_encode(batch[key]).run_ends.to_pylist()
            yield from (batch[start:stop] for start, stop in pairwise([0, *run_ends]))

    return groupby(split_by_key(), lambda chunk: chunk[key][0].as_py())


def lines_as_bytes(lines: pa.Array) -> bytes:
    """Concatenate string or binary values into bytes, terminating each with a newline."""
    single_list = pa.ListArray.from_arrays([0, len(lines)], lines.cast(pa.binary()))
    return pc.binary_join(single_list, b"\n")[0].as_py() + b"\n"
