"""Index arithmetic and hashing on NumPy arrays, for work on a whole batch inside a task."""

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def run_ids_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """For runs of these lengths laid end to end, the run that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ...`` of the given lengths, laid end to end."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal rows begins."""
    begins = np.ones(len(columns[0]), bool)
    begins[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return begins


def window_starts(rows: np.ndarray, width: int) -> np.ndarray:
    """The positions from which ``width`` consecutive elements belong to one row."""
    ends = rows[width - 1 :]
    return np.flatnonzero(rows[: len(ends)] == ends)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive values. Its high bits are the best mixed."""
    values = values.astype(np.uint64, copy=False)
    hashes = np.full(max(0, len(values) - width + 1), width, np.uint64)
    for offset in range(width):
        hashes ^= hashes >> np.uint64(29)
        hashes += values[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """The logistic function, safe for any finite margin."""
    return np.exp(-np.logaddexp(0.0, -margins))
