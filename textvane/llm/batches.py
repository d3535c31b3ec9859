"""Arrow batch utilities for processing many small groups at a time within a task."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def group_start_mask(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a mask marking the first row of each group. The batch must be sorted by non-null ``keys``."""
    is_start = np.arange(len(batch)) == 0
    for key in keys:
        is_start[1:] |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(False)
    return is_start


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no group spans batches. The caller must ensure each group fits in memory."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_group_start = np.flatnonzero(group_start_mask(batch, keys))[-1]
        pending = [batch[last_group_start:]]
        if last_group_start:
            yield batch[:last_group_start]
    yield from pending
