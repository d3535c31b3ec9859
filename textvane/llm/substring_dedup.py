"""Exact substring deduplication using super-k-mer partitioning.

Texts are split into super-k-mers and shuffled into buckets by minimiser, then sorted to find duplicate windows. Hashes
only determine routing; equality is checked on the words themselves. Three optimisations limit skew and shuffle size:

* Super-k-mers are deduplicated both before and after the shuffle, so only the positions of duplicates are shuffled.
* Windows with a hot minimiser are partitioned by their own hashes.
* Each task's output for a bucket is compressed as a block. If there are so many buckets that blocks would be too
  small, runs are first shuffled to groups of buckets and then repartitioned from there.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    lit,
    octet_length,
    struct,
)

from textvane.errors import SettingsError
from textvane.functions.arrays import parent_row_indices, slice_by_bytes
from textvane.llm.arrays import run_start_mask, rolling_hashes
from textvane.llm.documents import deduplicate_by_key, limit_arrow_batch_size
from textvane.llm.super_kmers import Runs, WindowConfig
from textvane.llm.words import Words, to_binary_array, split_words

_PACKED_RUNS_SCHEMA = "bucket long, places binary, texts binary"
_BYTES_PER_WORD = 6
_MIN_BUCKET_BYTES = 2**18
# A minimiser is hot if it would fill this fraction of a bucket; the sample is sized to contain it this many times.
_HOT_SHARE, _HOT_SIGHTINGS = 0.25, 64
_MAX_HOT_MINIMISERS = 2**20


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    phrase: int = 4,
    bucket_bytes: int = 12 * 2**20,
    fan_out: int = 2**12,
) -> DataFrame:
    """Remove passages that occur earlier in the corpus from ``docs`` (integer doc_id, text).

    Returns ``doc_id``, ``text``, ``n_words`` and ``n_removed`` for each document. A word is removed if a sequence of
    ``window`` words containing it also starts earlier, either in a document with a smaller id or in the same text.
    Windows are matched against the original input. The output text is the remaining words, joined by single spaces.

    Null and empty texts are returned as empty strings, and texts shorter than a window keep all their words. Rows with
    a null id are dropped, and duplicate ids keep their minimum text. Texts are never truncated, other columns are
    ignored, and empty input returns no rows. ``phrase``, ``bucket_bytes`` and ``fan_out`` only affect performance.
    """
    if not (1 <= window and 1 <= phrase and bucket_bytes >= 1 and fan_out >= 2):
        raise SettingsError(
            "window, phrase and bucket size must be positive, and the fan-out at least 2"
        )
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    texts = deduplicate_by_key(texts, "doc_id", "text")
    spans = _find_repeated_spans(
        texts, WindowConfig(window, min(phrase, window)), bucket_bytes, fan_out
    )
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    texts_with_spans = texts.join(spans_by_doc, "doc_id", "left")
    return texts_with_spans.mapInArrow(
        _remove_spans, "doc_id long, text string, n_words long, n_removed long"
    )


def _find_repeated_spans(
    texts: DataFrame, config: WindowConfig, bucket_bytes: int, fan_out: int
) -> DataFrame:
    """Return word spans (doc_id, start, end) covering every occurrence of a window after its first."""
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    run_bytes = text_bytes * (config.per_run() + config.width - 1) / config.per_run()
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_tasks = min(
        shuffle_partitions, math.ceil(run_bytes / min(bucket_bytes, _MIN_BUCKET_BYTES))
    )
    buckets_per_task = math.ceil(run_bytes / bucket_bytes / n_tasks)
    n_buckets = n_tasks * buckets_per_task
    runs_per_bucket = text_bytes / _BYTES_PER_WORD / config.per_run() / n_buckets
    tasks = _ShuffleTasks(
        config,
        _find_hot_minimisers(texts, config, _HOT_SHARE * runs_per_bucket),
        n_buckets,
        bucket_bytes,
    )

    # Deduplication depends on row order within a partition. Sort so that a retried task emits the same blocks.
    def shuffle_by_bucket(blocks: DataFrame) -> DataFrame:
        partition_id = floor(col("bucket") / buckets_per_task).cast("int")
        return blocks.repartitionById(n_tasks, partition_id).sortWithinPartitions(
            "bucket", "places"
        )

    group_size = 1
    while group_size * fan_out < n_buckets:
        group_size *= fan_out
    blocks = texts.sortWithinPartitions("doc_id").mapInArrow(
        partial(tasks.send, group_size), _PACKED_RUNS_SCHEMA
    )
    while (group_size := group_size // fan_out) >= 1:
        blocks = shuffle_by_bucket(blocks).mapInArrow(
            partial(tasks.forward, group_size), _PACKED_RUNS_SCHEMA
        )
    return shuffle_by_bucket(blocks).mapInArrow(
        tasks.receive, "doc_id long, start int, end int"
    )


def _find_hot_minimisers(
    texts: DataFrame, config: WindowConfig, min_runs: float
) -> np.ndarray:
    """Return the sorted minimisers that occur in more than roughly ``min_runs`` super-k-mers.

    Like range partition bounds, they are estimated from a sample and only affect load balancing.
    """

    def extract_minimisers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, words in _slice_and_tokenize(batches):
            yield pa.record_batch(
                {
                    "key": config.find_runs(words, np.zeros(0, np.uint64))[0].view(
                        np.int64
                    )
                }
            )

    sample = texts.sample(min(1.0, _HOT_SIGHTINGS / min_runs), seed=42)
    counts = (
        sample.mapInArrow(extract_minimisers, "key long")
        .groupBy("key")
        .count()
        .filter(col("count") >= _HOT_SIGHTINGS)
    )
    hot_keys = counts.orderBy(desc("count"), "key").limit(_MAX_HOT_MINIMISERS).toArrow()
    return np.sort(hot_keys["key"].to_numpy().view(np.uint64))


@dataclass(frozen=True)
class _ShuffleTasks:
    """Partition functions for the map, intermediate and reduce stages of the shuffle."""

    windows: WindowConfig
    hot: np.ndarray
    n_buckets: int
    bucket_bytes: int

    def send(
        self, group_size: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Split texts into super-k-mers and pack them into blocks by bucket group."""
        runs = (
            self._cut(docs["doc_id"].to_numpy(), words)
            for docs, words in _slice_and_tokenize(batches)
        )
        return self._parcels(runs, group_size)

    def forward(
        self, group_size: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Repack blocks for smaller bucket groups."""
        return self._parcels((runs for _, runs in _unpack_runs(batches)), group_size)

    def receive(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the spans to remove, given blocks sorted by bucket. Only distinct super-k-mers stay in memory."""
        width = self.windows.width
        for _, bucket_blocks in groupby(
            _unpack_runs(batches), key=lambda block: block[0]
        ):
            distinct_runs = []
            for run_batch in _batch_runs(
                (runs for _, runs in bucket_blocks), 2 * self.bucket_bytes
            ):
                runs = Runs.joined([*distinct_runs, run_batch]).merged()
                is_duplicate = runs.is_repeated()
                _, doc_ids, starts, n_windows = runs.places[:, is_duplicate]
                yield _to_span_batch(doc_ids, starts, starts + n_windows + width - 1)
                distinct_runs = [runs.take(np.flatnonzero(~is_duplicate))]
            if distinct_runs[0].texts:
                doc_ids, starts = self.windows.later_windows(distinct_runs[0])
                is_span_start = run_start_mask(doc_ids, starts - np.arange(len(starts)))
                yield _to_span_batch(
                    doc_ids[is_span_start],
                    starts[is_span_start],
                    starts[np.roll(is_span_start, -1)] + width,
                )

    def _bucket(self, keys: np.ndarray) -> np.ndarray:
        return (rolling_hashes(keys, 1) >> np.uint64(24)).view(
            np.int64
        ) % self.n_buckets

    def _cut(self, doc_ids: np.ndarray, words: Words) -> Runs:
        keys, run_starts, n_windows = self.windows.find_runs(words, self.hot)
        rows = np.searchsorted(words.first, run_starts, side="right") - 1
        positions = np.stack(
            [
                self._bucket(keys),
                doc_ids[rows],
                run_starts - words.first[rows],
                n_windows,
            ]
        )
        return Runs(
            positions,
            words.phrases(run_starts, run_starts + n_windows + self.windows.width - 1),
        )

    def _parcels(
        self, chunks: Iterable[Runs], group_size: int
    ) -> Iterator[pa.RecordBatch]:
        """Pack runs into one compressed block per batch and bucket group.

        Each block is keyed by the bucket of its first run, since any task in the group can process it.
        """
        for run_batch in _batch_runs(chunks, 2 * self.bucket_bytes):
            runs = run_batch.merged()
            buckets, doc_ids, _, _ = runs.places
            is_duplicate = runs.is_repeated()
            buckets[is_duplicate] = self._bucket(doc_ids[is_duplicate])
            order = np.argsort(buckets // group_size, kind="stable")
            group_starts = np.flatnonzero(run_start_mask(buckets[order] // group_size))
            positions, texts = zip(
                *(
                    runs.take(indices).packed()
                    for indices in np.split(order, group_starts[1:])
                )
            )
            yield pa.record_batch(
                {
                    "bucket": buckets[order[group_starts]],
                    "places": positions,
                    "texts": texts,
                }
            )


def _slice_and_tokenize(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            yield batch[row_slice], split_words(batch["text"][row_slice])


def _unpack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Runs]]:
    for batch in batches:
        for bucket, positions, texts in zip(*batch.columns):
            yield bucket.as_py(), Runs.unpacked(positions.as_py(), texts.as_py())


def _batch_runs(chunks: Iterable[Runs], target_bytes: int) -> Iterator[Runs]:
    """Combine runs into non-empty batches of roughly ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += chunk.n_bytes()
        if buffered_bytes >= target_bytes:
            yield Runs.joined(buffer)
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield Runs.joined(buffer)


def _to_span_batch(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
        }
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs, words in _slice_and_tokenize(batches):
        spans, doc_offsets = (
            docs["spans"].flatten(),
            words.first[parent_row_indices(docs["spans"])],
        )
        start_counts, end_counts = (
            np.bincount(
                doc_offsets + spans.field(field).to_numpy(), minlength=len(words) + 1
            )
            for field in ("start", "end")
        )
        keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
        kept_offsets = np.append(0, np.cumsum(keep_mask))[words.first]
        lengths = np.diff(words.offsets)
        data = words.data[np.repeat(keep_mask, lengths)]
        offsets = np.append(0, np.cumsum(lengths[keep_mask]))[kept_offsets]
        # Strip the trailing space from each non-empty text.
        has_words = np.diff(offsets) > 0
        texts = to_binary_array(
            np.delete(data, offsets[1:][has_words] - 1),
            offsets - np.append(0, np.cumsum(has_words)),
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "text": texts.view(pa.string()),
                "n_words": words.counts(),
                "n_removed": words.counts() - np.diff(kept_offsets),
            }
        )
