"""Near-duplicate detection using SimHash (Charikar 2002) and a distributed Gray-order index.

Fingerprints are deduplicated and then range-partitioned into shards by Gray rank. The common bits of each shard form
the top level of the index, the shard directory. Each fingerprint is looked up in the directory and routed only to the
shards that cannot be pruned, where the search continues locally. To mitigate skew, heavily probed shards are replicated
across several partitions (cells), so a large near-duplicate group is never processed by a single task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from textvane.errors import SettingsError
from textvane.execution import Scratch, checkpoint_to_parquet
from textvane.llm.arrays import run_start_mask, concat_ranges
from textvane.llm.components import connected_components, find_local_roots
from textvane.llm.documents import deduplicate_by_key, map_texts, split_by_ids
from textvane.llm.gray_index import GrayIndex, gray_sort_key, gray_rank
from textvane.llm.words import flatten_bytes, split_words

HASH_SEED = 42
# Caps the directory, which is sent to every task, at 40 MB. Past this limit, the shard size grows instead.
MAX_SHARDS = 2**20

_PROBES_PER_MEMBER = 4


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of ``text`` as a long.

    ASCII letters are lowercased, and every shingle of ``shingle_words`` words, including duplicates, is hashed with
    XXH64. Each bit is set by majority vote, with ties giving 0. Shorter texts form one shingle; texts with no words give 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = split_words(pc.ascii_lower(texts))
        widths = np.minimum(words.counts(), shingle_words)
        n_shingles = np.where(widths > 0, words.counts() - widths + 1, 0)
        starts = concat_ranges(words.first[:-1], n_shingles)
        shingles = words.phrases(starts, starts + np.repeat(widths, n_shingles))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            "<u8",
            len(shingles),
        )
        nonempty_rows = np.flatnonzero(n_shingles)
        shingle_offsets = (np.cumsum(n_shingles) - n_shingles)[nonempty_rows]
        result = np.zeros(len(texts), np.uint64)
        for bit in np.arange(64, dtype=np.uint64):
            votes = np.add.reduceat((hashes >> bit) & np.uint64(1), shingle_offsets)
            result[nonempty_rows[2 * votes > n_shingles[nonempty_rows]]] |= (
                np.uint64(1) << bit
            )
        return pa.array(result.view(np.int64))

    return map_texts(compute_fingerprints, "long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 2**18,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs`` (doc_id, text).

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component is labeled with its
    minimum ID. Null and empty texts have fingerprint 0 and are linked normally. Duplicate rows each get an output row.
    Rows with a null ID are linked but never supply the label, so a group of only such rows has a null ``component_id``.
    Texts are never truncated, other columns are not read, and empty input returns no rows.
    """
    if shingle_words < 1:
        raise SettingsError("a shingle needs at least one word")
    fingerprints = checkpoint_to_parquet(
        docs.select("doc_id", fingerprint(shingle_words).alias("fingerprint"))
    )
    return group_fingerprints(fingerprints, max_distance, shard_size)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the minimum ID in each :func:`find_near_duplicate_groups` group, preserving all columns.

    Rows with a null ID are dropped. For duplicate IDs, the row whose text sorts first is used.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text")
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_ids = checkpoint_to_parquet(
        groups.filter("doc_id != component_id").select("doc_id")
    )
    candidate_df, unaffected_df = split_by_ids(docs, duplicate_ids)
    retained_df = candidate_df.select("doc_id", struct("*").alias("row")).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    return unaffected_df.union(retained_df.select("row.*"))


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, shard_size: int = 2**18
) -> DataFrame:
    """Add ``component_id`` to (doc_id, fingerprint) rows. The input is read several times and should be materialized."""
    if max_distance < 0 or shard_size < 1:
        raise SettingsError(
            "the distance may not be negative, and a shard needs at least one fingerprint"
        )
    with Scratch(fingerprints.sparkSession, "simhash") as scratch:
        nodes = scratch.pin(
            fingerprints.groupBy(col("fingerprint").alias("node")).agg(
                F.min("doc_id").alias("id")
            )
        )
        roots = connected_components(
            _build_edges(nodes, max_distance, shard_size, scratch), scratch
        )
        node_roots = scratch.pin(
            nodes.join(roots, "node", "left").withColumn(
                "root", coalesce("root", "node")
            )
        )
        labels = scratch.pin(
            node_roots.groupBy("root").agg(F.min("id").alias("component_id"))
        )
        components = checkpoint_to_parquet(
            node_roots.join(labels, "root").select(
                col("node").alias("fingerprint"), "component_id"
            )
        )
    return fingerprints.join(components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


@dataclass(frozen=True)
class _ShardDirectory:
    """Top-level index holding each shard's ID, common bit pattern and mask, in Gray order."""

    shards: np.ndarray
    patterns: np.ndarray
    masks: np.ndarray

    def visits(
        self, batches: Iterator[pa.RecordBatch], max_distance: int
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (source shard index, target shard index, probe fingerprints) for batches of serialized shards.

        Each shard pair is probed in one direction only. A parity rule makes each shard the target about half the time.
        """
        directory_index = GrayIndex(self.patterns, self.masks)
        for batch in batches:
            for source, serialized in zip(
                np.searchsorted(self.shards, batch["shard"].to_numpy()),
                batch["members"],
            ):
                members = np.frombuffer(serialized.as_py(), np.uint64)
                yield source, source, members
                for probe_indices, targets in GrayIndex(members).join(
                    directory_index, max_distance
                ):
                    outbound = np.flatnonzero(
                        (targets != source)
                        & ((targets > source) == ((targets + source) % 2 == 0))
                    )
                    outbound = outbound[np.argsort(targets[outbound], kind="stable")]
                    for target_group in np.split(
                        outbound, np.flatnonzero(run_start_mask(targets[outbound]))
                    )[1:]:
                        yield source, targets[target_group[0]], members[
                            probe_indices[target_group]
                        ]


def _build_edges(
    nodes: DataFrame, max_distance: int, shard_size: int, scratch: Scratch
) -> DataFrame:
    """Build edges between distinct fingerprints that give the same components as all pairs within ``max_distance``."""
    n_nodes = nodes.count()
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    if n_nodes == 0:
        return nodes.select("node", col("node").alias("other"))
    n_shards = min(
        max(math.ceil(n_nodes / shard_size), parallelism), n_nodes, MAX_SHARDS
    )
    partitioned_df = nodes.select("node").repartitionByRange(
        n_shards, gray_sort_key(col("node"))
    )
    shards = scratch.pin(
        partitioned_df.mapInArrow(
            _store_shard, "shard int, pattern long, mask long, members binary"
        )
    )
    shard_metadata = shards.drop("members").toArrow().sort_by("shard")
    patterns, masks = (
        shard_metadata[name].to_numpy().view(np.uint64) for name in ("pattern", "mask")
    )
    directory = _ShardDirectory(shard_metadata["shard"].to_numpy(), patterns, masks)

    def count_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probe_counts = np.zeros(len(directory.shards), np.int64)
        for _, target, probes in directory.visits(batches, max_distance):
            probe_counts[target] += len(probes)
        yield pa.record_batch(
            {"host": np.flatnonzero(probe_counts), "n": probe_counts[probe_counts > 0]}
        )

    shard_loads = (
        shards.mapInArrow(count_probes, "host long, n long")
        .groupBy("host")
        .agg(F.sum("n").alias("n"))
    )
    n_replicas = -(
        -shard_loads.toArrow().sort_by("host")["n"].to_numpy()
        // (_PROBES_PER_MEMBER * shard_size)
    )
    cell_offsets = np.cumsum(n_replicas) - n_replicas

    def route_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for source, target, probes in directory.visits(batches, max_distance):
            codes = probes.tobytes()
            for replica in (
                range(n_replicas[target])
                if source == target
                else [xxhash.xxh32_intdigest(codes) % n_replicas[target]]
            ):
                yield pa.record_batch(
                    {
                        "cell": [cell_offsets[target] + replica],
                        "at_home": [source == target],
                        "codes": [codes],
                    }
                )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            yield _build_spanning_edges(
                pa.concat_batches(partition_batches), max_distance
            )

    probes_df = shards.mapInArrow(
        route_probes, "cell long, at_home boolean, codes binary"
    )
    routed_df = probes_df.repartitionById(
        int(n_replicas.sum()), col("cell").cast("int")
    )
    return routed_df.mapInArrow(search_partition, "node long, other long")


def _store_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if chunks := [batch["node"].to_numpy().view(np.uint64) for batch in batches]:
        members = _sort_by_gray_rank(np.concatenate(chunks))
        pattern, mask = GrayIndex(members).levels[-1]
        yield pa.record_batch(
            {
                "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "pattern": pattern.view(np.int64),
                "mask": mask.view(np.int64),
                "members": [members.tobytes()],
            }
        )


def _build_spanning_edges(
    partition: pa.RecordBatch, max_distance: int
) -> pa.RecordBatch:
    """Join a shard with itself and its incoming probes, keeping at most one edge per fingerprint instead of all pairs."""
    members, all_codes = (
        _sort_by_gray_rank(flatten_bytes(batch["codes"])[0].view(np.uint64))
        for batch in (partition.filter(partition["at_home"]), partition)
    )
    member_indices = np.searchsorted(gray_rank(all_codes), gray_rank(members))
    pairs = GrayIndex(members).join(GrayIndex(all_codes), max_distance)
    roots = all_codes[
        find_local_roots(
            len(all_codes), ((member_indices[left], right) for left, right in pairs)
        )
    ]
    is_non_root = roots != all_codes
    return pa.record_batch(
        {
            "node": all_codes[is_non_root].view(np.int64),
            "other": roots[is_non_root].view(np.int64),
        }
    )


def _sort_by_gray_rank(codes: np.ndarray) -> np.ndarray:
    return codes[np.argsort(gray_rank(codes))]
