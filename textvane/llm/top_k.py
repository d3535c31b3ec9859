"""Exact top-k inner-product search using MaxScore (Turtle and Flood 1995) over sharded postings.

Each dimension is a term, and its postings are the shard's integer weights in that dimension. Query terms are sorted
by the upper bound on their score contribution. The lowest terms, whose bounds sum to less than the current k-th best
score, are non-essential: they cannot put a vector in the top k on their own. Only the essential postings are scanned
in full. The rest are probed in descending order of bound, and only for vectors that are still competitive.

Vectors are hash-partitioned into shards and materialised once, with no further shuffles. Queries are broadcast in
blocks of bounded size. Each block searches the shards in rounds of exponentially increasing size, using the k-th best
scores from earlier rounds as initial thresholds. Most shards therefore prune from the start and return very few hits.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, forall, lit, pmod, row_number

from textvane.errors import SettingsError
from textvane.execution import (
    IterationCheckpoint,
    Scratch,
    checkpoint_to_parquet,
    broadcast_value,
    create_small_df,
)
from textvane.functions.arrays import group_batches_by_key, parent_row_indices
from textvane.llm.arrays import concat_ranges
from textvane.llm.documents import deduplicate_by_key

_LONG_MAX = 2**63 - 1
# Seed the initial threshold with this many vectors per requested hit, chosen by score on the top quarter of the terms.
_SEEDS_PER_HIT, _SEED_TERM_SHARE = 4, 4
_WAVE_GROWTH_FACTOR = 16
_HIT_SCHEMA = "query_id long, vec_id long, score long"


class Postings:
    """Inverted index for one shard: ``weights[term]`` holds that term's weight in each vector, aligned with ``ids``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids = ids
        self.weights = np.ascontiguousarray(vectors.T)
        self.highest, self.lowest = self.weights.max(
            axis=1, initial=0
        ), self.weights.min(axis=1, initial=0)
        self.n_read = 0

    def search(
        self,
        query: np.ndarray,
        k: int,
        excluded_id: int | None = None,
        min_score: float = -math.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors scoring at least ``min_score``, skipping ``excluded_id``.

        Increments ``n_read`` by the number of postings read.
        """
        upper_bounds = np.maximum(query * self.highest, query * self.lowest)
        terms = np.flatnonzero(query)
        terms = terms[np.argsort(-upper_bounds[terms], kind="stable")]
        # Suffix sums: entry i bounds the total score contribution of terms[i:].
        remaining_bounds = np.cumsum(upper_bounds[terms][::-1])[::-1]
        candidates = np.flatnonzero(self.ids != excluded_id)

        n_seed_terms = len(terms) // _SEED_TERM_SHARE
        scores = self._traverse(query, terms[:n_seed_terms])
        threshold = max(
            min_score, self._threshold(query, candidates, scores[candidates], k)
        )
        n_essential = max(n_seed_terms, np.count_nonzero(remaining_bounds >= threshold))
        scores = (scores + self._traverse(query, terms[n_seed_terms:n_essential]))[
            candidates
        ]
        for term, remaining_bound in zip(
            terms[n_essential:], remaining_bounds[n_essential:]
        ):
            # Keep candidates that can only tie the threshold, since they may win the tie-break on id.
            competitive = np.flatnonzero(scores >= threshold - remaining_bound)
            candidates = candidates[competitive]
            scores = scores[competitive] + query[term] * self.weights[term][candidates]
            self.n_read += len(candidates)
        qualifying = np.flatnonzero(scores >= threshold)
        top_indices = qualifying[
            np.lexsort((self.ids[candidates[qualifying]], -scores[qualifying]))[:k]
        ]
        return self.ids[candidates[top_indices]], scores[top_indices]

    def _traverse(self, query: np.ndarray, terms: np.ndarray) -> np.ndarray:
        scores = np.zeros(len(self.ids), self.weights.dtype)
        for term in terms:
            scores += query[term] * self.weights[term]
        self.n_read += len(terms) * len(scores)
        return scores

    def _threshold(
        self,
        query: np.ndarray,
        candidates: np.ndarray,
        partial_scores: np.ndarray,
        k: int,
    ) -> float:
        """Return a lower bound on the k-th best candidate score."""
        if len(candidates) <= k:
            return -math.inf
        n_seeds = min(len(candidates), _SEEDS_PER_HIT * k)
        seeds = candidates[np.argpartition(partial_scores, -n_seeds)[-n_seeds:]]
        self.n_read += len(query) * n_seeds
        return np.sort(query @ self.weights[:, seeds])[-k]


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: float = 1024.0,
    skip_own_id: bool = True,
    shard_size: int = 2**15,
    block_size: int = 2**15,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for up to ``k`` top vectors per query.

    Both inputs need an integer vec_id and an embedding. Each component x is quantised to ``floor(scale * x)``, the
    score is the exact integer inner product, and ties go to the smaller id. Rows with a null id, a null vector, or a
    null or non-finite component are dropped. Duplicate ids keep their minimum vector. Short vectors are zero-padded,
    and scores are clamped to the range of a long. Other columns are ignored. If either input is empty, no rows are
    returned.
    """
    if k < 1 or shard_size < 1 or block_size < 1:
        raise SettingsError("k and the sizes of shards and blocks must be positive")
    spark = vectors.sparkSession
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    with Scratch(spark, "shards") as scratch:
        shards, n_shards = _dealt(
            _select_valid_vectors(vectors), shard_size, parallelism, scratch
        )
        blocks, n_blocks = _dealt(
            _select_valid_vectors(queries), block_size, 1, scratch
        )
        results = []
        for block_id in range(n_blocks):
            block, checkpoint = blocks.filter(col("part") == block_id).drop(
                "part"
            ), IterationCheckpoint(scratch)
            hits, start = create_small_df(spark, [], f"{_HIT_SCHEMA}, rank int"), 0
            while start < n_shards:
                stop = max(parallelism, _WAVE_GROWTH_FACTOR * start)
                min_scores = hits.filter(col("rank") == k).selectExpr(
                    "query_id AS vec_id", "score AS floor"
                )
                round_shards = shards.filter(col("part").between(start, stop - 1))
                new_hits = _search_shards(
                    round_shards,
                    block.join(min_scores, "vec_id", "left").toArrow(),
                    k,
                    scale,
                    skip_own_id,
                )
                hits, start = (
                    checkpoint.replace(
                        _select_top_k(new_hits.union(hits.drop("rank")), k)
                    ),
                    stop,
                )
            results.append(hits)
        return checkpoint_to_parquet(
            reduce(DataFrame.union, results).select(
                "query_id", "rank", "vec_id", "score"
            )
        )


def _dealt(
    df: DataFrame, partition_size: int, min_partitions: int, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Hash-partition by the unique id and return the materialised rows, tagged by ``part``, and the partition count."""
    n_partitions = max(min_partitions, math.ceil(df.count() / partition_size))
    partitioned = df.withColumn(
        "part", pmod(F.hash("vec_id"), lit(n_partitions))
    ).repartitionById(n_partitions, "part")
    return scratch.pin(partitioned), n_partitions


def _search_shards(
    shards: DataFrame, block: pa.Table, k: int, scale: float, skip_own_id: bool
) -> DataFrame:
    broadcast_queries = broadcast_value(block)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_batches in group_batches_by_key(batches, "part"):
            yield _search_shard(
                pa.concat_batches(list(shard_batches)),
                broadcast_queries.value,
                k,
                scale,
                skip_own_id,
            )

    return shards.mapInArrow(search_partition, _HIT_SCHEMA)


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).filter(col("rank") <= k)


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return deduplicate_by_key(
        df.select(col("vec_id").cast("long"), "embedding").filter(is_finite),
        "vec_id",
        "embedding",
    )


def _search_shard(
    shard: pa.RecordBatch, block: pa.Table, k: int, scale: float, skip_own_id: bool
) -> pa.RecordBatch:
    embeddings = (
        chunk.cast(pa.list_(pa.float64()))
        for chunk in (shard["embedding"], *block["embedding"].chunks)
    )
    vectors, queries = np.split(
        _quantise(pa.concat_arrays(embeddings), scale), [len(shard)]
    )
    postings = Postings(shard["vec_id"].to_numpy(), vectors)
    hits = [np.zeros((3, 0), np.int64)]
    for query_id, min_score, query in zip(
        block["vec_id"].to_pylist(), block["floor"].to_pylist(), queries
    ):
        min_score = -math.inf if min_score in (None, -_LONG_MAX - 1) else min_score
        hit_ids, scores = postings.search(
            query, k, query_id if skip_own_id else None, min_score
        )
        scores = np.clip(scores, -_LONG_MAX - 1, _LONG_MAX).astype(np.int64)
        hits.append(np.stack([np.full(len(hit_ids), query_id), hit_ids, scores]))
    return pa.record_batch(list(np.hstack(hits)), ["query_id", "vec_id", "score"])


def _quantise(embeddings: pa.ListArray, scale: float) -> np.ndarray:
    """Quantise embeddings to an int64 matrix, falling back to Python integers if an inner product could overflow."""
    lengths = embeddings.value_lengths().to_numpy()
    values = np.nan_to_num(
        np.floor(scale * embeddings.flatten().to_numpy().astype(np.float64))
    )
    n_dims = int(lengths.max())
    fits_int64 = n_dims * int(np.abs(values).max(initial=0)) ** 2 <= _LONG_MAX // 2
    matrix = np.zeros((len(embeddings), n_dims), np.int64 if fits_int64 else object)
    matrix[parent_row_indices(embeddings), concat_ranges(0, lengths)] = (
        values if fits_int64 else [int(value) for value in values]
    )
    return matrix
