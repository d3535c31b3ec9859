"""Build an approximate nearest-neighbour graph for cosine similarity with NN-descent (Dong, Charikar and Li 2011).

Every node is initialised with random neighbours. Each iteration then evaluates neighbours of neighbours in three joins:

1. Join the graph with its reversed edges to get each node's *neighbourhood*: its neighbours plus its nearest reverse
   neighbours. The same size limit applies to every neighbourhood, including those of hub nodes.
2. Join neighbourhoods with their members' vectors, shuffling each vector once per block. The member closest to each
   other member becomes its candidate, if at least one of the two is new and it is closer than the farthest neighbour.
3. Join the graph with the candidates and keep the nearest neighbours of each node.

Identical vectors are deduplicated into one node, so duplicates cannot fill a neighbour list or skew a task.
"""

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    array_union,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    first,
    forall,
    lit,
    row_number,
    size,
    struct,
    transform,
    xxhash64,
)

from textvane.errors import SettingsError
from textvane.execution import (
    IterationCheckpoint,
    Scratch,
    cached,
    checkpoint_to_parquet,
)
from textvane.functions.arrays import from_matrix, parent_row_indices, to_lists
from textvane.llm.arrays import run_start_mask, concat_ranges
from textvane.llm.documents import deduplicate_by_key
from textvane.llm.words import to_binary_array, flatten_bytes
from textvane.operators.lookups import join_lookup_table
from textvane.operators.ordering import with_position

log = logging.getLogger(__name__)

# Approximate number of vector elements (nodes times dimensions) per block.
_BLOCK_VALUES = 2**19
_NEIGHBOURHOODS_PER_BATCH = 64
# Number of edges kept permanently from each iteration. Early edges are long-range and let a search move between clusters.
_N_RANDOM_LINKS = 2
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The two halves of the 128-bit hash used to identify duplicate vectors.
DIGEST_COLUMNS = ("high", "low")


@dataclass(frozen=True)
class NeighbourGraph:
    """Materialised graph tables with one node per distinct vector, numbered from 0 in order of minimum ``vec_id``.

    ``nodes`` holds each ``node`` with its ``embedding`` and ``n_copies``, ``links`` holds its ``neighbours``, and
    ``members`` maps each ``vec_id`` to its node. ``width`` is the maximum vector dimension.
    """

    nodes: DataFrame
    links: DataFrame
    members: DataFrame
    n_nodes: int
    width: int


def build_graph(
    vectors: DataFrame,
    degree: int = 40,
    min_update_rate: float = 0.1,
    max_iterations: int = 30,
    seed: int = 42,
) -> NeighbourGraph:
    """Index the valid (vec_id, embedding) rows; see :func:`filter_valid_vectors`. Empty input returns an empty graph.

    Each node keeps ``degree`` neighbours. Iteration stops when the fraction of new edges falls below ``min_update_rate``.
    """
    if degree < 1 or max_iterations < 1:
        raise SettingsError("the degree and the number of iterations must be positive")
    spark = vectors.sparkSession
    with Scratch(spark, "descent") as scratch, eager_shuffle_cleanup(spark):
        nodes, members = _build_nodes_and_members(filter_valid_vectors(vectors))
        n_nodes, width = nodes.agg(
            count("*"), coalesce(F.max(size("embedding")), lit(1))
        ).first()
        degree, checkpoint = min(degree, max(0, n_nodes - 1)), IterationCheckpoint(
            scratch
        )
        graph = checkpoint.replace(
            _init_random_graph(nodes, n_nodes, width, degree, seed)
        )
        for iteration in range(max_iterations if degree < n_nodes - 1 else 0):
            changed = (
                _build_neighbourhoods(graph, degree)
                .filter("n_new > 0")
                .drop("shortcuts")
            )
            with cached(
                partition_by_block(changed, n_nodes, width, _BLOCK_VALUES)
            ) as neighbourhoods:
                graph = checkpoint.replace(
                    _update_neighbours(
                        graph,
                        _generate_candidates(neighbourhoods, graph, width),
                        n_nodes,
                        degree,
                    )
                )
            update_rate = graph.agg(avg("n_new")).first()[0] / degree
            log.info(
                "iteration %d replaced %.1f%% of the links",
                iteration + 1,
                100 * update_rate,
            )
            if update_rate < min_update_rate:
                break
        links = _build_neighbourhoods(graph, degree).select(
            "node", array_union("members", "shortcuts").alias("neighbours")
        )
        return NeighbourGraph(
            nodes, checkpoint_to_parquet(links), members, n_nodes, width
        )


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with a non-null id and a valid vector. No other column is read.

    A vector is invalid if it is null, all zeros, or contains a null or non-finite value. Duplicate ids keep their
    minimum vector. Shorter vectors are treated as zero-padded.
    """
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    nonzero_vectors = df.select(col("vec_id").cast("long"), "embedding").filter(
        exists("embedding", lambda x: x != 0)
    )
    return deduplicate_by_key(nonzero_vectors.filter(is_finite), "vec_id", "embedding")


def with_digest(vectors: DataFrame) -> DataFrame:
    """Add the hash of each ``embedding`` as ``DIGEST_COLUMNS``."""
    return vectors.withColumns(
        {column: xxhash64(lit(column), "embedding") for column in DIGEST_COLUMNS}
    )


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Return one row per digest, with its minimum ``vec_id``, its ``embedding`` and ``n_copies``."""
    aggregations = (
        F.min("vec_id").alias("vec_id"),
        first("embedding").alias("embedding"),
        count("*").alias("n_copies"),
    )
    return vectors.groupBy(*DIGEST_COLUMNS).agg(*aggregations)


def to_padded_matrix(
    lists: pa.ListArray | pa.ChunkedArray, width: int, fill_value: float = 0.0
) -> np.ndarray:
    """Convert lists of at most ``width`` numbers to the rows of a padded matrix with the dtype of ``fill_value``."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    matrix = np.full((len(lists), width), fill_value)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten().to_numpy()
    )
    return matrix


def normalise_vectors(
    embeddings: pa.ListArray | pa.ChunkedArray, width: int
) -> np.ndarray:
    """L2-normalise vectors in double precision, rescaling first to avoid overflow."""
    matrix = to_padded_matrix(embeddings, width)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def sample_nodes(key: str, n_samples: int, n_nodes: int, seed: int) -> Column:
    """Sample ``n_samples`` distinct node ids below ``n_nodes``, one per equal-width range, by hashing column ``key``."""
    start, end = (
        f"{index} * {n_nodes}L div {max(1, n_samples)}" for index in ("j", "(j + 1)")
    )
    sample_expr = f"{start} + pmod(xxhash64({key}, j, {seed}), {end} - {start})"
    return expr(
        f"transform(array_repeat(0, {n_samples}), (unused, j) -> {sample_expr})"
    )


def choose_block_count(
    spark: SparkSession, n_nodes: int, width: int, block_values: int
) -> int:
    """Return a block count that keeps each block within ``block_values`` elements and uses all cores."""
    return max(
        math.ceil(n_nodes * width / block_values), spark.sparkContext.defaultParallelism
    )


def partition_by_block(
    df: DataFrame, n_nodes: int, width: int, block_values: int
) -> DataFrame:
    """Assign each ``node`` to a ``block`` and repartition by that column."""
    n_blocks = choose_block_count(df.sparkSession, n_nodes, width, block_values)
    return df.withColumn("block", col("node") % n_blocks).repartition("block")


def nearest_per_row(rows: np.ndarray, distances: np.ndarray, limit: int) -> np.ndarray:
    """Return the indices of each row's ``limit`` nearest entries, sorted by row and distance. Ties keep input order."""
    order = np.lexsort((distances, rows))
    return order[
        concat_ranges(
            0, np.diff(np.flatnonzero(run_start_mask(rows[order])), append=len(order))
        )
        < limit
    ]


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete shuffle files after each action so they do not accumulate."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _build_nodes_and_members(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    vectors = with_digest(vectors)
    nodes = with_position(deduplicate_vectors(vectors), ["vec_id"]).withColumnRenamed(
        "position", "node"
    )
    members = join_lookup_table(
        vectors.drop("embedding"),
        nodes.select(*DIGEST_COLUMNS, "node", "n_copies"),
        DIGEST_COLUMNS,
        "n_copies",
    )
    return nodes.select("node", "embedding", "n_copies"), checkpoint_to_parquet(
        members.select("vec_id", "node")
    )


def _init_random_graph(
    nodes: DataFrame, n_nodes: int, width: int, degree: int, seed: int
) -> DataFrame:
    """Assign each node random ``neighbours``, of which the first ``n_new`` are new. ``code`` is its float16 unit vector."""

    @arrow_udf("binary")
    def encode(embeddings: pa.Array) -> pa.Array:
        quantised = normalise_vectors(embeddings, width).astype(np.float16)
        return to_binary_array(
            quantised.ravel().view(np.uint8),
            quantised.itemsize * width * np.arange(len(quantised) + 1),
        )

    offsets = sample_nodes("node", degree, n_nodes - 1, seed)
    return nodes.select(
        "node",
        encode("embedding").alias("code"),
        array().cast("array<long>").alias("shortcuts"),
        transform(offsets, lambda offset: (col("node") + 1 + offset) % n_nodes).alias(
            "neighbours"
        ),
        array_repeat(lit(math.inf).cast("float"), degree).alias("distances"),
        lit(degree).alias("n_new"),
    )


def _build_neighbourhoods(graph: DataFrame, degree: int) -> DataFrame:
    """Return each node's forward and nearest reverse neighbours as ``members``; the first ``n_new`` come from new edges."""
    edges = graph.selectExpr(
        "node AS source",
        "n_new",
        "posexplode(arrays_zip(neighbours, distances)) AS (at, link)",
    )
    edges = edges.selectExpr(
        "link.neighbours AS node",
        "link.distances AS distance",
        "source",
        "at < n_new AS is_new",
    )
    rank = row_number().over(Window.partitionBy("node").orderBy("distance", "source"))
    aggregations = collect_list("source").alias("sources"), expr(
        "collect_list(IF(is_new, source, NULL)) AS new_sources"
    )
    reverse_neighbours = (
        edges.withColumn("rank", rank)
        .filter(col("rank") <= degree)
        .groupBy("node")
        .agg(*aggregations)
    )
    new_members = (
        "array_union(slice(neighbours, 1, n_new), coalesce(new_sources, array()))"
    )
    members = f"array_union({new_members}, concat(neighbours, coalesce(sources, array()))) AS members"
    return graph.join(reverse_neighbours, "node", "left").selectExpr(
        "node", "shortcuts", members, f"size({new_members}) AS n_new"
    )


def _generate_candidates(
    neighbourhoods: DataFrame, graph: DataFrame, width: int
) -> DataFrame:
    """Return the two-hop candidates of each ``node`` as ``offered``, with their ``offered_distances``."""
    block_members = neighbourhoods.select(
        col("block").alias("asker"), explode("members").alias("node")
    ).distinct()
    vectors = block_members.join(
        graph.select("node", "code", array_max("distances").alias("worst")), "node"
    )
    blocks = (
        neighbourhoods.select("block", "members", "n_new")
        .groupBy("block")
        .cogroup(vectors.groupBy("asker"))
    )
    candidates = blocks.applyInArrow(
        lambda block, members: _compute_block_candidates(block, members, width),
        "node long, others array<long>, gaps array<float>",
    )
    candidates_by_node = candidates.groupBy("node").agg(
        collect_list(struct("others", "gaps")).alias("lots")
    )
    return candidates_by_node.selectExpr(
        "node",
        "flatten(lots.others) AS offered",
        "flatten(lots.gaps) AS offered_distances",
    )


def _compute_block_candidates(
    neighbourhoods: pa.Table, members: pa.Table, width: int
) -> pa.Table:
    """Compute candidate neighbours for one block, using squared Euclidean distances between unit vectors."""
    members = members.sort_by("node")
    nodes = members["node"].to_numpy()
    max_distances = members["worst"].to_numpy()
    vectors = (
        flatten_bytes(members["code"].combine_chunks())[0]
        .view(np.float16)
        .reshape(-1, width)
        .astype(np.float32)
    )
    member_lists = neighbourhoods["members"].combine_chunks()
    n_new = neighbourhoods["n_new"].to_numpy()
    sizes = member_lists.value_lengths().to_numpy()
    member_indices = np.searchsorted(
        nodes, to_padded_matrix(member_lists, sizes.max(), nodes[0])
    )
    results = []
    for batch in np.array_split(
        np.argsort(sizes), math.ceil(len(sizes) / _NEIGHBOURHOODS_PER_BATCH)
    ):
        positions = np.arange(sizes[batch].max())
        indices = member_indices[batch, : len(positions)]
        is_valid = positions < sizes[batch, None]
        is_old = positions >= n_new[batch, None]
        # Centre on the first member so near-duplicates stay distinguishable in single precision.
        centred = vectors[indices] - vectors[indices[:, :1]]
        squared_norms = np.where(
            is_valid, np.einsum("csd,csd->cs", centred, centred), np.inf
        )
        distances = squared_norms[:, None, :] - 2 * centred @ centred.transpose(0, 2, 1)
        distances[
            (is_old[:, :, None] & is_old[:, None, :])
            | np.eye(len(positions), dtype=bool)
        ] = np.inf
        nearest = distances.argmin(axis=2)
        min_distances = (
            np.take_along_axis(distances, nearest[:, :, None], 2)[:, :, 0]
            + squared_norms
        )
        is_closer = min_distances < max_distances[indices]
        results.append(
            (
                indices[is_closer],
                np.take_along_axis(indices, nearest, 1)[is_closer],
                min_distances[is_closer],
            )
        )
    sources, targets, min_distances = map(np.concatenate, zip(*results))
    _, unique_indices = np.unique(sources * len(nodes) + targets, return_index=True)
    sources, rows = np.unique(sources[unique_indices], return_inverse=True)
    list_columns = (
        to_lists(rows, values[unique_indices], len(sources))
        for values in (nodes[targets], min_distances)
    )
    return pa.table([nodes[sources], *list_columns], ["node", "others", "gaps"])


def _update_neighbours(
    graph: DataFrame, candidates: DataFrame, n_nodes: int, degree: int
) -> DataFrame:
    def keep_nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.concatenate(
                [parent_row_indices(batch[name]) for name in ("neighbours", "offered")]
            )
            targets = np.concatenate(
                [batch[name].flatten() for name in ("neighbours", "offered")]
            )
            distances = np.concatenate(
                [batch[name].flatten() for name in ("distances", "offered_distances")]
            )
            unique_indices = np.sort(
                np.unique(rows * n_nodes + targets, return_index=True)[1]
            )
            top_k = unique_indices[
                nearest_per_row(rows[unique_indices], distances[unique_indices], degree)
            ].reshape(-1, degree)
            is_old = top_k < len(batch) * degree
            top_k = np.take_along_axis(
                top_k, np.argsort(is_old, axis=1, kind="stable"), 1
            )
            edge_columns = (
                from_matrix(targets[top_k]),
                from_matrix(distances[top_k]),
                (~is_old).sum(axis=1, dtype=np.int32),
            )
            yield pa.record_batch(
                [batch["node"], batch["code"], batch["shortcuts"], *edge_columns],
                column_names,
            )

    column_names = graph.columns
    shortcuts = array_union("shortcuts", F.slice("neighbours", 1, _N_RANDOM_LINKS))
    return (
        graph.withColumn("shortcuts", shortcuts)
        .join(candidates, "node", "left")
        .mapInArrow(keep_nearest, graph.schema)
    )
