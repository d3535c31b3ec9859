"""Approximate nearest neighbours by greedy beam search over a distributed neighbour graph.

Each query keeps a *beam* of the nearest nodes found so far. In each hop, all queries expand their best unexpanded
nodes. Each query is then shuffled to the blocks that hold its candidates, which compute exact distances and return the
candidates that improve the beam. The search ends when no beam has unexpanded nodes. The graph's tables are partitioned
once and are not reshuffled between hops.

Queries may be skewed. Identical queries are deduplicated, and when many distinct queries reach the same nodes, the
edges and blocks of those nodes are replicated across tasks.

Recall is measured against brute-force search on a sample of the queries, and beams are widened until it meets the target.
"""

import logging
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    transform,
    xxhash64,
)

from textvane.errors import SettingsError
from textvane.execution import (
    IterationCheckpoint,
    Scratch,
    broadcast_if_small,
    cached,
    checkpoint_to_parquet,
    broadcast_value,
)
from textvane.functions.arrays import parent_row_indices, to_lists
from textvane.llm.arrays import run_start_mask
from textvane.llm.documents import to_struct_array
from textvane.llm.neighbour_graph import (
    DIGEST_COLUMNS,
    NeighbourGraph,
    choose_block_count,
    partition_by_block,
    deduplicate_vectors,
    nearest_per_row,
    eager_shuffle_cleanup,
    sample_nodes,
    normalise_vectors,
    filter_valid_vectors,
    with_digest,
)
from textvane.operators.lookups import join_lookup_table

log = logging.getLogger(__name__)

# Approximate number of vector elements per block, and per chunk when computing distances.
_BLOCK_VALUES = 2**17
# Early hops expand only the best few nodes, since the rest of the beam will soon be replaced.
_FIRST_HOP_NODES, _HOP_GROWTH = 8, 4
_BEAM_SCHEMA = "array<struct<distance: double, node: long>>"


class SearchResult(NamedTuple):
    """The search ``hits``, their ``recall`` on the sampled queries, and the final ``beam_width``."""

    hits: DataFrame
    recall: float
    beam_width: int


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 5,
    beam_width: int = 128,
    skip_own_id: bool = True,
    min_recall: float = 0.95,
    n_recall_queries: int = 200,
    seed: int = 42,
    lot_values: int = 2**22,
) -> SearchResult:
    """Find up to ``k`` nearest neighbours per query, as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Queries are rows of (vec_id, embedding); invalid ones are dropped by :func:`filter_valid_vectors`. The score is the
    double-precision cosine similarity of the original vectors, with ties broken by the smaller id. With ``skip_own_id``
    the queries are rows of the index: each also starts from its own node and is excluded from its own hits, though its
    duplicates are not. If there are no queries or no nodes, there are no hits and recall is 1.

    ``lot_values`` is the approximate maximum number of vector elements in a lot, the batch of queries that a task
    scores at once. It does not affect the results.
    """
    if min(k, n_recall_queries, lot_values) < 1:
        raise SettingsError(
            "k, the size of a lot and the number of queries to measure recall on must be positive"
        )
    spark = queries.sparkSession
    beam_width = max(beam_width, k + 1)
    with Scratch(spark, "search") as scratch, eager_shuffle_cleanup(spark):
        queries = scratch.pin(with_digest(filter_valid_vectors(queries)))
        n_queries, dim = queries.agg(
            count("*"), greatest(F.max(size("embedding")), lit(graph.width))
        ).first()
        query_nodes = deduplicate_vectors(queries).join(
            graph.members.filter(lit(skip_own_id)), "vec_id", "left"
        )
        entry_points = query_nodes.withColumn(
            "known", array_compact(array("node"))
        ).drop("node")
        entry_points, queries = (
            df.withColumnRenamed("vec_id", "query_id")
            for df in (scratch.pin(entry_points), queries)
        )
        ranker = _HitRanker(graph, k, skip_own_id, scratch)
        sample = (
            queries.orderBy(xxhash64("query_id", lit(seed)))
            .limit(n_recall_queries)
            .toArrow()
        )
        ground_truth = scratch.pin(
            ranker.of(_compute_exact_neighbours(graph, sample, dim, k + 1))
        )

        blocks = partition_by_block(
            graph.nodes.drop("n_copies"), graph.n_nodes, dim, _BLOCK_VALUES
        )
        with cached(blocks), cached(graph.links.repartition("node")) as links:
            search = _BeamSearch(
                blocks,
                links,
                graph.n_nodes,
                dim,
                math.ceil(lot_values / dim),
                IterationCheckpoint(scratch),
            )
            while True:
                beams = search.run(entry_points, beam_width, seed)
                top_nodes = beams.select(
                    *DIGEST_COLUMNS, "n_copies", F.slice("beam", 1, k + 1).alias("beam")
                )
                nearest = join_lookup_table(
                    queries.drop("embedding"),
                    top_nodes,
                    DIGEST_COLUMNS,
                    "n_copies",
                    n_queries,
                )
                hits = checkpoint_to_parquet(
                    ranker.of(nearest.select("query_id", inline("beam")))
                )
                recall = _compute_recall(hits, ground_truth)
                log.info("beams of %d reach a recall of %.3f", beam_width, recall)
                if recall >= min_recall or beam_width >= graph.n_nodes:
                    return SearchResult(hits, recall, beam_width)
                entry_points, beam_width = (
                    beams.withColumn("known", col("beam.node")),
                    2 * beam_width,
                )


class _BeamSearch(NamedTuple):
    """Distributed beam search in which a task scores at most about ``lot_size`` queries at once.

    Skew handling is skipped when the total number of active queries is within that limit.
    """

    blocks: DataFrame
    links: DataFrame
    n_nodes: int
    width: int
    lot_size: int
    stored: IterationCheckpoint

    def run(self, entry_points: DataFrame, beam_width: int, seed: int) -> DataFrame:
        """Return each query's final ``beam``, starting from its ``known`` nodes and up to ``beam_width`` random ones."""
        initial_candidates = array_union(
            "known",
            sample_nodes("query_id", min(beam_width, self.n_nodes), self.n_nodes, seed),
        )
        beams = entry_points.withColumns(
            {
                "beam": array().cast(_BEAM_SCHEMA),
                "followed": array().cast("array<long>"),
            }
        )
        beams = self._scored(
            beams.drop("known"),
            beams.withColumn("candidates", initial_candidates),
            entry_points.count(),
            beam_width,
        )
        unexpanded = array_except("beam.node", "followed")
        frontier_size = _FIRST_HOP_NODES
        while n_active := beams.filter(size(unexpanded) > 0).count():
            frontier = F.slice(unexpanded, 1, frontier_size)
            with Scratch(beams.sparkSession, "hop") as scratch:
                neighbours = self._linked(
                    beams.select("query_id", explode(frontier).alias("node")),
                    n_active,
                    scratch,
                )
                neighbours = neighbours.groupBy("query_id").agg(
                    flatten(collect_list("neighbours")).alias("reached")
                )
                active_queries = beams.join(neighbours, "query_id")
                active_queries = active_queries.withColumn(
                    "candidates", array_except("reached", "beam.node")
                )
                beams = beams.withColumn("followed", concat("followed", frontier))
                beams = self._scored(beams, active_queries, n_active, beam_width)
            frontier_size = min(beam_width, _HOP_GROWTH * frontier_size)
        return beams

    def _linked(self, visits: DataFrame, n_active: int, scratch: Scratch) -> DataFrame:
        """Join in each visited node's ``neighbours``, replicating the adjacency lists of hot nodes to avoid skew."""
        if n_active <= self.lot_size:
            return visits.hint("shuffle_hash").join(self.links, "node")
        adjacency = scratch.pin(
            visits.groupBy("node").count().hint("shuffle_hash").join(self.links, "node")
        )
        return join_lookup_table(visits, adjacency, ["node"], "count")

    def _scored(
        self,
        beams: DataFrame,
        active_queries: DataFrame,
        n_active: int,
        beam_width: int,
    ) -> DataFrame:
        """Score the active queries' ``candidates``, merge the best into the beams and checkpoint the result."""
        max_distance = coalesce(
            get("beam", beam_width - 1)["distance"], lit(math.inf)
        ).alias("worst")
        active_queries = active_queries.select(
            "query_id", col("embedding").alias("query"), max_distance, "candidates"
        )
        with Scratch(beams.sparkSession, "probes") as scratch:
            if n_active <= self.lot_size:
                block_results = self._answers(
                    self.blocks.groupBy("block"),
                    self._probes(active_queries).groupBy("asked"),
                    beam_width,
                )
            else:
                block_results = self._answers_in_lots(
                    scratch.pin(active_queries), beam_width
                )
            matches = block_results.groupBy("query_id").agg(
                flatten(collect_list("found")).alias("found")
            )
            merged = coalesce(
                F.slice(sort_array(concat("beam", "found")), 1, beam_width), "beam"
            )
            return self.stored.replace(
                beams.join(matches, "query_id", "left")
                .withColumn("beam", merged)
                .drop("found")
            )

    def _answers_in_lots(self, active_queries: DataFrame, beam_width: int) -> DataFrame:
        """Score candidates, salting probes of hot blocks and replicating those blocks per salt. Others are not shuffled."""
        probed_blocks = array_distinct(
            transform("candidates", lambda node: node % self._n_blocks())
        )
        queries_by_block = active_queries.select(
            explode(probed_blocks).alias("crowded")
        ).groupBy("crowded")
        hot_blocks = broadcast_if_small(
            queries_by_block.agg(ceil(count("*") / self.lot_size).alias("lots")).filter(
                "lots > 1"
            )
        )
        probes = self._probes(active_queries)
        is_hot = col("asked") == col("crowded")
        unsalted_probes = probes.join(hot_blocks, is_hot, "left_anti")
        salted_probes = probes.join(hot_blocks, is_hot).withColumn(
            "lot", pmod(xxhash64("query_id"), "lots")
        )
        replicas = self.blocks.join(hot_blocks, col("block") == col("crowded"))
        replicas = replicas.selectExpr(
            "block", "node", "embedding", "explode(sequence(0L, lots - 1)) AS copy"
        )
        salted_results = self._answers(
            replicas.groupBy("block", "copy"),
            salted_probes.groupBy("asked", "lot"),
            beam_width,
        )
        return salted_results.union(
            self._answers(
                self.blocks.groupBy("block"),
                unsalted_probes.groupBy("asked"),
                beam_width,
            )
        )

    def _probes(self, active_queries: DataFrame) -> DataFrame:
        dim, n_blocks = self.width, self._n_blocks()
        return active_queries.mapInArrow(
            lambda batches: (
                probe
                for batch in batches
                for probe in _split_queries_by_block(batch, n_blocks, dim)
            ),
            active_queries.withColumn("asked", lit(0).cast("long")).schema.toNullable(),
        )

    def _answers(
        self, blocks: GroupedData, probes: GroupedData, beam_width: int
    ) -> DataFrame:
        dim = self.width
        return blocks.cogroup(probes).applyInArrow(
            lambda block, block_probes: _probe_block(
                block, block_probes, dim, beam_width
            ),
            f"query_id long, found {_BEAM_SCHEMA}",
        )

    def _n_blocks(self) -> int:
        return choose_block_count(
            self.blocks.sparkSession, self.n_nodes, self.width, _BLOCK_VALUES
        )


def _split_queries_by_block(
    queries: pa.RecordBatch, n_blocks: int, dim: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and probed block (``asked``), containing only that block's candidates."""
    max_blocks = min(
        n_blocks, max(1, queries["candidates"].value_lengths().to_numpy().max())
    )
    chunk_size = max(1, 32 * _BLOCK_VALUES // (dim * max_blocks))
    for start in range(0, len(queries), chunk_size):
        chunk = queries[start : start + chunk_size]
        nodes = chunk["candidates"].flatten().to_numpy()
        probe_keys = (
            parent_row_indices(chunk["candidates"]) * n_blocks + nodes % n_blocks
        )
        order = np.lexsort((nodes, probe_keys))
        is_first = run_start_mask(probe_keys[order])
        rows, blocks = np.divmod(probe_keys[order][is_first], n_blocks)
        probes = chunk.drop_columns("candidates").take(rows)
        probes = probes.append_column(
            "candidates", to_lists(np.cumsum(is_first) - 1, nodes[order], len(rows))
        )
        yield probes.append_column("asked", blocks)


def _probe_block(
    block: pa.Table, probes: pa.Table, dim: int, beam_width: int
) -> pa.Table:
    """Return the candidates that qualify for each probe's beam. Distance is negative cosine similarity."""
    block = block.sort_by("node")
    candidates = probes["candidates"].combine_chunks()
    vectors = normalise_vectors(block["embedding"], dim)
    queries = normalise_vectors(probes["query"], dim)
    rows = parent_row_indices(candidates)
    nodes = candidates.flatten().to_numpy()
    distances = _compute_distances(
        queries, rows, vectors, np.searchsorted(block["node"].to_numpy(), nodes)
    )
    selected = np.flatnonzero(distances <= probes["worst"].to_numpy()[rows])
    selected = selected[
        nearest_per_row(rows[selected], distances[selected], beam_width)
    ]
    matched_rows, output_rows = np.unique(rows[selected], return_inverse=True)
    matches = to_lists(
        output_rows,
        to_struct_array({"distance": distances[selected], "node": nodes[selected]}),
        len(matched_rows),
    )
    return pa.table(
        {"query_id": probes["query_id"].take(matched_rows), "found": matches}
    )


def _compute_distances(
    queries: np.ndarray, rows: np.ndarray, vectors: np.ndarray, places: np.ndarray
) -> np.ndarray:
    chunk_size = max(1, _BLOCK_VALUES // vectors.shape[1])
    distances = np.empty(len(rows))
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        distances[chunk] = -np.einsum(
            "ij,ij->i", queries[rows[chunk]], vectors[places[chunk]]
        )
    return distances


def _compute_exact_neighbours(
    graph: NeighbourGraph, sample: pa.Table, dim: int, n_nearest: int
) -> DataFrame:
    """Find the exact nearest nodes for a small sample of queries in a single scan of all vectors."""
    broadcast_queries = broadcast_value(
        (sample["query_id"].to_numpy(), normalise_vectors(sample["embedding"], dim))
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = broadcast_queries.value
        for batch in batches:
            batch = batch.sort_by("node")
            vectors = normalise_vectors(batch["embedding"], dim)
            nearest = np.argsort(-queries @ vectors.T, axis=1, kind="stable")[
                :, :n_nearest
            ]
            rows = np.repeat(np.arange(len(ids)), nearest.shape[1])
            vector_indices = nearest.ravel()
            distances = _compute_distances(queries, rows, vectors, vector_indices)
            yield pa.record_batch(
                {
                    "query_id": ids[rows],
                    "distance": distances,
                    "node": batch["node"].take(vector_indices),
                }
            )

    candidates = graph.nodes.select("node", "embedding").mapInArrow(
        scan_partition, "query_id long, distance double, node long"
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("distance", "node"))
    return (
        candidates.withColumn("rank", rank)
        .filter(col("rank") <= n_nearest)
        .drop("rank")
    )


class _HitRanker:
    """Converts each query's nearest nodes into ranked hits. Only a node's ``k + 1`` smallest ids can be hits."""

    def __init__(
        self, graph: NeighbourGraph, k: int, skip_own_id: bool, scratch: Scratch
    ) -> None:
        member_rank = row_number().over(Window.partitionBy("node").orderBy("vec_id"))
        top_members = graph.members.withColumn("place", member_rank).filter(
            col("place") <= k + 1
        )
        ids = top_members.groupBy("node").agg(collect_list("vec_id").alias("ids"))
        self._ids = scratch.pin(
            ids.join(graph.nodes.select("node", "n_copies"), "node")
        )
        self._k = k
        self._skip_own_id = skip_own_id
        self._scratch = scratch

    def of(self, nearest: DataFrame) -> DataFrame:
        hits = join_lookup_table(
            self._scratch.pin(nearest), self._ids, ["node"], "n_copies"
        )
        hits = hits.select(
            "query_id",
            explode("ids").alias("vec_id"),
            (0.0 - col("distance")).alias("score"),
        )
        if self._skip_own_id:
            hits = hits.filter("vec_id != query_id")
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= self._k
        )


def _compute_recall(hits: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of sampled queries' hits that reach their lowest ground-truth score, so ties count as correct."""
    thresholds = ground_truth.groupBy("query_id").agg(F.min("score").alias("bar"))
    (recall,) = (
        hits.join(broadcast(thresholds), "query_id")
        .agg(expr("avg(int(score >= bar - 1e-14))"))
        .first()
    )
    return 1.0 if recall is None else recall
