"""Local and distributed connected components."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from textvane.execution import Scratch


def find_local_roots(
    n_nodes: int, edge_batches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the smallest reachable node for each node in ``range(n_nodes)``. Edges are streamed, not retained."""
    roots = np.arange(n_nodes)
    for left, right in edge_batches:
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((next_roots := roots[roots]) != roots).any():
                roots = next_roots
    return roots


def connected_components(input_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``node`` and ``root`` for every non-root node in the edge list (``node``, ``other``).

    The root is the smallest node in the component. Each iteration points every node at its smallest neighbour,
    flattens the resulting trees by pointer jumping and contracts them, so the iteration count is logarithmic in
    component size. All steps are partial aggregations or joins of materialised tables, so AQE can split skewed keys.
    """
    edges = scratch.pin(_orient_edges(input_edges))
    roots = None
    while not edges.isEmpty():
        parents = _compress_paths(
            edges.groupBy("node").agg(F.min("other").alias("root")), scratch
        )
        roots = (
            parents
            if roots is None
            else scratch.pin(
                _replace_with_parents(roots, "root", parents).unionByName(parents)
            )
        )
        edges = scratch.pin(
            _orient_edges(
                _replace_with_parents(
                    _replace_with_parents(edges, "node", parents), "other", parents
                )
            )
        )
    return edges.withColumnRenamed("other", "root") if roots is None else roots


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return edges.filter("node <> other").select(*endpoints).distinct()


def _compress_paths(parents: DataFrame, scratch: Scratch) -> DataFrame:
    parents = scratch.pin(parents)
    while True:
        grandparents = scratch.pin(
            _replace_with_parents(
                parents.withColumn("before", col("root")), "root", parents
            )
        )
        if grandparents.filter("root <> before").count() == 0:
            return parents
        parents = grandparents.drop("before")


def _replace_with_parents(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its parent, if it has one."""
    parent_lookup = parents.select(col("node").alias(column), col("root").alias("next"))
    return (
        df.join(parent_lookup, column, "left")
        .withColumn(column, coalesce("next", column))
        .select(*df.columns)
    )
