"""Subtree sums over a forest by centroid decomposition.

The centroid of a component is the deepest node whose subtree holds more than half of the component's load. The nodes
above that threshold therefore form exactly the path from the centroid to the component's root. Each step sums the
centroid's subtree, adds that total along the path, and removes the centroid. Every remaining component has at most half
the load, so the number of steps is at most logarithmic, whether the tree is a million-node chain or a star.

Large components are split together using Spark joins. Small ones are processed by the same algorithm within tasks.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, expr, lit, when

from textvane.execution import Scratch, broadcast_if_small
from textvane.llm.batches import rebatch_by_group
from textvane.operators.lookups import join_lookup_table

MAX_TASK_NODES = 1024

# A component is identified by its root node.
_ROOT_COLUMNS = ["top_path", "top_depth"]


def aggregate_subtrees(
    nodes: DataFrame,
    paths: DataFrame,
    values: Sequence[str],
    scratch: Scratch,
    max_task_nodes: int = MAX_TASK_NODES,
) -> DataFrame:
    """Replace the long columns ``values`` with their sums over each node's subtree, including the node itself.

    The forest is covered by numbered paths that start at roots. A node is keyed by its ``depth`` and one ``path``
    through it; its descendants on that path must use the same path id. Each node also has its parent's ``parent_path``,
    its root's ``top_path``, and its subtree's ``load`` under any positive weights. ``paths`` maps each ``path`` and
    ``depth`` to that node's path id (``owner``) and the path's ``length``. Both tables are read repeatedly, so
    materialise them first.
    """
    active = nodes.withColumns(
        {"top_depth": lit(0).cast("long")}
        | {f"{name}_below": lit(0) for name in values}
    )
    small_components = []
    while True:
        sizes = active.groupBy(*_ROOT_COLUMNS).agg(
            count("*").alias("n_nodes"), F.max("load").alias("top_load")
        )
        large_components = broadcast_if_small(
            sizes.filter(col("n_nodes") > max_task_nodes).drop("n_nodes")
        )
        if large_components.isEmpty():
            break
        small_components.append(
            active.join(large_components, _ROOT_COLUMNS, "left_anti")
        )
        active = _split(
            active.join(large_components, _ROOT_COLUMNS), paths, values, scratch
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _aggregate_components(batch, values).select(output_columns)
            for batch in rebatch_by_group(batches, _ROOT_COLUMNS)
        )

    output_columns = [
        name for name in nodes.columns if name not in ("top_path", "load")
    ]
    components = (
        reduce(DataFrame.unionByName, small_components, active)
        .repartition(*_ROOT_COLUMNS)
        .sortWithinPartitions(*_ROOT_COLUMNS)
    )
    return components.mapInArrow(
        aggregate_partition, nodes.select(*output_columns).schema.toNullable()
    )


def subtree_sums(
    parents: np.ndarray, loads: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Sum the rows of ``values`` over each subtree of a forest in which each root is its own parent."""
    sums = np.zeros_like(values)
    nodes = np.arange(len(parents))
    loads = loads.copy()
    while len(nodes):
        indices = np.arange(len(nodes))
        roots = _find_roots(parents)
        on_path = 2 * loads > loads[roots]
        is_centroid = on_path.copy()
        is_centroid[parents[on_path & (parents != indices)]] = False
        centroid_by_root = np.zeros_like(indices)
        centroid_by_root[roots[is_centroid]] = indices[is_centroid]
        centroids = centroid_by_root[roots[on_path]]

        totals = np.zeros_like(values[nodes])
        np.add.at(
            totals, _find_roots(np.where(is_centroid, indices, parents)), values[nodes]
        )
        sums[nodes[on_path]] += totals[centroids]
        loads[on_path] -= loads[centroids]

        keep_mask = ~is_centroid
        parents = np.where(is_centroid[parents], indices, parents)
        nodes = nodes[keep_mask]
        loads = loads[keep_mask]
        parents = (np.cumsum(keep_mask) - 1)[parents[keep_mask]]
    return sums


def _find_roots(parents: np.ndarray) -> np.ndarray:
    while ((grandparents := parents[parents]) != parents).any():
        parents = grandparents
    return parents


def _split(
    nodes: DataFrame, paths: DataFrame, values: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Split every component at its centroid. The centroid and each of its child subtrees become separate components."""
    on_path = 2 * col("load") > col("top_load")
    deepest = expr(
        "max(struct(depth AS cut_depth, path AS cut_path, load AS cut_load)) AS cut"
    )
    centroids = broadcast_if_small(
        nodes.filter(on_path)
        .groupBy(*_ROOT_COLUMNS)
        .agg(deepest)
        .select(*_ROOT_COLUMNS, "cut.*")
    )

    centroid_paths = paths.join(
        centroids, expr("owner = cut_path AND depth = cut_depth AND depth < length")
    )
    branches = centroid_paths.selectExpr(
        *_ROOT_COLUMNS, "path", "depth + 1 AS depth"
    ).join(paths, ["path", "depth"])
    branches = scratch.pin(
        branches.selectExpr(
            *_ROOT_COLUMNS, "path", "owner AS branch", "length - depth + 1 AS n_below"
        )
    )
    nodes = scratch.pin(
        join_lookup_table(
            nodes, branches, [*_ROOT_COLUMNS, "path"], "n_below", how="left"
        ).join(centroids, _ROOT_COLUMNS)
    )

    is_descendant = expr("branch IS NOT NULL AND depth > cut_depth")
    is_centroid = on_path & (col("depth") == col("cut_depth"))
    totals = (
        nodes.filter(is_descendant | is_centroid)
        .groupBy(*_ROOT_COLUMNS)
        .agg(array(*map(F.sum, values)).alias("totals"))
    )
    updates = {
        "top_path": when(is_descendant, col("branch")).when(is_centroid, col("path")),
        "top_depth": when(is_descendant, col("cut_depth") + 1).when(
            is_centroid, col("depth")
        ),
        "load": when(on_path & ~is_centroid, col("load") - col("cut_load")),
    }
    for index, name in enumerate(values):
        increment = col("totals")[index] - when(is_centroid, col(name)).otherwise(0)
        updates[f"{name}_below"] = when(on_path, col(f"{name}_below") + increment)
    split_nodes = nodes.join(broadcast_if_small(totals), _ROOT_COLUMNS)
    split_nodes = split_nodes.withColumns(
        {name: coalesce(update, name) for name, update in updates.items()}
    )
    return split_nodes.drop(
        "top_load", "branch", "n_below", "cut_depth", "cut_path", "cut_load", "totals"
    )


def _aggregate_components(
    batch: pa.RecordBatch, values: Sequence[str]
) -> pa.RecordBatch:
    """Compute subtree sums for a batch of complete components, adding the partial sums from earlier splits."""
    path, depth, root_depth = (
        batch[name].to_numpy() for name in ("path", "depth", "top_depth")
    )
    is_root = depth == root_depth
    parent_path = np.where(is_root, path, batch["parent_path"].fill_null(0).to_numpy())
    unique_paths = np.unique(path)
    stride = depth.max() + 1
    node_keys = np.searchsorted(unique_paths, path) * stride + depth
    order = np.argsort(node_keys)
    parents = order[
        np.searchsorted(
            node_keys[order],
            np.searchsorted(unique_paths, parent_path) * stride + depth - ~is_root,
        )
    ]
    sums = subtree_sums(
        parents,
        batch["load"].to_numpy(),
        np.column_stack([batch[name] for name in values]),
    )
    for name, column in zip(values, sums.T, strict=True):
        batch = batch.drop_columns(name).append_column(
            name, column + batch[f"{name}_below"].to_numpy()
        )
    return batch
