"""Save and load neighbour graphs, so that later searches can reuse one expensive NN-descent build."""

import json

from pyspark.sql import SparkSession

from textvane.errors import InputError
from textvane.llm.neighbour_graph import NeighbourGraph
from textvane.sources.filesystem import Location
from textvane.sources.versions import VersionedOutput, resolve_current_path

_TABLES = ("nodes", "links", "members")
_MANIFEST_FILE = "graph.json"


def save_graph(graph: NeighbourGraph, path: str) -> str:
    """Write the graph, even if empty, as Parquet tables in a new version under ``path`` and return its directory.

    The version is published only once fully written. Searches on earlier versions can continue during the write.
    """
    spark = graph.nodes.sparkSession
    with VersionedOutput(spark, path).publish() as version_dir:
        for name in _TABLES:
            getattr(graph, name).write.parquet(f"{version_dir}/{name}")
        (Location(spark, version_dir) / _MANIFEST_FILE).write_text(
            json.dumps({"n_nodes": graph.n_nodes, "width": graph.width})
        )
    return version_dir


def load_graph(spark: SparkSession, path: str) -> NeighbourGraph:
    """Load the latest published graph under ``path``, or a version directory returned by :func:`save_graph`."""
    version_dir = Location(spark, resolve_current_path(spark, path))
    if not (version_dir / _MANIFEST_FILE).exists():
        raise InputError(f"{path} holds no finished neighbour graph")
    tables = {name: spark.read.parquet((version_dir / name).path) for name in _TABLES}
    return NeighbourGraph(
        **tables, **json.loads((version_dir / _MANIFEST_FILE).read_bytes())
    )
