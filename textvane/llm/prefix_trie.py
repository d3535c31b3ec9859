"""Build a prefix trie of conversations to find shared prefixes and the tokens saved by deduplicating them.

Each turn is represented by a digest and each prefix by a running 128-bit hash of its turns, so texts are read once and
not shuffled. Conversations are grouped by prefix, and each node is keyed by its minimum conversation id and its depth.
Subtree totals then come from a centroid decomposition of the parent edges. This handles skew: neither a prefix shared
by a third of all conversations nor a conversation with a third of all turns is ever collected into one task.
"""

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    lit,
    regexp_count,
    row_number,
    sha2,
    sort_array,
    struct,
    when,
    xxhash64,
)

from textvane.execution import Scratch, broadcast_if_small, checkpoint_to_parquet
from textvane.functions.arrays import group_batches_by_key
from textvane.llm.centroids import MAX_TASK_NODES, aggregate_subtrees
from textvane.llm.words import WORD_PATTERN
from textvane.operators.lookups import join_lookup_table
from textvane.operators.ordering import with_position, with_running_totals

_NODE_KEY_COLUMNS = ["conv_id", "depth"]
_PREFIX_COLUMNS = ["depth", "high", "low"]


class PrefixTrie(NamedTuple):
    """A trie with nodes keyed by ``depth`` and ``conv_id``, the minimum id of the conversations with that prefix.

    ``nodes`` has each node's ``parent_conv_id`` (null for the root), member count ``n_convs``, ``n_children`` and the
    ``n_words`` of its last turn. It also has the subtree totals ``n_leaves`` and ``saved_tokens`` (words duplicated by
    members after the first). ``ends`` maps each conversation, as ``member``, to its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame


def ordered_turns(
    conversations: DataFrame, max_task_turns: int = MAX_TASK_NODES, texts: bool = False
) -> DataFrame:
    """Return ``conv_id``, one-based ``depth``, ``digest`` and ``n_words`` for each row of (conv_id, turn, role, text).

    Turns are ordered by turn number, nulls first, with ties broken by role and then text. A null role or text is
    treated as empty, duplicate rows count as separate turns, and rows with a null conv_id are dropped. Texts are never
    truncated and other columns are not read. Conversations longer than ``max_task_turns`` are numbered across tasks.

    With ``texts``, each turn also keeps its ``role`` and ``text`` for :func:`get_nodes_with_turns`, at the cost of
    shuffling them.
    """
    text_cols = ["role", "text"] if texts else []
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    turns = conversations.select(
        col("conv_id").cast("long"), struct("turn").alias("turn"), role, text
    )
    turns = turns.filter("conv_id IS NOT NULL")
    ties = broadcast_if_small(
        turns.groupBy("conv_id", "turn").count().filter("count > 1")
    )
    hashed_turns = turns.join(ties, ["conv_id", "turn"], "left").select(
        "conv_id",
        "turn",
        when(col("count") > 1, struct("role", "text")).alias("tie_break"),
        expr(
            "substring(unhex(sha2(concat_ws(':', octet_length(role), role, text), 256)), 1, 16) AS digest"
        ),
        regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("n_words"),
        *text_cols,
    )
    order = ["turn", "tie_break"]
    columns = ["conv_id", col("depth").cast("long"), "digest", "n_words", *text_cols]
    long_convs = broadcast_if_small(
        turns.groupBy("conv_id").count().filter(col("count") > max_task_turns)
    )
    depth = row_number().over(Window.partitionBy("conv_id").orderBy(*order))
    numbered = (
        hashed_turns.join(long_convs, "conv_id", "left_anti")
        .withColumn("depth", depth)
        .select(*columns)
    )
    if not long_convs.isEmpty():
        long_conv_turns = with_position(
            hashed_turns.join(long_convs, "conv_id", "left_semi"), order, ["conv_id"]
        )
        numbered = numbered.union(
            long_conv_turns.withColumn("depth", col("position") + 1).select(*columns)
        )
    return checkpoint_to_parquet(numbered)


def build_trie(
    turns: DataFrame,
    members: DataFrame | None = None,
    max_task_nodes: int = MAX_TASK_NODES,
) -> PrefixTrie:
    """Build the trie from :func:`ordered_turns` output, including any ``conv_id`` in ``members`` that has no turns.

    Identical conversations share all their nodes. With no conversations, the trie has no nodes, not even a root.
    """
    with Scratch(turns.sparkSession, "trie") as scratch:
        paths = scratch.pin(_build_paths(turns, members, scratch))
        aggregated = aggregate_subtrees(
            scratch.pin(_build_nodes(paths)),
            paths,
            ["n_leaves", "saved_tokens"],
            scratch,
            max_task_nodes,
        )
        nodes = aggregated.withColumnsRenamed(
            {"path": "conv_id", "parent_path": "parent_conv_id"}
        )
        ends = paths.filter("depth = length").selectExpr(
            "path AS member", "owner AS conv_id", "depth", "n_convs"
        )
        return PrefixTrie(checkpoint_to_parquet(nodes), checkpoint_to_parquet(ends))


def get_nodes_with_turns(trie: PrefixTrie, turns: DataFrame) -> DataFrame:
    """Return the nodes with the ``role`` and ``text`` of their last turn (null for the root).

    ``turns`` must include both columns. The result is the whole corpus with shared prefixes deduplicated: each
    conversation is the path of turns from the root to its terminal node.
    """
    return trie.nodes.join(
        turns.select(*_NODE_KEY_COLUMNS, "role", "text"), _NODE_KEY_COLUMNS, "left"
    )


def with_end_digests(trie: PrefixTrie, max_task_members: int = 256) -> DataFrame:
    """Add ``ends_sha256`` to each node: the hash of the sorted, comma-joined ids of the conversations that end there.

    Hashing is sequential, so the ids of a node with over ``max_task_members`` members are sorted and concatenated into
    chunks in parallel, and a single task streams only those chunks through the hash.
    """

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, node_batches in group_batches_by_key(batches, "node"):
            hasher, separator = hashlib.sha256(), ""
            for batch in node_batches:
                hasher.update((separator + ",".join(batch["ids"].to_pylist())).encode())
                separator = ","
            yield batch[:1].select(_NODE_KEY_COLUMNS).append_column(
                "ends_sha256", [hasher.hexdigest()]
            )

    joined_ids = array_join(
        sort_array(collect_list("member")).cast("array<string>"), ","
    )
    is_large = col("n_convs") > max_task_members
    small_nodes = (
        trie.ends.filter(~is_large)
        .groupBy(*_NODE_KEY_COLUMNS)
        .agg(sha2(joined_ids, 256).alias("ends_sha256"))
    )
    sorted_ends = (
        trie.ends.filter(is_large)
        .repartitionByRange(*_NODE_KEY_COLUMNS, "member")
        .sortWithinPartitions(*_NODE_KEY_COLUMNS, "member")
    )
    chunks = sorted_ends.withColumn(
        "piece", expr(f"monotonically_increasing_id() div {max_task_members}")
    )
    chunks = (
        chunks.groupBy(*_NODE_KEY_COLUMNS, "piece")
        .agg(joined_ids.alias("ids"))
        .withColumn("node", concat_ws(":", *_NODE_KEY_COLUMNS))
    )
    large_nodes = (
        chunks.repartition("node")
        .sortWithinPartitions("node", "piece")
        .mapInArrow(hash_chunks, small_nodes.schema.toNullable())
    )
    return trie.nodes.join(
        small_nodes.union(large_nodes), _NODE_KEY_COLUMNS, "left"
    ).fillna(hashlib.sha256().hexdigest(), "ends_sha256")


def _build_paths(
    turns: DataFrame, members: DataFrame | None, scratch: Scratch
) -> DataFrame:
    """Return each conversation as a ``path`` from the root, with the node attributes at each depth.

    A node's ``load`` is the number of visits to its subtree, derived from the lengths of its member conversations.
    """
    depths = turns.select("conv_id", "depth")
    if members is not None:
        depths = depths.union(
            members.select(col("conv_id").cast("long"), lit(0)).dropna()
        )
    root_rows = depths.groupBy("conv_id").agg(F.max("depth").alias("length"))
    root_rows = root_rows.withColumns(
        dict.fromkeys([*_PREFIX_COLUMNS, "n_words"], lit(0).cast("long"))
    )
    hash_cols = (
        xxhash64(lit(name), "depth", "digest").alias(name) for name in ("high", "low")
    )
    steps = root_rows.unionByName(
        turns.select("conv_id", "depth", "n_words", *hash_cols),
        allowMissingColumns=True,
    )
    visits = with_running_totals(
        steps, {"high": bit_xor, "low": bit_xor, "length": F.max}, "depth", ["conv_id"]
    )
    visits = scratch.pin(visits.withColumnRenamed("conv_id", "path"))

    unshared_defaults = {
        "owner": col("path"),
        "n_convs": lit(1).cast("long"),
        "load": expr("length - depth + 1"),
    }
    aggs = (
        F.min("path").alias("owner"),
        count("*").alias("n_convs"),
        F.sum(unshared_defaults["load"]).alias("load"),
    )
    shared_prefixes = scratch.pin(
        visits.groupBy(*_PREFIX_COLUMNS).agg(*aggs).filter("n_convs > 1")
    )
    joined = join_lookup_table(
        visits, shared_prefixes, _PREFIX_COLUMNS, "n_convs", how="left"
    ).drop("high", "low")
    return joined.withColumns(
        {name: coalesce(name, value) for name, value in unshared_defaults.items()}
    )


def _build_nodes(paths: DataFrame) -> DataFrame:
    """Build the tree as nodes with parent edges.

    The nodes owned by a path form a chain that forks from its last node owned by a path with a smaller id.
    """
    last_shared = (
        paths.filter("owner != path")
        .groupBy("path")
        .agg(*map(F.max, ["depth", "owner", "length"]))
    )
    forks = last_shared.toDF("path", "depth", "owner", "length").filter(
        "depth < length"
    )
    parents = forks.selectExpr("path", "depth + 1 AS depth", "owner AS forked_from")
    fork_counts = forks.groupBy(col("owner").alias("path"), "depth").agg(
        count("*").alias("n_forks")
    )
    (root_path,) = paths.agg(F.min("path")).first()
    join_keys = ["path", "depth"]
    nodes = (
        paths.filter("owner = path")
        .join(parents, join_keys, "left")
        .join(fork_counts, join_keys, "left")
    )
    return nodes.withColumn("top_path", lit(root_path).cast("long")).selectExpr(
        "path",
        "depth",
        "IF(depth > 0, coalesce(forked_from, path), NULL) AS parent_path",
        "n_convs",
        "int(depth < length) + coalesce(n_forks, 0L) AS n_children",
        "bigint(n_children = 0) AS n_leaves",
        "(n_convs - 1) * n_words AS saved_tokens",
        "n_words",
        "load",
        "top_path",
    )
