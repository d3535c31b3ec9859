"""Tests the conversation prefix trie against a tuple-based reference implementation. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.comparing import collect_sorted_rows
from textvane.execution import create_small_df
from textvane.llm import centroids
from textvane.llm.centroids import subtree_sums
from textvane.llm.prefix_trie import (
    build_trie,
    get_nodes_with_turns,
    ordered_turns,
    with_end_digests,
)

SCHEMA = "conv_id long, turn long, role string, text string"


def get_ordered_turns(rows):
    """Return the ordered (role, text) turns of each conversation, keyed by conversation ID."""
    conversations = defaultdict(list)
    sortable_rows = (
        (conv_id, turn is not None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    )
    for conv_id, _, _, *message in sorted(
        row for row in sortable_rows if row[0] is not None
    ):
        conversations[conv_id].append(tuple(message))
    return conversations


def build_reference_trie(conversations):
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    leaf_counts, words_saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        conv_ids, child_nodes = members[node], children[node]
        n_words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        words_saved[node] = (len(conv_ids) - 1) * n_words + sum(
            words_saved[child] for child in child_nodes
        )
        ending_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        counts = len(conv_ids), len(child_nodes), leaf_counts[node], words_saved[node]
        parent_id = members[node[:-1]][0] if node else None
        rows.append(
            (
                conv_ids[0],
                len(node),
                parent_id,
                *counts,
                hashlib.sha256(ending_ids.encode()).hexdigest(),
            )
        )
        children[node[:-1]].add(node)
    return sorted(rows, key=lambda row: row[:2])


def collect_trie_rows(turns_df, limit=1024):
    trie = build_trie(ordered_turns(turns_df, limit), max_task_nodes=limit)
    return collect_sorted_rows(with_end_digests(trie, min(limit, 7)).drop("n_words"))


@pytest.mark.parametrize("reach", [1, 3, 400], ids=["chains", "deep", "bushy"])
def test_subtree_sums_match_bottom_up_traversal(reach):
    rng = np.random.default_rng(reach)
    parents = np.maximum(
        0, np.arange(400) - rng.integers(1, reach + 1, 400) * (rng.random(400) > 0.02)
    )
    values = np.column_stack(
        [rng.integers(1, 9, 400), rng.integers(-(2**50), 2**50, 400)]
    )
    expected = values.copy()
    for node in range(399, 0, -1):
        expected[parents[node]] += expected[node] * (parents[node] != node)
    assert (subtree_sums(parents, expected[:, 0], values) == expected).all()


def test_hot_prefix_and_long_conversation_are_split_in_logarithmic_steps(
    spark, many_partitions, monkeypatch
):
    rng = random.Random(5)
    rows = [
        (c, t, "user", rng.choice(["a", "a", "b c"]))
        for c in range(-40, 80)
        for t in range(rng.randint(1, 7))
    ]
    rows += [
        (c, t, "user", f"step {t if c == 200 or t < 150 else -t}")
        for c in (200, 7000)
        for t in range(300)
    ]
    split_calls, original_split = [], centroids._split
    monkeypatch.setattr(
        centroids,
        "_split",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    assert collect_trie_rows(
        create_small_df(spark, rows, SCHEMA), limit=60
    ) == build_reference_trie(get_ordered_turns(rows))
    assert 3 <= len(split_calls) <= np.log2(len(rows) / 60) + 1


def test_edge_case_rows_match_reference(spark):
    long_text = "word " * 200_000
    rows = [
        *[
            (1, None, None, None),
            (1, 0, "user", "hi  there\n"),
            (1, 0, "user", "hi  there\n"),
        ],
        *[(2, -5, "", ""), (2, 9, "user", "hi  there\n")],
        *[
            (3, 0, "user", long_text + "b"),
            (3, 0, "user", long_text + "a"),
            (3, 0, "assistant", "z"),
        ],
        *[(-(2**63), 0, "assistant", "z"), (-(2**63), 1, "user", long_text + "a")],
        *[
            (5, 0, "a:", "b"),
            (6, 0, "a", ":b"),
            (2**63 - 1, 0, "a", "\U0001f600 é"),
            (None, 0, "user", "lost"),
        ],
    ]
    conflicting_columns = dict.fromkeys(
        ["depth", "digest", "count", "n_words", "path", "tie_break", "load"],
        lit("mine"),
    )
    assert collect_trie_rows(
        create_small_df(spark, rows, SCHEMA).withColumns(conflicting_columns)
    ) == build_reference_trie(get_ordered_turns(rows))


def test_nodes_deduplicate_prefixes_and_reconstruct_every_conversation(spark):
    rng = random.Random(6)
    texts = ["a", "a", "b c", "", None]
    rows = [
        (c, t // 2, rng.choice(["user", None]), rng.choice(texts))
        for c in range(60)
        for t in range(c % 5)
    ]
    rows += [(99, t, "user", "again") for t in range(70)] + [
        (99, None, "user", "word " * 50_000)
    ]
    turns = ordered_turns(
        create_small_df(spark, rows, SCHEMA), max_task_turns=50, texts=True
    )
    trie = build_trie(turns)
    expected = get_ordered_turns(rows)
    node_rows = get_nodes_with_turns(trie, turns).collect()
    nodes = {(node.conv_id, node.depth): node for node in node_rows}

    def reconstruct_prefix(conv_id, depth):
        node = nodes[conv_id, depth]
        return (
            [
                *reconstruct_prefix(node.parent_conv_id, depth - 1),
                (node.role, node.text),
            ]
            if depth
            else []
        )

    assert {
        end.member: reconstruct_prefix(end.conv_id, end.depth)
        for end in trie.ends.collect()
    } == expected
    assert (
        len(node_rows) == len(build_reference_trie(expected))
        and nodes[1, 0].text is None
    )


def test_empty_input_has_no_nodes_and_empty_conversations_end_at_root(spark):
    empty_df = create_small_df(spark, [], SCHEMA)
    assert collect_trie_rows(empty_df) == []
    trie = build_trie(
        ordered_turns(empty_df),
        create_small_df(spark, [(10,), (9,), (9,), (None,)], "conv_id long"),
    )
    assert collect_sorted_rows(
        with_end_digests(trie).drop("n_words")
    ) == build_reference_trie({9: [], 10: []})
    assert collect_sorted_rows(trie.ends.select("member", "conv_id", "depth")) == [
        (9, 9, 0),
        (10, 9, 0),
    ]
