"""Minimal acyclic finite-state acceptors and their composition with a single-edit transducer.

An acceptor has one initial state per vocabulary partition, and common suffixes are shared across partitions. Each
step is vectorised over all states in a level.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from textvane.llm.arrays import run_start_mask, run_ids_from_lengths, concat_ranges
from textvane.llm.words import to_binary_array, to_code_points

_LABEL_BITS = 21
_NO_LABEL = -1


@dataclass(frozen=True)
class Acceptor:
    """A deterministic acceptor where the outgoing arcs of state ``s`` are ``first_arc[s]:first_arc[s + 1]``.

    Arcs are sorted by label. ``skips`` counts the words from an arc's source state that sort before any word using the
    arc, so summing it along a path gives the word's rank in its partition (Lucchesi and Kowaltowski 1993).
    """

    initial: np.ndarray
    is_final: np.ndarray
    first_arc: np.ndarray
    labels: np.ndarray
    targets: np.ndarray
    skips: np.ndarray

    def arcs_of(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all outgoing arcs as parallel arrays of indices into ``states`` and arc indices."""
        out_degrees = self.first_arc[states + 1] - self.first_arc[states]
        return run_ids_from_lengths(out_degrees), concat_ranges(
            self.first_arc[states], out_degrees
        )

    def arc_with(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return each state's outgoing arc with the given label, or -1 if there is none."""
        lookup_keys = states << _LABEL_BITS | labels
        arcs = np.searchsorted(self._arc_keys, lookup_keys, "right") - 1
        return np.where(self._arc_keys[arcs] == lookup_keys, arcs, -1)

    @cached_property
    def _arc_keys(self) -> np.ndarray:
        return (
            run_ids_from_lengths(np.diff(self.first_arc)) << _LABEL_BITS | self.labels
        )


class _Walks(NamedTuple):
    """Composition states after an edit at ``origin``, with each side's rank offset accumulated from that state."""

    origin: np.ndarray
    left: np.ndarray
    right: np.ndarray
    left_place: np.ndarray
    right_place: np.ndarray
    barred: np.ndarray

    def take(self, indexer: np.ndarray) -> "_Walks":
        return _Walks(*(column[indexer] for column in self))


def build_minimal_acceptor(words: list[str], partition_starts: np.ndarray) -> Acceptor:
    """Build a minimal acceptor from words that are unique and sorted within each partition.

    ``partition_starts`` is a boolean mask marking the first word of each partition.
    """
    return _minimise_trie(*_build_trie(words, partition_starts))


def find_one_edit_pairs(
    acceptor: Acceptor,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Find all unique word pairs at edit distance 1 in each partition by acceptor-transducer-acceptor composition.

    Yields arrays of the partition id, the rank of the shorter word (the lexicographically smaller on ties), the rank
    of the other word, and whether the edit appends a character. The transducer copies a prefix, applies one edit and
    copies a suffix. Both acceptors are in the same state before the edit, so suffixes are traversed once per state of
    the minimal acceptor, regardless of how many prefixes reach it.
    """
    accepted = [
        matched
        for walks in _generate_edit_arcs(acceptor)
        for matched in _match_suffixes(acceptor, walks)
    ]
    if not accepted:
        return
    suffixes = _Walks(*map(np.concatenate, zip(*accepted)))
    suffixes = suffixes.take(np.argsort(suffixes.origin))
    offsets = np.searchsorted(suffixes.origin, np.arange(len(acceptor.is_final) + 1))

    states = acceptor.initial
    partitions = np.arange(len(acceptor.initial))
    ranks = np.zeros_like(acceptor.initial)
    while len(states):
        n_suffixes = offsets[states + 1] - offsets[states]
        prefixes = run_ids_from_lengths(n_suffixes)
        pairs = suffixes.take(concat_ranges(offsets[states], n_suffixes))
        base_ranks = ranks[prefixes]
        yield partitions[
            prefixes
        ], base_ranks + pairs.left_place, base_ranks + pairs.right_place, pairs.barred != _NO_LABEL
        prefixes, arcs = acceptor.arcs_of(states)
        states = acceptor.targets[arcs]
        partitions = partitions[prefixes]
        ranks = ranks[prefixes] + acceptor.skips[arcs]


def _generate_edit_arcs(acceptor: Acceptor) -> Iterator[_Walks]:
    """Yield the insertion and substitution arcs of every state, in batches no larger than the acceptor.

    An inserted character cannot be followed by the same character. This places the edit at the first mismatch between
    two words, so each pair has exactly one path. Deletions are covered by symmetry with insertions.
    """
    sources = run_ids_from_lengths(np.diff(acceptor.first_arc))
    targets = acceptor.targets
    skips = acceptor.skips
    yield _Walks(
        sources, sources, targets, np.zeros_like(skips), skips, acceptor.labels
    )
    arcs, offset = np.arange(len(sources)), 1
    while len(arcs := arcs[arcs + offset < acceptor.first_arc[sources[arcs] + 1]]):
        sibling_arcs = arcs + offset
        no_labels = np.full(len(arcs), _NO_LABEL)
        yield _Walks(
            sources[arcs],
            targets[arcs],
            targets[sibling_arcs],
            skips[arcs],
            skips[sibling_arcs],
            no_labels,
        )
        offset += 1


def _match_suffixes(acceptor: Acceptor, walks: _Walks) -> Iterator[_Walks]:
    """Advance both sides along matching labels and yield the walks where both reach a final state."""
    while len(walks.origin):
        yield walks.take(acceptor.is_final[walks.left] & acceptor.is_final[walks.right])
        walk_indices, right_arcs = acceptor.arcs_of(walks.right)
        left_arcs = acceptor.arc_with(
            walks.left[walk_indices], acceptor.labels[right_arcs]
        )
        is_match = (left_arcs >= 0) & (
            acceptor.labels[right_arcs] != walks.barred[walk_indices]
        )
        walks = walks.take(walk_indices[is_match])
        left_arcs = left_arcs[is_match]
        right_arcs = right_arcs[is_match]
        walks = _Walks(
            walks.origin,
            acceptor.targets[left_arcs],
            acceptor.targets[right_arcs],
            walks.left_place + acceptor.skips[left_arcs],
            walks.right_place + acceptor.skips[right_arcs],
            np.full(len(left_arcs), _NO_LABEL),
        )


def _build_trie(
    words: list[str], partition_starts: np.ndarray
) -> tuple[Acceptor, np.ndarray]:
    """Build a trie with one root per partition and return it with each state's height (longest path to a leaf)."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    code_points = to_code_points(words)[0].astype(np.int64)
    offsets = np.cumsum(lengths) - lengths
    word_states = np.cumsum(partition_starts) - 1
    first_words = [np.flatnonzero(partition_starts)]
    n_states = n_partitions = len(first_words[0])
    active = np.arange(len(words))
    sources = []
    labels = []
    for depth in range(lengths.max() + 1):
        active = active[lengths[active] > depth]
        states = word_states[active]
        next_labels = code_points[offsets[active] + depth]
        is_new = run_start_mask(states, next_labels)
        sources.append(states[is_new])
        labels.append(next_labels[is_new])
        first_words.append(active[is_new])
        word_states[active] = n_states + np.cumsum(is_new) - 1
        n_states += len(sources[-1])

    heights = np.zeros(n_states, np.int64)
    end = n_states
    for level in reversed(sources):
        np.maximum.at(heights, level, heights[end - len(level) : end] + 1)
        end -= len(level)
    sources = np.concatenate(sources)
    first_words = np.concatenate(first_words)
    targets = np.arange(n_partitions, n_states)
    is_final = np.bincount(word_states, minlength=n_states) > 0
    first_arc = np.searchsorted(sources, np.arange(n_states + 1))
    skips = first_words[targets] - first_words[sources]
    return (
        Acceptor(
            np.arange(n_partitions),
            is_final,
            first_arc,
            np.concatenate(labels),
            targets,
            skips,
        ),
        heights,
    )


def _minimise_trie(trie: Acceptor, heights: np.ndarray) -> Acceptor:
    """Minimise a trie bottom-up by merging states that accept the same suffixes (Revuz 1992)."""
    state_map = np.zeros_like(heights)
    representatives = [np.flatnonzero(heights == 0)[:1]]
    for height in range(1, heights.max() + 1):
        states = np.flatnonzero(heights == height)
        sources, arcs = trie.arcs_of(states)
        signatures = (
            state_map[trie.targets[arcs]] << _LABEL_BITS | trie.labels[arcs]
        ) << 1 | trie.is_final[states[sources]]
        offsets = signatures.itemsize * np.searchsorted(
            sources, np.arange(len(states) + 1)
        )
        class_ids = (
            to_binary_array(signatures.view(np.uint8), offsets)
            .dictionary_encode()
            .indices.to_numpy()
        )
        state_map[states] = sum(map(len, representatives)) + class_ids
        representatives.append(states[np.unique(class_ids, return_index=True)[1]])
    states = np.concatenate(representatives)
    sources, arcs = trie.arcs_of(states)
    first_arc = np.searchsorted(sources, np.arange(len(states) + 1))
    arc_fields = trie.labels[arcs], state_map[trie.targets[arcs]], trie.skips[arcs]
    return Acceptor(
        state_map[trie.initial], trie.is_final[states], first_arc, *arc_fields
    )
