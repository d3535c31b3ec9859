"""A Gray-order hierarchical index for Hamming-distance joins (based on Tang et al., EDBT 2015).

Neighbours in Gray order differ in few high bits, even across a power-of-two boundary. Consecutive codes are grouped
level by level, and each node stores the bits shared by all its descendants as a mask and a pattern. Masks only gain
bits with depth, so the distance between two nodes is a lower bound that tightens towards the true distance. Once it
exceeds the threshold, the entire pair of subtrees is pruned.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned

ALL_BITS = np.uint64(2**64 - 1)

_PREFIX_SHIFTS = (1, 2, 4, 8, 16, 32)
_PAIRS_PER_BATCH = 2**16


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned 64-bit code in the reflected Gray sequence."""
    for shift in _PREFIX_SHIFTS:
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def gray_sort_key(codes: Column) -> Column:
    """Return a signed long sort key that orders a long column's bit patterns by :func:`gray_rank`."""
    for shift in _PREFIX_SHIFTS:
        codes = codes.bitwiseXOR(shiftrightunsigned(codes, shift))
    return codes.bitwiseXOR(lit(-(2**63)))


class GrayIndex:
    """A binary tree over leaves supplied in Gray order. Other orders give correct results but are slower.

    A leaf is a full code or, with ``masks``, the shared bits of a group stored elsewhere.
    """

    def __init__(self, patterns: np.ndarray, masks: np.ndarray | None = None) -> None:
        masks = np.full(len(patterns), ALL_BITS) if masks is None else masks
        self.levels = [(patterns, masks)]
        while len(patterns) > 1:
            right = np.minimum(np.arange(1, len(patterns) + 1, 2), len(patterns) - 1)
            masks = masks[::2] & masks[right] & ~(patterns[::2] ^ patterns[right])
            patterns = patterns[::2] & masks
            self.levels.append((patterns, masks))

    def join(
        self, other: "GrayIndex", max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all leaf pairs from this index and ``other`` within Hamming distance ``max_distance`` on known bits.

        Both trees are traversed together, depth first, in bounded batches of pairs.
        """
        root = np.zeros(1, np.int64)
        stack = [(len(self.levels) - 1, root, len(other.levels) - 1, root)]
        while stack:
            level, nodes, other_level, other_nodes = stack.pop()
            (patterns, masks), (other_patterns, other_masks) = (
                self.levels[level],
                other.levels[other_level],
            )
            differing_bits = (
                (patterns[nodes] ^ other_patterns[other_nodes])
                & masks[nodes]
                & other_masks[other_nodes]
            )
            matches = np.flatnonzero(np.bitwise_count(differing_bits) <= max_distance)
            for start in range(0, len(matches), _PAIRS_PER_BATCH):
                batch = matches[start : start + _PAIRS_PER_BATCH]
                if level == other_level == 0:
                    yield nodes[batch], other_nodes[batch]
                elif level >= other_level:
                    children, paired_nodes = self._children(
                        level, nodes[batch], other_nodes[batch]
                    )
                    stack.append((level - 1, children, other_level, paired_nodes))
                else:
                    children, paired_nodes = other._children(
                        other_level, other_nodes[batch], nodes[batch]
                    )
                    stack.append((level, paired_nodes, other_level - 1, children))

    def _children(
        self, level: int, nodes: np.ndarray, paired_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        children = np.repeat(2 * nodes, 2)
        children[1::2] += 1
        exists = children < len(self.levels[level - 1][0])
        return children[exists], np.repeat(paired_nodes, 2)[exists]
