"""A gap-weighted subsequence kernel (based on Lodhi et al. 2002) between sentences and a fixed set of landmarks.

A sentence's features are its subsequences that start at the space before a word. They can cross word boundaries and skip
a few characters of any kind. Each is weighted by ``decay`` raised to the fewest characters skipped by any occurrence,
so "idxiyot" and "id iot" share much of their weight with "idiot", while "drop dead" shares little with "drop by".
The kernel is the dot product of two feature vectors, cubed to keep weak similarities near zero.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from textvane.llm.arrays import run_start_mask, run_ids_from_lengths, concat_ranges
from textvane.llm.sentences import Sentences
from textvane.llm.words import SPACE

DEGREE = 3

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIN_EIGENVALUE = 1e-6


class SparseDotProducts(NamedTuple):
    """Nonzero dot products between sentence and landmark feature vectors, sorted by sentence and landmark."""

    sentences: np.ndarray
    landmarks: np.ndarray
    values: np.ndarray


class SubsequenceKernel:
    """Computes kernel values against ``landmarks`` using subsequences of ``min_length`` to ``max_length`` characters.

    Subsequences are identified by an incremental hash and pruned once they cannot be a prefix of any landmark
    subsequence, so most words take only a few steps regardless of the number of landmarks.
    """

    def __init__(
        self,
        landmarks: Sequence[str],
        decay: float = 0.7,
        max_gaps: int = 3,
        min_length: int = 5,
        max_length: int = 12,
    ) -> None:
        self.landmarks = list(landmarks)
        self.decay = decay
        self.max_gaps = max_gaps
        self.shortest = min_length
        self.longest = max_length
        subsequences = list(
            self._subsequences(
                Sentences.of(self.landmarks), lambda hashes, chars: chars != 0
            )
        )
        prefix_hashes = np.concatenate([hashes for *_, hashes in subsequences])
        self._shift = np.uint64(58 - len(prefix_hashes).bit_length())
        self._may_begin = np.zeros(2 ** (64 - int(self._shift)), bool)
        self._may_begin[prefix_hashes >> self._shift] = True
        self._hashes = np.unique(
            np.concatenate(
                [hashes for length, *_, hashes in subsequences if length >= min_length]
            )
        )

        landmark_ids, features, weights = self._described(subsequences)
        self.self_products = np.bincount(landmark_ids, weights**2, len(self.landmarks))
        feature_order = np.argsort(features, kind="stable")
        self._holders = landmark_ids[feature_order]
        self._weights = weights[feature_order]
        self._postings = np.searchsorted(
            features[feature_order], np.arange(len(self._hashes) + 1)
        )

    def products(self, sentences: Sentences) -> SparseDotProducts:
        """Compute dot products before cubing. A sentence containing a landmark scores at least its ``self_products``."""
        subsequences = self._subsequences(
            sentences,
            lambda hashes, chars: self._may_begin[(hashes >> self._shift).view(int)],
        )
        rows, features, weights = self._described(subsequences)
        lengths = self._postings[features + 1] - self._postings[features]
        entries = run_ids_from_lengths(lengths)
        postings = concat_ranges(self._postings[features], lengths)
        flat_indices, inverse = np.unique(
            rows[entries] * len(self.landmarks) + self._holders[postings],
            return_inverse=True,
        )
        values = np.bincount(inverse, weights[entries] * self._weights[postings])
        return SparseDotProducts(*np.divmod(flat_indices, len(self.landmarks)), values)

    def matrix(self, sentences: Sequence[str]) -> np.ndarray:
        """Compute the dense sentence-by-landmark kernel matrix. Intended for a small number of sentences."""
        dot_products = self.products(Sentences.of(sentences))
        matrix = np.zeros((len(sentences), len(self.landmarks)))
        matrix[dot_products.sentences, dot_products.landmarks] = (
            dot_products.values**DEGREE
        )
        return matrix

    def nystroem_map(self) -> np.ndarray:
        """Compute an inverse square root of the landmark kernel matrix (Williams and Seeger 2001).

        The result maps rows of kernel values to features whose inner products approximate the kernel.
        """
        norms = np.maximum(self.self_products, 1) ** (DEGREE / 2)
        eigvals, eigvecs = np.linalg.eigh(
            self.matrix(self.landmarks) / np.outer(norms, norms)
        )
        above_cutoff = eigvals > _MIN_EIGENVALUE
        return (
            (eigvecs[:, above_cutoff] / np.sqrt(eigvals[above_cutoff]))
            @ eigvecs[:, above_cutoff].T
            / norms[:, None]
        )

    def _subsequences(
        self, sentences: Sentences, should_extend: Callable
    ) -> Iterator[tuple]:
        """Yield (length, gap count, sentence indices, hashes) for the occurrences accepted by ``should_extend``.

        Sentence indices are ``None`` for subsequences below the minimum length.
        """
        # Pad each sentence with more zeros than a subsequence can skip, so that none spans two sentences.
        padded_lengths = sentences.lengths + self.max_gaps + 1
        points = np.zeros(padded_lengths.sum() + self.longest, np.uint32)
        starts = np.cumsum(padded_lengths) - padded_lengths
        source_indices = concat_ranges(sentences.starts, sentences.lengths)
        points[
            source_indices + np.repeat(starts - sentences.starts, sentences.lengths)
        ] = sentences.points[source_indices]
        anchors = np.flatnonzero(points == SPACE)
        hashes = np.ones(len(anchors), np.uint64)
        ends = [len(anchors)] * (self.max_gaps + 1)
        for length in range(2, self.longest + 1):
            # Occurrences are sorted by gap count, and each can be extended with the same number of gaps or more.
            extended = []
            for gaps, end in enumerate(ends):
                next_chars = points[length - 1 + gaps :][anchors[:end]]
                next_hashes = (hashes[:end] + next_chars) * _HASH_MULTIPLIER
                active_indices = np.flatnonzero(should_extend(next_hashes, next_chars))
                extended.append((anchors[active_indices], next_hashes[active_indices]))
            for gaps, (offsets, next_hashes) in enumerate(extended):
                rows = (
                    np.searchsorted(starts, offsets, "right") - 1
                    if length >= self.shortest
                    else None
                )
                yield length, gaps, rows, next_hashes
            anchors, hashes = map(np.concatenate, zip(*extended))
            ends = np.cumsum([len(offsets) for offsets, _ in extended])

    def _described(
        self, subsequences: Iterator[tuple]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (sentence indices, feature indices, weights) for the distinct subsequences shared with any landmark."""
        packed, n_weights = [], self.max_gaps + 1
        for length, gaps, rows, hashes in subsequences:
            if length >= self.shortest:
                features = np.searchsorted(self._hashes, hashes, "right") - 1
                flat_indices = (rows * len(self._hashes) + features)[
                    self._hashes[features] == hashes
                ]
                packed.append(flat_indices * n_weights + gaps)
        flat_indices, gaps = np.divmod(np.sort(np.concatenate(packed)), n_weights)
        has_min_gaps = run_start_mask(flat_indices)
        return (
            *np.divmod(flat_indices[has_min_gaps], len(self._hashes)),
            (self.decay ** np.arange(n_weights))[gaps[has_min_gaps]],
        )
