"""Extract, deduplicate, serialise and count word-level super-k-mers (Li et al. 2013; Deorowicz et al. 2015).

A window's minimiser is the minimum hash of its short n-grams. Identical windows have the same minimiser, and
consecutive windows usually share one. Each such run of windows is stored as the single string that spans it, which
takes about 3x the size of the text instead of 20x.
"""

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from textvane.llm.arrays import (
    run_start_mask,
    concat_ranges,
    rolling_hashes,
    window_starts,
)
from textvane.llm.words import Words, split_words

# A text that repeats one phrase has a single minimiser throughout. Capping the run length splits it into identical
# strings that can be deduplicated.
_MAX_RUN_WINDOWS = 60
_REPEATED_MARKER = b""


@dataclass(frozen=True)
class Runs:
    """A batch of super-k-mers.

    ``places`` has one column per run and four rows: bucket, doc_id, start word index and window count.
    ``texts`` holds each run's words, joined by spaces. An empty text marks a known duplicate of an earlier run.
    """

    places: np.ndarray
    texts: list[bytes]

    @staticmethod
    def joined(parts: list["Runs"]) -> "Runs":
        """Concatenate batches of runs."""
        return Runs(
            np.hstack([part.places for part in parts]),
            list(chain.from_iterable(part.texts for part in parts)),
        )

    @staticmethod
    def unpacked(places: bytes, texts: bytes) -> "Runs":
        """Deserialise the output of :meth:`packed`."""
        flat_positions = np.frombuffer(zstandard.decompress(places), np.int64)
        return Runs(
            flat_positions.reshape(4, -1), zstandard.decompress(texts).split(b"\n")
        )

    def packed(self) -> tuple[bytes, bytes]:
        """Serialise ``places`` and ``texts`` to one compressed byte string each."""
        return zstandard.compress(self.places.tobytes()), zstandard.compress(
            b"\n".join(self.texts)
        )

    def n_bytes(self) -> int:
        """Return the uncompressed size in bytes."""
        return self.places.nbytes + sum(map(len, self.texts))

    def take(self, indices: np.ndarray) -> "Runs":
        """Return the runs at the given indices."""
        return Runs(self.places[:, indices], [self.texts[i] for i in indices.tolist()])

    def is_repeated(self) -> np.ndarray:
        """Return a boolean mask of the runs marked as duplicates of an earlier run."""
        return np.fromiter(map(len, self.texts), np.int64, len(self.texts)) == 0

    def merged(self) -> "Runs":
        """Return the runs in corpus order, with the text cleared on all but the first occurrence of each."""
        _, doc_ids, starts, _ = self.places
        runs = self.take(np.lexsort((starts, doc_ids)))
        first_seen = {}
        texts = [
            text if first_seen.setdefault(text, i) == i else _REPEATED_MARKER
            for i, text in enumerate(runs.texts)
        ]
        return Runs(runs.places, texts)


@dataclass(frozen=True)
class WindowConfig:
    """Sliding windows of ``width`` words, with minimisers computed over n-grams of ``phrase`` words."""

    width: int
    phrase: int

    def per_run(self) -> float:
        """Return the expected number of windows per super-k-mer."""
        return (self.width - self.phrase + 2) / 2

    def find_runs(
        self, words: Words, hot_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the partition key, start word index and window count of each super-k-mer.

        The key is the minimiser, unless it is in ``hot_keys`` (which must be sorted), in which case the window's own
        hash is used. Identical windows still share a key, but a common phrase no longer skews a single bucket.
        """
        hashes = words.hashes()
        starts = window_starts(words.rows(), self.width)
        min_hashes = rolling_hashes(hashes, self.phrase)
        n_covered = 1
        while (step := min(n_covered, self.width - self.phrase + 1 - n_covered)) > 0:
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        keys = min_hashes[starts]
        if len(hot_keys):
            is_hot = hot_keys[np.searchsorted(hot_keys, keys) % len(hot_keys)] == keys
            keys[is_hot] = rolling_hashes(hashes, self.width)[starts[is_hot]]
        run_starts = np.flatnonzero(run_start_mask(keys, words.rows()[starts]))
        run_starts = np.flatnonzero(
            concat_ranges(0, np.diff(run_starts, append=len(keys))) % _MAX_RUN_WINDOWS
            == 0
        )
        return (
            keys[run_starts],
            starts[run_starts],
            np.diff(run_starts, append=len(keys)),
        )

    def later_windows(self, runs: Runs) -> tuple[np.ndarray, np.ndarray]:
        """Return the doc_id and start of every window that duplicates an earlier one.

        ``runs`` must be in corpus order. Sorting by hash filters out windows whose hash is unique. The remaining
        candidates are sorted by their words for an exact comparison.
        """
        _, doc_ids, starts, n_windows = runs.places
        words = split_words(pa.array(runs.texts, pa.binary()))
        word_ids = words.numbered()[0]
        offsets = concat_ranges(words.first[:-1], n_windows)
        hashes = rolling_hashes(word_ids, self.width)[offsets]
        order = np.argsort(hashes)
        matches_previous = ~run_start_mask(hashes[order])
        candidates = np.sort(
            order[matches_previous | np.append(matches_previous[1:], False)]
        )
        sort_keys = sliding_window_view(word_ids, self.width)[offsets[candidates]].view(
            f"S{word_ids.itemsize * self.width}"
        )
        order = np.argsort(sort_keys.ravel(), kind="stable")
        duplicates = np.sort(
            candidates[order][~run_start_mask(sort_keys.ravel()[order])]
        )
        return (
            np.repeat(doc_ids, n_windows)[duplicates],
            concat_ranges(starts, n_windows)[duplicates],
        )
