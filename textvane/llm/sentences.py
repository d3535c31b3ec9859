"""Split texts into normalized sentences of lowercase alphanumeric words, separated and padded by single spaces."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from textvane.llm.arrays import run_start_mask, concat_ranges
from textvane.llm.words import SPACE, decode_utf8

MAX_SENTENCE_WORDS = 32

_MIN_SPELLED_LETTERS = 3
# Sentinels for removed characters: _STOP for sentence-ending punctuation and _MARK for the rest.
_STOP, _MARK = 1, 0


@dataclass(frozen=True)
class Sentences:
    """Packed sentences: sentence ``s`` is in text ``rows[s]`` and spans ``lengths[s]`` code points from ``points[starts[s]]``."""

    rows: np.ndarray
    points: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, strings: Sequence[str]) -> "Sentences":
        """Build an instance from already normalized strings, treating each as one sentence."""
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        return cls(
            np.arange(len(strings)),
            _to_code_points("".join(strings)),
            np.cumsum(lengths) - lengths,
            lengths,
        )

    def strings(self) -> list[str]:
        """Decode each sentence to a string."""
        decoded = self.points.tobytes().decode("utf-32-le")
        return [
            decoded[start : start + length]
            for start, length in zip(self.starts.tolist(), self.lengths.tolist())
        ]


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts after words ending in ``.``, ``!`` or ``?``, chunking long sentences with a one-word overlap.

    Punctuation and symbols within words are removed. Runs of three or more single letters are merged into one word.
    """
    texts = decode_utf8(texts)
    points = _normalize_code_points(_to_code_points(" ".join([*texts, ""])))
    text_ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
    breaks = np.union1d(
        text_ends, np.flatnonzero((points[:-1] == _STOP) & (points[1:] == SPACE)) + 2
    )
    offsets = np.flatnonzero(points >= SPACE)
    is_letter = points[offsets] > SPACE
    offsets = offsets[is_letter | np.append(False, is_letter)[:-1]]
    points = points[offsets]

    spaces = np.flatnonzero(points == SPACE)
    word_ends = offsets[spaces]
    is_single_char = np.diff(spaces, prepend=-1) == 2
    run_starts = np.flatnonzero(
        run_start_mask(np.searchsorted(breaks, word_ends, "right"), is_single_char)
    )
    run_lengths = np.diff(run_starts, append=len(spaces))
    is_spelled_out = is_single_char[run_starts] & (run_lengths >= _MIN_SPELLED_LETTERS)
    inner_spaces = concat_ranges(
        run_starts[is_spelled_out], run_lengths[is_spelled_out] - 1
    )
    points = np.insert(np.delete(points, spaces[inner_spaces]), 0, SPACE)
    word_ends = np.delete(word_ends, inner_spaces)

    spaces = np.flatnonzero(points == SPACE)
    first_words = np.flatnonzero(
        run_start_mask(np.searchsorted(breaks, word_ends, "right"))
    )
    n_words = np.diff(first_words, append=len(word_ends))
    stride = MAX_SENTENCE_WORDS - 1
    n_chunks = np.maximum(1, -((1 - n_words) // stride))
    starts = np.repeat(first_words, n_chunks) + stride * concat_ranges(0, n_chunks)
    stops = np.minimum(
        starts + MAX_SENTENCE_WORDS, np.repeat(first_words + n_words, n_chunks)
    )
    rows = np.searchsorted(text_ends, word_ends[starts], "right")
    return Sentences(rows, points, spaces[starts], spaces[stops] - spaces[starts] + 1)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    lookup_table = np.bincount(code_points).astype("<u4")
    for code_point in np.flatnonzero(lookup_table):
        character = chr(code_point)
        if unicodedata.category(character)[0] in "LMN":
            lookup_table[code_point] = ord(character.lower()[0])
        else:
            lookup_table[code_point] = (
                SPACE if character.isspace() else _STOP if character in ".!?" else _MARK
            )
    return lookup_table[code_points]
