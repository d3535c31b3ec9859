"""Tokenization of text batches into flat arrays of words and characters.

Words are delimited by ASCII whitespace: the space and the control characters from tab to carriage return.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from textvane.llm.arrays import run_ids_from_lengths

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = ord(" ")


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in order in a flat buffer.

    ``data`` holds their UTF-8 bytes, each word followed by one space. Word ``i`` starts at ``offsets[i]``, and
    text ``t`` contains the words from ``first[t]`` up to, but excluding, ``first[t + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return run_ids_from_lengths(self.counts())

    def spaced(self) -> pa.Array:
        """Return the words as a binary array, each with its trailing space."""
        return to_binary_array(self.data, self.offsets)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode :meth:`spaced` and return the per-word indices and the dictionary."""
        encoded = self.spaced().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        indices, vocab = self.numbered()
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab.to_numpy(False)), np.uint64, len(vocab)
        )[indices]

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the words in each [start, end) range, joined by single spaces. Ranges must be non-empty."""
        data = self.data.tobytes()
        return [
            data[a:b]
            for a, b in zip(
                self.offsets[starts].tolist(), (self.offsets[ends] - 1).tolist()
            )
        ]


def split_words(texts: pa.Array, translation: np.ndarray | None = None) -> Words:
    """Split non-null texts into words, first mapping each byte through the ``translation`` lookup table if given."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    if translation is not None:
        data = translation[data]
    is_whitespace = (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))
    is_word_end = is_whitespace.copy()
    is_word_end[:1] = False
    is_word_end[1:] &= ~is_whitespace[:-1]
    keep_mask = is_word_end | ~is_whitespace
    packed = data[keep_mask]
    ends = np.flatnonzero(is_word_end[keep_mask])
    packed[ends] = SPACE
    return Words(
        packed,
        np.append(0, ends + 1),
        np.searchsorted(np.flatnonzero(is_word_end), offsets),
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def decode_utf8(values: pa.Array) -> list[str]:
    """Decode string or binary values as UTF-8, substituting the replacement character for invalid bytes."""
    return [
        value.decode(errors="replace")
        for value in values.cast(pa.binary()).to_numpy(False)
    ]


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points of all texts and the index of the text that each belongs to."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return code_points, run_ids_from_lengths(
        np.fromiter(map(len, texts), np.int64, len(texts))
    )
