"""Sparse document-term count matrices for batches of clean text.

The terms match those of :meth:`NgramRange.terms`. Training uses this representation because a text has about
two character n-grams per byte: extracting them once per distinct word and counting integer ids is several
times cheaper than creating a string and a row for every occurrence.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from textvane.functions.arrays import parent_row_indices, to_lists, unpacked
from textvane.functions.ngrams import WORD, NgramRange

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LONG_TERM_THRESHOLD = 48


class TermMatrix(NamedTuple):
    """Term counts in COO format: ``terms[columns[i]]`` occurs ``counts[i]`` times in document ``rows[i]``."""

    terms: pa.Array
    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray


class TermLookup:
    """A hash index over distinct terms. Building it scans the vocabulary, so tasks reuse it across batches.

    Lookups match on a 64-bit hash and then verify equality, giving exact results with only a few bytes per term.
    """

    def __init__(self, terms: pa.Array) -> None:
        self.terms = terms
        hashes = pd.Index(_hashes(terms))
        has_collision = hashes.duplicated(keep=False)
        self._places = np.append(np.flatnonzero(~has_collision), -1)
        self._hashes = hashes[~has_collision]
        self._clashing = np.flatnonzero(has_collision)

    def places(self, terms: pa.Array) -> np.ndarray:
        """Return the index of each term, or -1 for out-of-vocabulary terms."""
        indices = self._places[self._hashes.get_indexer(_hashes(terms))]
        hits = np.flatnonzero(indices >= 0)
        indices[
            hits[
                pc.not_equal(self.terms.take(indices[hits]), terms.take(hits)).to_numpy(
                    False
                )
            ]
        ] = -1
        for index in self._clashing:
            indices[pc.equal(terms, self.terms[index]).to_numpy(False)] = index
        return indices


def _hashes(terms: pa.Array) -> np.ndarray:
    """Hash each term in eight-byte blocks. Only long terms, which are rare, are converted to Python strings."""
    term_bytes = unpacked(terms, np.uint8)
    starts = term_bytes.offsets.to_numpy()[:-1]
    lengths = term_bytes.value_lengths().to_numpy()
    buffer = np.append(term_bytes.flatten().to_numpy(), np.zeros(8, np.uint8))
    blocks = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)
    hashes = lengths.astype(np.uint64) * _HASH_MULTIPLIER
    active = np.arange(len(terms))
    for offset in range(0, _LONG_TERM_THRESHOLD, 8):
        active = active[lengths[active] > offset]
        excess_bits = 8 * np.maximum(offset + 8 - lengths[active], 0).astype(np.uint64)
        mixed = (
            hashes[active]
            ^ (blocks[starts[active] + offset] << excess_bits >> excess_bits)
        ) * _HASH_MULTIPLIER
        mixed = (mixed ^ (mixed >> 32)) * _HASH_MULTIPLIER
        hashes[active] = mixed ^ (mixed >> 29)
    long_indices = np.flatnonzero(lengths > _LONG_TERM_THRESHOLD)
    hashes[long_indices] = pd.util.hash_array(
        terms.take(long_indices).to_numpy(False), categorize=False
    )
    return hashes


def count_terms(
    clean: pa.Array, rule: NgramRange, known: TermLookup | None = None
) -> TermMatrix:
    """Count terms per text, restricted to the ``known`` vocabulary if given. Entries are sorted by row, then column."""
    tokens = pc.split_pattern(clean, " ")
    extract_terms = _extract_word_terms if rule.block == WORD else _extract_char_terms
    terms, rows, columns = extract_terms(
        tokens.flatten().cast(pa.string()), parent_row_indices(tokens), rule
    )
    if known is not None:
        terms, columns = known.terms, known.places(terms)[columns]
    packed_keys, counts = np.unique(
        ((rows << 32) | columns)[columns >= 0], return_counts=True
    )
    return TermMatrix(
        terms, packed_keys >> 32, packed_keys.astype(np.int32), counts.astype(np.int32)
    )


def _extract_word_terms(
    words: pa.Array, rows: np.ndarray, rule: NgramRange
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    is_multichar = pc.binary_length(words).to_numpy() > 1
    words = words.filter(is_multichar)
    rows = rows[is_multichar]
    encoded = words.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    # Assign n-gram ids one length at a time, building strings only for distinct n-grams.
    terms = encoded.dictionary
    starts = np.arange(len(rows))
    ngram_ids = word_ids.astype(np.int64)
    results, n_terms = [], 0
    for n in range(1, rule.longest + 1):
        if n > 1:
            in_same_row = np.append(rows, -1)[starts + n - 1] == rows[starts]
            starts = starts[in_same_row]
            ngram_ids, pairs = pd.factorize(
                ngram_ids[in_same_row] * len(encoded.dictionary)
                + word_ids[starts + n - 1]
            )
            prefix_ids, last_word_ids = np.divmod(pairs, len(encoded.dictionary))
            terms = pc.binary_join_element_wise(
                terms.take(prefix_ids), encoded.dictionary.take(last_word_ids), " "
            )
        if n >= rule.shortest:
            results.append((terms, rows[starts], ngram_ids + n_terms))
            n_terms += len(terms)
    terms, rows, columns = zip(*results, strict=True)
    return pa.concat_arrays(terms), np.concatenate(rows), np.concatenate(columns)


def _extract_char_terms(
    words: pa.Array, rows: np.ndarray, rule: NgramRange
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    encoded_words = words.dictionary_encode()
    padded = [
        f" {word} " if word else "" for word in encoded_words.dictionary.to_pylist()
    ]
    chars = np.frombuffer("".join(padded).encode("ascii"), np.uint8)
    lengths = np.array([len(word) for word in padded], np.int64)
    char_to_word = np.repeat(np.arange(len(padded)), lengths)

    short_word_ids = np.flatnonzero((lengths > 0) & (lengths < rule.shortest))
    ngrams = [pa.array(padded, pa.string()).take(short_word_ids)]
    word_ids = [short_word_ids]
    for n in range(rule.shortest, rule.longest + 1):
        end_word_ids = char_to_word[n - 1 :]
        starts = np.flatnonzero(char_to_word[: len(end_word_ids)] == end_word_ids)
        ngrams.append(
            pa.array(
                chars[starts[:, None] + np.arange(n)].view(f"S{n}").ravel(), pa.string()
            )
        )
        word_ids.append(char_to_word[starts])
    terms = pa.concat_arrays(ngrams).dictionary_encode()
    word_ids = np.concatenate(word_ids)

    order = np.argsort(word_ids, kind="stable")
    term_ids = to_lists(
        word_ids[order], terms.indices.to_numpy()[order], len(padded)
    ).take(encoded_words.indices)
    return (
        terms.dictionary,
        np.repeat(rows, term_ids.value_lengths().to_numpy()),
        term_ids.flatten().to_numpy(),
    )
