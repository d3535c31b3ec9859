"""Sparse matrix compression that replaces the character terms of a common word with a single entry.

A word produces the same twenty or so character terms in every text. Each text therefore stores the word instead, with
a value derived from its count, and each task sums the word's term weights once for all its texts. Where this gives the
wrong value for a term, because several words in the text share it or it comes from an uncommon word, the residual is
stored too. All sums are preserved.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from textvane.functions.ngrams import WORD, NgramRange
from textvane.functions.term_matrix import TermLookup, count_terms
from textvane.operators.term_features import TermSpace
from textvane.operators.terms import count_words

_MAX_WORDS = 2**16
_MAX_LETTERS = 24
_UNIGRAMS = NgramRange(WORD, 1, 1)

# A sparse matrix in coordinate (COO) format: row indices, term or word ids, and values.
Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class CommonWords:
    """Frequent ``words``, each with a non-empty list of character term ids in ``terms``."""

    words: pa.Array
    terms: pa.ListArray

    @classmethod
    def none(cls) -> "CommonWords":
        """Return an empty instance, which leaves all terms uncompressed."""
        return cls(pa.array([], pa.string()), pa.array([], pa.list_(pa.int32())))

    @classmethod
    def of(
        cls, texts: DataFrame, space: TermSpace, min_occurrences: int
    ) -> "CommonWords":
        """Collect up to ``_MAX_WORDS`` of the most frequent words in ``clean``, with their term ids in ``space``."""
        counts = count_words(texts).filter(
            f"occurrences >= {min_occurrences} AND length(word) <= {_MAX_LETTERS}"
        )
        top_words = (
            counts.sort(desc("occurrences"), "word")
            .limit(_MAX_WORDS)
            .selectExpr("word AS clean")
        )
        character_terms = F.filter(
            "term_counts.ids", lambda term_id: term_id >= space.n_words
        )
        table = space.counted(top_words).select("clean", character_terms).toArrow()
        words, terms = (column.combine_chunks() for column in table.columns)
        has_terms = terms.value_lengths().to_numpy() > 0
        return cls(words.filter(has_terms).cast(pa.string()), terms.filter(has_terms))

    def renumbered(self, places: np.ndarray) -> "CommonWords":
        """Return a copy with each term id ``i`` remapped to ``places[i]``."""
        return CommonWords(
            self.words,
            pa.ListArray.from_arrays(self.terms.offsets, places[self._flat_terms]),
        )

    def replacer(
        self, tf_func: Callable[[np.ndarray], np.ndarray]
    ) -> Callable[[pa.Array, Entries], list[Entries]]:
        """Return a function that maps clean texts and their sorted term entries to term residuals and word entries."""
        word_lookup = TermLookup(self.words)

        def compress_entries(texts: pa.Array, entries: Entries) -> list[Entries]:
            if not len(self.words):
                return [entries, tuple(column[:0] for column in entries)]
            rows, term_ids, values = entries
            _, word_rows, word_ids, counts = count_terms(texts, _UNIGRAMS, word_lookup)
            word_terms = self.terms.take(word_ids)
            word_values = tf_func(counts)
            residuals = values.copy()
            lengths = word_terms.value_lengths().to_numpy()
            keys = np.repeat(word_rows << 32, lengths) | word_terms.flatten().to_numpy()
            np.subtract.at(
                residuals,
                np.searchsorted(rows << 32 | term_ids, keys),
                np.repeat(word_values, lengths),
            )
            nonzero = np.flatnonzero(residuals)
            return [
                (rows[nonzero], term_ids[nonzero], residuals[nonzero]),
                (word_rows, word_ids, word_values),
            ]

        return compress_entries

    def spelled(self, column_ids: np.ndarray, n_terms: int) -> pa.ListArray:
        """Expand each column id to its term ids. Ids below ``n_terms`` are terms, and the rest are words."""
        indices = np.arange(n_terms + 1, dtype=np.int32)
        return pa.concat_arrays(
            [pa.ListArray.from_arrays(indices, indices[:-1]), self.terms]
        ).take(column_ids)

    def with_words(self, weights: np.ndarray) -> np.ndarray:
        """Append one column per word to the weight matrix, holding the sum of that word's term weights."""
        if not len(self.words):
            return weights
        term_ids = self._flat_terms
        offsets = self.terms.offsets.to_numpy()[:-1]
        return np.hstack(
            [weights, [np.add.reduceat(row[term_ids], offsets) for row in weights]]
        )

    def without_words(self, totals: np.ndarray) -> np.ndarray:
        """Add the trailing word columns to their term columns in place, and return only the term columns."""
        n_terms = totals.shape[1] - len(self.words)
        lengths = self.terms.value_lengths().to_numpy()
        for row in totals:
            np.add.at(row, self._flat_terms, np.repeat(row[n_terms:], lengths))
        return totals[:, :n_terms]

    @property
    def _flat_terms(self) -> np.ndarray:
        return self.terms.flatten().to_numpy()
