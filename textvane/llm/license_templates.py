"""N-gram feature extraction and order-aware matching of paragraphs against licence templates.

A template's *units* are the bigrams of its phrases, or the unigram of a single-word phrase. The last phrase gets two
thirds of the weight and the others share the rest, so a licence name or "licensed under" alone scores well below a full
notice. Within a phrase, units shared by more families get less weight.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from textvane.llm.arrays import run_start_mask, window_starts
from textvane.llm.license_notices import GAP, NEGATIONS
from textvane.llm.words import SPACE, Words, split_words

# Maximum distance, in words, between the starts of consecutive matched units.
MAX_ALIGNMENT_STEP = 12

# Lower-cases ASCII letters and replaces all ASCII punctuation except the colon with spaces.
_BYTE_NORMALISATION_TABLE = np.array(
    [
        byte if byte > 127 else ord(chr(byte).lower()) if chr(byte).isalnum() else SPACE
        for byte in range(256)
    ],
    np.uint8,
)
_BYTE_NORMALISATION_TABLE[ord(":")] = ord(":")
_LAST_PHRASE_SHARE = 2 / 3
_EXCERPT_WORDS = 16


class Templates:
    """Notice templates by family. Features are the unigrams and bigrams in ``notices`` and ``extra_texts``."""

    def __init__(
        self, notices: Mapping[str, Sequence[str]], extra_texts: Sequence[str] = ()
    ) -> None:
        self.families = list(notices)
        texts = pa.array(
            [
                *(text for family in notices.values() for text in family),
                *extra_texts,
                *NEGATIONS,
            ]
        )
        self._words = _words(texts).spaced().unique()
        self._grams = pa.array(np.unique(self._known_grams(texts)[2]))
        self.n_features = len(self._grams)
        self._negations = [self._units(negation)[-1] for negation in NEGATIONS]

        encoded = [
            [
                [self._units(phrase) for phrase in excerpt.split(GAP)]
                for text in family
                for excerpt in _extract_excerpts(text)
            ]
            for family in notices.values()
        ]
        self._own_units = [
            {unit for template in family for units in template for unit in units}
            for family in encoded
        ]
        family_counts = Counter(unit for units in self._own_units for unit in units)
        self._templates = [
            [_build_weighted_template(phrases, family_counts) for phrases in family]
            for family in encoded
        ]

    def features(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (paragraph index, feature index) pairs as two arrays."""
        rows, _, ngrams = self._known_grams(paragraphs)
        feature_ids = pc.index_in(ngrams, self._grams).fill_null(-1).to_numpy()
        flat_indices = np.sort((rows * self.n_features + feature_ids)[feature_ids >= 0])
        return np.divmod(flat_indices[run_start_mask(flat_indices)], self.n_features)

    def similarities(
        self, paragraphs: pa.Array, places: np.ndarray, families: np.ndarray
    ) -> np.ndarray:
        """Return the best template score for each pair of paragraph index (``places``) and family.

        The score is the fraction of a template's weight matched in order. Units directly after a negation are ignored.
        """
        unique_indices, inverse = np.unique(places, return_inverse=True)
        rows, starts, ngrams = self._known_grams(paragraphs.take(unique_indices))
        positions = starts + MAX_ALIGNMENT_STEP * rows
        not_negated = ~np.isin(
            positions,
            (positions + 1 + (ngrams >> 32 > 0))[np.isin(ngrams, self._negations)],
        )
        positions_by_row = [defaultdict(list) for _ in unique_indices]
        for row, position, ngram in zip(
            *(column[not_negated].tolist() for column in (rows, positions, ngrams))
        ):
            positions_by_row[row][ngram].append(position)

        def score_family(unit_positions: Mapping[int, list[int]], family: int) -> float:
            if self._own_units[family].isdisjoint(unit_positions):
                return 0.0
            return max(
                _alignment_score(template, unit_positions)
                for template in self._templates[family]
            )

        return np.array(
            [
                score_family(positions_by_row[index], family)
                for index, family in zip(inverse, families)
            ]
        ).round(9)

    def _known_grams(
        self, paragraphs: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the paragraph index, start position and id of each unigram and bigram of in-vocabulary words."""
        words = _words(paragraphs)
        word_ids = (
            pc.index_in(words.spaced(), self._words)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
            + 1
        )
        rows = words.rows()
        unigram_starts = np.flatnonzero(word_ids)
        bigram_starts = window_starts(rows, 2)
        bigram_starts = bigram_starts[
            (word_ids[bigram_starts] > 0) & (word_ids[bigram_starts + 1] > 0)
        ]
        starts = np.append(unigram_starts, bigram_starts)
        return (
            rows[starts],
            starts,
            np.append(
                word_ids[unigram_starts],
                word_ids[bigram_starts] << 32 | word_ids[bigram_starts + 1],
            ),
        )

    def _units(self, phrase: str) -> list[int]:
        ngrams = self._known_grams(pa.array([phrase]))[2]
        return ngrams[ngrams >> 32 > 0].tolist() or ngrams.tolist()


def _words(texts: pa.Array) -> Words:
    return split_words(
        pc.replace_substring(texts, ":", " : "), _BYTE_NORMALISATION_TABLE
    )


def _extract_excerpts(notice: str) -> list[str]:
    """Split a long phrase into overlapping templates, since it is often only partially quoted."""
    if GAP in notice:
        return [notice]
    words = notice.split()
    last_start = max(0, len(words) - _EXCERPT_WORDS)
    return [
        " ".join(words[start:][:_EXCERPT_WORDS])
        for start in [*range(0, last_start, _EXCERPT_WORDS // 2), last_start]
    ]


def _build_weighted_template(
    phrases: list[list[int]], family_counts: Counter
) -> list[tuple[int, float]]:
    n_leading, template = len(phrases) - 1, []
    phrase_weights = (
        [(1 - _LAST_PHRASE_SHARE) / n_leading] * n_leading + [_LAST_PHRASE_SHARE]
        if n_leading
        else [1.0]
    )
    for units, phrase_weight in zip(phrases, phrase_weights):
        unit_weights = np.array([1 / family_counts[unit] ** 2 for unit in units])
        template += zip(
            units, (phrase_weight * unit_weights / unit_weights.sum()).tolist()
        )
    return template


def _alignment_score(
    template: list[tuple[int, float]], unit_positions: Mapping[int, list[int]]
) -> float:
    """Return the maximum total weight of units matched in order, at most ``MAX_ALIGNMENT_STEP`` words apart."""
    score_by_end = {}
    for unit, weight in template:
        for position in reversed(unit_positions.get(unit, ())):
            prev_score = max(
                score_by_end.get(prev, 0.0)
                for prev in range(position - MAX_ALIGNMENT_STEP, position)
            )
            score_by_end[position] = max(
                score_by_end.get(position, 0.0), prev_score + weight
            )
    return max(score_by_end.values(), default=0.0)
