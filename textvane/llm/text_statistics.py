"""Text quality metrics: exact counts and ratios for each text in a batch."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from textvane.functions.arrays import parent_row_indices
from textvane.llm.arrays import window_starts
from textvane.llm.words import Words, to_code_points, decode_utf8, split_words

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), list(_SYMBOLS))
_REPEAT_WINDOW = 3
# Literal characters, then Unicode categories; each character is assigned to the first matching class.
_CHARACTER_CLASSES = ("\n", ".", ",", "!", "|", "Lu", "L", "N", "P", "S", "")


def compute_text_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Compute the :data:`COUNTS` metrics for each text.

    These count words, code points in words, characters in ``#*$%&|<>``, non-blank lines that duplicate an earlier
    line, and words covered by a trigram that occurs more than once.
    """
    rows = words.rows()
    return _compute_counts(
        texts, words, rows, _factorize_pairs(rows, words.numbered()[0])
    )


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: length, repetition, word and line statistics, and character class ratios."""
    words = split_words(texts)
    rows, n_texts = words.rows(), len(texts)
    word_ids = _factorize_pairs(rows, words.numbered()[0])
    counts = _compute_counts(texts, words, rows, word_ids)
    word_freqs = np.bincount(word_ids)[word_ids]
    max_word_freq = np.zeros(n_texts, np.int64)
    max_word_bytes = np.zeros(n_texts, np.int64)
    np.maximum.at(max_word_freq, rows, word_freqs)
    np.maximum.at(max_word_bytes, rows, np.diff(words.offsets) - 1)
    class_counts = _count_character_classes(texts)
    n_lines = class_counts[:, 0] + 1
    per_word_numerators = [
        counts["word_chars"],
        counts["n_symbols"],
        counts["n_repeat_words"],
        max_word_freq,
        np.bincount(rows[word_freqs == 1], minlength=n_texts),
        np.bincount(rows[1:][word_ids[1:] == word_ids[:-1]], minlength=n_texts),
    ]
    return np.column_stack(
        [
            counts["n_words"],
            max_word_bytes,
            counts["n_words"] / n_lines,
            counts["n_dup_lines"] / n_lines,
            np.column_stack(per_word_numerators)
            / np.maximum(counts["n_words"], 1)[:, None],
            class_counts / np.maximum(class_counts.sum(axis=1, keepdims=True), 1),
        ]
    )


def _compute_counts(
    texts: pa.Array, words: Words, rows: np.ndarray, word_ids: np.ndarray
) -> dict[str, np.ndarray]:
    text_offsets = words.offsets[words.first]

    def count_matching_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), text_offsets))

    continuation_bytes = count_matching_bytes((words.data & 0xC0) == 0x80)
    return {
        "n_words": words.counts(),
        "word_chars": np.diff(text_offsets) - continuation_bytes - words.counts(),
        "n_symbols": count_matching_bytes(_IS_SYMBOL[words.data]),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": np.bincount(
            rows[_repeated_window_mask(rows, word_ids)], minlength=len(texts)
        ),
    }


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign a dense integer id to each distinct pair of 32-bit ids."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _repeated_window_mask(rows: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    starts = window_starts(rows, _REPEAT_WINDOW)
    ngram_ids = word_ids[starts]
    for offset in range(1, _REPEAT_WINDOW):
        ngram_ids = _factorize_pairs(ngram_ids, word_ids[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(rows), bool)
    is_covered[starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return is_covered


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts, "\n")
    rows = parent_row_indices(lines_by_text)
    lines = lines_by_text.flatten()
    is_duplicate = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    _, first_indices = np.unique(
        _factorize_pairs(rows, lines.dictionary_encode().indices.to_numpy()),
        return_index=True,
    )
    is_duplicate[first_indices] = False
    return np.bincount(rows[is_duplicate], minlength=len(texts))


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    code_points, rows = to_code_points(decode_utf8(texts))
    class_ids = np.bincount(code_points)
    for code_point in np.flatnonzero(class_ids):
        character, category = chr(code_point), unicodedata.category(chr(code_point))
        matches = (
            character == name or category.startswith(name)
            for name in _CHARACTER_CLASSES
        )
        class_ids[code_point] = next(
            i for i, is_match in enumerate(matches) if is_match
        )
    n_classes = len(_CHARACTER_CLASSES)
    return np.bincount(
        rows * n_classes + class_ids[code_points], minlength=len(texts) * n_classes
    ).reshape(len(texts), n_classes)
