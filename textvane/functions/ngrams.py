"""Word and character n-gram extraction from clean text using built-in Spark expressions."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, regexp_replace

from textvane.errors import SettingsError

WORD = "word"
CHAR = "char"
BLOCKS = (WORD, CHAR)


@dataclass(frozen=True)
class NgramRange:
    """A rule for extracting n-grams of ``shortest`` to ``longest`` words or characters from clean text.

    Word n-grams are built after dropping single-letter words. Character n-grams are the
    substrings of each word padded with a space on both sides; a padded word that is shorter than
    ``shortest`` is emitted as a single term.
    """

    block: str
    shortest: int
    longest: int

    def __post_init__(self) -> None:
        if self.block not in BLOCKS or not 1 <= self.shortest <= self.longest:
            raise SettingsError(f"not a valid n-gram range: {self}")

    def terms(self, clean: Column) -> Column:
        """Return all n-grams in a text, including duplicates, in no particular order."""
        ngram_arrays = self.terms_by_length(clean)
        if self.block == CHAR and self.shortest > 3:
            ngram_arrays.append(
                _extract_overlapping_matches(_pad_with_spaces(clean), self._short_word)
            )
        return concat(*ngram_arrays)

    def terms_by_length(self, clean: Column) -> list[Column]:
        """Return one array column of n-grams for each length from ``shortest`` to ``longest``."""
        extract_ngrams = (
            _extract_word_ngrams if self.block == WORD else _extract_char_ngrams
        )
        return [
            extract_ngrams(clean, n) for n in range(self.shortest, self.longest + 1)
        ]

    @property
    def pattern(self) -> str:
        """A regex that selects this range's terms from those of a wider range in the same block."""
        if self.block == WORD:
            return f"^[a-z]+( [a-z]+){{{self.shortest - 1},{self.longest - 1}}}$"
        length_pattern = f"^.{{{self.shortest},{self.longest}}}$"
        return (
            f"{length_pattern}|{self._short_word}"
            if self.shortest > 3
            else length_pattern
        )

    @property
    def _short_word(self) -> str:
        return f" [a-z]{{1,{self.shortest - 3}}} "


WORDS_1_2 = NgramRange(WORD, 1, 2)
WORDS_1_3 = NgramRange(WORD, 1, 3)
CHARS_3_4 = NgramRange(CHAR, 3, 4)
CHARS_3_5 = NgramRange(CHAR, 3, 5)
CHARS_3_6 = NgramRange(CHAR, 3, 6)


def merge_ngram_ranges(rules: Iterable[NgramRange]) -> tuple[NgramRange, ...]:
    """Merge the rules into one covering range per block, words first, preserving term counts."""
    rules = list(rules)
    by_block = ([rule for rule in rules if rule.block == block] for block in BLOCKS)
    return tuple(
        NgramRange(
            group[0].block,
            min(rule.shortest for rule in group),
            max(rule.longest for rule in group),
        )
        for group in by_block
        if group
    )


def _extract_word_ngrams(clean: Column, n: int) -> Column:
    if n == 1:
        return regexp_extract_all(clean, lit("[a-z]{2,}"), 0)
    filtered_text = regexp_replace(_pad_with_spaces(clean), " [a-z](?= )", "")
    return regexp_extract_all(
        filtered_text, lit(f" (?=({' '.join(['[a-z]++'] * n)}))"), 1
    )


def _extract_char_ngrams(clean: Column, n: int) -> Column:
    if n == 1:
        return _extract_overlapping_matches(
            regexp_replace(clean, "([a-z]+) ?", " $1 "), "."
        )
    # A substring lies within a single padded word if and only if it has no interior spaces.
    return _extract_overlapping_matches(
        _pad_with_spaces(clean), "[a-z].|.[a-z]" if n == 2 else f".{'[a-z]' * (n - 2)}."
    )


def _pad_with_spaces(clean: Column) -> Column:
    return concat(lit(" "), clean, lit(" "))


def _extract_overlapping_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(f"(?=({pattern}))"), 1)
