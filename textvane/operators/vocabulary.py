"""Vocabulary selection, with inverse document frequencies and class ratios for the selected terms.

Cross-validation needs a vocabulary per fold, or held-out rows would leak into the features. All vocabularies
are derived from a single table of term counts: each one is a filter predicate on that table.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, desc, floor, lit, log2

from textvane.errors import SettingsError, TrainingError
from textvane.execution import run_concurrently, pin
from textvane.functions.ngrams import NgramRange, merge_ngram_ranges
from textvane.operators.ordering import with_position
from textvane.operators.terms import compute_term_statistics

TFIDF = "tfidf"
CLASS_RATIO = "nb"
MAX_TERMS = 200_000

# Buckets per doubling in the log-scale frequency histogram used to locate the max_terms cutoff.
_BANDS = 8


@dataclass(frozen=True)
class TermBlock:
    """Term selection and weighting settings for one feature block.

    A term is eligible if it occurs in at least ``min_df`` examples and at most the fraction ``max_df`` of them.
    The ``max_terms`` most frequent eligible terms are kept (all if None), with ties broken in code-point order.
    ``tfidf`` blocks rank by total occurrences; ``nb`` blocks, which only record presence, rank by document frequency.
    """

    ngrams: NgramRange
    weighting: str = TFIDF
    max_terms: int | None = MAX_TERMS
    min_df: int = 2
    max_df: float = 0.95

    def __post_init__(self) -> None:
        if (
            self.weighting not in (TFIDF, CLASS_RATIO)
            or self.cap < 1
            or self.min_df < 1
        ):
            raise SettingsError(f"not a valid feature block: {self}")

    @property
    def cap(self) -> float:
        """The maximum number of terms in the block, or infinity if unlimited."""
        return math.inf if self.max_terms is None else self.max_terms


def class_ratio(df_pos: str, df_neg: str) -> str:
    """Return SQL for a term's log-count ratio between the two classes, without normalizing by class size."""
    return f"ln(({df_pos} + 1) / ({df_neg} + 1))"


class Vocabularies:
    """Vocabularies fitted for every combination of feature block and training set.

    ``training_sets`` are predicates on the examples, referenced by list index; the default is a single
    set of all examples. An empty vocabulary raises ``TrainingError`` unless ``allow_empty`` is set.
    """

    def __init__(
        self,
        examples: DataFrame,
        blocks: Sequence[TermBlock],
        training_sets: Sequence[Column] | None = None,
        allow_empty: bool = False,
    ) -> None:
        training_sets = training_sets or [lit(True)]
        self.blocks = tuple(dict.fromkeys(blocks))
        self.rules = merge_ngram_ranges(block.ngrams for block in self.blocks)
        self.keys = list(product(range(len(training_sets)), self.blocks))

        min_df = min(block.min_df for block in self.blocks)
        counts = compute_term_statistics(examples, self.rules, training_sets).filter(
            " OR ".join(
                f"df_{set_no} >= {min_df}" for set_no in range(len(training_sets))
            )
        )
        set_sizes = examples.agg(*(count_if(predicate) for predicate in training_sets))
        self.counts, self.n_examples = run_concurrently(
            examples.sparkSession, [lambda: pin(counts), set_sizes.first]
        )

        histograms = self._frequency_bands()
        for key_no, (set_no, block) in enumerate(self.keys):
            if not histograms[key_no] and not allow_empty:
                raise TrainingError(
                    f"no {block.ngrams.block} term survives pruning: none is in at least {block.min_df} "
                    f"and at most {block.max_df:.0%} of the {self.n_examples[set_no]} training examples"
                )
        self._last_kept = self._find_caps(histograms)

    def keeps(self, set_no: int, block: TermBlock) -> str:
        """Return the SQL predicate on :attr:`counts` that selects one vocabulary."""
        predicate = self._eligible(set_no, block)
        if (set_no, block) not in self._last_kept:
            return predicate
        cutoff_freq, cutoff_term = self._last_kept[set_no, block]
        return f"{predicate} AND {self._frequency(set_no, block)} >= {cutoff_freq} + int(term > '{cutoff_term}')"

    def fit_into(self, max_terms: int) -> bool:
        """Return whether all vocabularies combined have at most ``max_terms`` distinct terms."""
        if sum(block.cap for _, block in self.keys) <= max_terms:
            return True
        return (
            self.counts.filter(
                " OR ".join(f"({self.keeps(*key)})" for key in self.keys)
            ).count()
            <= max_terms
        )

    def factor(self, set_no: int, weighting: str) -> str:
        """Return SQL for a term's smoothed IDF, or the log of its smoothed class ratio (Wang and Manning, 2012)."""
        if weighting == TFIDF:
            return f"ln((1 + {self.n_examples[set_no]}) / (1 + df_{set_no})) + 1"
        return class_ratio(f"df_pos_{set_no}", f"df_{set_no} - df_pos_{set_no}")

    def table(self) -> DataFrame:
        """Return one row per vocabulary and selected term: block, term, set_no, df, df_pos, total, idf and ratio."""
        entries = ", ".join(
            f"""IF({self.keeps(n, block)}, struct(
                {n} AS set_no, df_{n} AS df, df_pos_{n} AS df_pos, total_{n} AS total,
                {self.factor(n, TFIDF)} AS idf, {self.factor(n, CLASS_RATIO)} AS ratio), NULL)"""
            for n, block in self.keys
        )
        return self.counts.selectExpr(
            "block", "term", f"inline(array({entries}))"
        ).filter("set_no IS NOT NULL")

    @staticmethod
    def _frequency(set_no: int, block: TermBlock) -> str:
        return f"total_{set_no}" if block.weighting == TFIDF else f"df_{set_no}"

    def _eligible(self, set_no: int, block: TermBlock) -> str:
        max_df = math.floor(block.max_df * self.n_examples[set_no])
        predicate = f"block = '{block.ngrams.block}' AND df_{set_no} >= {block.min_df} AND df_{set_no} <= {max_df}"
        return (
            predicate
            if block.ngrams in self.rules
            else f"{predicate} AND term RLIKE '{block.ngrams.pattern}'"
        )

    def _candidates(self) -> DataFrame:
        """Return the eligible terms of each vocabulary, with their frequency and histogram bucket (``band``)."""
        frequencies = ", ".join(
            f"IF({self._eligible(*key)}, {self._frequency(*key)}, 0)"
            for key in self.keys
        )
        return (
            self.counts.selectExpr(
                "term", f"posexplode(array({frequencies})) AS (key_no, frequency)"
            )
            .filter("frequency > 0")
            .withColumn("band", floor(log2("frequency") * _BANDS))
        )

    def _frequency_bands(self) -> dict[int, dict[int, int]]:
        """Return a frequency histogram of eligible terms per vocabulary: at most a few hundred buckets, highest first."""
        histograms = defaultdict(dict)
        bucket_counts = self._candidates().groupBy("key_no", "band").count().collect()
        for key_no, bucket, count in sorted(bucket_counts, reverse=True):
            histograms[key_no][bucket] = count
        return histograms

    def _find_caps(
        self, histograms: dict[int, dict[int, int]]
    ) -> dict[tuple[int, TermBlock], tuple[int, str]]:
        """Find the cutoff frequency and term of each vocabulary over ``max_terms``. Only the top buckets are sorted."""
        cutoff_buckets = []
        for key_no, (_, block) in enumerate(self.keys):
            cumulative_counts = zip(
                histograms[key_no], accumulate(histograms[key_no].values()), strict=True
            )
            cutoff_buckets.append(
                next(
                    (
                        bucket
                        for bucket, count in cumulative_counts
                        if count > block.cap
                    ),
                    None,
                )
            )
        if all(bucket is None for bucket in cutoff_buckets):
            return {}
        candidates = self._candidates().filter(
            col("band") >= lit(cutoff_buckets)[col("key_no")]
        )
        ranked_df = with_position(candidates, [desc("frequency"), "term"], ["key_no"])
        term_limits = lit([block.max_terms or 0 for _, block in self.keys])
        cutoff_rows = ranked_df.filter(
            col("position") + 1 == term_limits[col("key_no")]
        ).collect()
        return {self.keys[row.key_no]: (row.frequency, row.term) for row in cutoff_rows}
