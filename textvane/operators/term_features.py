"""Sparse TF-IDF and class-ratio features, as MLlib vectors or as a long-format table.

For vectors, term counts are computed once per text against a :class:`TermSpace` that indexes all vocabularies
of a job. A :class:`TermFeatures` then only reweights those counts, so additional folds or models need
no extra pass over the text. The vocabularies are broadcast, so no text is shuffled. Vocabularies that are too
large to broadcast remain DataFrames; see :mod:`textvane.operators.term_tables`.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from textvane.errors import SettingsError
from textvane.execution import broadcast_value
from textvane.functions.arrays import (
    packed,
    parent_row_indices,
    slice_by_bytes,
    slice_by_total_size,
    to_lists,
    unpacked,
)
from textvane.functions.ngrams import WORD, NgramRange
from textvane.functions.term_matrix import TermLookup, count_terms
from textvane.operators.linear import LinearModel
from textvane.operators.vocabulary import TFIDF, TermBlock, Vocabularies

MAX_SPACE_TERMS = 10_000_000
# Word terms first, then character terms, each in code-point order.
TERM_ORDER = [("block", "descending"), ("term", "ascending")]

_ROWS_PER_BATCH = 100_000
_ENTRIES_PER_SLICE = 2**17
# Counting character n-grams uses about 100 times as much memory as the input text.
_TEXT_BYTES_PER_SLICE = 2**19
# Packed counts use one byte each. Counts at or above this threshold are also stored at full width.
_LARGE_COUNT = 255


class TermSpace:
    """A zero-based term index. ``terms`` has the columns ``block`` and ``term``, sorted by ``TERM_ORDER``."""

    def __init__(self, rules: Sequence[NgramRange], terms: pa.Table) -> None:
        self.rules = tuple(rules)
        self.terms = terms.select(["block", "term"])
        self.n_words = self.terms.filter(pc.field("block") == WORD).num_rows

    def counted(self, texts: DataFrame) -> DataFrame:
        """Add ``term_counts``: the sorted ``ids`` of the in-vocabulary terms in ``clean``, and their ``counts``."""
        rules = self.rules
        dictionaries_bc = self._dictionaries

        @arrow_udf("struct<ids: array<int>, counts: array<int>>")
        def count_known_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _count_batches(batches, rules, dictionaries_bc.value)

        return texts.withColumn("term_counts", count_known_terms("clean"))

    def counted_compactly(self, texts: DataFrame) -> DataFrame:
        """Like :meth:`counted`, but packed into five bytes per term, for counts that are persisted and reused."""
        rules = self.rules
        dictionaries_bc = self._dictionaries

        @arrow_udf("struct<ids: binary, counts: binary, large_counts: binary>")
        def count_known_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(
                _pack_counts, _count_batches(batches, rules, dictionaries_bc.value)
            )

        return texts.withColumn("term_counts", count_known_terms("clean"))

    def counters(self) -> Callable[[], Callable[[pa.Array], pa.StructArray]]:
        """Return a factory, called once per task, for a function that counts a slice of texts like :meth:`counted`."""
        rules = self.rules
        dictionaries_bc = self._dictionaries
        return lambda: partial(
            _count_blocks,
            rules=rules,
            lookups=[TermLookup(terms) for terms in dictionaries_bc.value],
        )

    def matched(self, texts: DataFrame, models: Mapping[str, LinearModel]) -> DataFrame:
        """Add a struct per model with ``n_known`` (matched term count) and ``dot`` (feature-weight dot product).

        If ``term_counts`` is missing, the counts are computed on the fly and never leave the task.
        """
        rules = self.rules
        dictionaries_bc = self._dictionaries
        n_words = self.n_words
        has_counts = "term_counts" in texts.columns
        models_bc = broadcast_value(
            [model.features.by_term(model.weights) for model in models.values()]
        )

        @arrow_udf("array<struct<n_known: long, dot: double>>")
        def compute_dot_products(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for counts in _iter_count_slices(
                batches
                if has_counts
                else _count_batches(batches, rules, dictionaries_bc.value)
            ):
                yield _products(counts, models_bc.value, n_words)

        model_columns = {
            name: col("_products")[model_idx] for model_idx, name in enumerate(models)
        }
        products = compute_dot_products("term_counts" if has_counts else "clean")
        return (
            texts.withColumn("_products", products)
            .withColumns(model_columns)
            .drop("_products")
        )

    @cached_property
    def _dictionaries(self) -> Broadcast:
        blocks = (
            self.terms.filter(pc.field("block") == rule.block) for rule in self.rules
        )
        return broadcast_value(
            [block["term"].combine_chunks().cast(pa.string()) for block in blocks]
        )


class TermFeatures:
    """A fitted vocabulary within a term space. ``factors`` holds each term's IDF or class ratio, or NaN if excluded.

    A ``tfidf`` value is ``(1 + ln count) * idf``, L2-normalized per text and block. An ``nb`` value is the
    term's class ratio, regardless of its count. ``df`` (document frequency) is only available right after fitting.
    """

    def __init__(
        self,
        space: TermSpace,
        weighting: str,
        factors: np.ndarray,
        df: np.ndarray | None = None,
    ) -> None:
        self.space = space
        self.weighting = weighting
        self.factors = factors
        self.df = df
        self.rules = space.rules
        self.kept = ~np.isnan(factors)
        self.size = int(self.kept.sum())

    def vectors(self) -> Column:
        """Build a sparse feature vector column from ``term_counts``. Selected terms are indexed contiguously from 0."""
        weighting_bc, size = self._weighing, self.size

        @arrow_udf(VectorUDT())
        def vectorize_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            feature_indices = (
                np.cumsum(~np.isnan(weighting_bc.value[0]), dtype=np.int32) - 1
            )
            for counts in _iter_count_slices(batches):
                (rows, ids, values), n_rows = _apply_weighting(
                    counts, *weighting_bc.value
                ), len(counts)
                fields = [np.zeros(n_rows, np.int8), np.full(n_rows, size, np.int32)]
                fields += [
                    to_lists(rows, feature_indices[ids], n_rows),
                    to_lists(rows, values, n_rows),
                ]
                yield pa.StructArray.from_arrays(
                    fields, ["type", "size", "indices", "values"]
                )

        return vectorize_counts("term_counts")

    def with_vectors(self, texts: DataFrame, output_col: str) -> DataFrame:
        """Add each text's sparse feature vector, computing term counts first if they are missing."""
        if "term_counts" in texts.columns:
            return texts.withColumn(output_col, self.vectors())
        return (
            self.space.counted(texts)
            .withColumn(output_col, self.vectors())
            .drop("term_counts")
        )

    def table(self) -> DataFrame:
        """Return the vocabulary in its storage schema: ``block``, ``term``, ``index``, ``factor`` and ``df``."""
        terms = self.space.terms.filter(self.kept)
        columns = {
            "index": np.arange(self.size),
            "factor": self.factors[self.kept],
            "df": self.df[self.kept],
        }
        return SparkSession.active().createDataFrame(
            pa.table({"block": terms["block"], "term": terms["term"]} | columns)
        )

    def long_table(self, texts: DataFrame) -> DataFrame:
        """Return one row per text and matched term: ``line_no``, ``block``, ``term`` and the feature ``value``."""
        weighting_bc = self._weighing
        terms_bc = broadcast_value(self.space.terms.combine_chunks())
        rules = self.rules
        dictionaries_bc = self.space._dictionaries

        def explode_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lookups = [TermLookup(terms) for terms in dictionaries_bc.value]
            for sub_batch in (
                batch[span]
                for batch in batches
                for span in slice_by_bytes(batch["clean"])
            ):
                rows, ids, values = _apply_weighting(
                    _count_blocks(sub_batch["clean"], rules, lookups),
                    *weighting_bc.value,
                )
                for span in (
                    slice(start, start + _ROWS_PER_BATCH)
                    for start in range(0, len(rows), _ROWS_PER_BATCH)
                ):
                    term_rows = terms_bc.value.take(ids[span]).add_column(
                        0, "line_no", sub_batch["line_no"].take(rows[span])
                    )
                    yield from term_rows.append_column(
                        "value", [values[span]]
                    ).to_batches()

        schema = f"line_no {dict(texts.dtypes)['line_no']}, block string, term string, value double"
        return texts.select("line_no", "clean").mapInArrow(explode_features, schema)

    def by_term(self, weights: np.ndarray) -> tuple[np.ndarray, str, np.ndarray]:
        """Return a model's factors, weighting scheme and weights, with both arrays indexed by term id."""
        term_weights = np.zeros(len(self.factors))
        term_weights[self.kept] = weights
        return self.factors, self.weighting, term_weights

    def n_entries(self, n_examples: int) -> int:
        """Return the total number of stored entries across all training vectors."""
        return int(self.df[self.kept].sum())

    def min_deviation(self, n_examples: int, penalty: float) -> float:
        """Return a standard deviation floor above that of nearly every feature, so the solver scales terms equally."""
        if self.weighting == TFIDF:
            squared_norm = sum(
                block.any() for block in np.split(self.kept, [self.space.n_words])
            )
        else:
            squared_norm = (
                self.df[self.kept] @ self.factors[self.kept] ** 2 / n_examples
            )
        return float(np.sqrt(squared_norm)) / 20

    def weight_table(
        self, weights: np.ndarray, intercept: float
    ) -> tuple[pa.Table, float]:
        """Return a model's table of block, term, factor and weight, along with its intercept."""
        terms = self.space.terms.filter(self.kept)
        return (
            terms.append_column("factor", [self.factors[self.kept]]).append_column(
                "weight", [weights]
            ),
            intercept,
        )

    @cached_property
    def _weighing(self) -> Broadcast:
        return broadcast_value((self.factors, self.weighting, self.space.n_words))


class FittedTerms:
    """Builds features for any blocks and training set of a :class:`Vocabularies`, over one shared term space.

    All terms are collected to the driver, so callers should first check with ``fit_into`` that they fit in a task.
    """

    def __init__(self, vocabularies: Vocabularies) -> None:
        self._key_numbers = {
            key: key_no for key_no, key in enumerate(vocabularies.keys)
        }
        columns = {}
        for (set_no, block), key_no in self._key_numbers.items():
            columns[f"kept_{key_no}"] = vocabularies.keeps(set_no, block)
            columns[f"{block.weighting}_{set_no}"] = vocabularies.factor(
                set_no, block.weighting
            )
            columns[f"df_{set_no}"] = f"df_{set_no}"
        terms = vocabularies.counts.selectExpr(
            "block", "term", *(f"{sql} AS {name}" for name, sql in columns.items())
        )
        terms = terms.filter(
            " OR ".join(f"kept_{key_no}" for key_no in self._key_numbers.values())
        )
        self._terms = terms.toArrow().sort_by(TERM_ORDER)
        self.space = TermSpace(vocabularies.rules, self._terms)

    def features(self, blocks: Sequence[TermBlock], set_no: int = 0) -> TermFeatures:
        """Return the features for a word block, a character block, or the union of both with the same weighting."""
        (weighting,) = {block.weighting for block in blocks}
        mask = np.any(
            [
                self._terms[f"kept_{self._key_numbers[set_no, block]}"].to_numpy()
                for block in blocks
            ],
            axis=0,
        )
        factors = np.where(
            mask, self._terms[f"{weighting}_{set_no}"].to_numpy(), np.nan
        )
        return TermFeatures(
            self.space, weighting, factors, self._terms[f"df_{set_no}"].to_numpy()
        )


def fit_term_features(
    examples: DataFrame, blocks: Sequence[TermBlock], allow_empty: bool = False
) -> TermFeatures:
    """Fit term features on all examples. The blocks must be small enough to broadcast."""
    vocabularies = Vocabularies(examples, blocks, allow_empty=allow_empty)
    if not vocabularies.fit_into(MAX_SPACE_TERMS):
        raise SettingsError(
            f"the blocks hold more than {MAX_SPACE_TERMS:,} terms; cap them, or use a term table"
        )
    return FittedTerms(vocabularies).features(blocks)


def iter_weighted_terms(
    texts: pa.Table,
    rules: Sequence[NgramRange],
    terms: pa.Table,
    weighting_specs: Sequence[tuple[np.ndarray, str]],
) -> Iterator[
    tuple[pa.RecordBatch, Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]
]:
    """Yield slices of the texts with their (rows, term ids, values) for each weighting spec. Runs inside a task.

    ``terms`` must be in ``TERM_ORDER``. Each spec pairs the term factors (NaN if excluded) with a weighting scheme.
    """
    lookups = [
        TermLookup(
            terms.filter(pc.field("block") == rule.block)["term"].combine_chunks()
        )
        for rule in rules
    ]
    n_words = terms.filter(pc.field("block") == WORD).num_rows
    for sub_batch in (
        batch[span]
        for batch in texts.to_batches()
        for span in slice_by_bytes(batch["clean"])
    ):
        counts = _count_blocks(sub_batch["clean"], rules, lookups)
        yield sub_batch, (
            _apply_weighting(counts, factors, weighting, n_words)
            for factors, weighting in weighting_specs
        )


def _count_batches(
    batches: Iterator[pa.Array],
    rules: Sequence[NgramRange],
    dictionaries: Sequence[pa.Array],
) -> Iterator[pa.StructArray]:
    lookups = [TermLookup(terms) for terms in dictionaries]
    slices = (
        clean[span]
        for clean in batches
        for span in slice_by_bytes(clean, _TEXT_BYTES_PER_SLICE)
    )
    return (_count_blocks(clean, rules, lookups) for clean in slices)


def _count_blocks(
    clean: pa.Array, rules: Sequence[NgramRange], lookups: Sequence[TermLookup]
) -> pa.StructArray:
    blocks, id_offset = [], 0
    for rule, lookup in zip(rules, lookups, strict=True):
        _, rows, columns, counts = count_terms(clean, rule, lookup)
        blocks.append((rows, columns + id_offset, counts))
        id_offset += len(lookup.terms)
    rows, ids, counts = (np.concatenate(arrays) for arrays in zip(*blocks, strict=True))
    row_order = np.argsort(rows, kind="stable")
    fields = [
        to_lists(rows[row_order], values[row_order], len(clean))
        for values in (ids, counts)
    ]
    return pa.StructArray.from_arrays(fields, ["ids", "counts"])


def _pack_counts(counted: pa.StructArray) -> pa.StructArray:
    ids, count_lists = counted.flatten()
    rows = parent_row_indices(count_lists)
    counts = count_lists.flatten().to_numpy()
    clipped = to_lists(
        rows, np.minimum(counts, _LARGE_COUNT).astype(np.uint8), len(ids)
    )
    overflow = to_lists(
        rows[counts >= _LARGE_COUNT], counts[counts >= _LARGE_COUNT], len(ids)
    )
    return pa.StructArray.from_arrays(
        [packed(ids), packed(clipped), packed(overflow)],
        ["ids", "counts", "large_counts"],
    )


def _unpack_counts(packed_counts: pa.StructArray) -> pa.StructArray:
    ids, clipped, overflow = map(
        unpacked, packed_counts.flatten(), (np.int32, np.uint8, np.int32)
    )
    counts = clipped.flatten().to_numpy().astype(np.int32)
    counts[counts == _LARGE_COUNT] = overflow.flatten().to_numpy()
    return pa.StructArray.from_arrays(
        [ids, pa.ListArray.from_arrays(ids.offsets, counts)], ["ids", "counts"]
    )


def _iter_count_slices(batches: Iterator[pa.StructArray]) -> Iterator[pa.StructArray]:
    """Yield term counts, unpacked if necessary, in slices that each take only a few megabytes to weight."""
    for batch in batches:
        ids = batch.field("ids")
        if "large_counts" in batch.type.names:
            yield from (
                _unpack_counts(batch[span])
                for span in slice_by_bytes(ids, 4 * _ENTRIES_PER_SLICE)
            )
        else:
            yield from (
                batch[span]
                for span in slice_by_total_size(
                    ids.value_lengths().to_numpy(), _ENTRIES_PER_SLICE
                )
            )


def _apply_weighting(
    counted: pa.StructArray, factors: np.ndarray, weighting: str, n_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, term id and feature value of each selected term in a batch of term counts."""
    ids = counted.field("ids").flatten().to_numpy()
    values = factors[ids]
    mask = ~np.isnan(values)
    rows = parent_row_indices(counted.field("ids"))[mask]
    ids = ids[mask]
    values = values[mask]
    if weighting == TFIDF:
        values *= 1.0 + np.log(counted.field("counts").flatten().to_numpy()[mask])
        row_block_ids = 2 * rows + (ids >= n_words)
        norms = np.sqrt(np.bincount(row_block_ids, values * values))
        values /= np.where(norms > 0, norms, 1.0)[row_block_ids]
    return rows, ids, values


def _products(
    counted: pa.StructArray, models: Sequence[tuple], n_words: int
) -> pa.ListArray:
    """Compute the matched term count and dot product for each text and each (factors, weighting, weights) model."""
    n_known, dots = (
        np.zeros((len(counted), len(models)), dtype) for dtype in (np.int64, np.float64)
    )
    for model_idx, (factors, weighting, weights) in enumerate(models):
        rows, ids, values = _apply_weighting(counted, factors, weighting, n_words)
        n_known[:, model_idx] = np.bincount(rows, minlength=len(counted))
        dots[:, model_idx] = np.bincount(rows, values * weights[ids], len(counted))
    entries = pa.StructArray.from_arrays(
        [n_known.ravel(), dots.ravel()], ["n_known", "dot"]
    )
    return pa.ListArray.from_arrays(
        np.arange(len(counted) + 1, dtype=np.int32) * len(models), entries
    )
