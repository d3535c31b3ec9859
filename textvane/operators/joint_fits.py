"""Train multiple linear models jointly from one compact cache of term counts.

MLlib caches twelve bytes per entry per fit. However, each entry is the product of a term factor, a function of the term
count and a scale for the text's feature block, and only the factors and scales differ between splits. Each text's terms
are therefore stored once, at about two bytes each, with run-length encoded values; :class:`CommonWords` replace most
character n-grams. A single pass computes the loss and gradient of every fit, aggregated on the executors. Objectives and
feature scaling match :class:`Learner`. Long-running solvers are also preconditioned with a :class:`HessianApproximation`.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame, Row

from textvane.execution import release_shuffles, broadcast_value
from textvane.functions.arrays import parent_row_indices, slice_by_total_size
from textvane.functions.curvature import (
    HessianApproximation,
    centred_gram_matrix,
    compute_gram_triangle,
)
from textvane.functions.ngrams import NgramRange
from textvane.operators.common_words import CommonWords, Entries
from textvane.operators.linear import HINGE, Features, Learner, LinearModel
from textvane.operators.model_search import ModelSolver, compute_losses_and_gradients
from textvane.operators.term_features import TermFeatures, TermSpace
from textvane.operators.vocabulary import TFIDF

# Up to this many vector entries per fit, MLlib's cheaper iterations outweigh its larger cache.
MAX_VECTOR_ENTRIES = 7_000_000

# The driver holds about 200 bytes per weight across all fits in a batch.
_WEIGHTS_AT_ONCE = 1_600_000
# The cache stores scales for every fit, so limit how many batches of fits share it.
_FIT_BATCHES_PER_CACHE = 2
_ENTRIES_PER_TASK = 2**28
_TEXT_BYTES_PER_TASK = 48 * 2**20
_TEXT_BYTES_PER_SLICE = 2**19
_ENTRIES_PER_CHUNK = 2**18
_SUMS_PER_TASK = 2**18
_SUMMANDS_PER_TASK = 2**23
# Term IDs are assigned by descending frequency and take two bytes. IDs from here up are also stored at full width.
_RARE = 2**16 - 1
# Below this many character n-gram entries per task, task startup dominates, so common-word substitution is skipped.
_FEW_CHARACTER_ENTRIES = 2**20
# Each task expands every common word into n-grams on every pass, which pays off at about this many occurrences per task.
_OCCURRENCES_PER_TASK = 2
# Steps after which the Hessian is estimated. It changes more slowly as the weights converge.
_CURVATURE_STEPS = (8, 20, 60, 180)
# Number of terms and words in the dense Hessian block, and the sketch rows per column used to estimate it.
_COUPLED_COLUMNS = 2**11
_SKETCH_ROWS_PER_COLUMN = 8
# The ~20 terms of a word outside the dense block are correlated, so scale each one's curvature by about sqrt(20).
_WORD_COUPLING = 4.0


@dataclass(frozen=True)
class FitSpec:
    """A learner, the ``member`` predicate that selects its training examples, and the features fitted on them."""

    learner: Learner
    features: Features
    member: Column


def exceeds_vector_cache_limit(features: Features, n_examples: int) -> bool:
    """Return whether the features have too many entries to cache as vectors for each fit."""
    return features.n_entries(n_examples) > MAX_VECTOR_ENTRIES


def membership_columns(fits: Sequence[FitSpec]) -> list[Column]:
    """Return one boolean column per fit that flags its training examples."""
    return [
        fit.member.eqNullSafe(True).alias(f"member_{fit_no}")
        for fit_no, fit in enumerate(fits)
    ]


def fit_jointly(
    examples: DataFrame, rules: Sequence[NgramRange], fits: Sequence[FitSpec]
) -> list[LinearModel]:
    """Train one model per fit.

    All fits must share a term space and weighting, and ``rules`` must extract their retained terms from ``clean``.
    """
    max_batch_size = max(1, _WEIGHTS_AT_ONCE // max(fit.features.size for fit in fits))
    groups = _batch_fits(fits, _FIT_BATCHES_PER_CACHE * max_batch_size)
    # Release the vocabulary shuffles before building the cache, and collect the driver's garbage afterwards.
    release_shuffles(examples.sparkSession)
    models = [
        model
        for group in groups
        for model in _fit_group(examples, rules, group, max_batch_size)
    ]
    release_shuffles(examples.sparkSession)
    return models


def _batch_fits(fits: Sequence, max_batch_size: int) -> list[Sequence]:
    """Split fits into as few batches as possible, preferring an even size because a pass processes fits in pairs."""
    batch_size = math.ceil(len(fits) / math.ceil(len(fits) / max_batch_size))
    batch_size = min(max_batch_size, batch_size + batch_size % 2)
    return [
        fits[start : start + batch_size] for start in range(0, len(fits), batch_size)
    ]


def _fit_group(
    examples: DataFrame,
    rules: Sequence[NgramRange],
    fits: Sequence[FitSpec],
    max_batch_size: int,
) -> list[LinearModel]:
    doc_freq = np.max([fit.features.df * fit.features.kept for fit in fits], axis=0)
    ids_by_freq = np.argsort(-doc_freq, kind="stable")[: np.count_nonzero(doc_freq)]
    term_ranks = np.zeros(len(doc_freq), np.int32)
    term_ranks[ids_by_freq] = np.arange(len(ids_by_freq))
    columns = [
        (term_ranks[fit.features.kept], fit.features.factors[fit.features.kept])
        for fit in fits
    ]
    texts = examples.select("clean", "sentiment", *membership_columns(fits))
    n_tasks = _choose_task_count(texts, doc_freq.sum())

    space = TermSpace(rules, fits[0].features.space.terms.take(np.sort(ids_by_freq)))
    words = CommonWords.none()
    if (
        doc_freq[fits[0].features.space.n_words :].sum()
        > _FEW_CHARACTER_ENTRIES * n_tasks
    ):
        words = CommonWords.of(examples, space, _OCCURRENCES_PER_TASK * n_tasks)

    chunks = _build_packed_chunks(
        texts.repartition(n_tasks),
        space,
        words,
        [fit.features for fit in fits],
        ids_by_freq,
    )
    chunks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    passes = _TrainingPasses(
        chunks,
        len(ids_by_freq),
        broadcast_value(words.renumbered(term_ranks[np.sort(ids_by_freq)])),
        columns,
    )
    try:
        return [
            model
            for batch in _batch_fits(list(enumerate(fits)), max_batch_size)
            for model in passes.fit(dict(batch))
        ]
    finally:
        chunks.unpersist().cleanShuffleDependencies()


def _choose_task_count(texts: DataFrame, n_entries: int) -> int:
    """Return the smallest multiple of the core count that keeps each task within the byte and entry limits."""
    (n_bytes,) = texts.selectExpr(
        f"sum(octet_length(clean) + {8 * len(texts.columns)})"
    ).first()
    cores = texts.sparkSession.sparkContext.defaultParallelism
    return cores * math.ceil(
        max(n_bytes / _TEXT_BYTES_PER_TASK, n_entries / _ENTRIES_PER_TASK) / cores
    )


class _PackedLot(NamedTuple):
    """A chunk of texts in the run-length encoded cache format.

    Run i covers the next ``lengths[i]`` entries of ``terms`` followed by ``words``. They share the value
    ``values[levels[i]]`` and belong to feature block ``parts[i] % 2`` of text ``parts[i] // 2``. A value's imaginary
    part is used in place of its square. Each fit has a row of per-block ``scales`` and a row of labels in ``signs``,
    where 0 marks a held-out text.
    """

    terms: np.ndarray
    rare_terms: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    levels: np.ndarray
    parts: np.ndarray
    values: np.ndarray
    signs: np.ndarray
    scales: np.ndarray

    @classmethod
    def of(cls, terms: Entries, words: Entries, signs: np.ndarray) -> "_PackedLot":
        """Build an unscaled chunk from entries whose row indices identify feature blocks, as in ``parts``."""
        block_ids, indices, values = map(np.concatenate, zip(terms, words, strict=True))
        n_terms, (value_codes, values) = len(terms[0]), pd.factorize(values)
        keys = block_ids << 32 | value_codes
        order = np.append(
            keys[:n_terms].argsort(kind="stable"),
            n_terms + keys[n_terms:].argsort(kind="stable"),
        )
        keys, (terms, words) = keys[order], np.split(indices[order], [n_terms])
        run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
        runs = (
            np.diff(run_starts, append=len(keys)),
            keys[run_starts].astype(np.int32),
            keys[run_starts] >> 32,
        )
        indices = np.minimum(terms, _RARE), terms[terms >= _RARE], words, *runs
        downcast = (
            array.astype(np.min_scalar_type(array.max(initial=0))) for array in indices
        )
        return cls(*downcast, values, signs, np.ones((len(signs), 2 * signs.shape[1])))

    def opened(
        self, fit_indices: list[int] | slice, n_terms: int, power: int = 1
    ) -> "_Lot":
        """Unpack the chunk for the selected fits, with its values or their squares. Word IDs follow the term IDs."""
        terms = np.concatenate([self.terms, self.words], dtype=np.intp)
        terms[np.flatnonzero(self.terms == _RARE)] = self.rare_terms
        terms[len(self.terms) :] += n_terms
        values = (self.values.real, self.values.imag)[power - 1][self.levels]
        lengths = self.lengths.astype(np.intp)
        block_ids = self.parts.astype(np.intp)
        return _Lot(
            terms,
            lengths,
            values,
            block_ids,
            self.signs[fit_indices],
            self.scales[fit_indices] ** power,
        )


def _build_packed_chunks(
    texts: DataFrame,
    space: TermSpace,
    words: CommonWords,
    features: list[TermFeatures],
    ids_by_freq: np.ndarray,
) -> RDD:
    """Count terms and pack them with each text's label and memberships. An RDD lets a pass stream chunk by chunk."""
    make_counter = space.counters()
    n_words = space.n_words
    is_tfidf = features[0].weighting == TFIDF
    term_ranks, squared_factors = np.argsort(ids_by_freq).astype(np.int32), None
    if is_tfidf:
        squared_factors = _pack_complex(
            np.nan_to_num(
                [fit_features.factors[ids_by_freq] ** 2 for fit_features in features]
            )
        )
        squared_factors = words.renumbered(term_ranks).with_words(squared_factors)
    lookups_bc = broadcast_value((words, term_ranks, squared_factors))

    def compute_tf(counts: np.ndarray) -> np.ndarray:
        values = np.full(len(counts), 1 + 1j)
        if is_tfidf:
            repeated = np.flatnonzero(counts > 1)
            sublinear_tf = 1.0 + np.log(counts[repeated])
            values[repeated] = sublinear_tf + 1j * sublinear_tf**2
        return values

    def pack_chunk(
        clean: pa.Array,
        term_counts: pa.StructArray,
        signs: np.ndarray,
        substitute_words: Callable,
    ) -> _PackedLot:
        _, term_ranks, squared_factors = lookups_bc.value
        ids, counts = (lists.flatten().to_numpy() for lists in term_counts.flatten())
        entries = parent_row_indices(term_counts.field("ids")), ids, compute_tf(counts)
        (rows, ids, values), (word_rows, *words) = substitute_words(clean, entries)
        chunk = _PackedLot.of(
            (2 * rows + (ids >= n_words), term_ranks[ids], values),
            (2 * word_rows + 1, *words),
            signs,
        )
        if not is_tfidf:
            return chunk
        squared_norms = chunk.opened(slice(None), len(term_ranks), power=2).products(
            squared_factors
        )
        return chunk._replace(
            scales=1.0 / np.sqrt(np.where(squared_norms > 0, squared_norms, 1.0))
        )

    def count_and_pack(rows: Iterable[Row]) -> Iterator[tuple]:
        count_terms = make_counter()
        substitute_words = lookups_bc.value[0].replacer(compute_tf)
        for clean, labels, *memberships in _to_column_batches(rows):
            clean = pa.array(clean, pa.string())
            term_counts = count_terms(clean)
            signs = np.array(memberships) * (2 * np.array(labels, np.int8) - 1)
            for row_slice in slice_by_total_size(
                term_counts.field("ids").value_lengths().to_numpy(), _ENTRIES_PER_CHUNK
            ):
                # Use a plain tuple so that the class is not serialised with every chunk.
                yield tuple(
                    pack_chunk(
                        clean[row_slice],
                        term_counts[row_slice],
                        signs[:, row_slice],
                        substitute_words,
                    )
                )

    return texts.rdd.mapPartitions(count_and_pack)


def _to_column_batches(rows: Iterable[Row]) -> Iterator[Iterator[tuple]]:
    """Group rows into batches of bounded text size and yield each batch as columns."""
    batch, batch_size = [], 0
    for row in rows:
        batch.append(row)
        batch_size += len(row[0]) + 8 * len(row)
        if batch_size >= _TEXT_BYTES_PER_SLICE:
            yield zip(*batch, strict=True)
            batch, batch_size = [], 0
    if batch:
        yield zip(*batch, strict=True)


@dataclass(frozen=True)
class _Lot:
    """A chunk of texts unpacked for a pass. Each feature equals term factor * run value * block scale."""

    terms: np.ndarray
    lengths: np.ndarray
    values: np.ndarray
    parts: np.ndarray
    signs: np.ndarray
    scales: np.ndarray

    def products(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each feature block with each fit's complex-packed weights."""
        run_starts = np.cumsum(self.lengths) - self.lengths
        sums = np.zeros((len(weights), self.scales.shape[1]), complex)
        for pair, total in zip(weights, sums, strict=True):
            np.add.at(
                total,
                self.parts,
                np.add.reduceat(pair.take(self.terms, mode="clip"), run_starts)
                * self.values,
            )
        return _unpack_complex(sums)[: len(self.scales)] * self.scales

    def add_to(self, totals: np.ndarray, text_weights: np.ndarray) -> None:
        """Add each text's values, weighted per fit by ``text_weights``, to the complex-packed term totals in place."""
        for pair, total in zip(
            _pack_complex(np.repeat(text_weights, 2, axis=1) * self.scales),
            totals,
            strict=True,
        ):
            np.add.at(
                total,
                self.terms,
                np.repeat(pair[self.parts] * self.values, self.lengths),
            )

    def margins(self, weights: np.ndarray, intercepts: np.ndarray) -> np.ndarray:
        """Return the margin for each fit and text."""
        block_products = self.products(weights)
        return block_products[:, ::2] + block_products[:, 1::2] + intercepts

    def sketch(
        self,
        text_weights: np.ndarray,
        column_map: np.ndarray,
        width: int,
        texts_per_row: int,
    ) -> Iterator[np.ndarray]:
        """Yield bounded batches of sketch rows for a single fit. Each row is a weighted sum of ``texts_per_row`` texts.

        ``column_map`` assigns terms and words to sketch columns. The last column is reserved for the intercept, so
        entries mapped to it are dropped.
        """
        columns = column_map[self.terms]
        selected = np.flatnonzero(columns < width - 1)
        run_ids = np.repeat(np.arange(len(self.lengths)), self.lengths)[selected]
        text_ids = np.append(self.parts[run_ids] // 2, np.arange(len(text_weights)))
        flat_indices = text_ids // texts_per_row * width + np.append(
            columns[selected], np.full(len(text_weights), width - 1)
        )
        values = (
            np.append(
                (self.values * self.scales[0, self.parts])[run_ids],
                np.ones(len(text_weights)),
            )
            * text_weights[text_ids]
        )
        batch_size = math.ceil(_ENTRIES_PER_CHUNK / width) * width
        for start in range(0, flat_indices[-1] + 1, batch_size):
            in_batch = (flat_indices >= start) & (flat_indices < start + batch_size)
            yield np.bincount(flat_indices[in_batch] - start, values[in_batch]).reshape(
                -1, width
            )


# Streams a partition's chunks with their values raised to the given power.
_ChunkReader = Callable[[int], Iterator[_Lot]]


def _pack_complex(rows: np.ndarray) -> np.ndarray:
    """Pack each pair of rows into one complex row, so that a single term lookup serves two fits."""
    packed = rows[::2].astype(complex)
    packed.imag[: len(rows) // 2] = rows[1::2]
    return packed


def _unpack_complex(
    packed: np.ndarray, kind: type[np.floating] = np.float64
) -> np.ndarray:
    return np.stack([packed.real, packed.imag], axis=1, dtype=kind).reshape(
        2 * len(packed), -1
    )


def _accumulate_moments(
    lots: _ChunkReader, totals: np.ndarray, power: int
) -> Iterator[list[np.ndarray]]:
    """Add the values raised to ``power`` to ``totals``, and yield each fit's total and positive example counts."""
    for chunk in lots(power):
        chunk.add_to(totals, chunk.signs != 0)
        yield [(chunk.signs != 0).sum(axis=1), (chunk.signs > 0).sum(axis=1)]


def _accumulate_gradients(
    lots: _ChunkReader, totals: np.ndarray, models: Broadcast, words: Broadcast
) -> Iterator[list[np.ndarray]]:
    """Add the loss gradients to ``totals``, and yield each fit's summed loss and intercept gradient."""
    weights, intercepts, is_hinge = models.value
    weights = words.value.with_words(weights)
    for chunk in lots(1):
        losses, gradients = compute_losses_and_gradients(
            chunk.margins(weights, intercepts), chunk.signs, is_hinge
        )
        chunk.add_to(totals, gradients)
        yield [losses.sum(axis=1), gradients.sum(axis=1)]


def _with_curvatures(
    lots: Iterable[tuple], fit_no: int, model: Broadcast, words: Broadcast
) -> Iterator[tuple]:
    """Yield one fit's chunks with the second derivative of each text's logistic loss with respect to its margin."""
    weights, intercepts, _ = model.value
    n_terms = weights.shape[1]
    weights = words.value.with_words(weights)
    for chunk in (_PackedLot(*chunk).opened([fit_no], n_terms) for chunk in lots):
        yield chunk, (1 - np.tanh(chunk.margins(weights, intercepts) / 2) ** 2) / 4 * (
            chunk.signs != 0
        )


@dataclass(frozen=True)
class _TrainingPasses:
    """Runs training passes over the cached chunks. Each pass cleans up its broadcasts and shuffle files.

    For each fit, ``columns`` holds the indices of its features among the cached terms, and their factors.
    """

    lots: RDD
    n_terms: int
    words: Broadcast
    columns: list[tuple[np.ndarray, np.ndarray]]

    def fit(self, fits: dict[int, FitSpec]) -> list[LinearModel]:
        """Train a model for each of ``fits``, which is keyed by fit index."""
        solvers = dict(zip(fits, self.start(fits), strict=True))
        n_steps = 0
        while active_solvers := {
            fit_no: solver for fit_no, solver in solvers.items() if solver.model is None
        }:
            if n_steps in _CURVATURE_STEPS:
                self.steer(active_solvers)
            self.advance(active_solvers)
            n_steps += 1
        return [solver.model for solver in solvers.values()]

    def start(self, fits: dict[int, FitSpec]) -> list[ModelSolver]:
        """Initialise a solver for each fit from the first and second moments of its features."""
        moments = (
            self.add_up(partial(_accumulate_moments, power=power), list(fits))
            for power in (1, 2)
        )
        per_fit = zip(
            fits.values(),
            (self.columns[fit_no] for fit_no in fits),
            *moments,
            strict=True,
        )
        return [
            ModelSolver(
                fit.learner,
                fit.features,
                counts,
                sums[indices] * factors,
                sum_squares[indices] * factors**2,
            )
            for fit, (indices, factors), (counts, sums), (_, sum_squares) in per_fit
        ]

    def advance(self, solvers: dict[int, ModelSolver]) -> None:
        """Evaluate the loss and gradient at each solver's candidate weights, and advance it one step."""
        models_bc = self.proposals(solvers)
        columns = [self.columns[fit_no] for fit_no in solvers]
        try:
            results = self.add_up(
                partial(_accumulate_gradients, models=models_bc, words=self.words),
                list(solvers),
            )
        finally:
            models_bc.destroy()
        for solver, (indices, factors), (fit_stats, sums) in zip(
            solvers.values(), columns, results, strict=True
        ):
            solver.advance(*fit_stats, sums[indices] * factors)

    def proposals(self, solvers: dict[int, ModelSolver]) -> Broadcast:
        """Broadcast the solvers' complex-packed weights (scaled by their factors), intercepts and hinge-loss flags."""
        weights = np.zeros((len(solvers), self.n_terms))
        columns = [self.columns[fit_no] for fit_no in solvers]
        for row, solver, (indices, factors) in zip(
            weights, solvers.values(), columns, strict=True
        ):
            row[indices] = solver.weights * factors
        intercepts = np.array([[solver.intercept] for solver in solvers.values()])
        is_hinge = np.array(
            [solver.learner.loss == HINGE for solver in solvers.values()]
        )
        return broadcast_value((_pack_complex(weights), intercepts, is_hinge))

    def steer(self, solvers: dict[int, ModelSolver]) -> None:
        """Precondition TF-IDF solvers. Splits have similar Hessians, so each learner reuses that of its largest split."""
        by_learner = defaultdict(dict)
        has_words = len(self.words.value.words) > 0
        for fit_no, solver in solvers.items():
            # Without common-word substitution, character n-grams have too many correlated columns for the dense block.
            has_few_columns = (
                has_words
                or not solver.features.kept[solver.features.space.n_words :].any()
            )
            if (
                solver.gains_from_curvature
                and solver.features.weighting == TFIDF
                and has_few_columns
            ):
                by_learner[solver.learner][fit_no] = solver
        for group in by_learner.values():
            hessian, intercept_curvature = self.curvature(
                *max(group.items(), key=lambda item: item[1].n_examples)
            )
            for fit_no, solver in group.items():
                solver.steer_by(
                    partial(hessian.divide, places=self.columns[fit_no][0]),
                    intercept_curvature,
                )

    def curvature(
        self, fit_no: int, solver: ModelSolver
    ) -> tuple[HessianApproximation, float]:
        """Estimate the weight Hessian and intercept curvature of a fit's summed objective at its candidate weights.

        The first pass computes the diagonal for all terms and words. The second estimates a dense block for those with
        the highest curvature, using a random-sign sketch of all texts (Clarkson and Woodruff, 2013), so that the cost
        of the dense products does not grow with the number of examples.
        """
        words = self.words.value
        n_terms = self.n_terms
        model_bc = self.proposals({fit_no: solver})
        factors = np.bincount(*self.columns[fit_no], n_terms)
        n_columns = n_terms + len(words.words)
        width = min(_COUPLED_COLUMNS, n_columns) + 1
        texts_per_row = math.ceil(solver.n_examples / _SKETCH_ROWS_PER_COLUMN / width)
        with_curvatures = partial(
            _with_curvatures, fit_no=fit_no, model=model_bc, words=self.words
        )

        def compute_diagonal(_: int, chunks: Iterable[tuple]) -> np.ndarray:
            totals = np.zeros((1, n_columns + 1), complex)
            for chunk, curvatures in with_curvatures(chunks):
                replace(
                    chunk, values=chunk.values**2, scales=chunk.scales**2
                ).add_to(totals, curvatures)
                totals[0, -1] += curvatures.sum()
            return totals[0].real

        def sketch_partition(
            partition_id: int, chunks: Iterable[tuple]
        ) -> Iterator[np.ndarray]:
            column_map = np.full(n_columns, width - 1, np.int32)
            rng = np.random.default_rng(partition_id)
            column_map[top_columns] = np.arange(width - 1)
            for chunk, (curvatures,) in with_curvatures(chunks):
                yield from chunk.sketch(
                    rng.choice([-1, 1], len(curvatures)) * np.sqrt(curvatures),
                    column_map,
                    width,
                    texts_per_row,
                )

        try:
            raw_diagonal, (intercept_curvature,) = np.split(
                self.total(compute_diagonal, n_columns), [-1]
            )
            top_columns = np.argsort(
                -raw_diagonal * words.with_words(factors[None] ** 2)[0], kind="stable"
            )[: width - 1]
            triangle = self.total(
                lambda *args: compute_gram_triangle(sketch_partition(*args), width),
                width**2 // 2,
            )
        finally:
            model_bc.destroy()
        raw_diagonal[top_columns] = 0.0
        raw_diagonal[n_terms:] *= _WORD_COUPLING
        penalty = solver.n_examples * solver.learner.penalty_for(solver.n_examples)
        diagonal = penalty + factors**2 * words.without_words(raw_diagonal[None])[0]
        dense_block = centred_gram_matrix(triangle, width)
        return (
            HessianApproximation(
                diagonal, dense_block, words.spelled(top_columns, n_terms), factors
            ),
            intercept_curvature,
        )

    def add_up(
        self,
        accumulate: Callable[[_ChunkReader, np.ndarray], Iterator],
        fit_indices: list[int],
    ) -> list[tuple]:
        """Run ``accumulate`` on every partition and return each selected fit's summed statistics and term totals."""
        n_terms = self.n_terms
        words = self.words
        n_reducers = self.n_pieces(len(fit_indices) * self.n_terms)

        def aggregate_partition(
            chunks: Iterable[tuple],
        ) -> Iterator[tuple[int, np.ndarray]]:
            totals = np.zeros(
                (math.ceil(len(fit_indices) / 2), n_terms + len(words.value.words)),
                complex,
            )
            chunk_stats = accumulate(
                lambda power: (
                    _PackedLot(*chunk).opened(fit_indices, n_terms, power)
                    for chunk in chunks
                ),
                totals,
            )
            fit_stats = sum(
                map(np.column_stack, chunk_stats), np.zeros((len(fit_indices), 2))
            )
            totals = words.value.without_words(totals)
            # Shuffle term totals as float32, but accumulate them as float64 on both the map and reduce sides.
            return enumerate(
                [
                    fit_stats,
                    *np.array_split(
                        _unpack_complex(totals, np.float32)[: len(fit_indices)].ravel(),
                        n_reducers,
                    ),
                ]
            )

        fit_stats, *shards = _summed(
            self.lots.mapPartitions(aggregate_partition), n_reducers
        )
        return list(
            zip(
                fit_stats,
                np.concatenate(shards).reshape(len(fit_indices), n_terms),
                strict=True,
            )
        )

    def total(
        self, partition_func: Callable[[int, Iterable[tuple]], np.ndarray], size: int
    ) -> np.ndarray:
        """Sum ``partition_func(partition_id, packed_chunks)`` over all partitions. Each array has about ``size`` values."""
        n_reducers = self.n_pieces(size)

        def aggregate_partition(
            partition_id: int, chunks: Iterable[tuple]
        ) -> Iterator[tuple[int, np.ndarray]]:
            return enumerate(
                np.array_split(
                    partition_func(partition_id, chunks).astype(np.float32), n_reducers
                )
            )

        return np.concatenate(
            _summed(self.lots.mapPartitionsWithIndex(aggregate_partition), n_reducers),
            dtype=np.float64,
        )

    def n_pieces(self, size: int) -> int:
        """Return the number of reducers for an array of ``size`` sums. Each reads its shard from every map task."""
        n_tasks = self.lots.getNumPartitions()
        return min(
            math.ceil(max(size / _SUMS_PER_TASK, size * n_tasks / _SUMMANDS_PER_TASK)),
            n_tasks,
        )


def _summed(pieces: RDD, n_tasks: int) -> list[np.ndarray]:
    """Sum the arrays by key and collect the results in key order."""
    reduced_rdd = pieces.reduceByKey(partial(np.add, dtype=np.float64), n_tasks)
    sums = [shard for _, shard in sorted(reduced_rdd.collect())]
    reduced_rdd.cleanShuffleDependencies()
    return sums
