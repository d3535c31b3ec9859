"""Distributed training for linear models whose weights do not fit on one machine.

MLlib keeps the full weight vector on the driver and in every task. This solver stores it as a table and runs nonlinear
conjugate gradient (Polak and Ribière 1969) with two joins per iteration: one sums the residuals per term to compute
the gradient, and the other sums the search direction per example to compute its margin delta. Margins are linear along
that direction, so the line search needs no extra pass over the features. The driver only collects a few aggregates.

Each row of these tables holds a block of examples (a ``part``) or a range of terms (a ``shard``), with numeric arrays
packed into binary columns. The features are never reshuffled: a part and a shard exchange one value per shared term.
"""

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    monotonically_increasing_id,
    posexplode,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from textvane.execution import (
    IterationCheckpoint,
    Scratch,
    cached,
    checkpoint_to_parquet,
    release_shuffles,
)
from textvane.functions.arrays import rebatch_by_elements
from textvane.operators.linear import HINGE, LOGISTIC, Learner
from textvane.operators.term_tables import TableModel, TermTable

# MLlib's solver keeps roughly 30 vectors of this length on the driver, about 500 MB in total.
MAX_BROADCAST_WEIGHTS = 2_000_000

_ENTRIES_PER_PART = 2**22
_TERMS_PER_SHARD = 2**18
# Multiples of the previous step size that the line search evaluates in a single pass.
_STEP_FACTORS = np.append(0.0, 2.0 ** (np.arange(-20, 21) / 2))
# Progress is uneven, so convergence requires the total improvement over this many iterations to be below the tolerance.
_CONVERGENCE_ITERATIONS = 6
_ITERATIONS_PER_RELEASE = 4
# Approximate curvature of the loss near a minimum.
_LOSS_CURVATURE = 0.05

# Each part is a CSR matrix: the ``columns`` and ``vals`` of example i begin at offset ``starts[i]``. Column indices are
# local to the part. Those starting at ``bounds[k]`` belong to shard k, and ``places`` holds their shard-local indices.
_PARTS_SCHEMA = "signs binary, starts binary, columns binary, vals binary, bounds binary, places binary, squares binary"
_TERMS_SCHEMA = "shard long, scale binary, weight binary, gradient binary, direction binary, sums array<double>"
_MARGINS_SCHEMA = "part long, margin binary, change binary, sums array<double>"


@dataclass(frozen=True)
class _Loss:
    """Softplus loss on the signed margin, with target margin ``goal`` and smoothing parameter ``width``."""

    goal: float
    width: float

    def value(self, signs: np.ndarray, margins: np.ndarray) -> np.ndarray:
        return self.width * np.logaddexp(0.0, self._shortfall(signs, margins))

    def slope(self, signs: np.ndarray, margins: np.ndarray) -> np.ndarray:
        return -signs * (1 + np.tanh(self._shortfall(signs, margins) / 2)) / 2

    def _shortfall(self, signs: np.ndarray, margins: np.ndarray) -> np.ndarray:
        return (self.goal - signs * margins) / self.width


# The logistic loss is exact. The hinge loss is smoothed and exceeds the true hinge by at most 0.035.
_LOSSES = {LOGISTIC: _Loss(0.0, 1.0), HINGE: _Loss(1.0, 0.05)}


def fit_table_model(
    learner: Learner,
    examples: DataFrame,
    n_examples: int,
    features: TermTable,
    broadcast_limit: int = MAX_BROADCAST_WEIGHTS,
) -> TableModel:
    """Train on a term table, using MLlib for up to ``broadcast_limit`` weights and the distributed solver otherwise."""
    if features.size <= broadcast_limit:
        return TableModel.of(learner.fit(examples, n_examples, features))

    # Model the intercept as an unregularized constant feature appended after the last term.
    spark = examples.sparkSession
    n_weights = features.size + 1
    n_parts = math.ceil(
        (features.n_entries(n_examples) + n_examples) / _ENTRIES_PER_PART
    )
    n_tasks = max(2 * n_parts, math.ceil(n_weights / _TERMS_PER_SHARD))
    layout = _ShardLayout(n_weights, math.ceil(n_weights / n_tasks), n_tasks)
    train_df = features.with_features(examples).selectExpr(
        "double(2 * sentiment - 1) AS sign",
        f"array_append(indices, {features.size}L) AS indices",
        "array_append(vals, 1D) AS vals",
    )
    with Scratch(spark, "solver") as scratch:
        materialized_parts = scratch.pin(layout.parts(train_df))
        routes = layout.routes(materialized_parts)
        with (
            cached(
                materialized_parts.drop("places", "squares").repartition(
                    n_tasks, "part"
                )
            ) as parts,
            cached(layout.delivered(routes, "places", "part", "shard")) as places,
        ):
            solver = _SolverState(
                learner, n_examples, layout, parts, places, routes, scratch
            )
            iterations, improvements = 0, deque([math.inf], _CONVERGENCE_ITERATIONS)
            while (
                sum(improvements) >= learner.tolerance and iterations < learner.max_iter
            ):
                improvements.append(solver.advance())
                iterations += 1
                if n_parts > 1 and iterations % _ITERATIONS_PER_RELEASE == 0:
                    release_shuffles(spark)
        weights = solver.weights()
        (intercept,) = (
            weights.where(col("index") == features.size).select("weight").first()
        )
        terms = checkpoint_to_parquet(
            features.terms.join(weights.hint("merge"), "index")
        )
    fitted_table = TermTable(features.rules, features.weighting, terms)
    return TableModel(
        fitted_table,
        intercept,
        iterations,
        learner.has_converged(iterations, n_examples),
    )


@dataclass(frozen=True)
class _ShardLayout:
    """Defines the contiguous index range of each weight shard and the partition count for parts and shards."""

    n_weights: int
    shard_size: int
    n_tasks: int

    def indices(self, shard: int) -> np.ndarray:
        return np.arange(
            shard * self.shard_size, min((shard + 1) * self.shard_size, self.n_weights)
        )

    def parts(self, rows: DataFrame) -> DataFrame:
        """Pack examples into parts of bounded size. ``squares`` holds each term's sum of squares within the part."""

        def pack_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in rebatch_by_elements(batches, "indices", _ENTRIES_PER_PART):
                terms, columns = np.unique(
                    part["indices"].flatten().to_numpy(), return_inverse=True
                )
                starts = np.append(
                    0, np.cumsum(part["indices"].value_lengths().to_numpy())
                )
                bounds = np.searchsorted(
                    terms, np.arange(0, self.n_weights, self.shard_size)
                )
                values = part["vals"].flatten().to_numpy()
                places = (terms % self.shard_size).astype(np.int32)
                arrays = [
                    part["sign"].to_numpy(),
                    starts,
                    columns.astype(np.int32),
                    values,
                    bounds,
                    places,
                ]
                yield _to_record_batch(
                    [[*arrays, np.bincount(columns, values * values)]], arrow_schema
                )

        arrow_schema = to_arrow_schema(StructType.fromDDL(_PARTS_SCHEMA))
        return (
            rows.coalesce(self.n_tasks)
            .mapInArrow(pack_parts, _PARTS_SCHEMA)
            .withColumn("part", monotonically_increasing_id())
        )

    def routes(self, parts: DataFrame) -> DataFrame:
        """Build a routing table with the ``places`` and ``squares`` of the terms shared by each part and shard."""

        def emit_routes(
            part: int, bounds: bytes, places: bytes, squares: bytes
        ) -> Iterator[tuple]:
            chunks = _split_by_shard(
                np.frombuffer(places, np.int32), bounds
            ), _split_by_shard(np.frombuffer(squares), bounds)
            return ((part, shard, *arrays) for shard, arrays in enumerate(zip(*chunks)))

        schema = "part long, shard long, places binary, squares binary"
        return _flat_map(
            parts.select("part", "bounds", "places", "squares"), emit_routes, schema
        )

    def delivered(
        self, messages: DataFrame, payload_col: str, src_col: str, dst_col: str
    ) -> DataFrame:
        """Group messages by destination, collecting the sorted ``senders`` and their corresponding payloads."""
        sorted_messages = array_sort(collect_list(struct(src_col, payload_col))).alias(
            "messages"
        )
        grouped = (
            messages.repartition(self.n_tasks, dst_col)
            .groupBy(dst_col)
            .agg(sorted_messages)
        )
        return grouped.selectExpr(
            dst_col,
            f"messages.{src_col} AS senders",
            f"messages.{payload_col} AS {payload_col}",
        )


class _SolverState:
    """Solver state, held in a term table and a margin table. The latest ``step`` is not yet applied to either.

    The term table stores the previous search direction. The current one is derived from it using the gradient and the
    Polak-Ribière coefficient beta (``_carry``).
    """

    def __init__(
        self,
        learner: Learner,
        n_examples: int,
        layout: _ShardLayout,
        parts: DataFrame,
        places: DataFrame,
        routes: DataFrame,
        scratch: Scratch,
    ) -> None:
        self._loss = _LOSSES[learner.loss]
        self._penalty = learner.penalty_for(n_examples)
        self._n_examples = n_examples
        self._layout = layout
        self._parts = parts
        self._places = places
        self._stored_terms = IterationCheckpoint(scratch)
        self._stored_margins = IterationCheckpoint(scratch)
        damping = (
            (1 - learner.evenness(n_examples))
            * _LOSS_CURVATURE
            / (self._penalty * n_examples)
        )

        def init_terms(
            shard: int, places: list[bytes], squares: list[bytes]
        ) -> Iterator[tuple]:
            zeros = np.zeros(len(layout.indices(shard)))
            yield shard, 1 / (
                1 + damping * _summed(places, squares, len(zeros))
            ), zeros, zeros, zeros, []

        def init_margins(part: int, signs: bytes) -> Iterator[tuple]:
            yield part, bytes(len(signs)), bytes(len(signs)), []

        squares = _join_copartitioned(
            places.drop("senders"),
            "shard",
            layout.delivered(routes, "squares", "part", "shard"),
        )
        self._terms = self._stored_terms.replace(
            _flat_map(squares, init_terms, _TERMS_SCHEMA)
        )
        self._margins = self._stored_margins.replace(
            _flat_map(parts.select("part", "signs"), init_margins, _MARGINS_SCHEMA)
        )
        self._step = 1.0
        self._carry = 0.0
        self._last_squares = math.inf

    def weights(self) -> DataFrame:
        """Return the current ``weight`` for each ``index``."""
        layout = self._layout
        step = self._step
        beta = self._carry

        def unpack_weights(
            shard: int, weight: bytes, **state: bytes
        ) -> Iterator[tuple]:
            yield layout.indices(shard).tolist(), (
                np.frombuffer(weight) + step * _update_direction(beta, **state)
            ).tolist()

        arrays_df = _flat_map(
            self._terms.drop("sums"),
            unpack_weights,
            "index array<long>, weight array<double>",
        )
        return arrays_df.selectExpr("inline(arrays_zip(index, weight))")

    def advance(self) -> float:
        """Choose the next direction and step size, and return the estimated relative decrease in the objective."""
        self._terms = self._stored_terms.replace(self._with_gradient())
        gz, g_prev_z, gd, ww, wz, wd, zz, zd, dd = _totals(self._terms)
        beta = max(0.0, (gz - g_prev_z) / self._last_squares)
        if beta * gd >= gz:
            beta = 0.0
        self._carry, self._last_squares = beta, gz or math.inf
        self._margins = self._stored_margins.replace(self._with_changes())
        return self._search_line(ww, beta * wd - wz, beta**2 * dd - 2 * beta * zd + zz)

    def _with_gradient(self) -> DataFrame:
        """Apply the pending step to the weights and recompute the gradient.

        ``sums`` holds dot products of the gradient g, preconditioned gradient z, direction d and weights w.
        """
        layout = self._layout
        step = self._step
        beta = self._carry
        loss = self._loss
        penalty = self._penalty
        n_examples = self._n_examples

        def compute_partial_gradients(
            part: int,
            signs: bytes,
            starts: bytes,
            columns: bytes,
            vals: bytes,
            bounds: bytes,
            **state: bytes,
        ) -> Iterator[tuple]:
            residuals = (
                loss.slope(np.frombuffer(signs), _update_margins(step, **state))
                / n_examples
            )
            entries = np.repeat(residuals, np.diff(np.frombuffer(starts, np.int64)))
            entries *= np.frombuffer(vals)
            gradients = _split_by_shard(
                np.bincount(np.frombuffer(columns, np.int32), entries), bounds
            )
            return ((part, shard, gradient) for shard, gradient in enumerate(gradients))

        def update_shard(
            shard: int,
            places: list[bytes],
            pulls: list[bytes],
            weight: bytes,
            **state: bytes,
        ) -> Iterator[tuple]:
            d = _update_direction(beta, **state)
            penalty_mask = layout.indices(shard) < layout.n_weights - 1
            weights = np.frombuffer(weight) + step * d
            w = weights * penalty_mask
            g = _summed(places, pulls, len(w)) + penalty * w
            z = np.frombuffer(state["scale"]) * g
            sums = [
                g @ z,
                np.frombuffer(state["gradient"]) @ z,
                g @ d,
                w @ w,
                w @ z,
                w @ d,
            ]
            sums += [
                (z * penalty_mask) @ z,
                (z * penalty_mask) @ d,
                (d * penalty_mask) @ d,
            ]
            yield shard, state["scale"], weights, g, d, sums

        parts = _join_copartitioned(
            self._parts, "part", self._dealt(self._margins, "part")
        )
        messages = _flat_map(
            parts, compute_partial_gradients, "part long, shard long, pulls binary"
        )
        gradients = layout.delivered(messages, "pulls", "part", "shard")
        shards = _join_copartitioned(
            self._places.drop("senders"),
            "shard",
            gradients,
            self._dealt(self._terms, "shard"),
        )
        return _flat_map(shards, update_shard, _TERMS_SCHEMA)

    def _with_changes(self) -> DataFrame:
        """Apply the pending step to the margins and compute their deltas along the new search direction.

        ``sums`` holds the loss, followed by its directional derivative at each trial step size.
        """
        loss = self._loss
        step = self._step
        beta = self._carry

        def compute_direction(shard: int, **state: bytes) -> Iterator[tuple]:
            yield shard, _update_direction(beta, **state)

        def scatter_direction(
            shard: int, senders: list[int], places: list[bytes], direction: bytes
        ) -> Iterator[tuple]:
            for part, term_indices in zip(senders, places, strict=True):
                yield part, shard, np.frombuffer(direction)[
                    np.frombuffer(term_indices, np.int32)
                ]

        def compute_margin_deltas(
            part: int,
            signs: bytes,
            starts: bytes,
            columns: bytes,
            vals: bytes,
            pieces: list[bytes],
            **state: bytes,
        ) -> Iterator[tuple]:
            entries = np.frombuffer(b"".join(pieces))[np.frombuffer(columns, np.int32)]
            entries *= np.frombuffer(vals)
            deltas = np.add.reduceat(entries, np.frombuffer(starts, np.int64)[:-1])
            signs, margins = np.frombuffer(signs), _update_margins(step, **state)
            slopes = (
                loss.slope(signs, margins + trial_step * deltas) @ deltas
                for trial_step in step * _STEP_FACTORS
            )
            yield part, margins, deltas, [loss.value(signs, margins).sum(), *slopes]

        directions = _flat_map(
            self._terms.drop("weight", "sums"),
            compute_direction,
            "shard long, direction binary",
        )
        shards = _join_copartitioned(
            self._places, "shard", self._dealt(directions, "shard")
        )
        messages = _flat_map(
            shards, scatter_direction, "part long, shard long, pieces binary"
        )
        part_directions = self._layout.delivered(messages, "pieces", "shard", "part")
        parts = _join_copartitioned(
            self._parts.drop("bounds"),
            "part",
            part_directions,
            self._dealt(self._margins, "part"),
        )
        return _flat_map(parts, compute_margin_deltas, _MARGINS_SCHEMA)

    def _search_line(self, w_norm_sq: float, w_dot_d: float, d_norm_sq: float) -> float:
        """Run a line search, setting the step size to where the objective's directional derivative crosses zero."""
        steps = self._step * _STEP_FACTORS
        means = _totals(self._margins) / self._n_examples
        slopes = np.maximum.accumulate(
            means[1:] + self._penalty * (w_dot_d + steps * d_norm_sq)
        )
        self._step = max(
            float(np.interp(0.0, slopes, steps)), steps[1] * _STEP_FACTORS[1]
        )
        return -slopes[0] * self._step / 2 / (means[0] + self._penalty * w_norm_sq / 2)

    def _dealt(self, state_df: DataFrame, key: str) -> DataFrame:
        return state_df.drop("sums").repartition(self._layout.n_tasks, key)


def _join_copartitioned(
    left_df: DataFrame, key: str, *right_dfs: DataFrame
) -> DataFrame:
    """Join co-partitioned DataFrames on ``key`` without a sort or broadcast."""
    for right_df in right_dfs:
        left_df = left_df.join(right_df.drop("senders").hint("shuffle_hash"), key)
    return left_df


def _flat_map(
    rows: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the rows, passing each row's columns as keyword arguments."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            yield _to_record_batch(func(**row.to_pylist()[0]), arrow_schema)

    return rows.mapInArrow(apply, schema)


def _to_record_batch(rows: Iterable[Iterable], schema: pa.Schema) -> pa.RecordBatch:
    packed = (
        [value.tobytes() if isinstance(value, np.ndarray) else value for value in row]
        for row in rows
    )
    return pa.record_batch(
        [pa.array(column, dtype) for column, dtype in zip(zip(*packed), schema.types)],
        schema=schema,
    )


def _split_by_shard(values: np.ndarray, bounds: bytes) -> list[np.ndarray]:
    return np.split(values, np.frombuffer(bounds, np.int64)[1:])


def _summed(places: list[bytes], chunks: list[bytes], size: int) -> np.ndarray:
    return np.bincount(
        np.frombuffer(b"".join(places), np.int32), np.frombuffer(b"".join(chunks)), size
    )


def _update_direction(
    beta: float, scale: bytes, gradient: bytes, direction: bytes
) -> np.ndarray:
    return beta * np.frombuffer(direction) - np.frombuffer(scale) * np.frombuffer(
        gradient
    )


def _update_margins(step: float, margin: bytes, change: bytes) -> np.ndarray:
    return np.frombuffer(margin) + step * np.frombuffer(change)


def _totals(state_df: DataFrame) -> np.ndarray:
    totals = (
        state_df.select("sums")
        .coalesce(1)
        .select(posexplode("sums"))
        .groupBy("pos")
        .sum("col")
    )
    return np.array([total for _, total in sorted(totals.collect())])
