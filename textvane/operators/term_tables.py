"""Term features for a vocabulary of any size, kept as a DataFrame from fitting through scoring.

Terms are indexed by a distributed sort. Texts are hash-partitioned into chunks of a few megabytes, and each chunk's
distinct terms are joined to the vocabulary, which avoids exploding to one row per text and term. A bounded number of
the most frequent terms, which occur in every chunk, are broadcast instead. Indices and values match those of
:class:`~textvane.operators.term_features.TermFeatures`, which is faster for a vocabulary small enough to broadcast.
"""

import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, GroupedData, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    desc,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from textvane.errors import SettingsError
from textvane.execution import Scratch, checkpoint_to_parquet, broadcast_value
from textvane.functions.arrays import slice_by_bytes, to_lists
from textvane.functions.ngrams import NgramRange, merge_ngram_ranges
from textvane.functions.scores import sigmoid
from textvane.functions.term_matrix import count_terms
from textvane.operators.linear import LinearModel
from textvane.operators.lookups import join_lookup_table
from textvane.operators.ordering import with_position
from textvane.operators.term_features import (
    MAX_SPACE_TERMS,
    TERM_ORDER,
    FittedTerms,
    TermFeatures,
    TermSpace,
    iter_weighted_terms,
)
from textvane.operators.vocabulary import TFIDF, TermBlock, Vocabularies

# MLlib vector indices are 32-bit integers.
MAX_VECTOR_SIZE = 2**31 - 1
# Name prefix for the columns that hold each text's features.
TERM_LISTS_PREFIX = "_term_lists_"

# Target bytes of text per chunk, and the overhead added to each row's length.
_LOT_BYTES, _ROW_BYTES = 2**22, 16


class TermTable:
    """A fitted vocabulary stored as a table of ``block``, ``term``, ``index``, ``factor`` and ``df``.

    Indices are contiguous from 0: word terms first, then character terms, each in code-point order. Input texts
    need a unique ``line_no`` column and a ``clean`` column.
    """

    def __init__(
        self, rules: Sequence[NgramRange], weighting: str, terms: DataFrame
    ) -> None:
        self.rules = tuple(rules)
        self.weighting = weighting
        self.terms = terms
        self.lists_column = TERM_LISTS_PREFIX + uuid.uuid4().hex

    @property
    def size(self) -> int:
        """The number of features."""
        return self._totals.n_terms

    def table(self) -> DataFrame:
        """Return the vocabulary in its storage schema."""
        return self.terms

    def with_features(self, texts: DataFrame) -> DataFrame:
        """Add the sorted ``indices`` of each text's in-vocabulary terms and their ``vals``, both empty if none match."""
        if self.lists_column not in texts.columns:
            return self.with_features(with_term_lists(texts, [self])).drop(
                self.lists_column
            )
        term_lists = col(self.lists_column)
        return texts.withColumns(
            {name: coalesce(term_lists[name], array()) for name in ("indices", "vals")}
        )

    def with_vectors(self, texts: DataFrame, output_col: str) -> DataFrame:
        """Add each text's features as a sparse MLlib vector."""
        size = self.size
        if size > MAX_VECTOR_SIZE:
            raise SettingsError(
                f"an MLlib vector cannot hold {size:,} features; use a built-in learner or a cap"
            )

        @arrow_udf(VectorUDT())
        def to_sparse_vector(indices: pa.Array, values: pa.Array) -> pa.Array:
            fields = [
                np.zeros(len(indices), np.int8),
                np.full(len(indices), size, np.int32),
                indices,
                values,
            ]
            return pa.StructArray.from_arrays(
                fields, ["type", "size", "indices", "values"]
            )

        vector = to_sparse_vector(col("indices").cast("array<int>"), "vals")
        return (
            self.with_features(texts)
            .withColumn(output_col, vector)
            .drop("indices", "vals")
        )

    def n_entries(self, n_examples: int) -> int:
        """Return the total number of stored entries across all training vectors."""
        return self._totals.n_entries

    def min_deviation(self, n_examples: int, penalty: float) -> float:
        """Return a standard deviation floor above that of nearly every feature, so the solver scales terms equally."""
        return (
            math.sqrt(
                len(self.rules)
                if self.weighting == TFIDF
                else self._totals.squares / n_examples
            )
            / 20
        )

    def shared(self) -> TermFeatures:
        """Return equivalent features backed by a broadcast vocabulary. The caller must ensure it fits in memory."""
        terms = self.terms.toArrow().sort_by("index")
        factors = terms["factor"].to_numpy()
        doc_freq = terms["df"].to_numpy()
        return TermFeatures(
            TermSpace(self.rules, terms), self.weighting, factors, doc_freq
        )

    @cached_property
    def _totals(self) -> Row:
        agg_exprs = (
            "count(*) AS n_terms",
            "coalesce(sum(df), 0) AS n_entries",
            "sum(df * factor * factor) AS squares",
        )
        return self.terms.selectExpr(*agg_exprs).first()


def with_term_lists(texts: DataFrame, tables: Sequence[TermTable]) -> DataFrame:
    """Precompute the texts' features for each table into that table's ``lists_column``.

    This lets the vocabularies of all folds and models of a job share one pass over the text and one join.
    """

    def build_term_lists(
        rows: np.ndarray, indices: np.ndarray, values: np.ndarray, n_texts: int
    ) -> pa.Array:
        fields = [
            to_lists(rows, indices.astype(np.int64, copy=False), n_texts),
            to_lists(rows, values, n_texts),
        ]
        return pa.StructArray.from_arrays(fields, ["indices", "vals"])

    dtype = DataType.fromDDL("struct<indices: array<long>, vals: array<double>>")
    return _with_feature_summaries(
        texts,
        {table.lists_column: table for table in tables},
        "index",
        build_term_lists,
        dtype,
    )


def _merge_term_tables(
    tables: Sequence[TermTable], lookup_col: str, scratch: Scratch
) -> DataFrame:
    """Return one row per term with its maximum ``df``, and ``factor_n`` and ``<lookup_col>_n`` if it is in table n."""
    suffixed_dfs = [
        table.terms.selectExpr(
            "block",
            "term",
            "df",
            f"{lookup_col} AS {lookup_col}_{n}",
            f"factor AS factor_{n}",
        )
        for n, table in enumerate(tables)
    ]
    if len(suffixed_dfs) == 1:
        return suffixed_dfs[0]
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), suffixed_dfs
    )
    return scratch.pin(
        union_df.groupBy("block", "term").agg(
            *(F.max(name).alias(name) for name in union_df.columns[2:])
        )
    )


def _with_feature_summaries(
    texts: DataFrame,
    tables: Mapping[str, TermTable],
    lookup_col: str,
    agg_fn: Callable[..., pa.Array],
    kind: DataType,
) -> DataFrame:
    """Aggregate each text's features into one column of type ``kind`` per table, named by its key in ``tables``.

    ``agg_fn`` receives a batch's row indices, ``lookup_col`` values and feature values, and its number of texts.
    """
    if not all(
        isinstance(field.dataType, NumericType | StringType)
        for field in texts.drop("line_no").schema
    ):
        # Not every data type round-trips through Arrow unchanged.
        summaries = _with_feature_summaries(
            texts.select("line_no", "clean"), tables, lookup_col, agg_fn, kind
        )
        return texts.join(summaries.drop("clean"), "line_no", "left")

    rules = merge_ngram_ranges(
        rule for table in tables.values() for rule in table.rules
    )
    names = list(tables)
    weightings = [table.weighting for table in tables.values()]
    chunks, n_chunks = _group_into_chunks(checkpoint_to_parquet(texts), len(tables))
    with Scratch(texts.sparkSession, "terms") as scratch:
        terms = _merge_term_tables(list(tables.values()), lookup_col, scratch)
        matched_df = checkpoint_to_parquet(
            join_lookup_table(
                scratch.pin(_long_counts(chunks, rules)), terms, ["term", "block"], "df"
            ).drop("df")
        )

    def aggregate_chunk(chunk: pa.Table, terms: pa.Table) -> pa.Table:
        terms, batches = terms.sort_by(TERM_ORDER), []
        weighting_specs = [
            (terms[f"factor_{n}"].cast(pa.float64()).to_numpy(), name)
            for n, name in enumerate(weightings)
        ]
        lookup_arrays = [
            terms[f"{lookup_col}_{n}"].fill_null(0).to_numpy()
            for n in range(len(names))
        ]
        for batch, features in iter_weighted_terms(
            chunk.drop_columns("_lot"), rules, terms, weighting_specs
        ):
            for name, lookup_values, (rows, ids, values) in zip(
                names, lookup_arrays, features, strict=True
            ):
                batch = batch.append_column(
                    name, agg_fn(rows, lookup_values[ids], values, len(batch))
                )
            batches.append(batch)
        return pa.Table.from_batches(batches)

    schema = StructType(
        [*texts.schema.toNullable(), *(StructField(name, kind) for name in names)]
    )
    return chunks.cogroup(
        matched_df.repartition(n_chunks, "_lot").groupBy("_lot")
    ).applyInArrow(aggregate_chunk, schema)


def _group_into_chunks(texts: DataFrame, n_tables: int) -> tuple[GroupedData, int]:
    """Group checkpointed texts by chunk id (``_lot``) and return them with the number of chunks.

    Chunks are sized so that their features for all tables fit in one task's memory.
    """
    (n_bytes,) = texts.selectExpr(
        f"coalesce(sum(octet_length(clean) + {_ROW_BYTES}), 1)"
    ).first()
    parallelism = min(
        texts.sparkSession.sparkContext.defaultParallelism, 16 * n_bytes / _LOT_BYTES
    )
    n_chunks = math.ceil(
        max(parallelism, n_bytes * math.ceil(n_tables / 2) / _LOT_BYTES)
    )
    chunk_id = pmod(xxhash64("line_no"), lit(n_chunks))
    return (
        texts.withColumn("_lot", chunk_id)
        .repartition(n_chunks, "_lot")
        .groupBy("_lot"),
        n_chunks,
    )


@dataclass(frozen=True)
class TableModel:
    """A linear model whose weights are the ``weight`` column of its term table."""

    features: TermTable
    intercept: float
    iterations: int | None = None
    converged: bool | None = None

    @classmethod
    def of(cls, model: LinearModel) -> "TableModel":
        """Build a table model by adding the weights fitted by MLlib to the model's term table."""
        table = model.features
        weights_bc = broadcast_value(model.weights)

        @arrow_udf("double")
        def lookup_weights(indices: pa.Array) -> pa.Array:
            return pa.array(weights_bc.value[indices.to_numpy()])

        terms = checkpoint_to_parquet(
            table.terms.withColumn("weight", lookup_weights("index"))
        )
        weights_bc.unpersist()
        features = TermTable(table.rules, table.weighting, terms)
        return cls(features, model.intercept, model.iterations, model.converged)


def with_table_scores(texts: DataFrame, models: Mapping[str, TableModel]) -> DataFrame:
    """Add a column per model with the sigmoid of its margin. All models share one pass over the text and one join.

    If a text has no terms in a model's vocabulary, its margin is that model's intercept.
    """

    def compute_dot_products(
        rows: np.ndarray, weights: np.ndarray, values: np.ndarray, n_texts: int
    ) -> pa.Array:
        return pa.array(np.bincount(rows, weights * values, n_texts), pa.float64())

    tables = {f"_dot_{n}": model.features for n, model in enumerate(models.values())}
    scores = {
        name: sigmoid(col(dot_col) + models[name].intercept)
        for name, dot_col in zip(models, tables)
    }
    return (
        _with_feature_summaries(
            texts, tables, "weight", compute_dot_products, DoubleType()
        )
        .withColumns(scores)
        .drop(*tables)
    )


class JoinedTerms:
    """Builds term tables for any blocks and training set of a :class:`Vocabularies`."""

    space = None

    def __init__(self, vocabularies: Vocabularies) -> None:
        self._vocabularies = vocabularies

    def features(self, blocks: Sequence[TermBlock], set_no: int = 0) -> TermTable:
        """Return the term table for a word block, a character block, or the union of both with the same weighting."""
        (weighting,), vocabs = {block.weighting for block in blocks}, self._vocabularies
        vocab_df = vocabs.counts.filter(
            " OR ".join(f"({vocabs.keeps(set_no, block)})" for block in blocks)
        )
        vocab_df = vocab_df.selectExpr(
            "block",
            "term",
            f"{vocabs.factor(set_no, weighting)} AS factor",
            f"df_{set_no} AS df",
        )
        indexed_df = with_position(vocab_df, [desc("block"), "term"])
        terms = checkpoint_to_parquet(
            indexed_df.selectExpr("block", "term", "position AS index", "factor", "df")
        )
        return TermTable(
            merge_ngram_ranges(block.ngrams for block in blocks), weighting, terms
        )


def fit_terms(
    vocabularies: Vocabularies, max_shared_terms: int = MAX_SPACE_TERMS
) -> FittedTerms | JoinedTerms:
    """Use broadcast vocabularies for up to ``max_shared_terms`` distinct terms in total, and term tables otherwise."""
    return (
        FittedTerms(vocabularies)
        if vocabularies.fit_into(max_shared_terms)
        else JoinedTerms(vocabularies)
    )


def _long_counts(lots: GroupedData, rules: Sequence[NgramRange]) -> DataFrame:
    """Return one row per distinct term in each chunk."""

    def extract_distinct_terms(chunk: pa.Table) -> pa.Table:
        clean = chunk["clean"].combine_chunks()
        blocks = []
        for rule in rules:
            terms = pa.chunked_array(
                [count_terms(clean[span], rule).terms for span in slice_by_bytes(clean)]
            ).unique()
            key_columns = (
                pa.repeat(value, len(terms)) for value in (chunk["_lot"][0], rule.block)
            )
            blocks.append(pa.table([*key_columns, terms], ["_lot", "block", "term"]))
        return pa.concat_tables(blocks)

    return lots.applyInArrow(
        extract_distinct_terms, "_lot long, block string, term string"
    )
