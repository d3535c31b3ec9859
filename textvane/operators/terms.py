"""Term and word counts over the ``clean`` column of a DataFrame of texts."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
)

from textvane.functions.arrays import slice_by_bytes
from textvane.functions.ngrams import NgramRange
from textvane.functions.term_matrix import count_terms
from textvane.functions.text import words


def term_counts(texts: DataFrame, rules: Sequence[NgramRange]) -> DataFrame:
    """Return one row per text and distinct term: the text's other columns, ``block``, ``term`` and its count ``tf``.

    Each text's terms are sorted and counted within its own row, which avoids a shuffle.
    """
    passthrough_cols = [name for name in texts.columns if name != "clean"]
    blocks = array(
        *(
            struct(
                lit(rule.block).alias("block"),
                sort_array(rule.terms(col("clean"))).alias("_terms"),
            )
            for rule in rules
        )
    )
    terms, ends = col("_terms"), col("_ends")
    run_ends = F.filter(
        sequence(lit(0), size(terms)),
        lambda end: (end > 0) & ~get(terms, end).eqNullSafe(get(terms, end - 1)),
    )
    # The outer explode prevents the optimizer from evaluating the array a second time just to check if it is empty.
    return (
        texts.select(*passthrough_cols, inline(blocks))
        .withColumn("_ends", run_ends)
        .select("*", posexplode_outer(ends).alias("_run", "_end"))
        .filter(col("_end").isNotNull())
        .select(
            *passthrough_cols,
            "block",
            get(terms, col("_end") - 1).alias("term"),
            (col("_end") - coalesce(get(ends, col("_run") - 1), lit(0)))
            .cast("long")
            .alias("tf"),
        )
    )


def compute_term_statistics(
    examples: DataFrame,
    rules: Sequence[NgramRange],
    training_sets: Sequence[Column] | None = None,
) -> DataFrame:
    """Compute term statistics for several overlapping training sets with a single shuffle.

    Each predicate in ``training_sets`` selects one set; the default is a single set of all examples. Returns
    ``block``, ``term`` and, for set n, ``df_n`` (document frequency), ``df_pos_n`` (document frequency in
    positive examples) and ``total_n`` (total occurrences). Counts are pre-aggregated map-side, so even a
    term that occurs in every text shuffles only one row per task.
    """
    predicates = training_sets or [lit(True)]
    stat_cols = [
        f"{statistic}_{n}"
        for statistic in ("df", "df_pos", "total")
        for n in range(len(predicates))
    ]

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[span] for batch in batches for span in slice_by_bytes(batch["clean"])
        )
        for sub_batch in sub_batches:
            # Group examples by label and training set membership, then count per group.
            groups, group_ids = np.unique(
                np.column_stack(sub_batch.columns[1:]), axis=0, return_inverse=True
            )
            is_positive = groups[:, 0]
            in_set = groups[:, 1:].T.astype(np.float64)
            for rule in rules:
                terms, rows, columns, counts = count_terms(sub_batch["clean"], rule)
                flat_idx, shape = group_ids[rows] * len(terms) + columns, (
                    len(groups),
                    len(terms),
                )
                doc_freq, total = (
                    np.bincount(flat_idx, weights, math.prod(shape)).reshape(shape)
                    for weights in (None, counts)
                )
                sums = np.vstack(
                    [
                        in_set @ doc_freq,
                        (in_set * is_positive) @ doc_freq,
                        in_set @ total,
                    ]
                ).astype(np.int64)
                yield pa.record_batch(
                    [pa.repeat(rule.block, len(terms)), terms, *sums],
                    ["block", "term", *stat_cols],
                )

    membership_flags = (
        predicate.cast("int").alias(f"member_{n}")
        for n, predicate in enumerate(predicates)
    )
    partial_counts = examples.select(
        "clean", "sentiment", *membership_flags
    ).mapInArrow(
        compute_partial_counts,
        ", ".join(
            ["block string", "term string", *(f"{name} long" for name in stat_cols)]
        ),
    )
    return partial_counts.groupBy("block", "term").agg(
        *(expr(f"sum({name}) AS {name}") for name in stat_cols)
    )


def count_terms_per_slice(texts: DataFrame, rules: Sequence[NgramRange]) -> DataFrame:
    """Count terms within slices of about a megabyte of text, without a shuffle.

    Returns one row per slice and term: ``block``, ``term``, its ``occurrences`` in the slice, and their ``share`` of
    all occurrences of that block in the slice.
    """

    def compute_slice_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for clean in (
            batch["clean"][span]
            for batch in batches
            for span in slice_by_bytes(batch["clean"])
        ):
            for rule in rules:
                terms, _, columns, counts = count_terms(clean, rule)
                totals = np.bincount(columns, counts).astype(np.int64)
                columns = [
                    pa.repeat(rule.block, len(terms)),
                    terms,
                    totals,
                    totals / totals.sum(),
                ]
                yield pa.record_batch(
                    columns, ["block", "term", "occurrences", "share"]
                )

    return texts.select("clean").mapInArrow(
        compute_slice_counts,
        "block string, term string, occurrences long, share double",
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each ``word``, including one-letter words."""
    words_df = texts.select(explode(words(col("clean"))).alias("word"))
    return words_df.groupBy("word").agg(count("*").alias("occurrences"))
