"""Tests for the solver that keeps weights in a DataFrame, using artificially small partitions and shards."""

import numpy as np

from tests.comparing import collect_column
from textvane.functions.ngrams import WORDS_1_2
from textvane.operators import table_solver
from textvane.operators.linear import Learner
from textvane.operators.term_tables import JoinedTerms, TermTable, with_term_lists
from textvane.operators.vocabulary import TermBlock, Vocabularies
from textvane.queries.inputs import load_clean_examples


def test_weights_are_independent_of_partitioning_and_sharding(
    spark, tiny_dir, monkeypatch
):
    examples_df = load_clean_examples(spark, tiny_dir)
    blocks = [TermBlock(WORDS_1_2)]
    table = JoinedTerms(Vocabularies(examples_df, blocks)).features(blocks)
    fit_args = (
        Learner(penalty=1e-6, max_iter=4),
        with_term_lists(examples_df, [table]),
        examples_df.count(),
        table,
        0,
    )
    baseline_model = table_solver.fit_table_model(*fit_args)
    monkeypatch.setattr(
        table_solver, "_ENTRIES_PER_PART", table.n_entries(fit_args[2]) // 2
    )
    partitioned_model = table_solver.fit_table_model(*fit_args)
    weights = [
        np.append(
            collect_column(model.features.terms, "index", "weight"), model.intercept
        )
        for model in (partitioned_model, baseline_model)
    ]
    assert len(weights[0]) == table.size + 1 and np.abs(weights[0]).max() > 0.1
    np.testing.assert_allclose(*weights, atol=1e-8)


def test_millions_of_weights_are_not_collected_to_driver_by_default(spark, monkeypatch):
    monkeypatch.delattr(Learner, "solve")
    table = TermTable(
        [WORDS_1_2],
        "tfidf",
        spark.range(2_100_000).selectExpr("id AS index", "1D AS factor", "1 AS df"),
    )
    term_lists_expr = f"struct(array(id * 2099999) AS indices, array(1D) AS vals) AS {table.lists_column}"
    examples_df = spark.range(2).selectExpr(
        "id AS line_no", "int(id) AS sentiment", term_lists_expr
    )
    model = table_solver.fit_table_model(
        Learner(max_iter=1, stop_early=True), examples_df, 2, table
    )
    signs_df = model.features.terms.filter("weight != 0").selectExpr(
        "index", "sign(weight)"
    )
    assert (
        sorted(map(tuple, signs_df.collect())) == [(0, -1), (2_099_999, 1)]
        and model.features.size == table.size
    )
