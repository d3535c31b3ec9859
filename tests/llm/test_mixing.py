"""Tests for source mixing, which meets target sizes through integer replication plus seeded Bernoulli sampling."""

import math
from collections import Counter

import pytest

from tests.comparing import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    stored,
    with_conflicting_columns,
)
from textvane.errors import SettingsError
from textvane.llm import queries
from textvane.llm.mixing import Mixture, mix_sources, plan_mix


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    docs = create_documents_df(
        spark, ["w " * size for size in (10, 20, 100, 70)], ["B", "a", "é", None]
    )
    plan_df = plan_mix(docs, queries.SOURCE_MIXTURE).select(
        "doc_id", "source_size", "target"
    )
    assert collect_sorted_rows(plan_df) == [
        (0, 10, 20),
        (1, 20, 40),
        (2, 100, 100),
        (3, 70, 140),
    ]


def test_extra_copy_probability_equals_fractional_rate(spark):
    docs = create_documents_df(spark, ["w"] * 6000, ["hot", "hot", "cold"])
    mixture = Mixture({"hot": 1, "cold": 5})
    copies = Counter(
        map(tuple, plan_mix(docs, mixture).select("source", "copies").collect())
    )
    assert copies == pytest.approx(
        {("hot", 0): 3000, ("hot", 1): 1000, ("cold", 2): 1000, ("cold", 3): 1000},
        abs=100,
    )
    assert collect_sorted_rows(
        plan_mix(docs.repartition(7), mixture)
    ) == collect_sorted_rows(plan_mix(docs, mixture))


def test_query_samples_small_sources_without_length_bias(spark, tmp_path):
    sources = [f"s{n // 4:04d}" for n in range(12_000)]
    create_documents_df(
        spark, ["w " * 40, "w", "w", "w"] * 3000, sources
    ).write.parquet(f"{tmp_path}/documents.parquet")
    sampled_df = queries.source_mixing(spark, str(tmp_path)).filter(
        "rate != floor(rate)"
    )
    mean_copies = sampled_df.groupBy("rate", "size").avg("copies").collect()
    assert len(mean_copies) == 4 and all(
        mean == pytest.approx(rate, abs=0.05) for rate, _, mean in mean_copies
    )


def test_mix_matches_plan_for_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id"), (None, None)]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows, ["wordless", *["a", None, "b"] * 5])
    )
    plan_rows = plan_mix(docs, queries.SOURCE_MIXTURE).collect()
    mixed = mix_sources(docs, queries.SOURCE_MIXTURE)
    assert Counter((row.doc_id, row.size) for row in plan_rows) == Counter(
        (doc_id, len(brute_force.split_on_whitespace(text))) for doc_id, text in rows
    )
    assert [
        (row.target, row.copies) for row in plan_rows if row.source == "wordless"
    ] == [(0, 0)]
    expected = Counter(
        (row.doc_id, row.source) for row in plan_rows for _ in range(row.copies)
    )
    assert (
        mixed.dtypes == docs.dtypes
        and Counter(map(tuple, mixed.select("doc_id", "source").collect())) == expected
    )


def test_drops_unlisted_sources_and_caps_copies_at_max_rate(spark):
    docs = create_documents_df(spark, ["a b", "c"], ["named", "other"])
    assert (
        collect_sorted_rows(
            mix_sources(docs, Mixture({"named": 1}, budget=50, max_rate=3)).select(
                "doc_id"
            )
        )
        == [(0,)] * 3
    )


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert (
        mix_sources(create_documents_df(spark, []), queries.SOURCE_MIXTURE).collect()
        == []
    )
    for weights in ([], [0], [2, -1], [math.nan]):
        with pytest.raises(SettingsError):
            Mixture(weights)


def test_sampled_source_sizes_are_within_tolerance_of_targets(spark, small_dir):
    texts, sources = (
        stored(small_dir, "documents", column) for column in ("text", "source")
    )
    rows = queries.source_mixing(spark, small_dir).collect()
    sizes = Counter()
    sampled = Counter()
    variances = Counter()
    for row in rows:
        assert row.size == len(brute_force.split_on_whitespace(texts[row.doc_id]))
        assert (
            row.taken
            in (row.size * math.floor(row.rate), row.size * math.ceil(row.rate))
            and row.rate <= 2
        )
        sizes[sources[row.doc_id]] += row.size
        sampled[sources[row.doc_id]] += row.taken
        variances[sources[row.doc_id]] += (
            row.size**2 * (row.rate % 1) * (1 - row.rate % 1)
        )
    targets = brute_force.compute_mix_targets(sizes, (5, 2, 1), 1.5, 2)
    assert len(rows) == len(texts) and {
        row.source: row.target for row in rows
    } == pytest.approx(targets)
    for source, target in targets.items():
        assert (
            abs(sampled[source] - target) <= 3.5 * math.sqrt(variances[source]) + 1e-6
        )
