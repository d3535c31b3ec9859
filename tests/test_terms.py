"""Tests for tokenization, term counting and vocabulary selection."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests import brute_force
from tests.comparing import collect_sorted_rows
from textvane.errors import SettingsError, TrainingError
from textvane.execution import create_small_df
from textvane.functions.arrays import slice_by_bytes
from textvane.functions import term_matrix
from textvane.functions.ngrams import (
    BLOCKS,
    CHAR,
    CHARS_3_5,
    WORD,
    WORDS_1_2,
    NgramRange,
)
from textvane.functions.term_matrix import TermLookup, count_terms
from textvane.operators.term_features import FittedTerms, fit_term_features
from textvane.operators.terms import term_counts
from textvane.operators.vocabulary import CLASS_RATIO, TFIDF, TermBlock, Vocabularies

TEXTS = [
    "",
    "a",
    "ab",
    "cat",
    "not a good film",
    "a b c",
    "aaaa aaaa x aaaa",
    "i x am b c so so",
]
RULES = [
    NgramRange(block, low, high)
    for block in BLOCKS
    for low, high in ((1, 1), (1, 3), (2, 2), (3, 5), (5, 6))
]
WORD_UNIGRAMS = NgramRange(WORD, 1, 1)
FOUR_EXAMPLES = [
    (1, 1, "good good film"),
    (2, 1, "good film"),
    (3, 0, "bad film"),
    (4, 0, "bad plot"),
]

clean_texts = st.lists(st.text("abc", min_size=1, max_size=7), max_size=8).map(" ".join)


def create_examples_df(spark, rows):
    return create_small_df(spark, rows, "line_no long, sentiment int, clean string")


def collect_feature_matrix(features, examples):
    rows = (
        features.space.counted(examples).select("line_no", features.vectors()).collect()
    )
    return np.array(
        [vector.toArray() for _, vector in sorted(rows, key=lambda row: row[0])]
    )


def test_brute_force_ngram_counts_match_known_examples():
    assert brute_force.count_ngrams("not a good film", WORDS_1_2) == Counter(
        ["not", "good", "film", "not good", "good film"]
    )
    assert brute_force.count_ngrams("a ab", CHARS_3_5) == Counter(
        [" a ", " ab", "ab ", " ab "]
    )


@settings(deadline=None)
@given(st.lists(clean_texts, min_size=1, max_size=5), st.sampled_from(RULES))
def test_batch_counts_match_brute_force(texts, rule):
    terms, rows, columns, counts = count_terms(pa.array(texts), rule)
    actual = [Counter() for _ in texts]
    for row, term, count in zip(
        rows, terms.take(columns).to_pylist(), counts, strict=True
    ):
        actual[row][term] = count
    assert actual == [brute_force.count_ngrams(text, rule) for text in texts]


@settings(deadline=None)
@given(st.lists(clean_texts, min_size=1, max_size=20), st.integers(1, 40))
def test_slices_cover_batch_without_splitting_texts(texts, slice_bytes):
    chunks = [
        texts[batch_slice]
        for batch_slice in slice_by_bytes(pa.array(texts), slice_bytes)
    ]
    assert all(chunks) and [text for chunk in chunks for text in chunk] == texts


@pytest.mark.parametrize("rule", RULES, ids=str)
def test_spark_counts_match_brute_force(spark, rule):
    texts = create_small_df(spark, enumerate(TEXTS), "n int, clean string")
    expected = sorted(
        (n, rule.block, term, tf)
        for n, text in enumerate(TEXTS)
        for term, tf in brute_force.count_ngrams(text, rule).items()
    )
    assert collect_sorted_rows(term_counts(texts, [rule])) == expected
    assert (
        collect_sorted_rows(
            term_counts(texts, [NgramRange(rule.block, 1, 7)]).filter(
                col("term").rlike(rule.pattern)
            )
        )
        == expected
    )


def test_vocabulary_and_features_match_hand_computed_values(spark):
    examples = create_examples_df(spark, FOUR_EXAMPLES)
    vocabulary_df = Vocabularies(examples, [TermBlock(WORD_UNIGRAMS)]).table()
    assert collect_sorted_rows(
        vocabulary_df.select(
            "term", "df", "total", F.round("idf", 6), F.round("ratio", 6)
        )
    ) == [
        ("bad", 2, 2, 1.510826, -1.098612),
        ("film", 3, 3, 1.223144, 0.405465),
        ("good", 2, 3, 1.510826, 1.098612),
    ]
    expected = [
        [0, 0.431378, 0.902172],
        [0, 0.629228, 0.777221],
        [0.777221, 0.629228, 0],
        [1, 0, 0],
    ]
    np.testing.assert_allclose(
        collect_feature_matrix(
            fit_term_features(examples, [TermBlock(WORD_UNIGRAMS)]), examples
        ),
        expected,
        atol=1e-6,
    )


@pytest.mark.parametrize(
    ("weighting", "kept"), [(TFIDF, ["film", "good"]), (CLASS_RATIO, ["bad", "film"])]
)
def test_max_terms_keeps_most_frequent_terms_and_breaks_ties_alphabetically(
    spark, weighting, kept
):
    vocabulary_df = Vocabularies(
        create_examples_df(spark, FOUR_EXAMPLES),
        [TermBlock(WORD_UNIGRAMS, weighting, max_terms=2)],
    ).table()
    assert sorted(row.term for row in vocabulary_df.collect()) == kept


def test_shared_counts_produce_capped_features_per_training_set(spark, many_partitions):
    rng = np.random.default_rng(0)
    words = ["".join(rng.choice(list("abcd"), rng.integers(1, 6))) for _ in range(60)]
    texts = np.array(
        [" ".join(["the", *rng.choice(words, rng.integers(0, 15))]) for _ in range(80)]
    )
    labels = rng.integers(0, 2, len(texts))
    examples = create_examples_df(
        spark, zip(range(80), labels.tolist(), texts.tolist(), strict=True)
    )
    block_configs = [
        (
            TermBlock(WORDS_1_2, max_terms=30),
            TermBlock(NgramRange(CHAR, 3, 6), max_terms=70),
        ),
        (
            TermBlock(NgramRange(WORD, 2, 3), CLASS_RATIO, 25),
            TermBlock(NgramRange(CHAR, 5, 5), CLASS_RATIO),
        ),
    ]
    train_filters = [col("line_no") % 3 != 0, col("line_no") % 3 != 1]
    fitted = FittedTerms(
        Vocabularies(
            examples,
            [block for blocks in block_configs for block in blocks],
            train_filters,
        )
    )
    for set_no in range(2):
        train_mask = np.arange(80) % 3 != set_no
        for blocks in block_configs:
            _, expected = brute_force.build_term_features(
                texts[train_mask], labels[train_mask], texts, blocks
            )
            np.testing.assert_allclose(
                collect_feature_matrix(fitted.features(blocks, set_no), examples),
                expected,
                atol=1e-12,
            )


def test_block_without_terms_raises_unless_allowed(spark):
    examples = create_examples_df(spark, [(1, 1, "same one"), (2, 0, "same other")])
    with pytest.raises(TrainingError, match="no word term survives"):
        Vocabularies(examples, [TermBlock(WORDS_1_2)])
    assert (
        Vocabularies(examples, [TermBlock(WORDS_1_2)], allow_empty=True)
        .table()
        .isEmpty()
    )


def test_rejects_invalid_ngram_range_and_max_terms():
    for args in ((WORD, 0, 1), (CHAR, 4, 3), ("line", 1, 1)):
        with pytest.raises(SettingsError):
            NgramRange(*args)
    with pytest.raises(SettingsError):
        TermBlock(WORDS_1_2, max_terms=0)


def test_term_lookup_handles_hash_collisions(monkeypatch):
    vocabulary = pa.array(["a", "bb", "cc", "ddd"])
    query_terms = pa.array(["cc", "x", "ddd", "yy", "a", "zzzz", "bb"])
    assert TermLookup(vocabulary).places(query_terms).tolist() == [
        2,
        -1,
        3,
        -1,
        0,
        -1,
        1,
    ]
    monkeypatch.setattr(
        term_matrix, "_hashes", lambda terms: [len(term) for term in terms.to_pylist()]
    )
    assert TermLookup(vocabulary).places(query_terms).tolist() == [
        2,
        -1,
        3,
        -1,
        0,
        -1,
        1,
    ]
