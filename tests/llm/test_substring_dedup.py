"""Tests that substring deduplication is exact regardless of partitioning."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from textvane.llm import queries, queries_sql
from textvane.llm.substring_dedup import remove_repeated_passages
from textvane.llm.super_kmers import WindowConfig
from textvane.llm.words import split_words

NO_HOT_HASHES = np.zeros(0, np.uint64)


def expected_rows(texts, window_size):
    deduplicated = brute_force.remove_repeated_spans(texts, window_size)
    word_counts = {
        doc_id: len(brute_force.split_on_whitespace(text))
        for doc_id, text in texts.items()
    }
    return [
        (doc_id, " ".join(words), word_counts[doc_id], word_counts[doc_id] - len(words))
        for doc_id, words in deduplicated.items()
    ]


def test_keeps_first_occurrence_and_matches_windows_against_original_input(spark):
    texts = {7: "x a b c d y", -1: "a\tb  c", 9: "c d y z", 8: "p p p p q", 3: "A b c"}
    assert collect_sorted_rows(
        remove_repeated_passages(create_documents_df(spark, texts), window=3)
    ) == [
        (-1, "a b c", 3, 0),
        (3, "A b c", 3, 0),
        (7, "x d y", 6, 3),
        (8, "p q", 5, 3),
        (9, "z", 4, 3),
    ]


@pytest.mark.parametrize(
    ("window", "options"),
    [(20, {}), (20, {"bucket_bytes": 3000, "fan_out": 4}), (9, {"phrase": 1}), (1, {})],
)
def test_duplicate_documents_and_frequent_passage_match_brute_force(
    spark, window, options
):
    rng = random.Random(0)
    passage = generate_prose(30, "common")
    texts = [
        f"{generate_prose(15, n)} {passage} {generate_prose(15, -n - 0.5)}"
        for n in range(150)
    ] + [generate_prose(60, "copied")] * 100
    texts += [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(200)]
    texts = dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    deduplicated_df = remove_repeated_passages(
        create_documents_df(spark, texts).repartition(3), window, **options
    )
    assert collect_sorted_rows(deduplicated_df) == expected_rows(texts, window)


def test_runs_cover_each_window_once_and_hot_minimisers_are_spread_across_keys():
    config = WindowConfig(20, 4)
    words = split_words(
        pa.array(
            [
                f"{generate_prose(40, n)} {generate_prose(25, 'common')} {generate_prose(40, -n - 0.5)}"
                for n in range(200)
            ]
        )
    )
    keys, _, n_windows = config.find_runs(words, NO_HOT_HASHES)
    assert n_windows.sum() == 200 * 86 and n_windows.mean() > 7

    def get_max_distinct_runs_per_key(hot_hashes):
        keys, starts, n_windows = config.find_runs(words, hot_hashes)
        distinct_runs = set(
            zip(keys.tolist(), words.phrases(starts, starts + n_windows + 19))
        )
        return np.unique([str(key) for key, _ in distinct_runs], return_counts=True)[
            1
        ].max()

    values, counts = np.unique(keys, return_counts=True)
    assert (
        get_max_distinct_runs_per_key(NO_HOT_HASHES) > 100
        and get_max_distinct_runs_per_key(values[counts > 10]) <= 10
    )


def test_edge_case_rows_match_brute_force(spark):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1][-500:]]))
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*texts.items(), (10, EDGE_CASE_TEXTS[10]), (3, "two"), (None, "x")]
        )
    )
    assert collect_sorted_rows(remove_repeated_passages(docs)) == expected_rows(
        texts, 20
    )


def test_removes_nothing_when_input_has_no_windows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
    assert collect_sorted_rows(
        remove_repeated_passages(create_documents_df(spark, [None]))
    ) == [(0, "", 0, 0)]


def test_query_matches_reference_sql(spark, tiny_dir):
    assert_matches_sql(
        queries.substring_dedup(spark, tiny_dir), tiny_dir, queries_sql.SUBSTRING_DEDUP
    )
