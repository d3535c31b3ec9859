"""Tests that aggregating word contexts in bounded-size batches and buckets does not change the results."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit, xxhash64

from tests.comparing import collect_sorted_rows
from textvane.execution import create_small_df
from textvane.operators import word_vectors
from textvane.operators.word_vectors import VectorSettings, compute_context_weights


@pytest.fixture(scope="module")
def sentences(spark):
    rng = np.random.default_rng(0)
    rows = [([f"w{n}" for n in rng.zipf(1.5, rng.integers(15))],) for _ in range(300)]
    return create_small_df(spark, rows, "words array<string>")


def test_batch_size_does_not_change_context_weights(sentences, monkeypatch):
    expected = collect_sorted_rows(compute_context_weights(sentences, 4))
    monkeypatch.setattr(word_vectors, "_PAIRS_PER_LOT", 200)
    assert collect_sorted_rows(compute_context_weights(sentences, 4)) == expected


def test_partial_profiles_sum_to_full_projection(
    sentences, monkeypatch, many_partitions
):
    monkeypatch.setattr(word_vectors, "_PAIRS_PER_LOT", 200)
    settings = VectorSettings(size=5, window=4, projection=30)
    weights_df = compute_context_weights(sentences, settings.window)
    counts_df = (
        sentences.select(explode("words").alias("word"))
        .groupBy("word")
        .agg(count("*").alias("occurrences"))
    )
    profiles = word_vectors._project_word_profiles(weights_df, counts_df, settings)
    profiles = profiles.withColumn("key", xxhash64("word")).toArrow()

    expected = {key: np.zeros(30) for key in profiles["key"].to_pylist()}
    hash_cols = (xxhash64("context", lit(n), lit(settings.seed)) for n in range(3))
    for key, weight, *hashes in weights_df.select(
        "key", "weight", *hash_cols
    ).collect():
        for n, hash_value in enumerate(hashes):
            expected[key][10 * n + hash_value % 10] += np.copysign(
                weight**0.5, hash_value
            )
    actual = np.vstack(
        list(
            word_vectors._iter_normalized_blocks(
                profiles["profile"].combine_chunks(), 30
            )
        )
    )
    np.testing.assert_allclose(
        actual, [row / np.linalg.norm(row) for row in expected.values()], atol=1e-6
    )
    assert max(map(len, profiles["profile"])) > 1


def test_shuffles_are_released_before_computing_principal_axes(sentences, monkeypatch):
    calls = []
    original_main_axes = word_vectors._main_axes
    monkeypatch.setattr(
        word_vectors, "release_shuffles", lambda spark: calls.append("release")
    )
    monkeypatch.setattr(
        word_vectors,
        "_main_axes",
        lambda *args: calls.append("axes") or original_main_axes(*args),
    )
    vectors_df = word_vectors.learn_word_vectors(
        sentences, VectorSettings(size=5, window=4, projection=30)
    )
    assert calls == ["release", "axes"] and len(vectors_df.first().embedding) == 5


@pytest.mark.parametrize("n_common", [1, 20, 10_000])
def test_dictionary_encoding_common_words_preserves_weights(
    spark, sentences, monkeypatch, n_common
):
    sentences = sentences.union(
        create_small_df(spark, [(["echo"] * 5000,), ([],)], "words array<string>")
    )
    baseline_df = compute_context_weights(sentences, 4)
    expected = collect_sorted_rows(baseline_df)
    keys = [key for (key,) in baseline_df.select("key").distinct().collect()]
    assert (
        baseline_df.agg(F.max("weight")).first()[0]
        == sum(2 * (5 - gap) * (5000 - gap) for gap in range(1, 5))
        > 2**16
    )
    monkeypatch.setattr(word_vectors, "_PAIRS_PER_LOT", 2000)
    assert (
        collect_sorted_rows(compute_context_weights(sentences, 4, keys[:n_common]))
        == expected
    )


@pytest.mark.parametrize("window", [1, 4, 8])
@pytest.mark.parametrize(
    "lot", [[[]], [[7]], [[-3] * 12, [], [-3], [5, -3, 9, 5, 2**62]]]
)
def test_packed_cooccurrences_preserve_largest_keys_and_weights(window, lot):
    expected = Counter(
        {(keys[0], keys[0]): window + 1 for keys in lot if len(keys) == 1}
    )
    for keys in lot:
        for gap in range(1, window + 1):
            for low, high in map(sorted, zip(keys, keys[gap:])):
                expected[low, high] += (window + 1 - gap) * (2 if low == high else 1)
    keys, low, high, weights = word_vectors._compute_pair_weights(
        pa.array(lot, pa.list_(pa.int64())), window
    )
    assert dict(zip(zip(keys[low], keys[high]), weights)) == expected
