"""Tests for training, storing, mean pooling and standardizing word vectors."""

from collections import Counter
from dataclasses import replace
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tests.brute_force import rank_correlation
from tests.comparing import (
    assert_matches_sql,
    collect_column,
    collect_sorted_rows,
    query_rows,
)
from textvane.errors import InputError, TrainingError
from textvane.execution import create_small_df
from textvane.operators.corpus import clean_reviews
from textvane.operators.dense_features import fit_scalings
from textvane.operators.pooling import WordVectors
from textvane.operators.word_vectors import (
    CONTEXT_COUNTS,
    SKIP_GRAM,
    VectorSettings,
    compute_context_weights,
    learn_word_vectors,
)
from textvane.plans.settings import JobSettings
from textvane.plans.training import train_bases
from textvane.queries import inputs, text_sql, vectors, vectors_sql
from textvane.sources.tables import read_table
from textvane.sources.vector_store import load_or_train_word_vectors

SMALL_SETTINGS = VectorSettings(size=4, epochs=1, projection=63)


def pairwise_cosines(matrix):
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return (normalized @ normalized.T)[np.triu_indices(len(normalized), 1)]


def create_sentences_df(spark, sentences):
    return create_small_df(
        spark, ((sentence.split(),) for sentence in sentences), "words array<string>"
    )


def test_words_in_similar_contexts_have_similar_vectors(spark, small_dir):
    sentences = [words for *_, words in query_rows(small_dir, text_sql.SENTENCE_CORPUS)]
    counts = Counter(word for words in sentences for word in words)
    rows_by_word = {
        row.word: row for row in vectors.train_word_vectors(spark, small_dir).collect()
    }
    assert {word: row.occurrences for word, row in rows_by_word.items()} == {
        word: n for word, n in counts.items() if n >= 2
    }

    ranks = {
        word: rank
        for rank, word in enumerate(
            sorted(rows_by_word, key=lambda word: (-counts[word], word))
        )
    }
    embeddings = np.array([rows_by_word[word].embedding for word in ranks])
    assert (
        embeddings.shape[1] == 200
        and np.isfinite(embeddings).all()
        and embeddings.any(axis=1).all()
    )
    cooccurrences = np.zeros((200, len(ranks)))
    for words in sentences:
        for pos, word in enumerate(words):
            if ranks.get(word, 200) < 200:
                context_words = (
                    words[max(pos - 10, 0) : pos] + words[pos + 1 : pos + 11]
                )
                np.add.at(
                    cooccurrences[ranks[word]],
                    [ranks[other] for other in context_words if other in ranks],
                    1,
                )
    assert (
        rank_correlation(
            pairwise_cosines(embeddings[:200]), pairwise_cosines(cooccurrences)
        )
        > 0.7
    )


def test_context_weights_decay_with_distance_and_stop_at_sentence_boundaries(spark):
    sentences = create_sentences_df(
        spark, ["a b c d", "a b", "alone", "alone", "once"]
    ).repartition(3)
    word_by_hash = dict(
        sentences.selectExpr("explode(words) AS word")
        .selectExpr("xxhash64(word)", "word")
        .collect()
    )
    weights = {
        (word_by_hash[key], word_by_hash[context_key]): weight
        for key, context_key, weight in compute_context_weights(sentences, 2).collect()
    }
    assert {
        pair: weight
        for pair, weight in weights.items()
        if pair[0] in ("a", "b", "alone")
    } == {
        ("a", "b"): 4,
        ("a", "c"): 1,
        ("b", "a"): 4,
        ("b", "c"): 2,
        ("b", "d"): 1,
        ("alone", "alone"): 6,
    }


@pytest.mark.parametrize("window", [1, 4])
def test_context_weights_match_brute_force(spark, window):
    rng = np.random.default_rng(window)
    texts = [" ".join(rng.choice(list("abcde"), length % 9)) for length in range(60)]
    expected = Counter()
    for words in map(str.split, texts):
        for (pos, word), (context_pos, context_word) in product(
            enumerate(words), repeat=2
        ):
            if 0 < abs(context_pos - pos) <= window or len(words) == 1:
                expected[word, context_word] += window + 1 - abs(context_pos - pos)
    sentences = create_sentences_df(spark, texts)
    word_by_hash = dict(
        sentences.selectExpr("explode(words) AS word")
        .selectExpr("xxhash64(word)", "word")
        .collect()
    )
    actual = compute_context_weights(sentences, window).collect()
    assert sorted(
        ((word_by_hash[key], word_by_hash[context_key]), weight)
        for key, context_key, weight in actual
    ) == sorted(expected.items())


def test_word_groups_stay_separated_with_large_context_vocabulary(spark):
    sentences = spark.range(4 * 30_000).selectExpr(
        "array('left' || id % 4, 'context' || id, 'right' || id % 4) AS words"
    )

    def train_embeddings(n_partitions):
        vectors_df = learn_word_vectors(
            sentences.repartition(n_partitions), VectorSettings(size=8, window=1)
        )
        return np.array(
            [embedding for _, _, embedding in collect_sorted_rows(vectors_df)]
        )

    same_group = pairwise_cosines(np.tile(np.eye(4), (2, 1)))
    np.testing.assert_allclose(
        pairwise_cosines(train_embeddings(8)), same_group, atol=0.12
    )
    np.testing.assert_allclose(
        pairwise_cosines(train_embeddings(3)),
        pairwise_cosines(train_embeddings(8)),
        atol=1e-4,
    )


@pytest.mark.parametrize("method", [CONTEXT_COUNTS, SKIP_GRAM])
def test_synonyms_have_highest_cosine_similarity(spark, method):
    sentences = [f"what a {word} film it was" for word in ("great", "superb")]
    sentences += [f"my {word} barks at night" for word in ("dog", "hound")]
    settings = VectorSettings(size=6, window=2, epochs=3, method=method, workers=1)
    embeddings = dict(
        learn_word_vectors(create_sentences_df(spark, sentences * 100), settings)
        .select("word", "embedding")
        .collect()
    )
    first_pair, *cross_pairs, second_pair = pairwise_cosines(
        np.array([embeddings[word] for word in ("great", "superb", "dog", "hound")])
    )
    assert min(first_pair, second_pair) > max(cross_pairs) + 0.2


def test_corpus_without_repeated_words_raises(spark):
    with pytest.raises(TrainingError, match="no word occurs often enough"):
        learn_word_vectors(
            create_sentences_df(spark, ["all words differ"]), SMALL_SETTINGS
        )


def test_store_returns_cached_vectors_for_repeated_request(spark, awkward_dir):
    rows = collect_sorted_rows(vectors.word_vector_store(spark, awkward_dir))
    first, second, third = (
        {row[1]: row[4] for row in rows if row[0] == request} for request in (1, 2, 3)
    )
    assert {(row[0], row[2], row[3]) for row in rows} == {
        (1, False, 200),
        (2, False, 50),
        (3, True, 200),
    }
    assert first == third
    counts = Counter(
        word
        for *_, words in query_rows(awkward_dir, text_sql.SENTENCE_CORPUS)
        for word in words
    )
    assert set(second) == {word for word, count in counts.items() if count >= 5}


def test_store_reuses_only_published_entries_with_same_corpus_and_settings(
    spark, tmp_path
):
    reviews = create_small_df(
        spark, [("good film. good plot",), ("bad film",)], "review string"
    )

    def is_cache_hit(df, settings=SMALL_SETTINGS):
        return load_or_train_word_vectors(df, settings, str(tmp_path)).reused

    assert not is_cache_hit(reviews)
    (marker,) = Path(tmp_path).glob("*/_published/0*/0*")
    marker.unlink()
    assert not is_cache_hit(reviews)
    assert is_cache_hit(reviews.orderBy("review").repartition(3))
    assert not is_cache_hit(reviews.union(reviews))
    assert not is_cache_hit(reviews, replace(SMALL_SETTINGS, seed=1))


def test_mean_pooling_counts_repeats_and_skips_unknown_words(spark):
    vectors_df = create_small_df(
        spark,
        [("good", [3.0, 0.0]), ("film", [0.0, 3.0])],
        "word string, embedding array<float>",
    )
    texts = create_small_df(
        spark,
        enumerate(["good good film zzz", "zzz", ""]),
        "line_no long, clean string",
    )
    assert collect_sorted_rows(WordVectors(vectors_df).pooled(texts).drop("clean")) == [
        (0, 3, [2, 1]),
        (1, 0, [0, 0]),
        (2, 0, [0, 0]),
    ]
    with pytest.raises(InputError):
        WordVectors(
            vectors_df.withColumn(
                "embedding", expr("IF(word = 'good', array(1F), embedding)")
            )
        )


def test_mean_pooling_is_unchanged_when_vectors_exceed_broadcast_limit(
    spark, awkward_dir
):
    mostly_joined = WordVectors(
        read_table(spark, awkward_dir, "word_vectors"), max_shared_values=200 * 100
    )
    pooled = mostly_joined.pooled(
        clean_reviews(inputs.load_labeled_and_test(spark, awkward_dir)),
        ["corpus", "line_no"],
    )
    assert_matches_sql(
        pooled.select("corpus", "line_no", "n_known", "features"),
        awkward_dir,
        vectors_sql.MEAN_POOL,
    )


def test_model_scores_are_unchanged_when_rare_words_are_joined(
    spark, awkward_dir, tmp_path
):
    vectors_df = load_or_train_word_vectors(
        inputs.load_all_reviews(spark, awkward_dir), SMALL_SETTINGS, str(tmp_path)
    ).table
    examples = inputs.load_clean_examples(spark, awkward_dir)
    test_df = clean_reviews(inputs.reviews(spark, awkward_dir, "test"))

    def train_and_score(word_vectors):
        training = train_bases(examples, JobSettings().bases(), vectors=word_vectors)
        return collect_column(
            training.inputs.scores(test_df, training.models), "line_no", "w2v"
        )

    np.testing.assert_allclose(
        train_and_score(WordVectors(vectors_df, max_shared_values=200)),
        train_and_score(WordVectors(vectors_df)),
    )


def test_constant_dimension_is_centered_but_not_scaled(spark):
    df = create_small_df(
        spark, [([0.0, 0.1],), ([2.0, 0.1],)] * 3, "features array<double>"
    )
    (scaling,) = fit_scalings(df)
    scaled_df = df.select(scaling.apply(col("features"))).distinct()
    assert collect_sorted_rows(scaled_df) == [
        ([pytest.approx(-1), 0],),
        ([pytest.approx(1), 0],),
    ]
