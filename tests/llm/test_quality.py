"""Tests that quality rule counts are exact and that both quality models generalise to unseen documents.

The low-quality texts are synthetic.
"""

import unicodedata
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.ml.classification import GBTClassifier

from tests.comparing import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    create_labels_df,
    generate_prose,
    stored,
    with_conflicting_columns,
)
from textvane.execution import Scratch
from textvane.llm import queries
from textvane.llm.learning import Calibration
from textvane.llm.quality_rules import (
    NgramModel,
    apply_quality_rules,
    fit_ngram_quality,
    ngram_feature_vector,
)
from textvane.llm.quality_trees import (
    fit_quality_trees,
    flatten_trees,
    score_quality,
    statistics_vector,
)
from textvane.llm.text_statistics import compute_text_statistics
from textvane.llm.words import split_words

NEUTRAL_MODEL = NgramModel(np.zeros(4), 0.0, Calibration(np.ones(1), 0.0))


def generate_low_quality_text(seed):
    return (
        generate_prose(80, seed).replace(" ", " ~~ ")
        if len(str(seed)) % 2
        else generate_prose(80, seed).upper()
    )


@pytest.fixture(scope="module")
def training(spark):
    texts = (
        [generate_prose(80, f"good {n}") for n in range(60)]
        + [generate_low_quality_text("x" * n) for n in range(40)]
        + EDGE_CASE_TEXTS[:3]
    )
    return with_conflicting_columns(
        create_documents_df(spark, [EDGE_CASE_TEXTS[-1], *texts])
    ), create_labels_df(spark, [1] * 61 + [0] * 43)


def get_holdout_labels(data_dir):
    labels = stored(data_dir, "labels", "quality")
    return {
        doc_id: label
        for doc_id, label in labels.items()
        if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(n_words):
        return " ".join(f"w{i}" for i in range(n_words))

    texts = [
        make_text(49),
        make_text(50),
        f"{make_text(45)} {make_text(15)}",
        f"{make_text(44)} {make_text(16)}",
    ]
    result_df = apply_quality_rules(create_documents_df(spark, texts), NEUTRAL_MODEL)
    assert collect_sorted_rows(
        result_df.select("doc_id", "n_repeat_words", "base_failed", "kept", "tier")
    ) == [
        (0, 0, True, False, "rejected"),
        (1, 0, False, True, "medium"),
        (2, 30, False, True, "medium"),
        (3, 32, True, False, "rejected"),
    ]


def test_margins_from_hashes_match_margins_from_training_vectors(spark):
    model = NgramModel(
        np.random.default_rng(0).normal(size=256), 0.5, NEUTRAL_MODEL.calibration
    )
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS[:-1]])
    vectors = (
        create_documents_df(spark, EDGE_CASE_TEXTS[:-1])
        .select("doc_id", ngram_feature_vector(256))
        .orderBy("doc_id")
        .collect()
    )
    expected = [vector.dot(model.weights) + 0.5 for _, vector in vectors]
    np.testing.assert_allclose(model.margins(texts, split_words(texts)), expected)


def test_hashed_features_match_brute_force(spark):
    def hash_to_bucket(ngram):
        value = len(ngram)
        for unit in ngram:
            value = ((value ^ value >> 29) + unit) * 0x9E3779B97F4A7C15 % 2**64
        return value >> 56

    texts = [*EDGE_CASE_TEXTS[:-2], generate_low_quality_text(1)]
    for doc_id, vector in (
        create_documents_df(spark, texts)
        .select("doc_id", ngram_feature_vector(256))
        .collect()
    ):
        word_hashes = [
            xxhash.xxh3_64_intdigest(f"{word} ".encode())
            for word in brute_force.split_on_whitespace(texts[doc_id])
        ]
        code_points = list(map(ord, texts[doc_id] or ""))
        expected = np.zeros(256)
        for units, n in (
            (word_hashes, 1),
            (word_hashes, 2),
            (code_points, 2),
            (code_points, 4),
        ):
            for start in range(len(units) - n + 1):
                expected[hash_to_bucket(units[start : start + n])] += 1 / (
                    len(units) - n + 1
                )
        np.testing.assert_allclose(vector.toArray(), expected)


def test_document_statistics_match_brute_force():
    char_classes = ["\n", ".", ",", "!", "|", "Lu", "L", "N", "P", "S", ""]

    def compute_expected_statistics(text):
        words = brute_force.split_on_whitespace(text)
        n_lines = text.count("\n") + 1
        (n_words, n_chars, n_symbols, n_dup_lines, n_repeats), word_counts = (
            brute_force.quality_counts(text),
            Counter(words),
        )
        n_adjacent_repeats = sum(a == b for a, b in zip(words, words[1:]))
        n_singletons = list(word_counts.values()).count(1)
        raw_counts = (
            n_chars,
            n_symbols,
            n_repeats,
            max(word_counts.values(), default=0),
            n_singletons,
            n_adjacent_repeats,
        )
        class_counts = Counter(
            next(
                k
                for k in char_classes
                if c == k or unicodedata.category(c).startswith(k)
            )
            for c in text
        )
        max_word_bytes = max((len(word.encode()) for word in words), default=0)
        shape_features = (
            n_words,
            max_word_bytes,
            n_words / n_lines,
            n_dup_lines / n_lines,
        )
        return [
            *shape_features,
            *(n / max(n_words, 1) for n in raw_counts),
            *(class_counts[k] / max(len(text), 1) for k in char_classes),
        ]

    texts = [
        *EDGE_CASE_TEXTS[1:-1],
        generate_low_quality_text(1),
        generate_low_quality_text(10),
        "Yes, 12 | 3!",
    ]
    np.testing.assert_allclose(
        compute_text_statistics(pa.array(texts)),
        list(map(compute_expected_statistics, texts)),
    )


def test_score_of_exactly_one_half_is_predicted_positive(spark):
    docs = create_documents_df(spark, ["any"])
    assert collect_sorted_rows(
        score_quality(docs, fit_quality_trees(docs, create_labels_df(spark, [])))
    ) == [(0, 0.5, 1)]


def test_ngram_model_rejects_unseen_low_quality_text_and_handles_edge_cases(
    spark, training
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_low_quality_text("new")),
        (51, generate_low_quality_text("newer!")),
        (None, generate_prose(80, "new")),
        (3, "one"),
    ]
    result = collect_sorted_rows(
        apply_quality_rules(
            with_conflicting_columns(create_documents_df(spark, rows)),
            fit_ngram_quality(*training),
        )
    )
    assert len(result) == len(rows)
    assert {row[0]: row[1:6] for row in result} == {
        doc_id: brute_force.quality_counts(text) for doc_id, text in rows
    }
    assert [row[0] for row in result if row[7]] == [None, len(EDGE_CASE_TEXTS) - 1]


def test_rules_keep_high_quality_holdout_documents_with_calibrated_probabilities(
    spark, small_dir
):
    rows = collect_by_doc_id(queries.quality_rules(spark, small_dir))
    texts = stored(small_dir, "documents", "text")
    assert rows.keys() == texts.keys() and all(
        rows[doc_id][1:6] == brute_force.quality_counts(texts[doc_id])
        for doc_id in rows
    )
    labelled_rows = [
        (rows[doc_id], label)
        for doc_id, label in get_holdout_labels(small_dir).items()
        if not rows[doc_id].base_failed
    ]
    assert all(row.kept == label for row, label in labelled_rows) and not all(
        label for _, label in labelled_rows
    )
    assert (
        np.mean([(row.probability - label) ** 2 for row, label in labelled_rows]) < 0.02
    )


def test_flattened_tree_scores_match_mllib(spark):
    texts = [
        generate_low_quality_text("x" * n) if n % 3 else generate_prose(5 * n, n)
        for n in range(90)
    ]
    docs = create_documents_df(spark, texts)
    examples = docs.select(
        "doc_id",
        (docs.doc_id % 5 % 2).alias("label"),
        statistics_vector().alias("features"),
    )
    examples = spark.createDataFrame(examples.collect()).coalesce(1)
    model = GBTClassifier(maxIter=4, maxDepth=3).fit(examples)
    with Scratch(spark, "test") as scratch:
        scored = collect_by_doc_id(
            score_quality(docs, flatten_trees(spark, model, scratch))
        )
    for row in model.transform(examples).collect():
        assert scored[row.doc_id].score == pytest.approx(row.probability[1])


def test_trees_reject_unseen_low_quality_text_and_handle_edge_cases(spark, training):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_low_quality_text("new")),
        (51, generate_low_quality_text("newer!")),
        (None, generate_prose(80, "new")),
        (3, "one"),
    ]
    scored = score_quality(
        with_conflicting_columns(create_documents_df(spark, rows)),
        fit_quality_trees(*training, n_trees=4),
    )
    scored = collect_sorted_rows(scored)
    assert len(scored) == len(rows) and all(0 <= score <= 1 for _, score, _ in scored)
    predicted = {doc_id: predicted for doc_id, _, predicted in scored}
    assert [predicted[doc_id] for doc_id in (0, 1, 50, 51, None)] == [0, 0, 0, 0, 1]


def test_trees_classify_holdout_documents_accurately(spark, small_dir):
    rows = collect_by_doc_id(queries.quality_classifier(spark, small_dir))
    labels = get_holdout_labels(small_dir)
    assert rows.keys() == stored(small_dir, "documents", "text").keys() and all(
        rows[doc_id].held_out for doc_id in labels
    )
    assert (
        np.mean([rows[doc_id].predicted == label for doc_id, label in labels.items()])
        > 0.97
    )


def test_single_class_returns_base_rate_and_empty_input_returns_no_rows(spark):
    docs = create_documents_df(spark, [generate_prose(60, 0), generate_prose(60, 1)])
    positive_labels = create_labels_df(spark, [1, 1])
    assert collect_sorted_rows(
        score_quality(docs, fit_quality_trees(docs, positive_labels))
    )[0] == (0, pytest.approx(0.75), 1)
    assert apply_quality_rules(
        docs, fit_ngram_quality(docs, positive_labels)
    ).first().probability == pytest.approx(0.75)
    empty_df = create_documents_df(spark, [])
    assert (
        score_quality(empty_df, fit_quality_trees(empty_df, positive_labels)).collect()
        == []
    )
    assert (
        apply_quality_rules(
            empty_df, fit_ngram_quality(empty_df, positive_labels)
        ).collect()
        == []
    )
