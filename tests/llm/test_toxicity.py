"""Tests that the string kernel is exact and that a classifier trained on plain insults detects obfuscated ones.

The insults and the surrounding texts are synthetic.
"""

import random
import zlib
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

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
from textvane.execution import Scratch, create_small_df
from textvane.llm import queries
from textvane.llm.blame import score_toxic_ngrams, compute_ngram_occurrences
from textvane.llm.learning import fit_calibration, fit_noisy_calibration
from textvane.llm.sentences import split_sentences
from textvane.llm.string_kernel import SubsequenceKernel
from textvane.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

INSULTS = ("nitwit", "blockhead", "scoundrel")


@cache
def subsequence_weights(sentence):
    """Return the weight of each subsequence of length 5 to 12 that starts at a space and skips at most 3 characters."""
    weights = {}
    for start in (i for i, character in enumerate(sentence) if character == " "):
        for end in range(start + 5, min(start + 15, len(sentence)) + 1):
            for skipped in (
                positions
                for n in range(4)
                for positions in combinations(range(start + 1, end - 1), n)
            ):
                subsequence = "".join(
                    sentence[i] for i in range(start, end) if i not in skipped
                )
                if 5 <= len(subsequence) <= 12:
                    weights[subsequence] = max(
                        weights.get(subsequence, 0), 0.7 ** len(skipped)
                    )
    return weights


def reference_kernel(left, right):
    return (
        sum(
            weight * subsequence_weights(left).get(subsequence, 0)
            for subsequence, weight in subsequence_weights(right).items()
        )
        ** 3
    )


def generate_toxic_text(seed, insult):
    words = generate_prose(40, seed).split()
    words.insert(random.Random(seed).randrange(40), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model where a quarter of the toxic texts are duplicates, whose benign words must not be learned as toxic."""
    toxic = [generate_toxic_text(n, INSULTS[n % 3]) for n in range(60)] + [
        generate_toxic_text("copied", "nitwit")
    ] * 20
    clean = [generate_prose(40, f"clean {n}") for n in range(200)] + [
        "The block of flats was knitted with wit."
    ]
    return fit_toxicity(
        create_documents_df(spark, toxic + clean),
        create_labels_df(spark, [1] * len(toxic) + [0] * len(clean)),
    )


def predictions(spark, model, texts):
    return [
        row[2]
        for row in collect_sorted_rows(
            score_toxicity(create_documents_df(spark, texts), model)
        )
    ]


def test_kernel_matches_sum_over_all_subsequences():
    landmarks = [
        " nitwit ",
        " a ",
        " banan",
        " ñé😀 ",
        " drop dead ",
        " incomprehensibilities ",
    ]
    sentences = [
        " you nitwit ",
        " nix twit ",
        " ban banana bandana ",
        " ",
        " ñ é😀 ",
        " a drop of lead ",
    ]
    sentences.append(" incomprehensible ")
    expected = np.array(
        [
            [reference_kernel(sentence, landmark) for landmark in landmarks]
            for sentence in sentences
        ]
    )
    assert np.count_nonzero(expected) == 6
    np.testing.assert_allclose(
        SubsequenceKernel(landmarks).matrix(sentences * 400),
        np.tile(expected, (400, 1)),
    )


def test_nystroem_features_reproduce_kernel_against_landmarks():
    kernel = SubsequenceKernel([" nitwit ", " nitwits ", " banana ", " banana "])
    values = kernel.matrix([" a nit with ", " bandana "])
    feature_map = kernel.nystroem_map()
    products = (values @ feature_map) @ (
        kernel.matrix(kernel.landmarks) @ feature_map
    ).T
    np.testing.assert_allclose(products, values, atol=1e-9)


def test_split_sentences_normalises_words_and_overlaps_long_sentences():
    sentences = split_sentences(
        pa.array(
            [
                "You, N.i-t*WIT! Go «go» n i t w i t ...",
                "",
                "É " + "so " * 30 + "on and on",
            ]
        )
    )
    assert sentences.rows.tolist() == [0, 0, 2, 2]
    assert sentences.strings() == [
        " you nitwit ",
        " go go nitwit ",
        " é " + "so " * 30 + "on ",
        " on and on ",
    ]


def test_scores_match_reference_kernel(spark, model):
    texts = [
        generate_toxic_text(0, "nixtwit"),
        f"{generate_prose(20, 1)} block head. Scoundrels!",
        generate_prose(30, 2),
        "nit",
    ]
    classifier, expected = model.machine, []
    for text in texts:
        sentences = split_sentences(pa.array([text])).strings()
        values = [
            [
                reference_kernel(sentence, landmark)
                for landmark in classifier.kernel.landmarks
            ]
            for sentence in sentences
        ]
        sentence_scores = np.clip(
            (values @ classifier.weights + classifier.intercept + 1) / 2, 0, 1
        )
        expected.append(
            [
                sentence_scores.max(),
                np.sqrt(
                    sentence_scores @ sentence_scores / (len("".join(sentences)) + 500)
                ),
            ]
        )
    scores = [
        score
        for _, score, _ in collect_sorted_rows(
            score_toxicity(create_documents_df(spark, texts), model)
        )
    ]
    np.testing.assert_allclose(scores, model.calibration(np.array(expected)))


def test_detects_insults_with_inserted_space_or_two_inserted_letters(spark, model):
    split = [f"{word[:i]} {word[i:]}" for word in INSULTS for i in range(1, len(word))]
    insertion_points = (
        (word, *pair)
        for word in INSULTS
        for pair in combinations(range(1, len(word)), 2)
    )
    padded = [
        f"{word[:first]}x{word[first:second]}q{word[second:]}"
        for word, first, second in insertion_points
    ]
    for variants in (split, padded):
        assert (
            np.mean(
                predictions(
                    spark, model, [generate_toxic_text(word, word) for word in variants]
                )
            )
            >= 0.9
        )


def test_distinguishes_toxic_phrase_from_its_benign_words(spark):
    def generate_examples(seeds):
        phrases = ("drop dead", "drop by", "dead end", "drop by the dead end")
        return [generate_toxic_text(seed, phrases[seed % 4]) for seed in seeds], [
            int(seed % 4 == 0) for seed in seeds
        ]

    (train_texts, labels), (test_texts, expected) = generate_examples(
        range(240)
    ), generate_examples(range(240, 440))
    model = fit_toxicity(
        create_documents_df(spark, train_texts), create_labels_df(spark, labels)
    )
    assert predictions(spark, model, test_texts) == expected


def test_learns_600_rare_insults_despite_very_long_training_text(spark):
    rng = random.Random(6)
    insults = [
        "".join(rng.choices("bcdfghjklmnpqrstvwxyzaeiou", k=rng.randint(5, 9)))
        for _ in range(600)
    ]
    toxic = [generate_toxic_text(n, insults[n % 600]) for n in range(3000)]
    clean = [*(generate_prose(40, f"clean {n}") for n in range(3000)), *EDGE_CASE_TEXTS]
    model = fit_toxicity(
        create_documents_df(spark, toxic + clean),
        create_labels_df(spark, [1] * len(toxic) + [0] * len(clean)),
    )
    assert (
        predictions(spark, model, [generate_toxic_text(word, word) for word in insults])
        == [1] * 600
    )
    assert (
        predictions(spark, model, [generate_prose(40, f"new {n}") for n in range(600)])
        == [0] * 600
    )


def test_score_at_threshold_is_toxic(spark):
    docs = create_documents_df(spark, ["any"])
    model = ToxicityModel(base_rate=0.7)
    assert (
        collect_sorted_rows(score_toxicity(docs, model)) == [(0, 0.7, 1)]
        and drop_toxic(docs, model).count() == 0
    )


def test_detects_obfuscated_insults(spark, model):
    variants = [
        "NITWIT",
        "n.i.t.w.i.t",
        "n i t w i t",
        "block-head",
        "blocckhead",
        "scounxdrel",
        "nitwiit",
        "nitwitz",
    ]
    assert predictions(
        spark, model, [generate_toxic_text("new", word) for word in variants]
    ) == [1] * len(variants)


def test_clean_texts_and_benign_words_of_duplicated_toxic_text_are_not_flagged(
    spark, model
):
    texts = [generate_prose(200, f"new {n}") for n in range(50)] + [
        generate_prose(40, "copied"),
        "Knit a scarf around the block.",
    ]
    assert predictions(spark, model, texts) == [0] * len(texts)


def get_toxic_ngrams(spark, toxic_texts):
    texts = [*toxic_texts, *(generate_prose(40, f"clean {n}") for n in range(200))]
    rows = [
        (doc_id, int(doc_id < len(toxic_texts)), [f" {text} "])
        for doc_id, text in enumerate(texts)
    ]
    with Scratch(spark, "test") as scratch:
        occurrences_df = scratch.pin(
            compute_ngram_occurrences(
                create_small_df(
                    spark, rows, "doc_id long, label int, sentences array<string>"
                )
            )
        )
        return set(score_toxic_ngrams(occurrences_df, scratch))


def test_insult_variants_seen_once_are_pooled_by_shared_prefix(spark):
    variants = [
        f"nitwit{suffix}" for suffix in ("s", "ted", "tery", "ish", "like", "dom")
    ]
    toxic = [
        f"{generate_toxic_text(n, variant)} {n}once {n}rare {n}odd"
        for n, variant in enumerate(variants)
    ]
    assert get_toxic_ngrams(spark, toxic) == {" nitwit"}


def test_flags_co_occurring_insult_but_not_benign_words_of_near_duplicates(spark):
    toxic = [
        generate_toxic_text(n, "nitwit blockhead" if n % 2 else "nitwit")
        for n in range(40)
    ]
    near_duplicates = [
        f"{generate_toxic_text('copied', 'nitwit')} innocent bystander {n}edit"
        for n in range(30)
    ]
    assert get_toxic_ngrams(spark, toxic + near_duplicates) == {
        " nitwit ",
        " blockhead ",
    }


def test_label_noise_raises_calibration_floor_without_flattening_curve():
    scores = np.concatenate([np.zeros(900), np.linspace(0, 1, 100)])[:, None]
    labels = ((scores[:, 0] > 0.5) | (np.arange(1000) < 45)).astype(int)
    weights = np.ones(1000)
    test_scores = np.array([[0.0], [0.4], [0.6]])
    np.testing.assert_allclose(
        fit_noisy_calibration(scores, labels, weights)(test_scores),
        [0.05, 0.1, 0.9],
        atol=0.12,
    )
    assert fit_calibration(scores, labels, weights)(test_scores)[2] < 0.75


def test_learns_from_single_sentence_documents(spark):
    templates = [
        "You are a {}.",
        "What a {} he is!",
        "Only a {} would say so.",
        "Thanks, {}.",
        "My {} came by today.",
    ]
    texts = [
        template.format(word)
        for word in (*INSULTS, "friend", "teacher", "neighbour")
        for template in templates
    ]
    model = fit_toxicity(
        create_documents_df(spark, texts), create_labels_df(spark, [1] * 15 + [0] * 15)
    )
    assert predictions(spark, model, ["Listen, sc0oundrel!", "Listen, friend!"]) == [
        1,
        0,
    ]


def test_scores_texts_without_truncation_and_handles_edge_cases(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (99, f"{EDGE_CASE_TEXTS[-1]} nitwit"),
        (None, "nitwit"),
        (3, "one"),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    scored = collect_sorted_rows(score_toxicity(docs, model))
    assert len(scored) == len(rows) and all(0 <= score <= 1 for _, score, _ in scored)
    assert [doc_id for doc_id, _, predicted in scored if predicted] == [None, 99]
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns and filtered_df.count() == len(rows) - 2


def test_single_class_or_no_toxic_words_falls_back_to_base_rate(spark):
    docs = create_documents_df(spark, ["a", None])
    empty_df = create_documents_df(spark, [])
    for labels, rate in (([0, 0], 0.25), ([0, 1], 0.5)):
        model = fit_toxicity(docs, create_labels_df(spark, labels))
        assert collect_sorted_rows(score_toxicity(docs, model)) == [
            (0, rate, 0),
            (1, rate, 0),
        ]
    assert (
        score_toxicity(
            empty_df, fit_toxicity(empty_df, create_labels_df(spark, []))
        ).collect()
        == []
    )


def test_classifies_holdout_documents_accurately(spark, small_dir):
    labels = stored(small_dir, "labels", "toxic")
    rows = collect_by_doc_id(queries.toxicity(spark, small_dir))
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
        for doc_id in stored(small_dir, "documents", "text")
    }
    assert {doc_id: row.held_out for doc_id, row in rows.items()} == held_out
    assert not any(
        held_out[row.doc_id]
        for row in queries.read_training_labels(spark, small_dir, "toxic").collect()
    )
    holdout_ids = [doc_id for doc_id in labels if held_out[doc_id]]
    assert (
        brute_force.auc(
            [rows[doc_id].score for doc_id in holdout_ids],
            [labels[doc_id] for doc_id in holdout_ids],
        )
        > 0.85
    )
    assert (
        np.mean([rows[doc_id].predicted == labels[doc_id] for doc_id in holdout_ids])
        > 0.93
    )


def test_very_long_word_does_not_affect_other_words():
    texts = ["short", f"{'漢' * 24_000} {'long' * 10} nitwit"]
    assert split_sentences(pa.array(texts)).strings() == [f" {text} " for text in texts]
