"""Toxicity scoring with a sentence-level string-kernel SVM.

Sentences are compared with a subsequence kernel that spans word boundaries and tolerates gaps and inserted characters.
The Nystroem method approximates the kernel with explicit features, using n-grams of labelled sentences as landmarks,
and the SVM is trained on those features for a bounded sample. Scoring is row-wise and requires no shuffle.

Labels may be sentence-level or document-level. All sentences of a clean document are treated as clean. A toxic
document's label is propagated to the sentences containing the n-grams that best explain it.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    expr,
    inline,
    lit,
    overlay,
    posexplode,
    row_number,
    xxhash64,
)

from textvane.execution import Scratch, broadcast_value, create_small_df
from textvane.functions.arrays import from_matrix, to_lists, to_matrix
from textvane.llm.blame import score_toxic_ngrams, compute_ngram_occurrences
from textvane.llm.documents import map_texts, to_struct_array
from textvane.llm.learning import (
    Calibration,
    LabelledSample,
    fit_noisy_calibration,
    sample_labelled_documents,
)
from textvane.llm.sentences import Sentences, split_sentences
from textvane.llm.string_kernel import DEGREE, SubsequenceKernel

THRESHOLD = 0.7

_SLICE_BYTES = 2**18
_SENTENCE_BATCH_SIZE = 1000
_NEWTON_STEPS = 200
# A toxic n-gram labels a sentence only if its score is at least this fraction of the document's highest n-gram score.
_MIN_FRACTION_OF_DOCUMENT_MAX = 0.5
# A clean sentence or word at least this similar to a landmark lies near the decision boundary.
_MIN_SIMILARITY = 0.1
# Down-weight synthetic obfuscations so that real clean sentences that look the same take precedence.
_OBFUSCATION_WEIGHT = 0.25


@dataclass(frozen=True)
class SentenceSvm:
    """Kernel SVM whose margin is ``intercept`` plus the weighted sum of a sentence's landmark kernel values."""

    kernel: SubsequenceKernel
    weights: np.ndarray
    intercept: float

    def margins(self, sentences: Sentences) -> np.ndarray:
        """Return the margin of each sentence. A positive margin means toxic."""
        products = self.kernel.products(sentences)
        contributions = self.weights[products.landmarks] * products.values**DEGREE
        return self.intercept + np.bincount(
            products.sentences, contributions, len(sentences.rows)
        )

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return two features per text, both in [0, 1]: maximum sentence toxicity and toxic sentence density."""
        sentences = split_sentences(texts)
        scores = np.clip((self.margins(sentences) + 1) / 2, 0, 1)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, sentences.rows, scores)
        n_characters = np.bincount(sentences.rows, sentences.lengths, len(texts))
        density = np.bincount(sentences.rows, scores**2, len(texts)) / (
            n_characters + 500
        )
        return np.column_stack([max_scores, np.sqrt(density)])


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence-level SVM and the sigmoid calibration that maps its output to a document score.

    Without an SVM, every text scores ``base_rate``.
    """

    base_rate: float
    machine: SentenceSvm | None = None
    calibration: Calibration | None = None

    def score(self) -> Column:
        """Return the probability that the ``text`` column is toxic."""
        if self.machine is None:
            return lit(self.base_rate)
        svm_bc = self._shared_machine
        calibration = self.calibration
        return map_texts(
            lambda texts: pa.array(calibration(svm_bc.value.evidence(texts))),
            "double",
            _SLICE_BYTES,
        )

    @cached_property
    def _shared_machine(self) -> Broadcast:
        return broadcast_value(self.machine)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 4_000,
    max_sentences: int = 12_000,
    candidates_per_document: int = 16,
    min_ngram_score: float = 0.2,
    n_clean_landmarks: int = 64,
    c: float = 10.0,
) -> ToxicityModel:
    """Train on ``docs`` (doc_id, text) and ``labels`` (doc_id, label; 1 is toxic). Other columns are ignored.

    Samples at most ``max_per_class`` texts per class, without truncation. About ``max_sentences`` of their sentences
    are passed to the solver, with at least one per toxic n-gram. Every toxic n-gram becomes a landmark; see
    :func:`score_toxic_ngrams`. The ``n_clean_landmarks`` most similar clean words are added so that the SVM can learn
    exceptions. If there is only one class, or no n-gram is more frequent in toxic texts, all texts score the base rate.
    """
    with Scratch(docs.sparkSession, "toxicity") as scratch:
        sample = sample_labelled_documents(docs, labels, max_per_class, scratch)
        if not sample.has_both_classes():
            return ToxicityModel(sample.base_rate())
        sentences_col = map_texts(_to_sentence_lists, "array<string>")
        sentences = scratch.pin(
            sample.rows.select("doc_id", "label", sentences_col.alias("sentences"))
        )
        occurrences = scratch.pin(compute_ngram_occurrences(sentences))
        ngram_scores = score_toxic_ngrams(
            occurrences, scratch, candidates_per_document, min_ngram_score
        )
        if not ngram_scores:
            return ToxicityModel(sample.base_rate())
        kernel_bc = broadcast_value(SubsequenceKernel(ngram_scores))
        kernel = SubsequenceKernel(
            [
                *ngram_scores,
                *_find_false_positive_words(occurrences, kernel_bc, n_clean_landmarks),
            ]
        )
        train_df = _build_training_sentences(
            sentences, kernel_bc, list(ngram_scores.values()), max_sentences, scratch
        )
        svm = _fit_svm(train_df, kernel, c)
        return ToxicityModel(sample.base_rate(), svm, _calibrate(svm, sample))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if score >= threshold) for each row. The input may be empty.

    The score depends only on the full text, so null ids and duplicate rows are scored like any other. Null or empty
    texts have no evidence of toxicity and get the lowest possible score.
    """
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` predicts to be toxic, preserving all columns."""
    return docs.filter(model.score() < threshold)


def _to_sentence_lists(texts: pa.Array) -> pa.Array:
    sentences = split_sentences(texts)
    return to_lists(
        sentences.rows, pa.array(sentences.strings(), pa.string()), len(texts)
    )


def _match_markers(df: DataFrame, kernel_bc: Broadcast) -> DataFrame:
    """Explode each row by the landmarks (``marker``) similar to its ``text``. A ``likeness`` of 1 is a full match."""

    def find_matches(texts: pa.Array) -> pa.Array:
        products = kernel_bc.value.products(Sentences.of(texts.to_pylist()))
        similarity = np.minimum(
            products.values / kernel_bc.value.self_products[products.landmarks], 1
        ).round(9)
        is_match = similarity >= _MIN_SIMILARITY
        matches = to_struct_array(
            {"marker": products.landmarks[is_match], "likeness": similarity[is_match]}
        )
        return to_lists(products.sentences[is_match], matches, len(texts))

    return df.select(
        "*",
        inline(
            map_texts(find_matches, "array<struct<marker: long, likeness: double>>")
        ),
    )


def _find_false_positive_words(
    occurrences: DataFrame, kernel_bc: Broadcast, limit: int
) -> list[str]:
    """Return the words from clean documents that would cause the most false positives."""
    words = occurrences.filter("is_word AND n_clean > n_toxic").selectExpr(
        "stretch AS text", "n_clean"
    )
    risks = (
        _match_markers(words, kernel_bc)
        .groupBy("text")
        .agg(F.max(col("likeness") ** DEGREE * col("n_clean")))
    )
    return [
        word
        for word, _ in risks.orderBy(risks[1].desc(), "text").limit(limit).collect()
    ]


def _build_training_sentences(
    sentences: DataFrame,
    kernel_bc: Broadcast,
    ngram_scores: list[float],
    max_sentences: int,
    scratch: Scratch,
) -> DataFrame:
    """Build the training set: 1/6 toxic sentences, 2/6 obfuscated copies, 2/6 hard negatives and 1/6 random negatives.

    Matches are sampled round-robin across toxic n-grams. Obfuscation inserts one or two characters into the matched
    n-gram. The kernel still rates such copies as similar, and they teach the SVM that a near match is also toxic.
    """
    quota = max(max_sentences // 6, len(ngram_scores))
    exploded = sentences.selectExpr("doc_id", "label", "explode(sentences) AS text")
    exploded = exploded.withColumn("draw", xxhash64("doc_id", "text"))
    ngrams = zip(range(len(ngram_scores)), kernel_bc.value.landmarks, ngram_scores)
    ngrams = broadcast(
        create_small_df(
            sentences.sparkSession,
            ngrams,
            "marker long, stretch string, strength double",
        )
    )
    matches = scratch.pin(
        _match_markers(exploded, kernel_bc).filter("label = 0 OR likeness = 1")
    )

    def sample_round_robin(candidates: DataFrame, limit: int) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("marker").orderBy(desc("likeness"), "draw")
        )
        return (
            candidates.withColumn("turn", rank)
            .filter(f"turn <= {limit}")
            .orderBy("turn", "marker")
            .limit(limit)
        )

    toxic = (
        matches.filter("label = 1")
        .join(ngrams, "marker")
        .filter(col("text").contains(col("stretch")))
    )
    toxic = toxic.withColumn(
        "best", F.max("strength").over(Window.partitionBy("doc_id"))
    )
    toxic = sample_round_robin(
        toxic.filter(col("strength") >= _MIN_FRACTION_OF_DOCUMENT_MAX * col("best")),
        quota,
    )
    variants = [col("text")]
    for edit_no in (1, 2):
        pos = expr(
            f"int(instr(text, stretch) + 2 + pmod(xxhash64(draw, {edit_no}), length(trim(stretch)) - 1))"
        )
        variants.append(overlay(variants[-1], lit("_"), pos, lit(0)))
    toxic = toxic.select(
        "draw",
        "label",
        "strength",
        posexplode(array(*variants)).alias("n_strays", "text"),
    )
    toxic = toxic.selectExpr(
        "draw",
        "label",
        "text",
        f"strength * IF(n_strays > 0, {_OBFUSCATION_WEIGHT}, 1) AS weight",
    )
    clean = sample_round_robin(matches.filter("label = 0"), 2 * quota), exploded.filter(
        "label = 0"
    ).orderBy("draw").limit(quota)
    hard_negatives, random_negatives = (
        df.select("draw", "label", "text", lit(1.0)) for df in clean
    )
    return toxic.union(hard_negatives).union(random_negatives)


def _fit_svm(train_df: DataFrame, kernel: SubsequenceKernel, c: float) -> SentenceSvm:
    """Fit the SVM on the bounded sample by minimising half the squared L2 norm plus ``c`` times the squared hinge loss.

    Newton steps on the sentences inside the margin converge to the exact solution (Keerthi and DeCoste 2005). A
    first-order solver stalls here because an obfuscated copy's features are 100 times smaller than the original's.
    """
    table = train_df.toArrow().sort_by(
        [(name, "ascending") for name in train_df.columns]
    )
    feature_map = kernel.nystroem_map()
    features = [
        kernel.matrix(batch["text"].to_pylist()) @ feature_map
        for batch in table.to_batches(_SENTENCE_BATCH_SIZE)
    ]
    signed_x = np.column_stack([np.vstack(features), np.ones(len(table))]) * (
        2 * table["label"].to_numpy()[:, None] - 1
    )
    costs = 2 * c * table["weight"].to_numpy()
    penalty = np.append(np.ones(len(feature_map)), 1e-9)

    def objective(coefficients: np.ndarray) -> float:
        return (
            penalty @ coefficients**2
            + costs @ np.maximum(1 - signed_x @ coefficients, 0) ** 2
        )

    solution = np.zeros(len(penalty))
    for _ in range(_NEWTON_STEPS):
        is_active = signed_x @ solution < 1
        weighted_x = signed_x[is_active].T * costs[is_active]
        step = (
            np.linalg.solve(
                weighted_x @ signed_x[is_active] + np.diag(penalty),
                weighted_x.sum(axis=1),
            )
            - solution
        )
        if np.abs(step).max() < 1e-9:
            break
        solution = min(
            (solution + step / 2**halvings for halvings in range(12)), key=objective
        )
    return SentenceSvm(kernel, feature_map @ solution[:-1], float(solution[-1]))


def _calibrate(svm: SentenceSvm, sample: LabelledSample) -> Calibration:
    """Fit the calibration, dropping features with a negative slope because more evidence must never lower a score."""
    svm_bc = broadcast_value(svm)
    evidence = map_texts(
        lambda texts: from_matrix(svm_bc.value.evidence(texts)),
        "array<double>",
        _SLICE_BYTES,
    )
    table = (
        sample.rows.select("doc_id", "label", "weight", evidence.alias("evidence"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = to_matrix(table["evidence"], 2)
    labels = table["label"].to_numpy()
    weights = table["weight"].to_numpy()
    calibration = fit_noisy_calibration(features, labels, weights)
    is_nonnegative = calibration.slopes >= 0
    return (
        calibration
        if is_nonnegative.all()
        else fit_noisy_calibration(features * is_nonnegative, labels, weights)
    )
