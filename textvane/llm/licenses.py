"""Detect licence notices with a paragraph classifier and confirm them by template matching.

Each paragraph is encoded as binary unigram and bigram features from the known notices. An MLlib multinomial logistic
regression assigns it a family or ``unknown``, and the unknown class is calibrated on a holdout set. A paragraph can
match several families. Each is confirmed if most of one of its templates appears in order, and a document's licence
is the family with the most confirmed evidence.

Positive examples are templates augmented with noise, a second licence and surrounding corpus paragraphs. Examples of
the unknown class are corpus paragraphs, hard negatives, licence mentions, and negated or scrambled templates.
"""

import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr, xxhash64

from textvane.execution import cached, create_small_df
from textvane.functions.arrays import parent_row_indices, to_lists
from textvane.llm.arrays import run_start_mask
from textvane.llm.documents import map_texts, to_struct_array
from textvane.llm.learning import (
    Calibration,
    fit_calibration,
    repartition_for_solver,
    to_sparse_vectors,
)
from textvane.llm.license_notices import (
    GAP,
    MENTIONS,
    HARD_NEGATIVES,
    NEGATIONS,
    NOTICES,
    PREAMBLES,
    PROPRIETARY,
)
from textvane.llm.license_templates import Templates
from textvane.llm.words import decode_utf8

UNKNOWN = "unknown"

_NOTICE_FIELDS = "paragraph int, family string, probability double, similarity double, confirmed boolean"
_CALIBRATION_STRIDE = 4
# A corpus paragraph is used as a negative example only if its similarity to every template is below this threshold.
_BACKGROUND_SIMILARITY = 0.4
# An additional family is predicted if its probability is at least this fraction of the top family's.
_RUNNER_UP_SHARE = 0.02


@dataclass(frozen=True)
class LicenseModel:
    """Linear classifier with one weight row and intercept per family, followed by those of the unknown class."""

    templates: Templates
    weights: np.ndarray
    intercepts: np.ndarray
    calibration: Calibration

    def raw_scores(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each paragraph's family probabilities relative to the top family, and its log-odds of being a notice."""
        rows, features = self.templates.features(paragraphs)
        class_scores = [
            np.bincount(rows, weights[features], len(paragraphs))
            for weights in self.weights
        ]
        logits = np.column_stack(class_scores) + self.intercepts
        max_logits = logits[:, :-1].max(axis=1)
        relative_probs = np.exp(logits[:, :-1] - max_logits[:, None])
        return (
            relative_probs,
            max_logits + np.log(relative_probs.sum(axis=1)) - logits[:, -1],
        )

    def notices(
        self, texts: pa.Array, min_probability: float, min_similarity: float
    ) -> pa.Array:
        """Return each text's predicted notices that meet ``min_probability``, by paragraph and most likely family first."""
        paragraph_lists = split_paragraphs(texts)
        rows = parent_row_indices(paragraph_lists)
        paragraphs = paragraph_lists.flatten()
        relative_probs, log_odds = self.raw_scores(paragraphs)
        probabilities = self.calibration(log_odds[:, None])
        match_indices, families = np.nonzero(
            (probabilities >= min_probability)[:, None]
            & (relative_probs >= _RUNNER_UP_SHARE)
        )
        families = families[
            np.lexsort((-relative_probs[match_indices, families], match_indices))
        ]
        similarities = self.templates.similarities(paragraphs, match_indices, families)
        fields = {
            "paragraph": (
                match_indices - paragraph_lists.offsets.to_numpy()[rows[match_indices]]
            ).astype(np.int32),
            "family": pa.array(self.templates.families).take(families),
            "probability": probabilities[match_indices],
            "similarity": similarities,
            "confirmed": similarities >= min_similarity,
        }
        return to_lists(rows[match_indices], to_struct_array(fields), len(texts))


def split_paragraphs(texts: pa.Array) -> pa.ListArray:
    """Split texts at blank lines and after lines that end a sentence, keeping wrapped lines together."""
    line_lists = pc.split_pattern(texts, "\n")
    rows = parent_row_indices(line_lists)
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    lengths = pc.binary_length(lines).to_numpy()
    is_start = run_start_mask(rows)
    is_start[1:] |= (
        (lengths == 0)
        | (pc.binary_length(pc.ascii_rtrim(lines, ".!?")).to_numpy() < lengths)
    )[:-1]
    rows = rows[lengths > 0]
    is_start = is_start[lengths > 0]
    lines = lines.filter(lengths > 0)
    paragraphs = pc.binary_join(
        to_lists(np.cumsum(is_start) - 1, lines.cast(pa.string()), is_start.sum()), " "
    )
    return to_lists(rows[is_start], paragraphs, len(texts))


def fit_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    max_background_docs: int = 500,
    max_background_paragraphs: int = 2_000,
    examples_per_family: int = 480,
    reg_param: float = 0.001,
    max_iter: int = 40,
    seed: int = 42,
) -> LicenseModel:
    """Train the classifier on ``notices`` (templates by family), using sampled corpus paragraphs as negatives.

    Up to ``max_background_paragraphs`` whole paragraphs of any length are sampled from up to ``max_background_docs``
    documents. If the corpus is empty, the unknown class is trained on synthetic examples only.
    """
    negated = [
        f"{negation} {text}"
        for texts in notices.values()
        for text in texts
        for negation in NEGATIONS
    ]
    templates = Templates(notices, [*negated, *MENTIONS, *HARD_NEGATIVES])
    background = _sample_background_paragraphs(
        docs, templates, max_background_docs, max_background_paragraphs
    )
    examples = list(
        _generate_examples(
            notices, background, examples_per_family, random.Random(seed)
        )
    )
    random.Random(seed).shuffle(examples)
    holdout = examples[::_CALIBRATION_STRIDE]
    del examples[::_CALIBRATION_STRIDE]

    def vectorise(texts: pa.Array) -> pa.Array:
        rows, features = templates.features(texts)
        return to_sparse_vectors(
            rows, features, np.ones(len(rows)), len(texts), templates.n_features
        )

    examples_df = repartition_for_solver(
        create_small_df(docs.sparkSession, examples, "text string, label int"),
        "text",
        "label",
    )
    with cached(
        examples_df.select("label", map_texts(vectorise, VectorUDT()).alias("features"))
    ) as train_df:
        lr_model = LogisticRegression(
            family="multinomial", regParam=reg_param, maxIter=max_iter, tol=1e-4
        ).fit(train_df)
    weights = lr_model.coefficientMatrix.toArray()
    intercepts = lr_model.interceptVector.toArray()
    model = LicenseModel(
        templates,
        np.ascontiguousarray(weights),
        intercepts,
        Calibration(np.ones(1), 0.0),
    )
    texts, labels = zip(*holdout)
    log_odds = model.raw_scores(pa.array(texts))[1]
    is_notice = np.array(labels) < len(notices)
    return replace(
        model,
        calibration=fit_calibration(log_odds[:, None], is_notice, np.ones(len(labels))),
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return ``doc_id``, ``license``, ``licenses``, ``probability``, ``similarity`` and ``notices`` for each document.

    ``notices`` has one entry per paragraph and predicted family: the zero-based paragraph index, its probability of
    being a notice, the family's template similarity, and whether that similarity confirms the prediction.

    ``licenses`` lists the confirmed families by descending total evidence. Public licences rank above proprietary
    notices, and ties are broken by first occurrence. ``license`` is the top family, with the scores of its first
    confirmed notice. If none is confirmed, as for null and empty texts, it is ``unknown`` and the scores are null.

    Rows are scanned independently, including those with null or duplicate ids. Only ``doc_id`` and ``text`` are read,
    and empty input returns no rows.
    """
    notices = map_texts(
        lambda texts: model.notices(texts, min_probability, min_similarity),
        f"array<struct<{_NOTICE_FIELDS}>>",
    )
    family_notices = "filter(confirmed, other -> other.family = notice.family)"
    evidence = f"round(aggregate({family_notices}, 0D, (total, other) -> total + other.probability * other.similarity), 9)"
    sort_key = (
        f"struct(notice.family = '{PROPRIETARY}', -{evidence}, place, notice AS notice)"
    )
    scanned = docs.select("doc_id", notices.alias("notices"))
    scanned = scanned.withColumn(
        "confirmed", F.filter("notices", lambda notice: notice["confirmed"])
    )
    ranked = expr(
        f"array_sort(transform(confirmed, (notice, place) -> {sort_key})).notice"
    )
    return scanned.withColumn("ranked", ranked).selectExpr(
        "doc_id",
        f"coalesce(get(ranked, 0).family, '{UNKNOWN}') AS license",
        "array_distinct(ranked.family) AS licenses",
        *(
            f"get(ranked, 0).{metric} AS {metric}"
            for metric in ("probability", "similarity")
        ),
        "notices",
    )


def _sample_background_paragraphs(
    docs: DataFrame, templates: Templates, max_docs: int, max_paragraphs: int
) -> list[str]:
    """Return a bounded, hash-based sample of paragraphs, excluding those that resemble a template."""
    sampled_ids = docs.select("doc_id").orderBy(xxhash64("doc_id")).limit(max_docs)
    texts = docs.select("doc_id", "text").join(
        broadcast(sampled_ids), "doc_id", "left_semi"
    )
    paragraphs = texts.select(
        explode(map_texts(split_paragraphs, "array<string>")).alias("text")
    )
    sample = (
        paragraphs.orderBy(xxhash64("text"))
        .limit(max_paragraphs)
        .toArrow()["text"]
        .combine_chunks()
    )
    shape = len(sample), len(templates.families)
    similarities = templates.similarities(
        sample, *np.indices(shape).reshape(2, -1)
    ).reshape(shape)
    return decode_utf8(sample.filter(similarities.max(axis=1) < _BACKGROUND_SIMILARITY))


def _generate_examples(
    notices: Mapping[str, Sequence[str]],
    background: list[str],
    examples_per_family: int,
    rng: random.Random,
) -> Iterator[tuple[str, int]]:
    """Yield synthetic (paragraph, label) examples, about a third of them in the unknown class.

    A dual-licence example can carry either label, so the model learns to split its probability between the two.
    """
    contexts = background or [""]

    def augment(text: str) -> str:
        words = text.replace(GAP, " ").split()
        if len(words) > 12:
            words = [word for word in words if rng.random() < 0.9]
        if rng.random() < 0.3:
            words.insert(rng.randrange(len(words) + 1), "\N{HORIZONTAL ELLIPSIS}")
        if rng.random() < 0.4:
            words.insert(rng.choice([0, len(words)]), rng.choice(contexts))
        return " ".join(words)

    def scramble(text: str) -> str:
        words = rng.sample(text.split(), len(text.split()) // 3)
        return " \N{HORIZONTAL ELLIPSIS} ".join(words)

    grants = [text for texts in notices.values() for text in texts if GAP in text]
    for label, texts in enumerate(notices.values()):
        for i in range(examples_per_family):
            text, preamble = texts[i % len(texts)], (
                rng.choice(PREAMBLES) if rng.random() < 0.3 else ""
            )
            prefix, _, name = text.rpartition(GAP)
            alternatives = [
                grant.rpartition(GAP)[2]
                for grant in grants
                if grant.startswith(prefix + GAP)
            ]
            names = (
                [name, rng.choice(alternatives)]
                if prefix and rng.random() < 0.3
                else [name]
            )
            mention = (
                rng.choice(MENTIONS).format("the license") if rng.random() < 0.3 else ""
            )
            yield f"{preamble} {augment(prefix + GAP + ' or '.join(rng.sample(names, len(names))))} {mention}", label
            if rng.random() < 0.5:
                negatives = [
                    rng.choice(contexts),
                    rng.choice(HARD_NEGATIVES),
                    scramble(text),
                ]
                if prefix:
                    negatives += [
                        f"{preamble} is {rng.choice(NEGATIONS)} {text}",
                        rng.choice(MENTIONS).format(name),
                    ]
                yield augment(rng.choice(negatives)), len(notices)
