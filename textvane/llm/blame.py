"""Attribute document-level toxicity labels to n-grams.

An n-gram (the ``stretch`` column) is a unigram, a bigram, or a prefix shared by several words. Prefixes pool evidence
across the variants of an insult, even if each occurs only once. An n-gram is scored as toxic for either of two reasons:

* It explains otherwise unexplained labels in a noisy-OR model. N-grams compete in this model, so the benign words of a
  heavily duplicated toxic document are explained away by its actual insults.
* It occurs in significantly more independent toxic documents than expected by chance. This retains insults that always
  co-occur with another insult.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_xor,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    flatten,
    lit,
    max_by,
    percentile,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    trim,
    when,
    xxhash64,
)

from textvane.execution import Scratch
from textvane.functions.arrays import parent_row_indices

# Lengths include the leading space.
_STEM_LENGTHS = range(5, 10)
_EM_ITERATIONS = 40
# Pseudo-count of clean documents added to every n-gram, so that chance occurrences do not score highly.
_PRIOR_DOCUMENTS = 2.0
# Documents are near-duplicates if they share all but this fraction of their words.
_OWN_WORD_SHARE = 0.2
# Minimum precision, and minimum likelihood ratio against chance, for an n-gram to be significant.
_LEAST_PRECISION = 0.75
_LEAST_LIKELIHOOD_RATIO = 1e5
# An n-gram is redundant if one of its substrings reaches this fraction of its score.
_MIN_SUBSTRING_SCORE_RATIO = 0.9


def compute_ngram_occurrences(docs: DataFrame) -> DataFrame:
    """Aggregate occurrences of space-padded unigrams and bigrams in a bounded sample (doc_id, label, sentences).

    Returns one row per n-gram (``stretch``) with ``is_word``, ``toxic_docs``, ``n_toxic`` and ``n_clean``. Bigrams in
    fewer than two toxic documents are indistinguishable from noise and are dropped.
    """
    # Sentences end up separated by two spaces, so no bigram crosses a sentence boundary.
    text = array_join("sentences", "")
    matches = (
        regexp_extract_all(text, lit(f"(?=( {'[^ ]++ ' * n_words}))"), 1)
        for n_words in (1, 2)
    )
    ngrams = explode(array_distinct(concat(*matches)))
    occurrences = docs.select(
        F.hash("doc_id").alias("doc"), "label", ngrams.alias("stretch")
    ).groupBy("stretch")
    occurrences = occurrences.agg(
        collect_list(when(col("label") == 1, col("doc"))).alias("toxic_docs"),
        count_if(col("label") == 1).alias("n_toxic"),
        count_if(col("label") == 0).alias("n_clean"),
    )
    return occurrences.withColumn("is_word", ~trim("stretch").contains(" ")).filter(
        "is_word OR n_toxic > 1"
    )


def score_toxic_ngrams(
    occurrences: DataFrame,
    scratch: Scratch,
    candidates_per_document: int = 16,
    min_score_ratio: float = 0.2,
) -> dict[str, float]:
    """Map n-grams to the probability that each makes a document toxic, in descending order.

    ``occurrences`` is the materialised output of :func:`compute_ngram_occurrences`. Each toxic document contributes
    its top n-grams by smoothed toxic rate as candidates, so the candidate count scales with the sample size. N-grams
    scoring at least ``min_score_ratio`` times the top score are returned, unless a substring makes them redundant.
    """
    total_toxic, total_clean = (
        occurrences.filter("is_word").agg(F.sum("n_toxic"), F.sum("n_clean")).first()
    )
    base_rate = (total_toxic or 0) / ((total_toxic or 0) + (total_clean or 0) + 1)
    candidates = _select_top_candidates(
        scratch.pin(_candidates(occurrences, base_rate)), candidates_per_document
    )
    if not candidates:
        return {}
    toxic_docs = candidates["toxic_docs"].combine_chunks()
    n_clean = candidates["n_clean"].to_numpy()
    duplicate_counts = _estimate_near_duplicate_counts(occurrences.filter("is_word"))
    ngram_indices = parent_row_indices(toxic_docs)
    doc_indices = np.searchsorted(
        duplicate_counts["doc"].to_numpy(), toxic_docs.flatten().to_numpy()
    )
    n_independent = np.bincount(
        ngram_indices, 1 / duplicate_counts["n_copies"].to_numpy()[doc_indices]
    )
    probabilities = np.maximum(
        _fit_noisy_or(ngram_indices, doc_indices, n_clean),
        _significant_toxic_rates(n_independent, n_clean, base_rate),
    ).round(9)
    top_indices = np.argsort(-probabilities, kind="stable")[
        : np.count_nonzero(probabilities >= min_score_ratio * probabilities.max())
    ]
    scores = dict(
        zip(
            candidates["stretch"].take(top_indices).to_pylist(),
            probabilities[top_indices].tolist(),
        )
    )
    return {
        ngram: score
        for ngram, score in scores.items()
        if _max_substring_score(ngram, scores) < _MIN_SUBSTRING_SCORE_RATIO * score
    }


def _max_substring_score(ngram: str, scores: dict[str, float]) -> float:
    substrings = {
        f" {word} "[:length]
        for word in ngram.split()
        for length in (*_STEM_LENGTHS, None)
    }
    return max(
        scores.get(substring, 0.0) * (substring != ngram) for substring in substrings
    )


def _candidates(occurrences: DataFrame, base_rate: float) -> DataFrame:
    """Return n-grams overrepresented in toxic documents, keeping only the longest prefix per set of toxic words."""
    stems = array_distinct(
        array(
            "stretch", *(col("stretch").substr(1, length) for length in _STEM_LENGTHS)
        )
    )
    forms = occurrences.withColumn(
        "stem", explode(when(col("is_word"), stems).otherwise(array("stretch")))
    )
    forms = forms.filter(F.length("stem") >= _STEM_LENGTHS[0]).groupBy(
        col("stem").alias("stretch")
    )
    stems = forms.agg(
        sort_array(flatten(collect_list("toxic_docs"))).alias("toxic_docs"),
        F.sum("n_clean").alias("n_clean"),
        bit_xor(when(col("n_toxic") > 0, xxhash64(occurrences["stretch"]))).alias(
            "toxic_forms"
        ),
    )
    overrepresented = stems.filter(
        size("toxic_docs") * (1 - base_rate) > col("n_clean") * base_rate
    )
    longest = max_by(struct("stretch", "toxic_docs", "n_clean"), F.length("stretch"))
    return (
        overrepresented.groupBy("toxic_forms")
        .agg(longest.alias("longest"))
        .select("longest.*")
    )


def _select_top_candidates(candidates: DataFrame, per_document: int) -> pa.Table:
    toxic_rate = size("toxic_docs") / (
        size("toxic_docs") + col("n_clean") + _PRIOR_DOCUMENTS
    )
    toxic_doc = explode(array_distinct("toxic_docs"))
    occurrences = candidates.withColumn("record", toxic_rate).select(
        "stretch", "record", toxic_doc.alias("doc")
    )
    rank = row_number().over(
        Window.partitionBy("doc").orderBy(desc("record"), "stretch")
    )
    top_ngrams = (
        occurrences.withColumn("rank", rank)
        .filter(col("rank") <= per_document)
        .select("stretch")
        .distinct()
    )
    return candidates.join(top_ngrams, "stretch").toArrow().sort_by("stretch")


def _estimate_near_duplicate_counts(occurrences: DataFrame) -> pa.Table:
    """Estimate each toxic document's near-duplicate count, sorted by ``doc``.

    Uses the document frequency of its rare words, since even those occur in every near-duplicate.
    """
    words = occurrences.select(explode("toxic_docs").alias("doc"), "n_toxic")
    return (
        words.groupBy("doc")
        .agg(percentile("n_toxic", _OWN_WORD_SHARE).alias("n_copies"))
        .toArrow()
        .sort_by("doc")
    )


def _fit_noisy_or(
    ngram_indices: np.ndarray, doc_indices: np.ndarray, n_clean: np.ndarray
) -> np.ndarray:
    """Fit each n-gram's probability by expectation-maximisation over its occurrences in toxic documents."""
    smoothed_counts = np.bincount(ngram_indices) + n_clean + _PRIOR_DOCUMENTS
    probabilities = np.full(len(n_clean), 1e-3)
    for _ in range(_EM_ITERATIONS):
        doc_probabilities = -np.expm1(
            np.bincount(doc_indices, np.log1p(-probabilities)[ngram_indices])
        )
        probabilities *= (
            np.bincount(ngram_indices, 1 / doc_probabilities[doc_indices])
            / smoothed_counts
        )
    return probabilities


def _significant_toxic_rates(
    n_toxic: np.ndarray, n_clean: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the smoothed toxic rate for n-grams that pass a likelihood-ratio test, and 0 for the rest.

    Precision is measured relative to the sample's base rate, so a more toxic sample has a stricter threshold.
    """
    toxic_rate = n_toxic / (n_toxic + n_clean)
    clean_ratio = np.where(n_clean > 0, (1 - toxic_rate) / (1 - base_rate), 1)
    log_ratio = n_toxic * np.log(toxic_rate / base_rate) + n_clean * np.log(clean_ratio)
    precision = (toxic_rate - base_rate) / (1 - base_rate)
    is_significant = (precision >= _LEAST_PRECISION) & (
        log_ratio >= np.log(_LEAST_LIKELIHOOD_RATIO)
    )
    return is_significant * n_toxic / (n_toxic + n_clean + _PRIOR_DOCUMENTS)
