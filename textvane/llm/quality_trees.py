"""A quality classifier: gradient-boosted trees over document statistics.

MLlib bins every statistic and grows the trees from per-node histograms. The trees are then flattened into arrays, so
NumPy can traverse all of them for a whole batch at once, in the same pass that computes the statistics.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit

from textvane.execution import Scratch, cached
from textvane.functions.arrays import from_matrix
from textvane.llm.arrays import sigmoid
from textvane.llm.documents import map_texts
from textvane.llm.learning import repartition_for_solver, sample_labelled_documents
from textvane.llm.text_statistics import compute_text_statistics

THRESHOLD = 0.5


@dataclass(frozen=True)
class FlatTrees:
    """A tree ensemble as parallel node arrays. A leaf is its own child, so every traversal takes ``depth`` steps."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    log_odds: np.ndarray
    depth: int

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``features``. Values equal to a split threshold go left."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return sigmoid(self.log_odds[nodes].sum(axis=1))


def statistics_vector() -> Column:
    """Return the statistics of the ``text`` column as an MLlib vector."""
    return array_to_vector(
        map_texts(
            lambda texts: from_matrix(compute_text_statistics(texts)), "array<double>"
        )
    )


def fit_quality_trees(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 5_000,
    n_trees: int = 20,
    max_depth: int = 4,
    n_bins: int = 128,
    learning_rate: float = 0.3,
) -> FlatTrees:
    """Train the classifier on ``docs`` (doc_id, text) and ``labels`` (doc_id, label; 1 is good quality).

    At most ``max_per_class`` full texts are sampled per class and reweighted to the true class proportions. With fewer
    than two classes, all texts get the smoothed base rate.
    """
    with Scratch(docs.sparkSession, "trees") as scratch:
        sample = sample_labelled_documents(docs, labels, max_per_class, scratch)
        if not sample.has_both_classes():
            leaf = np.zeros(1, np.int64)
            log_odds = math.log(sample.base_rate() / (1 - sample.base_rate()))
            return FlatTrees(
                leaf, leaf, np.zeros(1), leaf, leaf, np.array([log_odds]), 0
            )
        train_df = sample.rows.select(
            "doc_id", "label", "weight", statistics_vector().alias("features")
        )
        classifier = GBTClassifier(
            weightCol="weight",
            maxIter=n_trees,
            maxDepth=max_depth,
            maxBins=n_bins,
            stepSize=learning_rate,
            featureSubsetStrategy="0.5",
            checkpointInterval=-1,
            seed=42,
        )
        with cached(repartition_for_solver(train_df, "doc_id")) as examples:
            return flatten_trees(docs.sparkSession, classifier.fit(examples), scratch)


def flatten_trees(
    spark: SparkSession, model: GBTClassificationModel, scratch: Scratch
) -> FlatTrees:
    """Convert an MLlib model with continuous features to arrays by saving it and reading back its node table."""
    path = scratch.new_path()
    model.save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    threshold = coalesce(get("split.leftCategoriesOrThreshold", 0), lit(0.0))
    nodes = nodes.select(
        "treeID",
        "id",
        "split.featureIndex",
        threshold,
        "leftChild",
        "rightChild",
        "prediction",
    )
    table = nodes.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
    tree_ids, node_ids, feature, threshold, left, right, prediction = (
        column.to_numpy() for column in table.columns
    )
    roots = np.flatnonzero(node_ids == 0)
    left, right = (
        roots[tree_ids] + np.where(child < 0, node_ids, child)
        for child in (left, right)
    )
    # MLlib's margin is half the log-odds.
    log_odds = 2 * np.array(model.treeWeights)[tree_ids] * prediction
    return FlatTrees(
        roots,
        np.maximum(feature, 0),
        threshold,
        left,
        right,
        log_odds,
        model.getMaxDepth(),
    )


def score_quality(
    docs: DataFrame, trees: FlatTrees, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least ``threshold``) for each row.

    Scores depend only on the text, so null ids and duplicate rows are scored like any other. All statistics of a
    null or empty text are zero. Texts are never truncated, other columns are not read, and empty input gives an
    empty result.
    """
    score = map_texts(
        lambda texts: pa.array(trees.probabilities(compute_text_statistics(texts))),
        "double",
    )
    scored = docs.select("doc_id", score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
