"""Model evaluation and ensembling on held-out scores: reports, blend weights and stacking (Wolpert, 1992).

*Long-format* scores have one row per ``line_no`` and ``model_name``, with ``fold`` and ``p``. A *score matrix* has
one row per example, with ``sentiment`` and a column for each model.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, when

from textvane.functions.scores import (
    sum_in_order,
    finite_or_null,
    logit,
    mix,
    double_array_literal,
    sigmoid,
)
from textvane.operators.auc import roc_auc
from textvane.operators.corpus import filter_valid_labels
from textvane.operators.dense_features import DenseFeatures
from textvane.operators.linear import Learner, require_both_classes
from textvane.operators.ordering import with_position

# Candidate blend weights for the grid search: 0 to 1 in steps of 0.05.
ALPHAS = tuple(step * 0.05 for step in range(21))
META_LEARNER = Learner(c=1.0, max_iter=2000, tolerance=1e-8)


@dataclass(frozen=True)
class Combiner:
    """A weighted sum of model scores, passed through a sigmoid if ``logistic`` is set."""

    weights: dict[str, float]
    intercept: float = 0.0
    logistic: bool = False

    def score(self) -> Column:
        """Return the combined score expression, which expects one score column per model."""
        total = (
            sum_in_order(weight * col(name) for name, weight in self.weights.items())
            + self.intercept
        )
        return sigmoid(total) if self.logistic else total


@dataclass(frozen=True)
class AlphaSearch:
    """The AUC of each weight in ``ALPHAS`` over ``n_rows`` examples. All AUCs are None if either class is missing."""

    aucs: tuple[float | None, ...]
    n_rows: int

    @property
    def best_step(self) -> int | None:
        """The index of the highest AUC, with ties broken by the lowest weight."""
        return None if None in self.aucs else self.aucs.index(max(self.aucs))


def with_labels(scores: DataFrame, labeled: DataFrame) -> DataFrame:
    """Deduplicate long-format scores and left join ``sentiment`` on ``line_no``."""
    # Repartition by the join key so that deduplication and the join share one shuffle.
    return (
        scores.repartition("line_no")
        .distinct()
        .join(labeled.select("line_no", "sentiment"), "line_no", "left")
    )


def with_folds_from_scores(examples: DataFrame, scores: DataFrame) -> DataFrame:
    """Add each example's minimum ``fold`` from the long-format scores, or null if it has none."""
    return examples.join(
        scores.groupBy("line_no").agg(F.min("fold").alias("fold")), "line_no", "left"
    )


def pivot_scores(
    scores: DataFrame, models: Sequence[str], keys: Sequence[str] = ("line_no",)
) -> DataFrame:
    """Pivot long-format scores to one column per model, with null for missing or non-finite scores."""
    score_cols = (
        F.max(when(col("model_name") == name, col("p"))).alias(name)
        for name in dict.fromkeys(models)
    )
    model_scores = scores.filter(col("model_name").isin(list(models))).withColumn(
        "p", finite_or_null(col("p"))
    )
    return model_scores.groupBy(*keys).agg(*score_cols)


def build_score_matrix(
    scores: DataFrame, labeled: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Build the score matrix for all examples, including those that some or all models did not score."""
    return (
        filter_valid_labels(labeled)
        .select("line_no", "sentiment")
        .join(pivot_scores(scores, models), "line_no", "left")
    )


def mean_score(models: Sequence[str]) -> Column:
    """Return the unweighted mean of the models' score columns."""
    return sum_in_order(map(col, models)) / len(models)


def build_fold_report(scores: DataFrame, models: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and ``auc`` from labeled long-format scores, by ``scope``, ``model_name`` and ``fold``.

    The scopes are ``fold`` (one model in one fold), ``pooled`` (one model across all folds, reported as fold 0) and
    ``mean`` (the models' mean score in one fold, over the examples scored by every model).
    """
    model_scores = scores.filter(col("model_name").isin(list(models))).selectExpr(
        "model_name",
        "sentiment",
        "p",
        "stack(2, 'fold', fold, 'pooled', 0) AS (scope, fold)",
    )
    mean_scores = pivot_scores(
        scores, models, ["line_no", "fold", "sentiment"]
    ).withColumns(
        {"model_name": lit("mean"), "scope": lit("mean"), "p": mean_score(models)}
    )
    report = roc_auc(
        model_scores.union(mean_scores.select(*model_scores.columns)),
        ["scope", "model_name", "fold"],
    )
    return report.selectExpr(
        "scope", "model_name", "fold", "n_pos + n_neg AS n_rows", "auc"
    ).filter("n_rows > 0")


def search_alpha(
    matrix: DataFrame, first_score: Column, second_score: Column
) -> AlphaSearch:
    """Grid search the blend weight between two score columns in a single pass."""
    pairs = matrix.select(
        "sentiment", first_score.alias("first"), second_score.alias("second")
    )
    # Repartition before the explode: the narrow matrix's partitions were not sized for the extra rows.
    pairs = pairs.repartition(
        int(matrix.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    blends = pairs.select(
        "*", posexplode(double_array_literal(ALPHAS)).alias("step", "alpha")
    )
    blends = blends.withColumn("p", mix(col("alpha"), col("first"), col("second")))
    results = sorted(roc_auc(blends, ["step"]).collect())
    if not results:
        return AlphaSearch((None,) * len(ALPHAS), 0)
    return AlphaSearch(
        tuple(row.auc for row in results), results[0].n_pos + results[0].n_neg
    )


def fit_greedy_blend(
    matrix: DataFrame, models: Sequence[str]
) -> Iterator[tuple[str, float, float]]:
    """Greedily blend models into the first. Yield each added model's name, the previous blend's weight and the AUC."""
    blend = col(models[0])
    for name in models[1:]:
        search = search_alpha(matrix, blend, col(name))
        if search.best_step is None:
            return
        blend = mix(ALPHAS[search.best_step], blend, col(name))
        yield name, ALPHAS[search.best_step], search.aucs[search.best_step]


def compare_blends(matrix: DataFrame, models: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and ``auc`` for each equal-weight ``blend_method``. The matrix must have no missing scores."""
    blends = matrix.withColumns(
        {
            "mean": mean_score(models),
            "logit_mean": sum_in_order(logit(col(name)) for name in models)
            / len(models),
        }
    )
    id_cols = ["line_no", "sentiment", "mean", "logit_mean"]
    ranked = with_position(
        blends.unpivot(id_cols, list(models), "model_name", "p"),
        ["p", "line_no"],
        ["model_name"],
    )
    # Integer rank sums give the same ordering as mean ranks and preserve ties exactly.
    blends = ranked.groupBy(*id_cols).agg(
        F.sum("position").cast("double").alias("rank_mean")
    )
    scores = blends.unpivot(
        "sentiment", ["mean", "rank_mean", "logit_mean"], "blend_method", "p"
    )
    return roc_auc(scores, ["blend_method"]).selectExpr(
        "blend_method", "n_pos + n_neg AS n_rows", "auc"
    )


def fit_meta_model(matrix: DataFrame, models: Sequence[str]) -> Combiner:
    """Fit a logistic regression on the raw model scores. The matrix must have no missing scores."""
    (n_examples,) = require_both_classes(matrix)
    examples = matrix.select("sentiment", array(*models).alias("features"))
    model = META_LEARNER.fit(examples, n_examples, DenseFeatures.unchanged(len(models)))
    return Combiner(
        dict(zip(models, model.weights.tolist(), strict=True)),
        model.intercept,
        logistic=True,
    )
