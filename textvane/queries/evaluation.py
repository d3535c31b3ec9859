"""Model evaluation and ensembling based on the out-of-fold scores in ``heldout_scores``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from textvane.execution import pin, scratch_folder, create_small_df
from textvane.functions.scores import mix
from textvane.operators import auc, ensembles
from textvane.operators.alignment import METHODS
from textvane.plans.classify import report_meta_model
from textvane.plans.results import Report
from textvane.queries.inputs import BASE_MODELS, read_raw_reviews
from textvane.sources.tables import read_table

_SHORT_NAMES = {name: name.replace("base_", "p_") for name in BASE_MODELS}


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact AUC, pooled across folds."""
    return auc.roc_auc(_read_labeled_scores(spark, data_dir), ["model_name"])


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's AUC to within 0.002 without sorting the scores."""
    return auc.approximate_auc(_read_labeled_scores(spark, data_dir), ["model_name"])


def fold_auc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of each model's per-fold AUC."""
    return auc.summarize_folds(
        auc.roc_auc(_read_labeled_scores(spark, data_dir), ["model_name", "fold"]),
        ["model_name"],
    )


def oof_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the base models' per-fold and pooled AUC, and the per-fold AUC of their mean score."""
    return ensembles.build_fold_report(
        _read_labeled_scores(spark, data_dir), BASE_MODELS
    )


def blend_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the first two base models with equal weights."""
    pairs = ensembles.pivot_scores(
        read_table(spark, data_dir, "heldout_scores"), BASE_MODELS[:2]
    )
    return pairs.withColumnsRenamed(_SHORT_NAMES).withColumn(
        "p", mix(0.5, col("p_a"), col("p_b"))
    )


def search_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC of each candidate blend weight for the first two base models and flag the best one."""
    model_pair = BASE_MODELS[:2]
    search = ensembles.search_alpha(
        _build_score_matrix(spark, data_dir, model_pair).dropna(), *map(col, model_pair)
    )
    rows = (
        (step, alpha, search.n_rows, search.aucs[step], step == search.best_step)
        for step, alpha in enumerate(ensembles.ALPHAS)
    )
    return create_small_df(
        spark, rows, "step int, alpha double, n_rows long, auc double, best boolean"
    )


def level1_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the meta-model's training table: each example's label and its score from every base model."""
    matrix = _build_score_matrix(spark, data_dir).withColumn(
        "complete", ensembles.mean_score(BASE_MODELS).isNotNull()
    )
    return matrix.withColumnsRenamed(_SHORT_NAMES)


def stack_meta_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a stacking meta-model on the complete rows, save its weights as a report, and return its scores and AUC."""
    matrix = pin(_build_score_matrix(spark, data_dir).dropna())
    meta_model = ensembles.fit_meta_model(matrix, BASE_MODELS)
    report = Report()
    report_meta_model(meta_model, report)
    report.save(spark, scratch_folder(spark, "report"))
    scores = matrix.select("line_no", "sentiment", meta_model.score().alias("p"))
    return scores.withColumn("auc", lit(auc.overall_auc(scores)))


def chain_alpha_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily add the base models to a blend one at a time, searching for the best weight at each step."""
    steps = ensembles.fit_greedy_blend(
        pin(_build_score_matrix(spark, data_dir).dropna()), BASE_MODELS
    )
    rows = ((round_no, *step) for round_no, step in enumerate(steps, 1))
    return create_small_df(
        spark, rows, "round_no int, model_name string, alpha double, auc double"
    )


def compare_blend_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC of each blending method applied to the base models."""
    methods = create_small_df(
        spark, ((method,) for method in METHODS), "blend_method string"
    )
    aucs = ensembles.compare_blends(
        _build_score_matrix(spark, data_dir).dropna(), BASE_MODELS
    )
    return methods.join(aucs, "blend_method", "left").fillna(0, "n_rows")


def _read_labeled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensembles.with_labels(
        read_table(spark, data_dir, "heldout_scores"), read_raw_reviews(spark, data_dir)
    )


def _build_score_matrix(
    spark: SparkSession, data_dir: str, models: Sequence[str] = BASE_MODELS
) -> DataFrame:
    scores = read_table(spark, data_dir, "heldout_scores")
    return ensembles.build_score_matrix(
        scores, read_raw_reviews(spark, data_dir), models
    )
