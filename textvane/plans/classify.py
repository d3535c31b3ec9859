"""The classification job: validate, refit on all examples, save the model and write the test predictions."""

import logging
import statistics
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from textvane.errors import TrainingError
from textvane.execution import (
    run_concurrently,
    pin,
    checkpoint_to_parquet,
    create_small_df,
)
from textvane.operators.auc import roc_auc
from textvane.operators.classifier import Classifier
from textvane.operators.corpus import (
    TEST,
    Corpus,
    bad_labels,
    clean_reviews,
    conform_reviews,
    filter_valid_labels,
)
from textvane.operators.ensembles import (
    ALPHAS,
    Combiner,
    fit_meta_model,
    mean_score,
    search_alpha,
)
from textvane.operators.foreign import ExternalModel
from textvane.operators.linear import Learner
from textvane.operators.pooling import WordVectors
from textvane.operators.splits import stratified_folds, stratified_holdout
from textvane.operators.supplied import EstimatorOrFactory, SuppliedModel
from textvane.plans.results import JobResult, Report
from textvane.plans.settings import STACK, JobSettings, Preset
from textvane.plans.training import TrainingResult, prepare_examples, train_bases
from textvane.sources.lines import require_existing_path
from textvane.sources.model_store import load_scorer, save_classifier
from textvane.sources.predictions import check_output_path, write_predictions
from textvane.sources.reviews import Source, load_corpus, load_delivery, read_reviews
from textvane.sources.tables import require_columns
from textvane.sources.vector_store import load_or_train_word_vectors

log = logging.getLogger(__name__)

# The holdout set is treated as an extra fold with a reserved fold number.
HOLDOUT = 0
# Model names used in reports for an ensemble's final score and the unweighted mean of a stack's base models.
COMBINED, MEAN_OF_BASES = "combined", "mean"

_VALIDATION_SCHEMA = (
    "scope string, model_name string, fold int, n_pos long, n_neg long, auc double, "
    "mean_auc double, std_auc double, alpha double, grid_auc array<double>"
)


def classify(
    spark: SparkSession,
    labeled: Source,
    test: Source | None = None,
    unlabeled: Source | None = None,
    *,
    artifacts: str,
    output: str | None = None,
    **settings,
) -> JobResult:
    """Train a classifier on tables or tab-separated files, and write its test predictions.

    ``settings`` are the fields of :class:`JobSettings`. Models, word vectors, reports and rejected rows are written
    under ``artifacts``. Predictions are written to ``output``, which defaults to ``<artifacts>/predictions.csv``.
    Without a test input, the job ends once the model is saved.
    """
    config = JobSettings(**settings)
    return classify_corpus(
        _load_job_corpus(spark, labeled, test, unlabeled, config, artifacts),
        config,
        artifacts,
        output,
    )


def stack_learners(
    spark: SparkSession,
    labeled: Source,
    test: Source | None,
    learners: (
        Mapping[str, Preset | EstimatorOrFactory]
        | Sequence[str | Preset | EstimatorOrFactory]
    ),
    *,
    artifacts: str,
    cv_folds: int = 5,
    **options,
) -> JobResult:
    """Train a stacking ensemble of custom learners, optionally with named presets, and write the test predictions.

    ``learners`` is a mapping keyed by name, or a list in which the n-th entry is named ``base_n`` unless it is a preset
    name. Each learner's score is its probability, margin or prediction, in that order of preference. ``options`` are
    passed to :func:`classify`.
    """
    if not isinstance(learners, Mapping):
        learners = {
            base if isinstance(base, str) else f"base_{n}": base
            for n, base in enumerate(learners, 1)
        }
    custom_learners = {
        name: base for name, base in learners.items() if not isinstance(base, str)
    }
    settings = {
        "mode": STACK,
        "cv_folds": cv_folds,
        "stack_models": tuple(learners),
        "own_presets": custom_learners,
    }
    return classify(spark, labeled, test, artifacts=artifacts, **settings, **options)


def validate(
    spark: SparkSession,
    labeled: Source,
    test: Source | None = None,
    unlabeled: Source | None = None,
    *,
    artifacts: str,
    **settings,
) -> DataFrame:
    """Run the classification job's validation step, without refitting or predicting, and return the metrics.

    Each base model and combined score has a row per ``scope`` enabled by the settings: ``holdout``, ``fold`` and
    ``pooled``. A row has the class counts, the exact ``auc``, the mean and population standard deviation of the
    model's fold AUCs and, for a two-model blend, the mixing weight ``alpha`` and its grid search AUCs.
    """
    config, report = JobSettings(**settings), Report()
    training, combiner = _train(
        _load_job_corpus(spark, labeled, test, unlabeled, config, artifacts),
        config,
        artifacts,
        report,
        False,
    )
    aucs = _report_validation(training.scores, combiner, report)
    report.save(spark, f"{artifacts}/reports/{config.mode}")

    scopes = [
        ("holdout" if fold == HOLDOUT else "fold", fold)
        for fold in training.fold_models
    ]
    scopes += [("pooled", 0)] * any(fold != HOLDOUT for fold in training.fold_models)
    search_metrics = (
        report.value("alpha", COMBINED),
        report.values("grid_auc", COMBINED) or None,
    )
    rows = []
    for model in _validation_score_columns(combiner):
        cv_stats = report.value("cv_auc", model), report.value(
            "cv_auc_deviation", model
        )
        for scope, fold in scopes:
            rows.append(
                (
                    scope,
                    model,
                    fold,
                    *aucs.get((scope, model, fold), (0, 0, None)),
                    *cv_stats,
                    *search_metrics,
                )
            )
    return create_small_df(spark, rows, _VALIDATION_SCHEMA)


def classify_delivery(
    spark: SparkSession,
    folder: str,
    *,
    artifacts: str,
    output: str | None = None,
    **settings,
) -> JobResult:
    """Run the job on a folder of ``labeled_*``, ``test_*`` and ``unlabeled_*`` files."""
    config = JobSettings(**settings)
    return classify_corpus(
        load_delivery(spark, folder, f"{artifacts}/quarantine"),
        config,
        artifacts,
        output,
    )


def classify_corpus(
    corpus: Corpus, settings: JobSettings, artifacts: str, output: str | None = None
) -> JobResult:
    """Run the job on a loaded corpus.

    The predictions have ``line_no``, ``id``, a score column named after each base model, and ``sentiment``. If a
    user-supplied model is not ``MLWritable``, the job logs a warning and ``model_path`` is None.
    """
    spark = corpus.labeled.sparkSession
    report = Report()
    output = output or f"{artifacts}/predictions.csv"
    check_output_path(spark, output, settings.single_file)
    training, combiner = _train(corpus, settings, artifacts, report)
    classifier = Classifier(training.inputs, training.models, combiner)

    (predictions, output_path), _, model_path = run_concurrently(
        spark,
        [
            partial(
                _predict,
                classifier,
                _apply_row_limits(corpus, settings).test,
                output,
                settings.single_file,
            ),
            partial(_report_validation, training.scores, combiner, report),
            partial(_save, spark, classifier, f"{artifacts}/models/{settings.mode}"),
        ],
    )
    report.save(spark, f"{artifacts}/reports/{settings.mode}")
    return JobResult(
        classifier, report, model_path, predictions, output_path, training.scores
    )


def fit_classifier(corpus: Corpus, settings: JobSettings, artifacts: str) -> Classifier:
    """Run only the training step. Rejected rows and trained word vectors are written under ``artifacts``."""
    training, combiner = _train(corpus, settings, artifacts, Report())
    return Classifier(training.inputs, training.models, combiner)


def predict_saved(
    spark: SparkSession,
    model: str,
    test: Source,
    output: str,
    single_file: bool = True,
    text_column: str | None = None,
) -> JobResult:
    """Write the predictions of a saved classifier, or of any saved MLlib pipeline, without training.

    A pipeline receives the raw text, in ``text_column`` if its first stage does not declare an input column. Its
    score is its probability, margin or prediction, in that order of preference.
    """
    check_output_path(spark, output, single_file)
    scorer = load_scorer(spark, model, text_column)
    predictions, output_path = _predict(
        scorer, read_reviews(spark, test, TEST), output, single_file
    )
    return JobResult(scorer, Report(), model, predictions, output_path)


def predict_unlabeled_rows(
    df: DataFrame, id_column: str, text_column: str, label_column: str, preset: Preset
) -> DataFrame:
    """Train on the rows of ``df`` that have a 0/1 label, and predict the probability ``p`` for all other rows."""
    require_columns(df, [id_column, text_column, label_column], "the table")
    reviews = conform_reviews(
        df.select(id_column, text_column, label_column).toDF(
            "line_no", "review", "sentiment"
        )
    )
    training = train_bases(
        checkpoint_to_parquet(clean_reviews(filter_valid_labels(reviews))),
        {"model": preset},
    )
    classifier = Classifier(training.inputs, training.models, Combiner({"model": 1.0}))
    return classifier.score(bad_labels(reviews)).select(
        col("line_no").alias(id_column), "p"
    )


def _load_job_corpus(
    spark: SparkSession,
    labeled: Source,
    test: Source | None,
    unlabeled: Source | None,
    settings: JobSettings,
    artifacts: str,
) -> Corpus:
    extra_text = (
        unlabeled
        if settings.use_unlabeled
        and _uses_word_vectors(settings)
        and not settings.saved_vectors
        else None
    )
    return load_corpus(spark, labeled, test, extra_text, f"{artifacts}/quarantine")


def _uses_word_vectors(settings: JobSettings) -> bool:
    return any(not preset.blocks for preset in settings.bases().values())


def _apply_row_limits(corpus: Corpus, settings: JobSettings) -> Corpus:
    corpus = corpus if settings.use_unlabeled else replace(corpus, unlabeled=None)
    return corpus.head(
        settings.max_train_rows, settings.max_test_rows, settings.max_unlabeled_rows
    )


def _train(
    corpus: Corpus,
    settings: JobSettings,
    artifacts: str,
    report: Report,
    refit: bool = True,
) -> tuple[TrainingResult, Combiner]:
    spark, presets, corpus = (
        corpus.labeled.sparkSession,
        settings.bases(),
        _apply_row_limits(corpus, settings),
    )

    def split_examples() -> tuple[DataFrame, dict[int, Column]]:
        examples, n_invalid_labels = prepare_examples(
            corpus.labeled, f"{artifacts}/quarantine"
        )
        report.add("bad_labels", n_invalid_labels)
        return examples, _validation_folds(examples, settings)

    def get_word_vectors() -> WordVectors | None:
        if not _uses_word_vectors(settings):
            return None
        if settings.saved_vectors:
            return WordVectors(
                spark.read.parquet(require_existing_path(spark, settings.saved_vectors))
            )
        return WordVectors(
            load_or_train_word_vectors(
                corpus.stacked(), settings.vectors, f"{artifacts}/word_vectors"
            ).table
        )

    (examples, folds), vectors = run_concurrently(
        spark, [split_examples, get_word_vectors]
    )
    broadcast_limits = settings.max_shared_terms, settings.max_shared_weights
    training = train_bases(examples, presets, folds, vectors, refit, *broadcast_limits)
    for fold, models in [*training.fold_models.items(), (None, training.models)]:
        for name, model in models.items():
            if isinstance(presets[name].learner, Learner):
                report.add("iterations", model.iterations, name, fold)
                report.add("converged", model.converged, name, fold)
    return training, _fit_combiner(training.scores, list(presets), settings, report)


def _validation_folds(examples: DataFrame, settings: JobSettings) -> dict[int, Column]:
    """Return the filter condition that selects each fold's validation rows.

    Stacking needs no holdout set, and a two-model blend uses cross-validation only to tune its mixing weight.
    """
    folds = {}
    if settings.mode != STACK and settings.holdout_ratio:
        folds[HOLDOUT] = stratified_holdout(
            examples, settings.holdout_ratio, settings.seed
        )
    if settings.cv_folds > 1 and (not settings.is_pair or settings.search_alpha):
        fold_column = stratified_folds(examples, settings.cv_folds, settings.seed)
        folds |= {fold: fold_column == fold for fold in range(1, settings.cv_folds + 1)}
    return folds


def _fit_combiner(
    scores: DataFrame, names: Sequence[str], settings: JobSettings, report: Report
) -> Combiner:
    if settings.mode == STACK:
        meta_model = fit_meta_model(scores, names)
        report_meta_model(meta_model, report)
        return meta_model
    if not settings.is_pair:
        return Combiner({names[0]: 1.0})

    alpha = settings.alpha
    if settings.search_alpha:
        is_holdout = col("fold") == HOLDOUT
        search = search_alpha(
            scores.filter(~is_holdout if settings.cv_folds > 1 else is_holdout),
            *map(col, names),
        )
        if search.best_step is None:
            raise TrainingError(
                "the search for a mixing weight needs held-out examples of both classes"
            )
        for step, auc in enumerate(search.aucs):
            report.add("grid_auc", auc, COMBINED, step)
        alpha = ALPHAS[search.best_step]
    report.add("alpha", alpha, COMBINED)
    return Combiner({names[0]: alpha, names[1]: 1.0 - alpha})


def report_meta_model(meta_model: Combiner, report: Report) -> None:
    """Record the stacking meta-model's weights and intercept."""
    report.add_all("meta_weight", meta_model.weights)
    report.add("meta_intercept", meta_model.intercept, COMBINED)


def _validation_score_columns(combiner: Combiner) -> dict[str, Column]:
    scores = {name: col(name) for name in combiner.weights}
    if len(scores) > 1 or combiner.logistic:
        scores[COMBINED] = combiner.score()
    if combiner.logistic:
        scores[MEAN_OF_BASES] = mean_score(list(combiner.weights))
    return scores


def _report_validation(
    scores: DataFrame, combiner: Combiner, report: Report
) -> dict[tuple, tuple]:
    """Record each model's holdout, per-fold and pooled AUC, computed in a single pass.

    The combined score's AUC is in-sample if it was tuned on the same rows. Returns the class counts and AUC, keyed
    by scope, model and fold.
    """
    score_columns = _validation_score_columns(combiner)
    long_scores = scores.withColumns(score_columns).unpivot(
        ["fold", "sentiment"], list(score_columns), "model", "p"
    )
    scope_expr = f"""inline(IF(fold = {HOLDOUT},
        array(struct('holdout' AS scope, 0 AS part)),
        array(struct('fold' AS scope, fold AS part), struct('pooled' AS scope, 0 AS part))))"""
    scoped_scores = long_scores.selectExpr("model", "sentiment", "p", scope_expr)
    aucs = sorted(roc_auc(scoped_scores, ["scope", "model", "part"]).collect())
    for row in aucs:
        report.add(f"{row.scope}_auc", row.auc, row.model, row.part or None)
    for model in score_columns:
        if fold_aucs := [
            auc for auc in report.values("fold_auc", model) if auc is not None
        ]:
            report.add("cv_auc", statistics.fmean(fold_aucs), model)
            report.add("cv_auc_deviation", statistics.pstdev(fold_aucs), model)
    return {row[:3]: row[3:] for row in aucs}


def _save(spark: SparkSession, classifier: Classifier, path: str) -> str | None:
    for name, base in classifier.bases.items():
        if isinstance(base, SuppliedModel) and not base.is_writable:
            log.warning(
                "the classifier is not saved, because its base %s is not MLWritable",
                name,
            )
            return None
    save_classifier(spark, classifier, path)
    return path


def _predict(
    classifier: Classifier | ExternalModel,
    test: DataFrame | None,
    output: str,
    single_file: bool,
) -> tuple[DataFrame | None, str | None]:
    if test is None:
        return None, None
    predictions = pin(
        classifier.score(test.drop("sentiment")).withColumnRenamed("p", "sentiment")
    )
    return predictions, write_predictions(predictions, output, single_file)
