"""End-to-end jobs that read the review tables, save a model and write a prediction file.

Most return the test predictions, with the job's main metrics as constant columns.
"""

import math
from functools import partial, reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import IDF, HashingTF, Normalizer, RegexTokenizer, StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from textvane.execution import cached, run_concurrently, scratch_folder
from textvane.functions.ngrams import WORDS_1_2
from textvane.operators.corpus import (
    LABELED,
    TEST,
    UNLABELED,
    clean_reviews,
    filter_valid_labels,
)
from textvane.operators.supplied import TrainingSetSize
from textvane.operators.vocabulary import TermBlock
from textvane.operators.weight_tables import BIAS
from textvane.plans.classify import (
    COMBINED,
    classify,
    predict_saved,
    stack_learners,
    validate,
)
from textvane.plans.export import export_classifier
from textvane.plans.neural import classify_neural
from textvane.plans.recipe import blend_linear_and_neural
from textvane.plans.results import JobResult
from textvane.plans.settings import (
    DEFAULT_STACK,
    WEAK_REGULARIZATION,
    WORD_VECTORS,
    Preset,
)
from textvane.plans.stacking import predict_stack, stack_files
from textvane.plans.tuning import tune
from textvane.queries.inputs import BASE_MODELS, reviews, reviews_path
from textvane.sources.model_store import load_saved_weights
from textvane.sources.tables import table_path

# Output column for each base model in the default stack, and test prediction file for each external model.
_STACK_COLUMNS = dict(
    zip(DEFAULT_STACK, ("p_c2", "p_c8", "p_word13", "p_char36", "p_nbsvm"), strict=True)
)
_BASE_FILES = {
    base: f"run_{run_no:02d}.csv"
    for base, run_no in zip(BASE_MODELS, (3, 2, 4, 7, 6), strict=True)
}
_FULL_VOCABULARY = {
    "mode": "tfidf_word13",
    "tfidf_max_terms": None,
    "max_shared_terms": 0,
    "holdout_ratio": 0,
}


def submit_tfidf_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run logistic regression on word TF-IDF features."""
    return _run_single_model(spark, data_dir, "tfidf_word")


def submit_tfidf_char(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run logistic regression on character TF-IDF features, which are robust to misspellings."""
    return _run_single_model(spark, data_dir, "tfidf_char")


def submit_tfidf_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recommended baseline: word and character TF-IDF, with holdout and 5-fold cross-validation."""
    return _run_single_model(spark, data_dir, "tfidf_both", "cv_auc", cv_folds=5)


def submit_nbsvm_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run NBSVM, a linear model with class-ratio feature weighting, on word n-grams."""
    return _run_single_model(spark, data_dir, "nbsvm_word")


def submit_nbsvm_char(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run NBSVM on character n-grams."""
    return _run_single_model(spark, data_dir, "nbsvm_char")


def submit_nbsvm_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run NBSVM on word and character n-grams."""
    return _run_single_model(spark, data_dir, "nbsvm_both")


def submit_nbsvm_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run NBSVM on word and character n-grams, training to convergence with C=4."""
    return _run_single_model(spark, data_dir, "nbsvm_both", nb_converge=True)


def submit_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run logistic regression on mean-pooled word vectors learned from all reviews."""
    return _run_single_model(spark, data_dir, WORD_VECTORS)


def submit_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the TF-IDF and word-vector models with equal weights."""
    result = _run_classification(spark, data_dir, mode="ensemble")
    return _select_with_base_scores(result, "p_tfidf", "p_vectors").select(
        "*", _metric_column(result, "holdout_auc", COMBINED)
    )


def submit_ensemble_searched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the TF-IDF and word-vector models, tuning the weight with 5-fold cross-validation."""
    result = _run_classification(
        spark, data_dir, mode="ensemble", search_alpha=True, cv_folds=5
    )
    return _select_with_base_scores(result, "p_tfidf", "p_vectors").select(
        "*", *_alpha_search_columns(result)
    )


def submit_blend_tfidf_nbsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the TF-IDF and NBSVM models with equal weights."""
    result = _run_classification(spark, data_dir, mode="blend_tfidf_nbsvm")
    return _select_with_base_scores(result, "p_tfidf", "p_nbsvm").select(
        "*", _metric_column(result, "holdout_auc", COMBINED)
    )


def submit_blend_searched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the TF-IDF and NBSVM models, tuning the weight on the holdout set."""
    result = _run_classification(
        spark, data_dir, mode="blend_tfidf_nbsvm", search_alpha=True
    )
    return _select_with_base_scores(result, "p_tfidf", "p_nbsvm").select(
        "*", *_alpha_search_columns(result)
    )


def submit_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack the five default base models, fitting the meta-model on out-of-fold scores from five folds."""
    result = _run_classification(spark, data_dir, mode="stack", cv_folds=5)
    predictions = _select_with_base_scores(result, *_STACK_COLUMNS.values())
    return predictions.withColumn(
        "meta_auc", _metric_column(result, "pooled_auc", COMBINED)
    )


def submit_stack_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack a logistic regression, a linear SVM and a word-vector model using three folds."""
    result = _run_classification(
        spark,
        data_dir,
        mode="stack",
        cv_folds=3,
        stack_models=("tfidf_word", "svm_word", WORD_VECTORS),
    )
    predictions = _select_with_base_scores(result, "p_tfidf", "p_svm", "p_vectors")
    return predictions.withColumn(
        "meta_auc", _metric_column(result, "pooled_auc", COMBINED)
    )


def stack_supplied_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack MLlib's random forest, linear SVM and ridge regression on mean-pooled saved word vectors.

    They output a probability, a margin and a regression value, respectively. Training rows get out-of-fold scores.
    """
    estimators = {
        "p_forest": RandomForestClassifier(
            numTrees=100, maxDepth=6, minInstancesPerNode=5, maxBins=16, seed=42
        ),
        "p_hinge": LinearSVC(
            regParam=WEAK_REGULARIZATION, maxIter=30, standardization=False
        ),
        "p_ridge": _build_ridge_regression,
    }
    result = stack_learners(
        spark,
        reviews_path(data_dir, LABELED),
        reviews_path(data_dir, TEST),
        estimators,
        artifacts=scratch_folder(spark, "job"),
        saved_vectors=table_path(data_dir, "word_vectors"),
    )
    scores = _union_oof_and_test_scores(
        result.validation.withColumn("p", result.model.combiner.score()),
        result,
        *estimators,
    )
    return scores.withColumn("meta_auc", _metric_column(result, "pooled_auc", COMBINED))


def blend_supplied_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the word TF-IDF model with MLlib's naive Bayes on the same terms, tuning the weight on three folds."""
    bayes_presets = {
        "bayes": Preset(NaiveBayes(smoothing=0.1), (TermBlock(WORDS_1_2),))
    }
    settings = {
        "mode": "pair",
        "pair_models": ("tfidf_word", *bayes_presets),
        "own_presets": bayes_presets,
    }
    result = _run_classification(
        spark, data_dir, **settings, search_alpha=True, cv_folds=3
    )
    metric_cols = (
        _metric_column(result, name, "bayes").alias(f"bayes_{name}")
        for name in ("holdout_auc", "cv_auc")
    )
    return _select_with_base_scores(result, "p_tfidf", "p_bayes").select(
        "*", *_alpha_search_columns(result), *metric_cols
    )


def tune_and_export_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the weighting (TF-IDF or class ratio) and three C values, then score with the reloaded best model."""
    paths = reviews_path(data_dir, LABELED), reviews_path(data_dir, TEST)
    result = tune(spark, *paths, artifacts=scratch_folder(spark, "job"))
    tuning_cols = {
        "mean_aucs": lit(result.report.values("mean_auc")),
        "best": _metric_column(result, "best").cast("int"),
    }
    return _union_oof_and_test_scores(result.validation, result).withColumns(
        tuning_cols
    )


def predict_exported_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a blend of word TF-IDF and saved word vectors, export it as a ``PipelineModel``, and predict with it."""
    job_dir = scratch_folder(spark, "job")
    vectors_path = table_path(data_dir, "word_vectors")
    settings = {
        "mode": "pair",
        "pair_models": ("tfidf_word", WORD_VECTORS),
        "saved_vectors": vectors_path,
        "holdout_ratio": 0,
    }
    trained = classify(
        spark, reviews_path(data_dir, LABELED), artifacts=job_dir, **settings
    )
    exported = export_classifier(spark, trained.model_path, f"{job_dir}/exported")
    return predict_saved(
        spark, exported.model_path, reviews_path(data_dir, TEST), f"{job_dir}/mix.csv"
    ).predictions


def predict_foreign_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with three saved native MLlib pipelines that output a probability, a margin or a regression value.

    They are trained on hashed word features from the raw examples, with labels reindexed by a ``StringIndexer``.
    """
    job_dir = scratch_folder(spark, "job")
    examples = filter_valid_labels(reviews(spark, data_dir))
    stages = [
        StringIndexer(inputCol="sentiment", outputCol="label"),
        RegexTokenizer(inputCol="review", outputCol="words", pattern=r"\W+"),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=2**15),
        IDF(inputCol="counts", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
    ]
    feature_model = Pipeline(stages=stages).fit(examples)

    def fit_and_predict(
        name: str, estimator_cls: type, train_df: DataFrame
    ) -> DataFrame:
        model = estimator_cls(regParam=1e-3, maxIter=30, standardization=False).fit(
            train_df
        )
        PipelineModel([feature_model, model]).save(f"{job_dir}/{name}")
        result = predict_saved(
            spark,
            f"{job_dir}/{name}",
            reviews_path(data_dir, TEST),
            f"{job_dir}/{name}.csv",
        )
        return result.predictions.select(
            lit(name).alias("model_name"), "line_no", "id", "sentiment"
        )

    estimators = {
        "logistic": LogisticRegression,
        "hinge": LinearSVC,
        "ridge": LinearRegression,
    }
    with cached(
        feature_model.transform(examples).select("features", "label")
    ) as train_df:
        results = run_concurrently(
            spark,
            (
                partial(fit_and_predict, name, estimator_cls, train_df)
                for name, estimator_cls in estimators.items()
            ),
        )
    return reduce(DataFrame.union, results)


def submit_full_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run logistic regression on all eligible word 1- to 3-grams and return test predictions with their features.

    The vocabulary is kept in a DataFrame regardless of its size.
    """
    result = _run_classification(spark, data_dir, **_FULL_VOCABULARY)
    features = result.model.bases["tfidf_word13"].features
    features_df = features.with_features(
        clean_reviews(reviews(spark, data_dir, TEST).select("line_no", "review"))
    )
    n_features = lit(features.size).cast("long").alias("n_features")
    return result.predictions.join(features_df, "line_no").select(
        "line_no", "id", n_features, "indices", "vals", "sentiment"
    )


def submit_table_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the full-vocabulary model with its weights in a DataFrame, so no single node holds them all."""
    result = _run_classification(
        spark, data_dir, **_FULL_VOCABULARY, max_shared_weights=0
    )
    iterations = _metric_column(result, "iterations", "tfidf_word13").cast("int")
    return result.predictions.select("line_no", "id", "sentiment", iterations)


def predict_saved_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test reviews with the pretrained stacked ensemble in ``stack_weights``."""
    stack_path = table_path(data_dir, "stack_weights")
    output_path = f"{scratch_folder(spark, 'job')}/stack.csv"
    predictions = predict_stack(
        spark, stack_path, reviews_path(data_dir, TEST), output_path
    ).predictions
    return predictions.withColumnsRenamed(_STACK_COLUMNS).select(
        "line_no", "id", *_STACK_COLUMNS.values(), "sentiment"
    )


def stack_prediction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack five external models' prediction files using a meta-model fitted on their out-of-fold scores."""
    job_dir = scratch_folder(spark, "job")
    result = stack_files(
        spark,
        reviews_path(data_dir, LABELED),
        table_path(data_dir, "heldout_scores"),
        _BASE_FILES,
        rows=table_path(data_dir, "submission_rows"),
        artifacts=job_dir,
        output=f"{job_dir}/stack.csv",
    )
    return result.predictions.select("*", _metric_column(result, "meta_auc", COMBINED))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report holdout, per-fold and pooled AUC for the TF-IDF model, the NBSVM model and their best blend."""
    settings = {"mode": "blend_tfidf_nbsvm", "search_alpha": True, "cv_folds": 5}
    metrics_df = validate(
        spark,
        reviews_path(data_dir, LABELED),
        artifacts=scratch_folder(spark, "job"),
        **settings,
    )
    return metrics_df.replace(
        {"tfidf_both": "tfidf", "nbsvm_both": "nbsvm", COMBINED: "mix"},
        subset=["model_name"],
    )


def train_and_save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the word TF-IDF model without a test table, and read its weights back."""
    result = classify(
        spark,
        reviews_path(data_dir, LABELED),
        artifacts=scratch_folder(spark, "job"),
        mode="tfidf_word",
    )
    weights = load_saved_weights(spark, result.model_path)
    return weights.selectExpr(
        "block", "term", f"IF(block = '{BIAS}', NULL, factor) AS idf", "weight"
    )


def submit_neural_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the saved attention model on 10% of the examples, then score the test reviews."""
    result = classify_neural(
        spark,
        reviews_path(data_dir, LABELED),
        reviews_path(data_dir, TEST),
        model=table_path(data_dir, "encoder_weights"),
        artifacts=scratch_folder(spark, "job"),
    )
    return result.predictions.select(
        "*",
        _metric_column(result, "n_valid").cast("long"),
        _metric_column(result, "valid_auc"),
    )


def train_score_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a TF-IDF and a neural prediction file, and blend the two files by rank."""
    job_dir = scratch_folder(spark, "job")
    return blend_linear_and_neural(
        spark,
        reviews_path(data_dir, LABELED),
        reviews_path(data_dir, TEST),
        model=table_path(data_dir, "encoder_weights"),
        artifacts=job_dir,
        output=f"{job_dir}/blend.csv",
    )


def _run_classification(spark: SparkSession, data_dir: str, **settings) -> JobResult:
    paths = (reviews_path(data_dir, split) for split in (LABELED, TEST, UNLABELED))
    return classify(spark, *paths, artifacts=scratch_folder(spark, "job"), **settings)


def _run_single_model(
    spark: SparkSession, data_dir: str, mode: str, *extra_metrics: str, **settings
) -> DataFrame:
    result = _run_classification(spark, data_dir, mode=mode, **settings)
    metric_cols = (
        _metric_column(result, name, mode) for name in ("holdout_auc", *extra_metrics)
    )
    return result.predictions.select("line_no", "id", "sentiment", *metric_cols)


def _build_ridge_regression(examples: TrainingSetSize) -> LinearRegression:
    """Build a ridge regression that minimizes the sum of squared errors plus the sum of squared weights.

    MLlib applies its penalty relative to the mean error and divides it by the label standard deviation. A constant
    feature makes it solve the normal equations iteratively, which needs no data scans and can run to convergence.
    """
    positive_rate = examples.n_positive / examples.n_examples
    reg_param = math.sqrt(positive_rate * (1 - positive_rate)) / examples.n_examples
    return LinearRegression(
        regParam=reg_param,
        standardization=False,
        solver="normal",
        maxIter=2000,
        tol=1e-10,
    )


def _union_oof_and_test_scores(
    oof_df: DataFrame, result: JobResult, *base_cols: str
) -> DataFrame:
    """Union the training examples' out-of-fold scores with the test reviews' final scores."""
    test_df = result.predictions.selectExpr(
        f"'{TEST}'", "line_no", "int(NULL)", *base_cols, "sentiment"
    )
    return oof_df.selectExpr(
        f"'{LABELED}' AS corpus", "line_no", "fold", *base_cols, "p"
    ).union(test_df)


def _select_with_base_scores(result: JobResult, *aliases: str) -> DataFrame:
    """Select the predictions, renaming the base model score columns to ``aliases``."""
    score_cols = (
        col(base).alias(alias)
        for base, alias in zip(result.model.bases, aliases, strict=True)
    )
    return result.predictions.select("line_no", "id", *score_cols, "sentiment")


def _metric_column(result: JobResult, name: str, model: str | None = None) -> Column:
    return lit(result.report.value(name, model)).cast("double").alias(name)


def _alpha_search_columns(result: JobResult) -> tuple[Column, Column]:
    return _metric_column(result, "alpha", COMBINED), lit(
        result.report.values("grid_auc", COMBINED)
    ).alias("grid_auc")
