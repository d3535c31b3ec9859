"""Pipeline stage that maps raw reviews to probabilities using any classification job mode, including ensembles."""

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasSeed,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from textvane.errors import SettingsError
from textvane.execution import Scratch
from textvane.ml.params import Stage, StageWithData, param
from textvane.ml.rows import as_reviews, with_line_no
from textvane.operators.classifier import Classifier
from textvane.operators.corpus import Corpus, conform_reviews
from textvane.plans.classify import fit_classifier
from textvane.plans.settings import STACK, JobSettings
from textvane.sources.model_store import load_classifier, save_classifier


class _ColumnParams(HasInputCol, HasProbabilityCol, HasPredictionCol, Params):
    """Input and output column params for a classifier."""


class _TrainingParams(HasLabelCol, HasSeed, Params):
    mode = param(
        "mode",
        "a base model, a named mix of two, pair or stack",
        TypeConverters.toString,
    )
    bases = param(
        "bases", "the base models of a pair or a stack", TypeConverters.toListString
    )
    numFolds = param(
        "numFolds",
        "the folds that a stack or a searched weight is fitted on",
        TypeConverters.toInt,
    )
    alpha = param(
        "alpha", "the weight of the first of two models", TypeConverters.toFloat
    )
    searchAlpha = param(
        "searchAlpha",
        "whether to choose alpha on out-of-fold scores",
        TypeConverters.toBoolean,
    )
    maxTerms = param(
        "maxTerms",
        "the most frequent terms to keep of each block; 0 for all",
        TypeConverters.toInt,
    )
    maxSharedTerms = param(
        "maxSharedTerms",
        "a larger vocabulary is joined, not sent to tasks",
        TypeConverters.toInt,
    )
    savedVectors = param(
        "savedVectors",
        "a table of word and embedding; empty to learn one",
        TypeConverters.toString,
    )
    keyCol = param(
        "keyCol",
        "a unique column that decides the folds; empty for row order",
        TypeConverters.toString,
    )


class ReviewClassifier(Stage, Estimator, _ColumnParams, _TrainingParams):
    """Fits text cleaning, features, base models and their blend or meta-model. Ignores rows not labelled 0 or 1.

    Under ``CrossValidator`` the blend weight or meta-model is also refitted for each fold, so validation rows
    never leak into any part of an ensemble.
    """

    defaults = {
        "inputCol": "review",
        "labelCol": "sentiment",
        "mode": JobSettings.mode,
        "bases": list(JobSettings.stack_models),
        "numFolds": 5,
        "alpha": JobSettings.alpha,
        "searchAlpha": False,
        "maxTerms": JobSettings.tfidf_max_terms,
        "maxSharedTerms": JobSettings.max_shared_terms,
        "savedVectors": "",
        "keyCol": "",
        "seed": JobSettings.seed,
    }

    def settings(self) -> JobSettings:
        """Build job settings from the params, with no holdout set and cross-validation only if fitting requires it."""
        needs_folds = self["mode"] == STACK or self["searchAlpha"]
        if needs_folds and self["numFolds"] < 2:
            raise SettingsError("a stack or a searched weight needs at least two folds")
        return JobSettings(
            mode=self["mode"],
            stack_models=tuple(self["bases"]),
            pair_models=tuple(self["bases"]),
            cv_folds=self["numFolds"] if needs_folds else 0,
            holdout_ratio=0,
            alpha=self["alpha"],
            search_alpha=self["searchAlpha"],
            tfidf_max_terms=self["maxTerms"],
            nb_max_terms=self["maxTerms"],
            max_shared_terms=self["maxSharedTerms"],
            saved_vectors=self["savedVectors"],
            seed=self["seed"],
        )

    def _fit(self, dataset: DataFrame) -> "ReviewClassifierModel":
        settings, key = self.settings(), self["keyCol"]
        columns = col(self["inputCol"]).alias("review"), col(self["labelCol"]).alias(
            "sentiment"
        )
        df = (
            dataset.select(col(key).alias("line_no"), *columns)
            if key
            else with_line_no(dataset.select(*columns))
        )
        artifacts_dir = Scratch(dataset.sparkSession, "classifier").folder
        classifier = fit_classifier(
            Corpus(conform_reviews(df)), settings, artifacts_dir
        )
        return self._copyValues(ReviewClassifierModel(classifier)._resetUid(self.uid))


class ReviewClassifierModel(StageWithData, Model, _ColumnParams):
    """Adds probabilities for classes 0 and 1 and the predicted class (0 on a tie). Null text is treated as empty."""

    defaults = {"inputCol": "review"}

    def __init__(self, classifier: Classifier | None = None) -> None:
        super().__init__()
        self.classifier = classifier

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored = self.classifier.score(
            as_reviews(dataset, self["inputCol"], numbered=self.classifier.needs_join)
        )
        probability = array_to_vector(array(1 - col("p"), "p")).alias(
            self["probabilityCol"]
        )
        return scored.select(
            "_row.*",
            probability,
            (col("p") > 0.5).cast("double").alias(self["predictionCol"]),
        )

    def _save_data(self, spark: SparkSession, path: str) -> dict:
        save_classifier(spark, self.classifier, path)
        return {}

    def _load_data(self, spark: SparkSession, path: str, metadata: dict) -> None:
        self.classifier = load_classifier(spark, path)
