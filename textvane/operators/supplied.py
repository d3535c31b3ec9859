"""Adapters for using any ``pyspark.ml`` estimator as a base model, regardless of its output type."""

import math
from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Params
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, element_at, struct
from pyspark.sql.types import ArrayType

from textvane.errors import SettingsError
from textvane.execution import cached
from textvane.functions.scores import sigmoid
from textvane.operators.linear import MAX_ENTRIES_PER_PARTITION, Features

# Default column name for each MLlib column param.
_DEFAULT_COLUMNS = {
    "featuresCol": "features",
    "labelCol": "label",
    "probabilityCol": "probability",
    "rawPredictionCol": "rawPrediction",
    "predictionCol": "prediction",
}
_OUTPUT_PARAMS = ("probabilityCol", "rawPredictionCol", "predictionCol")
_ENTRIES_PER_PARTITION = 2_000_000
# Training shuffles several dense arrays per partition, so a partition should hold far more values than those arrays.
_ENTRIES_PER_FEATURE = 48


class TrainingSetSize(NamedTuple):
    """Total and positive example counts for a single fit."""

    n_examples: int
    n_positive: int


# An estimator, or a factory called once per fit, e.g. to scale regularization with the training set size.
EstimatorOrFactory = Estimator | Callable[[TrainingSetSize], Estimator]


@dataclass(frozen=True)
class SuppliedModel:
    """A fitted MLlib model and its input features. The model is only invoked through ``transform``."""

    features: Features
    model: Transformer
    features_column: str

    @property
    def is_writable(self) -> bool:
        """Whether the model supports MLlib persistence. Pure Python models may not."""
        return _is_writable(self.model)

    def with_score(self, texts: DataFrame, output_col: str) -> DataFrame:
        """Add each text's :func:`positive_class_score`, avoiding name collisions between input and model columns."""
        vectors = self.features.with_vectors(texts, "_vector")
        inputs = vectors.select(
            struct(*texts.columns).alias("_text"),
            col("_vector").alias(self.features_column),
        )
        predictions = self.model.transform(inputs)
        return predictions.select(
            "_text.*", positive_class_score(self.model, predictions).alias(output_col)
        )


@dataclass(frozen=True)
class SuppliedLearner:
    """Fits a copy of a user-supplied estimator on each training set.

    The estimator receives a feature vector in ``featuresCol`` and a 0/1 label in ``labelCol``. For estimators without
    these params, such as a ``Pipeline``, the columns default to ``features`` and ``label``.
    """

    estimator: EstimatorOrFactory

    def __post_init__(self) -> None:
        if not (isinstance(self.estimator, Estimator) or callable(self.estimator)):
            raise SettingsError(
                f"{self.estimator!r} is neither an estimator nor a function that makes one"
            )

    def fit(
        self, examples: DataFrame, n_examples: int, features: Features
    ) -> SuppliedModel:
        """Train on ``examples``, which must contain both classes and the input column required by ``features``."""
        with cache_training_vectors(examples, n_examples, features) as vectors_df:
            return self.fit_vectors(vectors_df, n_examples, features)

    def fit_vectors(
        self, rows: DataFrame, n_examples: int, features: Features
    ) -> SuppliedModel:
        """Train on the output of :func:`cache_training_vectors`, which can be shared across learners."""
        estimator = self.estimator
        if not isinstance(estimator, Estimator):
            estimator = estimator(
                TrainingSetSize(n_examples, rows.filter("sentiment = 1").count())
            )
        features_col, label_col = (
            _get_column_name(estimator, param) for param in ("featuresCol", "labelCol")
        )
        vector = col("_vector").alias(
            features_col, metadata=vector_size_metadata(features.size)
        )
        model = estimator.copy().fit(
            rows.select(vector, col("sentiment").cast("double").alias(label_col))
        )
        return SuppliedModel(features, model, features_col)


def cache_training_vectors(
    examples: DataFrame,
    n_examples: int,
    features: Features,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that caches each example's feature vector and label.

    Rows are partitioned and sorted by ``line_no`` only, so learners that sample rows are reproducible across clusters.
    If the examples are still text and ``prepare`` adds the feature input column without a join, only the text is
    shuffled, which is much smaller than the vectors.
    """
    min_entries = min(
        _ENTRIES_PER_FEATURE * features.size, MAX_ENTRIES_PER_PARTITION // 2
    )
    n_partitions = max(
        2,
        math.ceil(
            features.n_entries(n_examples) / max(_ENTRIES_PER_PARTITION, min_entries)
        ),
    )

    def repartition_and_sort(rows: DataFrame, value_col: str) -> DataFrame:
        partitioned_df = rows.select("line_no", value_col, "sentiment").repartition(
            n_partitions, "line_no"
        )
        return partitioned_df.sortWithinPartitions("line_no")

    if prepare:
        vectors_df = features.with_vectors(
            prepare(repartition_and_sort(examples, "clean")), "_vector"
        )
    else:
        vectors_df = repartition_and_sort(
            features.with_vectors(examples, "_vector"), "_vector"
        )
    return cached(vectors_df.select("_vector", "sentiment"))


def positive_class_score(model: Transformer, predictions: DataFrame) -> Column:
    """Derive a positive-class score in [0, 1] from a model's output columns.

    Uses the probability of class 1 if available, falling back to the sigmoid of the margin and then to the sigmoid of
    the prediction. Each may be a scalar, or a vector or array whose last element corresponds to class 1.

    ``StringIndexer`` indexes labels by frequency. For a pipeline trained on indexed labels, class 1 is the label that
    sorts last, regardless of its index.
    """
    stages = flatten_stages(model)
    predictor = next(
        (
            stage
            for stage in reversed(stages)
            if any(map(stage.hasParam, _OUTPUT_PARAMS))
        ),
        model,
    )
    positive_index = _find_positive_class_index(
        stages, _get_column_name(predictor, "labelCol")
    )
    for param in _OUTPUT_PARAMS:
        if (output_col := _get_column_name(predictor, param)) in predictions.columns:
            value = col(output_col)
            data_type = predictions.schema[output_col].dataType
            if isinstance(data_type, VectorUDT | ArrayType):
                class_scores = (
                    vector_to_array(value)
                    if isinstance(data_type, VectorUDT)
                    else value
                )
                value = element_at(
                    class_scores, -1 if positive_index is None else positive_index + 1
                )
            elif positive_index == 0:
                value = -value if param == "rawPredictionCol" else 1 - value
            return (
                value.cast("double")
                if param == "probabilityCol"
                else sigmoid(value.cast("double"))
            )
    raise SettingsError(
        f"{type(predictor).__name__} gives no probability, margin or prediction"
    )


def flatten_stages(model: Transformer) -> list[Transformer]:
    """Return a model's stages in execution order, unwrapping nested pipelines and tuned models."""
    if isinstance(model, PipelineModel):
        return [stage for child in model.stages for stage in flatten_stages(child)]
    return flatten_stages(model.bestModel) if hasattr(model, "bestModel") else [model]


def vector_size_metadata(size: int) -> dict:
    """Build column metadata that lets MLlib stages determine the vector size without reading any rows."""
    return {"ml_attr": {"num_attrs": size}}


def _find_positive_class_index(stages: list[Transformer], label_col: str) -> int | None:
    for stage in stages:
        if isinstance(stage, StringIndexerModel):
            output_cols = (
                stage.getOutputCols()
                if stage.isSet("outputCols")
                else [stage.getOutputCol()]
            )
            if label_col in output_cols:
                labels = list(stage.labelsArray[output_cols.index(label_col)])
                return labels.index(max(labels))
    return None


def _is_writable(model: Transformer) -> bool:
    return (
        all(map(_is_writable, model.stages))
        if isinstance(model, PipelineModel)
        else isinstance(model, MLWritable)
    )


def _get_column_name(stage: Params, param: str) -> str:
    return (
        stage.getOrDefault(param) if stage.hasParam(param) else _DEFAULT_COLUMNS[param]
    )
