"""Pipeline stage that converts raw reviews to mean-pooled word vectors."""

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, HasSeed
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from textvane.execution import cached, checkpoint_to_parquet
from textvane.ml.params import Stage, StageWithData, param
from textvane.ml.rows import as_reviews
from textvane.operators.corpus import clean_reviews
from textvane.operators.dense_features import DenseFeatures, fit_scalings
from textvane.operators.pooling import MAX_BROADCAST_VALUES, WordVectors
from textvane.operators.supplied import vector_size_metadata
from textvane.operators.word_vectors import (
    VectorSettings,
    learn_word_vectors,
    split_sentences,
)
from textvane.sources.feature_store import load_features, save_features
from textvane.sources.lines import require_existing_path


class _VectorParams(HasInputCol, HasOutputCol, HasSeed, Params):
    savedVectors = param(
        "savedVectors",
        "a table of word and embedding; empty to learn one",
        TypeConverters.toString,
    )
    vectorSize = param(
        "vectorSize", "the length of a learned vector", TypeConverters.toInt
    )
    windowSize = param(
        "windowSize",
        "the words on each side that are a word's context",
        TypeConverters.toInt,
    )
    minCount = param(
        "minCount",
        "the fewest occurrences that earn a word a vector",
        TypeConverters.toInt,
    )
    standardize = param(
        "standardize",
        "whether to centre and scale each dimension",
        TypeConverters.toBoolean,
    )
    maxSharedValues = param(
        "maxSharedValues",
        "vectors beyond so many numbers are joined",
        TypeConverters.toInt,
    )


class MeanWordVectors(Stage, Estimator, _VectorParams):
    """Trains word vectors on the sentences of raw reviews, or loads saved ones, and fits a scaler on the pooled means.

    Fitting is unsupervised and uses every row.
    """

    defaults = {
        "inputCol": "review",
        "outputCol": "features",
        "savedVectors": "",
        "vectorSize": VectorSettings.size,
        "windowSize": VectorSettings.window,
        "minCount": VectorSettings.min_count,
        "seed": VectorSettings.seed,
        "standardize": True,
        "maxSharedValues": MAX_BROADCAST_VALUES,
    }

    def _fit(self, dataset: DataFrame) -> "MeanWordVectorsModel":
        reviews = dataset.select(col(self["inputCol"]).alias("review"))
        vectors = WordVectors(self._table(reviews), self["maxSharedValues"])
        features = DenseFeatures.unchanged(vectors.dims)
        if self["standardize"]:
            with cached(
                _pool_word_vectors(reviews, "review", vectors).select("features")
            ) as mean_vectors:
                features = DenseFeatures.standardised(*fit_scalings(mean_vectors))
        return self._copyValues(
            MeanWordVectorsModel(vectors, features)._resetUid(self.uid)
        )

    def _table(self, reviews: DataFrame) -> DataFrame:
        spark = reviews.sparkSession
        if self["savedVectors"]:
            return spark.read.parquet(
                require_existing_path(spark, self["savedVectors"])
            )
        settings = VectorSettings(
            self["vectorSize"], self["windowSize"], self["minCount"], seed=self["seed"]
        )
        return checkpoint_to_parquet(
            learn_word_vectors(split_sentences(reviews), settings)
        )


class MeanWordVectorsModel(StageWithData, Model, _VectorParams):
    """Converts each raw review to a dense vector. Null or fully out-of-vocabulary reviews have a zero mean vector.

    The saved model includes its own copy of the word vectors.
    """

    defaults = MeanWordVectors.defaults

    def __init__(
        self, vectors: WordVectors | None = None, features: DenseFeatures | None = None
    ) -> None:
        super().__init__()
        self.vectors, self.features = vectors, features

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vector = self.features.vectors().alias(
            self["outputCol"], metadata=vector_size_metadata(self.features.size)
        )
        return _pool_word_vectors(dataset, self["inputCol"], self.vectors).select(
            "_row.*", vector
        )

    def _save_data(self, spark: SparkSession, path: str) -> dict:
        save_features(spark, self.features, path)
        self.vectors.table.write.parquet(f"{path}/word_vectors")
        return {}

    def _load_data(self, spark: SparkSession, path: str, metadata: dict) -> None:
        self.vectors = WordVectors(
            spark.read.parquet(f"{path}/word_vectors"), self["maxSharedValues"]
        )
        self.features = load_features(spark, path)


def _pool_word_vectors(
    dataset: DataFrame, text_column: str, vectors: WordVectors
) -> DataFrame:
    return vectors.pooled(
        clean_reviews(as_reviews(dataset, text_column, numbered=not vectors.is_shared))
    )
