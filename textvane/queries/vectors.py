"""Queries for word vectors and the dense features derived from them."""

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from textvane.execution import pin, scratch_folder
from textvane.functions.scores import is_binary_label
from textvane.ml import MeanWordVectors
from textvane.operators.corpus import TEST, clean_reviews
from textvane.operators.dense_features import fit_scalings
from textvane.operators.pooling import WordVectors
from textvane.operators.word_vectors import VectorSettings
from textvane.queries.inputs import load_all_reviews, load_labeled_and_test
from textvane.sources.tables import read_table, table_path
from textvane.sources.vector_store import load_or_train_word_vectors


def train_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store a vector for every word that occurs at least twice in the reviews."""
    return load_or_train_word_vectors(
        load_all_reviews(spark, data_dir),
        VectorSettings(),
        scratch_folder(spark, "word-vectors"),
    ).table


def word_vector_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise caching by requesting default, smaller, then default vectors from an initially empty store."""
    reviews = load_all_reviews(spark, data_dir)
    store_path = scratch_folder(spark, "word-vectors")
    requests = [
        VectorSettings(),
        VectorSettings(size=50, min_count=5, epochs=1),
        VectorSettings(),
    ]
    results = []
    for request_no, settings in enumerate(requests, 1):
        table, reused = load_or_train_word_vectors(reviews, settings, store_path)
        results.append(
            table.withColumns({"request_no": lit(request_no), "reused": lit(reused)})
        )
    dims = size("embedding").alias("dims")
    return reduce(DataFrame.union, results).select(
        "request_no", "word", "reused", dims, "embedding"
    )


def mean_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-pool the saved word vectors for each labeled and test review."""
    return _mean_pool_reviews(spark, data_dir, load_labeled_and_test(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the mean-pooled training and test vectors, fitting the scaling on the training set only."""
    is_test = col("corpus") == TEST
    reviews = load_labeled_and_test(spark, data_dir).filter(
        is_test | is_binary_label(col("sentiment"))
    )
    pooled = pin(_mean_pool_reviews(spark, data_dir, reviews))
    (scaling,) = fit_scalings(pooled.filter(~is_test))
    return pooled.select(
        "corpus", "line_no", scaling.apply(col("features")).alias("features")
    )


def reloaded_vector_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce :func:`standardize_features` from raw reviews with a saved and reloaded MLlib pipeline."""
    is_test = col("corpus") == TEST
    path = scratch_folder(spark, "pipeline")
    reviews = load_labeled_and_test(spark, data_dir).filter(
        is_test | is_binary_label(col("sentiment"))
    )
    stage = MeanWordVectors(savedVectors=table_path(data_dir, "word_vectors"))
    Pipeline(stages=[stage]).fit(reviews.filter(~is_test)).save(path)
    transformed = PipelineModel.load(path).transform(reviews)
    return transformed.select(
        "corpus", "line_no", vector_to_array("features").alias("features")
    )


def _mean_pool_reviews(
    spark: SparkSession, data_dir: str, reviews: DataFrame
) -> DataFrame:
    vectors = WordVectors(read_table(spark, data_dir, "word_vectors"))
    return vectors.pooled(clean_reviews(reviews), ["corpus", "line_no"]).select(
        "corpus", "line_no", "n_known", "features"
    )
