"""Helpers for loading query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from textvane.execution import scratch_folder
from textvane.functions.ngrams import CHARS_3_5, WORDS_1_2
from textvane.operators.corpus import (
    LABELED,
    TEST,
    UNLABELED,
    Corpus,
    clean_reviews,
    filter_valid_labels,
)
from textvane.operators.vocabulary import CLASS_RATIO, TFIDF
from textvane.operators.weight_tables import StoredTermModels
from textvane.plans.training import prepare_examples
from textvane.sources.reviews import read_extra_text, read_reviews
from textvane.sources.tables import read_table, table_path

# The models in ``heldout_scores`` that cover nearly all labeled reviews.
BASE_MODELS = ("base_a", "base_b", "base_c", "base_d", "base_e")


def reviews_path(data_dir: str, split: str) -> str:
    """Return the path to the labeled, test or unlabeled reviews."""
    return table_path(data_dir, f"{split}_reviews")


def read_raw_reviews(
    spark: SparkSession, data_dir: str, split: str = LABELED
) -> DataFrame:
    """Read a review table as stored, for queries that do not process the text."""
    return read_table(spark, data_dir, f"{split}_reviews")


def reviews(spark: SparkSession, data_dir: str, split: str = LABELED) -> DataFrame:
    """Load a review table in the standard schema, ready for text processing."""
    return read_reviews(spark, reviews_path(data_dir, split), split)


def load_labeled_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the union of the labeled and test reviews."""
    return Corpus(reviews(spark, data_dir), reviews(spark, data_dir, TEST)).stacked()


def load_all_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the union of all reviews, skipping any test or unlabeled table that is missing or has no text."""
    optional_dfs = (
        read_extra_text(spark, reviews_path(data_dir, split))
        for split in (TEST, UNLABELED)
    )
    return Corpus(reviews(spark, data_dir), *optional_dfs).stacked()


def load_clean_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reviews with valid labels and clean their text. Intended for single-pass use."""
    return clean_reviews(filter_valid_labels(reviews(spark, data_dir)).drop("id"))


def prepare_training_examples(labeled_df: DataFrame) -> DataFrame:
    """Prepare the training examples, writing rows with invalid labels to a new quarantine directory."""
    examples, _ = prepare_examples(
        labeled_df, scratch_folder(labeled_df.sparkSession, "quarantine")
    )
    return examples


def load_saved_linear_models(spark: SparkSession, data_dir: str) -> StoredTermModels:
    """Load the TF-IDF and class-ratio models from ``linear_weights``."""
    weights = read_table(spark, data_dir, "linear_weights")
    return StoredTermModels(
        weights, {"tfidf": TFIDF, "nb": CLASS_RATIO}, [WORDS_1_2, CHARS_3_5]
    )
