"""Queries that load, validate and split the reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from textvane.execution import run_concurrently, scratch_folder
from textvane.operators import splits
from textvane.operators.corpus import (
    REQUIRED_COLUMNS,
    Corpus,
    bad_labels,
    profile_corpus,
    filter_valid_labels,
)
from textvane.queries.inputs import reviews_path, read_raw_reviews
from textvane.sources import reviews
from textvane.sources.filesystem import Location
from textvane.sources.lines import lines_from_table
from textvane.sources.predictions import parse_prediction_lines
from textvane.sources.quarantine import set_aside
from textvane.sources.tables import read_table


def load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all reviews into one DataFrame, with enclosing quotes stripped."""
    return _read_corpus(spark, data_dir).stacked()


def validate_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for each review table and quarantine rows with invalid labels."""
    corpus = _read_corpus(spark, data_dir)
    set_aside(
        bad_labels(corpus.labeled), scratch_folder(spark, "quarantine"), "bad_labels"
    )
    return profile_corpus(corpus)


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input for a trial run: the first 500 labeled and 50 test reviews, and all unlabeled reviews."""
    raw_corpus = Corpus(**_read_review_tables(spark, data_dir))
    return (
        raw_corpus.head(labeled=500, test=50, unlabeled=0)
        .stacked()
        .select("corpus", "line_no", "id", "review")
    )


def audit_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted, rejected and blank lines in each raw review file and score file."""
    review_lines, score_lines = run_concurrently(
        spark,
        [
            lambda: lines_from_table(read_table(spark, data_dir, "review_file_lines")),
            lambda: lines_from_table(read_table(spark, data_dir, "score_file_lines")),
        ],
    )
    review_audit_df = (
        reviews.parse_review_lines(review_lines)
        .audit()
        .select(lit("reviews").alias("folder"), "*")
    )
    return review_audit_df.union(
        parse_prediction_lines(score_lines).audit().select(lit("scores"), "*")
    )


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 20% of the examples to the validation split, preserving class proportions."""
    examples = _read_labels(spark, data_dir)
    return examples.withColumn(
        "split", splits.split_name(splits.stratified_holdout(examples, 0.2))
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the examples to five stratified folds."""
    examples = _read_labels(spark, data_dir)
    return examples.withColumn("fold", splits.stratified_folds(examples, 5))


def random_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 10% of the examples to the validation split, without stratification."""
    examples = _read_labels(spark, data_dir)
    return examples.withColumn(
        "split", splits.split_name(splits.random_holdout(examples, 0.1))
    )


def _read_review_tables(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame | None]:
    return {
        role: (
            read_raw_reviews(spark, data_dir, role)
            if Location(spark, reviews_path(data_dir, role)).exists()
            else None
        )
        for role in REQUIRED_COLUMNS
    }


def _read_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    return reviews.load_corpus(spark, **_read_review_tables(spark, data_dir))


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_labels(read_raw_reviews(spark, data_dir)).select(
        "line_no", "sentiment"
    )
