"""Queries that extract text from HTML and tokenize it into words and sentences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_count, size

from textvane.execution import scratch_folder
from textvane.functions import text
from textvane.operators.corpus import clean_reviews
from textvane.operators.word_vectors import split_sentences
from textvane.plans.results import Report
from textvane.queries.inputs import load_all_reviews, load_labeled_and_test
from textvane.sources.tables import read_texts, table_path


def plain_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the markup from each labeled and test review, producing the input for neural models."""
    return load_labeled_and_test(spark, data_dir).select(
        "corpus", "line_no", text.plain_text(col("review")).alias("text")
    )


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of each full web page and count its words."""
    pages = read_texts(spark, table_path(data_dir, "pages"), "page_id")
    texts = pages.select("page_id", text.plain_text(col("html")).alias("text"))
    return texts.withColumn("n_words", regexp_count("text", lit("[a-zA-Z]+")))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each labeled and test review to lowercase ASCII words, producing the input for sparse features."""
    return clean_reviews(load_labeled_and_test(spark, data_dir)).select(
        "corpus", "line_no", "clean"
    )


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each labeled and test review into an array of words."""
    tokenized = clean_text(spark, data_dir).select(
        "corpus", "line_no", text.words(col("clean")).alias("words")
    )
    return tokenized.withColumn("n_words", size("words"))


def sentence_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all reviews into tokenized sentences for word vector training, and save the count in a report."""
    sentences = split_sentences(
        load_all_reviews(spark, data_dir).select("corpus", "line_no", "review")
    )
    report = Report()
    report.add("sentences", sentences.count())
    report.save(spark, scratch_folder(spark, "report"))
    return sentences
