"""Term counts, vocabularies and sparse features."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, size, split, unwrap_udt

from textvane.execution import checkpoint_to_parquet, scratch_folder, create_small_df
from textvane.functions.ngrams import (
    CHARS_3_4,
    CHARS_3_5,
    CHARS_3_6,
    WORDS_1_2,
    WORDS_1_3,
)
from textvane.ml import ReviewCleaner, TermWeighter
from textvane.operators.corpus import TEST, clean_reviews, filter_valid_labels
from textvane.operators.ensembles import with_folds_from_scores
from textvane.operators.lookups import join_lookup_table
from textvane.operators.ordering import with_position
from textvane.operators.sketches import find_frequent_terms, estimate_vocabulary_sizes
from textvane.operators.term_features import TermFeatures, fit_term_features
from textvane.operators.term_tables import JoinedTerms
from textvane.operators.terms import term_counts, compute_term_statistics
from textvane.operators.vocabulary import CLASS_RATIO, TermBlock, Vocabularies
from textvane.plans.training import get_predefined_folds
from textvane.queries.inputs import load_all_reviews, load_clean_examples, reviews
from textvane.sources.tables import read_table

WORD_TFIDF = TermBlock(WORDS_1_2)
TFIDF_BLOCKS = (WORD_TFIDF, TermBlock(CHARS_3_5))
RATIO_BLOCKS = (TermBlock(WORDS_1_2, CLASS_RATIO), TermBlock(CHARS_3_4, CLASS_RATIO))


def word_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the word unigrams and bigrams in each labeled review."""
    counts = term_counts(
        clean_reviews(reviews(spark, data_dir).select("line_no", "review")), [WORDS_1_2]
    )
    return counts.select("line_no", "term", size(split("term", " ")).alias("n"), "tf")


def char_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the character 3- to 5-grams within word boundaries in each labeled review."""
    return term_counts(
        clean_reviews(reviews(spark, data_dir).select("line_no", "review")), [CHARS_3_5]
    ).drop("block")


def term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency and total count of each word and character n-gram in the examples."""
    statistics = compute_term_statistics(
        load_clean_examples(spark, data_dir), [WORDS_1_2, CHARS_3_5]
    )
    return statistics.selectExpr("block", "term", "df_0 AS df", "total_0 AS total")


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vocabulary capped at 2,000 terms per block, ranked by frequency."""
    blocks = [
        TermBlock(ngram_spec, max_terms=2000) for ngram_spec in (WORDS_1_2, CHARS_3_5)
    ]
    vocab_df = Vocabularies(
        load_clean_examples(spark, data_dir), blocks, allow_empty=True
    ).table()
    frequency_window = Window.partitionBy("block").orderBy(desc("total"), "term")
    return vocab_df.select(
        "block",
        "term",
        "df",
        "total",
        row_number().over(frequency_window).alias("term_rank"),
    )


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the word and character TF-IDF vocabularies and return each term's IDF and feature index."""
    vocab_df = (
        Vocabularies(load_clean_examples(spark, data_dir), TFIDF_BLOCKS)
        .table()
        .select("block", "term", "df", "idf")
    )
    indexed_df = with_position(vocab_df, [desc("block"), "term"])
    return indexed_df.selectExpr(*vocab_df.columns, "int(position) AS feature_index")


def nb_log_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the class-ratio vocabularies and return each term's positive-to-negative log-count ratio."""
    vocab_df = Vocabularies(
        load_clean_examples(spark, data_dir), RATIO_BLOCKS, allow_empty=True
    ).table()
    return vocab_df.selectExpr(
        "block", "term", "df_pos", "df - df_pos AS df_neg", "ratio"
    )


def fold_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one word vocabulary per fold in ``heldout_scores``, excluding that fold's examples."""
    scores = read_table(spark, data_dir, "heldout_scores")
    examples = checkpoint_to_parquet(
        with_folds_from_scores(load_clean_examples(spark, data_dir), scores)
    )
    folds = get_predefined_folds(examples)
    if not folds:
        return create_small_df(
            spark, [], "fold int, term string, df long, idf double, ratio double"
        )
    vocab_df = Vocabularies(
        examples,
        [WORD_TFIDF],
        [~is_held_out for is_held_out in folds.values()],
        allow_empty=True,
    ).table()
    return vocab_df.select(
        lit(list(folds))[col("set_no")].alias("fold"), "term", "df", "idf", "ratio"
    )


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized word TF-IDF features, one row per example and in-vocabulary term."""
    return _fit_transform_examples(spark, data_dir, [WORD_TFIDF]).drop("block")


def nb_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class-ratio features, one row per example and in-vocabulary term."""
    return _fit_transform_examples(spark, data_dir, RATIO_BLOCKS)


def tfidf_union_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test review's word and character TF-IDF features as one sparse row."""
    features = _fit_features(spark, data_dir, TFIDF_BLOCKS)
    counts_df = features.space.counted(clean_reviews(reviews(spark, data_dir, TEST)))
    vectors = counts_df.withColumn("vector", unwrap_udt(features.vectors()))
    return vectors.selectExpr("line_no", "vector.indices", "vector.values AS vals")


def joined_union_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`tfidf_union_features` with sort-based indexing and a join, which scales to any vocabulary size."""
    vocabularies = Vocabularies(
        load_clean_examples(spark, data_dir), TFIDF_BLOCKS, allow_empty=True
    )
    features_df = (
        JoinedTerms(vocabularies)
        .features(TFIDF_BLOCKS)
        .with_features(clean_reviews(reviews(spark, data_dir, TEST)))
    )
    return features_df.select("line_no", "indices", "vals")


def reloaded_nb_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the examples' class-ratio features from raw reviews using a saved and reloaded MLlib pipeline."""
    examples = filter_valid_labels(reviews(spark, data_dir))
    path = scratch_folder(spark, "pipeline")
    Pipeline(
        stages=[
            ReviewCleaner(),
            TermWeighter(weighting=CLASS_RATIO, charLengths=[3, 4]),
        ]
    ).fit(examples).save(path)
    model = PipelineModel.load(path)
    vectors = model.transform(examples).withColumn("vector", unwrap_udt("features"))
    entries = vectors.selectExpr(
        "line_no", "inline(arrays_zip(vector.indices, vector.values)) AS (index, value)"
    )
    joined_df = join_lookup_table(
        checkpoint_to_parquet(entries), model.stages[-1].vocabulary(), ["index"], "df"
    )
    return joined_df.select("line_no", "block", "term", "value")


def binary_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indices of the class-ratio vocabulary terms present in each test review."""
    term_space = _fit_features(spark, data_dir, RATIO_BLOCKS).space
    indices_df = term_space.counted(
        clean_reviews(reviews(spark, data_dir, TEST))
    ).selectExpr("line_no", "term_counts.ids AS indices")
    counts_df = indices_df.withColumn(
        "n_word", size(F.filter("indices", lambda index: index < term_space.n_words))
    )
    return counts_df.withColumn("n_char", size("indices") - col("n_word"))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct term count per n-gram length across all reviews, to help set the feature caps."""
    return estimate_vocabulary_sizes(
        clean_reviews(load_all_reviews(spark, data_dir)), [WORDS_1_3, CHARS_3_6]
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the word unigrams and bigrams that make up at least 0.02% of term occurrences, with estimated counts."""
    return find_frequent_terms(
        clean_reviews(load_all_reviews(spark, data_dir)), WORDS_1_2, min_share=0.0002
    )


def _fit_features(
    spark: SparkSession, data_dir: str, blocks: Sequence[TermBlock]
) -> TermFeatures:
    return fit_term_features(
        load_clean_examples(spark, data_dir), blocks, allow_empty=True
    )


def _fit_transform_examples(
    spark: SparkSession, data_dir: str, blocks: Sequence[TermBlock]
) -> DataFrame:
    examples = checkpoint_to_parquet(load_clean_examples(spark, data_dir))
    return fit_term_features(examples, blocks, allow_empty=True).long_table(examples)
