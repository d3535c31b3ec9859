"""Streaming jobs that run until all available input is processed. Counts of excluded rows are saved in reports."""

from pyspark.sql import DataFrame, SparkSession

from textvane.execution import scratch_folder
from textvane.operators.corpus import LABELED, TEST, UNLABELED
from textvane.plans.classify import classify
from textvane.plans.results import Report
from textvane.queries.inputs import (
    reviews,
    reviews_path,
    load_saved_linear_models,
    read_raw_reviews,
)
from textvane.sources.tables import table_path
from textvane.streaming.reviews import (
    WordCountTable,
    score_review_stream,
    score_with_latest_model,
    track_class_ratios,
)
from textvane.streaming.scores import (
    blend_score_stream,
    get_blended_lines,
    track_latest_predictions,
    track_model_auc,
    get_unblended_lines,
)


def stream_score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming test reviews with both saved linear models."""
    models = load_saved_linear_models(spark, data_dir)
    return score_review_stream(
        spark, reviews_path(data_dir, TEST), scratch_folder(spark, "stream"), models
    ).result()


def stream_newest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the word TF-IDF model, then score incoming test reviews with the latest version at that path."""
    job_dir = scratch_folder(spark, "job")
    labeled_path = reviews_path(data_dir, LABELED)
    model_path = classify(
        spark, labeled_path, artifacts=job_dir, mode="tfidf_word", holdout_ratio=0
    ).model_path
    job = score_with_latest_model(
        spark, reviews_path(data_dir, TEST), f"{job_dir}/stream", model_path
    )
    return job.result().drop("model_version")


def stream_nb_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the class ratios of word n-grams as labeled reviews arrive."""
    job = track_class_ratios(
        spark, reviews_path(data_dir, LABELED), scratch_folder(spark, "stream")
    )
    ratios, report = job.result(), Report()
    report.add("bad_labels", job.quarantined().count())
    report.save(spark, scratch_folder(spark, "report"))
    return ratios


def stream_blend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend two prediction files with 3:1 weights, emitting each line once both scores have arrived."""
    source_path = table_path(data_dir, "submission_rows")
    weights = {"run_03.csv": 3.0, "run_07.csv": 1.0}
    lines = blend_score_stream(
        spark, source_path, scratch_folder(spark, "stream"), weights
    ).result()
    unblended_counts = dict(
        get_unblended_lines(lines).groupBy("status").count().collect()
    )
    Report().add_all("unblended_lines", unblended_counts).save(
        spark, scratch_folder(spark, "report")
    )
    return get_blended_lines(lines)


def stream_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each neural model's latest probability per review as scoring calls arrive."""
    source_path = table_path(data_dir, "neural_logits")
    return track_latest_predictions(
        spark, source_path, scratch_folder(spark, "stream")
    ).result()


def stream_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each model's AUC per fold as the held-out scores arrive."""
    source_path = table_path(data_dir, "heldout_scores")
    labeled_df = read_raw_reviews(spark, data_dir)
    return track_model_auc(
        spark, source_path, labeled_df, scratch_folder(spark, "stream")
    ).result()


def merge_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each review table into the stored word counts, replaying the unlabeled one to exercise idempotency."""
    counts = WordCountTable(spark, scratch_folder(spark, "word-counts"))
    for split in (LABELED, UNLABELED, UNLABELED, TEST):
        counts.merge(reviews(spark, data_dir, split), split)
    return counts.read()
