"""Data processing for neural models: encoding, batching and scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from textvane.execution import checkpoint_to_parquet, scratch_folder
from textvane.functions.scores import positive_probability
from textvane.operators.batching import build_scoring_batches
from textvane.operators.corpus import LABELED, TEST, UNLABELED
from textvane.operators.sequence_models import AttentionModel, score_sequences
from textvane.plans.neural import export_batches
from textvane.queries.inputs import load_labeled_and_test, reviews, reviews_path
from textvane.sources.model_store import load_encoder
from textvane.sources.tables import read_table


def encode_subwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each labeled and test review as at most 256 subword IDs."""
    return load_encoder(spark).encoded(
        load_labeled_and_test(spark, data_dir).select("corpus", "line_no", "review")
    )


def export_training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the examples as two epochs of shuffled, padded batches of 16."""
    export_dir = scratch_folder(spark, "batches")
    batches = export_batches(
        spark,
        reviews_path(data_dir, LABELED),
        output=f"{export_dir}/output",
        quarantine=f"{export_dir}/quarantine",
    )
    return batches.select(
        "epoch",
        "line_no",
        "sentiment",
        "batch_no",
        "slot",
        "n_tokens",
        "input_ids",
        "attention_mask",
    )


def pad_scoring_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the test reviews into padded batches of 32 with attention masks, preserving file order."""
    encoded = (
        load_encoder(spark)
        .encoded(reviews(spark, data_dir, TEST))
        .select("line_no", "input_ids", "n_tokens")
    )
    return build_scoring_batches(checkpoint_to_parquet(encoded)).select(
        "line_no", "batch_no", "slot", "input_ids", "attention_mask"
    )


def score_neural(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the unlabeled reviews with the saved attention model."""
    model = AttentionModel.from_table(read_table(spark, data_dir, "encoder_weights"))
    encoded = load_encoder(spark).encoded(reviews(spark, data_dir, UNLABELED))
    return score_sequences(encoded, model).select("line_no", "n_tokens", "p")


def logits_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the logits of each logged scoring call to a positive-class probability."""
    logits_df = read_table(spark, data_dir, "neural_logits")
    return logits_df.select(
        "call_id", "model_name", "id", positive_probability(col("logits")).alias("p")
    ).distinct()
