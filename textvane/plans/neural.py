"""The neural jobs: export training batches, and run validation and inference with the trained model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from textvane.errors import InputError, SettingsError
from textvane.execution import run_concurrently, pin, checkpoint_to_parquet
from textvane.operators.auc import roc_auc
from textvane.operators.batching import build_training_batches
from textvane.operators.corpus import LABELED, bad_labels, filter_valid_labels
from textvane.operators.sequence_models import (
    AttentionModel,
    SequenceModel,
    score_sequences,
)
from textvane.operators.splits import DEFAULT_SEED, random_holdout
from textvane.operators.subwords import MAX_LENGTH
from textvane.plans.results import JobResult, Report
from textvane.plans.settings import NeuralSettings
from textvane.sources.model_store import load_encoder, load_sequence_model
from textvane.sources.predictions import write_predictions
from textvane.sources.quarantine import set_aside
from textvane.sources.reviews import Source, load_corpus, read_reviews
from textvane.sources.versions import publish_table


def classify_neural(
    spark: SparkSession,
    labeled: Source,
    test: Source,
    *,
    model: SequenceModel | DataFrame | str,
    artifacts: str,
    output: str | None = None,
    tokenizer: str | None = None,
    **settings,
) -> JobResult:
    """Validate a sequence model on a random holdout set, and write its predicted probability for each test review.

    ``settings`` are the fields of :class:`NeuralSettings`. The report is saved under ``artifacts`` and contains the
    ``bad_labels`` metric, plus ``n_valid`` and ``valid_auc`` if validation is enabled.
    """
    config = NeuralSettings(**settings)
    report = Report()
    quarantine = f"{artifacts}/quarantine"
    corpus = load_corpus(spark, labeled, test, quarantine=quarantine).head(
        config.max_train_rows, config.max_test_rows
    )
    if corpus.test is None:
        raise InputError("the neural job needs a test input")
    examples = filter_valid_labels(corpus.labeled).drop("id")
    network, encoder, is_holdout, n_invalid_labels = run_concurrently(
        spark,
        [
            partial(load_sequence_model, spark, model),
            partial(load_encoder, spark, tokenizer, config.max_length),
            partial(random_holdout, examples, config.valid_ratio, config.seed),
            partial(set_aside, bad_labels(corpus.labeled), quarantine, "bad_labels"),
        ],
    )
    report.add("bad_labels", n_invalid_labels)
    _check_model_compatibility(network, config)

    def score_reviews(reviews: DataFrame) -> DataFrame:
        return score_sequences(
            encoder.encoded(reviews), network, config.batch_size, encoder.pad_id
        )

    def predict() -> tuple[DataFrame, str]:
        predictions = pin(
            score_reviews(corpus.test).select(
                "line_no", "id", col("p").alias("sentiment")
            )
        )
        return predictions, write_predictions(
            predictions, output or f"{artifacts}/predictions.csv", config.single_file
        )

    def report_validation() -> None:
        if config.validate and config.valid_ratio:
            n_positive, n_negative, auc = roc_auc(
                score_reviews(examples.filter(is_holdout))
            ).first()
            report.add("n_valid", n_positive + n_negative)
            report.add("valid_auc", auc)

    (predictions, output_path), _ = run_concurrently(
        spark, [predict, report_validation]
    )
    report.save(spark, f"{artifacts}/reports/neural")
    return JobResult(network, report, None, predictions, output_path)


def _check_model_compatibility(network: SequenceModel, config: NeuralSettings) -> None:
    if isinstance(network, AttentionModel) and config.max_length > len(
        network.weights["position"]
    ):
        raise SettingsError(
            f"the model reads at most {len(network.weights['position'])} ids, not {config.max_length}"
        )


def export_batches(
    spark: SparkSession,
    labeled: Source,
    *,
    output: str,
    quarantine: str,
    tokenizer: str | None = None,
    max_length: int = MAX_LENGTH,
    epochs: int = 2,
    batch_size: int = 16,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the examples as shuffled, padded batches, partitioned by epoch with files in batch order.

    Returns the written rows.
    """
    reviews = read_reviews(spark, labeled, LABELED, quarantine)
    encoder = load_encoder(spark, tokenizer, max_length)
    examples = encoder.encoded(filter_valid_labels(reviews)).drop("id", "truncated")
    encoded, _ = run_concurrently(
        spark,
        [
            partial(checkpoint_to_parquet, examples),
            partial(set_aside, bad_labels(reviews), quarantine, "bad_labels"),
        ],
    )
    batches = build_training_batches(encoded, epochs, batch_size, seed, encoder.pad_id)
    return spark.read.schema(batches.schema).parquet(
        publish_table(batches, output, partition_by="epoch")
    )
