"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. Empty input produces empty output; each stage documents its other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession

from textvane.execution import Scratch, checkpoint_to_parquet
from textvane.llm.documents import trigger_executor_gc
from textvane.llm.mixing import mix_sources
from textvane.llm.queries import (
    SOURCE_MIXTURE,
    pack_with_checksums,
    read_documents,
    read_training_labels,
)
from textvane.llm.secret_scan import redact_secrets
from textvane.llm.simhash import drop_near_duplicates
from textvane.llm.toxicity import drop_toxic, fit_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the toxicity labels in ``sf_dir`` and drop documents that score 0.7 or higher.

    Rows are scored on their text only; null or empty text is non-toxic. If there are no labels, nothing is dropped.
    """
    return drop_toxic(
        docs, fit_toxicity(docs, read_training_labels(spark, sf_dir, "toxic"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (three-word shingles, Hamming distance <= 2), keeping the lowest id per component.

    Texts with no words form one connected component. Duplicate rows collapse to one; rows with a null id are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact values that the ownership check identifies as credentials, and recompute ``n_chars`` if present.

    Example values and code are not redacted. No rows are dropped, and null text stays null.
    """
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def apply_source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to source weights 5, 2, 1, ..., emitting each document at most twice.

    Null is treated as a separate source and sorts last.
    """
    return mix_sources(docs, SOURCE_MIXTURE)


def apply_sequence_packing(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Split all rows, including duplicates, into segments of packed sequences that each preserve the source mix.

    Null or empty text is encoded as a single end-of-text token.
    """
    trigger_executor_gc(spark)
    return pack_with_checksums(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", apply_source_mixing),
    ("packing", apply_sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to Parquet."""
    *preprocessing_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with Scratch(spark, "corpus") as scratch:
        for _, stage in preprocessing_stages:
            docs = scratch.pin(stage(spark, docs, sf_dir))
        return checkpoint_to_parquet(final_stage(spark, docs, sf_dir))
