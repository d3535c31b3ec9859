"""Persistent cache of word vectors, so they are trained only once per corpus and configuration."""

import hashlib
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from textvane.operators.word_vectors import (
    VectorSettings,
    learn_word_vectors,
    split_sentences,
)
from textvane.sources.versions import VersionedOutput, publish_table

log = logging.getLogger(__name__)

_SCHEMA = "word string, occurrences long, embedding array<float>"


class StoredVectors(NamedTuple):
    """A table of ``word``, ``occurrences`` and ``embedding``, and whether it was a cache hit."""

    table: DataFrame
    reused: bool


def load_or_train_word_vectors(
    reviews: DataFrame, settings: VectorSettings, store_path: str
) -> StoredVectors:
    """Load the cached word vectors for these reviews and settings, or train and save them on a cache miss.

    The cache key combines all settings with a fingerprint of the text that is independent of row order.
    Partially written entries from interrupted runs are never used.
    """
    spark = reviews.sparkSession
    fingerprint = reviews.selectExpr(
        "count(*)", "sum(cast(xxhash64(review) AS decimal(38, 0)))"
    ).first()
    digest = hashlib.sha256(repr((settings, *fingerprint)).encode()).hexdigest()[:16]
    prefix = f"size{settings.size}-window{settings.window}-min{settings.min_count}-epochs{settings.epochs}"
    entry_path = f"{store_path}/{prefix}-{digest}"

    cached_path = VersionedOutput(spark, entry_path).latest()
    path = cached_path or publish_table(
        learn_word_vectors(split_sentences(reviews.select("review")), settings),
        entry_path,
    )
    log.info("%s word vectors in %s", "reusing" if cached_path else "stored new", path)
    return StoredVectors(
        spark.read.schema(_SCHEMA).parquet(path), reused=cached_path is not None
    )
