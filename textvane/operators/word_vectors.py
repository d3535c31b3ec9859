"""Train word embeddings from word co-occurrences.

The default method factorises the co-occurrence counts (Hellinger PCA; Lebret and Collobert, 2014). Every
(word, context) pair is counted exactly. Each context word is then mapped to a seeded sparse random vector (a random
projection; Achlioptas, 2003), which preserves the angles between co-occurrence profiles for any number of contexts.
The vocabulary therefore stays distributed at any size, and only a fixed-size covariance matrix is held on the driver.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from textvane.errors import SettingsError, TrainingError
from textvane.execution import (
    Scratch,
    broadcast_if_small,
    limit_partitions,
    checkpoint_to_parquet,
    release_shuffles,
    broadcast_value,
)
from textvane.functions.arrays import (
    from_matrix,
    rebatch_by_elements,
    packed,
    parent_row_indices,
    to_lists,
    unpacked,
)
from textvane.functions.text import sentences
from textvane.operators.array_sums import sum_over_partitions
from textvane.operators.pooling import MAX_BROADCAST_VALUES
from textvane.operators.splits import DEFAULT_SEED

CONTEXT_COUNTS = "context_counts"
SKIP_GRAM = "skip_gram"

_WORDS_PER_PRODUCT = 1024
# Number of non-zero entries in a context word's random vector, one per equal-sized segment of the projection.
_DIRECTION_ENTRIES = 3
# Approximate maximum number of word pairs that a task aggregates at once.
_PAIRS_PER_LOT = 2**23
# Frequent words and small weights are shuffled as two-byte codes. Others get this escape code and are sent as int64.
_IN_FULL = 2**16 - 1


@dataclass(frozen=True)
class VectorSettings:
    """Hyperparameters for training word vectors.

    A word's context is the ``window`` words on each side within the sentence. Words with fewer than ``min_count``
    occurrences get no vector. ``context_counts`` projects the co-occurrence profiles to ``projection`` dimensions,
    with a cosine similarity error of about ``1 / sqrt(projection)``, and estimates their principal components in
    ``epochs`` iterations. ``skip_gram`` is MLlib's Word2Vec, which makes ``epochs`` passes over the text in
    ``workers`` partitions and is only suitable for small vocabularies.
    """

    size: int = 200
    window: int = 10
    min_count: int = 2
    epochs: int = 5
    seed: int = DEFAULT_SEED
    method: str = CONTEXT_COUNTS
    projection: int = 1023
    workers: int = 4

    def __post_init__(self) -> None:
        all_positive = (
            min(self.size, self.window, self.min_count, self.epochs, self.workers) > 0
        )
        if not all_positive or self.method not in (CONTEXT_COUNTS, SKIP_GRAM):
            raise SettingsError(f"not valid word vector settings: {self}")
        if (
            not max(self.size, _DIRECTION_ENTRIES)
            <= self.projection
            <= math.isqrt(MAX_BROADCAST_VALUES)
        ):
            raise SettingsError(
                f"the projection must lie between the size and {math.isqrt(MAX_BROADCAST_VALUES):,}"
            )


def split_sentences(reviews: DataFrame) -> DataFrame:
    """Explode reviews into one row per sentence, replacing ``review`` with a 0-based ``sentence_no`` and ``words``."""
    exploded_sentences = posexplode(sentences(col("review"))).alias(
        "sentence_no", "words"
    )
    return reviews.select("*", exploded_sentences).drop("review")


def learn_word_vectors(sentences_df: DataFrame, settings: VectorSettings) -> DataFrame:
    """Train word vectors and return ``word``, ``occurrences`` and ``embedding`` for words that meet ``min_count``."""
    with Scratch(sentences_df.sparkSession, "vectors") as scratch:
        sentences_df = scratch.pin(sentences_df.select("words"))
        words = sentences_df.select(explode("words").alias("word"))
        counts = words.groupBy("word").agg(count("*").alias("occurrences"))
        counts = checkpoint_to_parquet(
            counts.where(col("occurrences") >= settings.min_count)
        )
        n_words = counts.count()
        if not n_words:
            raise TrainingError("no word occurs often enough to get a vector")
        if settings.method == SKIP_GRAM:
            return _train_skip_gram_vectors(sentences_df, counts, n_words, settings)
        profiles = _materialize_profiles(sentences_df, counts, settings)
    # The word-pair shuffle files are larger than the input text and would otherwise stay on disk during later stages.
    release_shuffles(profiles.sparkSession)
    basis_bc = broadcast_value(_main_axes(profiles, settings).astype(np.float32))

    @arrow_udf("array<float>")
    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                from_matrix(block @ basis_bc.value)
                for block in _iter_normalized_blocks(batch, len(basis_bc.value))
            )

    return profiles.select("word", "occurrences", project("profile").alias("embedding"))


def _materialize_profiles(
    sentences_df: DataFrame, counts: DataFrame, settings: VectorSettings
) -> DataFrame:
    frequent_keys = (
        counts.sort(desc("occurrences"), "word")
        .limit(_IN_FULL)
        .select(xxhash64("word"))
    )
    weights = compute_context_weights(
        sentences_df, settings.window, frequent_keys.toArrow()[0].to_numpy()
    )
    return checkpoint_to_parquet(_project_word_profiles(weights, counts, settings))


def compute_context_weights(
    sentences_df: DataFrame, window: int, frequent_keys: Sequence[int] = ()
) -> DataFrame:
    """Compute the co-occurrence ``weight`` of each word (``key``) and ``context`` word, both as 64-bit hashes.

    Closer words get higher weights. The word in a one-word sentence is its own context, so every word has one. Weights
    are symmetric, so each pair is counted in one order and then mirrored. Pairs are pre-aggregated per batch of
    sentences and bucketed by pair for the shuffle, so frequent words do not cause skew. ``frequent_keys`` are
    dictionary-encoded to reduce the shuffle size; they do not affect the weights.
    """
    (n_words,) = sentences_df.selectExpr("coalesce(sum(array_size(words)), 0)").first()
    words_per_batch = math.ceil(_PAIRS_PER_LOT / window)
    n_buckets = n_words // words_per_batch + 1
    dictionary_bc = broadcast_value(
        np.unique(np.asarray(frequent_keys, np.int64)[:_IN_FULL])
    )

    def bucket_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = pd.Index(dictionary_bc.value)
        for batch in rebatch_by_elements(batches, "keys", words_per_batch):
            keys, low, high, weights = _compute_pair_weights(batch["keys"], window)
            # Use the smallest dtype: NumPy sorts integers of up to two bytes in linear time.
            bucket_ids = ((keys[low] + 2 * keys[high]) % n_buckets).astype(
                np.min_scalar_type(n_buckets)
            )
            order = np.argsort(bucket_ids, kind="stable")
            bucket_sizes = np.bincount(bucket_ids)
            buckets = np.flatnonzero(bucket_sizes)
            rows = np.repeat(np.arange(len(buckets)), bucket_sizes[buckets])
            codes, escaped, pair_idx = _encoded(
                dictionary, keys, low[order], high[order], weights[order]
            )
            lists = to_lists(np.repeat(rows, 3), codes, len(buckets)), to_lists(
                rows[pair_idx], escaped, len(buckets)
            )
            yield pa.record_batch(
                [buckets, *map(packed, lists)], ["bucket", "codes", "in_full"]
            )

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        codes = (
            unpacked(bucket["codes"].combine_chunks(), np.uint16)
            .flatten()
            .to_numpy()
            .reshape(-1, 3)
        )
        decoded = np.column_stack(
            [
                np.append(dictionary_bc.value, 0).take(codes[:, :2], mode="clip"),
                codes[:, 2],
            ]
        )
        decoded[codes == _IN_FULL] = (
            unpacked(bucket["in_full"].combine_chunks(), np.int64).flatten().to_numpy()
        )
        pairs = pa.table(list(decoded.T), ["low", "high", "weight"])
        sums = pairs.group_by(["low", "high"], use_threads=False).aggregate(
            [("weight", "sum")]
        )
        return sums.rename_columns({"weight_sum": "weight"})

    return (
        sentences_df.selectExpr("transform(words, word -> xxhash64(word)) AS keys")
        .mapInArrow(bucket_pairs, "bucket long, codes binary, in_full binary")
        .groupBy("bucket")
        .applyInArrow(aggregate_bucket, "low long, high long, weight long")
        .withColumn("mirrored", explode(lit([False, True])))
        .where("NOT mirrored OR low != high")
        .selectExpr(
            "IF(mirrored, high, low) AS key",
            "IF(mirrored, low, high) AS context",
            "weight",
        )
    )


def _encoded(
    dictionary: pd.Index,
    keys: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode each pair as three uint16 codes; return the codes, the escaped values and their pair indices."""
    positions = dictionary.get_indexer(keys)
    key_codes = np.where(positions < 0, _IN_FULL, positions).astype(np.uint16)
    codes = np.column_stack(
        [
            key_codes[low],
            key_codes[high],
            np.minimum(weights, _IN_FULL).astype(np.uint16),
        ]
    )
    pair_idx, field_idx = np.divmod(np.flatnonzero(codes == _IN_FULL), 3)
    return (
        codes.ravel(),
        np.choose(
            field_idx, [keys[low[pair_idx]], keys[high[pair_idx]], weights[pair_idx]]
        ),
        pair_idx,
    )


def _compute_pair_weights(
    sentence_keys: pa.ListArray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys, and each distinct pair's lower key index, upper key index and total weight."""
    word_ids, keys = pd.factorize(sentence_keys.flatten().to_numpy(), sort=True)
    sentence_ids = parent_row_indices(sentence_keys)
    key_bits = len(keys).bit_length()
    weight_bits = (2 * window).bit_length()
    # Bit-pack both word ids and the weight into one integer, so a single sort groups equal pairs.
    singletons = word_ids[np.bincount(sentence_ids)[sentence_ids] == 1]
    cooccurrences = [
        (singletons << key_bits | singletons) << weight_bits | (window + 1)
    ]
    for distance in range(1, window + 1):
        word_pairs = word_ids[:-distance], word_ids[distance:]
        weights = (window + 1 - distance) << np.equal(*word_pairs)
        packed_pairs = (
            np.minimum(*word_pairs) << key_bits | np.maximum(*word_pairs)
        ) << weight_bits | weights
        cooccurrences.append(
            packed_pairs[sentence_ids[:-distance] == sentence_ids[distance:]]
        )
    cooccurrences = np.concatenate(cooccurrences)
    cooccurrences.sort()
    pairs = cooccurrences >> weight_bits
    weights = cooccurrences & (2**weight_bits - 1)
    starts = np.flatnonzero(np.diff(pairs, prepend=-1) != 0)
    return (
        keys,
        pairs[starts] >> key_bits,
        pairs[starts] & (2**key_bits - 1),
        np.add.reduceat(weights, starts),
    )


def _project_word_profiles(
    weights: DataFrame, counts: DataFrame, settings: VectorSettings
) -> DataFrame:
    """Return ``word``, ``occurrences`` and ``profile`` for each word in ``counts``.

    A profile is the random projection of the square roots of a word's context weights, stored as a list of sparse
    partial sums. Frequent words are salted to spread their contexts across several tasks.
    """
    segment_size = settings.projection // _DIRECTION_ENTRIES
    width = settings.projection
    counts = counts.withColumn("key", xxhash64("word"))
    n_salts = ceil(col("occurrences") * 2 * settings.window / _PAIRS_PER_LOT).alias(
        "n_lanes"
    )
    skewed_keys = broadcast_if_small(counts.select("key", n_salts).where("n_lanes > 1"))

    def compute_partial_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows = np.unique(batch["key"].to_numpy(), return_inverse=True)
            hashes = np.column_stack(batch.columns[2:])
            flat_idx = (
                rows[:, None] * width
                + np.arange(_DIRECTION_ENTRIES) * segment_size
                + hashes % segment_size
            )
            values = (
                np.where(hashes < 0, -1.0, 1.0)
                * np.sqrt(batch["weight"].to_numpy())[:, None]
            )
            unique_idx, inverse_idx = np.unique(flat_idx.ravel(), return_inverse=True)
            entries = (unique_idx % width).astype(np.int16), np.bincount(
                inverse_idx, values.ravel()
            ).astype(np.float32)
            lists = (
                packed(to_lists(unique_idx // width, array, len(keys)))
                for array in entries
            )
            yield pa.record_batch([keys, *lists], ["key", "axes", "vals"])

    seed = lit(settings.seed)
    hash_columns = (
        xxhash64("context", lit(n), seed).alias(f"draw_{n}")
        for n in range(_DIRECTION_ENTRIES)
    )
    partial_profiles = (
        weights.join(skewed_keys, "key", "left")
        .repartition("key", expr("pmod(context, coalesce(n_lanes, 1))"))
        .sortWithinPartitions("key")
        .select("key", "weight", *hash_columns)
        .mapInArrow(compute_partial_profiles, "key long, axes binary, vals binary")
    )
    profiles = partial_profiles.groupBy("key").agg(
        collect_list(struct("axes", "vals")).alias("profile")
    )
    return profiles.join(counts, "key").select("word", "occurrences", "profile")


def _main_axes(profiles: DataFrame, settings: VectorSettings) -> np.ndarray:
    """Estimate the principal components by subspace iteration on the profiles' second-moment matrix.

    The matrix is computed in one pass, with higher weights for frequent words.
    """
    width = settings.projection

    def sum_second_moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((width, width))
        for batch in batches:
            word_weights = (batch["occurrences"].to_numpy() ** 0.25).astype(np.float32)[
                :, None
            ]
            for block_idx, block in enumerate(
                _iter_normalized_blocks(batch["profile"], width)
            ):
                block *= word_weights[block_idx * _WORDS_PER_PRODUCT :][: len(block)]
                total += block.T @ block
        return total[np.triu_indices(width)]

    upper = np.zeros((width, width))
    upper[np.triu_indices(width)] = sum_over_partitions(
        limit_partitions(profiles.drop("word"), 1), sum_second_moments
    )
    covariance = upper + np.triu(upper, 1).T
    basis = np.random.default_rng(settings.seed).standard_normal((width, settings.size))
    for _ in range(settings.epochs):
        basis = np.linalg.qr(covariance @ basis).Q
    return basis


def _iter_normalized_blocks(profiles: pa.ListArray, width: int) -> Iterator[np.ndarray]:
    """Yield the profiles as dense blocks of L2-normalized rows."""
    for start in range(0, len(profiles), _WORDS_PER_PRODUCT):
        block = profiles[start : start + _WORDS_PER_PRODUCT]
        columns, values = map(
            unpacked, block.flatten().flatten(), (np.int16, np.float32)
        )
        rows = parent_row_indices(block)[parent_row_indices(columns)]
        values = values.flatten().to_numpy()
        flat_idx = rows * width + columns.flatten().to_numpy()
        dense = np.zeros(len(block) * width, np.float32)
        np.add.at(dense, flat_idx, values)
        dense[flat_idx] = (
            dense[flat_idx] / np.sqrt(np.bincount(rows, values * dense[flat_idx]))[rows]
        )
        yield dense.reshape(len(block), width)


def _train_skip_gram_vectors(
    sentences_df: DataFrame, counts: DataFrame, n_words: int, settings: VectorSettings
) -> DataFrame:
    if n_words * settings.size > MAX_BROADCAST_VALUES:
        raise SettingsError(
            f"{n_words:,} words are too many for {SKIP_GRAM}; use {CONTEXT_COUNTS}"
        )
    model = Word2Vec(
        inputCol="words",
        vectorSize=settings.size,
        windowSize=settings.window,
        minCount=settings.min_count,
        maxIter=settings.epochs,
        seed=settings.seed,
        numPartitions=settings.workers,
    ).fit(sentences_df)
    vectors = model.getVectors().select(
        "word", vector_to_array("vector", "float32").alias("embedding")
    )
    return counts.join(vectors, "word")
