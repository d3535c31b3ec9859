"""Mean pooling of word embeddings into one vector per text."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, count, explode, expr, length

from textvane.errors import InputError
from textvane.execution import broadcast_if_small, broadcast_value
from textvane.functions.arrays import from_matrix, parent_row_indices, to_matrix
from textvane.functions.text import words
from textvane.operators.ordering import with_position

# 128 MB of single-precision values.
MAX_BROADCAST_VALUES = 2**25

_WORDS_PER_SUM = 1024


class WordVectors:
    """A lookup table of ``word`` and ``embedding``, of any size, prepared for mean pooling.

    Vectors are broadcast up to the ``max_shared_values`` limit, so texts can be pooled without a shuffle. If the
    table is larger, only the most frequent words are broadcast (by ``occurrences``, falling back to the shortest
    words). The rest are looked up with a sort-merge join that excludes those hot keys.
    """

    def __init__(
        self, embeddings_df: DataFrame, max_shared_values: int = MAX_BROADCAST_VALUES
    ) -> None:
        self.table = embeddings_df
        n_words, min_dims, self.dims = embeddings_df.selectExpr(
            "count(*)", "min(size(embedding))", "max(size(embedding))"
        ).first()
        if not self.dims or min_dims != self.dims:
            raise InputError(
                "word vectors must be at least one, and all of the same non-zero length"
            )
        max_words = max_shared_values // self.dims
        self._common_words = None
        if n_words > max_words:
            rarity = (
                -col("occurrences")
                if "occurrences" in embeddings_df.columns
                else length("word")
            )
            ranked_df = with_position(
                embeddings_df.select("word", rarity.alias("rarity")), ["rarity", "word"]
            )
            self._common_words = broadcast_if_small(
                ranked_df.filter(col("position") < max_words).select("word")
            )
            embeddings_df = embeddings_df.join(self._common_words, "word", "semi")
        common_embeddings = embeddings_df.select(
            "word", col("embedding").cast("array<float>")
        ).toArrow()
        self._common = broadcast_value(
            (
                common_embeddings["word"].combine_chunks(),
                to_matrix(common_embeddings["embedding"], self.dims),
            )
        )

    @property
    def is_shared(self) -> bool:
        """Whether all vectors are broadcast, so that pooling needs no join or join key."""
        return self._common_words is None

    def pooled(
        self, texts: DataFrame, join_keys: Sequence[str] = ("line_no",)
    ) -> DataFrame:
        """Add ``n_known``, the in-vocabulary token count of ``clean``, and ``features``, their mean vector (or zeros)."""
        embeddings_bc = self._common

        @arrow_udf("struct<n_known: long, features: array<double>>")
        def mean_vector(clean: pa.Array) -> pa.Array:
            return _compute_mean_vectors(clean, *embeddings_bc.value)

        pooled_df = texts.withColumn("_mean", mean_vector("clean")).select(
            *texts.columns, "_mean.*"
        )
        if self.is_shared:
            return pooled_df

        rare_sums_df = (
            texts.select(*join_keys, explode(words(col("clean"))).alias("word"))
            .join(self._common_words, "word", "anti")
            .join(self.table.hint("merge"), "word")
            .groupBy(*join_keys)
            .agg(
                count("*").alias("_n"),
                vector_to_array(Summarizer.sum(array_to_vector("embedding"))).alias(
                    "_sum"
                ),
            )
        )
        return pooled_df.join(
            rare_sums_df.hint("merge"), list(join_keys), "left"
        ).select(
            *texts.columns,
            expr("n_known + coalesce(_n, 0) AS n_known"),
            expr(
                "coalesce(zip_with(features, _sum, (mean, rest) -> (mean * n_known + rest) / (n_known + _n)), features)"
            ).alias("features"),
        )


def _compute_mean_vectors(
    clean: pa.Array, vocabulary: pa.Array, vectors: np.ndarray
) -> pa.StructArray:
    tokens = pc.split_pattern(clean, " ")
    token_ids = (
        pc.index_in(tokens.flatten(), value_set=vocabulary).fill_null(-1).to_numpy()
    )
    row_indices = parent_row_indices(tokens)[token_ids >= 0]
    # Deduplicate words within each text before fetching vectors, so even very long texts need little memory.
    row_word_keys, counts = np.unique(
        (row_indices << 32) | token_ids[token_ids >= 0], return_counts=True
    )
    word_ids = row_word_keys.astype(np.int32)
    weights = counts.astype(np.float64)
    sums = np.zeros((len(clean), vectors.shape[1]))
    for start in range(0, len(row_word_keys), _WORDS_PER_SUM):
        # Compute the segmented sum as one matrix product: each selector row holds the word counts of one text.
        batch = slice(start, start + _WORDS_PER_SUM)
        text_ids, segment_ids = np.unique(
            row_word_keys[batch] >> 32, return_inverse=True
        )
        selector = np.zeros((len(text_ids), len(segment_ids)))
        selector[segment_ids, np.arange(len(segment_ids))] = weights[batch]
        sums[text_ids] += selector @ vectors[word_ids[batch]]
    n_known = np.bincount(row_indices, minlength=len(clean))
    means = from_matrix(sums / np.maximum(n_known, 1)[:, None])
    return pa.StructArray.from_arrays([n_known, means], ["n_known", "features"])
