"""Subword encoding of reviews with a user-supplied tokenizer."""

import os
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from textvane.errors import SettingsError
from textvane.execution import broadcast_value
from textvane.functions.arrays import slice_by_bytes, unpacked
from textvane.functions.text import plain_text

MAX_LENGTH = 256

_MAX_CACHED_WORDS = 2**17
_LONG_WORD_LENGTH = 32
_PROBE_TEXT = (
    "It's a Probe , of 12 34 Caf\u00e9-words. (End) e.g.,so... - ! 3.5 's in the"
)


@dataclass(frozen=True)
class SubwordEncoder:
    """A tokenizer's JSON ``definition`` with its start, end and padding token ids."""

    definition: bytes
    start_id: int
    end_id: int
    pad_id: int = 0
    max_length: int = MAX_LENGTH

    def __post_init__(self) -> None:
        if self.max_length < 2:
            raise SettingsError(
                "the length limit must leave room for the start and end ids"
            )

    def encoded(self, reviews: DataFrame) -> DataFrame:
        """Replace ``review`` with ``input_ids``, the token count ``n_tokens`` and a ``truncated`` flag.

        The full plain text is encoded and then right-truncated so that the sequence, including the start and end
        tokens, fits within ``max_length``.
        """
        definition = broadcast_value(self.definition)
        start_id = self.start_id
        end_id = self.end_id
        limit = self.max_length - 2

        @arrow_udf("struct<input_ids: array<int>, n_tokens: int, truncated: boolean>")
        def encode_subwords(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = _make_text_encoder(definition.value)
            start = array("i", [start_id])
            end = array("i", [end_id])
            for texts in (
                batch[row_slice]
                for batch in batches
                for row_slice in slice_by_bytes(batch)
            ):
                seqs = [
                    memoryview(encode(text)).cast("i") for text in texts.to_pylist()
                ]
                ids = unpacked(
                    pa.array(
                        [b"".join([start, seq[:limit], end]) for seq in seqs],
                        pa.binary(),
                    ),
                    np.int32,
                )
                truncated = pa.array([len(seq) > limit for seq in seqs], pa.bool_())
                yield pa.StructArray.from_arrays(
                    [ids, ids.value_lengths(), truncated],
                    ["input_ids", "n_tokens", "truncated"],
                )

        encoded_df = reviews.withColumn(
            "_encoded", encode_subwords(plain_text(col("review")))
        )
        return encoded_df.select("*", "_encoded.*").drop("review", "_encoded")


def _make_text_encoder(definition: bytes) -> Callable[[str], bytes]:
    """Build a function that encodes plain text as packed 32-bit token ids, without truncation.

    Many tokenizers drop spaces and encode each word independently. For those, word encodings are kept in an LRU cache.
    """
    # Disable tokenizer parallelism by default because Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> bytes:
        return array(
            "i", tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        ).tobytes()

    def pre_tokenize(*texts: str) -> list[str]:
        texts = (
            texts
            if tokenizer.normalizer is None
            else map(tokenizer.normalizer.normalize_str, texts)
        )
        return [
            token
            for text in texts
            for token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    probe = " ".join(
        [
            _PROBE_TEXT,
            *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
        ]
    )
    splits_on_spaces = tokenizer.pre_tokenizer is not None and pre_tokenize(
        probe
    ) == pre_tokenize(*probe.split(" "))
    if not splits_on_spaces or encode(probe) != b"".join(map(encode, probe.split(" "))):
        return encode
    encode_cached = lru_cache(_MAX_CACHED_WORDS)(encode)
    return lambda text: b"".join(
        [
            encode_cached(word) if len(word) < _LONG_WORD_LENGTH else encode(word)
            for word in text.split(" ")
        ]
    )
