"""Tests that batched per-word encoding produces the same token IDs as encoding the full text."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import create_documents_df
from textvane.llm.tokenizing import TokenEncoder, WordEncodingCache

# Lowercasing the dotted capital I adds a non-letter, so a word containing it has multiple end-of-word boundaries.
TEXT_FRAGMENTS = [
    *"abAB.,;!?)#$%&*'1 \n\t",
    "'s",
    "İ",
    "é",
    "é",
    "ß",
    "Σ",
    "漢",
    "😀",
    "\x00",
    "\xa0",
    "</w>",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer_on_random_texts(spark, name):
    rng = random.Random(name)
    path = str(Path(os.environ["TOKENIZER_DIR"]) / name)
    texts = [
        "".join(rng.choices(fragments, k=n % 200))
        for n in range(600)
        for fragments in (TEXT_FRAGMENTS, "abcdéF  ")
    ]
    encoder = TokenEncoder(path, 2)
    reference_tokenizer = Tokenizer.from_file(path)
    encoded = collect_sorted_rows(
        create_documents_df(spark, texts).select("doc_id", encoder.ids())
    )
    assert [np.frombuffer(ids, encoder.id_type).tolist() for _, ids in encoded] == [
        [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for text in texts
    ]


def test_small_cache_reduces_encoding_work_and_returns_correct_encodings():
    cache = WordEncodingCache(max_words=16)
    cache_misses = []

    def encode(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([word[:0:-1] for word in words.to_pylist()], pa.binary())

    batches = [
        [b"%d" % (n * n) for n in range(start, start + 9)] for start in (0, 0, 3, 40, 0)
    ] + [[], [b"x" * 999]]
    for words in batches:
        assert cache.encodings(pa.array(words, pa.binary()), encode).to_pylist() == [
            word[:0:-1] for word in words
        ]
    assert len(cache_misses) < 0.7 * sum(map(len, batches))
