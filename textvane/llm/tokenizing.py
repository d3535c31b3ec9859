"""Encode full texts as token ids using a ``tokenizers`` file."""

from collections.abc import Callable
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from textvane.execution import broadcast_value
from textvane.llm.documents import map_texts
from textvane.llm.words import (
    SPACE,
    to_binary_array,
    decode_utf8,
    flatten_bytes,
    split_words,
)

_MAX_CACHED_WORDS = 2**20
_TEXTS_PER_CALL = 1_000
_WORDS_PER_LINE = 32
_PUNCTUATION = ".,;:!?)#$%&*"
_PROBE_TEXT = "It's  a\tProbe,\n\nof 12 Café-words. \r\n\x0b\x0c(End) e.g.,so...3.5 "
_IS_CAPITAL, _IS_SMALL, _IS_BLANK, _IS_MARK = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (ascii_uppercase, ascii_lowercase, whitespace, _PUNCTUATION)
)


class WordEncodingCache:
    """Per-worker word encoding cache with no eviction, backed by flat arrays that use far less memory than a dict.

    A lookup checks one hash table slot and compares the stored word, so a collision only causes a cache miss.
    """

    def __init__(self, max_words: int = _MAX_CACHED_WORDS) -> None:
        self._max_words, self._n_words = max_words, 1
        self._slots = np.zeros(4 * max_words, np.int32)
        # (data, offsets) buffers for the words and for their encodings. Entry 0 is an empty sentinel for unused slots.
        self._columns = [
            (np.zeros(16 * max_words, np.uint8), np.zeros(max_words + 1, np.int32))
            for _ in range(2)
        ]

    def __reduce__(self) -> tuple:
        return WordEncodingCache, (self._max_words,)

    def encodings(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the encodings of distinct, non-empty binary words, passing only cache misses to ``encode``."""
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.to_numpy(False)), np.uint64, len(words)
        )
        slots = (hashes % len(self._slots)).astype(np.int64)
        cached_words, cached_encodings = (
            self._values(*column).take(self._slots[slots]) for column in self._columns
        )
        is_miss = pc.not_equal(cached_words, words)
        uncached_words, slots = words.filter(is_miss), slots[is_miss.to_numpy(False)]
        encoded = encode(uncached_words)
        is_free = self._slots[slots] == 0
        self._remember(
            slots[is_free], uncached_words.filter(is_free), encoded.filter(is_free)
        )
        return pc.replace_with_mask(cached_encodings, is_miss, encoded)

    def _values(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.Array.from_buffers(
            pa.binary(),
            self._n_words,
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )

    def _remember(self, slots: np.ndarray, *values: pa.Array) -> None:
        start = self._n_words
        end = self._n_words + len(slots)
        for (data, offsets), (new_data, new_offsets) in zip(
            self._columns, map(flatten_bytes, values), strict=True
        ):
            if end > self._max_words or int(offsets[start]) + len(new_data) > len(data):
                return
            offsets[start : end + 1] = offsets[start] + new_offsets
            data[offsets[start] : offsets[end]] = new_data
        self._slots[slots], self._n_words = np.arange(start, end), end


class TokenEncoder:
    """Encodes the ``text`` column without special tokens and appends ``end_id`` to each text.

    Many tokenizers discard whitespace and never merge across it. For those, each worker encodes a word once and
    caches its token ids, which is several times faster and gives the same result. If the tokenizer is also
    case-insensitive and splits on punctuation, "Word," reuses the cache entry for "word".
    """

    def __init__(self, tokenizer_path: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(
            Path(tokenizer_path).read_text(encoding="utf-8")
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self.id_type = np.dtype(
            "<u2"
            if max(end_id, *self._tokenizer.get_vocab().values()) < 2**16
            else "<u4"
        )

    def ids(self) -> Column:
        """Return a binary column with each text's token ids packed as :attr:`id_type` integers."""
        id_type, end_id = self.id_type, self._end_id
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        punctuation_samples = [f"a{char}b{char}{char}" for char in _PUNCTUATION]
        probe = " ".join(
            [
                _PROBE_TEXT,
                *punctuation_samples,
                *added_tokens,
                *map(str.capitalize, added_tokens),
            ]
        )
        use_word_cache = self._cuts_alike(probe, probe.split())
        can_normalize = use_word_cache and self._cuts_alike(
            probe, decode_utf8(_normalize_words(pa.array([probe])))[0].split()
        )
        # Workers reuse their copy of a broadcast variable, so the word cache persists across tasks.
        broadcast_state = broadcast_value(
            (self._tokenizer, self._word_ends(), WordEncodingCache())
        )

        def encode(texts: pa.Array) -> pa.Array:
            tokenizer, word_end_mask, cache = broadcast_state.value
            if use_word_cache:
                texts = _normalize_words(texts) if can_normalize else texts
                data, offsets = _encode_by_word(
                    tokenizer, texts, id_type, word_end_mask, cache
                )
            else:
                data, offsets = flatten_bytes(
                    pa.array(
                        _encode(tokenizer, decode_utf8(texts), id_type), pa.binary()
                    )
                )
            ids_with_eos = np.insert(
                data.view(id_type), offsets[1:] // id_type.itemsize, end_id
            )
            return to_binary_array(
                ids_with_eos, offsets + id_type.itemsize * np.arange(len(offsets))
            )

        return map_texts(encode, "binary")

    def _word_ends(self) -> np.ndarray | None:
        """Return a mask of end-of-word tokens, indexed by id, or None if any byte lacks an end-of-word token."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        if not suffix or any(
            symbol + suffix not in vocabulary for symbol in ByteLevel.alphabet()
        ):
            return None
        word_end_ids = [
            token_id for token, token_id in vocabulary.items() if token.endswith(suffix)
        ]
        return np.isin(np.arange(max(vocabulary.values()) + 1), word_end_ids)

    def _cuts_alike(self, text: str, parts: list[str]) -> bool:
        """Return whether tokenizing ``parts`` separately gives the same pre-tokens and token ids as ``text``."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def pre_tokenize(texts: list[str]) -> list[str]:
            texts = (
                map(normalizer.normalize_str, texts)
                if normalizer is not None
                else texts
            )
            return [
                pre_token
                for text in texts
                for pre_token, _ in pre_tokenizer.pre_tokenize_str(text)
            ]

        text_ids, *part_ids = _encode(self._tokenizer, [text, *parts], self.id_type)
        return (
            pre_tokenizer is not None
            and pre_tokenize([text]) == pre_tokenize(parts)
            and text_ids == b"".join(part_ids)
        )


def _normalize_words(texts: pa.Array) -> pa.Array:
    """Lowercase word-initial ASCII capitals and insert a space between lowercase letters and common punctuation."""
    data, offsets = flatten_bytes(texts)
    upper_indices = 1 + np.flatnonzero(_IS_CAPITAL[data[1:-1]])
    data = data.copy()
    data[
        upper_indices[
            _IS_BLANK[data[upper_indices - 1]] & _IS_SMALL[data[upper_indices + 1]]
        ]
    ] += ord("a") - ord("A")
    punct_indices = 1 + np.flatnonzero(_IS_MARK[data[1:]])
    punct_indices = punct_indices[_IS_SMALL[data[punct_indices - 1]]]
    return to_binary_array(
        np.insert(data, punct_indices, SPACE),
        offsets + np.searchsorted(punct_indices, offsets),
    )


def _encode(tokenizer: Tokenizer, texts: list[str], id_type: np.dtype) -> list[bytes]:
    ids, offsets = [], [0]
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        for encoding in tokenizer.encode_batch_fast(
            texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
        ):
            ids += encoding.ids
            offsets.append(len(ids))
    flat_ids = np.fromiter(ids, id_type, len(ids))
    return (
        to_binary_array(flat_ids, id_type.itemsize * np.array(offsets))
        .to_numpy(False)
        .tolist()
    )


def _encode_words(
    tokenizer: Tokenizer,
    words: list[str],
    id_type: np.dtype,
    word_end_mask: np.ndarray | None,
) -> np.ndarray:
    """Return the token ids of each word, matching the output of :func:`_encode`.

    The tokenizer's per-text overhead exceeds the cost of encoding a word, so alphabetic words are batched into lines
    and the ids are split after each end-of-word token. Other words, and those in a line with more end-of-word tokens
    than words, are encoded individually.
    """
    words, encoded, is_encoded = (
        np.array(words, object),
        np.empty(len(words), object),
        np.zeros(len(words), bool),
    )
    if word_end_mask is not None and len(
        alpha_indices := np.flatnonzero(list(map(str.isalpha, words)))
    ):
        lines = np.split(
            words[alpha_indices],
            range(_WORDS_PER_LINE, len(alpha_indices), _WORDS_PER_LINE),
        )
        data, offsets = flatten_bytes(
            pa.array(
                _encode(tokenizer, list(map(" ".join, lines)), id_type), pa.binary()
            )
        )
        end_offsets = id_type.itemsize * (
            1 + np.flatnonzero(word_end_mask[data.view(id_type)])
        )
        n_ends = np.diff(np.searchsorted(end_offsets, offsets, "right"))
        n_words = np.array(list(map(len, lines)))
        is_encoded[alpha_indices] = np.repeat(n_ends == n_words, n_words)
        encoded[is_encoded] = to_binary_array(data, np.append(0, end_offsets)).to_numpy(
            False
        )[np.repeat(n_ends == n_words, n_ends)]
    encoded[~is_encoded] = np.array(
        _encode(tokenizer, words[~is_encoded].tolist(), id_type), object
    )
    return encoded


def _encode_by_word(
    tokenizer: Tokenizer,
    texts: pa.Array,
    id_type: np.dtype,
    word_end_mask: np.ndarray | None,
    cache: WordEncodingCache,
) -> tuple[np.ndarray, np.ndarray]:
    def encode(uncached_words: pa.Array) -> pa.Array:
        decoded_words = (
            flatten_bytes(uncached_words)[0]
            .tobytes()
            .decode(errors="replace")
            .split(" ")[:-1]
        )
        return pa.array(
            _encode_words(tokenizer, decoded_words, id_type, word_end_mask), pa.binary()
        )

    words = split_words(texts)
    word_ids, distinct_words = words.numbered()
    data, offsets = flatten_bytes(
        cache.encodings(distinct_words, encode).take(word_ids)
    )
    return data, offsets[words.first]
