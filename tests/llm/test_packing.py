"""Tests that sequence packing is lossless and preserves the source proportions in each sequence."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    stored,
    with_conflicting_columns,
)
from textvane.errors import SettingsError
from textvane.llm import queries
from textvane.llm.packing import PackingSettings, assemble_sequences, pack_documents
from textvane.llm.round_robin import RoundRobin


def tokenizer_path(filename=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def encoded(texts, path):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 2], "<u4").tobytes() for encoding in encodings]


def assert_contiguous(pieces, sequence_length):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert divmod(position, sequence_length) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length


def reassemble_documents(pieces):
    ids = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (len(ids[piece.doc_id, piece.copy]), len(piece.ids)) == (
            4 * piece.start,
            4 * piece.length,
        )
        ids[piece.doc_id, piece.copy] += piece.ids
    assert all(
        4 * piece.doc_tokens == len(ids[piece.doc_id, piece.copy]) for piece in pieces
    )
    return Counter((doc_id, value) for (doc_id, _), value in ids.items())


def small_lists(elements):
    return st.lists(elements, min_size=1, max_size=4)


def tokens_by_source(pieces):
    sequences = defaultdict(Counter)
    for piece in pieces:
        sequences[piece.sequence_id][piece.source] += piece.length
    return [sequences[sequence_id] for sequence_id in range(len(sequences))]


@given(small_lists(st.tuples(small_lists(st.integers(1, 40)), st.integers(1, 100))))
@settings(deadline=None)
def test_span_placement_matches_sequential_deficit_round_robin(queues):
    totals = np.array([sum(sizes) for sizes, _ in queues])
    quanta = np.array([eighths / 8 for _, eighths in queues])
    schedule = RoundRobin.of(totals, quanta, min_turn=3)
    packets = schedule.packet.tolist()
    deficits = schedule.head_start * schedule.packet
    stream = np.array(
        brute_force.deficit_round_robin(totals.tolist(), quanta, packets, deficits)
    )
    for queue, (sizes, _) in enumerate(queues):
        for offset, size in zip(np.cumsum(sizes) - sizes, sizes):
            _, starts, lengths, positions = schedule.place(
                np.array([queue]), np.array([offset]), np.array([size])
            )
            actual = [
                position + step
                for position, length in zip(positions, lengths)
                for step in range(length)
            ]
            assert (
                actual
                == np.flatnonzero(stream == queue)[offset : offset + size].tolist()
            )
            assert (
                np.array_equal(starts, np.cumsum(lengths) - lengths) and lengths.all()
            )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_and_duplicate_rows_round_trip(spark, name):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, "another, one."),
        (None, "no id"),
        (None, None),
        (-1, "it's. 4.5,"),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows, ["a", None, "b"]))
    pieces = pack_documents(docs, tokenizer_path(name)).collect()
    assert_contiguous(pieces, 4096)
    doc_ids, texts = zip(*rows)
    assert reassemble_documents(pieces) == Counter(
        zip(doc_ids, encoded(texts, tokenizer_path(name)))
    )


def test_sequences_follow_configured_shares_until_source_is_exhausted(
    spark, many_partitions
):
    docs = create_documents_df(
        spark, [generate_prose(50, n) for n in range(90)], ["a", "b", None]
    )
    config = PackingSettings(length=100, shares={"a": 4, "b": 2, None: 1}, min_turn=4)
    pieces = pack_documents(docs, tokenizer_path(), config)
    assert collect_sorted_rows(pieces) == collect_sorted_rows(
        pack_documents(docs.repartition(5, "text"), tokenizer_path(), config)
    )
    assert_contiguous(pieces.collect(), 100)
    sequences = tokens_by_source(pieces.collect())
    all_source_sequences = [tokens for tokens in sequences if tokens["a"]][:-2]
    assert len(all_source_sequences) > 40 and set(sequences[-1]) == {None}
    for source, share in config.shares.items():
        errors = (
            np.array([tokens[source] for tokens in all_source_sequences])
            - 100 * share / 7
        )
        assert np.abs(errors).max() < 3 and np.abs(np.cumsum(errors)).max() < 3


def test_smallest_of_300_sources_keeps_share_in_every_sequence_until_exhausted(spark):
    docs = create_documents_df(
        spark,
        [generate_prose(1500 + 100 * bool(n), n) for n in range(300)],
        [f"s{n}" for n in range(300)],
    )
    pieces = (
        pack_documents(docs, tokenizer_path(), PackingSettings(shares={"s0": 0.1}))
        .drop("ids")
        .collect()
    )
    assert_contiguous(pieces, 4096)
    token_counts = np.trim_zeros(
        [tokens["s0"] for tokens in tokens_by_source(pieces)], "b"
    )
    assert len(token_counts) > 6 and token_counts[:-1] == pytest.approx(
        [4096 / 11] * (len(token_counts) - 1), rel=0.1
    )


def test_packing_is_independent_of_shared_queue_limit_and_sequences_are_padded(
    spark, many_partitions
):
    texts = [generate_prose(10 + n, n) for n in range(30)]
    docs = create_documents_df(spark, texts, ["hot", "hot", *"abcdefg", None])
    pieces = pack_documents(
        docs, tokenizer_path(), PackingSettings(length=97, max_shared_queues=2)
    )
    assert collect_sorted_rows(pieces) == collect_sorted_rows(
        pack_documents(docs, tokenizer_path(), PackingSettings(length=97))
    )
    assert reassemble_documents(pieces.collect()) == Counter(
        enumerate(encoded(texts, tokenizer_path()))
    )
    sorted_pieces = collect_sorted_rows(pieces.select("sequence_id", "offset", "ids"))
    sequences = collect_sorted_rows(assemble_sequences(pieces, 97, pad_id=7))
    padding = np.full(97 - sequences[-1][1], 7, "<u4").tobytes()
    assert (
        padding
        and b"".join(row[3] for row in sequences)
        == b"".join(row[2] for row in sorted_pieces) + padding
    )
    assert [offset for row in sequences for offset in row[2]] == [
        row[1] for row in sorted_pieces
    ]


def test_power_of_two_length_is_not_padded_and_empty_input_has_no_sequences(spark):
    pieces = pack_documents(create_documents_df(spark, ["", None]), tokenizer_path())
    assert collect_sorted_rows(assemble_sequences(pieces)) == [
        (0, 2, [0, 1], np.array([2, 2], "<u4").tobytes())
    ]
    assert (
        pack_documents(create_documents_df(spark, []), tokenizer_path()).collect() == []
    )
    with pytest.raises(SettingsError):
        PackingSettings(shares={"a": 0})


def test_query_preserves_corpus_source_proportions_in_every_sequence(spark, tiny_dir):
    texts = stored(tiny_dir, "documents", "text")
    pieces = queries.packing(spark, tiny_dir).collect()
    ids = dict(zip(texts, encoded(texts.values(), tokenizer_path())))
    assert_contiguous(pieces, 4096)
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][4 * piece.start :][: 4 * piece.length]
        )
    sequences = tokens_by_source(pieces)
    totals = sum(sequences, Counter())
    assert 4 * totals.total() == sum(map(len, ids.values()))
    for tokens in sequences[1:-1]:
        assert all(
            abs(tokens[source] - 4096 * total / totals.total()) < 8
            for source, total in totals.items()
        )


def test_skewed_doc_id_has_all_copies_numbered(spark, many_partitions):
    rows = (
        [(None, "no id")] * 300 + [(7, "seven"), (7, "sept")] * 200 + [(8, "eight")] * 2
    )
    pieces = pack_documents(
        create_documents_df(spark, rows, ["a", "b", "c"]),
        tokenizer_path(),
        PackingSettings(length=64),
    ).collect()
    assert_contiguous(pieces, 64)
    doc_ids, texts = zip(*rows)
    assert reassemble_documents(pieces) == Counter(
        zip(doc_ids, encoded(texts, tokenizer_path()))
    )
    assert {piece.copy for piece in pieces if piece.doc_id == 7} == set(range(400))
