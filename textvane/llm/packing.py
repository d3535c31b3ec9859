"""Pack documents into training sequences that each contain the sources in their target proportions.

Each source is a queue of its documents' tokens, in a seeded order. Deficit round-robin gives every queue its share
of a sequence in each cycle, and the resulting stream is split into full sequences; only the last can be short.
A document's pieces are determined by its queue offset alone. That offset is a distributed running sum over narrow
rows, so a large source is never collected into one task and the tokens are shuffled once. With few sources, each task
computes the stream positions of its pieces locally. With many, this takes an additional running sum.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    rpad,
    shiftright,
    struct,
    when,
    xxhash64,
)

from textvane.errors import SettingsError
from textvane.execution import (
    broadcast_if_small,
    pin,
    checkpoint_to_parquet,
    create_small_df,
)
from textvane.functions.arrays import parent_row_indices, slice_by_bytes
from textvane.llm.arrays import run_ids_from_lengths, concat_ranges
from textvane.llm.round_robin import RoundRobin
from textvane.llm.tokenizing import TokenEncoder
from textvane.llm.words import to_binary_array, flatten_bytes
from textvane.operators.ordering import with_position, with_running_totals

_TOKEN_ID_DTYPE = np.dtype("<u4")
# An id with more rows than this is a hot key, and its rows are numbered across multiple tasks.
_MAX_COPIES_PER_TASK = 256
_PASSTHROUGH_COLUMNS = ("doc_id", "source", "copy", "doc_tokens")


@dataclass(frozen=True)
class PackingSettings:
    """Settings for packing sequences of ``length`` tokens, with ``end_id`` appended to every document.

    ``shares`` maps sources to their target proportions. An unlisted source defaults to its share of the corpus, and
    all shares are then normalized to sum to 1. When a source is exhausted, the others take over its share. A source
    with fewer than ``min_turn`` tokens per sequence accumulates credit for turns of that length. Each source has its
    own queue. With up to ``max_shared_queues`` queues, the full schedule is sent to every task, which affects the
    query plan but not the result.
    """

    length: int = 4096
    end_id: int = 2
    shares: Mapping[str | None, float] | None = None
    min_turn: int = 16
    max_shared_queues: int = 256
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.length, self.min_turn) < 1 or self.end_id < 0:
            raise SettingsError(f"not a valid packing: {self}")
        if not all(0 < share < math.inf for share in (self.shares or {}).values()):
            raise SettingsError("every source is packed, so its share must be positive")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Tokenize and pack ``docs`` (doc_id, text, source), returning one row per document piece.

    Every token belongs to exactly one piece. The columns are doc_id, source, ``copy``, ``doc_tokens``, ``start`` (in
    the document), ``length``, ``sequence_id``, ``offset`` (in the sequence) and ``ids`` (little-endian uint32).

    Every row is packed: a null or empty text yields only the end id, and a null source is a separate source. Rows with
    the same id, including null, get a zero-based ``copy`` index and are scattered across their queue. The result is
    independent of input partitioning. Texts are never truncated, other columns are not read, and empty input gives
    an empty result.
    """
    encoder = TokenEncoder(tokenizer_path, settings.end_id)
    storage_dtype = encoder.id_type
    encoded = docs.select(
        "doc_id", col("source").cast("string"), encoder.ids().alias("ids")
    )
    encoded = checkpoint_to_parquet(
        encoded.withColumns(
            {
                "doc_tokens": (F.length("ids") / storage_dtype.itemsize).cast("long"),
                "digest": xxhash64("ids"),
                "row": monotonically_increasing_id(),
            }
        )
    )
    queues, schedule = _build_source_queues(encoded, settings)
    queued_docs = (
        encoded.drop("ids")
        .join(queues, col("source").eqNullSafe(col("name")))
        .drop("name")
    )
    spans = _with_queue_offsets(queued_docs, settings.seed)
    positions = (
        spans.select("row", "copy", "queue", "queue_offset")
        if schedule
        else _schedule_turns(spans, settings)
    )
    positioned_docs = encoded.drop("digest").join(positions.hint("shuffle_hash"), "row")
    seq_length = settings.length

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["ids"]):
                yield _split_into_pieces(
                    batch[row_slice], schedule, seq_length, storage_dtype
                )

    fields = ", ".join(
        f"{name} {dtype}"
        for name, dtype in positioned_docs.select(*_PASSTHROUGH_COLUMNS).dtypes
    )
    return positioned_docs.mapInArrow(
        split_documents,
        f"{fields}, start long, length long, sequence_id long, offset long, ids binary",
    )


def assemble_sequences(
    pieces: DataFrame, seq_length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return ``sequence_id``, ``n_tokens``, ``boundaries`` (piece start offsets) and ``ids`` for each sequence.

    The ids are padded to ``seq_length``, unless the token count is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        array_sort(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    n_bytes = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(seq_length)
        * _TOKEN_ID_DTYPE.itemsize
    )
    padded = rpad(
        ids, n_bytes.cast("int"), lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes())
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("boundaries"),
        padded.alias("ids"),
    )


def _build_source_queues(
    docs: DataFrame, settings: PackingSettings
) -> tuple[DataFrame, RoundRobin | None]:
    """Return each source's ``name``, ``queue``, ``queue_tokens`` and ``quantum``, and the round-robin schedule.

    The schedule is None if there are more than ``max_shared_queues`` sources.
    """
    spark = docs.sparkSession
    configured_shares = settings.shares or {}
    shares_df = broadcast(
        create_small_df(spark, configured_shares.items(), "source string, share double")
    )
    sources = docs.groupBy(col("source").alias("name")).agg(
        F.sum("doc_tokens").alias("queue_tokens")
    )
    sources = pin(
        sources.join(shares_df, col("name").eqNullSafe(col("source")), "left")
    )
    n_sources, n_tokens, n_unlisted_tokens, shares = sources.selectExpr(
        "count(*)",
        "nvl(sum(queue_tokens), 1)",
        "nvl(sum(nvl2(share, 0, queue_tokens)), 1)",
        "collect_list(share)",
    ).first()
    share = coalesce("share", col("queue_tokens") / n_tokens) / math.fsum(
        [*shares, n_unlisted_tokens / n_tokens]
    )
    sources = sources.select(
        "name", "queue_tokens", (settings.length * share).alias("quantum")
    )
    order = [desc("queue_tokens"), "name"]
    if n_sources > settings.max_shared_queues:
        return (
            broadcast_if_small(
                with_position(sources, order).selectExpr(
                    *sources.columns, "position AS queue"
                )
            ),
            None,
        )
    queues = (
        sources.orderBy(*order)
        .limit(n_sources)
        .toArrow()
        .append_column("queue", [np.arange(n_sources)])
    )
    schedule = RoundRobin.of(
        queues["queue_tokens"].to_numpy(),
        queues["quantum"].to_numpy(),
        settings.min_turn,
    )
    return broadcast(spark.createDataFrame(queues)), schedule


def _schedule_turns(spans: DataFrame, settings: PackingSettings) -> DataFrame:
    """Return the ``turns`` for each ``row`` and ``copy``: the start, length and stream position of each part.

    The cycle in which a part is sent depends only on its own queue. Each cycle holds about one sequence of tokens.
    """
    min_turn = settings.min_turn
    input_cols = ("queue_tokens", "quantum", "queue", "queue_offset", "doc_tokens")

    def split_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, quanta, queues, *extents = (
                batch[name].to_numpy() for name in input_cols
            )
            rows, *parts = RoundRobin.of(totals, quanta, min_turn, queues).cut(
                np.arange(len(batch)), *extents
            )
            yield pa.record_batch(
                [*(batch[name].take(rows) for name in output_cols[:4]), *parts],
                output_cols,
            )

    output_cols = ["row", "copy", "queue", "queue_offset", "start", "length", "cycle"]
    parts = checkpoint_to_parquet(
        spans.select("row", "copy", *input_cols).mapInArrow(
            split_spans, " long, ".join(output_cols) + " long"
        )
    )
    cycle_totals = parts.groupBy("cycle").agg(F.sum("length").alias("end"))
    cycle_ends = with_running_totals(cycle_totals, {"end": F.sum}, "cycle", [])
    desc_window = Window.partitionBy("cycle").orderBy(
        desc("queue"), desc("queue_offset")
    )
    turns = parts.join(cycle_ends, "cycle").withColumn(
        "position", col("end") - F.sum("length").over(desc_window)
    )
    return turns.groupBy("row", "copy").agg(
        expr("sort_array(collect_list(struct(start, length, position))) turns")
    )


def _with_queue_offsets(queued_docs: DataFrame, seed: int) -> DataFrame:
    """Add ``copy`` and ``queue_offset``, the number of tokens that precede each row in its queue.

    Rows are ordered by a hash, whose leading bits split the queues into about sqrt(row count) evenly sized segments.
    Running sums are computed within each segment and across the segment totals.
    """
    segment_bits = max(9, (queued_docs.count().bit_length() + 1) // 2)
    sort_hash = xxhash64("doc_id", "copy", lit(seed))
    docs = _with_copy_index(queued_docs).withColumns(
        {"draw": sort_hash, "segment": shiftright(sort_hash, 64 - segment_bits)}
    )

    segment_totals = docs.groupBy("queue", "segment").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("queue").orderBy("segment")
    ) - col("tokens")
    segment_offsets = broadcast_if_small(
        segment_totals.select("queue", "segment", preceding_tokens.alias("base"))
    )
    segment_window = Window.partitionBy("queue", "segment").orderBy(
        "draw", "doc_id", "copy"
    )
    offset = col("base") + F.sum("doc_tokens").over(segment_window) - col("doc_tokens")
    return docs.join(segment_offsets, ["queue", "segment"]).withColumn(
        "queue_offset", offset
    )


def _with_copy_index(docs: DataFrame) -> DataFrame:
    """Add a zero-based ``copy`` index per id. Order is nondeterministic only among identical, interchangeable rows."""
    order = ["source", "digest", "row"]
    copy_index = (
        row_number().over(Window.partitionBy("doc_id").orderBy(*order)).cast("long") - 1
    )
    id_counts = docs.groupBy(col("doc_id").alias("hot_id")).count()
    hot_ids = broadcast_if_small(
        id_counts.filter(col("count") > _MAX_COPIES_PER_TASK).select("hot_id")
    )
    if hot_ids.isEmpty():
        return docs.withColumn("copy", copy_index)
    is_hot = col("doc_id").eqNullSafe(col("hot_id"))
    hot_docs = with_position(
        docs.join(hot_ids, is_hot, "left_semi"), order, ["doc_id"]
    ).select(*docs.columns, "position")
    return (
        docs.join(hot_ids, is_hot, "left_anti")
        .withColumn("copy", copy_index)
        .union(hot_docs)
    )


def _split_into_pieces(
    docs: pa.RecordBatch,
    schedule: RoundRobin | None,
    seq_length: int,
    storage_dtype: np.dtype,
) -> pa.RecordBatch:
    if schedule:
        spans = (
            docs[name].to_numpy() for name in ("queue", "queue_offset", "doc_tokens")
        )
        rows, starts, lengths, positions = schedule.place(*spans)
    else:
        starts, lengths, positions = (
            field.to_numpy() for field in docs["turns"].flatten().flatten()
        )
        rows = parent_row_indices(docs["turns"])
    # Split turns that cross a sequence boundary.
    n_sequences = (positions + lengths - 1) // seq_length - positions // seq_length + 1
    turn_ids = run_ids_from_lengths(n_sequences)
    sequence_ids = concat_ranges(positions // seq_length, n_sequences)
    piece_starts = np.maximum(positions[turn_ids], sequence_ids * seq_length)
    piece_lengths = (
        np.minimum((positions + lengths)[turn_ids], (sequence_ids + 1) * seq_length)
        - piece_starts
    )
    ids = flatten_bytes(docs["ids"])[0].view(storage_dtype).astype(_TOKEN_ID_DTYPE)
    return pa.record_batch(
        {name: docs[name].take(rows[turn_ids]) for name in _PASSTHROUGH_COLUMNS}
        | {
            "start": starts[turn_ids] + piece_starts - positions[turn_ids],
            "length": piece_lengths,
            "sequence_id": sequence_ids,
            "offset": piece_starts - sequence_ids * seq_length,
            "ids": to_binary_array(
                ids, _TOKEN_ID_DTYPE.itemsize * np.append(0, np.cumsum(piece_lengths))
            ),
        }
    )
