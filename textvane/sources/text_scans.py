"""Scan lines from text files regardless of file name or compression format.

Spark's reader depends on file names: it skips those starting with ``_`` or ``.``, cannot open those containing a
colon, and infers compression from the extension. Such files are read through safe aliases in a ViewFs mount table
defined only in the scan's options. This keeps all reads on the executors and works on any Hadoop file system.

Plain text, bzip2 and compressed files with sync markers are read in parallel splits. Other compressed files are not
splittable, so each is streamed by a single task.
"""

import io
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    unhex,
    when,
)

from textvane.functions.arrays import group_batches_by_key, lines_as_bytes
from textvane.sources.compression import Codec, as_stream, codec_of
from textvane.sources.filesystem import Location

# Smaller files are read by a single task anyway, so they are not checked for sync markers.
MIN_SPLIT_BYTES = 2**22

_MOUNT_TABLE = "textvane-"
# Appended to an alias to stop Spark from decompressing the file.
_COMPRESSED_SUFFIX = ".packed"
# A file's first sync marker follows its header line.
_SYNC_MARKER_SEARCH_BYTES = 512
_SPARK_READABLE_NAME = re.compile(r"[^_.:][^:]*")
_PLAIN_TEXT_NAME = re.compile(r"[^.]*|.*\.(csv|tsv|txt)", re.DOTALL)
_WILDCARD = re.compile(r"[\\{}\[\]*?]")
_BYTE_ORDER_MARK = "\ufeff".encode()
_LINE_BATCH_SCHEMA = "lines array<binary>, piece string, _split long, first_row long"


def needs_alias(name: str, unpack: bool) -> bool:
    """Return whether Spark's reader would fail on this file name or not honor the ``unpack`` setting."""
    codec = codec_of(name)
    is_supported = (
        codec.built_in and name.endswith(codec.suffix)
        if unpack
        else _PLAIN_TEXT_NAME.fullmatch(name)
    )
    return not (is_supported and _SPARK_READABLE_NAME.fullmatch(name))


def is_splittable(name: str, size: int, file: Location) -> bool:
    """Return whether a compressed file has sync markers and is large enough to split across tasks."""
    sync_marker = codec_of(name).seam
    return (
        bool(sync_marker)
        and size >= MIN_SPLIT_BYTES
        and sync_marker in file.read_bytes(_SYNC_MARKER_SEARCH_BYTES)
    )


def scan_lines(
    spark: SparkSession,
    paths: Sequence[str],
    aliased: Mapping[str, Location],
    seamed: Mapping[str, Location],
    unpack: bool,
) -> DataFrame:
    """Read lines recursively from ``paths`` and from the files matching :func:`needs_alias` or :func:`is_splittable`.

    Returns ``line``, ``piece`` (the source file path), ``_split`` (the split's start offset) and ``_row`` (a row
    number that is consecutive within the split).
    """
    scans = (
        [_scan(spark, [_WILDCARD.sub(r"\\\g<0>", path) for path in paths], {})]
        if paths
        else []
    )
    compressed_files = {
        name: file
        for name, file in aliased.items()
        if unpack and not codec_of(name).built_in
    }
    if readable_files := {
        name: file for name, file in aliased.items() if name not in compressed_files
    }:
        scans.append(_scan(spark, *_mount_aliases(readable_files, unpack)))
    if compressed_files:
        scans.append(
            _decompress_files(
                _scan(
                    spark, *_mount_aliases(compressed_files, unpack, _COMPRESSED_SUFFIX)
                )
            )
        )
    for codec in dict.fromkeys(map(codec_of, seamed)):
        files = {name: file for name, file in seamed.items() if codec_of(name) is codec}
        scans.append(
            _decompress_members(
                _scan(
                    spark,
                    *_mount_aliases(files, unpack, _COMPRESSED_SUFFIX),
                    codec.seam,
                ),
                codec,
            )
        )
    return reduce(DataFrame.unionByName, (scan.drop("_size") for scan in scans))


def resolve_aliased_name(piece: Column) -> Column:
    """Return the original name of a file read through an alias, or null if it was not aliased."""
    hex_name = regexp_extract(piece, r"/([0-9a-f]+)[^/]*\z", 1)
    return when(
        piece.startswith(f"viewfs://{_MOUNT_TABLE}"), unhex(hex_name).cast("string")
    )


def _mount_aliases(
    files: Mapping[str, Location], unpack: bool, suffix: str = ""
) -> tuple[list[str], dict[str, str]]:
    """Return ViewFs alias paths for the files and the reader options that define them."""
    mount_table = f"{_MOUNT_TABLE}{uuid.uuid4().hex}"
    links = {
        name.encode().hex() + codec_of(name).suffix * unpack + suffix: file.uri()
        for name, file in files.items()
    }
    options = {
        f"fs.viewfs.mounttable.{mount_table}.link./{alias}": uri
        for alias, uri in links.items()
    }
    # Bypass the local checksum file lookup, which fails on names containing a colon.
    options["fs.file.impl"] = "org.apache.hadoop.fs.RawLocalFileSystem"
    return [f"viewfs://{mount_table}/{alias}" for alias in links], options


def _scan(
    spark: SparkSession,
    paths: list[str],
    options: Mapping[str, str],
    separator: bytes = b"\n",
) -> DataFrame:
    """Read files as rows split on ``separator``. Bytes are not decoded; the encoding applies only to the separator."""
    return (
        spark.read.options(**options, encoding="ISO-8859-1")
        .text(paths, lineSep=separator.decode("ISO-8859-1"), recursiveFileLookup=True)
        .select(
            col("value").alias("line"),
            col("_metadata.file_path").alias("piece"),
            col("_metadata.file_block_start").alias("_split"),
            monotonically_increasing_id().alias("_row"),
            col("_metadata.file_size").alias("_size"),
        )
    )


def _decompress_files(compressed_df: DataFrame) -> DataFrame:
    """Decompress non-splittable files, streaming each through a single task with bounded memory.

    The rows of ``compressed_df`` hold the compressed bytes, split wherever a byte happens to be a line feed.
    """

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path, file_batches in group_batches_by_key(batches, "piece"):
            blocks = codec_of(file_path.removesuffix(_COMPRESSED_SUFFIX)).unpack(
                as_stream(_iter_stored_bytes(file_batches))
            )
            yield from _build_line_batches(
                chain([next(blocks, b"").removeprefix(_BYTE_ORDER_MARK)], blocks),
                file_path,
                0,
            )

    sorted_df = compressed_df.repartition("piece").sortWithinPartitions(
        "piece", "_split", "_row"
    )
    return _explode_line_batches(
        sorted_df.select(col("line").cast("binary"), "piece", "_size").mapInArrow(
            decompress, _LINE_BATCH_SCHEMA
        )
    )


def _decompress_members(members: DataFrame, codec: Codec) -> DataFrame:
    """Decompress members delimited by sync markers, processing each split in the task that read it."""

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path, file_batches in group_batches_by_key(batches, "piece"):
            for split_offset, split_batches in group_batches_by_key(
                file_batches, "_split"
            ):
                streams = (
                    io.BytesIO(member.as_py())
                    for batch in split_batches
                    for member in batch["line"]
                )
                yield from _build_line_batches(
                    chain.from_iterable(map(codec.unpack, streams)),
                    file_path,
                    split_offset,
                )

    return _explode_line_batches(
        members.select(col("line").cast("binary"), "piece", "_split").mapInArrow(
            decompress, _LINE_BATCH_SCHEMA
        )
    )


def _explode_line_batches(line_batches: DataFrame) -> DataFrame:
    lines = line_batches.select(
        "piece", "_split", "first_row", posexplode("lines").alias("place", "line")
    )
    return lines.selectExpr(
        "string(line) AS line", "piece", "_split", "first_row + place AS _row"
    )


def _iter_stored_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
    bytes_read = 0
    for batch in batches:
        # Truncate to the file size, which is the only way to tell whether the file has a trailing line feed.
        block = lines_as_bytes(batch["line"])[: batch["_size"][0].as_py() - bytes_read]
        bytes_read += len(block)
        yield block


def _build_line_batches(
    blocks: Iterable[bytes], piece: str, split_offset: int
) -> Iterator[pa.RecordBatch]:
    """Yield a split's text as ``_LINE_BATCH_SCHEMA`` rows to avoid repeating the path and offset for every line."""
    row_offset = 0
    for text in _align_to_line_boundaries(blocks):
        lines = pc.split_pattern(pa.array([text], pa.binary()), b"\n")
        yield pa.record_batch(
            {
                "lines": lines,
                "piece": [piece],
                "_split": [split_offset],
                "first_row": [row_offset],
            }
        )
        row_offset += len(lines.values)


def _align_to_line_boundaries(blocks: Iterable[bytes]) -> Iterator[bytes]:
    """Rechunk text at the last line feed of each block, dropping that line feed."""
    remainder = b""
    for block in blocks:
        text, separator, remainder = (remainder + block).rpartition(b"\n")
        if separator:
            yield text
    if remainder:
        yield remainder
