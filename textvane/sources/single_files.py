"""Write single text files at exact paths without collecting their lines to the driver.

Tasks sort, chunk and compress the lines in parallel into members of a few megabytes. One task per file then streams
its members through Spark's text writer into a hidden staging folder next to the targets. Spark's commit protocol
commits only one attempt of that task, even with retries or speculative execution. Only complete files are renamed to
their targets, so readers see either the old file or the new one, and a failed job leaves the old file unchanged.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    sha2,
    when,
    xxhash64,
)

from textvane.errors import InputError
from textvane.execution import Scratch, run_concurrently, create_small_df
from textvane.functions.arrays import group_batches_by_key, lines_as_bytes
from textvane.sources.compression import (
    CODECS,
    PLAIN,
    Codec,
    CompressedMember,
    codec_of,
)
from textvane.sources.filesystem import Location

MEMBER_BYTES = 2**22

_MEMBER_SCHEMA = "file_name string, data binary, size long, crc long"


def write_single_files(
    lines: DataFrame,
    folder: str,
    output_names: Mapping[str, str],
    header: str,
    compress: bool = True,
    member_bytes: int = MEMBER_BYTES,
) -> None:
    """Write one file per ``file_name`` to ``folder``: the header, then its ``line`` values in ``line_no`` order.

    ``output_names`` maps each ``file_name`` to its name in the folder; a file with no lines gets only the header. If
    ``compress`` is true, the ``file_name`` suffix selects the format. Creates missing folders and overwrites existing
    files. Raises before writing anything if a target is a folder.
    """
    spark = lines.sparkSession
    targets = {
        name: Location(spark, folder) / output_name
        for name, output_name in output_names.items()
    }
    for target in targets.values():
        if target.is_folder():
            raise InputError(f"{target.path} is a folder, so a file cannot go there")
    codecs = {name: codec_of(name) if compress else PLAIN for name in targets}

    with Scratch(spark, ".unfinished", folder) as scratch:
        commits = []
        for codec in (distinct_codecs := set(codecs.values())):
            names = [name for name in targets if codecs[name] is codec]
            codec_lines = (
                lines
                if len(distinct_codecs) == 1
                else lines.filter(_codec_suffix() == codec.suffix)
            )
            staged = Location(spark, scratch.new_path())
            _write_members(
                _build_members(codec_lines, names, header, codec, member_bytes),
                codec,
                staged.path,
            )
            for name in names:
                commits.append(
                    partial(
                        _commit_staged_file,
                        staged / f"file={sha256(name.encode()).hexdigest()}",
                        targets[name],
                    )
                )
        run_concurrently(spark, commits)


def _codec_suffix() -> Column:
    name = lower("file_name")
    return coalesce(
        *(when(name.endswith(codec.suffix), codec.suffix) for codec in CODECS),
        lit(PLAIN.suffix),
    )


def _build_members(
    lines: DataFrame, names: list[str], header: str, codec: Codec, member_bytes: int
) -> DataFrame:
    """Build each file's members with ``place`` as the sort key. Metadata-only members sort first, then the header."""

    def compress_chunk(text: bytes) -> list[CompressedMember]:
        member = codec.member(text)
        return [member, member._replace(data=b"")] if codec.states_size else [member]

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, file_batches in group_batches_by_key(batches, "file_name"):
            for text in _rechunk_lines(
                (lines_as_bytes(batch["line"]) for batch in file_batches), member_bytes
            ):
                yield pa.RecordBatch.from_pylist(
                    [
                        {"file_name": name, **member._asdict()}
                        for member in compress_chunk(text)
                    ]
                )

    # Range-partition on the file name hash so many small, similarly named files do not all land in one task.
    partitioned_df = lines.select("file_name", "line_no", "line").repartitionByRange(
        xxhash64("file_name"), "line_no"
    )
    members = (
        partitioned_df.sortWithinPartitions("file_name", "line_no")
        .drop("line_no")
        .mapInArrow(compress_batches, _MEMBER_SCHEMA)
    )
    header_rows = (
        (name, *member, -1)
        for member in compress_chunk(f"{header}\n".encode())
        for name in names
    )
    headers = create_small_df(
        lines.sparkSession, header_rows, f"{_MEMBER_SCHEMA}, place long"
    )
    members = members.withColumn("place", monotonically_increasing_id()).union(
        headers.coalesce(1)
    )
    return members.withColumn(
        "place", when(length("data") == 0, -2).otherwise(col("place"))
    )


def _rechunk_lines(blocks: Iterable[bytes], chunk_bytes: int) -> Iterator[bytes]:
    """Rechunk blocks of complete lines, ending each chunk at the first line break at or after ``chunk_bytes``."""
    buffer = bytearray()
    for block in blocks:
        buffer += block
        while end := buffer.find(b"\n", chunk_bytes - 1) + 1:
            yield bytes(buffer[:end])
            del buffer[:end]
    if buffer:
        yield bytes(buffer)


def _write_members(members: DataFrame, codec: Codec, path: str) -> None:
    """Write each file to its own partition folder under ``path``.

    The text writer passes arbitrary bytes through but appends a separator to each row. To avoid adding bytes, the
    format's last byte is used as the separator, and rows are split only where that byte already occurs.
    """

    def to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, file_batches in group_batches_by_key(batches, "file_name"):
            sorted_members = (
                CompressedMember(**row)
                for batch in file_batches
                for row in batch.select(CompressedMember._fields).to_pylist()
            )
            remainder = b""
            for position, block in enumerate(codec.join(sorted_members, name)):
                row, separator, remainder = (remainder + block).rpartition(
                    codec.last_byte
                )
                if separator:
                    yield pa.RecordBatch.from_pylist(
                        [{"file_name": name, "place": position, "row": row}]
                    )

    sorted_df = members.repartition("file_name").sortWithinPartitions(
        "file_name", "place"
    )
    rows = sorted_df.mapInArrow(to_rows, "file_name string, place long, row binary")
    rows = rows.withColumn("file", sha2("file_name", 256)).sortWithinPartitions(
        "file", "place"
    )
    writer = rows.select("file", col("row").cast("string")).write.partitionBy("file")
    writer.option("maxRecordsPerFile", 0).text(
        path, compression="none", lineSep=codec.last_byte.decode()
    )


def _commit_staged_file(staged: Location, target: Location) -> None:
    (name,) = (name for name in staged.children() if name.startswith("part-"))
    (staged / name).move_over(target)
