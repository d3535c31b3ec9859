"""Read text files as numbered lines, each with its file's header attached.

A *file* is either a single file or a folder of part files, which are ordered by name and each start with the
header. Large files are read in parallel splits; numbering the lines only requires each split's line count.
Compressed files and archives are detected by suffix and decompressed on read.
"""

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.errors import PythonException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    try_url_decode,
    when,
)

from textvane.errors import InputError
from textvane.execution import (
    broadcast_if_small,
    checkpoint_to_parquet,
    create_small_df,
)
from textvane.sources.filesystem import Location
from textvane.sources.tables import repartition_if_small
from textvane.sources.text_scans import (
    resolve_aliased_name,
    needs_alias,
    scan_lines,
    is_splittable,
)
from textvane.sources.versions import resolve_current_path

ACCEPTED = "accepted"
BLANK = "blank"
HEADER = "header"
REFUSED_FILE = "refused_file"

# These rows hold paths or header lines, so fewer fit in a broadcast than key-only rows would.
MAX_BROADCAST_FILES = 200_000
_LINE_SCHEMA = (
    "piece string, line string, file_name string, file_line long, is_header boolean"
)


@dataclass(frozen=True)
class ParsedLines:
    """Lines with their ``fields``, ``header_ok``, and an ``outcome``: accepted, blank, header or a rejection reason."""

    lines: DataFrame
    fields: tuple[str, ...]

    @classmethod
    def of(
        cls,
        lines: DataFrame,
        header_ok: Column,
        reject_reason: Column,
        fields: dict[str, Column],
    ) -> "ParsedLines":
        """Classify each line. ``reject_reason`` is a data line's validation error, or null if the line is valid."""
        outcome = (
            when(col("is_header"), HEADER)
            .when(col("line") == "", BLANK)
            .when(~col("header_ok"), REFUSED_FILE)
            .otherwise(coalesce(reject_reason, lit(ACCEPTED)))
        )
        return cls(
            lines.withColumn("header_ok", header_ok).withColumns(
                {"outcome": outcome, **fields}
            ),
            tuple(fields),
        )

    def accepted(self) -> DataFrame:
        """Return the valid data lines, with ``file_name``, ``file_line`` and the parsed fields."""
        return self.lines.filter(f"outcome = '{ACCEPTED}'").select(
            "file_name", "file_line", *self.fields
        )

    def rejected(self) -> DataFrame:
        """Return invalid lines and all non-blank lines of rejected files, headers included, each with a ``reason``."""
        is_rejected = (
            f"outcome NOT IN {ACCEPTED, BLANK, HEADER} OR (is_header AND NOT header_ok)"
        )
        return self.lines.filter(is_rejected).selectExpr(
            "file_name",
            "file_line",
            "line",
            f"IF(header_ok, outcome, '{REFUSED_FILE}') AS reason",
        )

    def audit(self) -> DataFrame:
        """Report, per file, whether the header is valid and the data line counts by outcome."""
        return self.lines.groupBy("file_name").agg(
            expr("bool_and(header_ok) AS header_ok"),
            expr("count_if(NOT is_header) AS n_lines"),
            expr(f"count_if(outcome = '{BLANK}') AS n_blank"),
            expr(f"count_if(outcome = '{ACCEPTED}') AS n_accepted"),
            expr(f"count_if(outcome NOT IN {ACCEPTED, BLANK, HEADER}) AS n_rejected"),
        )


def read_lines(
    spark: SparkSession, path: str, file_name: str | None = None
) -> DataFrame:
    """Read the lines of all files in a folder or, if ``file_name`` is given, read ``path`` as one file of that name.

    Returns ``file_name``, ``file_line`` (the header is line 1), ``is_header``, ``header`` and ``line``.
    """
    return attach_headers(read_raw_lines(spark, path, file_name))


def attach_headers(raw_lines: DataFrame) -> DataFrame:
    """Convert the output of :func:`read_raw_lines` to that of :func:`read_lines`."""
    return _join_headers(
        raw_lines.withColumn("line", strip_carriage_return("line")),
        ["file_name", "piece"],
    ).drop("piece")


def read_raw_lines(
    spark: SparkSession, path: str, file_name: str | None = None, unpack: bool = True
) -> DataFrame:
    """Like :func:`read_lines`, but keep carriage returns and return the part file (``piece``) instead of the header.

    In a folder, dotfiles and an empty ``_SUCCESS`` marker are skipped. A zero-byte file yields one empty line.
    If ``unpack`` is false, files are read as plain text regardless of their suffix.
    """
    source = Location(spark, require_existing_path(spark, path))
    if source.is_file():
        _, name = source.split()
        entries, file_name = [(name, source.size(), source)], file_name or name
    elif file_name is None:
        listing = (entry for entry in source.entries() if entry != ("_SUCCESS", 0))
        entries = [
            (name, size, source / name) for name, size in listing if name[0] != "."
        ]
    else:
        entries = []
    splittable = {
        name: file
        for name, size, file in entries
        if unpack and size and is_splittable(name, size, file)
    }
    remaining = [
        (name, size, file) for name, size, file in entries if name not in splittable
    ]
    aliased = {
        name: file
        for name, size, file in remaining
        if size is not None and needs_alias(name, unpack)
    }
    paths = (
        [file.path for name, _, file in remaining if name not in aliased]
        if aliased or splittable
        else [source.path]
    )
    try:
        scanned = checkpoint_to_parquet(
            repartition_if_small(
                scan_lines(spark, paths, aliased, splittable, unpack),
                source.path,
                ["_row"],
            )
        )
    except PythonException as error:
        raise InputError(
            f"{path} cannot be unpacked: {str(error).strip().rpartition(': ')[2]}"
        ) from error
    lines = _number_lines(scanned, _file_name(source, file_name))
    if empty_file_rows := [
        (file.path, "", file_name or name, 1, True)
        for name, size, file in entries
        if size == 0
    ]:
        return lines.unionByName(create_small_df(spark, empty_file_rows, _LINE_SCHEMA))
    return lines


def is_visible_file_name(file_name: Column) -> Column:
    """Check for the name of a visible file directly in a folder: non-empty, with no slash or leading dot."""
    return file_name.rlike(r"\A[^./][^/]*\z")


def escape_file_name(file_name: str) -> str:
    """Encode ``file_name`` as a safe path component, which the readers in this module decode."""
    return f"file_name={quote(file_name, safe='')}"


def lines_from_table(table: DataFrame) -> DataFrame:
    """Like :func:`read_lines`, for files stored as rows of ``file_name``, ``line_no`` and ``raw_line``.

    ``file_line`` is the stored ``line_no``, with any gaps preserved.
    """
    first_line_nos = table.groupBy("file_name").agg(F.min("line_no").alias("first"))
    lines = table.join(
        broadcast_if_small(first_line_nos, MAX_BROADCAST_FILES), "file_name"
    ).select(
        "file_name",
        col("line_no").alias("file_line"),
        (col("line_no") == col("first")).alias("is_header"),
        strip_carriage_return("raw_line").alias("line"),
    )
    return _join_headers(lines, ["file_name"])


def require_existing_path(spark: SparkSession, path: str) -> str:
    """Resolve the path to read for an input, raising ``InputError`` if it does not exist."""
    if not Location(spark, str(path)).exists():
        raise InputError(f"{path} does not exist")
    return resolve_current_path(spark, path)


def strip_carriage_return(col_name: str) -> Column:
    """Remove one trailing carriage return from the named column."""
    return expr(
        f"IF(endswith({col_name}, '\\r'), left({col_name}, length({col_name}) - 1), {col_name})"
    )


def _number_lines(scanned: DataFrame, file_name: Column) -> DataFrame:
    """Add line numbers to a checkpointed scan, returning the columns of ``_LINE_SCHEMA``."""
    file_window = Window.partitionBy("file_name").orderBy(
        length("piece"), "piece", "_split"
    )
    splits = (
        scanned.groupBy("piece", "_split")
        .agg(
            expr("min(_row) + int(_split = 0) AS _first"),
            expr("count(*) - int(_split = 0) AS _length"),
        )
        .withColumn("file_name", file_name)
        .withColumn("_before", F.sum("_length").over(file_window) - col("_length"))
    )
    line_columns = {
        "file_line": expr("IF(_row < _first, 1, 2 + _before + _row - _first)"),
        "is_header": expr("_row < _first"),
    }
    return (
        scanned.join(
            broadcast_if_small(splits, MAX_BROADCAST_FILES), ["piece", "_split"]
        )
        .withColumns(line_columns)
        .drop("_split", "_row", "_first", "_length", "_before")
    )


def _file_name(folder: Location, name_override: str | None) -> Column:
    """Derive each part's logical file name: ``name_override``, or else the path component directly under ``folder``."""
    if name_override is not None:
        # Spark would constant-fold a plain literal out of the window over the splits, then warn of no partition key.
        return when(col("piece").isNotNull(), name_override)

    def percent_decode(name: Column) -> Column:
        return try_url_decode(replace(name, lit("+"), lit("%2B")))

    components = split(regexp_replace("piece", "^[^/]*:(//[^/]*)?", ""), "/")
    name = coalesce(
        resolve_aliased_name(col("piece")),
        percent_decode(get(components, folder.depth() + 1)),
    )
    decoded = percent_decode(regexp_replace(name, "^file_name=", ""))
    # A folder of part files always has an escaped name; a single file only if its original name is unusable.
    is_escaped = name.startswith("file_name=") & (
        (F.size(components) > folder.depth() + 2) | ~is_visible_file_name(decoded)
    )
    return when(is_escaped, decoded).otherwise(name)


def _join_headers(lines: DataFrame, join_keys: list[str]) -> DataFrame:
    headers = lines.filter("is_header").select(*join_keys, col("line").alias("header"))
    return lines.join(broadcast_if_small(headers, MAX_BROADCAST_FILES), join_keys)
