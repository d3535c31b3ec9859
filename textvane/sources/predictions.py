"""Prediction files: CSV with the header ``id,sentiment`` and one line per review, in input order.

By default an output is one ordinary file at exactly the named path, which executors write and which replaces any
earlier file there. A name that ends in .gz, .bz2, .xz, .zst, .zip, .tar, .tar.gz, .tar.bz2 or .tar.xz gets that
format. An output too large for one file stays in plain pieces, as a new version below its path.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    replace,
    substring_index,
    when,
    xxhash64,
)

from textvane.errors import InputError
from textvane.execution import run_concurrently
from textvane.functions.scores import nan_to_null
from textvane.functions.text import unquote
from textvane.operators.ordering import with_running_totals
from textvane.sources.filesystem import Location
from textvane.sources.lines import (
    ParsedLines,
    escape_file_name,
    is_visible_file_name,
    read_raw_lines,
    read_lines,
    attach_headers,
)
from textvane.sources.quarantine import set_aside
from textvane.sources.records import (
    DATA_RECORD,
    FIELD,
    HEADER_RECORD,
    MORE_FIELDS,
    merge_multiline_records,
)
from textvane.sources.single_files import write_single_files
from textvane.sources.versions import VersionedOutput

HEADER_LINE = "id,sentiment"

_CSV = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_LINES_PER_PART_FILE = 10_000_000


def parse_prediction_lines(lines: DataFrame) -> ParsedLines:
    """Parse CSV lines into ``id`` and ``sentiment``, ignoring any extra fields.

    A file is rejected unless its header starts with exactly those two columns. A line is rejected if its quoting
    is malformed or its score is not a decimal number. Missing, empty and NaN scores become null, as do empty ids.
    """
    line = col("line")
    id_field = regexp_extract(line, rf"\A{FIELD}", 0)
    id_ = when(
        ~id_field.isin("", '""'), replace(unquote(id_field), lit('""'), lit('"'))
    )
    reason = when(line.rlike(rf"\A{FIELD}{MORE_FIELDS}"), "bad_score").otherwise(
        "broken_quoting"
    )
    fields = {
        "id": id_,
        "sentiment": regexp_extract(line, DATA_RECORD, 3).try_cast("double"),
    }
    return ParsedLines.of(
        lines,
        col("header").rlike(HEADER_RECORD),
        when(~line.rlike(DATA_RECORD), reason),
        fields,
    )


def parse_prediction_files(spark: SparkSession, paths: Sequence[str]) -> ParsedLines:
    """Read and parse the files at ``paths`` like :func:`parse_prediction_lines`, allowing multiline quoted fields.

    ``file_name`` is the file's path, and ``file_line`` is the line on which a record starts.
    """
    file_dfs = run_concurrently(
        spark, [partial(read_raw_lines, spark, path, path) for path in paths]
    )
    return parse_prediction_lines(
        attach_headers(merge_multiline_records(reduce(DataFrame.unionByName, file_dfs)))
    )


def read_prediction_folder(
    spark: SparkSession, folder: str, quarantine: str
) -> DataFrame:
    """Read all files in a folder, quarantining rejected rows. Returns file_name, file_line, id and sentiment."""
    parsed = parse_prediction_lines(read_lines(spark, folder))
    set_aside(parsed.rejected(), quarantine, "prediction_lines")
    return parsed.accepted()


def check_output_path(spark: SparkSession, path: str, single_file: bool = True) -> None:
    """Raise if ``path`` is a folder when a file is expected, or vice versa. Jobs call this first to fail fast."""
    target = Location(spark, str(path))
    if target.exists() and target.is_file() != single_file:
        raise InputError(
            f"{path} is a {'folder' if single_file else 'file'}, so the predictions cannot go there"
        )


def write_predictions(
    predictions: DataFrame, path: str, single_file: bool = True
) -> str:
    """Write ``id`` and ``sentiment`` in ``line_no`` order, and return the output file or the folder of part files.

    Scores keep full precision, and missing scores are written as empty fields. Persist predictions that are
    expensive to compute, because sorting reads them twice.
    """
    spark = predictions.sparkSession
    check_output_path(spark, path, single_file)
    if not single_file:
        return _publish_part_files(predictions, path, [])
    folder, name = Location(spark, str(path)).split()
    lines = predictions.withColumns(
        {"file_name": lit(name), "line": format_prediction_line()}
    )
    write_single_files(lines, folder, {name: name}, HEADER_LINE)
    return str(path)


def write_prediction_files(
    predictions: DataFrame, folder: str, single_file: bool = True, compress: bool = True
) -> str:
    """Write one file per ``file_name`` to a folder using a single sort. See :func:`write_predictions`.

    Other files in the folder are left unchanged. Names that fail :func:`is_visible_file_name` are escaped.
    If ``compress`` is false, every file is written as plain text regardless of its extension.
    """
    spark = predictions.sparkSession
    check_output_path(spark, folder, single_file=False)
    if not single_file:
        return _publish_part_files(predictions, folder, ["file_name"])
    lines = predictions.filter("file_name IS NOT NULL").withColumn(
        "line", format_prediction_line()
    )
    names = (
        lines.select("file_name")
        .distinct()
        .withColumn("is_plain", is_visible_file_name(col("file_name")))
    )
    output_names = {
        name: name if is_visible else escape_file_name(name)
        for name, is_visible in names.collect()
    }
    write_single_files(lines, str(folder), output_names, HEADER_LINE, compress)
    return str(folder)


def format_prediction_line() -> Column:
    """Format ``id`` and ``sentiment`` as a CSV record. An empty id is quoted to distinguish it from null."""
    id_ = col("id").cast("string")
    quoted_id = concat(lit('"'), replace(id_, lit('"'), lit('""')), lit('"'))
    fields = (
        when(id_.rlike(r'[",\r\n]|\A\z'), quoted_id).otherwise(id_),
        _format_score(),
    )
    return concat_ws(",", *(coalesce(field, lit("")) for field in fields))


def read_records(
    spark: SparkSession, path: str, file_name: str | None = None, unpack: bool = True
) -> DataFrame:
    """Read back the raw records of prediction files, including those whose ids are empty or contain line breaks.

    Returns ``file_name``, ``row_no`` (0 for the header), ``record``, and the parsed ``id`` and ``sentiment`` (null
    for the header). If ``path`` is a single file, ``file_name`` labels it. Large files are read in parallel splits.
    """
    lines = read_raw_lines(spark, path, file_name, unpack)
    records = merge_multiline_records(lines)
    if records is lines:
        records = records.withColumn("row_no", col("file_line") - 1)
    else:
        flagged_df = records.withColumn("row_no", (~col("is_header")).cast("long"))
        records = with_running_totals(
            flagged_df, {"row_no": F.sum}, "file_line", ["file_name"]
        )
    id_field = regexp_extract("line", rf"\A{FIELD}", 0)
    id_ = when(id_field != "", replace(unquote(id_field), lit('""'), lit('"')))
    fields = {
        "id": id_,
        "sentiment": substring_index("line", ",", -1).try_cast("double"),
    }
    return records.select(
        "file_name",
        "row_no",
        col("line").alias("record"),
        *(when(~col("is_header"), value).alias(name) for name, value in fields.items()),
    )


def read_written_predictions(
    spark: SparkSession, path: str, file_name: str | None = None, unpack: bool = True
) -> DataFrame:
    """Return the data rows of :func:`read_records`: ``file_name``, 1-based ``row_no``, ``id`` and ``sentiment``."""
    return (
        read_records(spark, path, file_name, unpack).filter("row_no > 0").drop("record")
    )


def _format_score() -> Column:
    """Format the score as a string. Infinity becomes an overflowing literal so decimal parsers can round-trip it."""
    return replace(
        nan_to_null(col("sentiment")).cast("string"), lit("Infinity"), lit("1E999")
    )


def _publish_part_files(predictions: DataFrame, path: str, file_keys: list[str]) -> str:
    df = predictions.select(
        *file_keys, "line_no", "id", _format_score().alias("sentiment")
    )
    # Range-partition on the file name hash so many small, similarly named files do not all land in one task.
    sorted_df = df.repartitionByRange(
        *map(xxhash64, file_keys), "line_no"
    ).sortWithinPartitions(*file_keys, "line_no")
    writer = (
        sorted_df.drop("line_no")
        .write.partitionBy(*file_keys)
        .options(**_CSV, maxRecordsPerFile=_LINES_PER_PART_FILE)
    )
    with VersionedOutput(predictions.sparkSession, path).publish() as folder:
        writer.csv(folder, header=True)
    return folder
