"""Load reviews from Parquet tables and TSV files."""

import logging
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    expr,
    lit,
    size,
    split,
    struct,
    when,
)

from textvane.errors import InputError, MissingColumnsError
from textvane.execution import run_concurrently
from textvane.functions.text import unquote
from textvane.operators.corpus import (
    LABELED,
    REQUIRED_COLUMNS,
    TEST,
    UNLABELED,
    Corpus,
    conform_reviews,
)
from textvane.sources.filesystem import Location
from textvane.sources.lines import ParsedLines, require_existing_path, read_lines
from textvane.sources.quarantine import set_aside
from textvane.sources.tables import read_texts, require_columns

log = logging.getLogger(__name__)

# A DataFrame, or the path to a TSV file or Parquet table. The format is detected from the file contents.
Source = DataFrame | str

_PARQUET_MAGIC = b"PAR1"
# Matches a header line that is empty, binary or JSON, or that uses a delimiter other than tab.
_INVALID_HEADER_PATTERN = re.compile(
    r'\A\Z|[\x00-\x08\ufffd]|\A[{\[]|[,;|]"?review\b|\breview"?[,;|]'
)


def parse_review_lines(lines: DataFrame, role: str | None = None) -> ParsedLines:
    """Parse TSV lines with quoting disabled, locating ``id``, ``sentiment`` and ``review`` by header name.

    A file is rejected if it lacks a column required for its role. The role defaults to the file name prefix,
    as in ``labeled_1.tsv``. A line with more fields than its header is rejected. Missing and empty fields
    become null, as does any label other than 0 or 1.
    """
    column_names = col("_names")
    fields = col("_fields")

    def get_field(name: str) -> Column:
        return expr(
            f"nullif(get(_fields, int(array_position(_names, '{name}')) - 1), '')"
        )

    header_ok = array_contains(column_names, "review")
    for role_name, required in REQUIRED_COLUMNS.items():
        matches_role = _has_role(role_name) if role is None else lit(role == role_name)
        header_ok &= ~matches_role | (
            size(array_except(lit(list(required)), column_names)) == 0
        )
    return ParsedLines.of(
        lines.withColumns(
            {"_names": split("header", "\t"), "_fields": split("line", "\t")}
        ),
        header_ok,
        when(size(fields) > size(column_names), "too_many_fields"),
        {
            "id": unquote(get_field("id")),
            "sentiment": when(get_field("sentiment") == "0", 0).when(
                get_field("sentiment") == "1", 1
            ),
            "review": unquote(get_field("review")),
        },
    )


def read_review_folder(spark: SparkSession, folder: str, quarantine: str) -> DataFrame:
    """The accepted rows of all files in a folder: file_name, file_line, id, sentiment and review."""
    parsed = parse_review_lines(read_lines(spark, folder))
    set_aside(parsed.rejected(), quarantine, "review_lines")
    return parsed.accepted()


def read_reviews(
    spark: SparkSession, source: Source, role: str, quarantine: str | None = None
) -> DataFrame:
    """Read an input into the standard review schema, validating that it has the columns required for its role.

    Malformed lines are written to ``quarantine``, or raise an error if no quarantine path is given.
    """
    description = f"the {role} input"
    if not isinstance(source, DataFrame):
        path = require_existing_path(spark, source)
        sample_file = Location(spark, path).first_data_file()
        if (
            sample_file is None
            or sample_file.read_bytes(len(_PARQUET_MAGIC)) != _PARQUET_MAGIC
        ):
            return _read_review_file(spark, path, role, quarantine)
        source = read_texts(spark, path, "line_no")
    require_columns(source, ["line_no", *REQUIRED_COLUMNS[role]], description)
    return conform_reviews(source)


def read_extra_text(
    spark: SparkSession, source: Source | None, quarantine: str | None = None
) -> DataFrame | None:
    """Read the optional unlabeled input, which only provides extra text for word vectors.

    Returns None if the input is missing or has no review column. Raises if it exists but cannot be read.
    """
    if _is_absent(spark, source):
        return None
    try:
        return read_reviews(spark, source, UNLABELED, quarantine)
    except MissingColumnsError as error:
        if "review" not in error.columns:
            raise
        log.warning("skipping an optional input: %s", error)
        return None


def load_corpus(
    spark: SparkSession,
    labeled: Source,
    test: Source | None = None,
    unlabeled: Source | None = None,
    quarantine: str | None = None,
) -> Corpus:
    """Read a job's inputs. The labeled input is required; the others are skipped if missing."""
    if labeled is None:
        raise InputError("the labeled input is required")
    readers = [
        lambda: read_reviews(spark, labeled, LABELED, quarantine),
        lambda: (
            None
            if _is_absent(spark, test)
            else read_reviews(spark, test, TEST, quarantine)
        ),
        lambda: read_extra_text(spark, unlabeled, quarantine),
    ]
    return Corpus(*run_concurrently(spark, readers))


def load_delivery(spark: SparkSession, folder: str, quarantine: str) -> Corpus:
    """Read a folder of ``labeled_*``, ``test_*`` and ``unlabeled_*`` files as one corpus.

    ``line_no`` is a struct of ``file_name`` and ``file_line``, which sorts in delivery order.
    """
    df = read_review_folder(spark, folder, quarantine)
    reviews_by_role = {
        role: _as_reviews(df.filter(_has_role(role)), struct("file_name", "file_line"))
        for role in REQUIRED_COLUMNS
    }
    if reviews_by_role[LABELED].isEmpty():
        raise InputError(f"{folder} holds no usable labeled file")
    return Corpus(**reviews_by_role)


def _read_review_file(
    spark: SparkSession, path: str, role: str, quarantine: str | None
) -> DataFrame:
    parsed = parse_review_lines(read_lines(spark, path, file_name=path), role)
    header = (
        parsed.lines.filter("is_header").orderBy("header_ok").select("header").first()
    )
    header = header[0] if header else ""
    if missing := [
        name for name in REQUIRED_COLUMNS[role] if name not in header.split("\t")
    ]:
        if _INVALID_HEADER_PATTERN.search(header):
            raise InputError(
                f"{path} is neither a Parquet table nor tab-separated text with a header"
            )
        raise MissingColumnsError(path, missing)
    if quarantine:
        set_aside(parsed.rejected(), quarantine, f"{role}_lines")
    elif rejected_row := parsed.rejected().first():
        raise InputError(
            f"{path}, line {rejected_row.file_line}: {rejected_row.reason}"
        )
    return _as_reviews(parsed.accepted(), col("file_line"))


def _as_reviews(valid_df: DataFrame, line_no: Column) -> DataFrame:
    return valid_df.select(
        line_no.alias("line_no"), "id", "sentiment", "review"
    ).fillna("", "review")


def _has_role(role: str) -> Column:
    return col("file_name").startswith(f"{role}_")


def _is_absent(spark: SparkSession, source: Source | None) -> bool:
    if source is None or isinstance(source, DataFrame):
        return source is None
    if Location(spark, str(source)).exists():
        return False
    log.warning("skipping an optional input: %s does not exist", source)
    return True
