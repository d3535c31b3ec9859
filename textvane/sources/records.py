"""Detect multiline CSV records in parallel, recovering from unclosed quotes.

A sequential parser would consume a valid record wherever one starts, and otherwise reject that line and retry on
the next. This module finds the same records without a sequential scan:

1. Only the first and last lines of a multiline record have an odd number of quotes. The candidates are therefore
   the *spans* from each such line to the next, numbered by a running count.
2. Each line of a span is validated independently, with placeholders for the surrounding open quotes. This collects
   no text, so an unmatched quote uses no extra memory, however far away the next quote is.
3. Adjacent spans share a line, so in a run of valid spans the records are the first, third and so on.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    length,
    lit,
    replace,
    sequence,
    struct,
    when,
)

from textvane.execution import Scratch, broadcast_if_small, checkpoint_to_parquet
from textvane.operators.ordering import with_running_totals
from textvane.sources.lines import MAX_BROADCAST_FILES, strip_carriage_return

MAX_RECORD_LINES = 1_000_000

# A field is either fully double-quoted, with inner quotes escaped by doubling, or contains no quotes or commas.
_IN_QUOTES = '[^"]*+(?:""[^"]*+)*+'
FIELD = f'(?:"{_IN_QUOTES}"|[^",]*+)'
MORE_FIELDS = rf"(?:,{FIELD})*+\z"
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
HEADER_RECORD = rf'\A(id|"id"),(sentiment|"sentiment"){MORE_FIELDS}'
# Capture groups: the id field, the score's opening quote (if any), and the score (if numeric).
DATA_RECORD = rf'\A({FIELD})(?:\z|,("?) *+(?:({_NUMBER})|(?i:nan))? *+\2{MORE_FIELDS})'

_PART_FILE_KEYS = ["file_name", "piece"]


def merge_multiline_records(
    lines: DataFrame, max_lines: int = MAX_RECORD_LINES
) -> DataFrame:
    """Merge the raw lines of each valid multiline prediction record into a single row.

    The merged row keeps the ``file_line`` of its first line and its original line breaks. Other lines are unchanged,
    so malformed lines are rejected individually. A quote left open for more than ``max_lines`` counts as malformed.
    Returns the same ``lines`` object if no line has unbalanced quotes.
    """
    has_odd_quotes = (length("line") - length(replace("line", lit('"')))) % 2 == 1
    if lines.filter(has_odd_quotes).count() == 0:
        return lines
    with Scratch(lines.sparkSession, "records") as scratch:
        spans = scratch.pin(
            _find_record_spans(
                scratch.pin(_classify_quoted_lines(lines, has_odd_quotes)), max_lines
            )
        )
        spans = with_running_totals(
            spans, {"last_invalid": F.max}, "span", _PART_FILE_KEYS
        )
        records = spans.filter("(span - last_invalid) % 2 = 1")
        span_lines = records.select(
            *_PART_FILE_KEYS,
            "first",
            explode(sequence("first", "last")).alias("file_line"),
        )
        span_lines, join_keys = broadcast_if_small(span_lines, MAX_BROADCAST_FILES), [
            *_PART_FILE_KEYS,
            "file_line",
        ]
    merged = lines.join(span_lines, join_keys).groupBy(*_PART_FILE_KEYS, "first")
    merged = merged.agg(
        expr(
            r"array_join(sort_array(collect_list(struct(file_line, line))).line, '\n') AS line"
        ),
        expr("bool_or(is_header) AS is_header"),
    )
    return checkpoint_to_parquet(
        lines.join(span_lines, join_keys, "left_anti").unionByName(
            merged.withColumnRenamed("first", "file_line")
        )
    )


def _classify_quoted_lines(lines: DataFrame, has_odd_quotes: Column) -> DataFrame:
    """Classify each line containing a quote both as the start of a span and as a continuation.

    Other lines are valid in any span. The score follows the id, so it is validated on the first line with ``ends_id``.
    """
    line = col("line")
    closed_line = concat(line, lit('\n"'))
    continuation = when(has_odd_quotes, strip_carriage_return("line")).otherwise(
        closed_line
    )

    def build_line_state(
        is_valid: Column, ends_id: Column, is_score_valid: Column, n_boundaries: Column
    ) -> Column:
        fields = {
            "fits": is_valid,
            "ends_id": ends_id,
            "score_fits": is_score_valid,
            "n_ends": n_boundaries,
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    as_first = build_line_state(
        when(col("is_header"), closed_line.rlike(HEADER_RECORD)).otherwise(
            closed_line.rlike(DATA_RECORD)
        ),
        ~line.rlike(rf'\A"{_IN_QUOTES}\z'),
        lit(True),
        lit(1),
    )
    as_later = build_line_state(
        concat(lit(',,"'), continuation).rlike(DATA_RECORD),
        ~line.rlike(rf"\A{_IN_QUOTES}\z"),
        concat(lit('"'), continuation).rlike(DATA_RECORD),
        has_odd_quotes.cast("int"),
    )
    columns = {
        "n_odd": has_odd_quotes.cast("long"),
        "as_first": when(has_odd_quotes, as_first),
        "as_later": as_later,
    }
    return (
        lines.filter(line.contains('"'))
        .withColumns(columns)
        .select(*_PART_FILE_KEYS, "file_line", *columns)
    )


def _find_record_spans(classified_lines: DataFrame, max_lines: int) -> DataFrame:
    """Return each ``span`` with its ``first`` and ``last`` line, and ``last_invalid`` (its number, or null if valid).

    Span 0 ends at the first line with an odd number of quotes, so it is never valid.
    """
    line_states = with_running_totals(
        classified_lines, {"n_odd": F.sum}, "file_line", _PART_FILE_KEYS
    ).selectExpr(
        *_PART_FILE_KEYS,
        "file_line",
        "stack(2, n_odd, as_first, n_odd - int(as_first IS NOT NULL), as_later) AS (span, line)",
    )
    spans = line_states.filter("line IS NOT NULL").groupBy(*_PART_FILE_KEYS, "span")
    is_valid = f"""sum(line.n_ends) = 2 AND bool_and(line.fits) AND max(file_line) - min(file_line) < {max_lines}
        AND min_by(line.score_fits, IF(line.ends_id, file_line, NULL))"""
    return spans.agg(
        F.min("file_line").alias("first"),
        F.max("file_line").alias("last"),
        expr(f"IF({is_valid}, NULL, span) AS last_invalid"),
    )
