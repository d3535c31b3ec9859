"""Tests that parallel parsing of multiline records matches a sequential parser.

All input files are synthetic, and many are intentionally malformed.
"""

import csv
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.comparing import collect_sorted_rows
from textvane.errors import InputError
from textvane.operators.ordering import with_running_totals
from textvane.plans.blend import blend_files
from textvane.sources.lines import read_raw_lines
from textvane.sources.predictions import parse_prediction_files
from textvane.sources.records import merge_multiline_records
from textvane.sources.versions import resolve_current_path

FRAGMENTS = [
    '"',
    '"',
    '""',
    ",",
    ",1",
    '",0.5',
    '","',
    "a",
    "x,1",
    " ",
    "\r",
    ',"2"',
    "nan",
    "\n",
    "\n",
    '\n"',
    '\n"',
]


def parse_record_at(text, offset):
    """Return the fields and end offset of the record at a character offset, or None if its quoting is malformed."""
    fields = []
    while True:
        if text[offset] == '"':
            end = text.find('"', offset + 1)
            while end >= 0 and text[end + 1] == '"':
                end = text.find('"', end + 2)
            if end < 0:
                return None
            field, offset = text[offset + 1 : end].replace(
                '""', '"'
            ), end + 1 + text.startswith("\r\n", end + 1)
        else:
            end = next(i for i in range(offset, len(text)) if text[i] in '",\n')
            field, offset = (
                text[offset:end].removesuffix("\r" * (text[end] == "\n")),
                end,
            )
        fields.append(field)
        if text[offset] != ",":
            return (fields, offset + 1) if text[offset] == "\n" else None
        offset += 1


def parse_sequentially(text):
    """Return (line number, id, score) for each valid data record, and the rejected line numbers."""
    accepted = []
    rejected = []
    offset = text.index("\n") + 1
    while offset < len(text):
        line_no = text.count("\n", 0, offset) + 1
        line_end = text.index("\n", offset) + 1
        fields, record_end = parse_record_at(text, offset) or (["", "broken"], None)
        score = [*fields, ""][1].strip(" ")
        if text[offset:line_end] in ("\n", "\r\n"):
            offset = line_end
        elif re.fullmatch(r"|nan|\d+\.?\d*|\.\d+", score):
            accepted.append(
                (
                    line_no,
                    fields[0] or None,
                    None if score in ("", "nan") else float(score),
                )
            )
            offset = record_end
        else:
            rejected.append(line_no)
            offset = line_end
    return accepted, rejected


def stored(tmp_path, name, text):
    (tmp_path / name).write_bytes(text.encode())
    return str(tmp_path / name)


def test_parallel_parser_matches_sequential_parser_on_random_quoting(
    spark, tmp_path, configure, many_partitions
):
    configure("spark.sql.files.maxPartitionBytes", "5000")
    text = (
        "id,sentiment\n" + "".join(random.Random(1).choices(FRAGMENTS, k=40_000)) + "\n"
    )
    accepted, rejected = parse_sequentially(text)
    assert (
        sum("\n" in (id_ or "") for _, id_, _ in accepted) > 300 and len(rejected) > 300
    )

    parsed = parse_prediction_files(spark, [stored(tmp_path, "a.csv", text)])
    assert collect_sorted_rows(parsed.accepted().drop("file_name")) == accepted
    assert [
        line_no
        for (line_no,) in collect_sorted_rows(parsed.rejected().select("file_line"))
    ] == rejected


def test_lines_with_ambiguous_quotes_are_paired_in_file_order(spark, tmp_path):
    header = 'id,sentiment,"a note\non two lines"\r\n'
    parsed = parse_prediction_files(
        spark, [stored(tmp_path, "a.csv", header + '",1\n' * 7)]
    )
    assert collect_sorted_rows(parsed.accepted().drop("file_name")) == [
        (line_no, ",1\n", 1.0) for line_no in (3, 5, 7)
    ]
    assert collect_sorted_rows(parsed.rejected().select("file_line", "reason")) == [
        (9, "broken_quoting")
    ]


def test_record_exceeding_max_lines_is_not_merged(spark, tmp_path):
    lines = read_raw_lines(
        spark, stored(tmp_path, "a.csv", 'id,sentiment\n"a\nb\nc",1\n"a\nb\nc\nd",1\n')
    )
    assert [
        line_no
        for (line_no,) in collect_sorted_rows(
            merge_multiline_records(lines, max_lines=3).select("file_line")
        )
    ] == [1, 2, 5, 6, 7, 8]


def test_blend_handles_multiline_ids_and_quarantines_only_malformed_line(
    spark, tmp_path
):
    valid_path = stored(
        tmp_path, "a.csv", 'id,sentiment\n"x\r\n\n""y",0.2\nb,0.4\n"c\n",0.6\n'
    )
    malformed_path = stored(
        tmp_path,
        "b.csv",
        'id,sentiment\r\n"x\r\n\n""y",0.4\r\n"stray,0.5\r\nb,\r\n"c\n",0.2',
    )
    output_path = str(tmp_path / "out.csv")
    with pytest.raises(InputError, match="b.csv, line 5: broken_quoting"):
        blend_files(spark, [valid_path, malformed_path], output_path)

    blend = blend_files(
        spark, [valid_path, malformed_path], output_path, quarantine=str(tmp_path)
    )
    assert collect_sorted_rows(
        blend.inputs.filter(col("file_name") == malformed_path).select("file_line")
    ) == [(2,), (6,), (7,)]
    quarantined = spark.read.parquet(
        resolve_current_path(spark, f"{tmp_path}/prediction_lines")
    )
    assert collect_sorted_rows(quarantined) == [
        (malformed_path, 5, '"stray,0.5', "broken_quoting")
    ]
    with open(output_path, newline="") as file:
        output_rows = [
            (id_, score and round(float(score), 9))
            for id_, score in list(csv.reader(file))[1:]
        ]
    assert output_rows == [('x\r\n\n"y', 0.3), ("b", ""), ("c\n", 0.4)]


def test_running_totals_carry_across_blocks_and_gaps(spark):
    df = spark.range(60).selectExpr(
        "id % 2 AS side", "id * id AS place", "id AS total", "nullif(id % 7, 0) AS top"
    )
    result = with_running_totals(
        df, {"total": F.sum, "top": F.max}, "place", ["side"], block_size=100
    )
    window_frames = [range(n % 2, n + 1, 2) for n in range(60)]
    expected = [
        (frame[0], frame[-1] ** 2, sum(frame), max(n % 7 for n in frame) or None)
        for frame in window_frames
    ]
    assert collect_sorted_rows(result) == sorted(expected)
