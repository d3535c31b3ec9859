"""Variants of the test tables: one extended with edge-case rows, and one empty.

All added rows, including the malformed markup and corrupt lines, are synthetic test data.
"""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")

TEXTS = [
    None,
    "",
    '"',
    '""',
    '""twice quoted""',
    '"space after" ',
    '"two\nlines"',
    "123 !!!",
    "a",
    "a b c d",
    "x < y <3 and <unclosed tag",
    "kept <!-- never closed > hidden",
    "<SCRIPT type=x>if (a<b) '</p>'</ScRiPt >shown<style>p{}</style>again<template><b>no</b></template>",
    "<scripts>not a script</scripts> <script>never closed",
    "<!-- <script> -->seen<!-- </script> --> <?php x ?> <!DOCTYPE html>",
    "&amp;lt;b&amp;gt; &lt;b&gt;bold&lt;/b&gt; &amp &nosuch; &#; &#x; && &;",
    "&#65;&#x42;&#X43;&#0000068; &#150; &#0; &#xD800; &#x110000; &#99999999999999999999; &#x1F600; &fjlig;ord",
    "end&#46;next&period;last&excl; one&nbsp;two&NewLine;three",
    "\N{KELVIN SIGN}elvin \N{LATIN CAPITAL LETTER I WITH DOT ABOVE}stanbul caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "\x1c lead\x85ing\N{IDEOGRAPHIC SPACE}\N{ZERO WIDTH SPACE}spaces\t\r\n",
    "good good good film " * 400,
    "z" * 3000,
    "<|endoftext|> inside !",
]
IDS = [
    None,
    "",
    '""',
    '"007"',
    "a,b",
    '"in""ner"',
    " padded ",
    "#hash",
    '"0_0"',
    '"0_0"',
]
SCORES = [
    0.0,
    -0.0,
    1.0,
    NAN,
    None,
    INF,
    -INF,
    5e-324,
    0.1 + 0.2,
    0.3,
    0.3,
    -7.5,
    1e300,
]
FILE_IDS = [
    "",
    "007",
    "a,b",
    'say "hi"',
    " padded ",
    "#hash",
    "back\\slash",
    "two\nlines",
    "cr\r",
    "id",
    "0_0",
    "0_0",
    '"',
]

REVIEW_FILES = {
    "labeled_a b+c%20.tsv": [
        "review\tsentiment\treview\r",
        '"good"\t1\tignored\r',
        "\r",
        "bad\t0",
        "\t\t\t",
        "x\t 1",
    ],
    "labeled_only_header.tsv": ["id\tsentiment\treview"],
    "test_empty_header.tsv": ["", "id\treview"],
    "test_repeats_header.tsv": ["id\treview", "id\treview", '""\t"', "short", "", ""],
    "other.tsv": ["review", "anything"],
}
SCORE_FILES = {
    "scores_awkward.csv": [
        '"id",sentiment,"a,b"',
        'a,"0.5"',
        " b , +1.5e1 ",
        'c"d,0.5',
        '"open,0.5',
        '"x"y,0.5',
        'e,0.5,bro"ken',
        "f,1.",
        "g,.",
        "h,inf",
        "i,nAn",
        "j,1e999",
        "k,0x10",
        "l,1d",
        "m,  ",
        '"""",1',
        '"' + 'long""' * 3000 + '",0.25',
    ],
    "scores_short_header.csv": ["id", "a"],
}


def write_edge_case_tables(source_dir: str, target_dir: Path) -> str:
    """Copy each table into its own directory, adding any edge-case rows as a second Parquet file."""
    edge_case_rows = _build_edge_case_rows()
    for path in Path(source_dir).glob("*.parquet"):
        table = pq.read_table(path)
        (target_dir / path.name).mkdir()
        pq.write_table(table, target_dir / path.name / "0.parquet")
        if path.stem in edge_case_rows:
            rows = [
                dict(zip(table.column_names, row, strict=True))
                for row in edge_case_rows[path.stem]
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, table.schema),
                target_dir / path.name / "1.parquet",
            )
    return str(target_dir)


def write_empty_tables(source_dir: str, target_dir: Path) -> str:
    """Write empty copies of the tables; only the saved models and blend requests keep their rows."""
    for path in Path(source_dir).glob("*.parquet"):
        table = pq.read_table(path)
        keep_rows = path.stem in (
            "word_vectors",
            "blend_requests",
        ) or path.stem.endswith("_weights")
        pq.write_table(table if keep_rows else table[:0], target_dir / path.name)
    return str(target_dir)


def _build_edge_case_rows() -> dict[str, list[tuple]]:
    reviews = [(-n, IDS[n % len(IDS)], text) for n, text in enumerate(TEXTS * 2, 1)]
    noon = datetime(2025, 3, 1, 12, tzinfo=UTC)
    logits = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [NAN, 0.0],
        [INF, 0.0],
        [3e38, -3e38],
        [-3e38, 3e38],
        [0.0, 2.0],
    ]

    def build_line_rows(files):
        return [
            (name, 7 * n - 9, line)
            for name, content in files.items()
            for n, line in enumerate(content)
        ]

    return {
        "labeled_reviews": [
            (n, id_, (0, 1, 1, 0, None, 2, 1)[n % 7], text) for n, id_, text in reviews
        ],
        "test_reviews": reviews,
        "unlabeled_reviews": reviews,
        "pages": [(n, None, text) for n, _, text in reviews],
        "review_file_lines": build_line_rows(REVIEW_FILES),
        "score_file_lines": build_line_rows(SCORE_FILES),
        "submission_rows": [
            (name, 10 * n, id_, SCORES[(n * stride) % len(SCORES)])
            for name, stride in (("x 1+%/=.csv", 1), ("x_2.csv", 5))
            for n, id_ in enumerate(FILE_IDS)
        ],
        "blend_requests": [
            (101, "mean", ["x 1+%/=.csv", "x_2.csv"], [0.0, 2.0]),
            (102, "rank_mean", ["x 1+%/=.csv", "x_2.csv", "x_2.csv"], [-1.0, 2.0, 2.0]),
            (103, "logit_mean", ["x 1+%/=.csv", "x_2.csv"], [40.0, -39.0]),
            (104, None, ["x_2.csv", None, "absent.csv"], None),
            (105, "mean", ["absent.csv", "x_2.csv"], []),
            (106, "mean", ["x_2.csv", "x_2.csv"], [INF, 1.0]),
            (107, "", ["x_2.csv"], None),
            (108, "mean", ["x_2.csv", "x_2.csv"], None),
        ],
        "heldout_scores": [
            (-n, model, fold, SCORES[(n * stride) % len(SCORES)])
            for n in [*range(1, 30), 3, 3, 999]
            for model, stride, fold in (
                *(
                    (f"base_{letter}", stride, 1 + (n == stride))
                    for stride, letter in enumerate("abcde", 1)
                ),
                ("odd_folds", 1, 7 * (n % 2)),
                ("constant", 0, 2),
            )
        ]
        + [(-999, "no_usable_rows", 1, 0.5)],
        "neural_logits": [
            (-n, "net_odd", id_, values, timestamp)
            for n, (values, id_, timestamp) in enumerate(
                (
                    (values, id_, timestamp)
                    for values in logits
                    for id_, timestamp in (
                        ("a", noon),
                        ("a", None),
                        ("b", None),
                        (None, noon),
                    )
                ),
                1,
            )
        ]
        * 2,
    }
