"""Fuzz tests comparing queries with their reference SQL on synthetic markup, delimiters and quotes."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_matches_sql
from textvane.queries import (
    blends,
    blends_sql,
    corpus,
    corpus_sql,
    terms,
    terms_sql,
    text,
    text_sql,
)

MARKUP_FRAGMENTS = [
    *"< > </ <! <? <!-- --> <b> <script <script> </script </SCRIPT> <style> </style> <template> </template> /".split(),
    *'& &# &#x ; amp lt eacute nbsp 46 41 160 . ! ? a I Ab cd " \\ $1'.split(),
    *" \t\n\x1f\x85\xa0\xe9\N{KELVIN SIGN}\N{LINE SEPARATOR}\N{GRINNING FACE}",
]
CSV_FRAGMENTS = [*'",,, \t\\#', '""', '"a"', "a", "1", ".5", "e", "-", "NaN"]
N_ROWS = 4000


@pytest.fixture(scope="module")
def jumbled_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("jumbled")
    rng = random.Random(0)

    def generate_strings(fragments, max_fragments):
        return [
            "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
            for _ in range(N_ROWS)
        ]

    def write_table(name, **columns):
        pq.write_table(
            pa.table({"line_no": range(N_ROWS), **columns}),
            data_dir / f"{name}.parquet",
        )

    labels = pa.array(rng.choices([0, 1], k=N_ROWS), pa.int32())
    write_table(
        "labeled_reviews",
        id=generate_strings(CSV_FRAGMENTS, 3),
        sentiment=labels,
        review=generate_strings(MARKUP_FRAGMENTS, 14),
    )
    for role in ("test", "unlabeled"):
        write_table(
            f"{role}_reviews",
            id=generate_strings(CSV_FRAGMENTS, 3),
            review=generate_strings(MARKUP_FRAGMENTS, 14),
        )
    for table, header in (
        ("review_file_lines", "id\treview"),
        ("score_file_lines", "id,sentiment"),
    ):
        write_table(
            table,
            file_name=["test_1"] * N_ROWS,
            raw_line=[header, *generate_strings(CSV_FRAGMENTS, 6)[1:]],
        )
    scores = [
        rng.uniform(-1, 1) * 10.0 ** rng.randint(-300, 300) for _ in range(N_ROWS)
    ]
    write_table(
        "submission_rows",
        file_name=["a.csv"] * N_ROWS,
        id=generate_strings([*CSV_FRAGMENTS, "\r", "\n"], 5),
        sentiment=scores,
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (corpus.load_corpus, corpus_sql.LOAD_CORPUS),
        (corpus.audit_input_files, corpus_sql.AUDIT_INPUT_FILES),
        (text.plain_text, text_sql.PLAIN_TEXT),
        (text.clean_text, text_sql.CLEAN_TEXT),
        (text.sentence_corpus, text_sql.SENTENCE_CORPUS),
        (terms.term_stats, terms_sql.TERM_STATS),
        (blends.write_predictions, blends_sql.WRITE_PREDICTIONS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, jumbled_dir, query, sql):
    assert_matches_sql(query(spark, jumbled_dir), jumbled_dir, sql)
