"""Tests for reading and writing review and prediction files, and for the jobs and CLI commands that use them.

The malformed files are synthetic test data.
"""

import csv
import gzip
from pathlib import Path

import pytest

from tests.comparing import collect_sorted_rows, query_rows
from textvane.cli import main
from textvane.errors import InputError
from textvane.execution import create_small_df
from textvane.plans.blend import blend_files
from textvane.plans.classify import classify_delivery
from textvane.queries import blends, blends_sql
from textvane.sources.lines import read_lines
from textvane.sources.predictions import (
    read_prediction_folder,
    read_written_predictions,
    write_prediction_files,
    write_predictions,
)
from textvane.sources.reviews import (
    load_corpus,
    load_delivery,
    read_review_folder,
    read_reviews,
)
from textvane.sources.versions import resolve_current_path

TRAINING_LINES = [
    "id\tsentiment\treview",
    *(f'"{n}_1"\t{n % 2}\t"A {("dull", "great")[n % 2]} film"' for n in range(10)),
]
TEST_LINES = ["id\treview", '"b"\tSo great!', '"a"\t<i>dull</i>']


@pytest.fixture
def write(tmp_path):
    def write_lines(name, lines, line_ending="\n"):
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(line + line_ending for line in lines).encode())
        return str(path)

    return write_lines


@pytest.fixture
def two_files(write):
    first_path = write(
        "a.csv", ["id,sentiment", "r1,0.1", "r2,0.4", "r3,0.4", "r4,1.0"]
    )
    return [
        first_path,
        write(
            "b.csv",
            ["id,sentiment,note", "r1,0.2", "", '"r2",0.9,x', "r3,0.3", "r4,0.0"],
            "\r\n",
        ),
    ]


def read_data_rows(*paths):
    """Read ``(id, score)`` rows from local CSV files without using Spark or textvane."""
    rows = []
    for path in paths:
        with open(path, newline="", encoding="utf-8") as file:
            header, *data = csv.reader(file)
        assert header == ["id", "sentiment"]
        rows += [(id_, float(score) if score else None) for id_, score in data]
    return rows


def quarantined(spark, path):
    return collect_sorted_rows(
        spark.read.parquet(resolve_current_path(spark, str(path))).select(
            "file_name", "file_line", "reason"
        )
    )


def test_line_numbers_are_preserved_across_input_splits(
    spark, tmp_path, write, configure
):
    lines = ["header", *(f"{n}" * (n % 9) for n in range(2000))]
    write("in/big file+1.txt", lines, "\r\n")
    (tmp_path / "in" / "packed.gz").write_bytes(gzip.compress(b"other\nlast"))
    configure("spark.sql.files.maxPartitionBytes", "1000")
    expected = [
        ("big file+1.txt", n, "header", line) for n, line in enumerate(lines, 1)
    ]
    expected += [("packed.gz", 1, "other", "other"), ("packed.gz", 2, "other", "last")]
    lines_df = read_lines(spark, str(tmp_path / "in"))
    assert (
        collect_sorted_rows(lines_df.select("file_name", "file_line", "header", "line"))
        == expected
    )


def test_review_files_are_parsed_by_header(spark, tmp_path, write):
    write(
        "in/labeled_1.tsv",
        [
            "review\tsentiment",
            '"say \\"hi\\""\t1',
            "",
            "x\tyes",
            "a\t0\textra",
            "short",
        ],
        "\r\n",
    )
    write("in/labeled_2.tsv", ["id\tSentiment\treview", "1\t1\tgood"])
    write("in/test_1.tsv", ["id\tsite\treview", '"007"\tx\t"'])
    assert collect_sorted_rows(
        read_review_folder(spark, str(tmp_path / "in"), str(tmp_path))
    ) == [
        ("labeled_1.tsv", 2, None, 1, 'say \\"hi\\"'),
        ("labeled_1.tsv", 4, None, None, "x"),
        ("labeled_1.tsv", 6, None, None, "short"),
        ("test_1.tsv", 2, "007", None, '"'),
    ]
    assert quarantined(spark, tmp_path / "review_lines") == [
        ("labeled_1.tsv", 5, "too_many_fields"),
        ("labeled_2.tsv", 1, "refused_file"),
        ("labeled_2.tsv", 2, "refused_file"),
    ]


def test_prediction_files_are_validated_line_by_line(spark, tmp_path, write):
    write(
        "in/good.csv",
        ['"id",sentiment', '"a,""b""", -2.5E-1 ', ",NaN", "007", 'x"y,1', "z,high"],
    )
    write("in/swapped.csv", ["sentiment,id"])
    assert collect_sorted_rows(
        read_prediction_folder(spark, str(tmp_path / "in"), str(tmp_path))
    ) == [
        ("good.csv", 2, 'a,"b"', -0.25),
        ("good.csv", 3, None, None),
        ("good.csv", 4, "007", None),
    ]
    assert quarantined(spark, tmp_path / "prediction_lines") == [
        ("good.csv", 5, "broken_quoting"),
        ("good.csv", 6, "bad_score"),
        ("swapped.csv", 1, "refused_file"),
    ]


def test_optional_inputs_are_skipped_when_file_or_text_column_is_missing(
    spark, tmp_path, write
):
    corpus = load_corpus(
        spark,
        write("l.tsv", TRAINING_LINES),
        str(tmp_path / "absent.tsv"),
        write("u.tsv", ["id\tbody"]),
    )
    assert list(corpus.parts()) == ["labeled"]
    assert collect_sorted_rows(corpus.labeled)[0] == (2, "0_1", 0, "A dull film")


def test_parquet_table_is_detected_without_extension(spark, tmp_path):
    df = create_small_df(
        spark,
        [(1, "a", 1, "good")],
        "line_no long, id string, sentiment int, review string",
    )
    df.write.partitionBy("sentiment").parquet(f"{tmp_path}/reviews")
    corpus = load_corpus(spark, *[f"{tmp_path}/reviews"] * 3)
    assert [
        collect_sorted_rows(part.select("line_no", "review"))
        for part in corpus.parts().values()
    ] == [[(1, "good")]] * 3


@pytest.mark.parametrize(
    "content",
    [b"", b"ORC\x00\x01\xff\n", b'{"review": "good"}\n', b"id,review\n1,good\n"],
)
def test_unreadable_optional_input_raises(spark, tmp_path, write, content):
    (tmp_path / "extra").write_bytes(content)
    with pytest.raises(InputError, match="neither a Parquet table nor"):
        load_corpus(
            spark, write("l.tsv", TRAINING_LINES), unlabeled=str(tmp_path / "extra")
        )


def test_every_data_file_is_read_or_quarantined(spark, tmp_path, write):
    for name in ("a.csv", "_b.csv", ".hidden"):
        write(f"in/{name}", ["id,sentiment", f"{name},1"])
    for name in ("empty.csv", "_SUCCESS"):
        write(f"in/{name}", [])
    predictions_df = read_prediction_folder(spark, str(tmp_path / "in"), str(tmp_path))
    assert collect_sorted_rows(predictions_df) == [
        ("_b.csv", 2, "_b.csv", 1),
        ("a.csv", 2, "a.csv", 1),
    ]
    assert quarantined(spark, tmp_path / "prediction_lines") == [
        ("empty.csv", 1, "refused_file")
    ]
    assert read_lines(spark, str(tmp_path / "in" / "_b.csv"), "named").count() == 2


def test_malformed_review_file_raises_without_quarantine(spark, write):
    with pytest.raises(InputError, match="lacks .* id"):
        read_reviews(spark, write("no_id.tsv", ["review", "text"]), "test")
    with pytest.raises(InputError, match="line 3: too_many_fields"):
        read_reviews(
            spark, write("long.tsv", ["review", "fine", "one\ttwo"]), "unlabeled"
        )


def test_invalid_labels_are_not_coerced_to_valid_values(spark):
    raw_df = create_small_df(
        spark,
        [(1, "1.0", "a"), (2, "0.7", "b"), (3, "no", "c")],
        "line_no long, sentiment string, review string",
    )
    reviews_df = read_reviews(spark, raw_df, "labeled")
    assert collect_sorted_rows(reviews_df.select("line_no", "sentiment")) == [
        (1, 1),
        (2, None),
        (3, None),
    ]


def create_shuffled_scores_df(spark, n_rows):
    df = spark.range(n_rows).selectExpr(f"(id * 7) % {n_rows} AS line_no")
    return df.selectExpr(
        "line_no", "string(line_no) AS id", "line_no / 499 AS sentiment"
    )


def test_single_file_overwrite_leaves_no_stale_rows_or_files(
    spark, tmp_path, many_partitions
):
    output = tmp_path / "new" / "folder" / "out.csv"
    for n in (500, 3, 0):
        assert write_predictions(
            create_shuffled_scores_df(spark, n), str(output)
        ) == str(output)
        assert read_data_rows(output) == [
            (str(line_no), line_no / 499) for line_no in range(n)
        ]
        assert spark.read.csv(str(output), header=True).count() == n and list(
            output.parent.iterdir()
        ) == [output]


def test_directory_as_output_file_is_rejected_and_unchanged(spark, tmp_path, write):
    existing_file = Path(write("out.csv/notes.txt", ["mine"]))
    with pytest.raises(InputError, match="is a folder"):
        write_predictions(
            create_shuffled_scores_df(spark, 3), str(existing_file.parent)
        )
    with pytest.raises(InputError, match="is a folder"):
        write_prediction_files(
            create_shuffled_scores_df(spark, 3).selectExpr(
                "*", "'out.csv' AS file_name"
            ),
            str(tmp_path),
        )
    assert (
        list(existing_file.parent.iterdir()) == [existing_file]
        and existing_file.read_text() == "mine\n"
    )


def test_part_files_are_ordered_and_replace_previous_output(
    spark, tmp_path, many_partitions
):
    write_predictions(
        create_shuffled_scores_df(spark, 3), str(tmp_path), single_file=False
    )
    output_dir = write_predictions(
        create_shuffled_scores_df(spark, 500), str(tmp_path), single_file=False
    )
    part_files = sorted(Path(output_dir).glob("*.csv"))
    assert len(part_files) > 1 and output_dir == resolve_current_path(
        spark, str(tmp_path)
    )
    assert read_data_rows(*part_files) == [(str(n), n / 499) for n in range(500)]


@pytest.mark.parametrize("single_file", [True, False])
def test_round_trip_preserves_file_names_and_ids_including_nulls(
    spark, tmp_path, many_partitions, single_file
):
    names = ("", ".a", "_b.csv", "c/d.csv", "e f+%.csv")
    ids = [None, "", 'x\n\n"y\r\n', "y"]
    rows = [
        (name, n, id_, n / 3)
        for name in names[not single_file :]
        for n, id_ in enumerate(ids, 1)
    ]
    predictions_df = create_small_df(
        spark, rows, "file_name string, line_no long, id string, sentiment double"
    )
    write_prediction_files(predictions_df, str(tmp_path), single_file)
    assert collect_sorted_rows(read_written_predictions(spark, str(tmp_path))) == rows


def test_published_files_contain_no_stale_draft_data(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(blends, "scratch_folder", lambda *_: str(tmp_path))
    records = collect_sorted_rows(blends.publish_prediction_files(spark, awkward_dir))
    expected = query_rows(
        awkward_dir,
        f"FROM ({blends_sql.WRITE_PREDICTIONS}) WHERE '/' NOT IN file_name ORDER BY 1, 2",
    )
    files = sorted(tmp_path.iterdir())
    assert read_data_rows(*files) == [row[2:] for row in expected]
    assert [
        (path, row_no, *fields) for path, row_no, _, *fields in records if row_no
    ] == expected
    assert {row[1:] for row in records if row[1] == 0} == {
        (0, "id,sentiment", None, None)
    }
    assert "".join(f"{row[2]}\n" for row in records).encode() == b"".join(
        file.read_bytes() for file in files
    )


@pytest.mark.parametrize(
    ("method", "expected"),
    [
        ("mean", [0.125, 0.525, 0.375, 0.75]),
        ("rank_mean", [0.083333, 0.5, 0.666667, 0.75]),
        ("logit_mean", [0.119782, 0.560997, 0.373806, 0.999001]),
    ],
)
def test_blend_files_writes_weighted_scores(
    spark, tmp_path, two_files, method, expected
):
    blend = blend_files(spark, two_files, str(tmp_path / "out.csv"), method, [3, 1])
    assert blend.shares == [0.75, 0.25]
    assert read_data_rows(tmp_path / "out.csv") == [
        (f"r{n}", pytest.approx(p, abs=1e-6)) for n, p in enumerate(expected, 1)
    ]


@pytest.mark.parametrize(
    ("lines", "options", "message"),
    [
        (["id,sentiment", "r2,0", "r1,0", "r3,0", "r4,0"], {}, "ids differ .*c.csv"),
        (["id,sentiment", "r1,0"], {}, "ids differ .*c.csv"),
        (["Id,Sentiment"], {}, "c.csv, line 1: the header"),
        (["id,sentiment", "r1,high"], {}, "c.csv, line 2: bad_score"),
        (["id,sentiment"], {"weights": [1]}, "one weight for each"),
        (["id,sentiment"], {"weights": [1, -1]}, "add up to 0"),
        (["id,sentiment"], {"method": "median"}, "method must be"),
    ],
)
def test_invalid_blend_raises_without_writing_output(
    spark, tmp_path, write, two_files, lines, options, message
):
    with pytest.raises(InputError, match=message):
        blend_files(
            spark,
            [two_files[0], write("c.csv", lines)],
            str(tmp_path / "out.csv"),
            **options,
        )
    assert not (tmp_path / "out.csv").exists()


def test_classify_delivery_preserves_file_order(spark, tmp_path, write):
    write("in/labeled_1.tsv", [*TRAINING_LINES, "x\t7\tgreat but badly labeled"])
    write("in/test_2.tsv", TEST_LINES)
    write("in/test_10.tsv", ["review\tid", "great\tfirst"])
    result = classify_delivery(
        spark, str(tmp_path / "in"), artifacts=str(tmp_path / "job"), mode="tfidf_word"
    )
    predicted_labels = [(id_, p > 0.5) for id_, p in read_data_rows(result.output)]
    assert predicted_labels == [("first", True), ("b", True), ("a", False)]
    assert (
        result.report.value("bad_labels"),
        result.report.value("holdout_auc", "tfidf_word"),
    ) == (1, 1)


def test_load_delivery_requires_valid_labeled_file(spark, tmp_path, write):
    write("in/labeled_1.tsv", TEST_LINES)
    with pytest.raises(InputError, match="no usable labeled file"):
        load_delivery(spark, str(tmp_path / "in"), str(tmp_path))


def test_cli_trains_predicts_and_blends(spark, tmp_path, write):
    labeled_path = write("labeled.tsv", TRAINING_LINES)
    test_path = write("test.tsv", TEST_LINES)
    for command in (
        f"classify --labeled {labeled_path} --test {test_path} --artifacts {tmp_path} --output {tmp_path}/1.csv "
        "--mode nbsvm_char --nb-characters 2-3 --no-use-unlabeled",
        f"predict --model {tmp_path}/models/nbsvm_char --test {test_path} --output {tmp_path}/2.csv",
        f"blend --inputs {tmp_path}/1.csv {tmp_path}/2.csv --weights 2 1 --method rank_mean --output {tmp_path}/3.csv",
    ):
        assert main(command.split()) == 0
    assert read_data_rows(tmp_path / "3.csv") == [("b", 1.0), ("a", 0.0)]
    assert (
        main(
            f"classify --labeled {labeled_path} --artifacts {tmp_path} --mode stack".split()
        )
        == 1
    )
