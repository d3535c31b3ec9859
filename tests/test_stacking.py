"""Tests for stacking saved or externally trained models."""

import csv
import math

import numpy as np
import pytest

from tests import brute_force
from tests.comparing import collect_sorted_rows, get_constant_value, query_rows
from textvane.cli import main
from textvane.errors import InputError, TrainingError
from textvane.execution import create_small_df
from textvane.operators.weight_tables import WEIGHT_SCHEMA
from textvane.plans.stacking import predict_stack, stack_files
from textvane.queries import evaluation_sql, jobs
from textvane.queries.inputs import read_raw_reviews
from textvane.sources.tables import read_table
from textvane.sources.versions import resolve_current_path

LABELS = np.array([1, 1, 0, 0, 1, 0])
SCORES = {"a": [0.9, 0.6, 0.4, 0.2, 0.3, 0.7], "b": [0.8, 0.4, 0.1, 0.5, 0.9, 0.2]}


@pytest.fixture
def held_out(spark):
    labels_df = create_small_df(
        spark, enumerate(LABELS.tolist()), "line_no long, sentiment int"
    )
    score_rows = (
        (line_no, name, p)
        for name, values in SCORES.items()
        for line_no, p in enumerate(values)
    )
    return labels_df, create_small_df(
        spark, score_rows, "line_no long, model_name string, p double"
    )


def expected_stacked_score(*scores):
    weights, intercept = brute_force.solve_logistic_primal(
        np.column_stack(list(SCORES.values())), LABELS, 1.0
    )
    return pytest.approx(brute_force.sigmoid(weights @ scores + intercept), rel=1e-5)


def test_stacked_external_predictions_match_exact_meta_model(spark, small_dir):
    matrix = np.array(
        query_rows(small_dir, f"FROM ({evaluation_sql.LEVEL1_MATRIX}) WHERE complete")
    )
    weights, intercept = brute_force.solve_logistic_primal(
        matrix[:, 2:7], matrix[:, 1], 1.0
    )
    submission_rows = query_rows(
        small_dir,
        "SELECT file_name, line_no, id, coalesce(sentiment, 'nan') FROM submission_rows",
    )
    scores = {row[:3]: row[3] for row in submission_rows}
    expected = []
    for line_key in sorted(key[1:] for key in scores if key[0] == "run_03.csv"):
        margin = (
            weights
            @ [
                scores.get((f"run_0{n}.csv", *line_key), np.nan)
                for n in (3, 2, 4, 7, 6)
            ]
            + intercept
        )
        expected.append(
            (
                *line_key,
                (
                    pytest.approx(brute_force.sigmoid(margin), rel=1e-4)
                    if np.isfinite(margin)
                    else None
                ),
            )
        )
    result_df = jobs.stack_prediction_files(spark, small_dir)
    assert collect_sorted_rows(result_df.drop("meta_auc")) == expected
    in_sample_auc = brute_force.pairwise_auc(matrix[:, 1], matrix[:, 2:7] @ weights)
    assert get_constant_value(result_df, "meta_auc") == pytest.approx(in_sample_auc)


def test_mismatched_lines_get_null_scores_and_are_reported_by_file(
    spark, held_out, tmp_path
):
    rows_a = [
        (1, "r1", 0.5),
        (2, "r2", 0.5),
        (3, "r3", 0.5),
        (4, "r4", float("inf")),
        (6, "r1", -2.0),
    ]
    rows_b = [
        (1, "r1", 0.25),
        (2, "R2", 0.5),
        (4, "r4", 0.5),
        (5, "r5", 0.5),
        (6, "r1", 7.0),
    ]
    rows = [
        (name, *row)
        for name, file_rows in (("a.csv", rows_a), ("b.csv", rows_b))
        for row in file_rows
    ]
    rows = create_small_df(
        spark, rows, "file_name string, line_no long, id string, sentiment double"
    )
    options = {
        "rows": rows,
        "artifacts": str(tmp_path),
        "output": str(tmp_path / "out.csv"),
    }

    result = stack_files(spark, *held_out, {"a": "a.csv", "b": "b.csv"}, **options)
    assert collect_sorted_rows(result.predictions) == [
        (1, "r1", expected_stacked_score(0.5, 0.25)),
        (2, "r2", None),
        (3, "r3", None),
        (4, "r4", None),
        (6, "r1", expected_stacked_score(-2, 7)),
    ]
    report_df = spark.read.json(
        resolve_current_path(spark, f"{tmp_path}/reports/stack_files")
    )
    assert collect_sorted_rows(
        report_df.filter("name = 'mismatched_lines'").select("model", "value")
    ) == [("b.csv", 3)]
    with pytest.raises(InputError, match="no predictions: absent.csv"):
        stack_files(spark, *held_out, {"a": "a.csv", "b": "absent.csv"}, **options)
    with pytest.raises(TrainingError, match="3 positive and 0 negative"):
        stack_files(
            spark,
            held_out[0].filter("sentiment = 1"),
            held_out[1],
            {"a": "a.csv"},
            **options,
        )


def test_cli_stacks_csv_files_into_single_output(spark, held_out, tmp_path):
    for name, df in zip(("labels", "scores"), held_out, strict=True):
        df.write.parquet(f"{tmp_path}/{name}")
    (tmp_path / "a.csv").write_text("id,sentiment\nr1,0.9\nr2,0.1\n")
    (tmp_path / "b.csv").write_text("id,sentiment\nr1,0.7\nr2,0.4\n")
    command = "stack --labels ~/labels --scores ~/scores --files a=~/a.csv b=~/b.csv --artifacts ~ --output ~/out.csv"
    assert main(command.replace("~", str(tmp_path)).split()) == 0
    _, *output_rows = csv.reader((tmp_path / "out.csv").read_text().splitlines())
    assert [(id_, float(p)) for id_, p in output_rows] == [
        ("r1", expected_stacked_score(0.9, 0.7)),
        ("r2", expected_stacked_score(0.1, 0.4)),
    ]


def test_saved_stack_matches_hand_computed_scores(spark, tmp_path):
    weight_rows = [
        *[
            ("tfidf_word", "word", "good", 3.0, 1.0),
            ("tfidf_word", "word", "good film", 4.0, -2.0),
        ],
        *[
            ("nbsvm_char", "char", " go", 0.5, 3.0),
            ("nbsvm_char", "char", "ilm ", -2.0, -0.25),
        ],
        *[
            ("tfidf_word", "bias", "", 1.0, 1.0),
            ("nbsvm_char", "bias", "", 1.0, math.log(3) - 2),
        ],
        *[
            ("meta", "base", "tfidf_word", 0.0, 2.0),
            ("meta", "base", "nbsvm_char", 0.0, -4.0),
        ],
        ("meta", "bias", "", 0.0, 2 + math.log(4)),
    ]
    review_df = create_small_df(
        spark,
        [(7, "r", "A <i>good</i> film!")],
        "line_no long, id string, review string",
    )
    result = predict_stack(
        spark,
        create_small_df(spark, weight_rows, WEIGHT_SCHEMA),
        review_df,
        f"{tmp_path}/out.csv",
    )
    # Base margins: 3/5 - 8/5 + 1 = 0 and 1.5 + 0.5 + ln 3 - 2 = ln 3. Meta margin: 2/2 - 4 * 3/4 + 2 + ln 4 = ln 4.
    (row,) = result.predictions.collect()
    assert (row.tfidf_word, row.nbsvm_char, row.sentiment) == pytest.approx(
        (1 / 2, 3 / 4, 4 / 5)
    )


def test_rejects_incomplete_saved_stack_or_test_input(spark, tiny_dir, tmp_path):
    weights_df = read_table(spark, tiny_dir, "stack_weights")
    test_df = read_raw_reviews(spark, tiny_dir, "test")
    for stack_df, reviews_df, message in (
        (weights_df.filter("model_name != 'meta'"), test_df, "lacks its meta-model"),
        (
            weights_df.filter("model_name != 'tfidf_char36'"),
            test_df,
            "lacks its base .* tfidf_char36",
        ),
        (weights_df, test_df.drop("id"), "test input lacks .* id"),
    ):
        with pytest.raises(InputError, match=message):
            predict_stack(spark, stack_df, reviews_df, str(tmp_path / "out.csv"))
    assert not list(tmp_path.iterdir())
