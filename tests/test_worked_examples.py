"""Tests for report queries on small synthetic tables with hand-computed results."""

import math

import pytest

from tests.comparing import collect_sorted_rows
from textvane.execution import create_small_df
from textvane.queries import blends, corpus, evaluation, streams, text
from textvane.sources.versions import resolve_current_path

REVIEWS_SCHEMA = "line_no long, id string, review string"
LINES_SCHEMA = "file_name string, line_no long, raw_line string"
SCHEMAS = {
    "labeled_reviews": "line_no long, id string, sentiment int, review string",
    "test_reviews": REVIEWS_SCHEMA,
    "unlabeled_reviews": REVIEWS_SCHEMA,
    "review_file_lines": LINES_SCHEMA,
    "score_file_lines": LINES_SCHEMA,
    "submission_rows": "file_name string, line_no long, id string, sentiment double",
    "blend_requests": "request_id long, blend_method string, inputs array<string>, weights array<double>",
    "heldout_scores": "line_no long, model_name string, fold int, p double",
}


@pytest.fixture
def tables(spark, tmp_path):
    def write_tables(**rows_by_table):
        for name, rows in rows_by_table.items():
            create_small_df(spark, rows, SCHEMAS[name]).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return str(tmp_path)

    return write_tables


@pytest.fixture
def reviews(tables):
    return tables(
        labeled_reviews=[
            (1, '"a"', 1, "Good. Very good!"),
            (2, "a", 0, '""'),
            (3, "a", 2, " "),
            (4, '""', None, None),
            (5, "A", 1, "42."),
        ],
        test_reviews=[(1, None, "Fine"), (2, "07", "ok"), (3, "7", "ok")],
        unlabeled_reviews=[],
    )


@pytest.fixture
def scores(tables):
    """Lines 1 and 3 are positive. Four models rank both folds correctly; the fifth is confidently wrong on fold 1."""
    folds = (1, 1, 2, 2)
    correct_scores = (0.6, 0.4, 0.4, 0.3)
    incorrect_scores = (0.0, 1.0, 0.5, 0.5)
    rows = [
        (line_no, f"base_{letter}", fold, p)
        for letter in "abcde"
        for line_no, fold, p in zip(
            (1, 2, 3, 4),
            folds,
            incorrect_scores if letter == "e" else correct_scores,
            strict=True,
        )
    ]
    invalid_rows = [
        rows[0],
        (5, "base_a", 1, 0.9),
        (9, "base_a", 1, 0.9),
        (1, "trial", 1, 0.5),
        (2, "trial", 1, math.nan),
    ]
    labeled = [
        (line_no, None, label, None) for line_no, label in enumerate((1, 0, 1, 0, 7), 1)
    ]
    return tables(heldout_scores=rows + invalid_rows, labeled_reviews=labeled)


def numbered(files):
    return [
        (name, line_no, *row)
        for name, rows in files.items()
        for line_no, row in enumerate(rows, 1)
    ]


def test_validate_corpus(spark, reviews):
    assert collect_sorted_rows(corpus.validate_corpus(spark, reviews)) == [
        ("labeled", 5, 2, 1, 2, 1, 1, 3, 2),
        ("test", 3, 0, 0, 0, 1, 0, 1, 0),
        ("unlabeled", 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_audit_input_files(spark, tables):
    review_files = {
        "labeled_1.tsv": [
            "sentiment\treview",
            "1\tgood",
            "\r",
            "1\tgood",
            "1\ttoo\tmany",
        ],
        "test_1.tsv": ["review", "has no id", ""],
    }
    score_files = {
        "scores_1.csv": ["id,sentiment", "a,0.5", "b,high", '"c,1'],
        "scores_2.csv": ["id,sentiment"],
    }
    data_dir = tables(
        review_file_lines=numbered(
            {name: zip(lines) for name, lines in review_files.items()}
        ),
        score_file_lines=numbered(
            {name: zip(lines) for name, lines in score_files.items()}
        ),
    )
    assert collect_sorted_rows(corpus.audit_input_files(spark, data_dir)) == [
        ("reviews", "labeled_1.tsv", True, 4, 1, 2, 1),
        ("reviews", "test_1.tsv", False, 2, 1, 0, 1),
        ("scores", "scores_1.csv", True, 3, 0, 1, 2),
        ("scores", "scores_2.csv", True, 0, 0, 0, 0),
    ]


def test_align_predictions_and_blend_by_id(spark, tables):
    files = {
        "A.csv": [("x", 0.2), ("y", 0.4), ("z", 0.6), ("v", 0.8)],
        "a.csv": [("y", 0.8), ("x", 1.0), ("z", math.nan), ("v", 0.0)],
        "b.csv": [("x", 0.1), ("x", 0.3), ("w", math.inf)],
    }
    requests = [
        (1, None, ["A.csv", "a.csv"], [3.0, 1.0]),
        (2, "mean", ["A.csv", "b.csv"], None),
    ]
    data_dir = tables(
        submission_rows=numbered(files),
        blend_requests=[*requests, (3, "rank_mean", ["A.csv"], None)],
    )
    assert collect_sorted_rows(blends.align_predictions(spark, data_dir)) == [
        ("A.csv", 4, 0, 0, 0, 0, 0, True),
        ("a.csv", 4, 0, 0, 0, 1, 2, False),
        ("b.csv", 3, 3, 1, 1, 1, 3, False),
    ]
    assert collect_sorted_rows(blends.blend_by_id(spark, data_dir)) == [
        (1, "v", "ok", pytest.approx(0.6)),
        (1, "x", "ok", pytest.approx(0.4)),
        (1, "y", "ok", pytest.approx(0.5)),
        (1, "z", "no_score", None),
        *((2, id_, "repeated" if id_ == "x" else "missing", None) for id_ in "vwxyz"),
    ]


def test_oof_report(spark, scores):
    correct_models = [f"base_{letter}" for letter in "abcd"]
    assert collect_sorted_rows(evaluation.oof_report(spark, scores)) == [
        *(("fold", model, fold, 2, 1.0) for model in correct_models for fold in (1, 2)),
        ("fold", "base_e", 1, 2, 0.0),
        ("fold", "base_e", 2, 2, 0.5),
        ("mean", "mean", 1, 2, 0.0),
        ("mean", "mean", 2, 2, 1.0),
        *(("pooled", model, 0, 4, 3.5 / 4) for model in correct_models),
        ("pooled", "base_e", 0, 4, 0.5 / 4),
    ]


def test_fold_auc_summary(spark, scores):
    assert collect_sorted_rows(evaluation.fold_auc_summary(spark, scores)) == [
        *((f"base_{letter}", 2, 1.0, 0.0, 1.0, 1.0) for letter in "abcd"),
        ("base_e", 2, 0.25, 0.25, 0.0, 0.5),
        ("trial", 0, None, None, None, None),
    ]


def test_compare_blend_methods(spark, scores):
    """Per line, scores sum to 2.4, 2.6, 2.1, 1.7, ranks to 12, 7, 9, 2 and log-odds to -12, 12, -1.6, -3.4."""
    assert collect_sorted_rows(evaluation.compare_blend_methods(spark, scores)) == [
        ("logit_mean", 4, 0.25),
        ("mean", 4, 0.5),
        ("rank_mean", 4, 1.0),
    ]


@pytest.mark.parametrize(
    ("folder", "module", "query", "expected"),
    [
        ("reviews", text, "sentence_corpus", {"sentences": 5}),
        ("reviews", streams, "stream_nb_ratios", {"bad_labels": 2}),
        (
            "scores",
            evaluation,
            "stack_meta_model",
            {"meta_weight": 0.136, "meta_intercept": 0.0},
        ),
    ],
)
def test_counts_and_weights_are_saved(
    spark, request, monkeypatch, tmp_path, folder, module, query, expected
):
    monkeypatch.setattr(
        module, "scratch_folder", lambda _, purpose: f"{tmp_path}/{purpose}"
    )
    getattr(module, query)(spark, request.getfixturevalue(folder))
    report = spark.read.json(resolve_current_path(spark, f"{tmp_path}/report"))
    assert dict(report.groupBy("name").max("value").collect()) == pytest.approx(
        expected, abs=0.02
    )
