"""Tests that streaming jobs match single-pass results across micro-batches and restarts."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import concat, raise_error

from tests.comparing import assert_matches_sql, collect_sorted_rows, query_rows
from textvane.execution import create_small_df
from textvane.queries import evaluation_sql, neural_sql, streams, streams_sql
from textvane.queries.inputs import load_saved_linear_models, read_raw_reviews
from textvane.sources.filesystem import Location
from textvane.sources.growing_tables import AppendTable, UpsertTable
from textvane.sources.versions import VersionedOutput
from textvane.streaming.jobs import MicroBatchConfig
from textvane.streaming.reviews import (
    WordCountTable,
    score_review_stream,
    track_class_ratios,
)
from textvane.streaming.scores import (
    PREDICTION_SCHEMA,
    blend_score_stream,
    get_blended_lines,
    track_latest_predictions,
    track_model_auc,
    get_unblended_lines,
)

ONE_FILE_PER_BATCH = MicroBatchConfig(files_per_batch=1)


@pytest.fixture
def run_with_a_crash(awkward_dir, tmp_path, configure):
    """Stream a table as three files in random row order, simulating a crash before Spark commits the second batch."""
    configure("spark.sql.shuffle.partitions", "2")

    def run(table_name, start_job):
        table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        row_indices_by_file = np.array_split(
            np.random.default_rng(0).permutation(len(table)), 3
        )
        source_dir = tmp_path / "source"
        job_dir = tmp_path / "job"
        source_dir.mkdir()
        for file_index in (0, 1):
            pq.write_table(
                table.take(row_indices_by_file[file_index]),
                source_dir / f"{file_index}.parquet",
            )
        start_job(str(source_dir), str(job_dir)).result()
        for commit_file in [
            *job_dir.glob("checkpoints/*/commits/1"),
            *job_dir.glob("checkpoints/*/commits/.1.crc"),
        ]:
            commit_file.unlink()
        pq.write_table(table.take(row_indices_by_file[2]), source_dir / "2.parquet")
        job = start_job(str(source_dir), str(job_dir))
        return job, job.result()

    return run


def assert_close_to_exact_aucs(result_df, data_dir):
    assert collect_sorted_rows(result_df) == [
        pytest.approx(row, abs=0.0012)
        for row in sorted(query_rows(data_dir, evaluation_sql.FOLD_AUCS))
    ]


def test_each_review_is_scored_exactly_once(spark, awkward_dir, run_with_a_crash):
    models = load_saved_linear_models(spark, awkward_dir)
    _, result_df = run_with_a_crash(
        "test_reviews",
        lambda *paths: score_review_stream(spark, *paths, models, ONE_FILE_PER_BATCH),
    )
    assert_matches_sql(result_df, awkward_dir, streams_sql.STREAM_SCORE_REVIEWS)


def test_each_example_is_counted_exactly_once(spark, awkward_dir, run_with_a_crash):
    job, result_df = run_with_a_crash(
        "labeled_reviews",
        lambda *paths: track_class_ratios(spark, *paths, pace=ONE_FILE_PER_BATCH),
    )
    assert_matches_sql(result_df, awkward_dir, streams_sql.STREAM_NB_RATIOS)
    assert_matches_sql(
        job.quarantined(),
        awkward_dir,
        "FROM labeled_reviews WHERE coalesce(sentiment, 2) NOT IN (0, 1)",
    )


def test_blend_matches_late_arriving_lines(spark, awkward_dir, run_with_a_crash):
    weights = {"run_03.csv": 3, "run_07.csv": 1}
    _, result_df = run_with_a_crash(
        "submission_rows",
        lambda *paths: blend_score_stream(spark, *paths, weights, ONE_FILE_PER_BATCH),
    )
    assert_matches_sql(
        get_blended_lines(result_df), awkward_dir, streams_sql.STREAM_BLEND_SCORES
    )
    assert get_unblended_lines(result_df).isEmpty()


def test_lines_that_cannot_be_blended_are_reported(spark, tmp_path):
    rows = [
        ("a", 1, "x", 0.0),
        ("b", 1, "x", 1.0),
        ("a", 2, "y", 0.5),
        ("b", 2, "z", 0.5),
        ("b", 3, "w", 0.5),
        ("b", 3, "w", 0.5),
        ("c", 3, "w", 0.5),
    ]
    create_small_df(
        spark, rows, "file_name string, line_no long, id string, sentiment double"
    ).write.parquet(f"{tmp_path}/in")
    result_df = blend_score_stream(
        spark, f"{tmp_path}/in", f"{tmp_path}/job", {"a": 3, "b": 1}
    ).result()
    assert collect_sorted_rows(get_blended_lines(result_df)) == [(1, "x", 0.25)]
    assert collect_sorted_rows(get_unblended_lines(result_df)) == [
        (2, "id_mismatch"),
        (3, "no_partner"),
    ]


def test_blend_uses_one_rocksdb_state_store_and_drops_late_duplicates(
    spark, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", "2")
    for rows in (
        [("a", 1, "x", 0.0)],
        [("b", 1, "x", 1.0)],
        [("a", 1, "x", 0.0), ("b", 1, "x", 1.0)],
    ):
        create_small_df(spark, rows, PREDICTION_SCHEMA).write.mode("append").parquet(
            f"{tmp_path}/in"
        )
        job = blend_score_stream(
            spark, f"{tmp_path}/in", f"{tmp_path}/job", {"a": 3, "b": 1}
        )
        result_df = job.result()
    assert collect_sorted_rows(result_df) == [
        (1, "x", None, "no_partner"),
        (1, "x", 0.25, "ok"),
    ]
    (state_operator,) = job.queries[0].lastProgress.stateOperators
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_write_avoids_listing_all_previous_versions(spark, tmp_path, monkeypatch):
    versions = VersionedOutput(spark, str(tmp_path))
    listed_entries = []
    original_children = Location.children
    for batch_id in range(70):
        with versions.publish(f"batch-{batch_id}"):
            pass

    def children_spy(location):
        listed_entries.extend(original_children(location))
        return original_children(location)

    monkeypatch.setattr(Location, "children", children_spy)
    table = AppendTable(spark, str(tmp_path), "id long")
    assert table.write(spark.range(1), "70") and not table.write(spark.range(1), "3")
    assert len(listed_entries) < 20


def test_keeps_latest_prediction_regardless_of_arrival_order(
    spark, awkward_dir, run_with_a_crash
):
    job, result_df = run_with_a_crash(
        "neural_logits",
        lambda *paths: track_latest_predictions(spark, *paths, ONE_FILE_PER_BATCH),
    )
    assert_matches_sql(result_df, awkward_dir, streams_sql.STREAM_LATEST_PREDICTIONS)
    invalid_calls_sql = (
        f"SELECT call_id FROM {neural_sql.SCORED_CALLS} WHERE id IS NULL OR p IS NULL"
    )
    assert_matches_sql(
        job.quarantined().select("call_id").distinct(), awkward_dir, invalid_calls_sql
    )


def test_auc_deduplicates_scores_across_batches(spark, awkward_dir, run_with_a_crash):
    labeled_df = read_raw_reviews(spark, awkward_dir)
    _, result_df = run_with_a_crash(
        "heldout_scores",
        lambda source_dir, job_dir: track_model_auc(
            spark, source_dir, labeled_df, job_dir, ONE_FILE_PER_BATCH
        ),
    )
    assert_close_to_exact_aucs(result_df, awkward_dir)


def test_streaming_auc_query_approximates_exact_aucs(spark, small_dir):
    assert_close_to_exact_aucs(streams.stream_model_auc(spark, small_dir), small_dir)


def test_upserts_survive_compaction_and_replays(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key string, value int", ["key"], compact_every=2
    )
    assert table.read().isEmpty()
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)], [("b", None)]]
    for batch_id, rows in enumerate(batches):
        assert table.write(
            create_small_df(spark, rows, table.schema), f"day/{batch_id}"
        )
    assert not table.write(create_small_df(spark, batches[0], table.schema), "day/0")
    assert collect_sorted_rows(table.read()) == [("a", 2), ("b", None), ("c", 3)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_failed_merge_leaves_word_counts_readable_and_can_be_retried(spark, tmp_path):
    word_counts = WordCountTable(spark, str(tmp_path))
    first_df, second_df = (
        create_small_df(spark, [(text,)], "review string")
        for text in ("good good film", "bad film")
    )
    word_counts.merge(first_df, "first")
    with pytest.raises(PySparkException):
        word_counts.merge(
            second_df.repartition(2).withColumn(
                "review", concat("review", raise_error("stopped"))
            ),
            "second",
        )
    assert collect_sorted_rows(word_counts.read()) == [
        ("film", 1, False, None),
        ("good", 2, True, "first"),
    ]
    assert word_counts.merge(second_df, "second") and not word_counts.merge(
        second_df, "second"
    )
    assert collect_sorted_rows(word_counts.read()) == [
        ("bad", 1, False, None),
        ("film", 2, True, "second"),
        ("good", 2, True, "first"),
    ]
