"""Tests for the physical plan properties needed at scale and the execution helpers that support them."""

import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from textvane.errors import InputError
from textvane.execution import (
    Scratch,
    broadcast_if_small,
    cached,
    collect_bounded,
    run_concurrently,
    pin,
    checkpoint_to_parquet,
    scratch_folder,
)
from textvane.functions.ngrams import WORDS_1_2
from textvane.functions.term_matrix import count_terms
from textvane.operators.array_sums import sum_over_partitions
from textvane.queries import blends, corpus, evaluation, neural, terms, text, vectors
from textvane.sources.filesystem import Location
from textvane.sources.versions import VersionedOutput


@pytest.fixture(scope="module")
def wide_dir(spark, tiny_dir, tmp_path_factory):
    """Return a directory of tables repartitioned to one file per core to mimic large inputs."""
    output_dir = tmp_path_factory.mktemp("wide")
    for name in (
        "labeled_reviews",
        "test_reviews",
        "unlabeled_reviews",
        "word_vectors",
        "linear_weights",
        "encoder_weights",
    ):
        df = spark.read.parquet(f"{tiny_dir}/{name}.parquet")
        df.repartition(spark.sparkContext.defaultParallelism).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "query",
    [
        text.plain_text,
        text.clean_text,
        text.tokenize_words,
        terms.word_ngram_counts,
        terms.char_ngram_counts,
    ],
)
def test_text_is_cleaned_once_in_jvm_without_shuffle(spark, wide_dir, plan_of, query):
    plan = plan_of(query(spark, wide_dir))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("script|style|template") == plan.count("ReadSchema")


@pytest.mark.parametrize(
    "query",
    [
        terms.tfidf_union_features,
        vectors.mean_pool,
        neural.score_neural,
        corpus.stratified_folds,
    ],
)
def test_fitted_state_is_applied_without_shuffle(spark, wide_dir, plan_of, query):
    assert "Exchange" not in plan_of(query(spark, wide_dir))


@pytest.mark.parametrize(
    "query", [evaluation.roc_auc, evaluation.oof_report, blends.rank_percentile]
)
def test_ranking_avoids_single_partition_and_prunes_text_column(
    spark, tiny_dir, plan_of, query
):
    plan = plan_of(query(spark, tiny_dir))
    assert not any(
        part in plan
        for part in (
            "SinglePartition",
            "CartesianProduct",
            "NestedLoop",
            "review:string",
        )
    )


def test_auc_shuffles_scores_three_times_and_labels_once(
    spark, tiny_dir, capsys, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    evaluation.roc_auc(spark, tiny_dir).explain()
    upstream_plan = capsys.readouterr().out.partition("MapInArrow")[2]
    scores_plan, _, labels_plan = upstream_plan.partition("FileScan")
    assert (scores_plan.count("Exchange"), labels_plan.count("Exchange")) == (3, 1)


def test_sentence_corpus_scans_source_tables_directly(spark, wide_dir, plan_of):
    sentences_df = text.sentence_corpus(spark, wide_dir)
    assert "ExistingRDD" not in plan_of(sentences_df) and all(
        wide_dir in path for path in sentences_df.inputFiles()
    )


def test_scratch_deletes_only_its_own_files_on_exit(spark):
    checkpointed_df = checkpoint_to_parquet(spark.range(3))
    with pytest.raises(ZeroDivisionError), Scratch(spark, "test") as scratch:
        part_file = Location(spark, scratch.pin(spark.range(3)).inputFiles()[0])
        assert part_file.exists() and 1 / 0
    assert not part_file.exists() and checkpointed_df.count() == 3


def test_model_filter_is_pushed_down_to_scan(spark, tiny_dir, plan_of):
    assert "PushedFilters: [In(model_name, [base_a,base_b])]" in plan_of(
        evaluation.blend_pair(spark, tiny_dir)
    )


def test_broadcast_and_collect_respect_row_limits(spark, plan_of):
    large_df = spark.range(1000)
    small_df = spark.range(10)
    assert "BroadcastHashJoin" in plan_of(
        large_df.join(broadcast_if_small(small_df, 10), "id")
    )
    assert "Broadcast" not in plan_of(
        large_df.join(broadcast_if_small(small_df, 9), "id")
    )
    with pytest.raises(InputError, match="more than 9 rows"):
        collect_bounded(small_df, 9, "the table")


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    first = scratch_folder(spark, "test")
    second = scratch_folder(spark, "test")
    assert first != second and first.startswith(checkpoint_dir)


@pytest.mark.parametrize("keep", [pin, checkpoint_to_parquet])
def test_checkpoints_use_files_instead_of_executor_storage(spark, keep):
    def get_persisted_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    initial_rdd_ids = get_persisted_rdd_ids()
    df = keep(
        spark.range(20).selectExpr(
            "id", "java_method('java.util.UUID', 'randomUUID') AS token"
        )
    )
    assert sorted(df.select("*").collect()) == sorted(df.select("*").collect())
    assert get_persisted_rdd_ids() <= initial_rdd_ids


def test_pickled_task_runs_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps((count_terms, pa.array(["good film"]), WORDS_1_2))
    script = (
        "import pickle, sys; sys.modules['textvane'] = None; "
        "count, *arguments = pickle.load(sys.stdin.buffer); print(count(*arguments).terms)"
    )
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_task,
        cwd=tmp_path,
        capture_output=True,
        check=True,
    )
    assert b"good film" in result.stdout


def test_concurrent_error_propagates_and_cache_is_released(spark):
    with pytest.raises(ZeroDivisionError), cached(spark.range(5)) as df:
        run_concurrently(spark, [df.count, lambda: 1 / 0])
    assert not df.is_cached


def test_arrays_are_summed_over_non_empty_partitions(spark):
    def compute_partial_sum(batches):
        return sum(map(len, batches)) * np.arange(100_000)

    assert np.array_equal(
        sum_over_partitions(spark.range(0, 3, 1, 5), compute_partial_sum),
        3 * np.arange(100_000),
    )


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    versions = VersionedOutput(spark, str(tmp_path))
    assert versions.latest() is None
    with versions.publish() as first_path:
        spark.range(1).write.parquet(first_path)
    with pytest.raises(OSError), versions.publish() as second_path:
        spark.range(2).write.parquet(second_path)
        raise OSError("disk full")
    assert versions.latest() == first_path
