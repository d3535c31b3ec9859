"""Tests for exact row positions, holdout splits and cross-validation folds."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, spark_partition_id

from tests.comparing import collect_column, collect_sorted_rows, query_rows
from textvane.errors import SettingsError
from textvane.operators import splits
from textvane.operators.corpus import take_first_rows
from textvane.operators.ordering import with_position
from textvane.queries import corpus


def labels(spark, n_negative, n_positive):
    return spark.range(n_negative + n_positive).selectExpr(
        "id * 3 AS line_no", f"int(id >= {n_negative}) AS sentiment"
    )


def counts(examples_df, split_col):
    return Counter(map(tuple, examples_df.select("sentiment", split_col).collect()))


def test_positions_match_window_functions_when_groups_span_partitions(
    spark, many_partitions
):
    df = spark.range(3000).selectExpr(
        "id", "IF(id % 3 = 0, nullif(id % 40, 6), -1) AS part", "id % 5 AS score"
    )
    order_by = [desc("score"), "id"]
    window = Window.partitionBy("part")
    expected_df = df.select(
        "*", row_number().over(window.orderBy(*order_by)) - 1, F.count("*").over(window)
    )
    assert collect_sorted_rows(
        with_position(df, order_by, ["part"])
    ) == collect_sorted_rows(expected_df)
    assert with_position(df.limit(0), order_by).isEmpty()


def test_skewed_group_with_tied_scores_is_spread_across_partitions(
    spark, many_partitions
):
    df = spark.range(8000).selectExpr("id", "'hot' AS part", "0.5 AS score")
    partition_sizes = (
        with_position(df, ["score", "id"], ["part"])
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_sizes) < 2000


def test_stratified_holdout_allocates_rows_by_largest_remainder(spark):
    examples_df = labels(spark, 76, 11)
    assert counts(examples_df, splits.stratified_holdout(examples_df)) == {
        (0, True): 16,
        (0, False): 60,
        (1, True): 2,
        (1, False): 9,
    }


@pytest.mark.parametrize(
    ("n", "ratio", "held_out"),
    [(25, 0.1, 2), (35, 0.1, 4), (4, 0.1, 0), (9, 0.0, 0), (0, 0.1, 0)],
)
def test_random_holdout_size_rounds_half_to_even(spark, n, ratio, held_out):
    examples_df = labels(spark, n, 0)
    assert (
        counts(examples_df, splits.random_holdout(examples_df, ratio))[0, True]
        == held_out
    )


@pytest.mark.parametrize(
    ("n_negative", "n_positive", "n_folds"),
    [(76, 11, 5), (3, 1, 5), (0, 9, 2), (8, 8, 3)],
)
def test_folds_are_balanced_overall_and_by_class(
    spark, n_negative, n_positive, n_folds
):
    examples_df = labels(spark, n_negative, n_positive)
    fold_counts = counts(examples_df, splits.stratified_folds(examples_df, n_folds))
    sizes = np.array(
        [
            [fold_counts[label, fold] for fold in range(1, n_folds + 1)]
            for label in (0, 1)
        ]
    )
    assert sizes.sum() == n_negative + n_positive
    assert np.ptp(sizes, axis=1).max() <= 1 and np.ptp(sizes.sum(axis=0)) <= 1


def test_fold_boundaries_stay_exact_when_computed_in_multiple_passes(spark):
    examples_df = labels(spark, 900_001, 100_002)
    fold_sizes_df = examples_df.groupBy(
        "sentiment", splits.stratified_folds(examples_df, 3)
    ).count()
    assert [count for *_, count in collect_sorted_rows(fold_sizes_df)] == [
        300_001,
        300_000,
        300_000,
        33_334,
        33_334,
        33_334,
    ]


@pytest.mark.parametrize(
    "split", [splits.stratified_holdout, splits.random_holdout, splits.stratified_folds]
)
def test_split_depends_on_seed_but_not_row_order_or_partitioning(spark, split):
    examples_df = labels(spark, 1500, 500)

    def collect_assignments(df, **options):
        return collect_column(
            df.withColumn("part", split(df, **options)), "line_no", "part"
        )

    baseline = collect_assignments(examples_df)
    assert np.array_equal(
        baseline,
        collect_assignments(examples_df.orderBy(desc("line_no")).repartition(3)),
    )
    assert not np.array_equal(baseline, collect_assignments(examples_df, seed=7))
    assert abs(np.corrcoef(baseline, np.arange(2000))[0, 1]) < 0.1


def test_random_holdout_ignores_labels(spark):
    examples_df = labels(spark, 150, 50)
    flipped_df = examples_df.withColumn("sentiment", 1 - col("sentiment"))
    original_split, flipped_split = (
        collect_sorted_rows(df.select("line_no", splits.random_holdout(df)))
        for df in (examples_df, flipped_df)
    )
    assert original_split == flipped_split


def test_split_queries_assign_each_example_exactly_once(spark, awkward_dir):
    examples = query_rows(
        awkward_dir,
        "SELECT line_no, sentiment FROM labeled_reviews WHERE sentiment IN (0, 1) ORDER BY 1",
    )
    n = len(examples)
    for query, split_value, expected_size in (
        (corpus.stratified_holdout, "valid", -(-n // 5)),
        (corpus.random_holdout, "valid", round(n / 10)),
        (corpus.stratified_folds, 5, n // 5),
    ):
        rows = collect_sorted_rows(query(spark, awkward_dir))
        assert [row[:2] for row in rows] == examples
        assert sum(row[2] == split_value for row in rows) == expected_size


def test_rejects_invalid_sizes(spark):
    examples_df = labels(spark, 5, 5)
    for func, invalid_size in (
        (splits.stratified_folds, 1),
        (splits.random_holdout, 1.0),
        (take_first_rows, -1),
    ):
        with pytest.raises(SettingsError):
            func(examples_df, invalid_size)
