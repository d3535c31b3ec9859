"""Exact row numbers and running totals, without moving a whole table or group into a single partition."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from textvane.execution import broadcast_if_small, checkpoint_to_parquet


def with_position(
    rows: DataFrame, order: Sequence[Column | str], groups: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the zero-based row number within each group, and ``group_size``.

    A window would sort each group in a single task. Instead, one range-partitioned sort spreads even a huge group
    over many partitions, rows are numbered within each partition, and only per-partition row counts go through a
    window. ``order`` should uniquely identify the rows within a group.
    """
    group_key = struct(*groups) if groups else lit(0)
    numbered_df = checkpoint_to_parquet(
        rows.orderBy(*groups, *order).withColumns(
            {
                "_group": group_key,
                "_range": spark_partition_id(),
                "_row": monotonically_increasing_id(),
            }
        )
    )
    partition_stats_df = numbered_df.groupBy("_group", "_range").agg(
        F.min("_row").alias("first"), count("*").alias("length")
    )
    group_window = Window.partitionBy("_group")
    rows_before = F.sum("length").over(group_window.orderBy("_range")) - col("length")
    offsets_df = partition_stats_df.select(
        "_group",
        "_range",
        (rows_before - col("first")).alias("_shift"),
        F.sum("length").over(group_window).alias("group_size"),
    )
    return numbered_df.join(
        broadcast_if_small(offsets_df), ["_group", "_range"]
    ).select(
        *rows.columns, (col("_row") + col("_shift")).alias("position"), "group_size"
    )


def with_running_totals(
    rows: DataFrame,
    aggregations: Mapping[str, Callable[[str], Column]],
    position_col: str,
    groups: Sequence[str],
    block_size: int = 2**16,
) -> DataFrame:
    """Replace each column in ``aggregations`` with its running aggregate, such as a sum or maximum, within each group.

    ``position_col`` must hold non-negative integers that are unique within a group. Windows are partitioned into blocks
    of positions, each seeded with an extra row that carries the totals of the preceding blocks. The input is read twice.
    """
    blocks_df = rows.withColumn("_block", expr(f"{position_col} div {block_size}"))
    block_totals_df = blocks_df.groupBy(*groups, "_block").agg(
        *(agg(name).alias(name) for name, agg in aggregations.items())
    )
    preceding_window = (
        Window.partitionBy(*groups)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = block_totals_df.withColumns(
        {name: agg(name).over(preceding_window) for name, agg in aggregations.items()}
    )
    running_window = (
        Window.partitionBy(*groups, "_block")
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_df = blocks_df.unionByName(carry_df, allowMissingColumns=True).withColumns(
        {name: agg(name).over(running_window) for name, agg in aggregations.items()}
    )
    return running_df.filter(col(position_col).isNotNull()).drop("_block")
