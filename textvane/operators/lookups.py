"""Skew-aware joins between a large DataFrame and a lookup table of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

MAX_HOT_KEYS = 100_000
_MIN_HOT_KEY_ROWS = 64


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    frequency_col: str,
    total_frequency: int | None = None,
    how: str = "inner",
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Run an ``inner`` or ``left`` join to a lookup table with unique keys. Both inputs are read twice, so persist them.

    The lookup table's ``frequency_col`` estimates how many rows match each key, and ``total_frequency`` must be at
    least its sum. A hot key must account for more than ``1 / max_hot_keys`` of that total, so there are at most
    ``max_hot_keys`` of them. Hot keys use a broadcast join, and only rows with other keys are shuffled.
    """
    if total_frequency is None:
        total_frequency = lookup_df.agg(F.sum(frequency_col)).first()[0] or 0
    join_keys = list(join_keys)
    is_hot = col(frequency_col) > max(
        _MIN_HOT_KEY_ROWS, total_frequency // max_hot_keys
    )
    hot_lookup_df = lookup_df.filter(is_hot)
    remaining_df = df.join(
        broadcast(hot_lookup_df.select(*join_keys)), join_keys, "left_anti"
    )
    return df.join(broadcast(hot_lookup_df), join_keys).unionByName(
        remaining_df.join(lookup_df.filter(~is_hot).hint("merge"), join_keys, how)
    )
