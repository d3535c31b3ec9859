"""Batching and padding of encoded reviews for a neural model.

Only line numbers are sorted; the token ids are joined to their positions afterwards. The encoded rows are therefore
read twice and should be stored in a columnar format.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence

from textvane.errors import SettingsError
from textvane.operators.ordering import with_position
from textvane.operators.splits import DEFAULT_SEED, shuffle_key


def build_training_batches(
    encoded: DataFrame,
    epochs: int = 2,
    batch_size: int = 16,
    seed: int = DEFAULT_SEED,
    pad_id: int = 0,
) -> DataFrame:
    """Build batches like :func:`build_scoring_batches`, with every row once per ``epoch``, reshuffled each epoch."""
    if epochs < 1:
        raise SettingsError(f"there must be at least one epoch, not {epochs}")
    epoch_rows = encoded.select(
        explode(sequence(lit(1), lit(epochs))).alias("epoch"), "line_no"
    )
    epoch_rows = epoch_rows.withColumn("_key", shuffle_key(seed, col("epoch")))
    positions = with_position(epoch_rows, ["_key", "line_no"], ["epoch"])
    return _build_padded_batches(encoded, positions, ["epoch"], batch_size, pad_id)


def build_scoring_batches(
    encoded: DataFrame, batch_size: int = 32, pad_id: int = 0
) -> DataFrame:
    """Batch the rows in line order, adding zero-based ``batch_no`` and ``slot``. A partial final batch is kept.

    ``input_ids`` is padded to the longest sequence in its batch, and ``attention_mask`` marks the non-padding tokens.
    """
    return _build_padded_batches(
        encoded,
        with_position(encoded.select("line_no"), ["line_no"]),
        [],
        batch_size,
        pad_id,
    )


def _build_padded_batches(
    encoded: DataFrame,
    places: DataFrame,
    group_cols: Sequence[str],
    batch_size: int,
    pad_id: int,
) -> DataFrame:
    if batch_size < 1:
        raise SettingsError(f"a batch must hold at least one row, not {batch_size}")
    batch_cols = expr(f"position div {batch_size} AS batch_no"), expr(
        f"int(position % {batch_size}) AS slot"
    )
    batched = encoded.join(places, "line_no").select(
        *group_cols, *encoded.columns, *batch_cols
    )
    # The window reuses this range partitioning, which also leaves the rows in batch order for writing.
    batch_keys = [*group_cols, "batch_no"]
    sorted_df = batched.repartitionByRange(*batch_keys).sortWithinPartitions(
        *batch_keys, "slot"
    )
    pad_length = F.max("n_tokens").over(Window.partitionBy(*batch_keys)) - col(
        "n_tokens"
    )
    padded_cols = {
        "input_ids": expr(f"concat(input_ids, array_repeat({pad_id}, _padding))"),
        "attention_mask": expr(
            "concat(array_repeat(1, n_tokens), array_repeat(0, _padding))"
        ),
    }
    return (
        sorted_df.withColumn("_padding", pad_length)
        .withColumns(padded_cols)
        .drop("_padding")
    )
