"""Group rare spelling variants under their common forms using finite-state composition.

Two words are neighbors (a near pair) if they differ by one code point insertion, deletion or substitution. Pairs are
found by composing the vocabulary's minimal acceptor with a one-edit transducer and the same acceptor. No task holds the
full acceptor. The vocabulary is split into partitions, each an initial state, so that every near pair shares one:

* Each initial partition contains the words of length n and n + 1, for some n.
* A single edit leaves either the first or the second half of a word unchanged. An oversized partition is therefore split
  twice, once by each half, and the common half is stripped in each new partition. This repeats until all partitions are
  small, even if a third of the vocabulary shares a long prefix or suffix.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

from textvane.errors import SettingsError
from textvane.execution import Scratch, broadcast_if_small, checkpoint_to_parquet
from textvane.llm.automata import build_minimal_acceptor, find_one_edit_pairs
from textvane.llm.batches import group_start_mask, rebatch_by_group

LETTER_RUN_PATTERN = r"[A-Za-zÀ-ÿ]+"
MAX_PARTITION_WORDS = 2**13

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Partitions with longer cores are split like oversized partitions, which bounds the depth of the automata.
_MAX_CORE_LENGTH = 64
# Per partition, ``span`` is the shorter word length; ``head`` and ``tail`` are the common prefix and suffix lengths.
_CORE_LENGTH_SQL = "span - head - tail"
_PARTITION_KEY_SQL = (
    "unhex(md5(concat_ws(':', span, head, left(word, head), right(word, tail))))"
)
_SPLIT_CORE_SQL = f"""inline(array(
    struct(head + int(({_CORE_LENGTH_SQL}) div 2) AS head, tail),
    struct(head, span - head - int(({_CORE_LENGTH_SQL}) div 2) AS tail)))"""


def extract_letter_runs(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every run of Latin-1 letters in each full text, lowercasing only A-Z.

    Null or empty texts produce no rows, and input rows are not deduplicated. No other columns are read.
    """
    tokens = docs.select(
        "doc_id",
        explode(regexp_extract_all("text", lit(LETTER_RUN_PATTERN), 0)).alias("word"),
    )
    is_ascii = octet_length("word") == length("word")
    lowercased = when(is_ascii, lower("word")).otherwise(
        translate("word", _UPPER_CASE, _UPPER_CASE.lower())
    )
    return tokens.withColumn("word", lowercased)


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    min_ratio: float = 5,
    max_part_words: int = MAX_PARTITION_WORDS,
) -> DataFrame:
    """Group spelling variants, returning one row per ``word`` that meets ``min_length`` and ``min_count``, if any.

    ``n`` is the word's count and ``n_near`` its number of neighbors. ``form`` is its most frequent neighbor, with ties
    broken by ascending code point order, and ``form_n`` is that neighbor's count. Both are null unless ``form_n`` is at
    least ``min_ratio`` times ``n``. ``root`` is the word reached by following ``form`` transitively. Null words are
    ignored, there is no maximum word length, and no other columns are read.
    """
    if not min_ratio > 1:
        raise SettingsError(
            "a form must be commoner than its variants, or forms could run in a circle"
        )
    with Scratch(occurrences.sparkSession, "spelling") as scratch:
        counts = (
            occurrences.filter(length("word") >= min_length)
            .groupBy("word")
            .agg(count("*").alias("n"))
        )
        words = scratch.pin(counts.filter(col("n") >= min_count))
        symmetric_pairs_sql = "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, other, other_n)"
        neighbors = find_near_pairs(words, scratch, max_part_words).selectExpr(
            symmetric_pairs_sql
        )
        top_neighbor = expr(
            "min(IF(other IS NULL, NULL, struct(-other_n AS rarity, other AS form, other_n AS form_n)))"
        )
        summary = neighbors.unionByName(words, allowMissingColumns=True).groupBy(
            "word", "n"
        )
        summary = summary.agg(
            count("other").alias("n_near"), top_neighbor.alias("best")
        )
        summary = summary.withColumn(
            "best", when(col("best.form_n") >= min_ratio * col("n"), col("best"))
        )
        forms = scratch.pin(
            summary.select("word", "n", "n_near", "best.form", "best.form_n")
        )
        return checkpoint_to_parquet(
            _propagate_roots(forms, scratch).select(
                "word", "form", "root", "n", "n_near", "form_n"
            )
        )


def find_near_pairs(
    words: DataFrame, scratch: Scratch, max_part_words: int = MAX_PARTITION_WORDS
) -> DataFrame:
    """Return one (word, n, other, other_n) row per pair at edit distance 1, given distinct (word, n) rows."""

    def find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pairs
            for batch in rebatch_by_group(batches, ["part"])
            for pairs in _find_pairs_in_partitions(batch)
        )

    partitioned_df = (
        _parts(words, scratch, max_part_words)
        .repartition("part")
        .sortWithinPartitions("part", "core")
    )
    return partitioned_df.mapInArrow(
        find_pairs, "word string, n long, other string, other_n long"
    )


def _parts(words: DataFrame, scratch: Scratch, max_words: int) -> DataFrame:
    """Return one row per word and partition, where ``core`` is the word without the common prefix and suffix."""
    pending_df = words.selectExpr(
        "word",
        "n",
        "explode(array(length(word), length(word) - 1)) AS span",
        "0 head",
        "0 tail",
    )
    core_length = F.max(expr(_CORE_LENGTH_SQL))
    finalized_dfs = []
    is_oversized = (
        count("*") > when(core_length > _MAX_CORE_LENGTH, 1).otherwise(max_words)
    ) & (core_length > 1)
    while True:
        pending_df = pending_df.withColumn("part", expr(_PARTITION_KEY_SQL))
        oversized_df = broadcast_if_small(
            pending_df.groupBy("part")
            .agg(is_oversized.alias("large"))
            .filter("large")
            .drop("large")
        )
        finalized_dfs.append(pending_df.join(oversized_df, "part", "left_anti"))
        if oversized_df.isEmpty():
            break
        pending_df = scratch.pin(
            pending_df.join(oversized_df, "part", "left_semi").selectExpr(
                "word", "n", "span", _SPLIT_CORE_SQL
            )
        )
    core_sql = "substring(word, head + 1, length(word) - head - tail) AS core"
    assigned_df = reduce(DataFrame.unionByName, finalized_dfs)
    return assigned_df.selectExpr(
        "part",
        "word",
        "n",
        core_sql,
        "length(word) = span AS is_shorter",
        "tail > 0 AS has_tail",
    )


def _find_pairs_in_partitions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    start_mask = group_start_mask(batch, ["part"])
    is_non_singleton = ~(start_mask & np.append(start_mask[1:], True))
    if not is_non_singleton.any():
        return
    batch, start_mask = batch.filter(is_non_singleton), start_mask[is_non_singleton]
    offsets = np.flatnonzero(start_mask)
    is_shorter = batch["is_shorter"].to_numpy(False)
    has_suffix = batch["has_tail"].to_numpy(False)
    for partition_ids, left, right, is_append in find_one_edit_pairs(
        build_minimal_acceptor(batch["core"].to_pylist(), start_mask)
    ):
        left, right = offsets[partition_ids] + left, offsets[partition_ids] + right
        # Avoid duplicates: two longer words are paired at the next span, and words sharing a first half in its partition.
        should_emit = is_shorter[left] & ~(is_append & has_suffix[left])
        columns = [
            batch[name].take(side[should_emit])
            for side in (left, right)
            for name in ("word", "n")
        ]
        yield pa.record_batch(columns, ["word", "n", "other", "other_n"])


def _propagate_roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """Propagate roots from forms to variants. Counts shrink by at least the ratio per level, so there are few levels.

    Traversing top-down avoids join skew: each key matches only a word's direct neighbors, regardless of group size.
    """
    levels = [forms.filter("form IS NULL").withColumn("root", col("word"))]
    variants = forms.filter("form IS NOT NULL")
    n_remaining = variants.count()
    while n_remaining:
        levels.append(
            scratch.pin(
                variants.join(levels[-1].selectExpr("word AS form", "root"), "form")
            )
        )
        n_remaining -= levels[-1].count()
    return reduce(DataFrame.unionByName, levels)
