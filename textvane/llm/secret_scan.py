"""Detect and redact credentials, using corpus-wide ownership counts to distinguish them from copied examples.

Regex detectors extract candidates, and only a hash of each value is stored. Distinct repositories and owners are then
counted per hash across the corpus: a value shared by many owners is classified as an example, and a high-entropy value
with few owners as a credential. Only built-in Spark functions are used.
"""

import codecs
import string
from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    encode,
    expr,
    get,
    inline,
    lit,
    log2,
    posexplode,
    regexp_extract_all,
    replace,
    right,
    sha2,
    size,
    split,
    struct,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

from textvane.execution import checkpoint_to_parquet
from textvane.llm.documents import split_by_ids

CREDENTIAL = "credential"
EXAMPLE = "example"
WEAK = "weak"


class Detector(NamedTuple):
    """A regex whose capture ``group`` contains the secret. The group must end where the match ends.

    Values shorter than ``min_length`` are dropped. Matches from base detectors are always reported; other matches are
    reported only when classified as credentials.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    base: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        base=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}", base=True),
    Detector("hex", r"[0-9a-f]{24,}", base=True),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s++([A-Za-z0-9+/=\r\n]*[A-Za-z0-9+/=])",
        1,
        32,
    ),
    Detector("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", 1, 8),
    Detector("bearer", r"Bearer ([A-Za-z0-9+/_.=~-]+)", 1, 16),
    Detector("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"),
    # A long token containing a digit and an uppercase letter, which is the format of most vendor API keys.
    Detector(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{24})(?=[\w+-]*?\d)(?=[\w+-]*?[A-Z])[\w+-]++={0,2}",
    ),
)
BASE_KINDS = tuple(detector.kind for detector in DETECTORS if detector.base)

_VISIBLE_ASCII = string.ascii_letters + string.digits + string.punctuation
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|your[_-]|redacted|x{6}|1234567"
)
# Labels that directly precede a checksum or revision ID, which entropy alone cannot distinguish from a key.
_CHECKSUM_LABEL_PATTERN = r"(?i)\b(commits?|revision|blob|tree|checksum|digest|etag|md5(sum)?|sha-?\d*(sum)?)( hash| id)?\W+\z"


@dataclass(frozen=True)
class OwnershipConfig:
    """Settings for attributing and classifying matches. ``owner`` and ``repository`` are SQL expressions over the documents.

    A value is an example if it occurs across at least ``example_owners`` owners and ``example_repositories``
    repositories. Otherwise, it is a credential if it has letters and digits, no placeholder word, and at least
    ``min_entropy`` bits per character. It is weak if it fails those checks or is labeled as a checksum or commit.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5
    min_entropy: float = 2.5


def scan_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    whole_matches: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the detected secret ``spans`` for every row of ``docs``.

    Each span has kind, start and end (code point offsets of the value, end exclusive), verdict, n_repositories and
    n_owners. Spans are sorted by start, then by :data:`DETECTORS` order, and different kinds may overlap. Null or empty
    texts have no spans. Null counts as a single owner or repository. Duplicate rows are counted once, but each gets an
    output row. Texts are never truncated, only the referenced columns are read, and empty input returns no rows.

    With ``whole_matches``, base detector spans cover the full regex match, so an assignment span starts at its name.
    """
    scanned_df = _run_detectors(docs, ownership)
    spans = _build_spans(scanned_df, ownership)
    if whole_matches:
        spans = spans.withColumn("start", col("start") - col("lead"))
    fields = "start", "rank", "end", "kind", "verdict", "n_repositories", "n_owners"
    sorted_spans = transform(
        array_sort(collect_list(struct(*fields))), lambda span: span.dropFields("rank")
    )
    spans_by_key = spans.groupBy("key").agg(sorted_spans.alias("spans"))
    joined_df = scanned_df.select("key").join(spans_by_key, "key", "left")
    return joined_df.select("key.doc_id", coalesce("spans", array()).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    length_column: str | None = None,
    verdicts: Collection[str] = (CREDENTIAL,),
) -> DataFrame:
    """Return all rows and columns of ``docs``, redacting the :func:`scan_secrets` spans with a verdict in ``verdicts``.

    By default, copied examples and ordinary code that only resembles a secret assignment are preserved. Each span is
    replaced with its verdict, e.g. ``[CREDENTIAL]``; overlapping spans are merged and use the first verdict.
    ``length_column`` is updated for redacted texts. Other rows, including null texts, are unchanged and not shuffled.
    """
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = _build_spans(_run_detectors(docs, ownership), ownership).filter(
        col("verdict").isin(*verdicts)
    )
    spans = spans.withColumn(
        "covered", coalesce(F.max("end").over(preceding_window), lit(0))
    )
    redaction = when(
        col("start") >= col("covered"), struct("covered", "start", "verdict")
    )
    redactions = spans.groupBy("key").agg(
        array_sort(collect_list(redaction)).alias("cuts"), F.max("end").alias("rest")
    )
    candidate_df, unaffected_df = split_by_ids(
        docs, (redactions := checkpoint_to_parquet(redactions)).select("key.doc_id")
    )
    joined_df = candidate_df.select(_row_key(), struct("*").alias("row")).join(
        redactions, "key", "left"
    )
    # UTF-32 is fixed-width, so each slice costs O(slice length) instead of a scan from the start of the text.
    joined_df = joined_df.withColumn(
        "wide", when(col("cuts").isNotNull(), encode("row.text", "UTF-32"))
    )

    def slice_text(start: Column, end: Column) -> Column:
        utf32_bytes = col("wide").substr(
            (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
        )
        return decode(concat(lit(codecs.BOM_UTF32_BE), utf32_bytes), "UTF-32")

    def redact_segment(span: Column) -> Column:
        return concat(
            slice_text(span["covered"], span["start"]),
            lit("["),
            upper(span["verdict"]),
            lit("]"),
        )

    redacted = concat(
        array_join(transform("cuts", redact_segment), ""),
        slice_text(col("rest"), F.length("wide") / 4),
    )
    row = col("row").withField("text", coalesce("redacted", "row.text"))
    if length_column:
        length = F.length("redacted").cast(docs.schema[length_column].dataType)
        row = row.withField(length_column, coalesce(length, col("row")[length_column]))
    return unaffected_df.union(
        joined_df.select("row", redacted.alias("redacted"))
        .select(row.alias("row"))
        .select("row.*")
    )


def _row_key() -> Column:
    """Build a join key that distinguishes rows whose spans may differ, even when IDs are null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def _run_detectors(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Run all detectors in a single pass and checkpoint the match metadata, without storing text or secret values."""
    attribution = struct(
        expr(ownership.owner).alias("owner"),
        expr(ownership.repository).alias("repository"),
    )
    texts = docs.select(
        _row_key(), attribution.alias("holder"), coalesce("text", lit("")).alias("text")
    )
    matches = [
        _extract_matches(rank, detector, ownership)
        for rank, detector in enumerate(DETECTORS)
    ]
    return checkpoint_to_parquet(
        texts.select("key", "holder", concat(*matches).alias("matches"))
    )


def _extract_matches(
    rank: int, detector: Detector, ownership: OwnershipConfig
) -> Column:
    """Extract a detector's matches in text order. ``advance`` is the distance between consecutive match ends."""
    pattern = lit(detector.pattern)
    segments = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("whole"),
        regexp_extract_all("text", pattern, detector.group).alias("value"),
    )

    def build_match_struct(segment: Column) -> Column:
        return struct(
            lit(rank).alias("rank"),
            (F.length(segment["gap"]) + F.length(segment["whole"])).alias("advance"),
            F.length(segment["value"]).alias("length"),
            (
                F.length(segment["whole"]) - F.length(segment["value"])
                if detector.base
                else lit(0)
            ).alias("lead"),
            (F.length(segment["value"]) >= detector.min_length).alias("valid"),
            unhex(sha2(segment["value"], 256)).alias("digest"),
            _is_likely_secret(segment["value"], ownership.min_entropy).alias("live"),
            right(segment["gap"], lit(32))
            .rlike(_CHECKSUM_LABEL_PATTERN)
            .alias("is_checksum"),
        )

    matches = transform(
        F.filter(segments, lambda segment: segment["whole"].isNotNull()),
        build_match_struct,
    )
    return when(col("text").rlike(detector.pattern), matches).otherwise(array())


def _is_likely_secret(value: Column, min_entropy: float) -> Column:
    def accumulate_entropy(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(replace(value, character)) / F.length(value)
        return acc - when(probability > 0, probability * log2(probability)).otherwise(
            0.0
        )

    entropy = aggregate(split(lit(_VISIBLE_ASCII), ""), lit(0.0), accumulate_entropy)
    return (
        value.rlike("[0-9]")
        & value.rlike("[A-Za-z]")
        & ~value.rlike(_PLACEHOLDER_PATTERN)
        & (entropy >= min_entropy)
    )


def _compute_verdicts(scanned_df: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Compute ownership counts and a verdict per hash. Partial aggregation before each shuffle avoids hot keys."""
    occurrences = scanned_df.select("holder.*", inline("matches")).filter("valid")
    per_owner = (
        occurrences.select("digest", "live", "owner", "repository")
        .distinct()
        .groupBy("digest", "live", "owner")
    )
    counts = per_owner.count().groupBy("digest", "live")
    counts = counts.agg(
        F.sum("count").alias("n_repositories"), count("*").alias("n_owners")
    )
    has_many_owners = col("n_owners") >= ownership.example_owners
    is_example = has_many_owners & (
        col("n_repositories") >= ownership.example_repositories
    )
    verdict = when(is_example, EXAMPLE).when(col("live"), CREDENTIAL).otherwise(WEAK)
    # Checkpoint so that adaptive query execution can split skewed partitions in the join with the matches.
    return checkpoint_to_parquet(
        counts.select("digest", "n_repositories", "n_owners", verdict.alias("verdict"))
    )


def _build_spans(scanned_df: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Return one row per reported span. Duplicates of an earlier detector's span are kept only for base detectors."""
    deduped_df = (
        scanned_df.select("key", "matches")
        .filter(size("matches") > 0)
        .dropDuplicates(["key"])
    )
    matches = deduped_df.select(
        "key", posexplode("matches").alias("place", "match")
    ).select("key", "place", "match.*")
    end = F.sum("advance").over(Window.partitionBy("key", "rank").orderBy("place"))
    spans = (
        matches.withColumn("end", end)
        .filter("valid")
        .withColumn("start", col("end") - col("length"))
    )
    spans = spans.withColumns(
        {
            "kind": get(lit([detector.kind for detector in DETECTORS]), col("rank")),
            "new": col("rank")
            == F.min("rank").over(Window.partitionBy("key", "start", "end")),
        }
    )
    classified_df = spans.join(_compute_verdicts(scanned_df, ownership), "digest")
    classified_df = classified_df.withColumn(
        "verdict",
        expr(f"IF(is_checksum AND verdict = '{CREDENTIAL}', '{WEAK}', verdict)"),
    )
    return classified_df.filter(
        col("kind").isin(*BASE_KINDS) | (col("new") & (col("verdict") == CREDENTIAL))
    )
