"""Predefined ``(spark, data_dir)`` queries that run each corpus operator on a directory of tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from textvane.llm.graph_search import search_graph
from textvane.llm.licenses import fit_licenses, scan_licenses
from textvane.llm.mixing import Mixture, plan_mix
from textvane.llm.neighbour_graph import build_graph
from textvane.llm.packing import pack_documents
from textvane.llm.quality_rules import apply_quality_rules, fit_ngram_quality
from textvane.llm.quality_trees import fit_quality_trees, score_quality
from textvane.llm.secret_scan import BASE_KINDS, CREDENTIAL, EXAMPLE, scan_secrets
from textvane.llm.simhash import find_near_duplicate_groups
from textvane.llm.substring_dedup import remove_repeated_passages
from textvane.llm.top_k import search_top_k
from textvane.llm.toxicity import fit_toxicity, score_toxicity
from textvane.sources.tables import read_table, read_texts, table_path

SOURCE_MIXTURE = Mixture(weights=(5, 2, 1), budget=1.5, max_rate=2.0)
TOKENIZER_FILE = "word_bpe_49k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full documents table."""
    return read_texts(spark, table_path(data_dir, "documents"), "doc_id")


def held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the third of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (as ``label``) from the labels table, excluding held-out rows."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out())
        .select("doc_id", col(label_col).alias("label"))
    )


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack documents into 4,096-token sequences and add a checksum of each piece's ids; see :func:`pack_documents`."""
    pieces = pack_documents(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    piece_cols = (
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    return pieces.select(*piece_cols, "source", "copy", "ids")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of three-word shingles and the minimum id in its near-duplicate group.

    Groups are the connected components of fingerprints within a Hamming distance of 2.
    """
    groups = find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, using a model trained without the held-out labels."""
    model = fit_toxicity(
        read_table(spark, data_dir, "documents"),
        read_training_labels(spark, data_dir, "toxic"),
    )
    return _with_held_out_flag(score_toxicity(read_documents(spark, data_dir), model))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the fixed rules and the n-gram model."""
    model = fit_ngram_quality(
        read_table(spark, data_dir, "documents"),
        read_training_labels(spark, data_dir, "quality"),
    )
    return apply_quality_rules(read_documents(spark, data_dir), model)


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece in sequences that each match the corpus's source proportions."""
    return pack_with_checksums(read_documents(spark, data_dir)).drop("ids")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main licence family, all its families, and confirmed notices as ``paragraph:family``."""
    scanned = scan_licenses(
        read_documents(spark, data_dir),
        fit_licenses(read_table(spark, data_dir, "documents")),
    )
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    formatted_cols = {
        "licenses": array_join("licenses", ","),
        "notices": _format_struct_array(confirmed, "paragraph", "family"),
    }
    return scanned.withColumns(
        formatted_cols | {"n_unconfirmed": size("notices") - size(confirmed)}
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return each document's removed word count and a digest of its remaining text."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir), window=20)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its source's target for a mixture 1.5 times the corpus size."""
    mix_plan = plan_mix(read_documents(spark, data_dir), SOURCE_MIXTURE)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, using trees trained without the held-out labels."""
    trees = fit_quality_trees(
        read_table(spark, data_dir, "documents"),
        read_training_labels(spark, data_dir, "quality"),
    )
    return _with_held_out_flag(score_quality(read_documents(spark, data_dir), trees))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts by kind and by verdict.

    Each document is treated as a repository and its source as the owner. The span of an assignment includes its name.
    """

    def count_spans(field: str, value: str) -> Column:
        return size(F.filter("spans", lambda span: span[field] == value)).cast("long")

    base_spans = F.filter("spans", lambda span: span["kind"].isin(*BASE_KINDS))
    return scan_secrets(read_documents(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(count_spans("kind", kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(_format_struct_array(base_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_struct_array(col("spans"), "kind", "start", "end").alias("spans"),
        count_spans("verdict", CREDENTIAL).alias("n_credentials"),
        count_spans("verdict", EXAMPLE).alias("n_examples"),
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th vector, return the top 10 other vectors by inner product, quantized in steps of 1/1024."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_top_k(
        vectors, vectors.filter(col("vec_id") % 100 == 0), k=10, scale=1024
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, return the 5 nearest cosine neighbours found by graph search, with the sampled recall."""
    vectors = read_table(spark, data_dir, "embeddings")
    result = search_graph(
        build_graph(vectors), vectors.filter(col("vec_id") % 50 == 0), k=5
    )
    return result.hits.withColumn("sampled_recall", lit(result.recall))


def _with_held_out_flag(scored: DataFrame) -> DataFrame:
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def _format_struct_array(items: Column, *fields: str) -> Column:
    return array_join(
        transform(
            items, lambda item: concat_ws(":", *(item[field] for field in fields))
        ),
        ",",
    )
