"""Save and load fitted features as a Parquet table with JSON metadata."""

import json
from dataclasses import astuple

from pyspark.sql import SparkSession

from textvane.execution import create_small_df
from textvane.functions.arrays import to_matrix
from textvane.functions.ngrams import NgramRange
from textvane.operators.dense_features import DENSE, DenseFeatures
from textvane.operators.linear import Features
from textvane.operators.term_features import MAX_SPACE_TERMS
from textvane.operators.term_tables import TermTable
from textvane.sources.filesystem import Location


def save_features(spark: SparkSession, features: Features, folder: str) -> None:
    """Write features to a new folder: the vocabulary for term features, or one row per dimension for dense ones."""
    metadata = {"weighting": features.weighting}
    if features.weighting == DENSE:
        rows = zip(
            range(features.size),
            features.origin.tolist(),
            features.axes.tolist(),
            strict=True,
        )
        table = create_small_df(
            spark, rows, "dimension int, origin double, axes array<double>"
        ).coalesce(1)
    else:
        metadata |= {
            "rules": [astuple(rule) for rule in features.rules],
            "joined": isinstance(features, TermTable),
        }
        table = features.table()
    table.write.parquet(f"{folder}/table")
    (Location(spark, folder) / "features.json").write_text(json.dumps(metadata))


def load_features(spark: SparkSession, folder: str) -> Features:
    """Load features from a folder. A vocabulary stays a table if it was saved as one or is too large to broadcast."""
    metadata = json.loads((Location(spark, folder) / "features.json").read_bytes())
    table = spark.read.parquet(f"{folder}/table")
    if metadata["weighting"] == DENSE:
        rows = table.toArrow().sort_by("dimension")
        return DenseFeatures(
            rows["origin"].to_numpy(), to_matrix(rows["axes"], len(rows))
        )
    terms = TermTable(
        [NgramRange(*rule) for rule in metadata["rules"]], metadata["weighting"], table
    )
    return (
        terms if metadata["joined"] or terms.size > MAX_SPACE_TERMS else terms.shared()
    )
