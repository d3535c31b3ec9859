"""Schema normalisation, data quality profiling and label validation for review tables.

A review table has ``line_no`` (any unique, sortable value that gives the input order), ``id``,
``sentiment`` and ``review``. An *example* is a review whose sentiment is 0 or 1.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from textvane.errors import SettingsError
from textvane.functions.scores import is_binary_label
from textvane.functions.text import clean_text, unquote

LABELED = "labeled"
TEST = "test"
UNLABELED = "unlabeled"
REQUIRED_COLUMNS = {
    LABELED: ("review", "sentiment"),
    TEST: ("id", "review"),
    UNLABELED: ("review",),
}


@dataclass(frozen=True)
class Corpus:
    """A job's review tables, by split. Only the labeled split is required."""

    labeled: DataFrame
    test: DataFrame | None = None
    unlabeled: DataFrame | None = None

    def parts(self) -> dict[str, DataFrame]:
        """Return the available splits, keyed by name."""
        splits = {LABELED: self.labeled, TEST: self.test, UNLABELED: self.unlabeled}
        return {split: df for split, df in splits.items() if df is not None}

    def stacked(self) -> DataFrame:
        """Union all splits, with the split name in the ``corpus`` column."""
        tagged_dfs = (
            df.select(lit(split).alias("corpus"), "*")
            for split, df in self.parts().items()
        )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
        )

    def head(
        self,
        labeled: int | None = None,
        test: int | None = None,
        unlabeled: int | None = None,
    ) -> "Corpus":
        """Return the first rows of each split, for a trial run. A limit of 0 or None keeps the whole split."""
        limits = {LABELED: labeled, TEST: test, UNLABELED: unlabeled}
        return Corpus(
            **{
                split: take_first_rows(df, limits[split])
                for split, df in self.parts().items()
            }
        )


def take_first_rows(reviews: DataFrame, limit: int | None) -> DataFrame:
    """Return the first ``limit`` rows ordered by ``line_no``, or all rows if ``limit`` is 0 or None."""
    if limit is not None and limit < 0:
        raise SettingsError(f"a row limit cannot be negative: {limit}")
    return reviews.orderBy("line_no").limit(limit) if limit else reviews


def conform_reviews(raw_df: DataFrame) -> DataFrame:
    """Conform a table to the review schema: unquote text, fill null reviews with "" and missing columns with null."""
    optional_cols = {
        name: col(name) if name in raw_df.columns else lit(None)
        for name in ("id", "sentiment")
    }
    label = optional_cols["sentiment"].try_cast("int")
    if dict(raw_df.dtypes).get("sentiment", "int") != "int":
        # A fractional label must not be truncated into a valid one.
        numeric_label = optional_cols["sentiment"].try_cast("double")
        label = when(
            numeric_label == numeric_label.try_cast("int"),
            numeric_label.try_cast("int"),
        )
    return raw_df.select(
        "line_no",
        unquote(optional_cols["id"].cast("string")).alias("id"),
        label.alias("sentiment"),
        coalesce(unquote(col("review")), lit("")).alias("review"),
    )


def filter_valid_labels(labeled: DataFrame) -> DataFrame:
    """Return the rows whose label is 0 or 1."""
    return labeled.filter(is_binary_label(col("sentiment")))


def bad_labels(labeled: DataFrame) -> DataFrame:
    """Return the rows whose label is null or out of range."""
    return labeled.filter(~is_binary_label(col("sentiment")))


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Replace ``review`` with ``clean``, the normalised text used for all feature extraction."""
    return reviews.withColumn("clean", clean_text(col("review"))).drop("review")


def profile_corpus(corpus: Corpus) -> DataFrame:
    """Return one row per split with counts of labels, missing and duplicate ids, and empty reviews."""
    return reduce(
        DataFrame.unionByName,
        (_profile_table(df, split) for split, df in corpus.parts().items()),
    )


def _profile_table(reviews: DataFrame, split: str) -> DataFrame:
    is_labeled_sql = str(split == LABELED)
    counts_by_id = reviews.groupBy(expr("nullif(id, '') AS id")).agg(
        expr("count(*) AS n"),
        expr(f"count_if({is_labeled_sql} AND sentiment = 1) AS positive"),
        expr(f"count_if({is_labeled_sql} AND sentiment = 0) AS negative"),
        expr("count_if(review = '') AS empty"),
    )
    return counts_by_id.selectExpr(
        f"'{split}' AS corpus",
        "sum(n) AS n_rows",
        "sum(positive) AS n_positive",
        "sum(negative) AS n_negative",
        f"sum(IF({is_labeled_sql}, n - positive - negative, 0)) AS n_bad_labels",
        "sum(IF(id IS NULL, n, 0)) AS n_missing_ids",
        "count_if(id IS NOT NULL AND n > 1) AS n_repeated_ids",
        "max(IF(id IS NULL, 0, n)) AS max_id_rows",
        "sum(empty) AS n_empty_reviews",
    ).fillna(0)
