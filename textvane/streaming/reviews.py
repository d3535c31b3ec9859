"""Jobs that score incoming reviews and incrementally update term and word counts."""

from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    lit,
    when,
)

from textvane.functions.ngrams import WORDS_1_2, NgramRange
from textvane.functions.scores import sum_in_order
from textvane.operators.corpus import (
    bad_labels,
    clean_reviews,
    conform_reviews,
    filter_valid_labels,
)
from textvane.operators.terms import count_words
from textvane.operators.vocabulary import class_ratio
from textvane.operators.weight_tables import StoredTermModels
from textvane.sources.growing_tables import UpsertTable
from textvane.sources.model_store import load_scorer
from textvane.sources.versions import resolve_current_path
from textvane.streaming.jobs import MicroBatchConfig, StreamJob

REVIEW_SCHEMA = "line_no long, id string, review string"
LABELED_SCHEMA = "line_no long, id string, sentiment int, review string"


def score_review_stream(
    spark: SparkSession,
    source_path: str,
    job_dir: str,
    models: StoredTermModels,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> StreamJob:
    """Append each review's ``p_<model>`` from every stored model, and their mean as ``sentiment``. Stateless."""
    model_names = list(models.weightings)
    schema = ", ".join(
        [
            "line_no long",
            "id string",
            *(f"p_{name} double" for name in model_names),
            "sentiment double",
        ]
    )

    def score_batch(reviews: DataFrame) -> DataFrame:
        score_cols = {f"p_{name}": col(name)["p"] for name in model_names}
        mean = sum_in_order(score / len(model_names) for score in score_cols.values())
        cleaned_df = clean_reviews(conform_reviews(_repartition_across_cores(reviews)))
        return models.score(cleaned_df).withColumns(score_cols | {"sentiment": mean})

    job = StreamJob(spark, job_dir, pace, schema)
    return job.write(job.read(source_path, REVIEW_SCHEMA), score_batch)


def score_with_latest_model(
    spark: SparkSession,
    source_path: str,
    job_dir: str,
    model: str,
    text_column: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> StreamJob:
    """Append each review's ``sentiment`` from the latest model saved at ``model``, along with its ``model_version``.

    Supports classifiers of any mode and MLlib pipelines. A retrained model is picked up without a restart by the
    first micro-batch after its save is committed. Existing rows are not rescored.
    """
    load_cached_scorer = lru_cache(maxsize=1)(
        partial(load_scorer, spark, text_column=text_column)
    )
    # Fail fast, before a checkpoint is created, if the model cannot be loaded.
    load_cached_scorer(resolve_current_path(spark, model))

    def score_batch(reviews: DataFrame) -> DataFrame:
        version_path = resolve_current_path(spark, model)
        scores = load_cached_scorer(version_path).score(
            conform_reviews(_repartition_across_cores(reviews)).drop("sentiment")
        )
        model_version = version_path.rstrip("/").rpartition("/")[2]
        return scores.withColumns(
            {"sentiment": col("p"), "model_version": lit(model_version)}
        )

    job = StreamJob(
        spark,
        job_dir,
        pace,
        "line_no long, id string, sentiment double, model_version string",
    )
    return job.write(job.read(source_path, REVIEW_SCHEMA), score_batch)


def track_class_ratios(
    spark: SparkSession,
    source_path: str,
    job_dir: str,
    ngram_range: NgramRange = WORDS_1_2,
    min_df: int = 2,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> StreamJob:
    """Upsert ``df_pos``, ``df_neg`` and the class ``ratio`` for every term found in at least ``min_df`` documents.

    Counts for rarer terms stay in Spark's state store, and each micro-batch writes only the terms it updated. Rows
    with an invalid label are quarantined.
    """
    job = StreamJob(
        spark,
        job_dir,
        pace,
        "term string, df_pos long, df_neg long, ratio double",
        keys=("term",),
    )
    labeled_df = job.read(source_path, LABELED_SCHEMA)
    terms = clean_reviews(
        _repartition_across_cores(filter_valid_labels(labeled_df))
    ).select(
        "sentiment",
        explode(array_distinct(ngram_range.terms(col("clean")))).alias("term"),
    )
    counts = terms.groupBy("term").agg(
        expr("sum(sentiment) AS df_pos"), expr("sum(1 - sentiment) AS df_neg")
    )
    ratios = counts.filter(f"df_pos + df_neg >= {min_df}").withColumn(
        "ratio", expr(class_ratio("df_pos", "df_neg"))
    )
    return job.write(ratios).set_aside(bad_labels(labeled_df))


class WordCountTable:
    """Cumulative word counts across all batches, used to determine the word vector vocabulary.

    A word is ``in_vocabulary`` once it reaches ``min_count`` occurrences; ``entered_with`` records in which batch.
    """

    SCHEMA = "word string, occurrences long, in_vocabulary boolean, entered_with string"

    def __init__(self, spark: SparkSession, path: str, min_count: int = 2) -> None:
        self.min_count = min_count
        self._table = UpsertTable(spark, path, self.SCHEMA, ["word"])

    def merge(self, reviews: DataFrame, batch_id: str) -> bool:
        """Add a batch's counts, upserting only the words it contains. A replayed batch is a no-op and returns False."""
        if self._table.has(batch_id):
            return False
        existing_counts = self.read().selectExpr(
            "word", "occurrences AS earlier", "entered_with"
        )
        merged_counts = (
            count_words(clean_reviews(reviews))
            .join(existing_counts, "word", "left")
            .withColumn("occurrences", expr("occurrences + coalesce(earlier, 0)"))
            .withColumn("in_vocabulary", col("occurrences") >= self.min_count)
            .withColumn(
                "entered_with",
                coalesce("entered_with", when(col("in_vocabulary"), batch_id)),
            )
        )
        return self._table.write(merged_counts, batch_id)

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        return self._table.read()


def _repartition_across_cores(reviews: DataFrame) -> DataFrame:
    """Repartition to parallelize text processing; a micro-batch is often one file and would run as a single task."""
    return reviews.repartition(
        reviews.sparkSession.sparkContext.defaultParallelism, "line_no"
    )
