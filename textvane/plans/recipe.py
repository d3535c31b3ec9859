"""The best-performing end-to-end pipeline: a rank-averaged blend of a TF-IDF model and a neural model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from textvane.execution import run_concurrently
from textvane.operators.alignment import RANK_MEAN
from textvane.operators.ordering import with_position
from textvane.operators.sequence_models import SequenceModel
from textvane.plans.blend import blend_files
from textvane.plans.classify import classify
from textvane.plans.neural import classify_neural
from textvane.sources.reviews import Source


def blend_linear_and_neural(
    spark: SparkSession,
    labeled: Source,
    test: Source,
    *,
    model: SequenceModel | DataFrame | str,
    artifacts: str,
    output: str,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write a prediction file with each model, and blend the two files into ``output``.

    The blend reads only ``<artifacts>/tfidf.csv`` and ``<artifacts>/neural.csv``, so it can be rerun with
    different weights without retraining. Returns line_no, id, p_tfidf, p_neural and the blended sentiment.
    """
    paths = {"p_tfidf": f"{artifacts}/tfidf.csv", "p_neural": f"{artifacts}/neural.csv"}
    linear_job = partial(
        classify,
        mode="tfidf_both",
        artifacts=f"{artifacts}/tfidf",
        output=paths["p_tfidf"],
    )
    neural_job = partial(
        classify_neural,
        model=model,
        tokenizer=tokenizer,
        artifacts=f"{artifacts}/neural",
        output=paths["p_neural"],
    )
    linear_result, _ = run_concurrently(
        spark, [partial(job, spark, labeled, test) for job in (linear_job, neural_job)]
    )

    blend, reviews = run_concurrently(
        spark,
        [
            partial(blend_files, spark, list(paths.values()), output, RANK_MEAN),
            partial(
                with_position,
                linear_result.predictions.select("line_no", "id"),
                ["line_no"],
            ),
        ],
    )
    score_columns = (
        F.max(when(col("file_name") == path, col("sentiment"))).alias(name)
        for name, path in paths.items()
    )
    scores = (
        blend.inputs.groupBy("line_no")
        .agg(*score_columns)
        .join(blend.predictions.drop("id"), "line_no")
    )
    scores = scores.withColumn("position", col("line_no") - 1).drop("line_no")
    return reviews.join(scores, "position").select("line_no", "id", *paths, "sentiment")
