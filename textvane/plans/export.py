"""The export job: convert a saved classifier for tools that only support the MLlib format."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from textvane.errors import InputError
from textvane.execution import Scratch
from textvane.ml import ReviewClassifierModel
from textvane.plans.results import JobResult, Report
from textvane.sources.filesystem import Location
from textvane.sources.model_store import load_classifier


def export_classifier(spark: SparkSession, model: str, output: str) -> JobResult:
    """Export a saved classifier of any mode to a new folder that ``PipelineModel.load`` can read.

    The exported model is self-contained and scores the ``review`` column. It is written to a staging folder and moved
    to the exact ``output`` path once complete. Raises ``InputError`` if that path already exists.
    """
    target = Location(spark, str(output))
    if target.exists():
        raise InputError(f"{output} exists already; export to a new path")
    pipeline_model = PipelineModel(
        [ReviewClassifierModel(load_classifier(spark, model))]
    )
    with Scratch(spark, ".unfinished", target.split()[0]) as scratch:
        staging = Location(spark, scratch.new_path())
        pipeline_model.write().session(spark).save(staging.path)
        staging.move_over(target)
    return JobResult(pipeline_model, Report(), target.path, output=target.path)
