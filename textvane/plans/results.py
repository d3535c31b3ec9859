"""Job results and metrics reporting."""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from textvane.execution import create_small_df
from textvane.sources.filesystem import Location
from textvane.sources.versions import VersionedOutput

log = logging.getLogger(__name__)


class Metric(NamedTuple):
    """A single metric value. ``part`` is its fold number or grid search step."""

    name: str
    model: str | None
    part: int | None
    value: float | None


class Report:
    """Collects a job's metrics (counts, AUCs and weights) and logs each one as it is added."""

    def __init__(self) -> None:
        self.metrics: list[Metric] = []

    def add(
        self,
        name: str,
        value: float | None,
        model: str | None = None,
        part: int | None = None,
    ) -> None:
        """Record a metric value; None means the value is undefined."""
        self.metrics.append(
            Metric(name, model, part, None if value is None else float(value))
        )
        log.info(
            "%s = %s",
            " ".join(str(label) for label in (model, name, part) if label is not None),
            value,
        )

    def add_all(self, name: str, values: Mapping[str, float]) -> "Report":
        """Record a metric value for each model or input."""
        for model, value in values.items():
            self.add(name, value, model)
        return self

    def values(self, name: str, model: str | None = None) -> list[float | None]:
        """Return all values of a metric in insertion order."""
        return [
            metric.value
            for metric in self.metrics
            if (metric.name, metric.model) == (name, model)
        ]

    def value(self, name: str, model: str | None = None) -> float | None:
        """Return the value of a single-valued metric, or None if it was not recorded."""
        return next(iter(self.values(name, model)), None)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the metrics as a DataFrame."""
        return create_small_df(
            spark,
            self.metrics,
            "metric string, model_name string, part int, value double",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the metrics in JSON Lines format as a new version of ``path``."""
        lines = "".join(json.dumps(metric._asdict()) + "\n" for metric in self.metrics)
        with VersionedOutput(spark, path).publish() as folder:
            (Location(spark, folder) / "metrics.json").write_text(lines)


@dataclass(frozen=True)
class JobResult:
    """A job's model and report, plus the ``predictions`` and their ``output`` path if there was a test input.

    ``validation`` contains the scores and ``fold`` of each held-out example.
    """

    model: Any
    report: Report
    model_path: str | None = None
    predictions: DataFrame | None = None
    output: str | None = None
    validation: DataFrame | None = None
