"""Scoring raw reviews with an externally trained MLlib model."""

from dataclasses import dataclass

from pyspark.errors import AnalysisException, IllegalArgumentException
from pyspark.ml import Transformer
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from textvane.errors import InputError
from textvane.operators.supplied import positive_class_score, flatten_stages


@dataclass(frozen=True)
class ExternalModel:
    """A fitted pipeline or hyperparameter tuning result that does its own text cleaning and feature extraction.

    The text is passed in ``text_column``. This defaults to the input column of the first stage that is not a
    ``StringIndexerModel``, or to ``review`` if that stage does not define one.
    """

    model: Transformer
    text_column: str | None = None

    def score(self, reviews: DataFrame) -> DataFrame:
        """Replace ``review`` with its :func:`positive_class_score` as ``p``. Raise if the row count changes."""
        name = self.text_column or self._first_input()
        inputs = reviews.select(
            struct(*reviews.drop("review").columns).alias("_text"),
            col("review").alias(name),
        )
        try:
            predictions = self.model.transform(inputs)
            scored = predictions.select(
                "_text.*", positive_class_score(self.model, predictions).alias("p")
            )
        except (AnalysisException, IllegalArgumentException) as error:
            raise InputError(
                f"the model cannot score a text column {name!r}: {str(error).splitlines()[0]}"
            ) from error
        # count() only evaluates the pipeline stages that can add or drop rows.
        if (n_scores := scored.count()) != (n_reviews := reviews.count()):
            raise InputError(
                f"the model gives {n_scores:,} scores for {n_reviews:,} reviews"
            )
        return scored

    def _first_input(self) -> str:
        first = next(
            (
                stage
                for stage in flatten_stages(self.model)
                if not isinstance(stage, StringIndexerModel)
            ),
            None,
        )
        has_input_col = (
            first is not None
            and first.hasParam("inputCol")
            and first.isDefined("inputCol")
        )
        return first.getOrDefault("inputCol") if has_input_col else "review"
