"""A trained classifier: base models that share input features, and a combiner for their scores."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from textvane.execution import checkpoint_to_parquet
from textvane.functions.scores import sigmoid
from textvane.operators.corpus import clean_reviews
from textvane.operators.dense_features import DENSE
from textvane.operators.ensembles import Combiner
from textvane.operators.linear import LinearModel
from textvane.operators.pooling import WordVectors
from textvane.operators.supplied import SuppliedModel
from textvane.operators.term_features import TermSpace
from textvane.operators.term_tables import (
    TERM_LISTS_PREFIX,
    TableModel,
    TermTable,
    with_table_scores,
    with_term_lists,
)

BaseModel = LinearModel | TableModel | SuppliedModel


@dataclass(frozen=True)
class ModelInputs:
    """The input features shared by a set of base models: term counts, mean word vectors, or both."""

    space: TermSpace | None = None
    vectors: WordVectors | None = None

    def prepare(self, texts: DataFrame, tables: Sequence[TermTable] = ()) -> DataFrame:
        """Replace ``clean`` with the input features. Given vocabulary ``tables``, keep it and add their features."""
        texts = self.pooled(texts)
        if self.space:
            texts = self.space.counted_compactly(texts)
        if not tables:
            return texts.drop("clean")
        # MLlib's rounding depends on row layout, so join the features back to the texts rather than leave them batched.
        term_lists = with_term_lists(texts.select("line_no", "clean"), tables).drop(
            "clean"
        )
        return texts.join(checkpoint_to_parquet(term_lists), "line_no", "left")

    def margins(self, texts: DataFrame, models: Mapping[str, LinearModel]) -> DataFrame:
        """Replace ``clean`` or the prepared features with each model's margin. Positive margins favour class 1."""
        term_models = {
            name: model
            for name, model in models.items()
            if model.features.weighting != DENSE
        }
        texts = self.pooled(texts)
        if term_models:
            texts = self.space.matched(texts, term_models)
        margins = {
            name: (
                col(name)["dot"]
                if name in term_models
                else model.features.dot(model.weights)
            )
            + model.intercept
            for name, model in models.items()
        }
        exclude = "clean", "term_counts", "features", *models
        passthrough = [
            name
            for name in texts.columns
            if name not in exclude and not name.startswith(TERM_LISTS_PREFIX)
        ]
        return texts.withColumns(margins).select(*passthrough, *models)

    def scores(self, texts: DataFrame, models: Mapping[str, BaseModel]) -> DataFrame:
        """Like :meth:`margins`, but return each model's class 1 probability, or a score in [0, 1] if it has none.

        All weight tables are read in a single join, as are the vocabulary tables of all supplied models.
        """
        linear_models, table_models, supplied = (
            {
                name: model
                for name, model in models.items()
                if isinstance(model, model_type)
            }
            for model_type in (LinearModel, TableModel, SuppliedModel)
        )
        texts = self.pooled(texts)
        if table_models:
            texts = with_table_scores(texts, table_models)
        tables = dict.fromkeys(
            model.features
            for model in supplied.values()
            if isinstance(model.features, TermTable)
        )
        if missing_tables := [
            table for table in tables if table.lists_column not in texts.columns
        ]:
            texts = with_term_lists(texts, missing_tables)
        for name, model in supplied.items():
            texts = model.with_score(texts, name)
        scored = self.margins(texts, linear_models).withColumns(
            {name: sigmoid(col(name)) for name in linear_models}
        )
        return scored.select(
            *(name for name in scored.columns if name not in models), *models
        )

    def pooled(self, texts: DataFrame) -> DataFrame:
        """Add the mean word vector as ``features`` if it is required and not already present."""
        if self.vectors is None or "features" in texts.columns:
            return texts
        return self.vectors.pooled(texts).drop("n_known")


@dataclass(frozen=True)
class Classifier:
    """The fitted state required to score reviews. Holds no training data."""

    inputs: ModelInputs
    bases: Mapping[str, BaseModel]
    combiner: Combiner

    @property
    def needs_join(self) -> bool:
        """Whether scoring joins the texts with terms or word vectors, which requires a unique ``line_no``."""
        joins_vectors = (
            self.inputs.vectors is not None and not self.inputs.vectors.is_shared
        )
        return joins_vectors or any(
            isinstance(model.features, TermTable) for model in self.bases.values()
        )

    def score(self, reviews: DataFrame) -> DataFrame:
        """Replace ``review`` with a score column named after each base model and the combined score ``p``."""
        return self.inputs.scores(clean_reviews(reviews), self.bases).withColumn(
            "p", self.combiner.score()
        )
