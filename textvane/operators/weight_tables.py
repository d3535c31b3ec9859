"""Storage format for linear models: a table of ``model_name``, ``block``, ``term``, ``factor`` and ``weight``.

``factor`` is a term's IDF or class ratio. The intercept is stored as the weight of the ``bias`` block.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, lit, struct, when

from textvane.execution import broadcast_if_small, checkpoint_to_parquet
from textvane.functions.ngrams import NgramRange, merge_ngram_ranges
from textvane.functions.scores import sigmoid
from textvane.operators.dense_features import DENSE, DenseFeatures
from textvane.operators.linear import LinearModel
from textvane.operators.term_features import TERM_ORDER, TermFeatures, TermSpace
from textvane.operators.terms import term_counts
from textvane.operators.vocabulary import TFIDF

BIAS = "bias"
WEIGHT_SCHEMA = (
    "model_name string, block string, term string, factor double, weight double"
)
MAX_BROADCAST_WEIGHTS = 5_000_000
COMMON_TERMS = 100_000


def to_weight_table(models: Mapping[str, LinearModel]) -> pa.Table:
    """Serialize named models to a weight table."""
    tables = []
    for name, model in models.items():
        rows, intercept = model.features.weight_table(model.weights, model.intercept)
        bias = pa.table(
            {"block": [BIAS], "term": [""], "factor": [1.0], "weight": [intercept]}
        )
        rows = pa.concat_tables([rows.cast(bias.schema), bias])
        tables.append(rows.add_column(0, "model_name", pa.repeat(name, rows.num_rows)))
    return pa.concat_tables(tables)


def from_weight_table(
    table: pa.Table, weightings: Mapping[str, str], rules: Sequence[NgramRange]
) -> tuple[TermSpace, dict[str, LinearModel]]:
    """Deserialize models over one term space. ``weightings`` maps each model name to ``tfidf``, ``nb`` or ``dense``."""
    terms = table.filter(
        pc.field("block").isin(pa.array([rule.block for rule in rules], pa.string()))
    )
    space = TermSpace(
        merge_ngram_ranges(rules),
        terms.group_by(["block", "term"]).aggregate([]).sort_by(TERM_ORDER),
    )
    indexed_terms = space.terms.append_column(
        "id", pa.array(np.arange(space.terms.num_rows))
    )
    models = {}
    for name, weighting in weightings.items():
        rows = table.filter(pc.field("model_name") == name)
        intercept = float(
            rows.filter(pc.field("block") == BIAS)["weight"].to_numpy().sum()
        )
        if weighting == DENSE:
            rows = rows.filter(pc.field("block") == DENSE)
            rows = rows.take(pc.sort_indices(rows["term"].cast(pa.int32())))
            features = DenseFeatures.unchanged(rows.num_rows)
        else:
            rows = rows.join(
                indexed_terms, ["block", "term"], join_type="inner"
            ).sort_by("id")
            factors = np.full(indexed_terms.num_rows, np.nan)
            factors[rows["id"].to_numpy()] = rows["factor"].to_numpy()
            features = TermFeatures(space, weighting, factors)
        models[name] = LinearModel(features, rows["weight"].to_numpy(), intercept)
    return space, models


class StoredTermModels:
    """Scores texts using the term models in a weight table of any size.

    Tables with up to ``max_shared_rows`` rows are broadcast, so scoring needs no shuffle. Larger tables are
    joined to the texts' terms instead. In that case the weights of the ``common_terms`` most frequent terms are
    still broadcast, which keeps hot keys from skewing the shuffle join.
    """

    def __init__(
        self,
        weights: DataFrame,
        weightings: Mapping[str, str],
        rules: Sequence[NgramRange],
        max_shared_rows: int = MAX_BROADCAST_WEIGHTS,
        common_terms: int = COMMON_TERMS,
    ) -> None:
        self.weightings = dict(weightings)
        self.rules = rules
        self._common_terms = common_terms
        self._weights = weights.filter(F.col("model_name").isin(list(weightings)))
        self._space = None
        if self._weights.count() <= max_shared_rows:
            self._space, self._models = from_weight_table(
                self._weights.toArrow(), weightings, rules
            )

    def score(self, texts: DataFrame) -> DataFrame:
        """Replace ``clean`` with one struct per model: ``n_known`` (matched term count) and the probability ``p``."""
        if self._space is None:
            matched_df, intercepts = self._joined(texts), self._intercepts()
        else:
            matched_df = self._space.matched(texts, self._models)
            intercepts = {name: model.intercept for name, model in self._models.items()}
        scores = (
            struct(
                coalesce(matched_df[name]["n_known"], lit(0)).alias("n_known"),
                sigmoid(
                    coalesce(matched_df[name]["dot"], lit(0.0))
                    + intercepts.get(name, 0.0)
                ).alias("p"),
            ).alias(name)
            for name in self.weightings
        )
        return matched_df.select(
            *(name for name in texts.columns if name != "clean"), *scores
        )

    def _intercepts(self) -> dict[str, float]:
        intercepts_df = (
            self._weights.filter(F.col("block") == BIAS)
            .groupBy("model_name")
            .sum("weight")
        )
        return {name: intercept for name, intercept in intercepts_df.collect()}

    def _with_weights(self, counts: DataFrame) -> DataFrame:
        counts = checkpoint_to_parquet(counts)
        join_keys = ["block", "term"]
        top_terms = (
            counts.groupBy(*join_keys)
            .count()
            .orderBy(desc("count"), *join_keys)
            .limit(self._common_terms)
        )
        hot_keys = broadcast_if_small(top_terms.select(*join_keys))
        hot_df = counts.join(
            broadcast_if_small(self._weights.join(hot_keys, join_keys, "left_semi")),
            join_keys,
        )
        return hot_df.unionByName(
            counts.join(hot_keys, join_keys, "left_anti").join(
                self._weights.hint("merge"), join_keys
            )
        )

    def _joined(self, texts: DataFrame) -> DataFrame:
        block_totals = (
            self._with_weights(
                term_counts(
                    texts.select("line_no", "clean"), merge_ngram_ranges(self.rules)
                )
            )
            .withColumn("raw", expr("(1 + ln(tf)) * factor"))
            .groupBy("line_no", "model_name", "block")
            .agg(
                expr("count(*) AS n_known"),
                expr(
                    "try_divide(sum(raw * weight), sqrt(sum(raw * raw))) AS scaled_dot"
                ),
                expr("sum(factor * weight) AS plain_dot"),
            )
        )

        def build_model_agg(name: str, weighting: str) -> Column:
            source_cols = {
                "n_known": "n_known",
                "dot": "scaled_dot" if weighting == TFIDF else "plain_dot",
            }
            is_model = F.col("model_name") == name
            return struct(
                *(
                    F.sum(when(is_model, F.col(col))).alias(field)
                    for field, col in source_cols.items()
                )
            )

        model_aggs = (
            build_model_agg(name, weighting).alias(name)
            for name, weighting in self.weightings.items()
        )
        return texts.join(
            block_totals.groupBy("line_no").agg(*model_aggs), "line_no", "left"
        )
