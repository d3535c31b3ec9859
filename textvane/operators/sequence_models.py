"""Batch inference with binary sequence classifiers."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from textvane.errors import InputError
from textvane.execution import broadcast_value
from textvane.functions.arrays import from_matrix, to_matrix
from textvane.functions.attention import (
    TENSORS,
    Weights,
    attention_logits,
    pad_sequences,
)
from textvane.functions.scores import positive_probability

MAX_ENCODER_VALUES = 2**25

_ONNX_PROVIDERS = ("CUDAExecutionProvider", "CPUExecutionProvider")

# Maps padded token ids and their attention mask to two logits per sequence.
Predictor = Callable[[np.ndarray, np.ndarray], np.ndarray]


class SequenceModel(Protocol):
    """Interface for models that can be initialized inside a Spark task."""

    def starter(self) -> Callable[[], Predictor]:
        """Return a lightweight factory that each task calls once to create its predictor."""


@dataclass(frozen=True)
class AttentionModel:
    """The :mod:`textvane.functions.attention` classifier, stored as rows of ``tensor``, ``row_no`` and ``vals``."""

    weights: Weights

    @classmethod
    def from_table(cls, weights_df: DataFrame) -> "AttentionModel":
        """Load the weight matrices after validating that they are small enough to broadcast."""
        n_values, width = weights_df.selectExpr(
            "coalesce(sum(size(vals)), 0)", "max(size(vals))"
        ).first()
        if n_values > MAX_ENCODER_VALUES:
            raise InputError(
                f"the attention model has more than {MAX_ENCODER_VALUES:,} values"
            )
        rows = weights_df.select("tensor", "row_no", "vals").toArrow().sort_by("row_no")
        weights = {}
        for name in TENSORS:
            tensor = rows.filter(pc.field("tensor") == name)
            if not len(tensor) or not np.array_equal(
                tensor["row_no"], np.arange(len(tensor))
            ):
                raise InputError(
                    f"the rows of the tensor {name!r} must be numbered from 0 without gaps"
                )
            weights[name] = to_matrix(tensor["vals"], width).astype(np.float64)
        return cls(weights)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the weights to a DataFrame in single precision."""
        tensors = (
            pa.table(
                {
                    "tensor": pa.repeat(name, len(matrix)),
                    "row_no": np.arange(len(matrix), dtype=np.int32),
                    "vals": from_matrix(matrix.astype(np.float32)),
                }
            )
            for name, matrix in self.weights.items()
        )
        return spark.createDataFrame(pa.concat_tables(tensors))

    def starter(self) -> Callable[[], Predictor]:
        """See :class:`SequenceModel`."""
        broadcast_weights = broadcast_value(self.weights)
        return lambda: partial(attention_logits, broadcast_weights.value)


@dataclass(frozen=True)
class OnnxModel:
    """An ONNX classifier, such as a Transformer, that maps ``input_ids`` and ``attention_mask`` to logits."""

    content: bytes

    def starter(self) -> Callable[[], Predictor]:
        """See :class:`SequenceModel`."""
        broadcast_model = broadcast_value(self.content)

        def create_predictor() -> Predictor:
            import onnxruntime

            options = onnxruntime.SessionOptions()
            options.intra_op_num_threads = options.inter_op_num_threads = 1
            providers = [
                name
                for name in _ONNX_PROVIDERS
                if name in onnxruntime.get_available_providers()
            ]
            session = onnxruntime.InferenceSession(
                broadcast_model.value, options, providers
            )

            def predict(ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
                inputs = {
                    "input_ids": ids,
                    "attention_mask": mask.astype(np.int64),
                    "token_type_ids": 0 * ids,
                }
                return session.run(
                    None,
                    {spec.name: inputs[spec.name] for spec in session.get_inputs()},
                )[0]

            return predict

        return create_predictor


def score_sequences(
    encoded_df: DataFrame, model: SequenceModel, batch_size: int = 32, pad_id: int = 0
) -> DataFrame:
    """Replace ``input_ids`` with ``p``, the predicted probability of class 1.

    Each task batches sequences of similar length together to reduce padding overhead.
    """
    create_predictor = model.starter()

    @arrow_udf("array<double>")
    def sequence_logits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict = create_predictor()
        for sequences in batches:
            length_order = np.argsort(sequences.value_lengths().to_numpy())
            logits = np.empty((len(sequences), 2))
            for offset in range(0, len(sequences), batch_size):
                batch_indices = length_order[offset : offset + batch_size]
                logits[batch_indices] = predict(
                    *pad_sequences(sequences.take(batch_indices), pad_id)
                )
            yield from_matrix(logits)

    logits_df = encoded_df.withColumn("_logits", sequence_logits("input_ids"))
    return logits_df.withColumn("p", positive_probability(col("_logits"))).drop(
        "input_ids", "_logits"
    )
