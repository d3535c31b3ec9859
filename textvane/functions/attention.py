"""Forward pass of a single-layer attention classifier over a padded batch of token ids.

The first token attends to the whole sequence, and the output feeds a binary classification head. Weights
are a dictionary of matrices keyed by the names in ``TENSORS``.
"""

import numpy as np
import pyarrow as pa

TENSORS = ("token", "position", "query", "key", "value", "head")

Weights = dict[str, np.ndarray]


def pad_sequences(
    sequences: pa.ListArray, pad_id: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return a right-padded matrix of token ids and a mask that is true for non-padding tokens."""
    lengths = sequences.value_lengths().to_numpy()
    mask = np.arange(lengths.max()) < lengths[:, None]
    ids = np.full(mask.shape, pad_id, np.int64)
    ids[mask] = sequences.flatten().to_numpy()
    return ids, mask


def attention_logits(weights: Weights, ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Compute the two class logits for each sequence, ignoring padding."""
    embeddings = weights["token"][ids] + weights["position"][: ids.shape[1]]
    query = embeddings[:, 0] @ weights["query"].T
    projected_query = query @ weights["key"] / np.sqrt(query.shape[1])
    attention = _softmax(
        np.where(mask, np.einsum("bld,bd->bl", embeddings, projected_query), -np.inf)
    )
    pooled = np.einsum("bl,bld->bd", attention, embeddings)
    return np.tanh(embeddings[:, 0] + pooled @ weights["value"].T) @ weights["head"].T


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)
