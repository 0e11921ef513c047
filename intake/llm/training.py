"""What the operators that learn from labels share: a bounded labelled sample, and an optimiser."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, label: str, rows: int) -> DataFrame:
    """``docs`` with a column ``_label`` for at most ``rows`` labelled documents, chosen by the hash of their key.

    Rows whose key or label is null are left out.  At most ``rows`` keys are sent to the executors.
    """
    chosen = (
        labels.where(labels[key].isNotNull() & labels[label].isNotNull())
        .select(labels[key].alias("_key"), labels[label].cast("double").alias("_label"))
        .orderBy(F.xxhash64("_key"), "_key", "_label")
        .limit(rows)
    )
    return docs.join(F.broadcast(chosen), docs[key] == chosen["_key"]).drop("_key")


def adam(
    parameters: Sequence[np.ndarray], gradients: Callable[..., Sequence[np.ndarray]], batches: Iterator, rate: float
) -> None:
    """Fit float arrays in place by Adam: ``gradients(batch)`` gives one array per parameter."""
    first, second = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step, batch in enumerate(batches, 1):
        for p, m, v, g in zip(parameters, first, second, gradients(batch)):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of values[bounds[i]:bounds[i + 1]], 0 for an empty segment; values may have two dimensions."""
    full = np.flatnonzero(bounds[1:] > bounds[:-1])
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    if len(full):
        out[full] = np.add.reduceat(values, bounds[full], axis=0)
    return out
