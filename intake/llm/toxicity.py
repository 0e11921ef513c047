"""Find toxic sentences with a model that learns from labels of whole documents.

Each sentence gets a probability from its words and their beginnings.  A
document is toxic if any sentence is (noisy-or), so labels of documents are
enough to train the sentence scores.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from intake.llm.batches import append_columns, share_model
from intake.llm.training import adam, labelled_sample, logistic, segment_sums
from intake.llm.words import ALPHANUMERIC, hash_words, text_bytes

BUCKETS = 1 << 20
#: Beginnings of words, in bytes, that are features beside the word itself: one stem can have many endings.
BEGINNINGS = (4, 5, 6, 8)
#: A feature takes part if it is in so many labelled documents, and so many standard deviations off its expected number of toxic ones.
LEAST_DOCUMENTS, LEAST_DEVIATION = 4, 4.0
_ENDS = np.isin(np.arange(256), list(b".!?\n"))


def sentences(data: np.ndarray, rows: np.ndarray):
    """(sentence bounds by text, word bounds by sentence, features by word, first byte of each sentence)."""
    hashes, bounds, starts, *heads = hash_words(data, rows, ALPHANUMERIC, BEGINNINGS)
    ends = np.flatnonzero(_ENDS[data[rows[0] : rows[-1]]]) + rows[0]
    text = np.repeat(np.arange(len(rows) - 1), np.diff(bounds))
    part = np.searchsorted(ends, starts)
    new = np.ones(len(starts), bool)
    new[1:] = (part[1:] != part[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    features = np.stack([(h % np.uint64(BUCKETS)).astype(np.int32) for h in (hashes, *heads)], axis=1)
    return np.searchsorted(text[first], np.arange(len(rows))), np.append(first, len(starts)), features, starts[first]


class SentenceModel:
    def __init__(self):
        self.weights, self.bias = np.zeros(BUCKETS, np.float32), np.full(1, -5.0)

    def probabilities(self, words: np.ndarray, features: np.ndarray) -> np.ndarray:
        return logistic(self.bias + segment_sums(self.weights[features].sum(1), words))

    def fit(self, by_text: np.ndarray, words: np.ndarray, features: np.ndarray, labels: np.ndarray, steps: int = 150) -> None:
        if not len(features):
            return
        text = np.repeat(np.arange(len(labels)), np.diff(by_text))
        sentence = np.repeat(np.arange(len(words) - 1), np.diff(words))
        chosen = telling_features(text[sentence], features, labels)
        place = np.full(BUCKETS, -1, np.int32)
        place[chosen] = np.arange(len(chosen))
        local = place[features]
        known = local >= 0
        local, sentence = local[known], np.repeat(sentence, known.sum(1))
        weights, many = np.zeros(len(chosen)), len(words) - 1

        def gradients(_):
            p = logistic(self.bias + np.bincount(sentence, weights[local], many))
            error = p * (1 - labels / np.maximum(any_of(p, by_text), 1e-9))[text] / len(labels)
            return np.bincount(local, error[sentence], len(chosen)) + 1e-4 * weights, np.array([error.sum()])

        adam((weights, self.bias), gradients, range(steps), 0.1)
        self.weights[chosen] = weights


def telling_features(text: np.ndarray, features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The features whose number of toxic documents is far from what their number of documents lets expect."""
    documents, toxic, share = np.zeros(BUCKETS), np.zeros(BUCKETS), labels.mean()
    bounds = np.searchsorted(text, np.arange(len(labels) + 1))
    for label, lo, hi in zip(labels, bounds, bounds[1:]):  # one text at a time, which takes little memory
        own = np.unique(features[lo:hi])
        documents[own] += 1
        toxic[own] += label
    deviation = np.abs(toxic - share * documents) / np.sqrt(np.maximum(share * (1 - share) * documents, 1e-9))
    return np.flatnonzero((documents >= LEAST_DOCUMENTS) & (deviation >= LEAST_DEVIATION))


def any_of(p: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Noisy-or of the probabilities of each segment; 0 for an empty one."""
    return -np.expm1(segment_sums(np.log1p(-np.minimum(p, 1 - 1e-12)), bounds))


def train(
    docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic", sample_rows: int = 6000
) -> SentenceModel:
    """Fit the model to at most ``sample_rows`` labelled documents."""

    def make(texts):
        by_text, words, features, _ = sentences(*text_bytes(texts))
        cut = lambda a, b: pa.array([a[lo:hi].tobytes() for lo, hi in zip(b, b[1:])], pa.binary())
        return [cut(np.diff(words), by_text), cut(features, words[by_text])]

    rows = append_columns(
        labelled_sample(docs, labels, key, label, sample_rows), [text], make, "sizes binary, features binary", keep=["_label"]
    ).toPandas()
    model = SentenceModel()
    sizes = np.frombuffer(b"".join(rows.sizes), np.int64)
    features = np.frombuffer(b"".join(rows.pop("features")), np.int32).reshape(-1, 1 + len(BEGINNINGS))
    by_text = np.concatenate(([0], np.cumsum([len(s) // 8 for s in rows.sizes]))).astype(np.int64)
    model.fit(by_text, np.concatenate(([0], np.cumsum(sizes))), features, rows._label.to_numpy())
    return model


def find_toxic(
    docs: DataFrame, model: SentenceModel, text: str = "text", sentence_threshold: float = 0.5, keep: Sequence[str] | None = None
) -> DataFrame:
    """Append ``toxicity`` (0 to 1) and ``toxic_sentences`` (those that reach the threshold, in order).

    Sentences end at ``. ! ?`` or a line break.  A text without words, a null
    one included, has toxicity 0 and no toxic sentences.
    """
    shared = share_model(docs.sparkSession, model)

    def make(texts):
        data, rows = text_bytes(texts)
        by_text, words, features, starts = sentences(data, rows)
        p = shared().probabilities(words, features)
        found = np.flatnonzero(p >= sentence_threshold)
        owner = np.searchsorted(by_text, found, "right") - 1
        stops = np.minimum(np.append(starts, rows[-1])[found + 1], rows[owner + 1])
        quoted = [data[lo:hi].tobytes().decode("utf-8", "replace").strip() for lo, hi in zip(starts[found], stops)]
        bounds = pa.array(np.searchsorted(owner, np.arange(len(rows))), pa.int32())
        return [pa.array(any_of(p, by_text), pa.float64()), pa.ListArray.from_arrays(bounds, pa.array(quoted, pa.string()))]

    return append_columns(docs, [text], make, "toxicity double, toxic_sentences array<string>", keep)
