"""Score text quality with a factorisation machine.

Features are hashed words, statistics of the text's structure, and numeric
metadata.  Every pair of features interacts through low-rank vectors; the
sum-of-squares identity gives all pairs in time linear in the features.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intake.llm.batches import append_columns, share_model, with_own_columns
from intake.llm.training import adam, labelled_sample, logistic, segment_sums
from intake.llm.words import SPACED, hash_words, text_bytes

WORD_BUCKETS = 1 << 14
BINS = 16
FACTORS = 4

_ascii = np.arange(256)
_letters = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_CLASSES = {
    "capitals": (_ascii >= 65) & (_ascii < 91),
    "digits": (_ascii >= 48) & (_ascii < 58),
    "stops": np.isin(_ascii, list(b".,;:?'\"")),
    "symbols": (_ascii > 32) & (_ascii < 127) & ~_letters & ~np.isin(_ascii, list(b".,;:?'\"0123456789")),
    "lines": _ascii == 10,
}


def structure(data: np.ndarray, rows: np.ndarray, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Statistics of each text, one row per text: shares of byte classes, word length, repetition, size."""
    size, count = np.maximum(np.diff(rows), 1), np.maximum(np.diff(bounds), 1)
    part = data[rows[0] : rows[-1]]
    shares = [np.diff(np.searchsorted(np.flatnonzero(member[part]), rows - rows[0])) / size for member in _CLASSES.values()]
    document = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    # Distinct words of a text: its number above a part of the word's hash, sorted.
    keys = np.sort(document << np.uint64(40) | hashes >> np.uint64(24))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    distinct = np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=len(count))
    again = np.zeros(len(hashes))
    again[1:] = hashes[1:] == hashes[:-1]
    return np.stack([*shares, size / count, distinct / count, segment_sums(again, bounds) / count, np.log2(count)], axis=1)


def word_features(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of each text's words with their share of the text: (bounds, buckets, shares)."""
    count = np.diff(bounds)
    keys = np.sort(np.repeat(np.arange(len(count)) * WORD_BUCKETS, count) + (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64))
    first = np.flatnonzero(np.concatenate((np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1])))
    times = np.diff(np.append(first, len(keys)))
    document = keys[first] // WORD_BUCKETS
    return np.searchsorted(document, np.arange(len(count) + 1)), keys[first] % WORD_BUCKETS, times / count[document]


def describe(texts: pa.Array, *metadata: pa.Array):
    """(word bounds, buckets, shares, statistics) of a batch; a missing metadata value is NaN."""
    data, rows = text_bytes(texts)
    hashes, bounds, _ = hash_words(data, rows, SPACED)
    known = [np.log2(1 + np.maximum(np.array(m.cast(pa.float64()).to_numpy(zero_copy_only=False), float), 0)) for m in metadata]
    return *word_features(hashes, bounds), np.column_stack([structure(data, rows, hashes, bounds), *known])


class FactorisationMachine:
    """score = logistic(bias + sum w_i x_i + sum over pairs <v_i, v_j> x_i x_j)."""

    def __init__(self, statistics: np.ndarray, seed: int = 7):
        cuts = np.linspace(0, 1, BINS)[1:-1]
        self.edges = [np.unique(np.quantile(s[~np.isnan(s)], cuts)) if (~np.isnan(s)).any() else np.zeros(0) for s in statistics.T]
        size = WORD_BUCKETS + (BINS + 1) * len(self.edges)
        self.bias, self.linear = np.zeros(1), np.zeros(size)
        self.vectors = np.random.default_rng(seed).normal(0, 0.05, (size, FACTORS))

    def rows(self, bounds, buckets, shares, statistics):
        """All features of each text in one sparse matrix: its words, then one bin per statistic."""
        many = len(self.edges)
        bins = np.stack([np.where(np.isnan(s), BINS, np.searchsorted(e, s, "right")) for e, s in zip(self.edges, statistics.T)], axis=1)
        bins = bins + WORD_BUCKETS + np.arange(many) * (BINS + 1)
        at = np.repeat(bounds[1:], many)
        return (
            bounds + np.arange(len(bounds)) * many,
            np.insert(buckets, at, bins.ravel()),
            np.insert(shares, at, np.full(bins.size, 1 / many)),
        )

    def logits(self, bounds, index, value):
        weighted = self.vectors[index] * value[:, None]
        sums = segment_sums(weighted, bounds)
        pairs = 0.5 * ((sums**2).sum(1) - segment_sums((weighted**2).sum(1), bounds))
        return self.bias + segment_sums(self.linear[index] * value, bounds) + pairs, sums, weighted

    def fit(self, bounds, index, value, labels, epochs: int = 30, batch: int = 500, seed: int = 7) -> None:
        random = np.random.default_rng(seed)

        def batches():
            for _ in range(epochs):
                order = random.permutation(len(labels))
                yield from np.array_split(order, max(1, len(order) // batch))

        def gradients(chosen):
            size = np.diff(bounds)[chosen]
            own = np.concatenate(([0], np.cumsum(size)))
            at = np.repeat(bounds[chosen] - own[:-1], size) + np.arange(own[-1])
            i, x = index[at], value[at]
            z, sums, weighted = self.logits(own, i, x)
            error = (logistic(z) - labels[chosen]) / len(chosen)
            each = np.repeat(error, size)
            push = (np.repeat(sums, size, axis=0) - weighted) * (each * x)[:, None]
            total = lambda w: np.bincount(i, w, len(self.linear))
            vectors = np.stack([total(push[:, f]) for f in range(FACTORS)], axis=1)
            return np.array([error.sum()]), total(each * x) + 1e-6 * self.linear, vectors + 1e-5 * self.vectors

        if len(labels):
            adam((self.bias, self.linear, self.vectors), gradients, batches(), 0.03)


def train(
    docs: DataFrame, labels: DataFrame, text: str = "text", metadata: Sequence[str] = ("n_chars",),
    key: str = "doc_id", label: str = "quality", sample_rows: int = 8000,
) -> FactorisationMachine:
    """Fit the model to at most ``sample_rows`` labelled documents.  Without any, every score is one half."""
    sample = labelled_sample(docs, labels, key, label, sample_rows)
    fields = "n_words int, buckets binary, shares binary, statistics binary"

    def make(texts, *numbers):
        bounds, buckets, shares, statistics = describe(texts, *numbers)
        cut = lambda a: pa.array([a[lo:hi].tobytes() for lo, hi in zip(bounds, bounds[1:])], pa.binary())
        return [pa.array(np.diff(bounds), pa.int32()), cut(buckets), cut(shares), pa.array([s.tobytes() for s in statistics], pa.binary())]

    rows = append_columns(sample, [text, *metadata], make, fields, keep=["_label"]).toPandas()
    many = len(metadata) + len(_CLASSES) + 4
    statistics = np.frombuffer(b"".join(rows.statistics)).reshape(-1, many)
    machine = FactorisationMachine(statistics)
    bounds = np.concatenate(([0], np.cumsum(rows.n_words.to_numpy(np.int64))))
    words = np.frombuffer(b"".join(rows.buckets), np.int64), np.frombuffer(b"".join(rows.shares))
    machine.fit(*machine.rows(bounds, *words, statistics), rows._label.to_numpy())
    return machine


def score(
    docs: DataFrame, machine: FactorisationMachine, text: str = "text", metadata: Sequence[str] = ("n_chars",),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Append ``quality_score``, from 0 to 1, to every document.

    A null text is scored as an empty one, and missing metadata as a value of
    its own.  The same text and metadata always get the same score.
    """
    model = share_model(docs.sparkSession, machine)

    def make(texts, *numbers):
        machine = model()
        return [pa.array(logistic(machine.logits(*machine.rows(*describe(texts, *numbers)))[0]), pa.float64())]

    return append_columns(docs, [text, *metadata], make, "quality_score double", keep)


def remove_low_quality(docs: DataFrame, machine: FactorisationMachine, threshold: float = 0.6, **options) -> DataFrame:
    """The documents that score at least ``threshold``, with their columns unchanged."""
    good = lambda rows: score(rows, machine, **options).where(F.col("quality_score") >= threshold)
    return with_own_columns(docs, ["quality_score"], good)
