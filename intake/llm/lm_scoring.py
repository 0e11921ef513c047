"""Score texts with a language model by context-tree weighting over bytes.

Every byte is eight binary decisions.  For each context of a few preceding
bytes a Krichevsky-Trofimov estimator counts each decision, and the
estimates of all depths are mixed by how well each depth has coded the
training texts.  A context is a node of the tree while it holds at least a
fixed share of all training bytes, so the tree has a bounded size and can be
sent to every task; what comes after rarer contexts is counted together, in a
node beside their siblings.

The rarer contexts are counted one by one as well, in a table that grows with
the training texts and stays partitioned.  What the tree says is refined by
their counts, from the shortest of them to the longest.  Blocks of texts ask
the table for the contexts they hold, each once, and are scored with the answers.

Words are one depth more: their estimates come from a table of all words of the
training texts, which grows with them and stays partitioned.  Each word is
scored by the tree and by that table, with equal weight.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from intake.llm.batches import column, slices, text_or_empty
from intake.llm.graphs import cut
from intake.llm.words import PIECE_BYTES, SPACED, hash_words, mix, run_starts, text_bytes

#: Counts of words that are at least one in so many tokens are broadcast; there are at most as many such words.
COMMON_WORDS = 1 << 21
#: Texts ask for rare contexts, and these are looked up, in blocks of about so many bytes.
BLOCK_BYTES = 1 << 24
#: What shorter contexts say weighs as much as so many bytes seen after a rare context.
PRIOR = 2.0
_HALF = math.log10(0.5)
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def byte_runs(data: np.ndarray, rows: np.ndarray, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts as the model sees them, several at a time: words, one space between, and an end.

    Yields the bytes and the offsets of the texts; each begins with ``depth`` bytes that are context only.
    """
    part, size = [], 0
    for lo, hi in zip(rows, rows[1:]):
        part.append(b"\n" * depth + b" ".join(data[lo:hi].tobytes().translate(_LOWER).split()) + b"\n")
        size += len(part[-1])
        if size >= PIECE_BYTES:
            yield np.frombuffer(b"".join(part), np.uint8), np.cumsum([0, *map(len, part)])
            part, size = [], 0
    if part:
        yield np.frombuffer(b"".join(part), np.uint8), np.cumsum([0, *map(len, part)])


def scored(bytes_: np.ndarray, rows: np.ndarray, depth: int) -> np.ndarray:
    """The positions of all bytes that are not context only."""
    keep = np.ones(len(bytes_), bool)
    keep[(rows[:-1, None] + np.arange(depth)).ravel()] = False
    return np.flatnonzero(keep)


def add_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, in order, with the sums of their counts."""
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key, kind="stable")
    key = key[order]
    starts = run_starts(key)
    return key[starts], np.add.reduceat(count[order], starts) if len(starts) else count


def once(keys: np.ndarray) -> np.ndarray:
    """The different keys, in order."""
    keys = np.sort(keys)
    return keys[run_starts(keys)]


def distinct(arrays: Iterable[np.ndarray]) -> np.ndarray:
    """The different keys of all arrays, in order; they are merged now and then, so that few are held twice."""
    kept, new, size = np.zeros(0, np.uint64), [], 0
    for keys in arrays:
        new.append(once(keys))
        size += len(new[-1])
        if size > max(1 << 20, len(kept)):
            kept, new, size = once(np.concatenate([kept, *new])), [], 0
    return once(np.concatenate([kept, *new]))


def press(values: np.ndarray) -> bytes:
    """An array compressed, byte by byte of its values, as their high bytes are much alike."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes(), "zstd", asbytes=True)


def expand(data: bytes | pa.Buffer, many: int, kind: type) -> np.ndarray:
    """The array of ``many`` values that ``press`` compressed."""
    width = np.dtype(kind).itemsize
    flat = np.frombuffer(pa.decompress(data, many * width, "zstd"), np.uint8)
    return np.ascontiguousarray(flat.reshape(width, many).T).view(kind).ravel()


def expand_keys(rows: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    """The ordered keys in each row, from their compressed differences."""
    return [np.cumsum(v, dtype=np.uint64) for v in expand_rows(rows, "keys", np.uint64)]


def expand_rows(rows: pa.Table | pa.RecordBatch, name: str, kind: type) -> list[np.ndarray]:
    """The array in each row of a column; ``many`` has their lengths."""
    return [expand(v.as_buffer(), n, kind) for v, n in zip(rows[name], rows["many"].to_pylist())]


def by_part(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by part that keeps the order within each, and where each part starts in it."""
    # Narrow numbers are sorted several times as fast.
    part = part.astype(np.min_scalar_type(int(part.max(initial=0))))
    order = np.argsort(part, kind="stable")
    return order, run_starts(part[order])


def pieces(values: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """The values cut where the parts start."""
    return np.split(values, starts[1:]) if len(starts) else []


#: Counts of many keys in one row: keys in order, as differences, and their counts, both compressed.
COUNTS = "part long, many long, total long, keys binary, counts binary"


def pack(part: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row of ``COUNTS`` for each part; the keys are in order."""
    order, starts = by_part(part)
    keys, counts = pieces(keys[order], starts), pieces(counts[order], starts)
    number = lambda values: pa.array(values, pa.int64())
    return pa.RecordBatch.from_arrays(
        [
            number(part[order[starts]].astype(np.int64)), number([len(k) for k in keys]), number([int(c.sum()) for c in counts]),
            pa.array([press(np.diff(k, prepend=np.uint64(0))) for k in keys], pa.binary()), pa.array([press(c) for c in counts], pa.binary()),
        ],
        names=["part", "many", "total", "keys", "counts"],
    )


def unpack(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The keys of some rows of ``COUNTS``, in order, and their counts."""
    return add_up(expand_keys(rows), expand_rows(rows, "counts", np.int64))


def each_row(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Part, keys and counts of one row of ``COUNTS`` after the other."""
    return ((b["part"][i].as_py(), *unpack(b.slice(i, 1))) for b in batches for i in range(len(b)))


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """A part for each key; keys that differ in their last byte only are in the same."""
    return mix(keys >> np.uint64(8)) % np.uint64(parts)


def sum_parts(rows: DataFrame, choose: Callable | None = None) -> DataFrame:
    """One row of ``COUNTS`` for each part, with the keys that ``choose`` marks (default: all)."""

    def run(found: pa.Table) -> pa.Table:
        part, (keys, counts) = found["part"][0].as_py(), unpack(found)
        if choose:
            kept = choose(part, keys, counts)
            keys, counts = keys[kept], counts[kept]
        return pa.Table.from_batches([pack(np.full(len(keys), part), keys, counts)])

    return rows.groupBy("part").applyInArrow(run, COUNTS)


def count_by(docs: DataFrame, keys_of, parts: int) -> DataFrame:
    """``COUNTS`` over all texts; ``keys_of`` yields arrays of keys for the bytes and offsets of a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = [], []
        for batch in slices(batches):
            for found in keys_of(*text_bytes(batch.column(0))):
                found = np.sort(found)
                starts = run_starts(found)
                keys.append(found[starts])
                counts.append(np.diff(np.append(starts, len(found))))
                if sum(map(len, keys)) > 1 << 21:
                    key, count = add_up(keys, counts)
                    keys, counts = [key], [count]
                    if len(key) > 1 << 20:
                        yield pack(part_of(key, parts), key, count)
                        keys, counts = [], []
        if keys:
            key, count = add_up(keys, counts)
            yield pack(part_of(key, parts), key, count)

    return sum_parts(docs.mapInArrow(run, COUNTS))


def contexts_and_bytes(data: np.ndarray, rows: np.ndarray, depth: int) -> Iterator[np.ndarray]:
    """For every byte, a number of its ``depth`` preceding bytes, the nearest lowest, and then the byte itself."""
    for own, starts in byte_runs(data, rows, depth):
        key = own.astype(np.uint64)
        for many in (1, 2, 4):
            key[many:] |= key[:-many] << np.uint64(8 * many)
        yield key[scored(own, starts, depth)] & np.uint64((1 << 8 * (depth + 1)) - 1)


def frequent(keys: np.ndarray, counts: np.ndarray, least: float) -> np.ndarray:
    """Which of the keys (context, byte), in order, have a context that was counted at least so often."""
    starts = run_starts(keys >> np.uint64(8))
    often = np.add.reduceat(counts, starts) >= least if len(starts) else np.zeros(0, bool)
    return np.repeat(often, np.diff(np.append(starts, len(keys))))


def values_of(keys: np.ndarray, find) -> np.ndarray:
    """A value for each key; ``find`` gives them for different keys in order, which is several times as fast."""
    order = np.argsort(keys)
    ordered = keys[order]
    starts = run_starts(ordered)
    out = np.empty(len(keys))
    out[order] = np.repeat(find(ordered[starts]), np.diff(np.append(starts, len(keys))))
    return out


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for positive multiples of one half."""
    table = np.array([0.0] + [math.lgamma(i / 2) for i in range(1, 65)])
    big = np.maximum(x, 32.0)
    series = (big - 0.5) * np.log(big) - big + 0.5 * math.log(2 * math.pi) + 1 / (12 * big) - 1 / (360 * big**3)
    return np.where(x < 32, table[np.minimum(2 * x, 64).astype(np.int64)], series)


class ContextTree:
    """The weighted tree as tables: from context to leaf, and from leaf and byte to log10 probability."""

    def __init__(self, depths: list[tuple[np.ndarray, np.ndarray]]):
        """``depths[d]`` has, for contexts of d bytes, the keys (context, byte) in order and their counts."""
        self.depth = len(depths) - 1
        contexts = [np.unique(key >> np.uint64(8)) if d else np.zeros(1, np.uint64) for d, (key, _) in enumerate(depths)]
        base = np.cumsum([0, *map(len, contexts)])
        kept = int(base[-1])
        counts = np.zeros((kept, 256))
        parent, last = np.full(kept, -1), np.zeros(kept, np.int64)
        for d, (key, count) in enumerate(depths):
            counts[base[d] + np.searchsorted(contexts[d], key >> np.uint64(8)), (key & np.uint64(255)).astype(np.int64)] = count
            if d:
                up = contexts[d] & np.uint64((1 << 8 * (d - 1)) - 1)
                parent[base[d] : base[d + 1]] = base[d - 1] + np.searchsorted(contexts[d - 1], up)
                last[base[d] : base[d + 1]] = (contexts[d] >> np.uint64(8 * (d - 1))).astype(np.int64)
        # Beside the kept children of a node, one more stands for all other contexts.
        inner = np.unique(parent[1:])
        rest = counts[inner]
        place = np.full(kept, -1)
        place[inner] = np.arange(len(inner))
        np.subtract.at(rest, place[parent[1:]], counts[1:])
        self.next = np.repeat((kept + np.arange(len(inner), dtype=np.int32))[:, None], 256, axis=1)
        self.next[place[parent[1:]], last[1:]] = np.arange(1, kept)
        if not len(inner):
            self.next = np.zeros((1, 256), np.int32)
        self.inner = np.append(place, np.full(len(inner), -1)).astype(np.int32)
        # How many preceding bytes a node stands for; contexts longer than that are rare.
        level = np.repeat(np.arange(self.depth + 1), np.diff(base))
        self.level = np.append(level, level[inner]).astype(np.int8)
        sums = np.zeros((kept + len(inner), 512), np.float32)
        sums[:kept, 256:], sums[kept:, 256:] = counts, np.maximum(rest, 0)
        del counts, rest
        self.scores = self.weigh(sums, np.append(parent, inner), base, inner)

    def weigh(self, sums: np.ndarray, parent: np.ndarray, base: np.ndarray, inner: np.ndarray) -> np.ndarray:
        """log10 probabilities (leaf, byte) from the bytes' counts in the right half of ``sums``, which is used up.

        The decisions are weighed apart from each other, a few at a time.
        """
        ones = np.zeros((len(sums), 256), np.float32)
        for i in range(255, 0, -1):
            sums[:, i] = sums[:, 2 * i] + sums[:, 2 * i + 1]
        # Decision i, from 1 to 255, is between the bytes below 2 i and those below 2 i + 1 in a binary tree of all bytes.
        for i in range(0, 256, 8):
            ones[:, i : i + 8] = self.mixed(sums[:, 2 * i : 2 * i + 16 : 2].astype(float), sums[:, 2 * i + 1 : 2 * i + 16 : 2].astype(float), parent, base, inner)
        scores = sums
        scores[:, :2] = 0
        for i in range(1, 256):
            scores[:, 2 * i] = scores[:, i] + np.log10(np.maximum(1 - ones[:, i], 1e-30))
            scores[:, 2 * i + 1] = scores[:, i] + np.log10(np.maximum(ones[:, i], 1e-30))
        return scores[:, 256:].copy()

    @staticmethod
    def mixed(zeros: np.ndarray, ones: np.ndarray, parent: np.ndarray, base: np.ndarray, inner: np.ndarray) -> np.ndarray:
        """The probability of a one by the estimates of all nodes from the root to each leaf."""
        many, kept, half = len(zeros), int(base[-1]), math.log(0.5)
        coded = log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - math.log(math.pi)
        weighted, stop, below = coded.copy(), np.ones_like(coded), np.zeros_like(coded)
        np.add.at(below, parent[kept:], coded[kept:])
        for d in range(len(base) - 2, -1, -1):
            own = np.arange(base[d], base[d + 1])
            split = own[np.isin(own, inner)]
            weighted[split] = half + np.logaddexp(coded[split], below[split])
            stop[split] = np.exp(half + coded[split] - weighted[split])
            if d:
                np.add.at(below, parent[own], weighted[own])
        # From the root down: what the depths so far contribute, and the weight that is left for deeper ones.
        one, left = stop * (ones + 0.5) / (zeros + ones + 1), 1 - stop
        for own in (*(np.arange(base[d], base[d + 1]) for d in range(1, len(base) - 1)), np.arange(kept, many)):
            one[own] = one[parent[own]] + left[parent[own]] * one[own]
            left[own] = left[parent[own]] * left[own]
        return one

    def leaves(self, keys: np.ndarray) -> np.ndarray:
        """The leaf for the context in each key (context, byte)."""
        node = np.zeros(len(keys), np.int32)
        for back in range(1, self.depth + 1):
            inner = self.inner[node]
            node = np.where(inner >= 0, self.next[inner, (keys >> np.uint64(8 * back)).astype(np.uint8)], node)
        return node

    def rare(self, keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the keys are whose whole context is not in the tree, and for each a part of the table of rare contexts.

        All contexts that continue one rare context are in the same part.
        """
        level = self.level[self.leaves(keys)]
        where = np.flatnonzero(level < self.depth)
        length = level[where].astype(np.uint64) + np.uint64(1)
        shortest = keys[where] >> np.uint64(8) & (np.uint64(1) << np.uint64(8) * length) - np.uint64(1)
        return where, mix(shortest) % np.uint64(parts)

    def refine(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """log10 probabilities of different keys (rare context, byte) by the tree and the counts of their part."""
        node = self.leaves(keys)
        level, chance = self.level[node], 10.0 ** self.scores[node, keys.astype(np.uint8)].astype(np.float64)
        for d in range(1, self.depth + 1):
            own = np.flatnonzero(level < d)
            short = keys[own] & np.uint64((1 << 8 * (d + 1)) - 1)
            seen, after = (
                np.bincount(group, counts[own])[group] if len(own) else np.zeros(0)
                for group in (np.unique(k, return_inverse=True)[1] for k in (short, short >> np.uint64(8)))
            )
            chance[own] = (seen + PRIOR * chance[own]) / (after + PRIOR)
        return np.log10(chance)

    def score(self, keys: np.ndarray) -> np.ndarray:
        """The log10 probability of the byte in each key (context, byte)."""
        return self.scores[self.leaves(keys), keys.astype(np.uint8)]

    def score_words(self, data: np.ndarray, rows: np.ndarray, refined: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
        """The log10 probability of every word, with the space or the end after it; a text without words has its end.

        ``refined`` has all keys (context, byte) of the texts in order, and their log10 probabilities, if these are not the tree's.
        """
        out, find = [], (lambda keys: refined[1][np.searchsorted(refined[0], keys)]) if refined else self.score
        for keys in contexts_and_bytes(data, rows, self.depth):
            value = values_of(keys, find)
            own = keys.astype(np.uint8)
            ends = np.flatnonzero((own == 32) | (own == 10))
            out.append(np.add.reduceat(value, np.append(0, ends[:-1] + 1)))
        return np.concatenate(out) if out else np.zeros(0)


def share_tree(spark: SparkSession, tree: ContextTree) -> Callable[[], ContextTree]:
    """Send the tree to all executors, its arrays compressed, as each keeps a copy on disk; every process expands it once."""
    large = {name: (press(v.ravel()), v.shape, v.dtype) for name, v in vars(tree).items() if isinstance(v, np.ndarray)}
    shared, kind = spark.sparkContext.broadcast(vars(tree) | large), type(tree)

    def get() -> ContextTree:
        state = shared.value
        for name, value in state.items():
            if isinstance(value, tuple):
                state[name] = expand(value[0], math.prod(value[1]), value[2]).reshape(value[1])
        made = kind.__new__(kind)
        made.__dict__.update(state)
        return made

    return get


def mix_evenly(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The log10 of the mean of two probabilities given as log10."""
    return np.logaddexp(a * math.log(10), b * math.log(10)) / math.log(10) + _HALF


@dataclass
class LanguageModel:
    """The tree, and the training texts' contexts with the byte after them (``COUNTS``), and how many bytes these are;
    their words (``COUNTS``), the common ones as arrays; numbers of tokens, different tokens and ends."""

    tree: ContextTree
    contexts: DataFrame
    size: int
    words: DataFrame
    common: tuple[np.ndarray, np.ndarray]
    tokens: int
    distinct: int
    ends: int


def train(docs: DataFrame, text: str = "text", depth: int = 6, contexts: int = 60_000) -> LanguageModel:
    """Count contexts, bytes and tokens over all of ``docs``.  A null text is an empty one.

    Contexts have up to ``depth`` bytes, at most 6.  One is in the tree while it
    holds at least one in ``contexts`` training bytes, so each depth has at most
    as many there; all others stay in a partitioned table.
    """
    texts = docs.select(text_or_empty(docs, text).alias("text"))
    ends, size = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    parts = 1 + (size or 0) // BLOCK_BYTES
    longest = cut(count_by(texts, lambda data, rows: contexts_and_bytes(data, rows, depth), parts))
    total = longest.agg(F.sum("total")).first()[0] or 0

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keys, counts in each_row(batches):
            kept = frequent(keys, counts, total / contexts)
            yield pack(np.full(kept.sum(), depth * parts), keys[kept], counts[kept])
            for d in range(depth - 1, -1, -1):
                keys, counts = add_up([keys & np.uint64((1 << 8 * (d + 1)) - 1)], [counts])
                yield pack(part_of(keys, parts) + np.uint64(d * parts), keys, counts)

    # The root of the tree has all its bytes.
    choose = lambda part, keys, counts: frequent(keys, counts, total / contexts if part >= parts else 0)
    chosen = sum_parts(longest.mapInArrow(shorten, COUNTS), choose).toArrow()
    depths = [unpack(chosen.filter(pc.equal(pc.divide(chosen["part"], parts), d))) for d in range(depth + 1)]
    words = cut(count_by(texts, lambda data, rows: [hash_words(data, rows, SPACED)[0]], parts))
    tokens, many = words.agg(F.sum("total"), F.sum("many")).first()
    tokens, many = tokens or 0, many or 0

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keys, counts in each_row(batches):
            kept = counts * COMMON_WORDS >= tokens
            yield pack(np.zeros(kept.sum()), keys[kept], counts[kept])

    return LanguageModel(
        ContextTree(depths), longest, total, words, unpack(words.mapInArrow(common, COUNTS).toArrow()), tokens + ends, many + (ends > 0), ends
    )


def in_blocks(texts: DataFrame) -> DataFrame:
    """(block, texts): the rows of ``texts`` (row, key, text) in compressed blocks, numbered by their first rows."""

    def block(part: list[pa.RecordBatch]) -> pa.RecordBatch:
        sink, kept = pa.BufferOutputStream(), [batch.select(["key", "text"]) for batch in part]
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))
        with pa.ipc.new_stream(sink, kept[0].schema, options=options) as stream:
            for batch in kept:
                stream.write_batch(batch)
        return pa.RecordBatch.from_arrays([part[0]["row"][:1], pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["block", "texts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, size = [], 0
        for batch in slices(batches):
            part.append(batch)
            size += batch.nbytes
            if size >= BLOCK_BYTES:
                yield block(part)
                part, size = [], 0
        if part:
            yield block(part)

    return texts.mapInArrow(run, "block long, texts binary")


def open_block(texts: pa.Scalar) -> Iterator[pa.RecordBatch]:
    """The rows (key, text) of a block, a few at a time."""
    return pa.ipc.open_stream(texts.as_buffer())


class Questions:
    """What a block of texts asks the tables of rare contexts and of words: each different key once."""

    def __init__(self, texts: pa.Scalar, tree: ContextTree, common: np.ndarray, parts: int):
        """The parts of the table of words are numbered after those of the contexts."""
        self.keys = distinct(k for b in open_block(texts) for k in contexts_and_bytes(*text_bytes(b["text"]), tree.depth))
        self.words = distinct(hash_words(*text_bytes(b["text"]), SPACED)[0] for b in open_block(texts))
        where, part = tree.rare(self.keys, parts)
        rare = np.flatnonzero(~np.isin(self.words, common, assume_unique=True))
        part = np.concatenate((part, part_of(self.words[rare], parts) + np.uint64(parts)))
        order, self.starts = by_part(part)
        self.part = part[order[self.starts]].astype(np.int64)
        #: Places in the keys and, after these, the words.
        self.asked = np.concatenate((where, len(self.keys) + rare))[order]


def look_up(blocks: DataFrame, model: LanguageModel, shared, common_words, parts: int) -> DataFrame:
    """(block, part, many, values): the compressed answers to the ``many`` keys that a block asks of a part.

    They are log10 probabilities for contexts, and counts for words.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, texts in zip(*batch.columns):
                own = Questions(texts, shared(), common_words.value[0], parts)
                asked = pieces(np.concatenate((own.keys, own.words))[own.asked], own.starts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(own.part), pa.array(np.full(len(asked), block.as_py())), pa.array(list(map(len, asked)), pa.int64()),
                        pa.array([press(np.diff(k, prepend=np.uint64(0))) for k in asked], pa.binary()),
                    ],
                    names=["part", "block", "many", "keys"],
                )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared()
        for _, keys, counts in each_row(batches):
            where, part = tree.rare(keys, parts)
            yield pack(part, keys[where], counts[where])

    def place_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keys, counts in each_row(batches):
            rare = ~np.isin(keys, common_words.value[0], assume_unique=True)
            yield pack(part_of(keys[rare], parts) + np.uint64(parts), keys[rare], counts[rare])

    def answer(asked: pa.Table, counted: pa.Table) -> pa.Table:
        wanted = expand_keys(asked)
        known, counts = unpack(counted)
        keys = distinct([known, *wanted])
        values = np.zeros(len(keys))
        values[np.searchsorted(keys, known)] = counts
        if wanted and asked["part"][0].as_py() < parts:
            values = shared().refine(keys, values)
        values = values.astype(np.float32)
        found = [press(values[np.searchsorted(keys, k)]) for k in wanted]
        return asked.select(["block", "part", "many"]).append_column("values", pa.array(found, pa.binary()))

    asked = blocks.mapInArrow(ask, "part long, block long, many long, keys binary")
    counted = model.contexts.mapInArrow(place, COUNTS).union(model.words.mapInArrow(place_words, COUNTS))
    return asked.groupBy("part").cogroup(counted.groupBy("part")).applyInArrow(answer, "block long, part long, many long, values binary")


def score(docs: DataFrame, model: LanguageModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, n_tokens, n_known, base_score, score) for every document.

    Tokens are words (runs without ASCII white space, A-Z lower-cased) and one
    end.  ``n_known`` of them occur in the training texts.  ``base_score`` is the log10 probability of the tokens by their
    smoothed frequency, ``score`` that of the text by all contexts and the
    frequencies, mixed word by word.  Empty and null texts consist of their end.  Every row is scored by itself, also when
    its key is null or repeated.
    """
    whole, ends = math.log10(model.tokens + 0.5 * (model.distinct + 1)), model.ends
    shared, common_words = share_tree(docs.sparkSession, model.tree), docs.sparkSession.sparkContext.broadcast(model.common)
    end = (math.log10(ends + 0.5) - whole, int(ends > 0))
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), *T.StructType.fromDDL(
        "n_tokens long, n_known long, base_score double, score double"
    )])

    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        tree, (common, times), out = shared(), common_words.value, []
        own = Questions(block["texts"][0], tree, common, parts)
        answers = answers.sort_by("part")
        values = np.zeros(len(own.keys) + len(own.words))
        values[: len(own.keys)] = tree.score(own.keys)
        _, here, there = np.intersect1d(own.words, common, assume_unique=True, return_indices=True)
        values[len(own.keys) + here] = times[there]
        values[own.asked] = np.concatenate([np.zeros(0, np.float32), *expand_rows(answers, "values", np.float32)])
        scores, counts = np.split(values, [len(own.keys)])
        # A few texts at a time: what a task holds beside the tree is several times their size.
        for batch in open_block(block["texts"][0]):
            data, rows = text_bytes(batch["text"])
            words, bounds, _ = hash_words(data, rows, SPACED)
            count = values_of(words, lambda keys: counts[np.searchsorted(own.words, keys)])
            value = np.log10(count + 0.5) - whole
            many, full = len(rows) - 1, np.diff(bounds) > 0
            owner = np.repeat(np.arange(many), np.diff(bounds))
            # The end of a text belongs to its last word: what the frequencies give for it is taken out on both sides.
            by_tree = tree.score_words(data, rows, (own.keys, scores))
            wordless = np.repeat(~full, np.maximum(np.diff(bounds), 1))
            mixed = np.full(many, end[0])
            mixed[~full] = by_tree[wordless] + _HALF
            by_tree = by_tree[~wordless]
            by_tree[bounds[1:][full] - 1] -= end[0]
            mixed += np.bincount(owner, mix_evenly(by_tree, value), many)
            known = np.bincount(owner[count > 0], minlength=many) + end[1]
            out.append(pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(np.diff(bounds) + 1), pa.array(known), pa.array(np.bincount(owner, value, many) + end[0]), pa.array(mixed)],
                names=schema.names,
            ))
        return pa.Table.from_batches(out)

    texts = docs.select(F.monotonically_increasing_id().alias("row"), column(docs, key).alias("key"), text_or_empty(docs, text).alias("text"))
    # Written once: the blocks that ask must be the ones that are scored.
    blocks = cut(in_blocks(texts))
    parts = max(blocks.count(), 1 + model.size // BLOCK_BYTES)
    answers = look_up(blocks, model, shared, common_words, parts)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema).withColumnRenamed("key", key)
