"""Pack documents into training sequences of fixed length with little padding.

Each partition keeps a fixed number of open windows.  A document's tail goes
to the window it fits best; when it fits none, the fullest window is emitted
and a new one opened.  What is left open at the end is merged.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from intake.llm.batches import column, text_or_empty

_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"


def load_encoder(vocabulary: str) -> Callable[[str], list[int]]:
    """A function from text to the ids that a byte-level BPE file of the tokenizers library gives it.

    ``vocabulary`` is the file's content.  The merges run in tiktoken, which is
    several times faster and gives the same ids; texts that hold one of the
    file's special tokens go through the tokenizers library itself.
    """
    import tiktoken
    from tokenizers import Tokenizer

    content = json.loads(vocabulary)
    special = [t["content"] for t in content["added_tokens"]]
    # The format writes printable bytes as themselves and the others as characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printable)))}
    ranks = {bytes(byte[c] for c in token): n for token, n in content["model"]["vocab"].items() if token not in special}
    encoding = lambda name, pattern: tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    # Without runs of white space, the pattern needs no look-ahead, which is slow.
    simple, full = encoding("simple", rf"{_WORDS}|\s+"), encoding("full", rf"{_WORDS}|\s+(?!\S)|\s+")
    tokenizer, run = Tokenizer.from_str(vocabulary), re.compile(r"\s\s")

    def encode(text: str) -> list[int]:
        if any(s in text for s in special):
            return tokenizer.encode(text, add_special_tokens=False).ids
        return (full if run.search(text) else simple).encode_ordinary(text)

    return encode


class Packer:
    """Open windows of one partition.  Yields finished sequences as lists of pieces (document, start, length)."""

    def __init__(self, length: int, open_windows: int):
        self.length, self.most = length, open_windows
        self.windows: dict[int, list] = {}
        self.free: list[tuple[int, int]] = []
        self.opened = 0

    def add(self, document, size: int) -> Iterator[list]:
        whole = size - size % self.length
        for start in range(0, whole, self.length):
            yield [(document, start, self.length)]
        rest = size - whole
        if not rest:
            return
        at = bisect_left(self.free, (rest, -1))
        if at < len(self.free):
            room, window = self.free.pop(at)
        else:
            if len(self.free) == self.most:
                yield self.windows.pop(self.free.pop(0)[1])
            room, window = self.length, self.opened
            self.opened += 1
            self.windows[window] = []
        self.windows[window].append((document, whole, rest))
        if room == rest:
            yield self.windows.pop(window)
        else:
            insort(self.free, (room - rest, window))

    def finish(self) -> Iterator[list]:
        """The open windows merged: full sequences, then the rest in sequences of a power of two."""
        pieces = [p for _, w in self.free for p in self.windows[w]]
        left = sum(p[2] for p in pieces)
        self.free, self.windows = [], {}
        pieces.reverse()
        while left:
            size = self.length if left >= self.length else 1 << (left.bit_length() - 1)
            left, sequence = left - size, []
            while size:
                document, start, n = pieces.pop()
                if n > size:
                    pieces.append((document, start + size, n - size))
                    n = size
                sequence.append((document, start, n))
                size -= n
            yield sequence


def pack(
    docs: DataFrame, vocabulary: str, text: str = "text", keep: Sequence[str] = ("doc_id",),
    length: int = 1024, end_id: int = 0, open_windows: int = 128,
) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens; one row per piece.

    ``vocabulary`` is the content of a byte-level BPE file of the tokenizers
    library.  A document is its token ids and ``end_id``.  The columns ``keep``
    of its document go with each piece, and these are added: ``start`` (the
    document's ids before the piece), ``length``, ``ids`` (the piece's ids as
    little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (the piece's place in its sequence, gapless from 0).  Kept columns of these names are replaced.

    Sequences are meant to be padded to ``length``, except those whose size is
    a power of two, which can be batched as they are.  A null text is an empty
    one and gives one piece, the end id; an empty table gives no rows.
    """
    added = T.StructType.fromDDL(
        "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    )
    keep = [c for c in keep if c.lower() not in added.names]
    schema = T.StructType([*(docs.schema[c] for c in keep), *added])
    names = schema.names
    content = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(content.value)
        packer = Packer(length, open_windows)
        first, sequences = TaskContext.get().partitionId() << 33, 0
        rows, tokens, kinds = [], 0, []

        def flush() -> pa.RecordBatch:
            documents, starts, sizes, numbers, offsets = zip(*rows)
            kept = [pa.array([d[0][i] for d in documents], kind) for i, kind in enumerate(kinds)]
            ids = [d[1][s : s + n].tobytes() for d, s, n in zip(documents, starts, sizes)]
            long = lambda values: pa.array(values, pa.int64())
            totals = long([len(d[1]) for d in documents])
            return pa.RecordBatch.from_arrays(
                [*kept, long(starts), long(sizes), pa.array(ids, pa.binary()), totals, long(numbers), long(offsets)], names=names
            )

        def place(done: Iterator[list]) -> None:
            nonlocal sequences, tokens
            for sequence in done:
                offset = 0
                for document, start, size in sequence:
                    rows.append((document, start, size, first + sequences, offset))
                    offset += size
                tokens += offset
                sequences += 1

        for batch in batches:
            kinds = [c.type for c in batch.columns[1:]]
            for value, *kept in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.array([*encode(value), end_id], "<u4")
                place(packer.add((kept, ids), len(ids)))
                if tokens > 1 << 21:
                    yield flush()
                    rows, tokens = [], 0
        place(packer.finish())
        if rows:
            yield flush()

    read = docs.select(text_or_empty(docs, text).alias("_text"), *(column(docs, c).alias(f"_kept{i}") for i, c in enumerate(keep)))
    return read.mapInArrow(run, schema)
