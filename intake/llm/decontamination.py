"""Find test items that occur verbatim in training documents, and remove the documents.

Every shard of training documents (an Arrow batch in a task) gets a suffix
array over its words; every suffix of every test item is looked up in it by
binary search.  Only suffixes that start with words some item starts a window
with are sorted, so a shard's array stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intake.llm.batches import append_columns, column, share_model, text_or_empty, with_own_columns
from intake.llm.words import ALPHANUMERIC, hash_words, text_bytes

#: Test texts are sent to the executors in blocks of about this many characters.
BLOCK_CHARS = 16 << 20


class Windows:
    """The distinct windows of a block of test items: ``width`` consecutive words, or a whole shorter item."""

    def __init__(self, ids: Sequence[str | None], texts: Sequence[str | None], width: int):
        self.width, self.ids = width, [None if i is None else str(i) for i in ids]
        hashes, bounds, _ = hash_words(*text_bytes(pa.array(texts, pa.large_string())), ALPHANUMERIC)
        self.vocabulary = np.unique(hashes)
        codes = np.searchsorted(self.vocabulary, hashes).astype(np.uint32) + 1
        rows, sizes, items = [], [], []
        for item, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
            size = min(width, hi - lo)
            if size:
                at = np.arange(lo, hi - size + 1)
                rows.append(np.pad(codes[at[:, None] + np.arange(size)], ((0, 0), (0, width - size))))
                sizes.append(np.full(len(at), size))
                items.append(np.full(len(at), item))
        self.count = 0
        if rows:
            keys = as_keys(np.concatenate(rows))
            self.keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
            self.sizes = np.concatenate(sizes)[first]
            order = np.argsort(which, kind="stable")
            self.items, self.item_at = np.concatenate(items)[order], np.searchsorted(which[order], np.arange(len(first) + 1))
            self.count, self.shortest = len(first), int(self.sizes.min())
            words = np.concatenate(rows)[first]
            self.openings = np.unique(opening(words[:, 0], words[:, 1] if self.shortest > 1 else 0))
            filler = np.where(np.arange(width) < self.sizes[:, None], 0, 0xFFFFFFFF).astype(np.uint32)
            self.last_keys = as_keys(words | filler)


def as_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word codes as byte strings that sort as the rows do."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * rows.shape[1]}").ravel()


def opening(first, second) -> np.ndarray:
    return first.astype(np.uint64) << np.uint64(32) | np.asarray(second, np.uint64)


def shard_matches(windows: Windows, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word bounds of the shard's documents; then each match's document, first word and window."""
    hashes, bounds, _ = hash_words(*text_bytes(texts), ALPHANUMERIC)
    none = np.zeros(0, np.int64)
    if not windows.count or not len(hashes):
        return bounds, none, none, none
    place = np.minimum(np.searchsorted(windows.vocabulary, hashes), len(windows.vocabulary) - 1)
    codes = np.where(windows.vocabulary[place] == hashes, place + 1, 0).astype(np.uint32)
    following = np.append(codes[1:], np.uint32(0))
    full = bounds[1:] > bounds[:-1]
    following[bounds[1:][full] - 1] = 0
    suffixes = np.flatnonzero(codes)
    starts = opening(codes[suffixes], following[suffixes] if windows.shortest > 1 else 0)
    suffixes = suffixes[np.isin(starts, windows.openings)]
    document = np.searchsorted(bounds, suffixes, "right") - 1
    reach = suffixes[:, None] + np.arange(windows.width)
    inside = reach < bounds[document + 1][:, None]
    keys = as_keys(np.where(inside, codes[np.minimum(reach, len(codes) - 1)], 0))
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    lo, hi = np.searchsorted(ordered, windows.keys, "left"), np.searchsorted(ordered, windows.last_keys, "right")
    found = np.maximum(hi - lo, 0)
    window = np.repeat(np.arange(windows.count), found)
    rank = np.arange(len(window)) - np.repeat(np.cumsum(found) - found, found) + np.repeat(lo, found)
    return bounds, document[order[rank]], suffixes[order[rank]], window


def _report(windows: Windows, texts: pa.Array) -> list[pa.Array]:
    bounds, document, word, window = shard_matches(windows, texts)
    n = len(texts)
    change = np.zeros(bounds[-1] + 1, np.int64)
    np.add.at(change, word, 1)
    np.add.at(change, word + windows.sizes[window] if len(window) else word, -1)
    hit = np.concatenate(([False], np.cumsum(change[:-1]) > 0, [False]))
    edges = np.flatnonzero(hit[1:] != hit[:-1])
    # A stretch that runs over the end of a document is one stretch in each.
    inner = np.unique(bounds[hit[bounds] & hit[bounds + 1]])
    starts, ends = np.sort(np.concatenate((edges[::2], inner))), np.sort(np.concatenate((edges[1::2], inner)))
    owner = np.searchsorted(bounds, starts, "right") - 1
    spans = pa.StructArray.from_arrays(
        [pa.array(starts - bounds[owner], pa.int64()), pa.array(ends - bounds[owner], pa.int64())], names=["start", "end"]
    )
    pairs = np.unique(document * np.int64(windows.count or 1) + window)
    document, window = pairs // (windows.count or 1), pairs % (windows.count or 1)
    if len(pairs):
        many = np.diff(windows.item_at)[window]
        at = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(windows.item_at[window], many)
        pairs = np.unique(np.repeat(document, many) * np.int64(len(windows.ids)) + windows.items[at])
        document, item = pairs // len(windows.ids), pairs % len(windows.ids)
    else:
        item = document
    lists = lambda of, values: pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(n + 1)), pa.int32()), values)
    names = pa.array(windows.ids, pa.string()).take(pa.array(item, pa.int64()))
    return [pa.array(np.diff(bounds), pa.int64()), lists(owner, spans), lists(document, names)]


def find_test_items(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    width: int = 10, keep: Sequence[str] | None = None, block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Append ``n_words``, ``test_spans`` and ``test_items`` to every document.

    A test item occurs where ``width`` consecutive words of it do, or all its
    words if it has fewer.  Words are runs of ASCII letters, digits and
    non-ASCII characters, A-Z lower-cased.  ``test_spans`` are the maximal
    stretches of words inside any occurrence (start, end exclusive), and
    ``test_items`` the ids of the items that occur, as strings, one for each
    item, also where two items have the same id.

    Null and empty texts have no words and match nothing, on either side.  An
    item without an id still counts for the spans, and is listed as null.
    Repeated items and documents are treated like any other.  Test items beyond
    ``block_chars`` characters are looked up block by block, each block in its
    own pass over the documents, so what is broadcast stays bounded.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in ("n_words", "test_spans", "test_items")]
    items = items.select(column(items, item_id).cast("string").alias("id"), text_or_empty(items, item_text).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // block_chars))
    added = "n_words bigint, test_spans array<struct<start: bigint, end: bigint>>, test_items array<string>"
    found = docs
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        windows = share_model(docs.sparkSession, Windows([r.id for r in rows], [r.text for r in rows], width))
        if not block:
            found = append_columns(docs, [text], lambda t, w=windows: _report(w(), t), added, keep=[*keep, *({text} - set(keep))] if blocks > 1 else keep)
            continue
        more = added.replace("test_", "more_").replace("n_words", "more_words")
        found = append_columns(found, [text], lambda t, w=windows: _report(w(), t), more)
        found = found.withColumn("test_items", F.concat("test_items", "more_items")).withColumn(
            "test_spans", _merged(F.array_sort(F.concat("test_spans", "more_spans")))
        ).drop("more_words", "more_spans", "more_items")
    return found.select(*(column(found, c) for c in keep), "n_words", "test_spans", "test_items")


def _merged(spans):
    """Sorted spans with those that overlap or touch as one."""
    last = lambda done: F.element_at(done, -1)
    joined = lambda done, x: F.concat(
        F.slice(done, 1, F.size(done) - 1),
        F.array(F.struct(last(done)["start"].alias("start"), F.greatest(last(done)["end"], x["end"]).alias("end"))),
    )
    return F.aggregate(
        spans, F.slice(spans, 1, 1),
        lambda done, x: F.when(x["start"] <= last(done)["end"], joined(done, x)).otherwise(F.concat(done, F.array(x))),
    )


def remove_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents in which no test item occurs, with their columns unchanged."""
    clean = lambda rows: find_test_items(rows, items, **options).where(F.size("test_spans") == 0)
    return with_own_columns(docs, ["n_words", "test_spans", "test_items"], clean)
