"""Link documents whose sets of word n-grams are similar, exactly, and find the groups they form.

Two sets with a Jaccard similarity of at least t share one of their rarest
n-grams, so an index of these lists every pair worth a look.  Families of near
copies would fill its lists with pairs.  So every list is cut into blocks of
similar sizes, and each set is compared with one set of its block and of the
block below only, its pivots.  Sets that both link to a pivot need no
comparison with each other; the others are compared with those that share a
pivot, unless bitmaps of their n-grams already show too many differences.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intake.llm.batches import append_columns, column, slices, text_or_empty
from intake.llm.graphs import components, cut, shared_folder
from intake.llm.words import SPACED, hash_words, mix, text_bytes

#: Cells of the table that estimates in how many documents an n-gram is; it has this size for any number of documents.
CELLS, CHUNKS = 1 << 20, 64
_CELL_SHIFT = np.uint64(64 - 20)
#: Each set has a bitmap of so many 64-bit numbers.
BITS = [f"bits_{i}" for i in range(16)]
#: Keys of documents to fetch are broadcast up to this number, and joined by a shuffle beyond it.
BROADCAST_KEYS = 1_000_000


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The distinct n-grams of words of each text, hashed and sorted.  A text of fewer words has one, all its words."""
    hashes, bounds, _ = hash_words(*text_bytes(texts), SPACED)
    grams = np.zeros(max(len(hashes) - n + 1, 0), np.uint64)
    for i in range(n):
        grams = mix(grams + hashes[i : i + len(grams)])
    sets = []
    for lo, hi in zip(bounds, bounds[1:]):
        if hi - lo >= n or hi == lo:
            sets.append(np.unique(grams[lo : max(hi - n + 1, lo)]))
        else:
            whole = np.full(1, hi - lo, np.uint64)
            for i in range(lo, hi):
                whole = mix(whole + hashes[i : i + 1])
            sets.append(whole)
    return sets


def set_id(grams: np.ndarray) -> int:
    """One number for equal sets."""
    return int(mix(grams ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).astype(np.int64))


def document_counts(docs: DataFrame, text: str, n: int) -> np.ndarray:
    """For each cell, how many (document, n-gram) pairs fall into it, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in slices(batches):
            grams = np.concatenate([np.zeros(0, np.uint64), *ngram_sets(batch.column(0), n)])
            total += np.bincount((grams >> _CELL_SHIFT).astype(np.int64), minlength=CELLS)
        parts = np.minimum(total, 2**31 - 1).astype(np.int32).reshape(CHUNKS, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(CHUNKS), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], names=["chunk", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(*(c.to_pylist() for c in batch.columns)):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(counts, np.int32).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], names=["chunk", "counts"])

    schema = "chunk int, counts binary"
    rows = docs.select(text_or_empty(docs, text)).mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema).collect()
    return np.concatenate([np.frombuffer(r.counts, np.int64) for r in sorted(rows, key=lambda r: r.chunk)])


def index_rows(docs: DataFrame, text: str, n: int, similarity: float, counts: np.ndarray) -> DataFrame:
    """(gram, size, id): each set under its rarest n-grams, as many as a similar set must share one of."""
    shared = docs.sparkSession.sparkContext.broadcast(np.minimum(counts, 2**31 - 1).astype(np.int32))

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches):
            grams, sizes, ids = [], [], []
            for own in ngram_sets(batch.column(0), n):
                number = set_id(own)
                if not len(own) or number in seen:
                    continue
                if len(seen) < 1 << 20:  # equal sets count once in the index; this only saves rows
                    seen.add(number)
                rare = own[np.lexsort((own, shared.value[(own >> _CELL_SHIFT).astype(np.int64)]))]
                rare = rare[: len(own) - math.ceil(similarity * len(own) - 1e-9) + 1]
                grams.append(rare)
                sizes.append(np.full(len(rare), len(own)))
                ids.append(np.full(len(rare), number))
            if grams:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(grams).astype(np.int64)), pa.array(np.concatenate(sizes), pa.int32()), pa.array(np.concatenate(ids), pa.int64())],
                    names=["gram", "size", "id"],
                )

    return docs.select(text_or_empty(docs, text)).mapInArrow(make, "gram long, size int, id long")


def compare(pairs: DataFrame, texts: DataFrame, n: int) -> DataFrame:
    """The pairs (a, b) with the sizes of the intersection and the union of their sets."""

    def make(left, right):
        both, either = [], []
        for x, y in zip(ngram_sets(left, n), ngram_sets(right, n)):
            together = np.concatenate((x, y))
            together.sort()
            same = int((together[1:] == together[:-1]).sum())
            both.append(same)
            either.append(len(together) - same)
        return [pa.array(both, pa.int64()), pa.array(either, pa.int64())]

    side = lambda name: texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
    rows = pairs.join(side("a"), "a").join(side("b"), "b")
    return append_columns(rows, ["text_a", "text_b"], make, "both long, either long", keep=["a", "b"])


def bitmaps(sets: list[np.ndarray]) -> list[pa.Array]:
    """One column per name in BITS: which values the first ten bits of a set's n-grams take an odd number of times."""
    marks = np.zeros((len(sets), 64 * len(BITS)), np.uint8)
    for row, grams in zip(marks, sets):
        row[:] = np.bincount((grams >> np.uint64(54)).astype(np.int64), minlength=len(row)) & 1
    return [pa.array(c, pa.int64()) for c in np.ascontiguousarray(np.packbits(marks, axis=1).view("<i8").T)]


def may_link(percent: int):
    """Whether the bitmaps and sizes of two sets, columns ending in _a and _b, allow a link.

    Every bit that differs stands for an n-gram that only one of the sets has.
    """
    differing = sum((F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in BITS[1:]), F.bit_count(F.col(f"{BITS[0]}_a").bitwiseXOR(F.col(f"{BITS[0]}_b"))))
    return differing * (100 + percent) <= (F.col("size_a") + F.col("size_b")) * (100 - percent)


def parities(grams: np.ndarray) -> bytes | None:
    """For a set too large for the bitmaps, one bit per n-gram or more: whether their lowest bits occur an odd number of times."""
    if len(grams) <= 64 * len(BITS):
        return None
    cells = 1 << (len(grams) - 1).bit_length()
    odd = np.bincount((grams & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def drop_unlike_large_sets(pairs: DataFrame, large: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those of large sets whose parities differ too often for a link, so that no long text is sent for them."""

    def make(left, right, size_left, size_right):
        fits = []
        for x, y, size in zip(left, right, np.add(size_left.fill_null(0), size_right.fill_null(0))):
            if not (x.is_valid and y.is_valid):
                fits.append(True)
                continue
            x, y = (np.frombuffer(v.as_buffer(), np.uint8) for v in (x, y))
            width = min(len(x), len(y))
            differing = np.bitwise_xor.reduce(np.concatenate((x, y)).reshape(-1, width), axis=0)
            fits.append(bool(np.bitwise_count(differing).sum(dtype=np.int64) * (100 + percent) <= size * (100 - percent)))
        return [pa.array(fits, pa.bool_())]

    side = lambda name: large.select(F.col("id").alias(name), F.col("parities").alias(f"parities_{name}"), F.col("size").alias(f"size_{name}"))
    rows = pairs.join(side("a"), "a", "left").join(side("b"), "b", "left")
    rows = append_columns(rows, ["parities_a", "parities_b", "size_a", "size_b"], make, "fits boolean", keep=["a", "b"])
    return rows.where("fits").select("a", "b")


def texts_of(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """(id, text) for every set in ``pairs``."""
    keys = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "id").join(sets.select("id", "key"), "id")
    keys = cut(keys)
    return cut(docs.join(F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, "key").select("id", "text"))


def links_between(sets: DataFrame, large: DataFrame, rows: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (a, b) between sets; whatever sets any links connect, these connect.

    ``rows`` is the index (gram, size, id); ``sets`` has the sizes and bitmaps,
    ``large`` the parities of large sets.
    """
    # Edits leave n-grams that no other set has.  The set with the fewest of them
    # is the likeliest original of a family, and the best pivot.
    indexed = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    rows = rows.join(rows.groupBy("id").agg(F.count("*").alias("shared")), "id").withColumn("edits", indexed - F.col("shared"))
    block = F.floor(F.log("size") / -math.log(percent / 100))
    rows = rows.withColumn("own", block).withColumn("block", F.explode(F.array("own", F.col("own") - 1)))
    best = F.min(F.when(F.col("own") == F.col("block"), F.struct("edits", "id")))
    pivot = best.over(Window.partitionBy("gram", "block"))["id"]
    near = cut(rows.select(pivot.alias("a"), F.col("id").alias("b")).where("a != b").distinct())
    side = lambda name: sets.select(F.col("id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("size", *BITS)))
    stars = near.join(side("a"), "a").join(side("b"), "b").where(may_link(percent)).select("a", "b")
    stars = cut(stars.withColumn("first", F.col("a") == F.min("a").over(Window.partitionBy("b"))))
    similar = F.col("both") * 100 >= F.col("either") * percent

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = cut(drop_unlike_large_sets(pairs, large, percent))
        return cut(compare(pairs, texts_of(pairs, sets, docs), n).where(similar).select("a", "b"))

    # Most sets link to the first of their pivots.  Sets that links connect
    # already, by whatever way, need no comparison with each other.
    links = linked(stars.where("first").select("a", "b"))
    joined = components(links)
    for end in ("a", "b"):
        stars = stars.join(joined.select(F.col("node").alias(end), F.col("component").alias(f"in_{end}")), end, "left")
    apart = F.coalesce("in_a", "a") != F.coalesce("in_b", "b")
    links = cut(links.union(linked(stars.where(~F.col("first") & apart).select("a", "b"))))
    joined = components(links).select(F.col("node").alias("b"), "component")
    around = near.withColumnRenamed("a", "pivot").join(joined, "b", "left")
    around = around.select("pivot", "b", F.coalesce("component", "b").alias("in_b")).join(side("b"), "b")
    other = around.select(*(F.col(c).alias(c[:-1] + "a" if c != "pivot" else c) for c in around.columns))
    pairs = other.join(around, "pivot").where((F.col("a") < F.col("b")) & (F.col("in_a") != F.col("in_b")) & may_link(percent))
    return links.union(linked(pairs.select("a", "b").distinct()))


def similar_groups(
    docs: DataFrame, text: str = "text", key: str = "doc_id", n: int = 5, percent: int = 80
) -> DataFrame:
    """(key, n_grams, component) for every document: the size of its set and the smallest key it is linked with.

    A document's set holds its distinct n-grams of words (runs without ASCII
    white space, A-Z lower-cased), or all its words as one if it has fewer.
    Two documents link when the intersection of their sets is at least
    ``percent`` hundredths of the union, and links carry on from document to
    document.  Equal texts always link; null, empty and blank ones never do.
    Keys must be unique.  Sets are compared by 64-bit hashes.
    """
    def describe(texts):
        own = ngram_sets(texts, n)
        return [pa.array([len(s) for s in own], pa.int64()), pa.array([set_id(s) for s in own], pa.int64()), *bitmaps(own), pa.array([parities(s) for s in own], pa.binary())]

    docs = docs.select(column(docs, key).alias("key"), text_or_empty(docs, text).alias("text"))
    described = ", ".join(f"{c} long" for c in ("size", "id", *BITS)) + ", parities binary"
    described = cut(append_columns(docs, ["text"], describe, described, keep=["key"]))
    sets = described.where("size > 0").groupBy("id").agg(F.min("key").alias("key"), *(F.first(c).alias(c) for c in ("size", *BITS)))
    large = described.where("parities is not null").select("key", "id", "size", "parities").join(sets.select("key"), "key", "left_semi")
    index = index_rows(docs, "text", n, percent / 100, document_counts(docs, "text", n))
    every = Window.partitionBy("gram")
    index = index.withColumn("first", F.min("id").over(every)).withColumn("last", F.max("id").over(every))
    index = cut(index.where("first != last").select("gram", "size", "id"))
    joined = components(links_between(sets, large, index, docs, n, percent))
    least = joined.join(sets, joined["node"] == sets["id"]).groupBy("component").agg(F.min("key").alias("least"))
    found = joined.join(least, "component").select(F.col("node").alias("id"), "least")
    found = described.join(found, "id", "left").join(sets.select("id", F.col("key").alias("same")), "id", "left")
    component = F.when(F.col("size") == 0, F.col("key")).otherwise(F.coalesce("least", "same"))
    return found.select(F.col("key").alias(key), F.col("size").alias("n_grams"), component.alias("component"))


def keep_one_of_each_group(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The document with the smallest key of every group of similar ones, with its columns unchanged.

    Keys may be null or repeated: a null counts as the largest, and of equal keys
    in a group the first row stays.
    """
    row = "row"
    while row.lower() in {c.lower() for c in docs.columns}:
        row += "_"
    # Row numbers depend on how the rows are read, so they are written down before anything refers to them.
    path = f"{shared_folder(docs.sparkSession)}/rows-{uuid.uuid4().hex}"
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    numbered.write.parquet(path)
    docs = docs.sparkSession.read.schema(numbered.schema).parquet(path)
    groups = similar_groups(docs, key=row, **options).select(row, "component")
    order = F.struct(column(docs, key).isNull().alias("none"), column(docs, key).alias("key"), F.col(row).alias("first"))
    least = docs.select(row, order.alias("order")).join(groups, row).groupBy("component").agg(F.min("order")["first"].alias(row))
    return docs.join(least, row, "left_semi").drop(row)
