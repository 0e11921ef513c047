"""Remove every passage of a given length that also starts anywhere else in the corpus.

A full suffix array would move every suffix of every text.  Instead a sparse
cover of positions is chosen by content: every passage holds a cover position,
and equal passages hold it at the same place.  The suffixes are dealt into
buckets by what follows their cover position.  Long ties are resolved first, by a name for each stretch of passages
that share a cover position: stretches of the same name are equal throughout.
Only stretches that meet different ones in their bucket are split, first into
blocks of passages and these into passages where needed.  Both are counted by
fingerprint, so that no task has to hold a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intake.llm.batches import append_columns, column, text_or_empty
from intake.llm.graphs import cut
from intake.llm.words import mix, powers, text_bytes

#: Texts are covered in parts of so many passages; positions within a part must fit in 20 bits.
PART = 1 << 19
#: So many stretches are split at once, into blocks of at most so many passages.
BATCH_STRETCHES, BLOCK = 1024, 16
_PLACE = np.uint64((1 << 20) - 1)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which any stretch's fingerprint follows."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data) + 1)[0][: len(data)], out=out[1:])
    return out


def fingerprints(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    size = -(-len(values) // width) * width
    blocks = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    last = len(values) - width + 1
    return np.minimum(after[:last], before[width - 1 : width - 1 + last])


def cover(data: np.ndarray, length: int) -> list[np.ndarray]:
    """Stretches of passages with the same cover position: (bucket, name, first, last, times, place).

    A stretch that occurs again in the same part counts twice, and its
    occurrences are joined in rows of buckets of their own.
    """
    gram = length // 3
    sums = prefix_sums(data)
    at = np.arange(len(data) - gram + 1)
    hashes = fingerprints(sums, at, at + gram)
    chosen = (sliding_least(hashes & ~_PLACE | at.astype(np.uint64), length - gram + 1) & _PLACE).astype(np.int64)
    first = np.concatenate(([0], np.flatnonzero(chosen[1:] != chosen[:-1]) + 1))
    last = np.append(first[1:] - 1, len(chosen) - 1)
    place = chosen[first]
    bucket = hashes[place]
    name = mix(fingerprints(sums, first, last + length) + (place - first).astype(np.uint64))
    _, one, which, times = np.unique(name, return_index=True, return_inverse=True, return_counts=True)
    again = times[which] > 1
    if not again.any():
        return [bucket, name, first, last, np.ones(len(first), np.int64), place]
    lo, hi = first[again], last[again]
    gaps = np.flatnonzero(lo[1:] > hi[:-1] + 1) + 1
    lo, hi = lo[np.concatenate(([0], gaps))], hi[np.append(gaps - 1, len(hi) - 1)]
    own = fingerprints(sums, lo, hi + length)
    join = lambda a, b: np.concatenate((a[one], b))
    return [join(bucket, ~own), join(name, own), join(first, lo), join(last, hi), np.concatenate((np.minimum(times, 2), np.full(len(lo), 2))), join(place, lo)]


def asked_stretches(batch: pa.RecordBatch, length: int) -> Iterator[tuple[pa.Array, dict[str, np.ndarray], np.ndarray, np.ndarray]]:
    """(keys, fields, data, rows) of the stretches listed in ``asked`` for each text, some at a time.

    ``data`` has their bytes and ``rows`` where each begins and ends.  A text is
    passed on once, however many of its stretches are asked for.
    """
    texts, bounds = text_bytes(batch.column("data"))
    owners, asked = pc.list_parent_indices(batch.column("asked")), batch.column("asked").flatten()
    for lo in range(0, len(asked), BATCH_STRETCHES):
        owner, some = owners.slice(lo, BATCH_STRETCHES), asked.slice(lo, BATCH_STRETCHES)
        fields = {f.name: c.to_numpy(zero_copy_only=False) for f, c in zip(some.type, some.flatten())}
        text = owner.to_numpy()
        begin = bounds[text] + fields["first"]
        end = np.minimum(begin + fields["many"] - 1 + length, bounds[text + 1])
        data = np.concatenate([texts[a:b] for a, b in zip(begin.tolist(), end.tolist())])
        yield batch.column("key").take(owner), fields, data, np.concatenate(([0], np.cumsum(end - begin)))


def passages(data: np.ndarray, rows: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(row, place, at) of every passage, its place counted in its stretch and in all; then the prefix sums."""
    many = np.diff(rows) - length + 1
    row = np.repeat(np.arange(len(many)), many)
    place = np.arange(len(row)) - (np.cumsum(many) - many)[row]
    return row, place, place + rows[row], prefix_sums(data)


def blocks(data: np.ndarray, rows: np.ndarray, bucket: np.ndarray, before: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The stretches' passages in blocks of neighbours: (row, first, many, core, extent).

    ``before`` says how far into its stretch each cover position is.  Blocks are
    laid out from there, so equal passages are in blocks with the same core, the
    bytes that all passages of a block share.  ``extent`` names all bytes of a block.
    """
    row, place, at, sums = passages(data, rows, length)
    width = max(1, min(BLOCK, length // 4))
    number = (before[row] - place) // width
    first = np.flatnonzero(np.concatenate(([True], (number[1:] != number[:-1]) | (row[1:] != row[:-1]))))
    ends = np.append(first[1:], len(row))
    row_of, number = row[first], number[first]
    inner = rows[row_of] + before[row_of] - number * width
    core = mix(fingerprints(sums, inner, inner - width + 1 + length) + bucket[row_of] + mix(number.astype(np.uint64)))
    extent = mix(fingerprints(sums, at[first], at[ends - 1] + length) + (before[row_of] - place[first]).astype(np.uint64))
    return row_of, place[first], ends - first, core, extent


def find_repeats(docs: DataFrame, length: int) -> DataFrame:
    """(key, start, end): stretches of bytes of ``docs`` (key, data) to remove; they may overlap."""
    kind = docs.schema["key"].dataType

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, rows = text_bytes(batch.column(1))
            found, owner = [], []
            for i, (lo, hi) in enumerate(zip(rows, rows[1:])):
                for start in range(lo, hi - length + 1, PART):
                    part = cover(data[start : min(start + PART + length - 1, hi)], length)
                    for c in (2, 3, 5):
                        part[c] = part[c] + start - lo
                    found.append(part)
                    owner.append(np.full(len(part[0]), i))
            if found:
                bucket, name, first, last, times, place = (np.concatenate(c) for c in zip(*found))
                signed = lambda a: pa.array(a.view(np.int64), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.concatenate(owner))), signed(bucket), signed(name), pa.array(first), pa.array(last), pa.array(times), pa.array(place)],
                    names=["key", "bucket", "name", "first", "last", "times", "place"],
                )

    schema = f"key {kind.simpleString()}, bucket long, name long, first long, last long, times long, place long"
    same = Window.partitionBy("bucket", "name")
    rows = docs.mapInArrow(stretches, schema)
    rows = rows.withColumn("least", F.min("name").over(Window.partitionBy("bucket"))).withColumn("most", F.max("name").over(Window.partitionBy("bucket")))
    rows = rows.withColumn("times", F.sum("times").over(same)).withColumn("turn", F.row_number().over(same.orderBy("key", "first")))
    rows = cut(rows.where("times > 1 or least != most").select("key", "bucket", "first", "last", "times", "place", (F.expr("least != most and turn = 1")).alias("open")))
    whole = rows.where("times > 1").select("key", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    # One stretch of each name stands for all in its bucket.
    ask = lambda rows, *fields: rows.groupBy("key").agg(F.collect_list(F.struct(*fields)).alias("asked")).join(docs, "key")
    asked = ask(rows.where("open"), "bucket", "first", (F.col("last") - F.col("first") + 1).alias("many"), "place", "times")
    signed = lambda a: pa.array(a.view(np.int64))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, of, data, rows in (found for b in batches for found in asked_stretches(b, length)):
            row, begin, many, core, extent = blocks(data, rows, of["bucket"].view(np.uint64), of["place"] - of["first"], length)
            yield pa.RecordBatch.from_arrays(
                [keys.take(pa.array(row)), pa.array(of["first"][row] + begin), pa.array(many), pa.array(of["times"][row] == 1), signed(core), signed(extent)],
                names=["key", "start", "many", "single", "core", "extent"],
            )

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, of, data, rows in (found for b in batches for found in asked_stretches(b, length)):
            row, place, at, sums = passages(data, rows, length)
            mark = mix(fingerprints(sums, at, at + length) + of["core"].view(np.uint64)[row])
            yield pa.RecordBatch.from_arrays(
                [keys.take(pa.array(row)), pa.array(of["single"][row]), pa.array(of["first"][row] + place), signed(mark)], names=["key", "single", "start", "mark"]
            )

    # Counts are added up before they are sent, so no task gets all places of a frequent passage.
    # Nothing is cut from here on, so that the texts are dealt out by key only once.
    parts = asked.mapInArrow(split, f"key {kind.simpleString()}, start long, many long, single boolean, core long, extent long")
    met = parts.groupBy("core").agg(F.count("*").alias("times"), (F.min("extent") != F.max("extent")).alias("differ")).where("times > 1")
    met = parts.join(met.select("core", "differ"), "core")
    # Blocks that do not differ are repeated as they are; of the others, the passages are counted.
    equal = met.where("single and not differ").select("key", "start", (F.col("start") + F.col("many") - 1 + length).alias("end"))
    apart = ask(met.where("differ"), F.col("start").alias("first"), "many", "single", "core").mapInArrow(expand, f"key {kind.simpleString()}, single boolean, start long, mark long")
    again = apart.groupBy("mark").agg(F.count("*").alias("times")).where("times > 1")
    apart = apart.where("single").join(again, "mark", "left_semi").select("key", "start", (F.col("start") + length).alias("end"))
    return whole.union(equal).union(apart)


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = 200) -> DataFrame:
    """(key, n_bytes, spans, kept) for every document, whose texts are taken as UTF-8 bytes.

    ``spans`` are the maximal removed stretches (start, end exclusive): all
    bytes in a passage of ``length`` bytes that also starts anywhere else, the
    same document included.  ``kept`` is what is left, as bytes, since a cut
    can split a character.  Texts shorter than ``length``, empty and null ones
    lose nothing.  Keys must be unique and not null.
    """
    docs = docs.select(column(docs, key).alias("key"), text_or_empty(docs, text).cast("binary").alias("data"))
    found = find_repeats(docs, length).groupBy("key").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def make(texts, starts, ends):
        spans, kept = [], []
        for value, lo, hi in zip(texts.to_pylist(), starts, ends):
            merged = merge(lo.values.to_numpy(), hi.values.to_numpy()) if lo.is_valid else []
            bounds = [0, *(x for s in merged for x in s), len(value)]
            kept.append(b"".join(value[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
            spans.append([{"start": a, "end": b} for a, b in merged])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return [pa.array([len(t) for t in texts.to_pylist()], pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())]

    added = "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    out = append_columns(docs.join(found, "key", "left"), ["data", "starts", "ends"], make, added, keep=["key"])
    return out.withColumnRenamed("key", key)


def merge(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Stretches that overlap or touch, as one each."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.concatenate(([True], starts[1:] > reach[:-1])))
    return list(zip(starts[new].tolist(), reach[np.append(new[1:] - 1, len(reach) - 1)].tolist()))
