"""A prefix trie over conversations, built from vertical bitmaps in bounded shards and merged.

A node stands for one distinct sequence of first turns.  It shows how many
conversations share that beginning, and so how many tokens a training run
saves by computing shared beginnings once.

Conversations are dealt to shards of bounded size.  A shard indexes each
(position, turn) to a bitset of its conversations; intersecting a node's bitset
with the postings of the next position yields its children.  Nodes of all
shards meet by a digest of their turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intake.llm.batches import column, text_or_empty
from intake.llm.graphs import cut

#: A shard closes after this many conversations or turns; only a single longer conversation exceeds it.
SHARD_CONVERSATIONS = 2048
SHARD_TURNS = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"

_SHARD_NODES = (
    "shard BIGINT, place INT, parent_place INT, size INT, node BINARY, parent BINARY, depth BIGINT, "
    "words BIGINT, n_convs BIGINT, conv_id BIGINT, ends ARRAY<BIGINT>"
)


def shard_trie(conversations: list[tuple[int, list[bytes], list[int]]], shard: int) -> pa.RecordBatch:
    """The trie of some conversations (id, turn digests, turn words; ascending ids), parents before children."""
    longest = max(len(turns) for _, turns, _ in conversations)
    postings, ended = [{} for _ in range(longest)], [0] * (longest + 1)
    for i, (_, turns, _) in enumerate(conversations):
        ended[len(turns)] |= 1 << i
        for at, turn in enumerate(turns):
            postings[at][turn] = postings[at].get(turn, 0) | 1 << i
    lowest = lambda bits: (bits & -bits).bit_length() - 1
    rows, stack = [], [(-1, 0, (1 << len(conversations)) - 1, b"", None)]
    while stack:
        above, depth, members, node, parent = stack.pop()
        first, place, ends, rest = lowest(members), len(rows), [], members & ended[depth]
        left = members ^ rest
        while rest:
            ends.append(conversations[lowest(rest)][0])
            rest &= rest - 1
        words = conversations[first][2][depth - 1] if depth else 0
        rows.append([shard, place, above, 1, node, parent, depth, words, members.bit_count(), conversations[first][0], ends])
        while left:
            turn = conversations[lowest(left)][1][depth]
            child = left & postings[depth][turn]
            left ^= child
            stack.append((place, depth + 1, child, hashlib.blake2b(node + turn, digest_size=16).digest(), node))
    for row in reversed(rows[1:]):
        rows[row[2]][3] += row[3]
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), *[pa.int64()] * 4, pa.list_(pa.int64())]
    names = [field.split()[0] for field in _SHARD_NODES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tries of as many whole conversations as a shard takes; turns come ordered, after a row without a turn."""
    number, turns, open_shard = TaskContext.get().partitionId() << 32, 0, []
    for batch in batches:
        for conversation, turn, words in zip(*(c.to_pylist() for c in batch.columns)):
            if not open_shard or open_shard[-1][0] != conversation:
                if len(open_shard) >= SHARD_CONVERSATIONS or turns >= SHARD_TURNS:
                    yield shard_trie(open_shard, number)
                    number, turns, open_shard = number + 1, 0, []
                open_shard.append((conversation, [], []))
            if turn is not None:
                open_shard[-1][1].append(turn)
                open_shard[-1][2].append(words)
                turns += 1
    if open_shard:
        yield shard_trie(open_shard, number)


def _subtree_sums(shard: pa.Table) -> pa.Table:
    """Leaves and saved words under each node of one shard, and the parent's smallest conversation."""
    shard = shard.sort_by("place").combine_chunks()
    place, above, size, smallest = (shard[c].to_numpy() for c in ("place", "parent_place", "size", "conv_id"))

    def under(name: str) -> pa.Array:
        total = np.concatenate(([0], np.cumsum(shard[name].to_numpy())))
        return pa.array(total[place + size] - total[place])

    parent = pa.array(smallest[above], pa.int64(), mask=above < 0)
    return pa.table(
        [shard["node"], shard["conv_id"], shard["depth"], parent, shard["n_convs"], shard["n_children"], under("leaves"), under("saved")],
        names=["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"],
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(nodes, ends) of the trie over ``turns`` (conv_id, turn, role, text).

    ``nodes`` has one row per distinct sequence of first turns, the empty one
    included: ``node`` (a digest), ``conv_id`` (the smallest conversation that
    starts so; its first ``depth`` turns are the node's), ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes below, or the
    node itself) and ``saved_tokens`` (words of shared turns that need not be
    computed again, summed over the subtree).  ``ends`` lists for each node the
    conversations that end there, in parts: (node, conversations).

    A null role or text counts as empty, a null ``turn`` comes first, equal
    turn numbers are ordered by role and then arbitrarily but always alike;
    repeated rows are turns of their own.  Turns without a conv_id belong to no
    conversation.  ``conversations`` (conv_id) adds conversations without
    turns.  No conversations give no nodes.  Other columns are ignored.  One
    conversation is held by one task, as digests of its turns.
    """
    role, text = text_or_empty(turns, "role"), text_or_empty(turns, "text")
    digest = F.unhex(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32))
    said = turns.select(
        column(turns, "conv_id").cast("bigint").alias("conv_id"), F.lit(1).alias("said"), column(turns, "turn").alias("turn"),
        role.alias("role"), digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"),
    ).where("conv_id IS NOT NULL")
    if conversations is not None:
        silent = conversations.select(column(conversations, "conv_id").cast("bigint").alias("conv_id"), F.lit(0).alias("said"))
        said = said.unionByName(silent.where("conv_id IS NOT NULL"), allowMissingColumns=True)
    ordered = said.repartition("conv_id").sortWithinPartitions("conv_id", "said", "turn", "role", "digest")
    shards = cut(ordered.select("conv_id", "digest", "words").mapInArrow(_shards, _SHARD_NODES))

    merged = shards.groupBy("node").agg(
        F.min("conv_id").alias("smallest"), F.sum("n_convs").alias("all_convs"), F.min("parent").alias("parent"), F.min("words").alias("words")
    )
    children = merged.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    merged = merged.drop("parent").join(children, "node", "left").fillna(0, "n_children")
    # A node counts once: in the shard of its smallest conversation.
    here = lambda value: F.when(F.col("conv_id") == F.col("smallest"), value).otherwise(0).cast("bigint")
    placed = shards.select("shard", "place", "parent_place", "size", "node", "depth", "conv_id").join(merged, "node").select(
        "shard", "place", "parent_place", "size", "node", "depth", F.col("smallest").alias("conv_id"), F.col("all_convs").alias("n_convs"),
        "n_children", here((F.col("n_children") == 0).cast("bigint")).alias("leaves"), here((F.col("all_convs") - 1) * F.col("words")).alias("saved"),
    )
    columns = "node BINARY, conv_id BIGINT, depth BIGINT, parent_conv_id BIGINT, n_convs BIGINT, n_children BIGINT, n_leaves BIGINT, saved_tokens BIGINT"
    parts = placed.groupBy("shard").applyInArrow(_subtree_sums, columns)
    same = [F.min(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children")]
    nodes = parts.groupBy("node").agg(*same, F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    return nodes, shards.where("size(ends) > 0").select("node", F.col("ends").alias("conversations"))


def _joined_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups, ids = (c.to_pylist() for c in batch.columns)
        starts = [i for i in range(len(ids)) if not i or groups[i] != groups[i - 1]]
        runs = [(groups[a], ids[a], ",".join(map(str, ids[a:b]))) for a, b in zip(starts, [*starts[1:], len(ids)])]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*runs) if runs else [()] * 3, (pa.binary(), pa.int64(), pa.string()))], names=["node", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    made = lambda rows: pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate((pa.binary(), pa.string()))], names=["node", "sha256"])
    node, state = None, None
    for batch in batches:
        done = []
        for group, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if state is not None and group == node:
                state.update(b",")
            else:
                if state is not None:
                    done.append((node, state.hexdigest()))
                node, state = group, hashlib.sha256()
            state.update(ids.encode())
        yield made(done)
    if state is not None:
        yield made([(node, state.hexdigest())])


def end_digests(ends: DataFrame) -> DataFrame:
    """(node, sha256) of the ascending, comma-joined ids of the conversations that end at each node.

    Many copies of one conversation end at one node.  Their ids are sorted and
    joined in parts by all tasks; only the joined parts meet in one.
    """
    ids = ends.select("node", F.explode("conversations").alias("id"))
    runs = ids.repartitionByRange("node", "id").sortWithinPartitions("node", "id").mapInArrow(_joined_runs, "node BINARY, first BIGINT, ids STRING")
    return runs.repartition("node").sortWithinPartitions("node", "first").select("node", "ids").mapInArrow(_digests, "node BINARY, sha256 STRING")
