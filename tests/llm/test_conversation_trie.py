import pytest

from intake.llm import conversation_trie
from intake.llm.conversation_trie import end_digests, prefix_trie

SCHEMA = "conv_id BIGINT, turn INT, role STRING, text STRING, node STRING"


def trie(spark, rows, silent=None):
    turns = spark.createDataFrame([(*r, "other") for r in rows], SCHEMA)
    nodes, ends = prefix_trie(turns, silent)
    columns = ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    stops = {r.node: r.conversations for r in ends.groupBy("node").agg({"conversations": "collect_list"}).toDF("node", "conversations").collect()}
    return sorted((*(r[c] for c in columns), sorted(sum(stops.get(r.node, []), []))) for r in nodes.collect())


# Made-up chats: 1, 2 and 4 begin alike; 3 has only null turns; 5 repeats a turn.
CHATS = [
    (1, 0, "user", "how are you"), (1, 1, "bot", "fine thanks"),
    (2, 1, "bot", "fine thanks"), (2, 0, "user", "how are you"),
    (4, None, "user", "how are you"), (4, 0, "bot", "so so"),
    (3, None, None, None), (5, 7, "", ""), (5, 7, "", ""), (None, 0, "user", "lost"),
]
NODES = [
    (0, 1, None, 6, 2, 3, 8, [6]),
    (1, 1, 1, 3, 2, 2, 8, []),
    (1, 3, 1, 2, 1, 1, 0, [3]),
    (2, 1, 1, 2, 0, 1, 2, [1, 2]),
    (2, 4, 1, 1, 0, 1, 0, [4]),
    (2, 5, 3, 1, 0, 1, 0, [5]),
]


@pytest.mark.parametrize("most", [2048, 1])
def test_counts_shared_beginnings_whatever_the_shards(spark, monkeypatch, most):
    monkeypatch.setattr(conversation_trie, "SHARD_CONVERSATIONS", most)
    assert trie(spark, CHATS, spark.createDataFrame([(6,), (1,), (None,)], "conv_id BIGINT")) == NODES


def test_no_conversations_give_no_nodes(spark):
    assert trie(spark, []) == []


def test_digest_joins_ascending_ids_of_all_parts(spark):
    import hashlib

    parts = [(b"a", [9, 30]), (b"b", [5]), (b"a", [100, 2])]
    found = {bytes(r.node): r.sha256 for r in end_digests(spark.createDataFrame(parts, "node BINARY, conversations ARRAY<BIGINT>")).collect()}
    assert found == {b"a": hashlib.sha256(b"2,9,30,100").hexdigest(), b"b": hashlib.sha256(b"5").hexdigest()}
