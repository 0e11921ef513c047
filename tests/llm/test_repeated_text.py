import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from intake.llm import graphs, queries, repeated_text


def brute(texts, length):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(d[p : p + length] for d in data.values() for p in range(len(d) - length + 1))
    out = {}
    for i, d in data.items():
        gone = bytearray(len(d) + 1)
        for p in range(len(d) - length + 1):
            if seen[d[p : p + length]] > 1:
                gone[p : p + length] = b"\x01" * length
        spans = sum(a and not b for a, b in zip(gone, gone[1:]))
        out[i] = (len(d), sum(gone), spans, bytes(c for c, g in zip(d, gone) if not g))
    return out


@pytest.mark.parametrize("length,part", [(12, 1 << 19), (30, 64)])
def test_removal_matches_brute_force(spark, monkeypatch, length, part):
    """Made up for the test: copies, shared passages, long runs of one character, repeats within a text."""
    monkeypatch.setattr(repeated_text, "PART", part)
    r = random.Random(length)
    passages = ["".join(r.choices("ab é", k=r.randrange(5, 90))) for _ in range(12)]
    texts = [None, "", "a" * 500, "a" * 501 + "b", "ab" * 100, "x" * length, "x" * length, "x" * (length - 1)]
    texts += ["".join(r.choice(passages) if r.random() < 0.4 else "".join(r.choices("abc", k=r.randrange(40))) for _ in range(r.randrange(8))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    found = {
        x.doc_id: (x.n_bytes, sum(s.end - s.start for s in x.spans), len(x.spans), bytes(x.kept))
        for x in repeated_text.remove_repeats(docs, length=length).collect()
    }
    assert found == brute(dict(enumerate(texts)), length)
    assert repeated_text.remove_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_match_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    want = {i: (n, gone, spans, hashlib.sha256(kept).hexdigest()) for i, (n, gone, spans, kept) in brute(texts, 200).items()}
    assert {r[0]: tuple(r)[1:] for r in queries.repeated_passages(spark, path).collect()} == want


def test_no_task_gets_all_places_of_a_frequent_string(spark, monkeypatch):
    """Made up for the test: one line in every text, with different words around it."""
    r = random.Random(5)
    word = lambda: "".join(r.choices("abcdefgh", k=6))
    line = "this line stands in every text, though no passage does. " * 2
    texts = [" ".join(word() for _ in range(20)) + line + " ".join(word() for _ in range(20)) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "key long, data string").select("key", F.col("data").cast("binary").alias("data"))
    # Only the first cut, of the stretches, is made, so that the plan shows how their texts are dealt out.
    cuts = []
    monkeypatch.setattr(repeated_text, "cut", lambda df: cuts.append(df) or (graphs.cut(df) if len(cuts) == 1 else df))
    found = repeated_text.find_repeats(docs, 200)
    assert found.count() == 0
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(bucket" not in plan


def test_a_long_text_is_read_once_for_all_its_stretches(spark, monkeypatch):
    """Made up for the test: long texts of shared lines, each time between other words."""
    monkeypatch.setattr(repeated_text, "BATCH_STRETCHES", 7)
    r = random.Random(6)
    word = lambda: "".join(r.choices("abcdefgh", k=6))
    lines = [" ".join(word() for _ in range(17)) for _ in range(40)]
    texts = [" ".join(f"{r.choice(lines)} {word()} {word()}" for _ in range(200)) for _ in range(4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = repeated_text.remove_repeats(docs, length=100)
    got = {x.doc_id: (x.n_bytes, sum(s.end - s.start for s in x.spans), len(x.spans), bytes(x.kept)) for x in found.collect()}
    assert got == brute(dict(enumerate(texts)), 100)
    # One row for each stretch, with the whole text beside it, would take time by the square of a text's length.
    data = docs.select(F.col("doc_id").alias("key"), F.col("text").cast("binary").alias("data"))
    assert "substring(data" not in repeated_text.find_repeats(data, 100)._jdf.queryExecution().optimizedPlan().toString()
