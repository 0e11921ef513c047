import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from intake.llm import lm_scoring, queries, words


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scores_of_documents(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    held = lambda i: zlib.crc32(str(i).encode()) % 5 == 1
    counts = Counter(t for i, text in texts.items() if not held(i) for t in tokens(text))
    n = sum(counts.values())
    rows = queries.language_scores(spark, path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(r.doc_id), len(own), sum(t in counts for t in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (len(counts) + 1))) for t in own), rel=1e-9)


def test_context_tree_beats_word_frequencies_on_held_out_texts(spark, data_root):
    out = queries.language_scores(spark, os.path.join(data_root, "sf0.1")).where("held_out").collect()
    assert sum(r.score > r.base_score for r in out) > 0.8 * len(out)


def test_probabilities_add_up_and_follow_the_training_texts(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(["abab abab", "ab ba", None, "", "É ab"] * 5)], "doc_id long, text string")
    tree = lm_scoring.train(docs).tree
    assert np.allclose((10.0 ** tree.scores.astype(float)).sum(axis=1), 1, atol=1e-4)
    by_word = lambda *t: tree.score_words(*words.text_bytes(pa.array(t, pa.string())))
    score = lambda *t: [by_word(x).sum() for x in t]
    seen, other = score("abab abab", "qxqx qxqx")
    assert seen > other + 5
    # A text's score depends on no other text, nor on the kind and number of its white spaces.
    assert np.allclose(by_word("x", "AB\n\n ba ", None), [*by_word("x"), *by_word("ab ba"), *by_word("")])


@pytest.mark.parametrize("common", [1, 1 << 21])
def test_scores_mix_the_tree_with_the_frequencies_of_all_words(spark, monkeypatch, common):
    monkeypatch.setattr(lm_scoring, "COMMON_WORDS", common)
    texts = ["ab cd ab", "ab ef", "cd", None, "", "ab", " new\tab  "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = lm_scoring.train(docs.where("doc_id < 6"))
    counts = Counter(t for text in texts[:6] for t in tokens(text))
    whole = sum(counts.values()) + 0.5 * (len(counts) + 1)
    for r in lm_scoring.score(docs, model).collect():
        *own, end = tokens(texts[r.doc_id])
        by_tree = 10 ** model.tree.score_words(*words.text_bytes(pa.array([texts[r.doc_id]], pa.string())))
        by_count = np.array([(counts[t] + 0.5) / whole for t in own] or [0.0])
        by_count[-1] *= (counts[end] + 0.5) / whole
        assert r.score == pytest.approx(np.log10((by_tree + by_count) / 2).sum(), rel=1e-6)


def by_hand(model, trained, text):
    """The score of a text, from the model's tree and plain counts of all that stands in the training texts."""
    stream = lambda t: b"\n" * 6 + " ".join(tokens(t)[:-1]).encode() + b"\n"
    after, before = Counter(), Counter()
    for t in map(stream, trained):
        for i in range(6, len(t)):
            after.update(t[i - d : i + 1] for d in range(1, 7))
            before.update(t[i - d : i] for d in range(1, 7))
    own, by_context, value = stream(text), [], 0.0
    for i in range(6, len(own)):
        node = model.tree.leaves(np.array([int.from_bytes(own[i - 6 : i + 1], "big")], np.uint64))[0]
        chance = 10.0 ** float(model.tree.scores[node, own[i]])
        for d in range(model.tree.level[node] + 1, 7):
            chance = (after[own[i - d : i + 1]] + lm_scoring.PRIOR * chance) / (before[own[i - d : i]] + lm_scoring.PRIOR)
        value += math.log10(chance)
        if own[i] in b" \n":
            by_context.append(value)
            value = 0.0
    counts = Counter(w for t in trained for w in tokens(t))
    frequency = lambda w: (counts[w] + 0.5) / (sum(counts.values()) + 0.5 * (len(counts) + 1))
    *own, end = tokens(text)
    by_count = [frequency(w) for w in own] or [0.0]
    by_count[-1] *= frequency(end)
    return sum(math.log10((10**a + b) / 2) for a, b in zip(by_context, by_count, strict=True))


@pytest.mark.parametrize("block", [64, 1 << 24])
def test_contexts_too_rare_for_the_tree_count_in_full(spark, monkeypatch, block):
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", block)
    texts = ["the cat sat on the mat", "A cat is on a mat", "É the dog", None, "", "the  dog\tsat"]
    asked = [*texts, "the cat is a dog", "unseen words", "the cat sat on the mat"]
    model = lm_scoring.train(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), contexts=8)
    assert (model.tree.level < 6).any()
    rows = lm_scoring.score(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(asked)))
    for r in rows:
        assert r.score == pytest.approx(by_hand(model, texts, asked[r.doc_id]), rel=1e-6)


def test_rare_words_of_a_larger_corpus_are_learned(spark):
    # Too rare for a context of their own in the tree, but not for the tables of contexts and words.
    filler = [(i, "aa bb cc dd " * 50) for i in range(200)]
    docs = spark.createDataFrame([*filler, (900, "zyxwvut"), (901, "zyxwvut")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "zyxwvut")], "doc_id long, text string")
    found = []
    for rows in (docs, docs.where("doc_id < 900")):
        model = lm_scoring.train(rows, contexts=100)
        found.append(lm_scoring.score(asked, model).first().score)
        assert found[-1] == pytest.approx(by_hand(model, [r.text for r in rows.collect()], "zyxwvut"), rel=1e-6)
    # By its frequency alone, the word is about five times as likely; its contexts tell far more.
    assert found[0] - found[1] > math.log10(5) + 1


def test_counts_take_few_bytes_on_disk(spark, scratch):
    # Made up for the test: random letters, so that almost every context is a different one.
    letters = np.random.default_rng(1).choice(list("abcdefghijklmnop     "), (200, 1000))
    docs = spark.createDataFrame([(i, "".join(row)) for i, row in enumerate(letters)], "doc_id long, text string")
    folder = os.path.dirname(scratch)
    used = lambda: sum(os.path.getsize(os.path.join(path, f)) for path, _, files in os.walk(folder) for f in files)
    before = used()
    model = lm_scoring.train(docs)
    assert model.size > 150_000
    assert used() - before < 10 * model.size


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert lm_scoring.score(docs, lm_scoring.train(docs.limit(0))).count() == 2
    assert lm_scoring.score(docs.limit(0), lm_scoring.train(docs)).count() == 0


def test_rows_with_null_or_repeated_keys_are_scored_apart(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b c"), (7, "a"), (7, "a")], "doc_id long, text string")
    rows = lm_scoring.score(docs, lm_scoring.train(docs)).select("doc_id", "n_tokens").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([(None, 3), (None, 4), (7, 2), (7, 2)], key=str)
