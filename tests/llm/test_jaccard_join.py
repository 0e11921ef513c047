import os
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from intake.llm import graphs, jaccard_join, queries


def gram_set(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


def brute_groups(texts, n, percent):
    """Union-find over all pairs that share an n-gram and are similar."""
    sets = {i: gram_set(t, n) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    seen, same = defaultdict(list), {}
    for i in sorted(texts):
        frozen = frozenset(sets[i])
        if frozen in same:
            parent[root(i)] = root(same[frozen])
            continue
        if frozen:
            same[frozen] = i
        for j in {j for g in sets[i] for j in seen[g]}:
            both = len(sets[i] & sets[j])
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
        for g in sets[i]:
            seen[g].append(i)
    return {i: (len(sets[i]), root(i)) for i in texts}


def families(seed):
    """Made up for the test: chains of texts that drift apart, copies, and texts that only share a passage."""
    r = random.Random(seed)
    word = lambda: "".join(r.choices("abcde", k=3))
    passage = [word() for _ in range(30)]
    texts = [None, "", " \n", "one two", "One two", "one", *["a b c d e"] * 3]
    for _ in range(25):
        words = [word() for _ in range(r.choice([5, 8, 20, 60, 120]))] + passage * r.randrange(2)
        for _ in range(r.randrange(1, 12)):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(r.randrange(1 + len(words) // 30)):
                words[r.randrange(len(words))] = word()
            if r.random() < 0.3:
                words = words[: -r.randrange(1, 4)] or words
    r.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("n,percent", [(4, 85), (5, 80), (1, 60)])
def test_groups_match_all_pairs(spark, n, percent):
    texts = families(percent)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, size string")
    found = {r.doc_id: (r.n_grams, r.component) for r in jaccard_join.similar_groups(docs, n=n, percent=percent).collect()}
    want = brute_groups(texts, n, percent)
    assert found == want
    kept = jaccard_join.keep_one_of_each_group(docs, n=n, percent=percent)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {c for _, c in want.values()}


def test_large_sets_are_told_apart_without_their_texts(spark):
    """Random texts made up for the test: one of 3,000 words, edited and longer copies of it, and another."""
    r = random.Random(1)
    words, other = ([f"w{r.randrange(10**6)}" for _ in range(3000)] for _ in range(2))
    edited = [w if i % 100 else "new" for i, w in enumerate(words)]
    texts = {1: words, 2: edited, 3: words + other[:300], 4: other, 5: words[:5] + other[5:]}
    grams = {i: jaccard_join.ngram_sets(pa.array([" ".join(t)]), 5)[0] for i, t in texts.items()}
    large = [(i, len(g), bytearray(jaccard_join.parities(g))) for i, g in grams.items()]
    large = spark.createDataFrame(large, "id long, size long, parities binary")
    pairs = spark.createDataFrame([(a, b) for a in texts for b in texts if a < b] + [(1, 9)], "a long, b long")
    kept = {tuple(p) for p in jaccard_join.drop_unlike_large_sets(pairs, large, 80).collect()}
    # A pair with a small set, which has no parities, always stays.
    assert kept == {(1, 2), (1, 3), (4, 5), (1, 9)} | ({(2, 3)} & kept)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.similar_groups(docs).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_match_all_pairs(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    assert {r[0]: tuple(r)[1:] for r in queries.similar_documents(spark, path).collect()} == brute_groups(texts, 4, 85)


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(129, 50), (7, 7)]
    found = dict(graphs.components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 50 for i in (50, *range(100, 130))}


def test_one_of_each_group_stays_whatever_the_keys(spark):
    """Made up for the test: null keys, repeated rows, and a key that two unlike texts share."""
    one, two, three = ("".join(f"{w}{i} " for i in range(40)) for w in ("a", "b", "c"))
    rows = [(None, one), (None, two), (None, two + "end"), (7, three), (7, three), (7, "short and unlike"), (3, three + "end"), (None, None)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, ROW int")
    found = jaccard_join.keep_one_of_each_group(docs)
    assert found.schema == docs.schema
    kept = sorted(((r.doc_id, r.text) for r in found.collect()), key=str)
    assert kept == sorted([(None, one), (None, two), (7, "short and unlike"), (3, three + "end"), (None, None)], key=str)
