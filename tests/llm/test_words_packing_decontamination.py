import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from intake.llm import decontamination, packing, queries, words

#: Made up for the tests: nulls, empty and blank texts, repeats, white space of all kinds, a very long word.
ODD = [None, "", " ", "\n\t", "one", "one", "Ünï  ÇODE x\x0bY", "a" * 70_000, "x y " * 5000, "\x00 nul", "tail ", "<|endoftext|> end  two\n\n x"]


def test_word_hashes_follow_the_pattern(monkeypatch):
    monkeypatch.setattr(words, "PIECE_BYTES", 4096)
    for classes, pattern in ((words.SPACED, r"[^\x20\x09-\x0D]+"), (words.ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        hashes, bounds, _, heads = words.hash_words(*words.text_bytes(pa.array(ODD)), classes, (3,))
        by_word, by_head = {}, {}
        for i, text in enumerate(ODD):
            lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
            found = re.findall(pattern, lower)
            assert len(found) == bounds[i + 1] - bounds[i]
            for word, value, head in zip(found, hashes[bounds[i] :], heads[bounds[i] :]):
                assert by_word.setdefault(word, value) == value
                assert by_head.setdefault(word.encode()[:3], head) == head
        assert len(set(by_word.values())) == len(by_word) and len(set(by_head.values())) == len(by_head)


def reference_windows(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_contamination(docs, items, width=10):
    where = defaultdict(set)
    for item, text in items:
        w = reference_windows(text)
        n = min(width, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            where[tuple(w[i : i + n])].add(item)
    sizes = {len(k) for k in where}
    out = {}
    for doc, text in docs:
        w, hit, found = reference_windows(text), set(), set()
        for i in range(len(w)):
            for n in sizes:
                if i + n <= len(w) and (k := tuple(w[i : i + n])) in where:
                    hit.update(range(i, i + n))
                    found |= where[k]
        ids = ",".join(sorted(str(x) for x in found if x is not None))
        out[doc] = (len(w), len(hit), len(found - {None}), hashlib.sha256(ids.encode()).hexdigest(), bool(hit))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_contaminated_documents_match_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    docs = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{path}/benchmark.parquet").select("item_id", "text").collect()]
    got = {r[0]: tuple(r)[1:] for r in queries.contaminated_documents(spark, path).collect()}
    assert got == brute_contamination(docs, items)
    assert any(v[-1] for v in got.values())


def test_contamination_of_odd_rows_and_in_blocks(spark):
    texts = [*ODD, "a b c d e f g h i j k l", "z A b-c D e f g h i j", "one", "b c d e f g h i j k", "x x x x x x x x x x x x"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, N_words int")
    rows = [(1, "a b c d e f g h i j k"), (1, "ONE"), (None, "tail"), (4, None), (5, ""), (6, "x " * 10), (7, "x y x"), (7, "x y x")]
    items = spark.createDataFrame(rows, "item_id long, text string")
    want = brute_contamination(enumerate(texts), rows)
    for chars in (1 << 20, 12):
        found = decontamination.find_test_items(docs, items, keep=["doc_id", "N_words"], block_chars=chars).collect()
        assert {r.doc_id: (r.n_words, sum(s.end - s.start for s in r.test_spans)) for r in found} == {k: v[:2] for k, v in want.items()}
        assert {r.doc_id: len(set(r.test_items) - {None}) for r in found} == {k: v[2] for k, v in want.items()}
    kept = decontamination.remove_contaminated(docs.drop("N_words"), items).collect()
    assert {r.doc_id for r in kept} == {k for k, v in want.items() if not v[-1]}
    assert decontamination.find_test_items(docs.limit(0), items).count() == 0
    assert decontamination.find_test_items(docs, items.limit(0)).where("size(test_spans) > 0").count() == 0


def check_packing(rows, texts, length):
    tokenizer = Tokenizer.from_str(queries.vocabulary())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(pieces) == set(texts)
    total = 0
    for doc, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for r in sorted(pieces[doc], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
        total += at
    room = 0
    for s in sequences.values():
        at = 0
        for r in sorted(s, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= length
        room += at if at & (at - 1) == 0 else length
    assert total / room > 0.97


def test_packing_round_trip(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    check_packing(queries.packed_pieces(spark, path).collect(), texts, 1024)


def test_packing_of_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(ODD)], "doc_id long, text string, length string")
    from pyspark.sql import functions as F

    rows = packing.pack(docs.coalesce(1), queries.vocabulary(), keep=["doc_id", "length"], length=64, open_windows=3)
    check_packing(rows.withColumn("ids_crc32", F.crc32("ids")).collect(), dict(enumerate(ODD)), 64)
    assert packing.pack(docs.limit(0), queries.vocabulary()).count() == 0
