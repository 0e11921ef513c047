import re

import pytest

from intake.llm.license_scan import evaluate, find_licenses
from intake.llm.queries import license_notices

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


@pytest.mark.parametrize("text, expected", [
    ("MIT", (["mit"], 0)),
    ("Apache-2.0 OR GPL-3.0-or-later */", (["apache", "gpl"], 0)),
    ("GPL-2.0-only AND MIT OR CC-BY-NC-4.0", (["gpl", "mit", "cc-by-nc"], 2)),
    ("gpl-2.0+ with Classpath-exception-2.0 and BSD-3-Clause", (["gpl", "bsd"], 1)),
    ("(MIT or LicenseRef-Own) and (MPL-2.0)", (["mit", "licenseref-own", "mpl"], 1)),
    ("MIT and", (["mit"], 0)),
    ("MIT see the file", (["mit"], 0)),
    ("(MIT or", None), (") MIT", None), ("or MIT", None), ("", None),
])
def test_expressions(text, expected):
    assert evaluate(text) == expected


def test_places_tags_and_odd_texts(spark):
    texts = [
        "The MIT  License; mit-license. GNU Lesser General Public License!",
        "# SPDX-License-Identifier: (MIT OR GPL-2.0)\nx SPDX license identifier\nnone",
        "permit licenses, é mit license", None, "", "word " * 300_000 + "MIT License",
    ]
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "id INT, text STRING, n_words STRING")
    found = {r.id: r for r in find_licenses(rows).collect()}
    places = lambda i: [(x.label, x.word) for x in found[i].licenses]
    assert places(0) == [("mit", 1), ("mit", 3), ("lgpl", 6), ("gpl", 7)] and found[0].license_terms == "copyleft"
    assert places(1) == [("mit", 0), ("gpl", 0)] and found[1].license_terms == "permissive" and found[1].n_words == 13
    assert places(2) == [("mit", 3)]
    for i in (3, 4):
        assert (found[i].n_words, found[i].licenses, found[i].license_terms, found[i].license_score) == (0, [], None, 0.0)
    assert places(5) == [("mit", 300_000)] and 0 < found[5].license_score < 1


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_notices_equal_a_word_by_word_search(spark, data_root, size):
    folder = f"{data_root}/{size}"
    expected = []
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        at = [i for i, _ in places]
        expected.append((r.doc_id, len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))))
    found = license_notices(spark, folder)
    assert sorted(map(tuple, found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels").collect())) == sorted(expected)
    assert found.where("score > 0 AND labels = '' OR score = 0 AND labels <> ''").count() == 0
