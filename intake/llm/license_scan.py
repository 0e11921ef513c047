"""Licence notices and identifier tags in texts, found in one pass over each text by an Aho-Corasick automaton.

The expression after an identifier tag, such as ``(MIT OR GPL-2.0) AND CC0-1.0``,
is evaluated by a shunting-yard parser to the terms that a user has to accept.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame

from intake.llm.batches import append_columns
from intake.llm.words import text_bytes

#: Words of notices, and the licence that each names.
NOTICES = {
    "affero general public license": "agpl",
    "all rights reserved": "proprietary",
    "apache license": "apache",
    "boost software license": "boost",
    "bsd license": "bsd",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
    "eclipse public license": "epl",
    "general public license": "gpl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "this is free and unencumbered software": "unlicense",
}
TAG = "spdx license identifier"

#: Terms from the freest to the strictest; a licence of no list is taken as restricted.
TERMS = {
    "permissive": ("apache", "boost", "bsd", "cc-by", "cc0", "isc", "mit", "unlicense", "zlib"),
    "weak copyleft": ("cc-by-sa", "epl", "lgpl", "mpl"),
    "copyleft": ("agpl", "gpl"),
    "restricted": ("cc-by-nc", "cc-by-nd", "proprietary"),
}
_LEVELS = {name: level for level, names in enumerate(TERMS.values()) for name in names}
_STRICTEST = len(TERMS) - 1
#: How sure one notice phrase, or one tag with a valid expression, makes that the text states a licence.
NOTICE_WEIGHT, TAG_WEIGHT = 0.8, 0.95

_BINDS = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*(\(|\)|[A-Za-z0-9][A-Za-z0-9.+:-]*)")
_CLEAN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def family(identifier: str) -> str:
    """The licence family of an identifier: ``bsd`` for ``BSD-3-Clause``; the identifier itself if unknown."""
    name = identifier.lower().rstrip("+")
    known = [f for f in _LEVELS if name == f or name.startswith(f + "-")]
    return max(known, key=len, default=name)


def _tokens(text: str) -> tuple[list[str], int]:
    """The words and parentheses at the start of a text that can continue an expression, and how many form a whole one."""
    tokens, whole, depth, at, operand = [], 0, 0, 0, True
    while found := _TOKEN.match(text, at):
        token, at = found[1], found.end()
        binds = token.lower() in _BINDS
        if token == "(" if not operand else token == ")" or binds:
            break
        if not operand and not binds and token != ")":
            break
        depth += (token == "(") - (token == ")")
        if depth < 0:
            break
        tokens.append(token)
        operand = token == "(" or binds
        if not operand and not depth:
            whole = len(tokens)
    return tokens, whole


def evaluate(text: str) -> tuple[list[str], int] | None:
    """(families, level) of the longest licence expression at the start of ``text``; None if there is none.

    Levels index :data:`TERMS`.  Of ``a OR b`` the freer terms hold, of ``a AND
    b`` the stricter; an exception (``WITH``) turns copyleft into weak copyleft.
    """
    tokens, whole = _tokens(text)
    if not whole:
        return None
    names, values, waiting = [], [], []

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        values.append(min(left, right) if operator == "or" else max(left, right) if operator == "and" else 1 if left == 2 else left)

    for token in tokens[:whole]:
        word = token.lower()
        if word == "(":
            waiting.append(word)
        elif word == ")":
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif word in _BINDS:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[word]:
                apply()
            waiting.append(word)
        else:
            exception = bool(waiting) and waiting[-1] == "with"
            if not exception:
                names.append(family(token))
            values.append(0 if exception else _LEVELS.get(names[-1], _STRICTEST))
    while waiting:
        apply()
    return names, values[0]


def automaton():
    import ahocorasick

    phrases = ahocorasick.Automaton()
    for phrase in (*NOTICES, TAG):
        phrases.add_word(f" {phrase} ", phrase)
    phrases.make_automaton()
    return phrases


def scan(text: bytes, phrases) -> tuple[int, list[dict], str | None, float]:
    """(words, findings by place, terms, score) of one text."""
    clean = text.translate(_CLEAN)
    words = b" " + re.sub(rb"  +", b" ", clean).strip() + b" "
    count = words.count(b" ") - 1 if len(words) > 2 else 0
    found, levels, doubt, tags, at, number = [], [], 1.0, None, 0, 0
    # One character per byte, so places in both are the same.
    for last, phrase in phrases.iter(words.decode("latin-1")):
        start = last - len(phrase) - 1
        number += words.count(b" ", at, start) - words.count(b" ", start, at)
        at = start
        if phrase != TAG:
            found.append({"label": NOTICES[phrase], "word": number, "phrase": phrase})
            levels.append(_LEVELS[NOTICES[phrase]])
            doubt *= 1 - NOTICE_WEIGHT
            continue
        # Tags come in order in the text as it was, too.
        tags = tags or re.finditer(rb"(?<![^ ])spdx +license +identifier(?![^ ])", clean)
        end = next(tags).end()
        line = text.find(b"\n", end)
        expression = text[end : line if line >= 0 else len(text)].decode("utf-8", "replace").lstrip(" \t:=\"'")
        if value := evaluate(expression):
            found += [{"label": name, "word": number, "phrase": phrase} for name in value[0]]
            levels.append(value[1])
            doubt *= 1 - TAG_WEIGHT
    found.sort(key=lambda f: (f["word"], f["phrase"]))
    return count, found, list(TERMS)[max(levels)] if levels else None, 1 - doubt


def find_licenses(docs: DataFrame, text: str = "text", keep=None) -> DataFrame:
    """Append what a text says about its licence.

    ``n_words`` counts its words (runs of ASCII letters, digits and all
    characters beyond ASCII).  ``licenses`` lists each place: ``label``,
    ``word`` (its number, from 0) and the ``phrase`` found there.
    ``license_terms`` are the strictest terms of all findings, null without
    any; ``license_score`` is how surely the text states a licence, from 0 to 1.
    A null text counts as empty and finds nothing.  Every row is kept, repeated
    ones too; a column that has one of these names is replaced.
    """
    added = "n_words BIGINT, licenses ARRAY<STRUCT<label: STRING, word: BIGINT, phrase: STRING>>, license_terms STRING, license_score DOUBLE"
    place = pa.struct([("label", pa.string()), ("word", pa.int64()), ("phrase", pa.string())])
    kinds = (pa.int64(), pa.list_(place), pa.string(), pa.float64())

    def make(texts: pa.Array) -> list[pa.Array]:
        phrases = automaton()
        data, rows = text_bytes(texts)
        scanned = [scan(data[a:b].tobytes(), phrases) for a, b in zip(rows[:-1], rows[1:])]
        return [pa.array([row[i] for row in scanned], kind) for i, kind in enumerate(kinds)]

    return append_columns(docs, [text], make, added, keep)
