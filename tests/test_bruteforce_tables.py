"""Drift, staff parsers and text scans against brute-force Python over the same tables."""

import json
import math
import os
import uuid
from collections import Counter, defaultdict

import pytest

from intake.plans import events, staff
from intake.sources.files import text_scan
from tests.test_json_bruteforce import load_object

EXPECTED = {"id": "integer", "event": "string", "user": "object", "tags": "array"}
# The characters with the Unicode White_Space property.
WS = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    d = os.path.join(data_root, request.param)
    return d if os.path.exists(d) else os.path.join(os.path.dirname(data_root), request.param)


def family(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "fractional"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def _no_dup_keys(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def counted(raw):
    if load_object(raw) is None:
        return None
    try:
        return json.loads(raw, object_pairs_hook=_no_dup_keys)
    except ValueError:
        return None


def test_schema_drift(spark, data_dir):
    feed = spark.read.parquet(os.path.join(data_dir, "event_feed.parquet")).collect()
    obs, docs = Counter(), Counter()
    batches = set()
    for r in feed:
        batches.add(r.batch_id)
        d = counted(r.raw)
        if d is None:
            continue
        docs[r.batch_id] += 1
        for k, v in d.items():
            obs[(r.batch_id, k, family(v))] += 1
    want = {}
    for (b, f, fam), n in obs.items():
        exp = EXPECTED.get(f)
        status = "extra" if exp is None else ("ok" if fam in ("null", exp) or (exp, fam) == ("fractional", "integer") else "retyped")
        want[(b, f, fam)] = [exp, n, status]
    for b in batches:
        for f in EXPECTED:
            if not any(key[0] == b and key[1] == f for key in obs):
                want[(b, f, "absent")] = [EXPECTED[f], docs[b], "missing"]
    broken = {b for (b, _, _), v in want.items() if v[2] in ("missing", "retyped")}
    for k, v in want.items():
        v.append(k[0] not in broken)
    got = {(r.batch_id, r.field, r.family): [r.expected, r.documents, r.status, r.compatible]
           for r in events.schema_drift(spark, data_dir).collect()}
    assert got == want


def _strip(s):
    return s.strip(WS)


def _int(s, lo, hi):
    import re

    if not re.fullmatch(r"[+-]?[0-9]+", s, re.ASCII):
        return None
    v = int(s)
    return v if lo <= v <= hi else None


def _num(s):
    import re

    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", s, re.ASCII) or re.fullmatch(
        r"[+-]?(nan|inf|infinity)", s, re.IGNORECASE
    ):
        return float(s)
    return None


def payroll(line):
    p = [_strip(x) for x in line.split(",")]
    if len(p) < 3:
        return (None, None, None, f"Expected 3 fields, got {len(p)}")
    name, age, salary = p[:3]
    a = _int(age, -(2**31), 2**31 - 1) if age else None
    if age and a is None:
        return (None, None, None, "INVALID_NUMBER:age")
    s = _num(salary) if salary else None
    if salary and s is None:
        return (None, None, None, "INVALID_NUMBER:salary")
    return (name or None, a, s, None)


def _key(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_delimited_tolerant(spark, data_dir):
    lines = [r.line for r in spark.read.parquet(os.path.join(data_dir, "payroll_lines.parquet")).collect()]
    got = Counter(_key(r) for r in staff.delimited_tolerant(spark, data_dir).collect())
    assert got == Counter(_key(payroll(x)) for x in lines)


def test_delimited_strict(spark, data_dir):
    lines = [r.line for r in spark.read.parquet(os.path.join(data_dir, "roster_lines.parquet")).collect()]
    want = []
    for x in lines:
        p = [_strip(v) for v in x.split(",")]
        assert len(p) >= 3
        age = _int(p[1], -(2**31), 2**31 - 1) if p[1] else None
        assert not p[1] or age is not None
        want.append((p[0], age, p[2]))
    assert Counter(map(tuple, staff.delimited_strict(spark, data_dir).collect())) == Counter(want)


def test_text_scan_round_trip(spark, data_dir, scratch):
    rows = spark.read.parquet(os.path.join(data_dir, "claim_text.parquet")).collect()
    files = defaultdict(list)
    for r in rows:
        files[r.file_name].append((r.line_no, r.line))
    folder = os.path.join(scratch, uuid.uuid4().hex)
    for i, (name, lines) in enumerate(sorted(files.items())):
        path = os.path.join(folder, f"{i:05d}.psv")
        os.makedirs(folder, exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for _, line in sorted(lines)))
    got = Counter(r.value for r in text_scan(spark, folder).collect())
    assert got == Counter(r.line for r in rows)


def test_string_upper(spark, data_dir):
    from intake.plans.claims import string_upper

    rows = string_upper(spark, data_dir).collect()
    assert all(r.name_upper == (None if r.name is None else r.name.upper()) for r in rows)
    assert all(r.name_upper is None or r.name_upper.upper() == r.name_upper for r in rows)
