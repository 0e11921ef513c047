"""JSON queries against a brute-force Python reading of the same documents."""

import json
import os
from collections import Counter

import pytest

from intake.plans import events

INT64 = (-(2**63), 2**63 - 1)


def _reject_constant(name):
    raise ValueError(name)


def load_object(raw):
    """The document as a dict when it is one strict JSON object, else None."""
    if raw is None:
        return None
    try:
        doc = json.loads(raw, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    return doc if isinstance(doc, dict) else None


def is_int64(v):
    return type(v) is int and INT64[0] <= v <= INT64[1]


def string_or_none(v):
    return v if isinstance(v, str) else None


def flatten(raw):
    doc = load_object(raw)
    err = None
    if doc is None:
        err = "MALFORMED_JSON"
    elif doc.get("id") is not None and not is_int64(doc["id"]):
        err = "INVALID_NUMBER:id"
    elif doc.get("event") is not None and not isinstance(doc["event"], str):
        err = "INVALID_TYPE:event"
    elif doc.get("user") is not None and not isinstance(doc["user"], dict):
        err = "INVALID_TYPE:user"
    elif doc.get("tags") is not None and not isinstance(doc["tags"], list):
        err = "INVALID_TYPE:tags"
    if err:
        return (None, "_PARSE_ERROR", None, None, 0, err)
    user = doc.get("user") or {}
    return (doc.get("id"), doc.get("event"), string_or_none(user.get("name")), string_or_none(user.get("tier")),
            len(doc.get("tags") or []), None)


def parse(raw):
    doc = load_object(raw)
    if doc is None:
        return (None, None, None, None)
    i = doc.get("id")
    user = doc.get("user")
    tags = doc.get("tags")
    return (
        i if is_int64(i) else None,
        string_or_none(doc.get("event")),
        (string_or_none(user.get("name")), string_or_none(user.get("tier"))) if isinstance(user, dict) else None,
        tuple(string_or_none(t) for t in tags) if isinstance(tags, list) else None,
    )


def _dirs(data_root):
    out = []
    for name in ("sf0.01", "odd"):
        d = os.path.join(data_root, name)
        out.append(d if os.path.exists(d) else os.path.join(os.path.dirname(data_root), name))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    d = os.path.join(data_root, request.param)
    return d if os.path.exists(d) else os.path.join(os.path.dirname(data_root), request.param)


def _feed(spark, data_dir):
    return {r.feed_offset: r.raw for r in events.event_feed(spark, data_dir).collect()}


def test_flatten_matches(spark, data_dir):
    feed = _feed(spark, data_dir)
    got = {r[0]: tuple(r[1:]) for r in events.json_flatten_tolerant(spark, data_dir).collect()}
    diff = [(k, feed[k], got[k], flatten(feed[k])) for k in feed if got[k] != flatten(feed[k])]
    assert not diff, diff[:5]


def test_parse_schema_matches(spark, data_dir):
    feed = _feed(spark, data_dir)
    got = {}
    for r in events.json_parse_schema(spark, data_dir).collect():
        user = None if r.user is None else (r.user.name, r.user.tier)
        got[r.feed_offset] = (r.id, r.event, user, None if r.tags is None else tuple(r.tags))
    diff = [(k, feed[k], got[k], parse(feed[k])) for k in feed if got[k] != parse(feed[k])]
    assert not diff, diff[:5]


def test_tag_and_tier_counts_match(spark, data_dir):
    feed = _feed(spark, data_dir)
    tags = Counter(t for raw in feed.values() for t in (parse(raw)[3] or ()) if t is not None)
    got = {r.tag: r.events for r in events.event_tag_counts(spark, data_dir).collect()}
    assert got == dict(tags)
    tiers = Counter((p[1], p[2][1] if p[2] else None) for p in map(parse, feed.values()))
    got = {(r.event, r.user_tier): r.events for r in events.event_tier_counts(spark, data_dir).collect()}
    assert got == dict(tiers)


def _text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def path(doc, *keys):
    for k in keys:
        if not isinstance(doc, dict) or doc.get(k) is None:
            return None
        doc = doc[k]
    return _text(doc)


def test_path_extract_matches(spark, data_dir):
    docs = {r.doc_id: r.json_string for r in spark.read.parquet(os.path.join(data_dir, "tracking_docs.parquet")).collect()}
    got = {r.doc_id: tuple(r[1:]) for r in events.json_path_extract(spark, data_dir).collect()}
    diff = []
    for k, raw in docs.items():
        d = load_object(raw)
        want = (path(d, "id"), path(d, "metadata", "timestamp"), path(d, "metadata", "source"), path(d, "payload", "action"))
        if got[k] != want:
            diff.append((k, raw, got[k], want))
    assert not diff, diff[:5]


def _amount(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return repr(v)
    return json.dumps(v, separators=(",", ":"))


def test_message_decode_matches(spark, data_dir):
    log = spark.read.parquet(os.path.join(data_dir, "message_log.parquet")).collect()
    got = {(r.partition, r.offset): tuple(r[2:]) for r in events.message_decode(spark, data_dir).collect()}
    diff = []
    for r in log:
        key = None if r.key is None else bytes(r.key).decode("utf-8", "replace")
        doc = None if r.value is None else load_object(bytes(r.value).decode("utf-8", "replace"))
        if doc is None:
            want = (key, None, None, None)
        else:
            uid = doc.get("user_id")
            want = (key, uid if is_int64(uid) else None, string_or_none(doc.get("action")), _amount(doc.get("amount")))
        if got[(r.partition, r.offset)] != want:
            diff.append((r.partition, r.offset, r.value, got[(r.partition, r.offset)], want))
    assert not diff, diff[:5]


def test_retries_dropped(spark, data_dir):
    log = spark.read.parquet(os.path.join(data_dir, "message_log.parquet")).collect()
    by_pos = {(r.topic, r.partition, r.offset): r for r in log}
    want = Counter()
    for r in log:
        prev = by_pos.get((r.topic, r.partition, r.offset - 1))
        if prev is not None and prev.key == r.key and prev.value == r.value:
            continue
        want[(r.partition, r.offset)] += 1
    got = Counter((r.partition, r.offset) for r in events.message_log_without_retries(spark, data_dir).collect())
    assert got == want


def test_event_replays(spark, data_dir):
    feed = sorted(events.event_feed(spark, data_dir).collect(), key=lambda r: r.feed_offset)
    seen, want = set(), {}
    for r in feed:
        docs, replays = want.get(r.batch_id, (0, 0))
        want[r.batch_id] = (docs + 1, replays + (r.raw in seen))
        seen.add(r.raw)
    got = {r.batch_id: (r.documents, r.replays) for r in events.event_replays(spark, data_dir).collect()}
    assert got == want
