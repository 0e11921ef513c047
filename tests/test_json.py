
from intake.operators.drift import schema_drift
from intake.operators.json_ops import decode_messages, extract_paths, flatten_events, infer_json, parse_events, variant_schema_to_ddl

# Documents by what they show, made up for the tests.
DOCS = {
    "blank": "",
    "not json": "see attachment",
    "list": "[1]",
    "cut off": '{"user":{"name":"u3"',
    "single quotes": "{'id':1}",
    "text after": '{"id":1} x',
    "two documents": '{"id":11},{"id":12}]',
    "bracket after": '{"id":1}]',
    "space around": '\t {"event":"\\u00e9\\"q"} \n',
    "repeated key": '{"id":1,"id":2}',
    "only in a repeated one": '{"id":3,"id":4,"extra":true}',
    "nulls": '{"id":null,"event":null,"user":null,"tags":null}',
    "empty": "{}",
    "fraction as id": '{"id":1.0}',
    "text as id": '{"id":"x"}',
    "number as event": '{"event":5}',
    "number as user": '{"user":5}',
    "text as tags": '{"tags":"abc"}',
    "mixed tags": '{"tags":["a",1,null]}',
    "numbers in user": '{"user":{"name":7,"tier":["gold"]},"id":-9}',
    "largest id": '{"id":9223372036854775807,"user":{"tier":"gold","since":2019}}',
    "id too large": '{"id":9223372036854775808}',
}
MALFORMED = ("blank", "not json", "list", "cut off", "single quotes", "text after", "two documents", "bracket after")
REASONS = dict.fromkeys(MALFORMED, "MALFORMED_JSON") | {
    "fraction as id": "INVALID_NUMBER:id", "text as id": "INVALID_NUMBER:id", "id too large": "INVALID_NUMBER:id",
    "number as event": "INVALID_TYPE:event", "number as user": "INVALID_TYPE:user", "text as tags": "INVALID_TYPE:tags",
}


def _df(spark):
    return spark.createDataFrame(list(DOCS.items()), "shows string, raw string")


def test_flatten_tolerant(spark):
    flat = flatten_events(_df(spark), keep=("shows",)).drop("_raw_raw")
    rows = {r.shows: tuple(r)[1:] for r in flat.collect()}
    for shows in DOCS:
        assert rows[shows][-1] == REASONS.get(shows), shows
        if shows in REASONS:
            assert rows[shows][:5] == (None, "_PARSE_ERROR", None, None, 0)
    assert rows["space around"][1] == 'é"q' and rows["repeated key"][0] == 2 and rows["mixed tags"][4] == 3
    assert rows["nulls"] == rows["empty"] == (None, None, None, None, 0, None)
    assert rows["numbers in user"][:4] == (-9, None, None, None)
    assert rows["largest id"][:4] == (2**63 - 1, None, None, "gold")


def test_parse_schema_nulls_wrong_types(spark):
    rows = {r.shows: r for r in parse_events(_df(spark), keep=("shows",)).collect()}
    for shows in (*MALFORMED, "nulls", "empty", "text as id", "number as event", "number as user", "text as tags", "id too large"):
        assert tuple(rows[shows])[1:] == (None, None, None, None), shows
    assert tuple(rows["numbers in user"].user) == (None, None) and rows["largest id"].user.tier == "gold"
    assert rows["mixed tags"].tags == ["a", None, None]


def test_infer_reads_all_documents(spark):
    out = infer_json(_df(spark), keep=("shows",))
    assert out.columns == ["shows", "event", "extra", "id", "tags", "user", "_corrupt_record"]
    rows = {r.shows: r for r in out.collect()}
    assert len(rows) == len(DOCS) and {k for k, r in rows.items() if r._corrupt_record is not None} == set(MALFORMED)
    # A field that only a document with a repeated key has is not lost.
    assert rows["only in a repeated one"].extra is True and rows["only in a repeated one"].id == "4"


def test_infer_adds_no_column_for_repeated_keys(spark):
    docs = spark.createDataFrame([('{"a":1,"a":2}',), ('{"b":{"c":1,"c":"x"}}',)], "raw string")
    out = infer_json(docs)
    assert out.columns == ["a", "b"] and sorted(map(str, out.collect())) == ["Row(a=2, b=None)", "Row(a=None, b=Row(c='x'))"]


def test_messages(spark):
    rows = [
        (0, b"member-1", b'{"user_id":1,"action":"order","amount":1.50}'),
        (1, None, b'{"user_id":"2","action":"refund","amount":"99.99"}'),
        (2, b"k", b'{"user_id":3,"action":"x","amount":100}'),
        (3, b"k", b"\xff{"),
        (4, b"k", None),
        (5, b"k", b'{"user_id":5,"action":7,"amount":null}'),
        (6, b"k", b'{"user_id":6,"action":"a","amount":100.00}'),
    ]
    df = spark.createDataFrame(rows, "offset long, key binary, value binary")
    got = {r.offset: tuple(r) for r in decode_messages(df, keep=("offset",)).collect()}
    assert got[0] == (0, "member-1", 1, "order", "1.5")
    assert got[1] == (1, None, None, "refund", "99.99")
    assert got[2][-1] == "100"
    assert got[3][2:] == (None, None, None) and got[4][2:] == (None, None, None)
    assert got[5][2:] == (5, None, None)
    assert got[6][-1] == "100.0"


def test_path_extract(spark):
    docs = [
        (1, '{"id":5,"metadata":{"timestamp":"2025-01-02","source":null},"payload":{"action":{"b":1,"a":[1]}}}'),
        (2, '{"id":"6","metadata":{"timestamp":1736899200},"payload":[{"action":"x"}]}'),
        (3, '{"id":7,"metadata":{'),
        (4, '{"id":8} trailing'),
    ]
    df = spark.createDataFrame(docs, "doc_id long, j string")
    paths = {"id": "$.id", "ts": "$.metadata.timestamp", "source": "$.metadata.source", "action": "$.payload.action"}
    got = {r.doc_id: tuple(r) for r in extract_paths(df, "j", paths, keep=("doc_id",)).collect()}
    assert got[1] == (1, "5", "2025-01-02", None, '{"b":1,"a":[1]}')
    assert got[2] == (2, "6", "1736899200", None, None)
    assert got[3][1:] == (None,) * 4 and got[4][1:] == (None,) * 4


def test_drift(spark):
    docs = [(1, '{"id":1,"event":"a","user":{},"tags":[]}'), (1, '{"id":2,"event":"b","user":null,"tags":["x"]}'),
            (2, '{"id":1,"event":"a","user":{},"tags":[],"extra":true}'),
            (3, '{"id":1,"event":"a","user":{}}'),
            (4, '{"id":"1","event":"a","user":{},"tags":[]}'), (4, "garbage"), (4, '{"id":1,"id":1}')]
    df = spark.createDataFrame(docs, "batch_id long, raw string")
    rows = {(r.batch_id, r.field, r.family): r for r in schema_drift(df).collect()}
    assert all(r.compatible for (b, _, _), r in rows.items() if b in (1, 2))
    assert rows[(1, "user", "null")].status == "ok" and rows[(1, "user", "object")].documents == 1
    assert rows[(2, "extra", "boolean")].status == "extra" and rows[(2, "extra", "boolean")].expected is None
    assert rows[(3, "tags", "absent")].status == "missing" and not rows[(3, "tags", "absent")].compatible
    assert rows[(4, "id", "string")].status == "retyped" and rows[(4, "id", "string")].documents == 1
    assert not rows[(4, "event", "string")].compatible


def test_repeated_keys_and_numbers_as_written(spark):
    docs = [
        '{"id":5.0,"user":{"tier":"a","tier":"b"}}',
        '{"id":123456789012345678901234567890123456789012,"event":"a: \\" b"}',
        '{"id":1,"id":2}',
        '{"VOIDED":null,"id":"5"}',
    ]
    feed = spark.createDataFrame([(1, i, d) for i, d in enumerate(docs)], "batch_id long, feed_offset long, raw string")
    rows = {r.feed_offset: r for r in parse_events(feed, keep=("feed_offset",)).collect()}
    assert rows[0].user.tier == "b" and rows[0].user.name is None
    seen = {(r.field, r.family): r.documents for r in schema_drift(feed).collect()}
    assert seen == {
        ("id", "fractional"): 1, ("id", "integer"): 1, ("id", "string"): 1, ("user", "object"): 1,
        ("event", "string"): 1, ("VOIDED", "null"): 1, ("tags", "absent"): 3,
    }
    assert "VOIDED" in infer_json(feed).columns


def test_paths_keep_numbers_as_written(spark):
    df = spark.createDataFrame([('{"a":1.50,"b":1e3,"c":{"d":123456789.25,"e":"1.50"},"f":-0,"g":true}',)], "raw string")
    paths = {"a": "$.a", "b": "$.b", "d": "$.c.d", "e": "$.c.e", "f": "$.f", "g": "$.g", "none": "$.a.x"}
    assert tuple(extract_paths(df, "raw", paths).first()) == ("1.50", "1e3", "123456789.25", "1.50", "-0", "true", None)


def test_inferred_types_leave_names_alone():
    schema = "OBJECT<VOIDED: VOID, `a: VOID`: VARIANT, OBJECT: OBJECT<VOID: DECIMAL(3,1)>>"
    assert variant_schema_to_ddl(schema) == "STRUCT<VOIDED: STRING, `a: VOID`: STRING, OBJECT: STRUCT<VOID: DOUBLE>>"
