import random

from intake.functions.json import utf8_text


def expected(data: bytes) -> str:
    """Characters found one after another; a byte that starts none is replaced by itself."""
    out, at = "", 0
    while at < len(data):
        for size in (1, 2, 3, 4):
            try:
                out += data[at : at + size].decode("utf-8")
                break
            except UnicodeDecodeError:
                size = 1
        else:
            out += "�"
        at += size
    return out


def test_each_invalid_byte_is_replaced(spark):
    # Made-up bytes: cut-off characters, overlong forms, surrogates and random mixtures.
    given = [b"", b"plain", "é€😀".encode(), b"\xe2\x82", b"a\xe2\x82b", b"\xf0\x9f\x98", b"\xc0\xaf", b"\xed\xa0\x80", b"\xf4\x90\x80\x80", b"\xff\xfe", None]
    pieces = ["é".encode(), "€".encode(), "😀".encode(), b"x", b"\x80", b"\xe2", b"\xf0", b"\xc3", b"\xbf"]
    draw = random.Random(5)
    given += [b"".join(draw.choices(pieces, k=draw.randrange(12))) for _ in range(500)] + [("é" * 50_000).encode() + b"\xe2\x82"]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(given)], "i INT, b BINARY")
    found = {r.i: r.t for r in rows.select("i", utf8_text("b").alias("t")).collect()}
    for i, data in enumerate(given):
        assert found[i] == (None if data is None else expected(data)), data
