"""Strict-JSON helpers as Spark expressions.

Spark's JSON functions are lenient: ``from_json`` ignores trailing text and
accepts single quotes, and it renders a non-string value as text when asked for
a string.  These helpers add the missing strictness without leaving the JVM:

* :func:`is_json_object` accepts exactly one JSON object with nothing but white
  space around it, double-quoted strings only;
* typed fields are read as VARIANT and checked for their type, so a
  value of the wrong JSON type is recognised instead of coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt"
# Options that make from_json reject single-quoted documents and report them.
STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": CORRUPT,
    "mode": "PERMISSIVE",
}
JSON_OBJECT_START = r"^[ \t\n\r]*\{"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_single_json_value(raw: Column | str) -> Column:
    """True when ``raw`` is one complete JSON value with no trailing text.

    ``[raw,0]`` must be an array of exactly two elements, and ``{"a":raw,"z":0}``
    an object with exactly these keys.  Trailing text can close one of the two
    early, but not both.
    """
    raw = _col(raw)
    in_array = F.json_array_length(F.concat(F.lit("["), raw, F.lit(",0]"))) == 2
    in_object = F.json_object_keys(F.concat(F.lit('{"a":'), raw, F.lit(',"z":0}'))) == F.array(F.lit("a"), F.lit("z"))
    return F.coalesce(in_array & in_object, F.lit(False))


def parse_strict(raw: Column | str, schema: str) -> Column:
    """``from_json`` with single quotes rejected and a ``_corrupt`` field (``schema`` must end with it)."""
    return F.from_json(_col(raw), schema, STRICT_OPTIONS)


def is_json_object(raw: Column | str, parsed: Column) -> Column:
    """``raw`` is exactly one strict JSON object; ``parsed`` is its :func:`parse_strict` result."""
    raw = _col(raw)
    return (
        raw.isNotNull()
        & raw.rlike(JSON_OBJECT_START)
        & parsed.isNotNull()
        & parsed.getField(CORRUPT).isNull()
        & is_single_json_value(raw)
    )


def is_strict_document(raw: Column | str) -> Column:
    """``raw`` is exactly one strict JSON object, whatever its fields are."""
    return is_json_object(raw, parse_strict(raw, f"{CORRUPT} STRING"))


def with_plain_scalars(raw: Column | str) -> Column:
    """The document with each string value replaced by ``"s"`` and each number put in quotes as written.

    Spark's JSON functions return strings without their quotes and rewrite
    numbers (``1.50`` as ``1.5``).  On this text they tell strings from other
    values and leave numbers alone.  Escaped quotes and backslashes in keys
    become underscores.
    """
    # Without escaped quotes, every second piece between quotes is a string's content.
    pieces = F.split(F.regexp_replace(_col(raw), r'\\["\\]', "__"), '"', -1)
    pairs = F.arrays_zip(pieces, F.slice(pieces, F.lit(2), F.size(pieces)))

    def plain(pair: Column, i: Column) -> Column:
        piece, following = pair.getField("0"), pair.getField("1")
        return (
            F.when(i % 2 == 0, F.regexp_replace(piece, r"-?[0-9][0-9.eE+-]*", '"$0"'))
            .when(following.rlike(r"^[ \t\n\r]*:"), piece)
            .otherwise("s")
        )

    return F.array_join(F.transform(pairs, plain), '"')


def plain_family(text: Column) -> Column:
    """The JSON type family of a value read as text from :func:`with_plain_scalars`."""
    return (
        F.when(text.isNull(), "null")
        .when(text == "s", "string")
        .when(text.isin("true", "false"), "boolean")
        .when(text.startswith("{"), "object")
        .when(text.startswith("["), "array")
        .when(text.rlike("[.eE]"), "fractional")
        .otherwise("integer")
    )


def is_present(v: Column) -> Column:
    """Present and not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def is_json_int64(v: Column) -> Column:
    return F.schema_of_variant(v) == "BIGINT"


def is_json_string(v: Column) -> Column:
    return F.schema_of_variant(v) == "STRING"


def as_string(v: Column) -> Column:
    """The decoded string when ``v`` is a JSON string; NULL otherwise."""
    return F.when(is_json_string(v), F.variant_get(v, "$", "string"))


def as_int64(v: Column) -> Column:
    """The value when ``v`` is a JSON integer in BIGINT range; NULL otherwise."""
    return F.when(is_json_int64(v), F.variant_get(v, "$", "bigint"))


def as_array(v: Column) -> Column:
    """ARRAY<VARIANT> when ``v`` is a JSON array; NULL otherwise."""
    return F.try_variant_get(v, "$", "array<variant>")


def is_object(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("OBJECT")


def member(v: Column, key: str) -> Column:
    """The value under ``key`` of a JSON object as VARIANT; NULL when absent or not an object."""
    return F.try_variant_get(v, f"$['{key}']", "variant")


# Every well-formed UTF-8 sequence beyond ASCII, with one character standing for each byte.
_UTF8_SEQUENCE = (
    r"[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2}"
)


def utf8_text(b: Column | str) -> Column:
    """Bytes decoded as UTF-8, each byte that is part of no character replaced by U+FFFD."""
    b = _col(b).cast("binary")
    text = b.cast("string")
    # Characters are put between marks; what is left outside of them is replaced.
    marked = F.regexp_replace(F.decode(b, "ISO-8859-1"), f"({_UTF8_SEQUENCE})", "\u0100$1\u0101")
    replaced = F.regexp_replace(marked, r"[\x80-\xFF](?![\x80-\xFF]{0,3}\u0101)", "\u00EF\u00BF\u00BD")
    repaired = F.encode(F.translate(replaced, "\u0100\u0101", ""), "ISO-8859-1").cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(repaired)
