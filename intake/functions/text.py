"""Text rules as Spark column expressions: stripping, number checks, casts.

All of them stay inside the JVM (no Python UDF), so they take part in
whole-stage code generation and predicate pushdown.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property: U+0009..U+000D, U+0020,
# U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# An ASCII integer with an optional sign.
ASCII_INTEGER = r"^[+-]?[0-9]+\z"
# An ASCII decimal with optional sign, fraction and exponent ("1.", ".5", "2e-3").
ASCII_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Special floating-point words (compared in lower case), with an optional sign.
NAN_WORDS = ("nan", "+nan", "-nan")
POS_INF_WORDS = ("inf", "+inf", "infinity", "+infinity")
NEG_INF_WORDS = ("-inf", "-infinity")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` keeps tabs)."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def is_ascii_integer(c: Column | str) -> Column:
    return _col(c).rlike(ASCII_INTEGER)


def is_ascii_number(c: Column | str) -> Column:
    """Decimal text, or nan / inf / infinity in any case, with an optional sign."""
    c = _col(c)
    return c.rlike(ASCII_DECIMAL) | F.lower(c).isin(*NAN_WORDS, *POS_INF_WORDS, *NEG_INF_WORDS)


def to_integer(c: Column | str, sql_type: str = "bigint") -> Column:
    """The value of ASCII integer text when it fits ``sql_type``; NULL otherwise."""
    c = _col(c)
    return F.when(is_ascii_integer(c), c.try_cast(sql_type))


def to_double(c: Column | str) -> Column:
    """The double value of text accepted by :func:`is_ascii_number`; NULL otherwise.

    Hexadecimal, ``1.5d``, thousands separators and non-ASCII digits are rejected
    even where Java's parser would take them.
    """
    c = _col(c)
    word = F.lower(c)
    return (
        F.when(c.rlike(ASCII_DECIMAL), c.try_cast("double"))
        .when(word.isin(*NAN_WORDS), F.lit(float("nan")))
        .when(word.isin(*POS_INF_WORDS), F.lit(float("inf")))
        .when(word.isin(*NEG_INF_WORDS), F.lit(float("-inf")))
    )


def java_literal_pattern(sep: str) -> str:
    """A Java regex matching ``sep`` literally, for ``split``."""
    return "\\Q" + sep + "\\E"
