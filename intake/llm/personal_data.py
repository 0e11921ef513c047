"""Find and mask personal data with Spark's own string functions.

Regular expressions propose spans, checksums (Luhn, mod 97) and value ranges
confirm them, and words just before a span raise its score.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intake.llm.batches import column, text_or_empty

#: How far before a span a context word counts, in characters.
CONTEXT_CHARS = 40
THRESHOLD = 0.5


def _characters(text: Column) -> Column:
    return F.split(text, "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check: every second digit from the right counts double."""
    doubled = lambda c, i: F.when(i % 2 == 0, c).otherwise(c * 2 - F.when(c > 4, 9).otherwise(0))
    each = F.transform(_characters(F.reverse(digits)), lambda c, i: doubled(c.cast("int"), i))
    return F.aggregate(each, F.lit(0), lambda total, x: total + x) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an account number (IBAN) leaves 1 modulo 97, letters read as 10 to 35 and the first four characters last."""
    value = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    shift = lambda c: F.when(c.between("0", "9"), 10).otherwise(100)
    moved = F.concat(F.substr(account, F.lit(5)), F.substr(account, F.lit(1), F.lit(4)))
    return F.aggregate(_characters(moved), F.lit(0), lambda rest, c: (rest * shift(c) + value(c)) % 97) == 1


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _card(match: Column) -> Column:
    digits = _digits(match)
    return F.when(F.length(digits).between(14, 19), luhn(digits)).otherwise(False)


def _address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
        F.split(match, r"\."), lambda part: F.right(part, F.lit(3)).cast("int") <= 255
    )


def _always(match: Column) -> Column:
    return F.lit(True)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``pattern`` must not match the empty string.  A match is dropped unless it
    is ``valid``; its score is ``score``, raised by 0.4 by a ``context`` word.
    ``hint`` is a cheap pattern that every text with a match also matches.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column] = _always
    score: float = 1.0
    context: str = ""
    hint: str = "[0-9]"


# The patterns find the same leftmost matches as their plain forms, in linear time: repetitions never give back
# characters, and a search starts only where a run of characters starts or the last match ended.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", hint="@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _address),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _card),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(10, 15), hint=r"\+[0-9]"),
    Kind(
        "iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        lambda m: mod_97(F.replace(m, F.lit(" "), F.lit(""))), hint="[A-Z]{2}[0-9]{2}",
    ),
    Kind("access_key", r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])", hint="AKIA"),
    Kind(
        "secret", r"(?<![A-Za-z0-9])[A-Za-z0-9]{16,64}+(?![A-Za-z0-9])",
        lambda m: m.rlike("[0-9]") & m.rlike("[A-Za-z]"), 0.2, r"(?i)(?:password|passwd|secret|token|api.?key)[\x20\"':=]*$",
    ),
)


def _matches(text: Column, kind: Kind) -> Column:
    """Each match with the text before it, back to the last match; then the text after the last, without a match."""
    found = F.when(text.rlike(kind.hint), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)))
    between = F.when(text.rlike(kind.hint), F.split(text, kind.pattern, -1)).otherwise(F.array(text))
    return F.arrays_zip(between.alias("before"), F.coalesce(found, F.array().cast("array<string>")).alias("match"))


def _score(kind: Kind, before: Column) -> Column:
    if not kind.context:
        return F.lit(kind.score)
    near = F.right(before, F.lit(CONTEXT_CHARS)).rlike(kind.context)
    return F.lit(kind.score) + F.when(near, 0.4).otherwise(0.0)


def _accepted(kind: Kind, x: Column) -> Column:
    return F.when(x["match"].isNull(), False).otherwise(kind.valid(x["match"]) & (_score(kind, x["before"]) >= THRESHOLD))


def _spans(text: Column, order: int, kind: Kind) -> Column:
    """The accepted matches of a kind as (start, order, end, kind, score), in code points."""
    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["before"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind.name).alias("kind"),
            _score(kind, x["before"]).cast("double").alias("score"),
        )
        return F.struct(
            end.alias("at"), F.when(_accepted(kind, x), F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans")
        )

    none = F.array().cast("array<struct<start: int, order: int, end: int, kind: string, score: double>>")
    found = F.aggregate(_matches(text, kind), F.struct(F.lit(0).alias("at"), none.alias("spans")), step)["spans"]
    return F.when(text.rlike(kind.hint), found).otherwise(none)


def find_personal_data(
    docs: DataFrame, text: str = "text", kinds: Sequence[Kind] = KINDS, keep: Sequence[str] | None = None
) -> DataFrame:
    """Append ``personal_data``: array<struct<start, order, end, kind, score>>, sorted by start and kind.

    Positions count code points, the end exclusive.  Matches of one kind do not
    overlap; those of different kinds can.  Null and empty texts have none.  A
    column that is already called ``personal_data`` is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() != "personal_data"]
    own = text_or_empty(docs, text)
    spans = F.array_sort(F.concat(*(_spans(own, i, kind) for i, kind in enumerate(kinds))))
    return docs.select(*(column(docs, c) for c in keep), spans.alias("personal_data"))


def mask_personal_data(docs: DataFrame, text: str = "text", kinds: Sequence[Kind] = KINDS) -> DataFrame:
    """Every document with its personal data replaced by the kind in brackets, such as ``[EMAIL]``.

    Kinds are masked one after the other, so an overlap goes to the first.
    Null texts stay null; all columns and rows stay.
    """
    for kind in kinds:
        docs = docs.withColumn(text, _masked(column(docs, text), kind))
    return docs


def _masked(text: Column, kind: Kind) -> Column:
    def shown(x: Column) -> Column:
        match = F.when(_accepted(kind, x), f"[{kind.name.upper()}]").otherwise(F.coalesce(x["match"], F.lit("")))
        return F.concat(x["before"], match)

    return F.when(text.rlike(kind.hint), F.array_join(F.transform(_matches(text, kind), shown), "")).otherwise(text)
