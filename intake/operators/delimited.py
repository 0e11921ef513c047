"""Split delimited text lines into typed columns with Spark expressions.

One configurable job covers the three line layouts the library ingests:

* strict (staff rosters): a bad line fails the whole job;
* tolerant (payroll): a bad line becomes an all-NULL row plus a reason;
* claims: a bad line becomes a sentinel row plus a ``PARSE_FAIL:`` reason.

The split is literal, with no quoting, and pieces beyond the declared fields are
ignored.  Every piece is stripped of Unicode white space.  The whole parse is a
pair of projections, so it runs inside whole-stage code generation and works on
streaming DataFrames unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intake.functions.text import java_literal_pattern, strip, to_double, to_integer

_SQL_TYPES = {"string": "string", "int": "int", "bigint": "bigint", "double": "double"}


@dataclass(frozen=True)
class FieldSpec:
    """One field of a delimited line.

    ``kind`` is string, int, bigint or double.  ``blank`` says what an empty
    piece becomes: ``"keep"`` (the empty string), ``"null"`` or ``"fail"``
    (the line fails with ``INVALID_NUMBER:<name>``).  ``required`` makes a kept
    string column NOT NULL.
    """

    name: str
    kind: str = "string"
    blank: str = "null"
    required: bool = False


@dataclass(frozen=True)
class LineLayout:
    """How to parse and how to fail.

    ``on_error`` is ``"fail"`` (raise, failing the job), ``"null"`` (all fields
    NULL) or ``"sentinel"`` (fields from ``sentinel``, NULL where absent).
    """

    fields: tuple[FieldSpec, ...]
    sep: str = ","
    on_error: str = "null"
    error_column: str | None = "_parse_error"
    error_prefix: str = ""
    sentinel: dict[str, Any] = field(default_factory=dict)


def _typed(piece: Column, spec: FieldSpec) -> Column:
    if spec.kind == "string":
        return piece
    if spec.kind == "double":
        return to_double(piece)
    return to_integer(piece, _SQL_TYPES[spec.kind])


def parse_lines(
    df: DataFrame,
    layout: LineLayout,
    column: str = "line",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse ``column`` by ``layout``; output is ``keep`` columns, the fields and the error column.

    The first failure wins: too few pieces, then the numeric fields in order.
    """
    n = len(layout.fields)
    split = F.split(F.col(column), java_literal_pattern(layout.sep), -1)
    # The split and the final row are each produced by inline(array(struct(...))),
    # a generator that filters are not pushed below: a later filter on the error
    # column then tests a column instead of re-running the split and the checks.
    # Pieces are stripped into one column per field; an array transform would
    # take a lambda, which falls out of whole-stage code generation.
    piece_cols = [f"_p{i}" for i in range(n)]
    staged = df.select(*keep, F.inline(F.array(F.struct(split.alias("_all"))))).select(
        *keep, *[strip(F.get(F.col("_all"), i)).alias(c) for i, c in enumerate(piece_cols)], F.size("_all").alias("_n")
    )
    values: dict[str, Column] = {}
    checks: list[Column] = [
        F.when(F.col("_n") < n, F.format_string(f"Expected {n} fields, got %d", F.col("_n")))
    ]
    for i, spec in enumerate(layout.fields):
        piece = F.col(piece_cols[i])
        empty = piece == F.lit("")
        typed = _typed(piece, spec)
        if spec.blank == "keep":
            value = piece if spec.kind == "string" else F.when(~empty, typed)
        else:
            value = F.when(~empty, typed)
        values[spec.name] = value
        if spec.kind != "string":
            bad = typed.isNull() & (~empty if spec.blank != "fail" else F.lit(True))
            checks.append(F.when(bad, F.lit(f"INVALID_NUMBER:{spec.name}")))
    reason = F.coalesce(*checks)
    if layout.error_prefix:
        reason = F.concat(F.lit(layout.error_prefix), reason)

    staged = staged.select(*keep, *piece_cols, reason.alias("_reason"))
    failed = F.col("_reason").isNotNull()
    out: list[Column] = []
    for spec in layout.fields:
        sql_type = _SQL_TYPES[spec.kind]
        if layout.on_error == "fail":
            value = F.when(
                failed,
                F.raise_error(F.concat(F.lit("Unparseable line: "), F.col("_reason"))).cast(sql_type),
            ).otherwise(values[spec.name])
        elif layout.on_error == "sentinel" and spec.name in layout.sentinel:
            value = F.when(failed, F.lit(layout.sentinel[spec.name]).cast(sql_type)).otherwise(
                values[spec.name]
            )
        else:
            value = F.when(~failed, values[spec.name])
        value = value.cast(sql_type)
        out.append((F.coalesce(value, F.lit("")) if spec.required else value).alias(spec.name))
    if layout.error_column:
        out.append(F.col("_reason").alias(layout.error_column))
    return staged.select(*keep, F.inline(F.array(F.struct(*out))))


ROSTER_LAYOUT = LineLayout(
    fields=(
        FieldSpec("name", "string", "keep", required=True),
        FieldSpec("age", "int", "null"),
        FieldSpec("dept", "string", "keep"),
    ),
    sep=",",
    on_error="fail",
    error_column=None,
)

PAYROLL_LAYOUT = LineLayout(
    fields=(
        FieldSpec("name", "string", "null"),
        FieldSpec("age", "int", "null"),
        FieldSpec("salary", "double", "null"),
    ),
    sep=",",
    on_error="null",
    error_column="_parse_error",
)


def parse_strict(df: DataFrame, column: str = "line", layout: LineLayout = ROSTER_LAYOUT) -> DataFrame:
    """Staff lines ``name,age,dept``; any line with too few fields or a bad age fails the job."""
    return parse_lines(df, layout, column)


def parse_tolerant(
    df: DataFrame, column: str = "line", layout: LineLayout = PAYROLL_LAYOUT, keep: Sequence[str] = ()
) -> DataFrame:
    """Payroll lines ``name,age,salary``; a bad line is all NULL with ``_parse_error`` set."""
    return parse_lines(df, layout, column, keep)
