"""Claim lines: header handling, parsing and rule checks.

A claim line holds six pipe-separated fields
``claim_id|patient_id|provider_npi|procedure_code|amount|service_date``.
A line that cannot be parsed becomes the sentinel row
``('_UNPARSEABLE', -1, NULL, NULL, 0.0, NULL)`` with a ``PARSE_FAIL:`` reason;
a parsed line carries the codes of the rules it breaks, or NULL.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intake.operators.delimited import FieldSpec, LineLayout, parse_lines
from intake.operators.quality import CLAIM_RULES, Rule, rule_codes

HEADER_PREFIX = "claim_id"

CLAIM_COLUMNS = (
    "claim_id",
    "patient_id",
    "provider_npi",
    "procedure_code",
    "amount",
    "service_date",
    "_parse_errors",
)

CLAIM_LAYOUT = LineLayout(
    fields=(
        FieldSpec("claim_id", "string", "keep"),
        FieldSpec("patient_id", "bigint", "fail"),
        FieldSpec("provider_npi", "string", "null"),
        FieldSpec("procedure_code", "string", "null"),
        FieldSpec("amount", "double", "fail"),
        FieldSpec("service_date", "string", "null"),
    ),
    sep="|",
    on_error="sentinel",
    error_column="_parse_errors",
    error_prefix="PARSE_FAIL:",
    sentinel={"claim_id": "_UNPARSEABLE", "patient_id": -1, "amount": 0.0},
)


def parse_claims(
    df: DataFrame,
    column: str = "line",
    keep: Sequence[str] = (),
    rules: Sequence[Rule] = CLAIM_RULES,
) -> DataFrame:
    """Parse claim lines and fold the rule codes of parsed rows into ``_parse_errors``."""
    parsed = parse_lines(df, CLAIM_LAYOUT, column, keep)
    err = F.col("_parse_errors")
    checked = F.when(err.isNull(), rule_codes(rules)).otherwise(err).alias("_parse_errors")
    cols = [F.col(c) for c in parsed.columns if c != "_parse_errors"]
    return parsed.select(*keep, F.inline(F.array(F.struct(*cols[len(keep):], checked))))


def claims_rule_check(parsed: DataFrame, rules: Sequence[Rule] = CLAIM_RULES) -> DataFrame:
    """Rows that parsed (no ``PARSE_FAIL``), with ``rule_errors`` in place of ``_parse_errors``."""
    ok = parsed.filter(
        F.col("_parse_errors").isNull() | ~F.col("_parse_errors").startswith("PARSE_FAIL:")
    )
    cols = [c for c in parsed.columns if c != "_parse_errors"]
    return ok.select(*cols, rule_codes(rules).alias("rule_errors"))


def first_line_header(lines: DataFrame, file_col: str, line_no_col: str, text_col: str) -> DataFrame:
    """At most one row ``header``: line 1 of the first file, if it starts with ``claim_id``.

    The result is a global aggregate over the line-1 rows only, so it is bounded
    to one row whatever the input size and safe to broadcast.
    """
    first = lines.filter(F.col(line_no_col) == 1).agg(
        F.min_by(F.col(text_col), F.col(file_col)).alias("header")
    )
    return first.filter(F.col("header").startswith(HEADER_PREFIX))


def detect_header(lines: DataFrame, file_col: str, line_no_col: str, text_col: str) -> str | None:
    """Line 1 of the first file, if it starts with ``claim_id``; None otherwise.

    Two small actions: the first file name is an aggregate over the file-name
    column alone, and its line 1 is fetched with a filter on both columns that
    Parquet statistics can use to skip row groups, so the text column of the
    other files is never read for this.
    """
    first_file = lines.agg(F.min(F.col(file_col))).first()[0]
    if first_file is None:
        return None
    row = (
        lines.filter((F.col(file_col) == F.lit(first_file)) & (F.col(line_no_col) == 1))
        .select(text_col)
        .first()
    )
    if row is None or row[0] is None or not row[0].startswith(HEADER_PREFIX):
        return None
    return row[0]


def drop_header_lines(lines: DataFrame, header: DataFrame | str | None, text_col: str = "line") -> DataFrame:
    """Remove every line exactly equal to the header; keep everything when there is none.

    ``header`` is a literal string, or a DataFrame of at most one row with a
    ``header`` column (see :func:`first_line_header`), joined by broadcast.
    """
    if header is None:
        return lines
    if isinstance(header, str):
        return lines.filter(F.col(text_col) != F.lit(header))
    return lines.join(F.broadcast(header), F.col(text_col) == F.col("header"), "left_anti")


def mark_header_lines(lines: DataFrame, header: DataFrame | str | None, text_col: str = "line") -> DataFrame:
    """Add boolean ``_is_header``: the line equals the header (a string, None, or an at most one-row DataFrame)."""
    if header is None or isinstance(header, str):
        flag = F.lit(False) if header is None else F.col(text_col) == F.lit(header)
        return lines.withColumn("_is_header", flag)
    h = header.select(F.col("header").alias("_header"))
    joined = lines.join(F.broadcast(h), F.col(text_col) == F.col("_header"), "left")
    return joined.withColumn("_is_header", F.col("_header").isNotNull()).drop("_header")
