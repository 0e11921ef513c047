"""Row-level data-quality rules and the valid / error split.

A rule is a code plus a boolean column that is true when a row breaks it.
``validate`` lists every broken rule, in rule order, joined by commas, or NULL
for a clean row.  Rules are plain expressions, so they push down and fuse with
the parse that precedes them.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    code: str
    broken: Callable[[], Column]


# Claim checks, in reporting order.  A provider id must be ten ASCII digits and a
# procedure code five characters of A-Z and 0-9; NULL values pass both.
CLAIM_RULES: tuple[Rule, ...] = (
    Rule("NEGATIVE_AMOUNT", lambda: F.col("amount") < F.lit(0.0)),
    Rule(
        "INVALID_NPI",
        lambda: F.col("provider_npi").isNotNull() & ~F.col("provider_npi").rlike(r"^[0-9]{10}\z"),
    ),
    Rule(
        "INVALID_PROCEDURE_CODE",
        lambda: F.col("procedure_code").isNotNull()
        & ~F.col("procedure_code").rlike(r"^[A-Z0-9]{5}\z"),
    ),
)


def rule_codes(rules: Sequence[Rule] = CLAIM_RULES) -> Column:
    """Comma-joined codes of the broken rules, NULL when none is broken."""
    codes = [F.when(r.broken(), F.lit(r.code)) for r in rules]
    return F.nullif(F.concat_ws(",", *codes), F.lit(""))


def validate(df: DataFrame, rules: Sequence[Rule] = CLAIM_RULES, column: str = "rule_errors") -> DataFrame:
    """Add ``column`` with every rule each row breaks; values stay unchanged."""
    return df.withColumn(column, rule_codes(rules))


def split_valid_errors(df: DataFrame, error_column: str = "_parse_errors") -> tuple[DataFrame, DataFrame]:
    """Two filters on one parent: rows with a NULL error, and rows with one.

    Persist the parent first when both sides are consumed by separate actions,
    so the parse runs once.
    """
    err = F.col(error_column)
    return df.filter(err.isNull()), df.filter(err.isNotNull())
