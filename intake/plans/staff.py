"""Staff roster and payroll jobs over comma-separated line tables.

``roster_lines`` and ``payroll_lines`` hold one row per text line
(``file_name, line_no, line``).
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intake.functions.text import UNICODE_WHITESPACE as _WS
from intake.operators.delimited import parse_strict, parse_tolerant
from intake.sinks.tables import append_table
from intake.sources.tables import read_table


def delimited_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster lines typed ``name, age, dept``; any bad line fails the job when it runs."""
    return parse_strict(read_table(spark, data_dir, "roster_lines"), "line")


def delimited_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll lines typed ``name, age, salary`` with ``_parse_error`` for bad lines."""
    return parse_tolerant(read_table(spark, data_dir, "payroll_lines"), "line")


def run_payroll_split(spark: SparkSession, lines: DataFrame, output_table: str, fmt: str = "parquet") -> dict:
    """Append clean payroll rows to ``output_table`` and failed lines, with their file,
    line number, raw text and reason, to ``<output_table>_errors`` (only if any)."""
    parsed = parse_tolerant(lines, "line", keep=("file_name", "line_no", "line")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        err = F.col("_parse_error")
        counts = parsed.agg(F.count(F.lit(1)).alias("total"), F.count_if(err.isNotNull()).alias("errors")).first()
        append_table(parsed.filter(err.isNull()).select("name", "age", "salary"), output_table, (), fmt)
        if counts["errors"] > 0:
            bad = parsed.filter(err.isNotNull()).select("file_name", "line_no", "line", "_parse_error")
            append_table(bad, f"{output_table}_errors", (), fmt)
    finally:
        parsed.unpersist()
    total, errors = int(counts["total"]), int(counts["errors"])
    return {"total_records": total, "clean_records": total - errors, "error_records": errors, "output_table": output_table}


def payroll_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the payroll job into a new table and read the clean rows back."""
    table = f"payroll_{uuid.uuid4().hex[:12]}"
    run_payroll_split(spark, read_table(spark, data_dir, "payroll_lines"), table)
    return spark.table(table)


# Independent SQL (DuckDB dialect) stating what the two line parsers return,
# over views named after the tables; used to test them.
_WS_SQL = " || ".join(f"chr({ord(c)})" for c in _WS)
_PIECES_SQL = rf"""
WITH split AS (
  SELECT len(string_split(line, ',')) AS n,
         list_transform(string_split(line, ','), lambda p: trim(p, {_WS_SQL})) AS p
  FROM {{table}}
)
"""

DELIMITED_STRICT_SQL = _PIECES_SQL.format(table="roster_lines") + (
    "SELECT p[1] AS name, CASE WHEN p[2] = '' THEN NULL ELSE CAST(p[2] AS INTEGER) END AS age, p[3] AS dept FROM split"
)

DELIMITED_TOLERANT_SQL = _PIECES_SQL.format(table="payroll_lines") + r"""
, typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS INTEGER) END AS v_age,
    CASE WHEN lower(p[3]) IN ('nan', '+nan', '-nan') THEN 'NaN'::DOUBLE
         WHEN lower(p[3]) IN ('inf', '+inf', 'infinity', '+infinity') THEN 'Infinity'::DOUBLE
         WHEN lower(p[3]) IN ('-inf', '-infinity') THEN '-Infinity'::DOUBLE
         WHEN regexp_full_match(p[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(p[3] AS DOUBLE) END AS v_salary
  FROM split
), checked AS (
  SELECT *, CASE WHEN n < 3 THEN 'Expected 3 fields, got ' || n
                 WHEN p[2] <> '' AND v_age IS NULL THEN 'INVALID_NUMBER:age'
                 WHEN p[3] <> '' AND v_salary IS NULL THEN 'INVALID_NUMBER:salary' END AS reason
  FROM typed
)
SELECT CASE WHEN reason IS NULL THEN NULLIF(p[1], '') END AS name,
       CASE WHEN reason IS NULL THEN v_age END AS age,
       CASE WHEN reason IS NULL THEN v_salary END AS salary,
       reason AS _parse_error
FROM checked
"""

PAYROLL_SPLIT_SQL = (
    "SELECT name, age, salary FROM (" + DELIMITED_TOLERANT_SQL + ") WHERE _parse_error IS NULL"
)
