"""A table of current claims: each claim once, as its latest valid line states it."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intake.operators.claims import drop_header_lines, parse_claims
from intake.plans.claims_job import errors_table
from intake.sinks.rewrites import upsert

PLACE = ("file_name", "line_no")


def load_current_claims(lines: DataFrame, output_table: str, header: str | None = None) -> None:
    """Load claim files (file_name, line_no, line) into ``output_table``.

    Of all valid lines with one ``claim_id`` the last by file name and line
    number stays, whenever its file is loaded; lines with a blank id are claims
    of their own.  Lines with an error replace nothing and go to
    ``<output_table>_errors``.  Loading a file again changes neither table.
    """
    kept = drop_header_lines(lines, header)
    parsed = parse_claims(kept, "line", keep=PLACE).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid = parsed.where("_parse_errors IS NULL").drop("_parse_errors")
        blank = F.col("claim_id") == ""
        upsert(valid, output_table, ["claim_id", *(F.when(blank, F.col(c)) for c in PLACE)], PLACE)
        upsert(parsed.where("_parse_errors IS NOT NULL"), errors_table(output_table), PLACE, PLACE)
    finally:
        parsed.unpersist()
