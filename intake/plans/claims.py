"""Claim reports over the ``claim_text`` and ``provider_registry`` tables.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame that
reads the whole tables.  ``claim_text`` holds one row per line of a claim file
(``file_name, line_no, line``).
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from intake.operators.claims import (
    CLAIM_COLUMNS,
    claims_rule_check,
    detect_header,
    drop_header_lines,
    mark_header_lines,
    parse_claims,
)
from intake.operators.columns import add_amount_tier, add_audit_columns, add_service_date, add_upper
from intake.operators.enrich import enrich_claims
from intake.operators.quality import split_valid_errors
from intake.operators import reports, timelines
from intake.operators.user_code import grouped_map as run_grouped, grouped_tables, map_records as run_per_record, same_group
from intake.functions.claim_line import parse_claim_line
from intake.functions.text import UNICODE_WHITESPACE as _WS
from intake.sinks.tables import append_table
from intake.sources.tables import provider_lookup, read_table


def claim_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "claim_text")


def providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return provider_lookup(spark, read_table(spark, data_dir, "provider_registry"))


def header_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines left after removing every copy of the first file's header line."""
    lines = claim_lines(spark, data_dir)
    header = detect_header(lines, "file_name", "line_no", "line")
    return drop_header_lines(lines, header, "line").select("file_name", "line_no", "line")


def claims_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept line as a typed claim row, bad lines as sentinel rows with a reason."""
    return parse_claims(header_drop(spark, data_dir), "line").select(*CLAIM_COLUMNS)


def validate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed claims with the list of rules each breaks."""
    return claims_rule_check(claims_parse(spark, data_dir))


def write_valid_and_errors(claims: DataFrame, output_table: str, fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """Append the valid claims to ``output_table`` and those with an error to
    ``<output_table>_errors``, both from one parse, and return the two tables."""
    claims = claims.persist(StorageLevel.MEMORY_AND_DISK)
    names = (output_table, f"{output_table}_errors")
    try:
        for side, name in zip(split_valid_errors(claims), names):
            append_table(side, name, (), fmt)
    finally:
        claims.unpersist()
    return tuple(claims.sparkSession.table(name) for name in names)


def split_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean side of the valid / error split; the error side goes to a table of its own."""
    return write_valid_and_errors(claims_parse(spark, data_dir), f"claims_split_{uuid.uuid4().hex[:12]}")[0]


def split_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The error side of the valid / error split."""
    return split_valid_errors(claims_parse(spark, data_dir))[1]


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed claims stamped with one ingestion instant and the source path."""
    path = f"{data_dir.rstrip('/')}/claim_text.parquet"
    return add_audit_columns(claims_parse(spark, data_dir), path)


def date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_service_date(claims_parse(spark, data_dir))


def amount_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_amount_tier(claims_parse(spark, data_dir))


def lookup_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed claims, error rows included, with provider name and specialty."""
    return enrich_claims(claims_parse(spark, data_dir), providers(spark, data_dir))


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry with the columns enrichment needs, renamed."""
    return providers(spark, data_dir)


def string_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry names upper-cased by the built-in Unicode mapping."""
    reg = read_table(spark, data_dir, "provider_registry").select("npi", "name")
    return add_upper(reg, "name", "name_upper")


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ingest_counts(claims_parse(spark, data_dir))


def claims_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tier_summary(claims_parse(spark, data_dir))


def claims_error_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.error_code_counts(claims_parse(spark, data_dir))


def claims_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per claim file: lines, removed headers, valid claims, parse and rule failures."""
    lines = claim_lines(spark, data_dir)
    header = detect_header(lines, "file_name", "line_no", "line")
    marked = mark_header_lines(lines, header, "line")
    parsed = parse_claims(marked, "line", keep=("file_name", "_is_header"))
    return reports.quality_by_file(parsed)


def _parsed_with_files(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = header_drop(spark, data_dir)
    return parse_claims(kept, "line", keep=("file_name", "line_no"))


def claims_late_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per submission date: valid claims, claims submitted 45+ days after service, and the largest lag."""
    return reports.late_submissions(_parsed_with_files(spark, data_dir))


def claims_return_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid claim with every earlier claim of the same patient in the 30 days before it."""
    dated = add_service_date(_parsed_with_files(spark, data_dir)).where("_parse_errors IS NULL")
    claims = dated.select("file_name", "line_no", "patient_id", "claim_id", "service_date_parsed")
    return timelines.earlier_within_days(claims, "patient_id", "service_date_parsed", 30)


CLAIMS_RETURN_VISITS_SQL = """
SELECT l.patient_id, l.file_name, l.line_no, l.claim_id, l.service_date_parsed, e.file_name AS earlier_file_name,
       e.line_no AS earlier_line_no, e.claim_id AS earlier_claim_id, e.service_date_parsed AS earlier_service_date_parsed,
       (l.service_date_parsed - e.service_date_parsed)::INT AS days
FROM valid_claims l JOIN valid_claims e USING (patient_id)
WHERE l.service_date_parsed - e.service_date_parsed BETWEEN 1 AND 30
"""


def claims_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim ids resubmitted with a changed amount, with first and last amount in file order."""
    return reports.corrections(_parsed_with_files(spark, data_dir))


def claims_provider_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid claims and billed total per provider id and registry entry."""
    return reports.provider_totals(claims_parse(spark, data_dir), providers(spark, data_dir))


CLAIM_SCHEMA = (
    "claim_id STRING, patient_id BIGINT, provider_npi STRING, procedure_code STRING, "
    "amount DOUBLE, service_date STRING, _parse_errors STRING"
)


def map_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plain-Python claim-line parser run once per kept line on the workers."""
    return run_per_record(header_drop(spark, data_dir), parse_claim_line, CLAIM_SCHEMA, "line")


def grouped_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """A group function called once per provider id over parsed claims; here it returns the group."""
    return run_grouped(claims_parse(spark, data_dir), "provider_npi", same_group)


RUNNING_TOTALS_SCHEMA = (
    "file_name STRING, line_no BIGINT, patient_id BIGINT, claim_id STRING, service_date_parsed DATE, "
    "amount DOUBLE, claim_number BIGINT, running_amount DOUBLE"
)


def running_totals(claims: pa.Table) -> pa.Table:
    """One patient's claims by service date (none last), file and line, each with the amount billed so far."""
    order = [(c, "ascending") for c in ("service_date_parsed", "file_name", "line_no")]
    claims = claims.sort_by(order)
    billed = np.cumsum(claims["amount"].fill_null(0.0).to_numpy())
    return claims.append_column("claim_number", pa.array(range(1, len(claims) + 1), pa.int64())).append_column("running_amount", pa.array(billed, pa.float64()))


def patient_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid claim with its number among its patient's claims and their total so far."""
    claims = add_service_date(_parsed_with_files(spark, data_dir)).where("_parse_errors IS NULL")
    columns = ["file_name", "line_no", "patient_id", "claim_id", "service_date_parsed", "amount"]
    return grouped_tables(claims.select(*columns), "patient_id", running_totals, RUNNING_TOTALS_SCHEMA)


# Independent SQL (DuckDB dialect) for the running totals, over rows of typed valid claims.
RUNNING_TOTALS_SQL = """
SELECT file_name, line_no, patient_id, claim_id, service_date_parsed, amount,
       row_number() OVER w AS claim_number, sum(amount) OVER (w ROWS UNBOUNDED PRECEDING) AS running_amount
FROM valid_claims WINDOW w AS (PARTITION BY patient_id ORDER BY service_date_parsed NULLS LAST, file_name, line_no)
"""


# Independent SQL (DuckDB dialect) stating what the claim queries return, over
# views named after the tables.  It parses the lines independently of the
# Spark expressions above and is used to test them.
_WS_SQL = " || ".join(f"chr({ord(c)})" for c in _WS)

PARSED_CLAIMS_SQL = rf"""
WITH header AS (
  SELECT arg_min(line, file_name) AS h FROM claim_text WHERE line_no = 1
),
kept AS (
  SELECT c.file_name, c.line_no, c.line
  FROM claim_text c LEFT JOIN header ON starts_with(header.h, 'claim_id') AND c.line = header.h
  WHERE header.h IS NULL
),
split AS (
  SELECT file_name, line_no, len(string_split(line, '|')) AS n,
         list_transform(string_split(line, '|'), lambda p: trim(p, {_WS_SQL})) AS p
  FROM kept
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS v_patient,
    CASE WHEN regexp_full_match(p[5], '(?i)[+-]?nan') THEN 'NaN'::DOUBLE
         WHEN regexp_full_match(p[5], '(?i)\+?inf(inity)?') THEN 'Infinity'::DOUBLE
         WHEN regexp_full_match(p[5], '(?i)-inf(inity)?') THEN '-Infinity'::DOUBLE
         WHEN regexp_full_match(p[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(p[5] AS DOUBLE) END AS v_amount
  FROM split
),
failed AS (
  SELECT *,
    CASE WHEN n < 6 THEN 'PARSE_FAIL:Expected 6 fields, got ' || n
         WHEN v_patient IS NULL THEN 'PARSE_FAIL:INVALID_NUMBER:patient_id'
         WHEN v_amount IS NULL THEN 'PARSE_FAIL:INVALID_NUMBER:amount' END AS reason
  FROM typed
),
claims AS (
  SELECT file_name, line_no, reason,
    CASE WHEN reason IS NULL THEN p[1] ELSE '_UNPARSEABLE' END AS claim_id,
    CASE WHEN reason IS NULL THEN v_patient ELSE -1 END AS patient_id,
    CASE WHEN reason IS NULL THEN NULLIF(p[3], '') END AS provider_npi,
    CASE WHEN reason IS NULL THEN NULLIF(p[4], '') END AS procedure_code,
    CASE WHEN reason IS NULL THEN v_amount ELSE 0.0 END::DOUBLE AS amount,
    CASE WHEN reason IS NULL THEN NULLIF(p[6], '') END AS service_date
  FROM failed
),
checked AS (
  SELECT *, COALESCE(reason, NULLIF(concat_ws(',',
      CASE WHEN amount < 0 THEN 'NEGATIVE_AMOUNT' END,
      CASE WHEN provider_npi IS NOT NULL AND NOT regexp_full_match(provider_npi, '[0-9]{{10}}')
           THEN 'INVALID_NPI' END,
      CASE WHEN procedure_code IS NOT NULL AND NOT regexp_full_match(procedure_code, '[A-Z0-9]{{5}}')
           THEN 'INVALID_PROCEDURE_CODE' END), '')) AS _parse_errors
  FROM claims
)
"""

_CLAIM_COLS_SQL = "claim_id, patient_id, provider_npi, procedure_code, amount, service_date, _parse_errors"
_TIER_SQL = (
    "CASE WHEN amount < 100 THEN 'low' WHEN amount < 1000 THEN 'medium' "
    "WHEN amount < 10000 THEN 'high' ELSE 'very_high' END"
)

HEADER_DROP_SQL = PARSED_CLAIMS_SQL + "SELECT file_name, line_no, line FROM kept"
CLAIMS_PARSE_SQL = PARSED_CLAIMS_SQL + f"SELECT {_CLAIM_COLS_SQL} FROM checked"
VALIDATE_RULES_SQL = PARSED_CLAIMS_SQL + (
    "SELECT claim_id, patient_id, provider_npi, procedure_code, amount, service_date, "
    "_parse_errors AS rule_errors FROM checked WHERE reason IS NULL"
)
SPLIT_VALID_SQL = PARSED_CLAIMS_SQL + f"SELECT {_CLAIM_COLS_SQL} FROM checked WHERE _parse_errors IS NULL"
SPLIT_ERRORS_SQL = PARSED_CLAIMS_SQL + f"SELECT {_CLAIM_COLS_SQL} FROM checked WHERE _parse_errors IS NOT NULL"
AMOUNT_TIER_SQL = PARSED_CLAIMS_SQL + f"SELECT {_CLAIM_COLS_SQL}, {_TIER_SQL} AS amount_tier FROM checked"
DATE_PARSE_SQL = PARSED_CLAIMS_SQL + (
    f"SELECT {_CLAIM_COLS_SQL}, CASE WHEN regexp_full_match(service_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN CAST(try_strptime(service_date, '%Y-%m-%d') AS DATE) END AS service_date_parsed FROM checked"
)
INGEST_COUNTS_SQL = PARSED_CLAIMS_SQL + (
    "SELECT count(*)::BIGINT AS total_records, (count(*) - count(_parse_errors))::BIGINT AS valid_records, "
    "count(_parse_errors)::BIGINT AS error_records FROM checked"
)
CLAIMS_TIER_SUMMARY_SQL = PARSED_CLAIMS_SQL + (
    f"SELECT {_TIER_SQL} AS amount_tier, count(*)::BIGINT AS valid_claims, sum(amount) AS total_amount "
    "FROM checked WHERE _parse_errors IS NULL GROUP BY 1"
)
CLAIMS_ERROR_CODE_COUNTS_SQL = PARSED_CLAIMS_SQL + (
    "SELECT code AS error_code, count(*)::BIGINT AS claims FROM ("
    "SELECT unnest(CASE WHEN starts_with(_parse_errors, 'PARSE_FAIL:') THEN [_parse_errors] "
    "ELSE string_split(_parse_errors, ',') END) AS code FROM checked WHERE _parse_errors IS NOT NULL) "
    "GROUP BY code"
)
CLAIMS_QUALITY_BY_FILE_SQL = PARSED_CLAIMS_SQL + (
    "SELECT t.file_name, count(*)::BIGINT AS lines, count_if(k.file_name IS NULL)::BIGINT AS header_lines, "
    "count_if(k.file_name IS NOT NULL AND k._parse_errors IS NULL)::BIGINT AS valid_claims, "
    "count_if(starts_with(k._parse_errors, 'PARSE_FAIL:'))::BIGINT AS parse_failures, "
    "count_if(NOT starts_with(k._parse_errors, 'PARSE_FAIL:'))::BIGINT AS rule_failures "
    "FROM claim_text t LEFT JOIN checked k ON t.file_name = k.file_name AND t.line_no = k.line_no "
    "GROUP BY t.file_name"
)
TABLE_SCAN_SQL = (
    "SELECT npi AS provider_npi, name AS provider_name, specialty AS provider_specialty FROM provider_registry"
)
_ENRICHED_SQL = (
    "SELECT c.provider_npi, c.claim_id, c.patient_id, c.procedure_code, c.amount, c.service_date, "
    "c._parse_errors, r.name AS provider_name, r.specialty AS provider_specialty "
    "FROM checked c LEFT JOIN provider_registry r ON c.provider_npi = r.npi"
)
LOOKUP_ENRICH_SQL = PARSED_CLAIMS_SQL + _ENRICHED_SQL
CLAIMS_PROVIDER_TOTALS_SQL = PARSED_CLAIMS_SQL + (
    "SELECT provider_npi, provider_name, provider_specialty, count(*)::BIGINT AS valid_claims, "
    f"sum(amount) AS total_amount FROM ({_ENRICHED_SQL}) WHERE _parse_errors IS NULL "
    "GROUP BY provider_npi, provider_name, provider_specialty"
)

CLAIMS_LATE_SUBMISSIONS_SQL = PARSED_CLAIMS_SQL + (
    "SELECT CAST(try_strptime(regexp_extract(file_name, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '%Y-%m-%d') AS DATE) "
    "AS submission_date, count(*)::BIGINT AS valid_claims, "
    "count_if(lag >= 45)::BIGINT AS late_claims, max(lag)::INT AS max_lag_days FROM ("
    "SELECT file_name, date_diff('day', CASE WHEN regexp_full_match(service_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(service_date, '%Y-%m-%d') AS DATE) END, "
    "CAST(try_strptime(regexp_extract(file_name, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '%Y-%m-%d') AS DATE)) AS lag "
    "FROM checked WHERE _parse_errors IS NULL) GROUP BY 1"
)
CLAIMS_CORRECTIONS_SQL = PARSED_CLAIMS_SQL + (
    "SELECT claim_id, count(*)::BIGINT AS lines, count(DISTINCT amount)::BIGINT AS amounts, "
    "arg_min(amount, (file_name, line_no)) AS first_amount, arg_max(amount, (file_name, line_no)) AS last_amount "
    "FROM checked WHERE _parse_errors IS NULL AND claim_id <> '' GROUP BY claim_id HAVING count(DISTINCT amount) > 1"
)
