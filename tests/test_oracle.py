"""The claim queries against independent DuckDB SQL over the same tables."""

import math
import os
from collections import Counter

import duckdb
import pytest

from intake.plans import claims, events, staff

CASES = [
    (claims.header_drop, claims.HEADER_DROP_SQL),
    (claims.claims_parse, claims.CLAIMS_PARSE_SQL),
    (claims.validate_rules, claims.VALIDATE_RULES_SQL),
    (claims.split_valid, claims.SPLIT_VALID_SQL),
    (claims.split_errors, claims.SPLIT_ERRORS_SQL),
    (claims.amount_tier, claims.AMOUNT_TIER_SQL),
    (claims.date_parse, claims.DATE_PARSE_SQL),
    (claims.ingest_counts, claims.INGEST_COUNTS_SQL),
    (claims.claims_tier_summary, claims.CLAIMS_TIER_SUMMARY_SQL),
    (claims.claims_error_code_counts, claims.CLAIMS_ERROR_CODE_COUNTS_SQL),
    (claims.claims_quality_by_file, claims.CLAIMS_QUALITY_BY_FILE_SQL),
    (claims.table_scan, claims.TABLE_SCAN_SQL),
    (claims.lookup_enrich, claims.LOOKUP_ENRICH_SQL),
    (claims.claims_provider_totals, claims.CLAIMS_PROVIDER_TOTALS_SQL),
    (claims.map_records, claims.CLAIMS_PARSE_SQL),
    (claims.grouped_map, claims.CLAIMS_PARSE_SQL),
    (claims.claims_late_submissions, claims.CLAIMS_LATE_SUBMISSIONS_SQL),
    (claims.claims_corrections, claims.CLAIMS_CORRECTIONS_SQL),
    (staff.delimited_strict, staff.DELIMITED_STRICT_SQL),
    (staff.delimited_tolerant, staff.DELIMITED_TOLERANT_SQL),
    (events.event_replays, events.EVENT_REPLAYS_SQL),
    (staff.payroll_split, staff.PAYROLL_SPLIT_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    return v


def _bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.exists(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root), folder)
    con = duckdb.connect()
    for t in ("claim_text", "provider_registry", "roster_lines", "payroll_lines", "event_feed"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    assert _bag(query(spark, data_dir).collect()) == _bag(con.execute(sql).fetchall())
