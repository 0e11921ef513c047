"""Aggregate reports over parsed claims.

Every report is a grouped aggregate with partial (map-side) aggregation, so a
key that holds a large share of the rows is combined inside each task before
the shuffle and never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intake.operators.columns import tier_of
from intake.operators.enrich import lookup_join

PARSE_FAIL = "PARSE_FAIL:"


def _err():
    return F.col("_parse_errors")


def ingest_counts(parsed: DataFrame) -> DataFrame:
    """One row: total, valid and error records (zeros for empty input)."""
    return parsed.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(_err().isNotNull()).alias("error_records"),
    ).select(
        F.col("total_records").cast("bigint"),
        (F.col("total_records") - F.col("error_records")).cast("bigint").alias("valid_records"),
        F.col("error_records").cast("bigint"),
    )


def tier_summary(parsed: DataFrame) -> DataFrame:
    """Valid claims and their plain floating-point amount total per amount tier."""
    valid = parsed.filter(_err().isNull())
    return valid.groupBy(tier_of("amount").alias("amount_tier")).agg(
        F.count(F.lit(1)).cast("bigint").alias("valid_claims"),
        F.sum("amount").alias("total_amount"),
    )


def error_code_counts(parsed: DataFrame) -> DataFrame:
    """Rows per error code: a parse failure is one code, rule codes are split on commas."""
    errors = parsed.filter(_err().isNotNull())
    codes = F.when(_err().startswith(PARSE_FAIL), F.array(_err())).otherwise(F.split(_err(), ","))
    return (
        errors.select(F.explode(codes).alias("error_code"))
        .groupBy("error_code")
        .agg(F.count(F.lit(1)).cast("bigint").alias("claims"))
    )


def quality_by_file(parsed_with_header: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Per file: lines, header lines, valid claims, parse failures and rule failures.

    Input: parsed lines of every file with ``_is_header`` marking removed headers.
    """
    hdr = F.col("_is_header")
    kept = ~hdr
    return parsed_with_header.groupBy(file_col).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(hdr).cast("bigint").alias("header_lines"),
        F.count_if(kept & _err().isNull()).cast("bigint").alias("valid_claims"),
        F.count_if(kept & _err().startswith(PARSE_FAIL)).cast("bigint").alias("parse_failures"),
        F.count_if(kept & _err().isNotNull() & ~_err().startswith(PARSE_FAIL))
        .cast("bigint")
        .alias("rule_failures"),
    )


def provider_totals(parsed: DataFrame, providers: DataFrame) -> DataFrame:
    """Valid claims and billed total per (provider id, registry name, specialty).

    Equal to grouping the enriched rows, but cheaper: valid claims are first
    reduced to one row per provider id, and registry rows to one row per distinct
    (id, name, specialty) with its multiplicity ``m``; each match then counts its
    claims ``m`` times.  Neither join side grows with the number of claims.
    """
    per_id = (
        parsed.filter(_err().isNull())
        .groupBy("provider_npi")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_s"))
    )
    per_entry = providers.groupBy("provider_npi", "provider_name", "provider_specialty").agg(
        F.count(F.lit(1)).alias("_m")
    )
    joined = lookup_join(per_id, per_entry, "provider_npi", "left")
    m = F.coalesce(F.col("_m"), F.lit(1))
    return joined.select(
        "provider_npi",
        "provider_name",
        "provider_specialty",
        (F.col("_n") * m).cast("bigint").alias("valid_claims"),
        (F.col("_s") * m.cast("double")).alias("total_amount"),
    )


def late_submissions(parsed: DataFrame, file_col: str = "file_name", min_lag_days: int = 45) -> DataFrame:
    """Per submission date (from the claim file path ``.../<yyyy-MM-dd>/<name>``): valid claims,
    claims whose service date lies ``min_lag_days`` or more before submission, and the largest lag."""
    submitted = F.try_to_date(F.regexp_extract(F.col(file_col), r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1), "yyyy-MM-dd")
    service = F.when(F.col("service_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date("service_date", "yyyy-MM-dd"))
    lag = F.datediff(submitted, service)
    valid = parsed.filter(_err().isNull()).select(submitted.alias("submission_date"), lag.alias("_lag"))
    return valid.groupBy("submission_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("valid_claims"),
        F.count_if(F.col("_lag") >= min_lag_days).cast("bigint").alias("late_claims"),
        F.max("_lag").cast("int").alias("max_lag_days"),
    )


def corrections(parsed: DataFrame, order_cols: tuple[str, str] = ("file_name", "line_no")) -> DataFrame:
    """Claim ids seen with more than one amount among valid claims, with the first and
    last amount in file order.  Blank ids are not claims of their own and are left out."""
    order = F.struct(*[F.col(c) for c in order_cols])
    valid = parsed.filter(_err().isNull() & (F.col("claim_id") != ""))
    return (
        valid.groupBy("claim_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            F.count_distinct("amount").cast("bigint").alias("amounts"),
            F.min_by("amount", order).alias("first_amount"),
            F.max_by("amount", order).alias("last_amount"),
        )
        .filter(F.col("amounts") > 1)
    )
