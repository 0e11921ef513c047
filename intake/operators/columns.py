"""Projections added to parsed rows: audit stamps, parsed dates, tiers, upper case."""

from __future__ import annotations

from datetime import datetime, timezone
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Claim amount tiers: (label, exclusive upper bound), checked in order; the last
# label takes everything else, including NULL and NaN.
AMOUNT_TIERS: tuple[tuple[str, float], ...] = (("low", 100.0), ("medium", 1000.0), ("high", 10000.0))
TOP_TIER = "very_high"

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def ingestion_instant() -> datetime:
    """One instant for a run, taken on the driver and shared by all of its writes."""
    return datetime.now(timezone.utc)


def add_audit_columns(df: DataFrame, source: str, ingested_at: datetime | None = None) -> DataFrame:
    """Add ``_ingested_at`` (one literal instant) and ``_source_file`` (the path as given).

    A literal rather than ``current_timestamp()`` keeps the instant identical
    across the separate writes of one run.
    """
    ts = ingested_at or ingestion_instant()
    return df.withColumn("_ingested_at", F.lit(ts).cast("timestamp")).withColumn(
        "_source_file", F.lit(source)
    )


def parse_iso_date(c: Column | str) -> Column:
    """A DATE for exact ``yyyy-MM-dd`` text naming a real day; NULL otherwise, never an error."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def utc_day(c: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def add_service_date(df: DataFrame, text_col: str = "service_date", out: str = "service_date_parsed") -> DataFrame:
    return df.withColumn(out, parse_iso_date(text_col))


def tier_of(c: Column | str, tiers: Sequence[tuple[str, float]] = AMOUNT_TIERS, top: str = TOP_TIER) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for label, bound in tiers:
        cond = c < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(top))


def add_amount_tier(df: DataFrame, amount_col: str = "amount", out: str = "amount_tier") -> DataFrame:
    return df.withColumn(out, tier_of(amount_col))


def add_upper(df: DataFrame, column: str, out: str) -> DataFrame:
    """Upper-case with the built-in, locale-independent full Unicode mapping (no Python UDF)."""
    return df.withColumn(out, F.upper(F.col(column)))
