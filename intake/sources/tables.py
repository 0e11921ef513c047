"""Named Parquet tables in a folder, and catalog tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def table_scan(spark: SparkSession, table: str | DataFrame, columns: dict[str, str]) -> DataFrame:
    """Keep and rename columns of a catalog table (or DataFrame): ``{source: target}``.

    Only the kept columns are read from storage.
    """
    df = spark.table(table) if isinstance(table, str) else table
    return df.select(*[F.col(src).alias(dst) for src, dst in columns.items()])


PROVIDER_COLUMNS = {"npi": "provider_npi", "name": "provider_name", "specialty": "provider_specialty"}


def provider_lookup(spark: SparkSession, table: str | DataFrame) -> DataFrame:
    """The provider registry as the enrichment join needs it; values are not trimmed."""
    return table_scan(spark, table, PROVIDER_COLUMNS)
