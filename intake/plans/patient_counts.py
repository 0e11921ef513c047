"""Distinct patients per provider and month from stored sketches, which merge without rereading claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from intake.sinks.rewrites import replace_rows

#: 2 ** 14 registers: a standard error of 0.8 %, so an estimate off by 5 % is a matter of six standard errors.
REGISTERS = 14


def load_patient_sketches(claims: DataFrame, table: str) -> None:
    """Merge claims (provider_npi, service_date_parsed, patient_id) into the sketches of ``table``.

    There is one sketch of at most 16 KB per provider and month of service.  A
    patient counts once however often its claims are loaded, so loading a file
    again changes nothing.  Claims without a service date are left out; a NULL
    provider is a value like any other.
    """
    month = F.trunc("service_date_parsed", "month").alias("month")
    new = claims.where("service_date_parsed IS NOT NULL").groupBy("provider_npi", month).agg(F.hll_sketch_agg("patient_id", REGISTERS).alias("sketch"))
    spark = claims.sparkSession
    if spark.catalog.tableExists(table):
        new = spark.table(table).unionByName(new).groupBy("provider_npi", "month").agg(F.hll_union_agg("sketch").alias("sketch"))
    replace_rows(new, table)


def monthly_patients(spark: SparkSession, table: str) -> DataFrame:
    """Estimated patients per provider and month, and over this month and all earlier ones."""
    so_far = Window.partitionBy("provider_npi").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    sketches = spark.table(table).withColumn("all", F.hll_union_agg("sketch").over(so_far))
    count = lambda sketch: F.hll_sketch_estimate(sketch).cast("double")
    return sketches.select("provider_npi", "month", count("sketch").alias("patients"), count("all").alias("patients_to_date"))
