import pytest
import datetime


from intake.operators.columns import add_amount_tier, add_audit_columns, add_service_date, add_upper


def test_amount_tiers(spark):
    df = spark.createDataFrame([(v,) for v in [-1.0, 99.99, 100.0, 1000.0, 10000.0, None, float("nan"),
                                                float("inf"), float("-inf"), 0.0]], "amount double")
    got = [r.amount_tier for r in add_amount_tier(df).collect()]
    assert got == ["low", "low", "medium", "high", "very_high", "very_high", "very_high", "very_high", "low", "low"]


def test_service_dates(spark):
    df = spark.createDataFrame([(v,) for v in ["2024-02-29", "2024-02-30", "2024-1-5", "01/05/2024", None, ""]],
                               "service_date string")
    got = [r.service_date_parsed for r in add_service_date(df).collect()]
    assert got == [datetime.date(2024, 2, 29), None, None, None, None, None]


def test_audit_one_instant(spark):
    df = spark.range(50).repartition(5)
    out = add_audit_columns(df, "in/claims/")
    assert out.select("_ingested_at").distinct().count() == 1
    assert {r[0] for r in out.select("_source_file").collect()} == {"in/claims/"}


def test_upper(spark):
    df = spark.createDataFrame([("straße ",), ("",), (None,), ("é",)], "name string")
    assert [r.u for r in add_upper(df, "name", "u").collect()] == ["STRASSE ", "", None, "É"]


def _claims(spark):
    return spark.createDataFrame(
        [("c1", "111"), ("c2", None), ("c3", "999"), ("c4", "222")] + [(f"h{i}", "111") for i in range(40)],
        "claim_id string, provider_npi string",
    )


def _providers(spark):
    return spark.createDataFrame(
        [("111", "A", "x"), ("222", "B", "y"), ("222", "B2", "y"), (None, "N", "z"), (" 111", "S", "w")],
        "provider_npi string, provider_name string, provider_specialty string",
    )
