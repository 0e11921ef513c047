"""Timelines against SQL that compares every pair of rows, and on small odd rows."""

from datetime import date, datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from intake.operators import timelines
from intake.operators.columns import add_service_date
from intake.plans import claims, events

CASES = {
    "orders_last_browse": (events.orders_last_browse, events.ORDERS_LAST_BROWSE_SQL),
    "member_sessions": (events.member_sessions, events.MEMBER_SESSIONS_SQL),
    "claims_return_visits": (claims.claims_return_visits, claims.CLAIMS_RETURN_VISITS_SQL),
}


def without_zone(df):
    return df.select(*(F.col(c).cast("timestamp_ntz").alias(c) if kind == "timestamp" else F.col(c) for c, kind in df.dtypes))


def rows(found):
    return sorted(map(tuple, found), key=repr)


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_equals_sql(spark, data_root, size, name):
    (query, sql), folder, con = CASES[name], f"{data_root}/{size}", duckdb.connect()
    if query is claims.claims_return_visits:
        parsed = claims.parse_claims(claims.header_drop(spark, folder), "line", keep=("file_name", "line_no"))
        con.register("valid_claims", add_service_date(parsed).where("_parse_errors IS NULL").toArrow())
    else:
        con.register("messages", without_zone(events.decoded_messages(spark, folder)).toArrow())
    found = without_zone(query(spark, folder))
    cursor = con.execute(sql)
    assert rows(found.select(*(c[0] for c in cursor.description)).collect()) == rows(cursor.fetchall())


def times(spark, given):
    """(key, minute of a day in January, mark)"""
    made = [(k, None if m is None else datetime(2025, 1, 1 + m // 1440, m // 60 % 24, m % 60), x) for k, m, x in given]
    return spark.createDataFrame(made, "key INT, at TIMESTAMP, mark BOOLEAN")


@pytest.mark.parametrize("seconds", [60, 3600, 10**9])
def test_last_earlier_and_sessions_do_not_depend_on_slices(spark, seconds):
    given = times(spark, [(1, 5, True), (1, 5, True), (1, 5, False), (1, 1445, False), (1, 1446, True), (None, 9, True), (None, 10, False), (2, None, False), (1, 1476, None)])
    minute = lambda c: F.round((F.unix_seconds(c) - F.unix_seconds(F.lit(datetime(2025, 1, 1)))) / 60).cast("int")
    last = timelines.last_earlier(given, "key", "at", F.coalesce("mark", F.lit(False)), "last", seconds)
    found = last.select("key", minute("at"), minute("last")).collect()
    assert rows(found) == rows([(1, 5, None), (1, 5, None), (1, 5, None), (1, 1445, 5), (1, 1446, 5), (None, 9, None), (None, 10, None), (2, None, None), (1, 1476, 1446)])
    made = timelines.sessions(given, "key", "at", 1800, {"n": F.lit(1), "marks": F.when(F.col("mark"), 1).otherwise(0)}, seconds)
    found = made.select("key", minute("session_start"), minute("session_end"), "n", "marks").collect()
    assert rows(found) == rows([(1, 5, 5, 3, 2), (1, 1445, 1476, 3, 1), (None, 9, 10, 2, 1)])


def test_days_at_both_ends_and_repeated_rows(spark):
    days = [(1, date(2025, 1, 1), "a"), (1, date(2025, 1, 31), "b"), (1, date(2025, 1, 31), "b"), (1, date(2025, 3, 2), "c"), (None, date(2025, 1, 2), "d"), (1, None, "e"), (2, date(2025, 1, 2), "f")]
    found = timelines.earlier_within_days(spark.createDataFrame(days, "key INT, day DATE, name STRING"), "key", "day", 30)
    assert rows(found.select("earlier_name", "name", "days").collect()) == [("a", "b", 30), ("a", "b", 30), ("b", "c", 30), ("b", "c", 30)]
