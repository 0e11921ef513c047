"""Results do not depend on ANSI mode or on how the input is partitioned."""

from collections import Counter

import pytest
from hypothesis import given, settings, strategies as st

from intake.operators.claims import parse_claims
from intake.operators.delimited import parse_tolerant
from intake.operators.reports import ingest_counts
from intake.plans import claims


def _bag(df):
    return Counter(tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())


@pytest.fixture
def ansi_off(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_claims_same_without_ansi(spark, sf_small, request):
    with_ansi = _bag(claims.claims_parse(spark, sf_small))
    request.getfixturevalue("ansi_off")
    assert _bag(claims.claims_parse(spark, sf_small)) == with_ansi


@settings(max_examples=8, deadline=None)
@given(st.integers(min_value=1, max_value=12))
def test_partitioning_does_not_matter(spark, sf_small, parts):
    lines = claims.header_drop(spark, sf_small)
    base = _bag(parse_claims(lines, "line"))
    assert _bag(parse_claims(lines.repartition(parts), "line")) == base


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=",|0123456789 .-abcXé\t", max_size=12), max_size=30))
def test_tolerant_jobs_never_fail_and_keep_rows(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert parse_tolerant(df, "line").count() == len(lines)
    parsed = parse_claims(df, "line")
    counts = ingest_counts(parsed).first()
    assert counts.total_records == len(lines)
    assert counts.valid_records + counts.error_records == counts.total_records
