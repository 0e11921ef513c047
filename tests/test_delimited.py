import math

import pytest
from hypothesis import  strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from intake.operators.claims import CLAIM_COLUMNS, parse_claims
from intake.operators.delimited import FieldSpec, LineLayout, parse_lines, parse_strict, parse_tolerant
from tests.conftest import lines_df


def claims(spark, lines):
    return [tuple(r) for r in parse_claims(lines_df(spark, lines)).select(*CLAIM_COLUMNS).collect()]


SOUND = {"claim_id": "CLM00000700001", "patient_id": "88", "npi": "1900000017", "code": "K0801", "amount": "64.25", "date": "2025-03-09"}


def claim(**changes):
    """A sound claim line, made up for the tests, with some fields changed."""
    return "|".join((SOUND | changes).values())


def test_each_rule_alone(spark):
    cases = {
        claim(): None,
        claim(npi="190000001"): "INVALID_NPI",
        claim(code="K080"): "INVALID_PROCEDURE_CODE",
        claim(amount="-0.01"): "NEGATIVE_AMOUNT",
        claim(date="2025-02-31"): None,
        claim(patient_id="eight"): "PARSE_FAIL:INVALID_NUMBER:patient_id",
        claim(amount="64,25"): "PARSE_FAIL:INVALID_NUMBER:amount",
        "claim_id|patient_id": "PARSE_FAIL:Expected 6 fields, got 2",
    }
    rows = claims(spark, list(cases))
    assert [r[-1] for r in rows] == list(cases.values())
    assert rows[0][:-1] == ("CLM00000700001", 88, "1900000017", "K0801", 64.25, "2025-03-09")
    assert {r[:-1] for r in rows[5:]} == {("_UNPARSEABLE", -1, None, None, 0.0, None)}


def test_claim_edges(spark):
    rows = claims(
        spark,
        [
            "",
            "CLM1|1|1234567890|99213|10.00|2024-01-01|free text|more",
            "\tCLM2 | 2 |\t1234567890\t|99213| 10.00 |2024-01-01 ",
            "|3|1234567890|99213|10.00|2024-01-01",
            "CLM4|4|1234567890|99213||2024-01-01",
            "CLM5|x|1234567890|99213|bad|2024-01-01",
            "CLM6|6|12-45|ab1|-5.00|2024-01-01",
            "CLM7|7|||0|",
            "CLM8|8|||nan|",
            "CLM9|1_000|||1|",
            "CLM10|10|||1.5d|",
            "CLM11|99999999999999999999|||1|",
            "CLM12|12|||-inf|",
        ],
    )
    assert rows[0][-1] == "PARSE_FAIL:Expected 6 fields, got 1"
    assert rows[1] == ("CLM1", 1, "1234567890", "99213", 10.0, "2024-01-01", None)
    assert rows[2] == ("CLM2", 2, "1234567890", "99213", 10.0, "2024-01-01", None)
    assert rows[3][0] == "" and rows[3][-1] is None
    assert rows[4][-1] == "PARSE_FAIL:INVALID_NUMBER:amount"
    assert rows[5][-1] == "PARSE_FAIL:INVALID_NUMBER:patient_id"
    assert rows[6][-1] == "NEGATIVE_AMOUNT,INVALID_NPI,INVALID_PROCEDURE_CODE"
    assert rows[7][2:4] == (None, None) and rows[7][-1] is None and rows[7][5] is None
    assert math.isnan(rows[8][4]) and rows[8][-1] is None
    assert rows[9][-1] == rows[11][-1] == "PARSE_FAIL:INVALID_NUMBER:patient_id"
    assert rows[10][-1] == "PARSE_FAIL:INVALID_NUMBER:amount"
    assert rows[12][4] == float("-inf") and rows[12][-1] == "NEGATIVE_AMOUNT"


piece = st.one_of(
    st.sampled_from(["", " ", "\t", "12", "-3", "+4", "1.5", "1e3", "nan", "-Infinity", "0x10", "1_0", "٣", "CLM1",
                     "1234567890", "99213", "ab1", "2024-02-30", "1.5d", ".5", "5."]),
    st.text(alphabet=st.characters(codec="utf-8", exclude_characters="\n\r"), max_size=6),
)
line = st.lists(piece, min_size=0, max_size=8).map(lambda ps: "|".join(ps))


def test_strict_roster(spark):
    rows = parse_strict(lines_df(spark, [" Ann ,30,eng", ",,ops\t", "Bob, 41 ,legal,extra"])).collect()
    assert [tuple(r) for r in rows] == [("Ann", 30, "eng"), ("", None, "ops"), ("Bob", 41, "legal")]
    for bad in (["Ann,old,eng"], ["Ann,30"]):
        with pytest.raises((PySparkException, Py4JJavaError)):
            parse_strict(lines_df(spark, bad)).collect()


def test_tolerant_payroll(spark):
    """Made up for the test: one sound age and salary, each in turn beside a doubtful other."""
    numbers = {"52": 52, "": None, " 19\t": 19}
    not_ages = ["fifty", "2147483648", "5_2", "52.0", "٥٢"]
    salaries = {"7200.5": 7200.5, "": None, "8e3": 8000.0, "-Infinity": float("-inf")}
    not_salaries = ["unknown", "7.5d", "€7200", "7k", "0x1C20"]
    lines = [f"Noor,{a},7200.5" for a in (*numbers, *not_ages)] + [f"Noor,52,{x}" for x in (*salaries, *not_salaries)] + ["Noor", "Noor,52"]
    failed = lambda reason: (None, None, None, reason)
    want = [("Noor", a, 7200.5, None) for a in numbers.values()] + [failed("INVALID_NUMBER:age")] * len(not_ages)
    want += [("Noor", 52, x, None) for x in salaries.values()] + [failed("INVALID_NUMBER:salary")] * len(not_salaries)
    want += [failed("Expected 3 fields, got 1"), failed("Expected 3 fields, got 2")]
    assert [tuple(r) for r in parse_tolerant(lines_df(spark, lines)).collect()] == want


def test_long_field_names_are_reported_whole(spark):
    name = "n" * 400
    row = parse_lines(lines_df(spark, ["x"]), LineLayout((FieldSpec(name, "int"),))).first()
    assert row["_parse_error"] == f"INVALID_NUMBER:{name}"
