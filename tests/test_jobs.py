import os
import uuid
from intake.plans.events import run_event_ingest
from intake.plans.staff import run_payroll_split

HEADER = "claim_id|patient_id|provider_npi|procedure_code|amount|service_date"


def write_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("".join(x + "\n" for x in lines))
    return folder


def table(prefix="t"):
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def registry(spark):
    name = table("reg")
    spark.createDataFrame(
        [("1900000017", "Clinic A", "Cardiology"), ("1900000017", "Clinic A2", "Cardiology"), ("1900000025", "B", None)],
        "npi string, name string, specialty string",
    ).write.saveAsTable(name)
    return name


def claim(number, patient="41", npi="1900000017", code="K0801", amount="12.75", date="2025-04-02"):
    """A claim line made up for the tests."""
    return f"CLM{number:011d}|{patient}|{npi}|{code}|{amount}|{date}"


def test_event_and_payroll_jobs(spark):
    feed = spark.createDataFrame([(0, '{"id":1,"event":"a"}'), (1, "nope"), (2, '{"id":3,"tags":[]}')], "feed_offset long, raw string")
    out = table("events")
    r = run_event_ingest(spark, feed, out)
    assert (r["clean_records"], r["error_records"]) == (2, 1)
    assert spark.table(f"{out}_errors").first().raw == "nope"
    lines = spark.createDataFrame([("f", 1, "name,age,salary"), ("f", 2, "Ann,30,10"), ("f", 3, "Bo,x,1")],
                                  "file_name string, line_no long, line string")
    out2 = table("payroll")
    r2 = run_payroll_split(spark, lines, out2)
    assert r2["clean_records"] == 1 and spark.table(out2).columns == ["name", "age", "salary"]
    assert spark.table(f"{out2}_errors").count() == 2
