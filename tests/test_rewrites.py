import uuid
from collections import Counter
from datetime import date

import pytest

from intake.plans.current_claims import load_current_claims
from intake.sinks import rewrites
from intake.sinks.rewrites import compact_partitions, upsert

# Claim lines made up for the test: corrections, a resubmission, blank ids and an error.
FILES = {
    "a": ["CLM1|1|||5|2025-01-01", "|2|||6|2025-01-01", "CLM2|3|||7|2025-01-02", "broken"],
    "b": ["CLM1|1|||50|2025-01-01", "CLM1|1|||-1|2025-01-01", "|2|||6|2025-01-01"],
    "c": ["CLM2|3|||7|2025-01-02", "CLM3|x|||7|", "clm1|1|||5|"],
}
CURRENT = [("a", 2, "", 6.0), ("b", 1, "CLM1", 50.0), ("b", 3, "", 6.0), ("c", 1, "CLM2", 7.0), ("c", 3, "clm1", 5.0)]


@pytest.mark.parametrize("loads", [["abc"], ["a", "b", "c", "a"], ["c", "ab", "b"]])
def test_current_claims_do_not_depend_on_the_loads(spark, loads):
    table = f"current_{uuid.uuid4().hex}"
    for files in loads:
        rows = [(f, i, line) for f in files for i, line in enumerate(FILES[f], 1)]
        load_current_claims(spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, line STRING"), table)
    found = spark.table(table).select("file_name", "line_no", "claim_id", "amount").collect()
    assert sorted(map(tuple, found)) == CURRENT
    errors = spark.table(f"{table}_errors").select("file_name", "line_no").collect()
    assert sorted(map(tuple, errors)) == [("a", 4), ("b", 2), ("c", 2)]


def test_interrupted_upsert_leaves_the_table(spark):
    table = f"upsert_{uuid.uuid4().hex}"
    rows = spark.createDataFrame([(1, 1), (None, 1)], "id INT, version INT")
    upsert(rows, table, ["id"], ["version"])
    reader = spark.table(table)
    with pytest.raises(Exception, match="stopped"):
        upsert(rows.selectExpr("id", "if(id IS NULL, raise_error('stopped'), 2) AS version"), table, ["id"], ["version"])
    assert sorted(r.version for r in spark.table(table).collect()) == [1, 1]
    upsert(rows.selectExpr("id", "version + 1 AS version"), table, ["id"], ["version"])
    # A query that began before still reads what it saw.
    assert [r.version for r in reader.collect()] == [1, 1]
    assert [r.version for r in spark.table(table).collect()] == [2, 2]


def appended(spark):
    table = f"compact_{uuid.uuid4().hex}"
    days = [date(2025, 1, 1), date(2025, 1, 2), None]
    rows = spark.createDataFrame([(i % 40, f"text {i % 40}", days[i % 3]) for i in range(300)], "id INT, text STRING, day DATE")
    for _ in range(3):
        rows.repartition(3).write.mode("append").partitionBy("day").saveAsTable(table)
    return table, rows


def content(spark, table):
    return Counter(map(tuple, spark.table(table).collect()))


def files_per_day(spark, table):
    found = spark.table(table).select("day", "_metadata.file_path").distinct().groupBy("day").count().collect()
    return {r.day: r["count"] for r in found}


def test_compaction_keeps_rows_and_allows_appends(spark):
    table, rows = appended(spark)
    before = content(spark, table)
    assert compact_partitions(spark, table, "day") == 3
    assert content(spark, table) == before and set(files_per_day(spark, table).values()) == {1}
    assert compact_partitions(spark, table, "day") == 0
    rows.write.mode("append").partitionBy("day").saveAsTable(table)
    assert spark.table(table).count() == 1200 and spark.table(table).where("day IS NULL").count() == 400
    assert compact_partitions(spark, table, "day") == 3 and spark.table(table).count() == 1200


def test_compaction_splits_by_size(spark):
    table, _ = appended(spark)
    size = spark.table(table).where("day IS NULL").select("_metadata.file_path", "_metadata.file_size").distinct().groupBy().sum("file_size").first()[0]
    before = content(spark, table)
    compact_partitions(spark, table, "day", file_bytes=size // 2 + 1)
    assert content(spark, table) == before and files_per_day(spark, table)[None] == 2


def test_interrupted_compaction_loses_nothing(spark, monkeypatch):
    table, _ = appended(spark)
    before, switch, done = content(spark, table), rewrites._point_to, []

    def fail_second(*args):
        if done:
            raise RuntimeError("stopped")
        done.append(switch(*args))

    monkeypatch.setattr(rewrites, "_point_to", fail_second)
    with pytest.raises(RuntimeError):
        compact_partitions(spark, table, "day")
    assert content(spark, table) == before and sorted(files_per_day(spark, table).values())[0] == 1
    monkeypatch.undo()
    assert compact_partitions(spark, table, "day") == 2
    assert content(spark, table) == before and set(files_per_day(spark, table).values()) == {1}
