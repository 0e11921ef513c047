import os

import duckdb
import pytest

from intake.llm.filter_audit import audit_orders, count_failures
from intake.llm.queries import FILTER_AUDIT_SQL, filter_audit


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_equals_sql_that_passes_every_document_through_every_order(spark, data_root, size):
    folder, con = os.path.join(data_root, size), duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    found, cursor = filter_audit(spark, folder), con.execute(FILTER_AUDIT_SQL)
    columns = [c[0] for c in cursor.description]
    assert sorted(map(tuple, found.select(*columns).collect())) == sorted(cursor.fetchall())


def audit(spark, docs, labels):
    docs = spark.createDataFrame(docs, "doc_id BIGINT, text STRING, lang STRING, failed INT")
    return audit_orders(count_failures(docs, spark.createDataFrame(labels, "doc_id BIGINT, quality INT, toxic INT")))


def test_nulls_repeated_rows_and_ids(spark):
    # A null id is the smallest; rows of one id are no copies of each other.
    docs = [(None, "a b", "en", 1), (None, "a b", "en", 1), (4, "a b", "en", 1), (5, "a b", None, 1), (6, None, None, 1), (7, "", None, 1)]
    rows = audit(spark, docs, [(4, 1, 0), (4, None, 1), (None, 1, 1)]).collect()
    step = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost) for r in rows}
    assert len(rows) == len(step) == 2 * 120 * 5
    assert step["en", "EABCD", 1] == (2, 1, 0, 0, 1, 1) and step["en", "EABCD", 2] == (0, 2, 1, 2, 0, 0)
    assert step["", "EABCD", 1] == (1, 2, 0, 0, 0, 0) and step["", "AEBCD", 2] == (0, 0, 2, 0, 0, 0)


def test_no_documents_give_no_rows(spark):
    assert audit(spark, [], []).count() == 0
