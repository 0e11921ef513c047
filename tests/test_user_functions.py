import duckdb
import pandas as pd
import pytest
from intake.operators.json_ops import flatten_events
from intake.plans import claims, events, members, staff


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_event_parser_over_partitions(spark, data_root):
    native = events.json_flatten_tolerant(spark, f"{data_root}/sf0.01")
    assert _sorted(events.map_partitions(spark, f"{data_root}/sf0.01")) == _sorted(native)


def test_running_totals(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = claims.patient_running_totals(spark, folder).toArrow()
    valid_claims = found.select(["file_name", "line_no", "patient_id", "claim_id", "service_date_parsed", "amount"])
    assert len(valid_claims) == claims.split_valid(spark, folder).count()
    expected = duckdb.sql(claims.RUNNING_TOTALS_SQL).fetchall()
    actual = list(zip(*(c.to_pylist() for c in found.columns)))
    rounded = lambda rows: sorted(str([round(v, 4) if isinstance(v, float) else v for v in row]) for row in rows)
    assert rounded(actual) == rounded(expected)


def test_messages_with_members(spark, data_root):
    folder = f"{data_root}/sf0.001"
    log, people = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("message_log", "member_profiles"))
    counts = events.run_message_ingest(spark, log, people, "messages_with_members")
    rows = spark.table("messages_with_members").collect()
    assert counts["total_records"] == log.count() == len(rows) + spark.table("messages_with_members_errors").count()
    names = {r.user_id: (r.name, r.address and r.address.city) for r in people.collect()}
    sent = {(r.topic, r.partition, r.offset): r.timestamp.date() for r in log.collect()}
    for r in rows:
        assert (r.member_name, r.member_city) == names.get(r.user_id, (None, None))
        assert r.message_date == sent[r.topic, r.partition, r.offset]


def test_member_summaries(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = {r.user_id: r for r in members.map_batches(spark, folder).collect()}
    people = spark.read.parquet(f"{folder}/member_profiles.parquet").collect()
    assert len(found) == len(people)
    for p in people:
        r, scores = found[p.user_id], [(s.subject, s.score) for s in p.scores or [] if s.score is not None and s.score == s.score]
        assert r.name_length == (None if p.name is None else len(p.name))
        assert (r.city, r.tag_count, r.distinct_tags) == (p.address and p.address.city, len(p.tags or []), len(set(p.tags or [])))
        assert r.score_count == len(p.scores or [])
        if scores:
            assert r.mean_score == pytest.approx(sum(v for _, v in scores) / len(scores))
            assert r.best_subject == max(scores, key=lambda s: s[1])[0]
        else:
            assert r.mean_score is None and r.best_subject is None


def test_required_name(spark, data_root):
    roster = staff.delimited_strict(spark, f"{data_root}/sf0.001")
    assert [f.nullable for f in roster.schema] == [False, True, True]
