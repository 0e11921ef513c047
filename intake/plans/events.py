"""Event-feed, tracking-document and message-log jobs.

``event_feed`` holds one raw JSON document per row (``feed_offset, batch_id,
received_at, raw``); ``tracking_docs`` nested documents (``doc_id,
json_string``); ``message_log`` binary key/value messages with their topic,
partition and offset.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intake.functions.event_record import flat_events
from intake.operators import json_ops, timelines
from intake.operators.columns import utc_day
from intake.operators.drift import schema_drift as drift_report
from intake.operators.enrich import lookup_join
from intake.operators.user_code import map_partitions as run_partitions
from intake.sinks.tables import append_table
from intake.sources.tables import read_table

FLAT_COLUMNS = ["feed_offset", "id", "event", "user_name", "user_tier", "tag_count"]
FLAT_SCHEMA = "feed_offset BIGINT, id BIGINT, event STRING, user_name STRING, user_tier STRING, tag_count BIGINT, _error STRING"


def event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_feed")


def json_infer_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event documents typed by a schema inferred from every document."""
    return json_ops.infer_json(event_feed(spark, data_dir), "raw", keep=("feed_offset",))


def json_parse_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return json_ops.parse_events(event_feed(spark, data_dir), "raw", keep=("feed_offset",))


def nested_project(spark: SparkSession, data_dir: str) -> DataFrame:
    return json_ops.nested_project(json_parse_schema(spark, data_dir), keep=("feed_offset",))


def array_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    return json_ops.explode_tags(json_parse_schema(spark, data_dir), keep=("feed_offset",))


def json_flatten_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = json_ops.flatten_events(event_feed(spark, data_dir), "raw", keep=("feed_offset",))
    return flat.drop("_raw_raw")


def map_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plain-Python event parser, set up once per partition of the feed."""
    return run_partitions(event_feed(spark, data_dir).select("feed_offset", "raw"), flat_events, FLAT_SCHEMA)


def event_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploded tag rows per distinct non-NULL tag."""
    tags = array_explode(spark, data_dir)
    return (
        tags.filter(F.col("tag").isNotNull())
        .groupBy("tag")
        .agg(F.count(F.lit(1)).cast("bigint").alias("events"))
    )


def event_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed events per (event, user tier), NULL being a value of either."""
    rows = nested_project(spark, data_dir)
    return rows.groupBy("event", "user_tier").agg(F.count(F.lit(1)).cast("bigint").alias("events"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift_report(event_feed(spark, data_dir), "raw", "batch_id")


def json_path_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "tracking_docs")
    return json_ops.extract_paths(docs, "json_string", json_ops.TRACKING_PATHS, keep=("doc_id",))


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_table(spark, data_dir, "message_log")
    return json_ops.decode_messages(log, keep=("partition", "offset"))


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole log with its place, time and decoded payload."""
    return json_ops.decode_messages(read_table(spark, data_dir, "message_log"), keep=("topic", "partition", "offset", "timestamp"))


def orders_last_browse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with the member's last browse before it."""
    seen = decoded_messages(spark, data_dir).where("action IN ('order', 'browse')")
    timed = timelines.last_earlier(seen, "user_id", "timestamp", F.col("action") == "browse", "browsed_at")
    place = ["topic", "partition", "offset", "user_id"]
    return timed.where("action = 'order'").select(*place, F.col("timestamp").alias("ordered_at"), "browsed_at")


def member_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's messages in sessions that end after 30 minutes of silence."""
    seen = decoded_messages(spark, data_dir).where("user_id IS NOT NULL")
    counts = {"messages": F.lit(1), "orders": F.when(F.col("action") == "order", 1).otherwise(0)}
    return timelines.sessions(seen, "user_id", "timestamp", 30 * 60, counts)


def event_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery batch: documents, and replays (documents whose exact text already
    arrived at a lower feed offset).

    Documents are reduced to one row per (text digest, batch) before anything is
    joined, so a document delivered many times is one row per batch, not a hot key.
    """
    feed = event_feed(spark, data_dir)
    per = feed.groupBy(F.sha2(F.col("raw"), 256).alias("_k"), "batch_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("feed_offset").alias("_first")
    )
    first = per.groupBy("_k").agg(F.min_by("batch_id", "_first").alias("_first_batch"))
    joined = per.join(first, "_k")
    replays = F.col("_n") - F.when(F.col("batch_id") == F.col("_first_batch"), 1).otherwise(0)
    return joined.groupBy("batch_id").agg(
        F.sum("_n").cast("bigint").alias("documents"), F.sum(replays).cast("bigint").alias("replays")
    )


def message_log_without_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages without producer retries: a message whose key and value repeat
    those of the message at the previous offset of the same topic partition is dropped.

    The retry test is an anti-join on (topic, partition, offset - 1), so the shuffle
    is keyed by offset and a busy partition is spread over many tasks.
    """
    log = read_table(spark, data_dir, "message_log")
    prev = log.select(
        F.col("topic").alias("_t"), F.col("partition").alias("_p"), (F.col("offset") + 1).alias("_o"),
        F.col("key").alias("_k"), F.col("value").alias("_v"),
    )
    cond = (
        (F.col("topic") == F.col("_t")) & (F.col("partition") == F.col("_p")) & (F.col("offset") == F.col("_o"))
        & F.col("key").eqNullSafe(F.col("_k")) & F.col("value").eqNullSafe(F.col("_v"))
    )
    kept = log.join(prev, cond, "left_anti")
    return json_ops.decode_messages(kept, keep=("partition", "offset"))


def run_event_ingest(spark: SparkSession, feed: DataFrame, output_table: str, fmt: str = "parquet") -> dict:
    """Flatten the feed tolerantly; append clean rows to ``output_table`` and bad
    documents, with their raw text and reason, to ``<output_table>_errors`` (only if any).

    The flattened rows are persisted because the counts and both writes read them.
    """
    flat = json_ops.flatten_events(feed, "raw", keep=("feed_offset",)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = flat.agg(
            F.count(F.lit(1)).alias("total"), F.count_if(F.col("_error").isNotNull()).alias("errors")
        ).first()
        append_table(flat.filter(F.col("_error").isNull()).select(*FLAT_COLUMNS), output_table, (), fmt)
        if counts["errors"] > 0:
            bad = flat.filter(F.col("_error").isNotNull()).select(
                "feed_offset", "_error", F.col("_raw_raw").alias("raw")
            )
            append_table(bad, f"{output_table}_errors", (), fmt)
    finally:
        flat.unpersist()
    total, errors = int(counts["total"]), int(counts["errors"])
    return {"total_records": total, "clean_records": total - errors, "error_records": errors, "output_table": output_table}


def event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the event job into a new table and read the clean rows back."""
    table = f"event_ingest_{uuid.uuid4().hex[:12]}"
    run_event_ingest(spark, event_feed(spark, data_dir), table)
    return spark.table(table)


def run_message_ingest(spark: SparkSession, log: DataFrame, members: DataFrame, output_table: str, fmt: str = "parquet") -> dict:
    """Append decoded messages with their member's name and city to ``output_table``, by UTC
    day, and messages that are no JSON object, as received, to ``<output_table>_errors`` (only if any)."""
    received = ["topic", "partition", "offset", "timestamp", "key", "value"]
    decoded = json_ops.decode_messages(log, keep=received, bad_column="_bad").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = decoded.agg(F.count(F.lit(1)).alias("total"), F.count_if("_bad").alias("errors")).first()
        people = members.select("user_id", F.col("name").alias("member_name"), F.col("address.city").alias("member_city"))
        good = lookup_join(decoded.filter(~F.col("_bad")), people, "user_id", total_rows=counts["total"] - counts["errors"])
        columns = ["topic", "partition", "offset", "message_key", "user_id", "action", "amount", "member_name", "member_city"]
        append_table(good.select(*columns, utc_day("timestamp").alias("message_date")), output_table, ("message_date",), fmt)
        if counts["errors"] > 0:
            append_table(decoded.filter("_bad").select(*received), f"{output_table}_errors", (), fmt)
    finally:
        decoded.unpersist()
    total, errors = int(counts["total"]), int(counts["errors"])
    return {"total_records": total, "good_records": total - errors, "bad_records": errors, "output_table": output_table}


def message_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the message job into a new table and read it back."""
    table = f"message_ingest_{uuid.uuid4().hex[:12]}"
    run_message_ingest(spark, read_table(spark, data_dir, "message_log"), read_table(spark, data_dir, "member_profiles"), table)
    return spark.table(table)


# Independent SQL (DuckDB dialect) for the replay counts, over a view named event_feed.
EVENT_REPLAYS_SQL = """
SELECT batch_id, count(*)::BIGINT AS documents, count_if(rn > 1)::BIGINT AS replays
FROM (SELECT batch_id, row_number() OVER (PARTITION BY raw ORDER BY feed_offset) AS rn FROM event_feed)
GROUP BY batch_id
"""

# Independent SQL (DuckDB dialect) for the timelines, over decoded messages.
ORDERS_LAST_BROWSE_SQL = """
SELECT topic, partition, "offset", user_id, timestamp AS ordered_at,
       (SELECT max(b.timestamp) FROM messages b WHERE b.action = 'browse' AND b.user_id = o.user_id AND b.timestamp < o.timestamp) AS browsed_at
FROM messages o WHERE action = 'order'
"""
MEMBER_SESSIONS_SQL = """
WITH begun AS (
  SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) > INTERVAL 30 MINUTES AS fresh
  FROM messages WHERE user_id IS NOT NULL
),
numbered AS (SELECT *, count_if(coalesce(fresh, false)) OVER (PARTITION BY user_id ORDER BY timestamp) AS session FROM begun)
SELECT user_id, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS messages, count_if(action = 'order') AS orders
FROM numbered GROUP BY user_id, session
"""
