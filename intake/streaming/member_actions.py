"""Streams with state over member messages: daily totals, and refunds matched to orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from intake.functions.text import ASCII_DECIMAL
from intake.operators.columns import utc_day
from intake.operators.json_ops import decode_messages
from intake.sinks.rewrites import upsert

REFUND_DAYS = 7


def daily_actions(messages: DataFrame) -> DataFrame:
    """Messages and billed total per UTC day and action; amounts that are no plain decimal are left out."""
    decoded = decode_messages(messages, keep=("timestamp",))
    amount = F.when(F.col("amount").rlike(ASCII_DECIMAL), F.col("amount").try_cast("double"))
    return decoded.groupBy(utc_day("timestamp").alias("day"), "action").agg(F.count("*").alias("messages"), F.sum(amount).alias("total_amount"))


def start_daily_actions(stream: DataFrame, output_table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep :func:`daily_actions` of all messages so far in ``output_table``.

    The running totals are the stream's state, one row per day and action, so a
    message counts on its own day however late it comes.  Each micro-batch
    replaces the totals it changes.  A batch repeated after a stop starts from
    the same state and writes the same totals, so nothing counts twice.
    """

    def write(changed: DataFrame, batch: int) -> None:
        upsert(changed.withColumn("_batch_id", F.lit(batch).cast("bigint")), output_table, ["day", "action"], ["_batch_id"])

    writer = daily_actions(stream).writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def order_refunds(orders: DataFrame, refunds: DataFrame, lateness: str | None = None) -> DataFrame:
    """Each order with every refund of the same member in the seven days after it.

    Both take raw messages and may be the same log, as streams or tables.  With
    streams, ``lateness`` (such as ``'2 days'``) is how far a message may lag
    behind the latest one; what can no longer match by then is forgotten.
    """
    place, days = ("topic", "partition", "offset"), REFUND_DAYS

    def side(messages: DataFrame, action: str, name: str, time: str) -> DataFrame:
        if lateness:
            messages = messages.withWatermark("timestamp", lateness)
        chosen = decode_messages(messages, keep=(*place, "timestamp")).where((F.col("action") == action) & F.col("user_id").isNotNull())
        return chosen.select(*(F.col(c).alias(f"{name}_{c}") for c in place), F.col("user_id").alias(f"{name}_user"), F.col("timestamp").alias(time))

    # Weeks are part of the key, so that a busy member's messages are spread; a refund may fall in the week after its order.
    week = lambda time: F.floor(F.unix_seconds(time) / (days * 86_400))
    ordered = side(orders, "order", "order", "ordered_at").withColumn("_week", F.explode(F.array(week("ordered_at"), week("ordered_at") + 1)))
    refunded = side(refunds, "refund", "refund", "refunded_at").withColumn("_refund_week", week("refunded_at"))
    pairs = ordered.join(
        refunded,
        F.expr(f"order_user = refund_user AND _week = _refund_week AND refunded_at > ordered_at AND refunded_at <= ordered_at + INTERVAL {days} DAYS"),
    )
    return pairs.select(*(f"{name}_{c}" for name in ("order", "refund") for c in place), F.col("order_user").alias("user_id"), "ordered_at", "refunded_at")
