"""Relations between rows of one key by time: the last earlier one, all within some days, and sessions.

Time is cut into slices, so that the rows of a very busy key are spread over
many tasks; what passes from slice to slice is one short row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_SECONDS = 86_400


def _sliced(rows: DataFrame, time: str, slice_seconds: int) -> DataFrame:
    at = F.unix_micros(time)
    return rows.withColumns({"_at": at, "_slice": F.floor(at / (slice_seconds * 1_000_000))})


def last_earlier(rows: DataFrame, key: str, time: str, marked: Column, out: str, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Add ``out``: when the latest ``marked`` row of the same key stands that is earlier than the row itself.

    Rows at the very same time are not earlier.  Without one, and for a NULL key
    or time, ``out`` is NULL.  All rows are kept.
    """
    mark = F.when(marked & F.col(key).isNotNull(), F.col("_at"))
    sliced = _sliced(rows, time, slice_seconds).withColumn("_mark", mark)
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        sliced.where(F.col(key).isNotNull() & F.col("_slice").isNotNull()).groupBy(key, "_slice").agg(F.max("_mark").alias("_latest"))
        .select(F.col(key).alias("_key"), F.col("_slice").alias("_of"), F.max("_latest").over(before).alias("_carried"))
    )
    inside = F.max("_mark").over(Window.partitionBy(key, "_slice").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1))
    found = sliced.withColumn("_inside", inside).join(carried, (F.col(key) == F.col("_key")) & (F.col("_slice") == F.col("_of")), "left")
    return found.select(*rows.columns, F.timestamp_micros(F.coalesce("_inside", "_carried")).alias(out))


def earlier_within_days(rows: DataFrame, key: str, day: str, most: int) -> DataFrame:
    """Each row with every row of the same key that is 1 to ``most`` days earlier, in columns named ``earlier_...``.

    A row meets only rows of its own stretch of ``most`` days and the one
    before.  Rows with a NULL key or day are in no pair.
    """
    stretch = F.floor(F.unix_date(day) / most)
    kept = rows.where(F.col(key).isNotNull() & F.col(day).isNotNull())
    earlier = kept.select(
        *(F.col(c).alias("_key" if c == key else f"earlier_{c}") for c in rows.columns), F.explode(F.array(stretch, stretch + 1)).alias("_stretch")
    )
    later = kept.withColumn("_of", stretch)
    days = F.datediff(day, f"earlier_{day}")
    pairs = later.join(earlier, (F.col(key) == F.col("_key")) & (F.col("_of") == F.col("_stretch")) & days.between(1, most))
    return pairs.select(*rows.columns, *(f"earlier_{c}" for c in rows.columns if c != key), days.alias("days"))


def sessions(rows: DataFrame, key: str, time: str, gap_seconds: int, sums: dict[str, Column], slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """One row per session of a key: its first and last time, and ``sums`` over its rows.

    A row more than ``gap_seconds`` after the key's previous one starts a new
    session.  Sessions are built within slices and then joined where the gap
    between two slices is short.  Rows with a NULL time are left out.
    """
    gap = gap_seconds * 1_000_000

    def numbered(df: DataFrame, by: list[str], start: str, end: str) -> DataFrame:
        ordered = Window.partitionBy(*by).orderBy(start, end)
        fresh = F.when(F.col(start) - F.lag(end).over(ordered) > gap, 1).otherwise(0)
        so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumn("_fresh", fresh).withColumn("_session", F.sum("_fresh").over(so_far))

    def merged(df: DataFrame, by: list[str], start: str, end: str) -> DataFrame:
        totals = [F.sum(name).alias(name) for name in sums]
        return df.groupBy(*by, "_session").agg(F.min(start).alias("_start"), F.max(end).alias("_end"), *totals)

    sliced = _sliced(rows.where(F.col(time).isNotNull()), time, slice_seconds)
    sliced = sliced.select(key, "_slice", "_at", *(value.cast("bigint").alias(name) for name, value in sums.items()))
    parts = merged(numbered(sliced, [key, "_slice"], "_at", "_at"), [key, "_slice"], "_at", "_at").drop("_session")
    whole = merged(numbered(parts, [key], "_start", "_end"), [key], "_start", "_end")
    return whole.select(key, F.timestamp_micros("_start").alias("session_start"), F.timestamp_micros("_end").alias("session_end"), *sums)
