"""Replace rows or files of plain Parquet tables in one step that readers see whole or not at all.

New data is written to a folder of its own; then the catalog is pointed to it.
A job that stops before that leaves the table as it was, and queries that are
running keep reading the old files.  Nothing is deleted: earlier files stay
where they are until an administrator removes them.  One job at a time may
rewrite a table.
"""

from __future__ import annotations

import uuid
from typing import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_BYTES = 256 << 20


def new_folder(spark: SparkSession, table: str) -> str:
    """A folder beside the warehouse's tables for new files of ``table``."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{table}-rewrites/{uuid.uuid4().hex}"


def replace_rows(df: DataFrame, table: str) -> None:
    """Make ``df`` the whole content of an unpartitioned ``table``; it may have been read from the table itself."""
    spark = df.sparkSession
    folder = new_folder(spark, table)
    if not spark.catalog.tableExists(table):
        df.write.option("path", folder).saveAsTable(table)
        return
    df.write.parquet(folder)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)


def upsert(df: DataFrame, table: str, identity: Sequence[Column | str], version: Sequence[str]) -> None:
    """Add ``df`` to ``table``, keeping of all rows with one ``identity`` the one of the greatest ``version``.

    NULL is a value of an identity like any other.  Rows may come in any order
    and more than once: the result only depends on which rows were ever given.
    Each call reads and writes the table once, so load many files in one call.
    """
    spark = df.sparkSession
    rows = spark.table(table).unionByName(df) if spark.catalog.tableExists(table) else df
    keys = [(F.col(c) if isinstance(c, str) else c).alias(f"_key_{i}") for i, c in enumerate(identity)]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*rows.columns), F.struct(*version)).alias("_row"))
    replace_rows(latest.select("_row.*"), table)


def _partition_files(rows: DataFrame, partition: str) -> DataFrame:
    """Per partition value: number, total size and a digest of its data files; no data column is read."""
    files = rows.select(partition, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")).distinct()
    return files.groupBy(partition).agg(
        F.count("*").alias("files"), F.sum("size").alias("bytes"), F.bit_xor(F.xxhash64("path")).alias("digest"), F.min("path").alias("path")
    )


def _point_to(spark: SparkSession, table: str, partition: str, value, folder: str) -> None:
    literal = "null" if value is None else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
    spark.sql(f"ALTER TABLE {table} PARTITION ({partition} = {literal}) SET LOCATION '{folder}'")


def compact_partitions(spark: SparkSession, table: str, partition: str, file_bytes: int = FILE_BYTES) -> int:
    """Merge the files of each partition into one, or into several where one would exceed ``file_bytes``.

    Returns the number of partitions rewritten.  Each is switched by itself, so
    after an interruption some are merged and the others are as before; run it
    again to finish.  A partition that gains or loses files meanwhile is left alone.
    """
    rows = spark.table(table)
    wanted = F.greatest(F.ceil(F.col("bytes") / file_bytes), F.lit(1))
    # One row per partition, as the catalog lists them.
    crowded = _partition_files(rows, partition).withColumn("parts", wanted.cast("int")).where("files > parts").collect()
    if not crowded:
        return 0
    starts = [0]
    for row in crowded:
        starts.append(starts[-1] + row["parts"])
    place = f"{partition} {rows.schema[partition].dataType.simpleString()}, first INT, parts INT"
    places = spark.createDataFrame([(row[partition], at, row["parts"]) for row, at in zip(crowded, starts)], place)
    of_value = F.col(partition).isin([row[partition] for row in crowded if row[partition] is not None])
    if any(row[partition] is None for row in crowded):
        of_value |= F.col(partition).isNull()
    spread = F.pmod(F.xxhash64("_metadata.file_path", "_metadata.row_index"), F.lit(1 << 30)).alias("_spread")
    chosen = rows.where(of_value).select(*rows.columns, spread)
    target = chosen.join(F.broadcast(places.withColumnRenamed(partition, "_value")), F.col(partition).eqNullSafe(F.col("_value")))
    folder = new_folder(spark, table)
    file_of_row = (F.col("first") + F.col("_spread") % F.col("parts")).cast("int")
    target.repartitionById(starts[-1], file_of_row).select(*rows.columns).write.partitionBy(partition).parquet(folder)

    written = {row[partition]: row["path"] for row in _partition_files(spark.read.schema(rows.schema).parquet(folder), partition).collect()}
    spark.catalog.refreshTable(table)
    now = {row[partition]: row["digest"] for row in _partition_files(spark.table(table).where(of_value), partition).collect()}
    unchanged = [row[partition] for row in crowded if now.get(row[partition]) == row["digest"]]
    try:
        for value in unchanged:
            _point_to(spark, table, partition, value, unquote(written[value]).rsplit("/", 1)[0])
    finally:
        spark.catalog.refreshTable(table)
    return len(unchanged)
