"""Schema drift of raw JSON deliveries against the expected fields.

For each delivery batch, every top-level field of every counted document is
classified by JSON family and counted; expected fields no counted document has
are reported as ``absent``.  A document counts when it is one strict JSON
object that repeats none of its own keys.  The feed is scanned once; the
grouped aggregate combines map-side, and the per-batch steps run on its small
result, so no document list reaches the driver and no batch is materialised in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intake.functions.json import is_strict_document, plain_family, with_plain_scalars

# The expected event document: field -> JSON family.
EXPECTED_EVENT_FIELDS: dict[str, str] = {"id": "integer", "event": "string", "user": "object", "tags": "array"}

OUTPUT = ["batch_id", "field", "family", "expected", "documents", "status", "compatible"]


def _expected(expected_fields: dict[str, str]) -> Column:
    expr = None
    for name, fam in expected_fields.items():
        cond = F.col("field") == F.lit(name)
        expr = F.when(cond, F.lit(fam)) if expr is None else expr.when(cond, F.lit(fam))
    return expr if expr is not None else F.lit(None).cast("string")


def schema_drift(
    df: DataFrame,
    raw: str = "raw",
    batch: str = "batch_id",
    expected_fields: dict[str, str] = EXPECTED_EVENT_FIELDS,
) -> DataFrame:
    """One scan: every document emits one row per top-level field
    plus a marker row saying whether it was counted; a single grouped aggregate
    gives the observed (field, family) counts and the per-batch document counts,
    and the absent expected fields are derived from that small result."""
    r = F.col(raw)
    docs = df.select(F.col(batch).alias("batch_id"), r.alias("_raw"), F.when(is_strict_document(r), F.json_object_keys(r)).alias("_keys"))
    counted = F.size("_keys") == F.size(F.array_distinct("_keys"))
    docs = docs.select("batch_id", "_raw", F.when(counted, F.col("_keys")).alias("_keys"))
    texts = F.from_json(F.when(F.col("_keys").isNotNull(), with_plain_scalars("_raw")), "map<string, string>")
    docs = docs.select("batch_id", "_keys", F.map_values(texts).alias("_texts"))
    # Each document's list starts with a marker row (counted or skipped), whose
    # position tells it from a field.
    marker = F.struct(F.lit("").alias("_keys"), F.when(F.col("_keys").isNotNull(), "counted").otherwise("skipped").alias("_texts"))
    fields = F.when(F.col("_keys").isNotNull(), F.arrays_zip("_keys", "_texts"))
    entries = F.concat(F.array(marker), F.coalesce(fields, F.slice(F.array(marker), 1, 0)))
    exploded = docs.select("batch_id", F.posexplode(entries).alias("_pos", "_e"))
    is_marker = F.col("_pos") == 0
    agg = (
        exploded.select(
            "batch_id",
            F.when(~is_marker, F.col("_e._keys")).alias("field"),
            F.when(is_marker, F.col("_e._texts")).otherwise(plain_family(F.col("_e._texts"))).alias("family"),
        )
        .groupBy("batch_id", "field", "family")
        .agg(F.count(F.lit(1)).alias("documents"))
    )
    observed = agg.filter(F.col("field").isNotNull())
    per_batch = agg.groupBy("batch_id").agg(
        F.sum(F.when(F.col("field").isNull() & (F.col("family") == "counted"), F.col("documents")).otherwise(0)).alias("_docs"),
        *[F.count_if(F.col("field") == F.lit(f)).alias(f"_seen_{i}") for i, f in enumerate(expected_fields)],
    )
    absent = (
        per_batch.select(
            "batch_id",
            "_docs",
            F.explode(
                F.array(*[F.struct(F.lit(f).alias("f"), F.col(f"_seen_{i}").alias("n")) for i, f in enumerate(expected_fields)])
            ).alias("_c"),
        )
        .filter(F.col("_c.n") == 0)
        .select("batch_id", F.col("_c.f").alias("field"), F.lit("absent").alias("family"), F.col("_docs").alias("documents"))
    )

    rows = observed.unionByName(absent).withColumn("expected", _expected(expected_fields))
    fam, exp = F.col("family"), F.col("expected")
    status = (
        F.when(exp.isNull(), "extra")
        .when(fam == "absent", "missing")
        .when((fam == "null") | (fam == exp) | ((exp == "fractional") & (fam == "integer")), "ok")
        .otherwise("retyped")
    )
    rows = rows.withColumn("status", status)
    broken = F.max(F.col("status").isin("missing", "retyped").cast("int")).over(Window.partitionBy("batch_id"))
    return rows.withColumn("compatible", broken == 0).select(
        "batch_id", "field", "family", "expected", F.col("documents").cast("bigint"), "status", "compatible"
    )
