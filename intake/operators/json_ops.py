"""JSON documents and binary messages to typed columns.

All parsing is done by Spark's JSON expressions; documents never leave the JVM.
A document is accepted only when it is one strict JSON object (see
:mod:`intake.functions.json`).  Within an object the last copy of a repeated
key wins, keys are case-sensitive and unknown keys are ignored.
"""

from __future__ import annotations

import re
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intake.functions.json import (
    CORRUPT,
    JSON_OBJECT_START,
    as_array,
    as_int64,
    as_string,
    is_json_int64,
    is_json_object,
    is_object,
    is_present,
    is_json_string,
    is_single_json_value,
    is_strict_document,
    member,
    parse_strict,
    utf8_text,
    with_plain_scalars,
)

# The event document: {"id": int, "event": str, "user": {"name": str, "tier": str}, "tags": [str]}.
_EVENT_FIELDS = f"id VARIANT, event VARIANT, user VARIANT, tags VARIANT, {CORRUPT} STRING"
# A VARIANT takes no object that repeats a key; a struct takes the key's last value.
_EVENT_FIELDS_REPEATED = _EVENT_FIELDS.replace("user VARIANT", "user STRUCT<name: VARIANT, tier: VARIANT>")


def _event_fields(df: DataFrame, raw: str, keep: Sequence[str]) -> DataFrame:
    """``_ok`` (one strict JSON object), its fields, and whether ``user`` is an object or of a wrong type."""
    parsed = df.select(*keep, F.col(raw), parse_strict(F.col(raw), _EVENT_FIELDS).alias("_p"))
    again = F.when(F.col(f"_p.{CORRUPT}").isNotNull(), parse_strict(F.col(raw), _EVENT_FIELDS_REPEATED))
    parsed = parsed.select(*keep, F.col(raw), "_p", again.alias("_r"))
    repeated = F.col("_r.user").isNotNull() & F.col(f"_r.{CORRUPT}").isNull()
    pick = lambda name: F.when(repeated, F.col(f"_r.{name}")).otherwise(F.col(f"_p.{name}"))
    user = F.col("_p.user")
    return parsed.select(
        *keep,
        F.col(raw),
        F.when(repeated, is_json_object(F.col(raw), F.col("_r"))).otherwise(is_json_object(F.col(raw), F.col("_p"))).alias("_ok"),
        *(pick(name).alias(f"_{name}") for name in ("id", "event", "tags")),
        (repeated | F.coalesce(is_object(user), F.lit(False))).alias("_has_user"),
        (~repeated & is_present(user) & ~is_object(user)).alias("_bad_user"),
        *(F.when(repeated, F.col(f"_r.user.{key}")).otherwise(member(user, key)).alias(f"_{key}") for key in ("name", "tier")),
    )


def _string_elements(arr: Column) -> Column:
    return F.transform(arr, lambda e: as_string(e))


def parse_events(df: DataFrame, raw: str = "raw", keep: Sequence[str] = ()) -> DataFrame:
    """Parse documents by the event schema and lift its fields to columns.

    A value of the wrong JSON type nulls only its own field; a document that is
    not one strict JSON object gives NULL in all four.
    """
    f = _event_fields(df, raw, keep)
    ok = F.col("_ok")
    user_struct = F.when(F.col("_has_user"), F.struct(*(as_string(F.col(f"_{key}")).alias(key) for key in ("name", "tier"))))
    return f.select(
        *keep,
        F.when(ok, as_int64(F.col("_id"))).alias("id"),
        F.when(ok, as_string(F.col("_event"))).alias("event"),
        F.when(ok, user_struct).alias("user"),
        F.when(ok, _string_elements(as_array(F.col("_tags")))).alias("tags"),
    )


def nested_project(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Dotted-path selection of the nested user fields."""
    return events.select(
        *keep,
        "id",
        "event",
        F.col("user.name").alias("user_name"),
        F.col("user.tier").alias("user_tier"),
    )


def explode_tags(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per tag element; NULL and empty arrays give no rows."""
    return events.select(*keep, "id", F.explode("tags").alias("tag"))


def flatten_events(df: DataFrame, raw: str = "raw", keep: Sequence[str] = ()) -> DataFrame:
    """Flat event columns with a tag count; a bad document becomes an error row, never a failure.

    Checks, first failure wins: MALFORMED_JSON, INVALID_NUMBER:id,
    INVALID_TYPE:event, INVALID_TYPE:user, INVALID_TYPE:tags.  An error row is
    ``(NULL, '_PARSE_ERROR', NULL, NULL, 0, reason)``.
    """
    f = _event_fields(df, raw, keep)
    i, e, t = F.col("_id"), F.col("_event"), F.col("_tags")
    tags = as_array(t)
    reason = (
        F.when(~F.col("_ok"), "MALFORMED_JSON")
        .when(is_present(i) & ~is_json_int64(i), "INVALID_NUMBER:id")
        .when(is_present(e) & ~is_json_string(e), "INVALID_TYPE:event")
        .when(F.col("_bad_user"), "INVALID_TYPE:user")
        .when(is_present(t) & tags.isNull(), "INVALID_TYPE:tags")
    )
    staged = f.select(*keep, F.col(raw), "_id", "_event", "_name", "_tier", "_tags", reason.alias("_error"))
    bad = F.col("_error").isNotNull()
    return staged.select(
        *keep,
        F.when(~bad, as_int64(F.col("_id"))).alias("id"),
        F.when(bad, F.lit("_PARSE_ERROR")).otherwise(as_string(F.col("_event"))).alias("event"),
        F.when(~bad, as_string(F.col("_name"))).alias("user_name"),
        F.when(~bad, as_string(F.col("_tier"))).alias("user_tier"),
        F.when(bad, F.lit(0))
        .otherwise(F.coalesce(F.size(as_array(F.col("_tags"))), F.lit(0)))
        .cast("bigint")
        .alias("tag_count"),
        "_error",
        F.col(raw).alias(f"_raw_{raw}"),
    )


# Tracking documents: output column -> JSON path.
TRACKING_PATHS = {
    "id": "$.id",
    "timestamp": "$.metadata.timestamp",
    "source": "$.metadata.source",
    "action": "$.payload.action",
}


def extract_paths(df: DataFrame, raw: str, paths: dict[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Values at JSON paths, as text; all NULL unless the document is one strict JSON object.

    Strings come back decoded, numbers and booleans as written, objects and
    arrays as compact JSON.  A missing key, a JSON null or a non-object on the
    way gives NULL.
    """
    docs = df.select(*keep, F.when(is_strict_document(raw), F.col(raw)).alias("_doc"))
    found = docs.select(*keep, "_doc", *(F.get_json_object("_doc", p).alias(c) for c, p in paths.items()))

    def as_written(name: str, path: str) -> Column:
        # Only these texts can differ from the number in the document; "s" means that it was a string.
        rewritten = F.col(name).rlike(r"^(0|-?[0-9]+\.[0-9]+(E-?[0-9]+)?|\"?-?Infinity\"?)$")
        number = F.when(rewritten, F.get_json_object(with_plain_scalars("_doc"), path))
        return F.when(number != "s", number).otherwise(F.col(name)).alias(name)

    return found.select(*keep, *(as_written(c, p) for c, p in paths.items()))


# Message payload: {"user_id": int, "action": str, "amount": number or text}.
_MESSAGE_FIELDS = f"user_id VARIANT, action VARIANT, amount STRING, {CORRUPT} STRING"


def decode_messages(
    df: DataFrame, keep: Sequence[str] = (), key: str = "key", value: str = "value", bad_column: str | None = None
) -> DataFrame:
    """Binary key/value messages to ``message_key`` and typed payload columns.

    Bytes are decoded as UTF-8 with U+FFFD for invalid sequences.  ``amount``
    keeps a string as given, an integer as its digits and a fractional number
    as the shortest text of its double value.  ``bad_column`` adds a boolean
    column of that name: the value is not one strict JSON object.
    """
    text = utf8_text(F.col(value))
    staged = df.select(*keep, utf8_text(F.col(key)).alias("message_key"), text.alias("_text"))
    parsed = parse_strict(F.col("_text"), _MESSAGE_FIELDS)
    staged = staged.select(*keep, "message_key", "_text", parsed.alias("_p"))
    ok = is_json_object(F.col("_text"), F.col("_p"))
    return staged.select(
        *keep,
        "message_key",
        F.when(ok, as_int64(F.col("_p.user_id"))).alias("user_id"),
        F.when(ok, as_string(F.col("_p.action"))).alias("action"),
        F.when(ok, F.col("_p.amount")).alias("amount"),
        *([(~ok).alias(bad_column)] if bad_column else []),
    )


# Field names, in backticks or before a colon, and the types to replace.
_NAME_OR_TYPE = re.compile(r"(?P<name>`(?:[^`]|``)*`|\w+(?=:))|OBJECT(?=<)|\bVOID\b|\bVARIANT\b|DECIMAL\(\d+,\s*\d+\)")
_SPARK_TYPES = {"OBJECT": "STRUCT", "VOID": "STRING", "VARIANT": "STRING"}


def variant_schema_to_ddl(schema: str) -> str:
    """Turn a ``schema_of_variant_agg`` result into a ``from_json`` schema.

    Objects become structs, decimals doubles, and JSON nulls and mixed-type
    fields strings (holding the JSON text), as the JSON reader infers them.
    """
    return _NAME_OR_TYPE.sub(lambda m: m[0] if m["name"] else _SPARK_TYPES.get(m[0], "DOUBLE"), schema)


def _with_repeated_keys(spark: SparkSession, plan: Callable[[], DataFrame]) -> DataFrame:
    """The DataFrame that ``plan`` makes, its JSON functions taking the last value of a repeated key.

    Spark reads this setting while it resolves the expressions, so it is set for that moment only.
    """
    key = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        return plan()
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def infer_json(df: DataFrame, raw: str = "raw", keep: Sequence[str] = (), corrupt_column: str = "_corrupt_record") -> DataFrame:
    """Parse documents by a nested schema inferred from all of them.

    Inference is one distributed aggregate (``schema_of_variant_agg``) over
    every strict JSON object; fields come out sorted by name, and the last value
    of a repeated key counts.  When some
    document is not a JSON object, ``corrupt_column`` holds its text.
    """
    # Inference: try_parse_json rejects malformed text and single quotes, and the
    # length check rejects trailing text (two parses per document).
    r = F.col(raw)
    documents = _with_repeated_keys(df.sparkSession, lambda: df.select(r.alias("r"), F.when(r.rlike(JSON_OBJECT_START) & is_single_json_value(r), F.try_parse_json(r)).alias("v")))
    stats = documents.agg(
        F.schema_of_variant_agg("v").alias("schema"), F.count_if(F.col("v").isNull() & ~is_strict_document("r")).alias("bad")
    ).first()
    ok = is_strict_document(r)
    schema = stats["schema"]
    if schema is None or not schema.startswith("OBJECT<") or schema == "OBJECT<>":
        fields = ""
    else:
        fields = variant_schema_to_ddl(schema)
    has_bad = stats["bad"] > 0
    extra = [F.when(~ok, F.col(raw)).alias(corrupt_column)] if has_bad else []
    if not fields:
        return df.select(*keep, *extra)
    parsed = F.when(ok, F.from_json(F.col(raw), fields, {"allowSingleQuotes": "false"}))
    return df.select(*keep, parsed.alias("_p"), *extra).select(*keep, "_p.*", *[c for c in [corrupt_column] if has_bad])
