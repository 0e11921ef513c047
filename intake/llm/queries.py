"""One report per corpus operator over a folder of Parquet tables, each a function of (spark, data_dir).

The reports reduce the operators' texts, spans and token ids to counts and
digests, so that results can be compared without moving the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intake.llm import (
    decontamination, filter_audit as filters, jaccard_join, license_scan, lm_scoring, packing, page_text,
    personal_data, quality, repeated_text, toxicity, vector_search,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(folder: str | None = None) -> str:
    """The byte-level BPE file, from ``folder`` or the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def remainder(column: str, of: int):
    """The checksum of a key's text modulo ``of``: splits rows into fixed folds."""
    return F.crc32(F.col(column).cast("string")) % of


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of the packed documents, its token ids as a checksum."""
    pieces = packing.pack(table(spark, data_dir, "documents"), vocabulary())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie in test items, and which items occur."""
    found = decontamination.find_test_items(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), keep=["doc_id"]
    )
    hit = F.aggregate("test_spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    items = F.array_sort(F.array_compact("test_items"))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, from labels of the folds that are not held out."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    machine = quality.train(docs, labels.where(remainder("doc_id", 4) != 2))
    scored = quality.score(docs, machine, keep=["doc_id"])
    return scored.select(
        "doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.7).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from labels of the folds that are not held out."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = toxicity.train(docs, labels.where(remainder("doc_id", 3) != 1))
    scored = toxicity.find_toxic(docs, model, keep=["doc_id"])
    return scored.select(
        "doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"), "toxic_sentences",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, counts of the personal data found, a digest of the basic kinds and all spans as text."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents"), keep=["doc_id"])
    spans, basic = F.col("personal_data"), ("email", "ip", "card", "phone")
    shown = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, basic), F.sha2(shown(F.filter(spans, lambda x: x["kind"].isin(*basic))), 256).alias("base_sha256"),
        shown(spans).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, and its length in code points."""
    pages = table(spark, data_dir, "pages")
    found = page_text.extract_text(pages, page_text.train(pages), keep=["page_id", "url"])
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = table(spark, data_dir, "embeddings")
    return vector_search.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the size of its set of 4-grams and the smallest document it is linked with at 85 %."""
    groups = jaccard_join.similar_groups(table(spark, data_dir, "documents"), n=4, percent=85)
    return groups.select("doc_id", F.col("n_grams").alias("n_shingles"), F.col("component").alias("component_id"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it lies in passages of 200 bytes that occur more than once, and a digest of the rest."""
    found = repeated_text.remove_repeats(table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document by a model of the folds that are not held out."""
    docs = table(spark, data_dir, "documents")
    model = lm_scoring.train(docs.where(remainder("doc_id", 5) != 1))
    found = lm_scoring.score(docs, model)
    return found.select(
        "doc_id", (remainder("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, where the three most common notices stand, and every licence found."""
    found = license_scan.find_licenses(table(spark, data_dir, "documents"), keep=["doc_id"])
    common = F.filter("licenses", lambda x: x["phrase"].isin("mit license", "apache license", "general public license"))
    names = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")
    numbers = F.transform("common", lambda x: x["word"])
    return found.withColumn("common", common).select(
        "doc_id", "n_words", F.size("common").cast("long").alias("n_base"), F.array_min(numbers).alias("first_word"),
        F.array_max(numbers).alias("last_word"), names("common").alias("base_labels"), names("licenses").alias("labels"),
        F.col("license_score").alias("score"), "license_terms",
    )


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes in every order, by language."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    return filters.audit_orders(filters.count_failures(docs, labels))


# DuckDB SQL for the filter audit: every document is passed through every order.
FILTER_AUDIT_SQL = r"""
WITH docs AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS t,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
failing AS (
  SELECT part, quality, toxic, concat(
      CASE WHEN len(words) < 100 THEN 'A' END,
      CASE WHEN 100 * len(list_distinct(words)) < 80 * len(words) THEN 'B' END,
      CASE WHEN 100 * len(regexp_replace(t, '[^A-Z]', '', 'g')) > 10 * len(t) THEN 'C' END,
      CASE WHEN regexp_matches(t, '[#$%&*|]') THEN 'D' END,
      CASE WHEN row_number() OVER (PARTITION BY t ORDER BY doc_id) > 1 THEN 'E' END) AS fails
  FROM docs LEFT JOIN labels USING (doc_id)
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l),
orders AS (
  SELECT concat(a.l, b.l, c.l, d.l, e.l) AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.l, b.l, c.l, d.l, e.l])) = 5
),
steps AS (SELECT filter_order, step, filter_order[step] AS l, left(filter_order, step - 1) AS earlier FROM orders, range(1, 6) r(step)),
applied AS (
  SELECT part, filter_order, step, l, quality, toxic, fails, contains(fails, l) AS hit,
         len(translate(fails, earlier, '')) < len(fails) AS gone
  FROM steps, failing
),
counted AS (
  SELECT part, filter_order, step::INT AS step, l, count_if(NOT gone AND NOT hit)::BIGINT AS kept,
         count_if(hit AND NOT gone)::BIGINT AS removed, count_if(hit AND gone)::BIGINT AS redundant,
         count_if(fails = l)::BIGINT AS unique_fails, count_if(hit AND NOT gone AND quality = 1)::BIGINT AS good_lost,
         count_if(hit AND NOT gone AND toxic = 1)::BIGINT AS toxic_lost
  FROM applied GROUP BY ALL
)
SELECT * EXCLUDE (l), (sum(removed) OVER (PARTITION BY part, l))::BIGINT AS shapley FROM counted
"""
