"""What each of several document filters removes, for every order in which they can be applied.

Documents are first counted by which filters they fail; the orders are then
enumerated by a recursive query over those few combinations, so its cost does
not depend on the number of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intake.llm.batches import column, text_or_empty
from intake.llm.graphs import cut

WORD = r"[^\x20\x09-\x0D]+"


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, text_digest, failed): one letter for each of the text filters A to D that a document fails.

    A: under 100 words.  B: fewer than 80 % of the words are distinct.  C: over
    10 % of the characters are capitals A-Z.  D: holds one of ``#$%&*|``.
    """
    text = text_or_empty(docs, "text")
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    capitals = F.length("text") - F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    read = docs.select(column(docs, "doc_id").alias("doc_id"), F.coalesce(column(docs, "lang").cast("string"), F.lit("")).alias("lang"), text.alias("text"))
    counted = read.select(
        "doc_id", "lang", F.unhex(F.sha2("text", 256)).alias("text_digest"), F.length("text").alias("characters"),
        capitals.alias("capitals"), F.col("text").rlike(r"[#$%&*|]").alias("signs"),
        F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))[0].alias("words"),
    )
    fails = {
        "A": F.col("words.all") < 100,
        "B": 100 * F.col("words.distinct") < 80 * F.col("words.all"),
        "C": 100 * F.col("capitals") > 10 * F.col("characters"),
        "D": F.col("signs"),
    }
    return counted.select("doc_id", "lang", "text_digest", F.concat(*(F.when(c, k).otherwise("") for k, c in fails.items())).alias("failed"))


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, documents, good, toxic): documents by language and by the filters A to E they fail.

    E: the same text stands under a smaller doc_id (a null is the smallest).
    Copies are counted per text before they meet, so a text that a third of all
    documents share is a few rows.
    """
    marks = labels.groupBy(column(labels, "doc_id").alias("doc_id")).agg(
        F.max((column(labels, "quality") == 1).cast("int")).alias("good"), F.max((column(labels, "toxic") == 1).cast("int")).alias("toxic")
    )
    kind = ["text_digest", "lang", "failed", "good", "toxic"]
    rows = failed_filters(docs).join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    same_id = rows.groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
    id_order = F.struct(F.col("doc_id").isNotNull(), "doc_id")
    alike = same_id.groupBy(*kind).agg(F.min(id_order).alias("first"), F.min_by("n", id_order).alias("n_first"), F.sum("n").alias("n"))
    originals = F.when(F.col("first") == F.min("first").over(Window.partitionBy("text_digest")), F.col("n_first")).otherwise(0)
    split = alike.withColumn("originals", originals).select(
        F.col("lang").alias("part"), "good", "toxic",
        F.inline(F.array(
            F.struct(F.col("failed"), F.col("originals").alias("n")),
            F.struct(F.concat("failed", F.lit("E")).alias("failed"), (F.col("n") - F.col("originals")).alias("n")),
        )),
    )
    total = lambda of, name: F.sum(of).cast("bigint").alias(name)
    return cut(split.where("n > 0").groupBy("part", "failed").agg(
        total(F.col("n"), "documents"), total(F.col("n") * F.col("good"), "good"), total(F.col("n") * F.col("toxic"), "toxic")
    ))


#: Each level of the recursion applies one more filter to every combination of failed filters.
ORDERS_SQL = """
WITH RECURSIVE applied(filters, step, letter, failed, before) AS (
  SELECT '', 0, '', failed, '' FROM {combinations}
  UNION ALL
  SELECT concat(a.filters, f.letter), a.step + 1, f.letter, a.failed,
         CASE WHEN a.letter <> '' AND contains(a.failed, a.letter) THEN concat(a.before, a.letter) ELSE a.before END
  FROM applied a JOIN {letters} f ON NOT contains(a.filters, f.letter)
)
SELECT filters, step, letter, failed,
       before = '' AND NOT contains(failed, letter) AS kept,
       before = '' AND contains(failed, letter) AS removed,
       before <> '' AND contains(failed, letter) AS redundant
FROM applied WHERE step > 0
"""


def audit_orders(counts: DataFrame, letters: str = "ABCDE") -> DataFrame:
    """What each step removes, per part and order of the filters, from :func:`count_failures`.

    One row per ``part``, ``filter_order`` and ``step``, zeros included:
    documents ``kept`` after the step, ``removed`` by it, ``redundant`` (its
    filter would remove them, had an earlier one not), ``unique_fails`` (they
    fail this filter only), ``good_lost`` and ``toxic_lost`` among the removed,
    and ``shapley``: what the step's filter removes, summed over all orders.
    No documents give no rows.
    """
    spark = counts.sparkSession
    singles = F.broadcast(spark.createDataFrame([(c,) for c in letters], "letter STRING"))
    # There are at most 2 ** len(letters) combinations, so one task enumerates the orders.
    combinations = counts.select("failed").distinct().coalesce(1)
    steps = cut(spark.sql(ORDERS_SQL, combinations=combinations, letters=singles))
    n = lambda of, when, name: F.sum(F.when(when, F.col(of)).otherwise(0)).cast("bigint").alias(name)
    prefixes = counts.join(steps, "failed").groupBy("part", "filters", "step", "letter").agg(
        n("documents", F.col("kept"), "kept"), n("documents", F.col("removed"), "removed"), n("documents", F.col("redundant"), "redundant"),
        n("documents", F.col("failed") == F.col("letter"), "unique_fails"), n("good", F.col("removed"), "good_lost"), n("toxic", F.col("removed"), "toxic_lost"),
    )
    # A beginning of k filters stands for every order that continues it.
    orders = steps.where(F.col("step") == len(letters)).select(F.col("filters").alias("filter_order")).coalesce(1).distinct()
    full = prefixes.join(F.broadcast(orders), F.col("filter_order").startswith(F.col("filters")))
    return full.select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "letter")).alias("shapley"),
    )
