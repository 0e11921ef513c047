"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mask personal data, and pack.

Each stage reads what the one before it kept, from Parquet in the session's
shared checkpoint folder, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from intake.llm import decontamination, jaccard_join, packing, personal_data, quality
from intake.llm.graphs import shared_folder
from intake.llm.queries import table, vocabulary


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones accepts."""
    return quality.remove_low_quality(docs, quality.train(docs, table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of every group that shares 80 % of its five-word sequences."""
    return jaccard_join.keep_one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.remove_contaminated(docs, table(spark, data_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, their personal data replaced by its kind."""
    return personal_data.mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens, one row per piece of a document."""
    return packing.pack(docs, vocabulary())


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", mask),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the folder's documents."""
    docs, folder = table(spark, data_dir, "documents"), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
