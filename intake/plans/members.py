"""Member-profile jobs: vectorised per-batch summaries.

``member_profiles`` holds one row per member with a nested address, a tag list
and a list of (subject, score) pairs.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from intake.operators.user_code import map_batches as run_batches
from intake.sources.tables import read_table

MEMBER_SUMMARY_SCHEMA = (
    "user_id BIGINT, name_length INT, city STRING, tag_count INT, distinct_tags INT, "
    "score_count INT, mean_score DOUBLE, best_subject STRING"
)


def summarize_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per member: name length, city, tag counts and score statistics, one pandas batch at a time.

    A NULL list counts as empty; NaN scores are left out of the mean and the best
    subject (the first subject with the highest score).
    """
    for b in batches:
        tags = b["tags"].map(lambda t: [] if t is None else list(t))
        scores = b["scores"].map(lambda s: [] if s is None else [(r["subject"], r["score"]) for r in s])
        finite = scores.map(lambda s: [(k, v) for k, v in s if v is not None and v == v])

        def best(s):
            if not s:
                return None
            top = max(v for _, v in s)
            return next(k for k, v in s if v == top)

        yield pd.DataFrame(
            {
                "user_id": b["user_id"],
                "name_length": b["name"].str.len().astype("Int32"),
                "city": b["address"].map(lambda a: None if a is None else a["city"]),
                "tag_count": tags.map(len).astype("int32"),
                "distinct_tags": tags.map(lambda t: len(set(t))).astype("int32"),
                "score_count": scores.map(len).astype("int32"),
                "mean_score": finite.map(lambda s: sum(v for _, v in s) / len(s) if s else None).astype("float64"),
                "best_subject": finite.map(best),
            }
        )


def map_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member summaries computed by a vectorised pandas function over Arrow batches."""
    members = read_table(spark, data_dir, "member_profiles")
    return run_batches(members, summarize_members, MEMBER_SUMMARY_SCHEMA)
