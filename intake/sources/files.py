"""Line-oriented file sources."""

from __future__ import annotations

import re
from typing import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _paths(paths: str | Iterable[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def text_scan(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """All lines of a file, folder, glob or list of paths, in one scan.

    Lines end at a line feed only, so a carriage return inside a line is data.
    Folders are read recursively, which also covers partition-style layouts.
    """
    return (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(_paths(paths))
    )


def first_line(spark: SparkSession, paths: str | Iterable[str]) -> str | None:
    """Line 1 of the first non-empty file in path order, or None for empty input.

    Only file metadata and one line reach the driver.  Text scans carry no row
    index, so the first line is read from the first file alone, whose first
    split starts at offset 0.
    """
    files = sorted(unquote(f) for f in text_scan(spark, paths).inputFiles())
    for f in files:
        exactly = re.sub(r"([\\\[\]{}*?])", r"\\\1", f)
        rows = spark.read.option("lineSep", "\n").text(exactly).limit(1).collect()
        if rows:
            return rows[0][0]
    return None
