"""intake: turn raw claim files, JSON feeds, binary messages and Python records
into typed, validated Spark tables.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so the same logic runs in batch jobs and in Structured Streaming.
Whole jobs (parse, check, enrich, write valid rows and quarantine bad ones)
live in :mod:`intake.plans`; streaming drivers in :mod:`intake.streaming`.
"""

__version__ = "0.1.0"
