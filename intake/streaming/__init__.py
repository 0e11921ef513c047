"""Structured Streaming drivers for the ingestion jobs.

Per-record jobs (event flattening, message decoding) are stateless
transformations appended to a file sink, which commits exactly once per
micro-batch through its own log.  The claims job writes two tables per
micro-batch from ``foreachBatch``; each write replaces the partitions of its
own batch, so a replayed batch cannot duplicate rows.
"""
