"""Readers: text files, catalog tables, Parquet tables, JSON with inferred schema."""
