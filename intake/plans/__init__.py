"""Whole jobs and table-level reports built from the operators."""
