"""Incremental totals and flags over feed files as they arrive."""
