"""Readers and writers at the edges of the jobs: declared-schema scans and CSV exports."""
