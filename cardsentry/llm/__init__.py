"""Operators for preparing text corpora: deduplication, scans, scoring, archives, token files."""
