"""Structured Streaming jobs: deduplicating ingest, streaming rules, streaming history."""
