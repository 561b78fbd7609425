"""Structured Streaming jobs: ingest, streaming dynamic tables, streaming export."""
