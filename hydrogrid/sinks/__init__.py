"""Sinks that Spark's file formats do not provide (documents with exact names)."""
