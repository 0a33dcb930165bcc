"""Structured Streaming versions of the ingest, annotate and index jobs."""
