"""Structured Streaming versions of the ingest and counting jobs."""
