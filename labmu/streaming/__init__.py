"""Structured Streaming versions of the ingest and summary jobs."""
