"""Incremental (Structured Streaming) forms of the ingest and task reports."""
