"""Structured Streaming versions of the ingestion, audit and compaction jobs."""
