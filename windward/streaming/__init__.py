"""Structured Streaming versions of ingestion, deduplication and scoring."""
