"""Structured Streaming versions of ingestion, cleaning, scoring and monitoring."""
