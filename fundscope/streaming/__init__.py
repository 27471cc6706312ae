"""Structured Streaming versions of the ingestion and link-upsert jobs."""
