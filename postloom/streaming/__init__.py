"""Structured Streaming versions of the ingestion, aggregation and recommendation jobs."""
