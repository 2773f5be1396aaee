"""Structured Streaming ingest of catalogue deliveries."""
