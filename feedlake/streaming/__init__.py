"""Structured Streaming ingestion of landed files: each delivery processed exactly once
across stops and restarts, with idempotent batch writes."""
