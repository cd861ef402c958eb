"""Structured Streaming jobs: checkpointed ingestion, insert-only merges and running aggregates."""
