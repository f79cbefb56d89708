"""Structured Streaming jobs: file ingest, exactly-once consumers, versioned merges."""
