"""Structured Streaming jobs: file ingest, current health and alert outbox."""
