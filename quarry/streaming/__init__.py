"""Structured Streaming jobs: file ingest, running reports, dedup and alerts."""
