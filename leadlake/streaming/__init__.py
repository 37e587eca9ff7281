"""Structured Streaming jobs: incremental ingest, dedup, extraction, status merge and coverage."""
