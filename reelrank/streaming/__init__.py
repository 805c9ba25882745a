"""Structured Streaming jobs: ratings ingest and request serving."""
