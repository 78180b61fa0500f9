"""Structured Streaming jobs: incremental ingest and live KPIs."""
