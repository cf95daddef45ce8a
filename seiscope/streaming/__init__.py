"""Structured Streaming jobs: topic ingest, drain, live feed and history-then-live."""
