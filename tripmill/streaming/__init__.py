"""Structured Streaming jobs: continuous ingest, monitoring, scoring and training."""
