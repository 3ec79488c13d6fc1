"""Structured Streaming jobs: continuous line ingestion and running support counts."""
