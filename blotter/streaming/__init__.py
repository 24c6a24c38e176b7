"""Structured Streaming jobs: feed ingest, status upsert and area/day delivery counts."""
