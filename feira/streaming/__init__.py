"""Structured Streaming jobs: file ingest, keyed upsert and continuously updated marts."""
