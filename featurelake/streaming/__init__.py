"""Structured Streaming jobs: the enrichers and extracts applied to arriving rows."""
