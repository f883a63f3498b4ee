"""Structured Streaming jobs: curation, resumed consumption, hourly counts, merge."""
