"""Structured Streaming jobs: catalog sync, new-file feed and conversion counts."""
