"""Structured Streaming jobs that keep the index and links current as listings arrive."""
