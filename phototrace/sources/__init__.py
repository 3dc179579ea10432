"""Readers and writers: stored tables, object listings, sidecars, content and state."""
