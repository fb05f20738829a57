"""Incremental versions of the keyed reports on Structured Streaming."""
