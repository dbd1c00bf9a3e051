"""Structured Streaming queries that incrementally update stored tables as new rows arrive."""
