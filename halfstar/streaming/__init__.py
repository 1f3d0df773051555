"""Structured Streaming jobs that incrementally update tables as ratings arrive."""
