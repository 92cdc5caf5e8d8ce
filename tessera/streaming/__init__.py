"""Structured Streaming jobs that keep link records and profiles current as pages arrive."""
